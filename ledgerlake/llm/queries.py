"""The text operators applied to whole tables in a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    context_tree,
    lattice_sampling,
    lexical_search,
    line_dedup,
    minhash_join,
    packing,
    page_rules,
    quality_model,
    secret_scan,
    source_mix,
    vector_codes,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands when sources are mixed with small ones lifted above their share."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return source_mix.mix_sources(docs, source_mix.tempered_weights(docs))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document, and a digest of its text without common lines."""
    judged = page_rules.judge_pages(table(spark, folder, "documents"))
    return judged.withColumn("left_sha256", F.sha2("text", 256)).drop("text")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document lost to line removal, and a digest of the text left."""
    docs = line_dedup.dedup_lines(table(spark, folder, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word runs."""
    return minhash_join.near_duplicates(table(spark, folder, "documents"), shingle_words=3, min_percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_codes.near_vectors(table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return context_tree.score_texts(table(spark, folder, "documents"), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, by a model that saw the labels of two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = table(spark, folder, "labels").filter(~held_out)
    prior = quality_model.class_prior(labels, F.col("quality") == 1)
    model = quality_model.fit_quality(docs.filter(~held_out), labels.filter("quality = 1").select("doc_id"), prior)
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    place = lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda f: f["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.BASE_KINDS],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", place), ",").alias("spans"))


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two different encodings of each document, with their inclusion scores and a digest of the text they decode to."""
    encoded = lattice_sampling.sample_encodings(table(spark, folder, "documents"), tokenizer())
    decoded = lattice_sampling.decode_encodings(encoded, tokenizer())
    return decoded.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where its text may have leaked from."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, and a checksum of its token ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), model, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
