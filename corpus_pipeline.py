"""From raw documents to training sequences: filter, deduplicate, mix and encode a corpus.

Each stage is a function of the session, the documents that the stage before kept,
and the folder of tables.  :func:`run` writes every stage's result to the session's
shared folder and goes on from the files, so a failure costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import lattice_sampling, line_dedup, minhash_join, quality_model, source_mix
from ledgerlake.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    good = labels.filter("quality = 1").select("doc_id")
    model = quality_model.fit_quality(docs, good, quality_model.class_prior(labels, F.col("quality") == 1))
    return quality_model.score_quality(docs, model).filter("score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat; one left without lines stays, with an empty text."""
    found = line_dedup.dedup_lines(docs)
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word runs, a similarity of 0.8 or more."""
    copies = minhash_join.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by their target weights."""
    mixed = source_mix.mix_sources(docs, source_mix.tempered_weights(docs))
    return mixed.orderBy("slot", "item").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sampled encoding of each document as ``doc_id, ids, place``; sorting by ``place`` gives the order of the mix.

    The place is where the document stands in the files of the stage before, which
    are numbered in written order.  Readers take files in another order.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    docs = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    found = lattice_sampling.sample_encodings(docs, model, k=1, keep=("part", "file", "row"))
    return found.select("doc_id", "ids", F.struct("part", "file", "row").alias("place"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
