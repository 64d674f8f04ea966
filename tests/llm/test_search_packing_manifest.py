"""Search against reference SQL, packing as a round trip, and the manifest against a tree built in one place."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import lexical_search, merkle_manifest, packing, queries, text_sql

END = 1
DOC = "doc_id long, text string, source string, length string, rank int, proof string"
BIG = 1152921504606846977  # an id that a float cannot hold
# Odd rows: null and empty texts, a null id, a repeated row, one very long word, no letters, clashing column names.
ODD = [(1, None, "a"), (2, "", None), (None, "one two three", "a"), (BIG, "one TWO\nthree", "a"), (BIG, "one TWO\nthree", "a"),
       (5, "w" * 50_000, "b"), (6, " \n\t.", "b"), (7, "two " * 9000, None), (8, "Zwölf, zwei; two", "b")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(*row, "x", 0, "y") for row in ODD], DOC)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_search_matches_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf001, name)}.parquet'")
    want = con.sql(text_sql.BEST_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, queries.best_documents(spark, sf001).collect())) == sorted(want)


@pytest.mark.parametrize("postings, item_bytes", [(1, 1), (7, 1 << 20), (1 << 20, 1 << 20)])
def test_search_does_not_depend_on_blocks(spark, monkeypatch, postings, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes * 40)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 50}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(200)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(8)]
    con = duckdb.connect()
    for name, key, rows in (("documents", "doc_id", docs), ("benchmark", "item_id", items)):
        con.execute(f"CREATE TABLE {name} ({key} BIGINT, text VARCHAR)")
        con.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    # The workers import the module anew, so the size of a block is set through the scorer's own blocks.
    batches = docs.withColumnsRenamed({"doc_id": "doc", "text": "body"}).withColumn("body", F.col("body").cast("binary")).toArrow().to_batches()
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    vocabulary = {f"w{i}".encode(): i for i in range(50)}
    blocks = list(lexical_search._blocks(iter(batches), vocabulary))
    assert sum(len(ids) for ids, _, _ in blocks) == 200 and (len(blocks) == 200) == (postings == 1)
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(text_sql.BEST_DOCUMENTS_SQL).fetchall())


def test_limited_accumulators_keep_the_best():
    rng = np.random.default_rng(5)
    for _ in range(200):
        held = {t: np.flatnonzero(rng.random(60) < p) for t, p in enumerate((0.05, 0.2, 0.6, 0.95))}
        postings = {t: (rows, rng.integers(1, 100, len(rows))) for t, rows in held.items() if len(rows)}
        terms = [(t, w) for t, w in enumerate((900, 300, 40, 2))]
        full = np.zeros(60, np.int64)
        for t, w in terms:
            if t in postings:
                full[postings[t][0]] += w * postings[t][1]
        got = lexical_search._accumulate(terms, postings, 60, 5, 0)
        kth = np.sort(full)[-5]
        assert (got[full >= kth] == full[full >= kth]).all() and (got <= full).all()


def test_search_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "two"), (1, "two"), (2, None), (3, ""), (4, "ZWÖLF zwölf"), (None, "three none")], "item_id long, text string")
    got = [tuple(r)[:3] for r in lexical_search.search(odd_docs, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, None), (None, 2, BIG), (None, 3, BIG), (1, 1, 7), (1, 2, None), (1, 3, 8), (1, 4, BIG), (1, 5, BIG), (4, 1, 8)]
    assert lexical_search.search(odd_docs.limit(0), items).count() == lexical_search.search(odd_docs, items.limit(0)).count() == 0


def _check_packing(rows, texts, model, max_tokens):
    """All tokens lie in exactly one piece, sequences have no gaps, and none needs padding."""
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append(r)
        by_doc[r["doc_id"]].append(r)
    short = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == max_tokens or (at < max_tokens and at & (at - 1) == 0)
        short += at < max_tokens
    assert short <= max_tokens.bit_length()
    tokenizer = Tokenizer.from_file(model)
    want = defaultdict(list)
    for doc, text in texts:
        want[doc].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [END])
    assert by_doc.keys() == want.keys()
    for doc, ids in want.items():
        pieces = sorted(by_doc[doc], key=lambda r: r["start"])
        assert {r["doc_tokens"] for r in pieces} == {len(i) for i in ids}
        if len(ids) == 1:  # repeated rows cannot be told apart
            assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == ids[0]
            assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
        assert sum(r["length"] for r in pieces) == sum(map(len, ids))


@pytest.mark.parametrize("max_tokens", [64, 2048])
def test_packing_keeps_every_token_once(spark, sf001, model, max_tokens):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).repartition(5)
    rows = packing.pack_documents(docs, model, END, max_tokens=max_tokens).collect()
    _check_packing(rows, [tuple(r) for r in docs.select("doc_id", "text").collect()], model, max_tokens)


def test_packing_of_odd_rows(odd_docs, model):
    _check_packing(packing.pack_documents(odd_docs, model, END).collect(), [row[:2] for row in ODD], model, 2048)
    assert packing.pack_documents(odd_docs.limit(0), model, END).count() == 0


def test_documents_that_fit_are_not_cut():
    sequences = packing.Sequences(0, 100)
    for size in (60, 50, 40, 30, 20):  # best fits: 60 + 40, 50 + 30 + 20
        sequences.place(packing.Piece(size, 0, bytes(4 * size), size))
    assert not sequences.room and [(r[0], r[2]) for r in sequences.rows] == [(60, 60), (40, 40), (50, 50), (30, 30), (20, 20)]


def test_words_are_encoded_as_in_their_text(model):
    encode, tokenizer = packing.word_encoder(model), Tokenizer.from_file(model)
    for text in ["a  b\tc \n\n<|endoftext|>, X<|ENDOFTEXT|> it's, you're. İstanbul, Ünï", "éa, ... ?! 12,3 \x1c ΑΣ, 你好 世界。", "don't,", "'s.", "."]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("levels, fanout", [(1, 3), (2, 2), (7, 3)])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels, fanout):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 29, "b": 9, "c": 10, "z": 3, "é": 4}
    rows = [(i, source, _hash(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, source string, leaf string")
    proved = merkle_manifest.prove_rows(docs, fanout=fanout).withColumn("found", merkle_manifest.fold(F.col("leaf"), F.col("proof")))
    got = proved.collect()
    subroots = {source: _root([r[2] for r in rows if r[1] == source], fanout) for source in sizes}
    root = _root(list(subroots.values()), fanout)
    assert sorted((r["doc_id"], str(r["source"]), r["leaf"]) for r in got) == sorted((a, str(b), c) for a, b, c in rows)
    assert all(r["subroot"] == subroots[r["source"]] and r["root"] == r["found"] == root for r in got)


def test_manifest_of_odd_rows(odd_docs):
    docs = odd_docs.withColumn("leaf", merkle_manifest.record_digest(F.col("doc_id"), F.col("text")))
    for rows in (docs, docs.withColumn("leaf", F.lit(None).cast("string"))):
        got = merkle_manifest.prove_rows(rows).withColumn("found", merkle_manifest.fold(F.coalesce("leaf", F.lit("")), F.col("proof"))).collect()
        assert len(got) == len(ODD) and len({r["root"] for r in got}) == 1 and all(r["found"] == r["root"] for r in got)
        assert {(r["doc_id"], r["text"]) for r in got} == {row[:2] for row in ODD}
    assert merkle_manifest.prove_rows(docs.limit(0)).count() == 0
