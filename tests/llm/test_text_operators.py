"""The text operators against reference SQL, brute force, round trips and their own guarantees."""

from __future__ import annotations

import base64
import json
import os
import random
import tracemalloc
from functools import reduce

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import (
    chat_windows, context_tree, lattice_sampling, line_dedup, minhash_join, page_rules, quality_model, queries,
    secret_scan, source_mix, text_sql, vector_codes,
)

DOC = "doc_id long, text string, source string, row string, n_lines string"
# Odd rows: null and empty texts, a null id, a repeated row, a text of one very long word.
ODD = [(1, None, "a", "x", "y"), (2, "", None, None, None), (None, "one two three", "a", "x", "y"),
       (3, "same line of twenty characters\nb", "a", "x", "y"), (3, "same line of twenty characters\nb", "a", "x", "y"),
       (4, "SAME line of twenty characters \nc", "b", "x", "y"), (5, "w" * 50_000, "b", "x", "y"), (6, " \n\t", "b", "x", "y")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOC)


def _sql(folder: str, sql: str) -> set:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(folder, 'documents.parquet')}'")
    return set(con.sql(sql).fetchall())


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_line_removal_and_page_counts_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert {tuple(r) for r in queries.deduplicated_lines(spark, folder).collect()} == _sql(folder, text_sql.DEDUPLICATED_LINES_SQL)
    counts = queries.page_verdicts(spark, folder).drop("kept", "share_left", "left_sha256")
    assert {tuple(r) for r in counts.collect()} == _sql(folder, text_sql.PAGE_COUNTS_SQL)


def test_odd_rows_keep_their_rows(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert line_dedup.dedup_lines(docs).count() == n
        assert page_rules.judge_pages(docs).count() == n
        assert minhash_join.near_duplicates(docs).count() == n
        assert source_mix.mix_sources(docs, source_mix.tempered_weights(docs)).count() == n
        assert secret_scan.find_secrets(docs).count() == n
        assert context_tree.score_texts(docs, F.col("doc_id") == 4).count() == n
        model = quality_model.fit_quality(docs, docs.filter("doc_id = 3").select("doc_id"), 0.5)
        assert quality_model.score_quality(docs, model).count() == n


def test_lines_stay_in_the_last_document(odd_docs):
    rows = line_dedup.dedup_lines(odd_docs).collect()
    assert sorted((r["text"], r["n_dropped"]) for r in rows if r["doc_id"] in (3, 4)) == [
        ("SAME line of twenty characters \nc", 0), ("b", 1), ("b", 1)]


def test_common_lines_leave_the_text(spark):
    # Made up: a menu on every page of one host.
    pages = [(i, f"Home | About us\nstory {i} has its own words\n\n home | ABOUT us ", "a") for i in range(12)]
    pages.append((12, "Home | About us\nelsewhere", "b"))
    got = {r["doc_id"]: r["text"] for r in page_rules.judge_pages(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"story {i} has its own words\n" for i in range(12)} | {12: "Home | About us\nelsewhere"}


def test_common_lines_do_not_depend_on_the_size_of_the_host(spark):
    # Made up: a notice on 11 of 200 pages, and 11 pages with one text; a twelfth row repeats a page.
    pages = [(i, f"page {i}" + "\nAll rights reserved" * (i < 11), "a") for i in range(200)]
    pages += [(i, "the same page", "b") for i in range(11)] + [(0, "another page", "c")] * 12
    got = {r["text"] for r in page_rules.judge_pages(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got == {f"page {i}" for i in range(200)} | {"", "another page"}


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rnd.choices(words, k=80)
        for _ in range(rnd.randint(1, 9)):
            texts.append(" ".join(w if rnd.random() > 0.02 else rnd.choice(words) for w in base))
    sets = [set(zip(*(t.split()[k:] for k in range(3)))) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = minhash_join.near_duplicates(docs, shingle_words=3, min_percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(component))


def test_near_misses_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    """Made up: versions of one text, half of them with too many words changed for a link; a few share their changes."""
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(200)]

    def changed(words: list[str], n: int) -> list[str]:
        places = set(rnd.sample(range(0, 200, 4), n))
        return [f"x{rnd.random()}" if i in places else word for i, word in enumerate(words)]

    shared = changed(base, 7)
    texts = [base, *(changed(base, 2) for _ in range(150)), *(changed(base, 6) for _ in range(150)), *(changed(shared, 1) for _ in range(4))]
    sets = [set(zip(*(t[k:] for k in range(3)))) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    compared = []

    def written(df: DataFrame, name: str) -> DataFrame:
        table = kept(df, name)
        if name == "wanted":
            compared.append(table.count())
        return table

    kept = minhash_join.written
    monkeypatch.setattr(minhash_join, "written", written)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = minhash_join.near_duplicates(docs, shingle_words=3, min_percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(component))
    assert component[-4:] == [301] * 4
    assert sum(compared) < 10 * len(texts)


def test_near_vectors_match_all_pairs(spark):
    rnd = np.random.default_rng(5)
    base = rnd.standard_normal((40, 32))
    vectors = np.concatenate([base + rnd.standard_normal(base.shape) * s for s in (0, 0.1, 0.2, 0.3)]).astype(np.float32)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (units @ units.T >= 0.95).sum(axis=1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [])]
    got = {r["vec_id"]: r["n_links"] for r in vector_codes.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert all(got[i] == 0 for i, _ in odd)
    assert sum(got[i] for i in range(len(vectors))) >= 0.98 * want.sum()
    assert all(got[i] <= want[i] for i in range(len(vectors)))


def test_estimates_hold_their_bounds():
    rnd = np.random.default_rng(1)
    a, b = (vector_codes._units(rnd.standard_normal((4000, 64))) for _ in range(2))
    signs, factors = vector_codes.encode(a)
    about, spread = vector_codes.estimate(signs, factors, b @ vector_codes.rotation(64))
    error = about - (a * b).sum(axis=1)
    assert abs(error.mean()) < 0.01
    assert (np.abs(error) <= 4 * spread).mean() > 0.999


def _sums_of_byte_probabilities(spark, texts: list[bytes], contexts: list[bytes]) -> dict[int, float]:
    """For each context, the probabilities of all bytes after it, added up."""
    codes, n = np.unique(context_tree.byte_grams(texts)[0], return_counts=True)
    heads = [sum(byte << 8 * (i + 1) for i, byte in enumerate(context)) for context in contexts]
    counts = dict.fromkeys((head | byte for head in heads for byte in range(256)), 0) | dict(zip(codes.tolist(), n.tolist()))
    grams = spark.createDataFrame(pd.DataFrame({"item": list(counts), "n": list(counts.values())}))
    sums = context_tree.fit(grams).groupBy(F.shiftright("item", 8).alias("head")).agg(F.sum(F.exp("value")).alias("p"))
    return {r["head"]: r["p"] for r in sums.filter(F.col("head").isin([head >> 8 for head in heads])).collect()}


def test_byte_probabilities_sum_to_one(spark):
    texts = [b"the cat sat on the mat", b"the dog sat on the log", b"a cat and a dog"] * 5
    sums = _sums_of_byte_probabilities(spark, texts, [b"the c", b"at th", b"zzzzz", b"zzthe"])
    assert list(sums.values()) == pytest.approx([1] * 4, abs=1e-4)


def test_no_context_is_lost_in_a_large_model(spark):
    # Made up: random letters, so that nearly every run of bytes is a new one.
    text = np.random.default_rng(2).integers(97, 123, 400_000).astype(np.uint8).tobytes()
    contexts = sorted({text[i : i + context_tree.DEPTH] for i in range(0, len(text) - 10, 2000)})
    sums = _sums_of_byte_probabilities(spark, [text], contexts)
    assert list(sums.values()) == pytest.approx([1] * len(contexts), abs=1e-4)


def test_mix_stays_within_one_block(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").otherwise("c").alias("source"))
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, weights, block_rows=1).orderBy("slot").collect()
    assert [r["slot"] for r in mixed] == list(range(6000))
    given = dict.fromkeys("abc", 0)
    for slot, row in enumerate(mixed[:3900], 1):  # all sources last that long
        given[row["source"]] += 1
        assert all(abs(given[s] - slot * w / 10) < 1 for s, w in zip("abc", (5, 3, 2)))


@pytest.mark.parametrize("weights, last", [((0.50049, 0.49951), 0.4), ((0.7, 0.2999, 0.0001), 0.01), ((1 / 3, 1 / 7, 11 / 21, 1e-3), 0.2)])
def test_long_mixes_stay_within_one_block(spark, weights, last):
    n = 120_000
    sizes = [int(n * max(w, last)) for w in weights]
    docs = reduce(DataFrame.union, [spark.range(size).select(F.col("id").alias("doc_id"), F.lit(str(i)).alias("source")) for i, size in enumerate(sizes)])
    given = spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, given, block_rows=1).select("source", "slot").toPandas().sort_values("slot")
    assert mixed["slot"].tolist() == list(range(sum(sizes)))
    # In the ideal mix a source that runs out leaves, and the others keep their ratios.
    slots = np.arange(1, sum(sizes) + 1)
    times = sorted({size / w for size, w in zip(sizes, weights)})
    reached = np.array([[min(w * t, size) for t in [0, *times]] for size, w in zip(sizes, weights)])
    for i in range(len(sizes)):
        ideal = np.interp(slots, reached.sum(axis=0), reached[i])
        assert np.abs(np.cumsum(mixed["source"].to_numpy() == str(i)) - ideal).max() < 1


def test_mix_of_odd_rows(spark, odd_docs):
    assert source_mix.mix_sources(odd_docs.limit(0), source_mix.tempered_weights(odd_docs)).count() == 0
    # Made up: a source with a null name, one without a weight, one with a bad one; columns named like the result's.
    weights = spark.createDataFrame([("a", -1.0), (None, 2.0), ("unused", 1.0)], "source string, weight double")
    docs = odd_docs.withColumnsRenamed({"row": "slot", "n_lines": "part"})
    mixed = source_mix.mix_sources(docs, weights, block_rows=2)
    assert mixed.columns == ["doc_id", "text", "source", "slot", "part", "item"]
    rows = mixed.collect()
    assert sorted(map(str, (r[:3] for r in rows))) == sorted(str(row[:3]) for row in ODD)
    assert {(r["slot"], r["source"]) for r in rows} == {(0, None)} | {(r["slot"], r["source"]) for r in rows if r["slot"] > 0}
    assert len({(r["slot"], r["item"]) for r in rows}) == len(ODD)


def test_encoded_corpus_keeps_the_order_of_the_mix(spark, tmp_path):
    # Made up: later files are larger, so that readers take them first.
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("repeat(sha2(string(id), 256), int(id) * 5)").alias("text"))
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r["doc_id"] for r in encoded.orderBy("place").collect()] == list(range(40))


def test_samples_decode_to_the_text():
    with open(queries.tokenizer(), "rb") as file:
        pieces = lattice_sampling.Pieces(file.read())
    for text in ("", " ", "a  b\n\tc", "naïve 日本 \U0001f600 ▁", "x" * 300, "the theatre"):
        samples = lattice_sampling.sample_texts([text], [7], pieces, 4)[0]
        assert len({tuple(ids) for ids, *_ in samples}) == len(samples)
        assert all(pieces.decode(list(ids)) == text for ids, *_ in samples)
        assert [value for _, _, value, _ in samples] == sorted((value for _, _, value, _ in samples), reverse=True)


def test_lattices_held_at_once_stay_small():
    """Words are made up for the test; no two are alike, so that each has its own lattice."""
    chance = random.Random(5)
    words = ["".join(chance.choices("aeinorst", k=9)) for _ in range(lattice_sampling.CHUNK_CHARS // 10)]
    with open(queries.tokenizer(), "rb") as file:
        pieces = lattice_sampling.Pieces(file.read())
    tracemalloc.start()
    lattice_sampling.sample_texts([" ".join(words)], [1], pieces, 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 250e6


def test_a_table_of_encodings_decodes_to_its_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    want = {(r[0], r[1]) for r in docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()}
    assert {(r["doc_id"], r["text_sha256"]) for r in queries.sampled_encodings(spark, sf001).collect()} == want


@pytest.mark.parametrize("place, words", [(0, 5), (3, 5), (254, 5), (300, 5), (0, 200), (3, 0)])
def test_windows_keep_the_budget_and_the_system_turn(spark, place, words):
    # Made up: the system turn stands anywhere, or is longer than a window; a null id and a large one.
    turns = [("user" if i % 2 else "assistant", f"turn {i} says so") for i in range(600)]
    turns.insert(place, ("system", "rule " * words))
    ids = [None, 1152921504606846977]
    rows = [(conv, i, role, text, "x") for conv in ids for i, (role, text) in enumerate(turns)]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    found = chat_windows.format_windows(docs, queries.tokenizer(), 100, 30).orderBy("block", "window").collect()
    assert {r["conv_id"] for r in found} == set(ids)
    for conv in ids:
        windows = [r for r in found if r["conv_id"] == conv]
        shown = [chat_windows.read_turns(r["text"]) for r in windows]
        assert [t for r, ts in zip(windows, shown) for t in ts[r["repeated_turns"]:]] == turns
        assert [r["text"][s["start"]:s["end"]] for r in windows for s in r["loss"]] == [text for role, text in turns if role == "assistant"]
        held = [sum(role == "system" for role, _ in ts) for ts in shown]
        assert held[held.index(1):] == ([1] * (len(held) - held.index(1)) if words < 100 else [1] + [0] * (len(held) - 1))
        assert [r["n_tokens"] > 100 for r in windows] == [words == 200 and n == 1 for n in held]


def test_windows_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert chat_windows.format_windows(spark.createDataFrame([], schema), queries.tokenizer()).count() == 0
    # Made up: null turn, role and text, and a repeated row.
    odd = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "")]
    window, = chat_windows.format_windows(spark.createDataFrame(odd, schema), queries.tokenizer()).collect()
    assert chat_windows.read_turns(window["text"]) == [("", ""), ("user", "a"), ("user", "a"), ("assistant", "")]


def test_control_strings_survive_formatting(spark):
    # Made up: turns that imitate the template.
    turns = [("system", "be brief"), ("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|x|> <| <"), ("a\nb\\n", "")] * 150
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), queries.tokenizer(), 200, 40)
    windows = windows.orderBy("block", "window").collect()
    assert [t for w in windows for t in chat_windows.read_turns(w["text"])[w["repeated_turns"]:]] == turns
    learned = [chat_windows.unescape(w["text"][s["start"]:s["end"]]) for w in windows for s in w["loss"]]
    assert learned == [text for role, text in turns if role == "assistant"]
    assert all(w["n_tokens"] <= 200 and chat_windows.read_turns(w["text"])[0] == turns[0] for w in windows)


def test_only_structured_candidates_are_keys():
    # Made up: a token and a key with the right structure and no meaning.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    der = lambda tag, body: bytes([tag, 0x82]) + len(body).to_bytes(2, "big") + body
    key = der(0x30, b"\x02\x01\x00" + der(0x30, b"\x06\x01\x2a") + der(0x04, bytes(range(60))))
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    kinds = lambda text: [secret_scan.KINDS[k] for _, k, _ in secret_scan.scan(text)]
    assert kinds(f"see {token} end") == ["token"]
    assert kinds(f"see {base64.b64encode(key).decode()} end") == ["key"]
    assert kinds(f"see {base64.b64encode(key[:-1]).decode()} end") == []
    assert kinds("PassWord = 'abcdef' token: abc") == ["assign"]


def test_large_ids_survive_beside_a_null(spark):
    ids = [None, 2**60 + 1, 2**60 + 3]
    docs = spark.createDataFrame([(i, f"text {i} of three") for i in ids], "doc_id long, text string").coalesce(1)
    found = {
        "secrets": secret_scan.find_secrets(docs), "copies": minhash_join.near_duplicates(docs),
        "scores": context_tree.score_texts(docs, F.col("doc_id") == ids[1]),
        "encodings": lattice_sampling.sample_encodings(docs, queries.tokenizer(), k=1),
    }
    for name, rows in found.items():
        assert {r["doc_id"] for r in rows.select("doc_id").collect()} == set(ids), name
    # A row's samples don't depend on the rows beside it.
    alone = lattice_sampling.sample_encodings(docs.filter(F.col("doc_id") == ids[1]), queries.tokenizer(), k=1).first()
    assert alone in found["encodings"].collect()


def test_keys_with_escaped_line_ends_are_found():
    # Made up: the structure of a key without meaning, as JSON files keep it.
    der = lambda tag, body: bytes([tag, 0x82]) + len(body).to_bytes(2, "big") + body
    text = base64.b64encode(der(0x30, b"\x02\x01\x00" + der(0x30, b"\x06\x01\x2a") + der(0x04, bytes(range(90))))).decode()
    lines = "\n".join(text[i : i + 30] for i in range(0, len(text), 30))
    for written in (lines, lines.replace("\n", "\\n"), lines.replace("\n", "\\r\\n")):
        document = f"-----BEGIN PRIVATE KEY-----{written}-----END PRIVATE KEY-----"
        start = document.index("-----", 5) + 5
        assert (start, secret_scan.KINDS.index("key"), start + len(written)) in secret_scan.scan(document)
        assert secret_scan.scan(document.replace(text[:4], "AAAA")) == []


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = queries.quality_scores(spark, sf001).filter("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_fitting_holds_few_copies_of_the_examples(spark, monkeypatch):
    """Texts are made up for the test; every one is both a good and an unlabelled example."""
    monkeypatch.setattr(quality_model, "STEPS", 1)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    tracemalloc.start()
    quality_model.fit_quality(docs, docs.select("doc_id"), 0.5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3.2 * 8 * quality_model.N_FEATURES * 8000
