"""Duplicate search against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from taxiflow.llm import near_dedup, vector_graph
from taxiflow.llm.components import connected_components
from taxiflow.llm.exact_dedup import BLOCK_BYTES, exact_duplicates, without_copies
from taxiflow.llm.near_dedup import near_duplicates, without_near_copies
from taxiflow.llm.shingles import BATCH_BYTES, small_batches
from taxiflow.llm.vector_graph import near_duplicate_vectors

DOCS = "doc_id bigint, text string, row string, name bigint, places int"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], DOCS)


def test_exact_duplicates(spark):
    long = "abcdefgh" * BLOCK_BYTES
    texts = ["a", None, "", "a", "A", long, long + "x", long, "é" * 5000, "é" * 5000, "a ", long[:BLOCK_BYTES], "a"]
    rows = {r.doc_id: r for r in exact_duplicates(_docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
        assert rows[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert without_copies(_docs(spark, texts)).count() == len({t or "" for t in texts})


def test_exact_duplicates_of_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "doc_id bigint, text string")
    rows = exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.kept) for r in rows) == [(1, True), (2, False), (2, True)]
    assert exact_duplicates(docs.where("false")).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _smallest_reachable(n, linked):
    reach = list(range(n))
    while True:
        new = [min([reach[i], *(reach[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == reach:
            return reach
        reach = new


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d", "x" * 300_000]
    for _ in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 40, 200]))]
        for _ in range(6):
            words = [w if draw.random() > 0.004 else "changed" for w in words]
            texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    reach = _smallest_reachable(len(texts), linked)
    rows = {r.doc_id: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == reach
    assert without_near_copies(_docs(spark, texts)).count() == len(set(reach))
    assert near_duplicates(_docs(spark, texts).where("false")).count() == 0


def test_near_duplicates_in_groups_of_several_blocks(spark, monkeypatch):
    """Copies of one text that are alike only through it, beside texts that meet them without being alike."""
    monkeypatch.setattr(near_dedup, "GROUP_BLOCK", 4)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(200)]

    def changed(words, n):
        at = draw.randrange(len(words) - n)
        return words[:at] + [f"new{draw.random()}" for _ in range(n)] + words[at + n:]

    cousin = changed(base, 22)
    texts = [" ".join(words) for words in
             [changed(base, 10) for _ in range(20)] + [base] + [changed(base, 24) for _ in range(12)]
             + [changed(cousin, 6) for _ in range(14)] + [cousin]]
    sets = [_shingles(t) for t in texts]
    reach = _smallest_reachable(len(texts), lambda i, j: 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    assert 3 < len(set(reach)) < len(texts) - 20
    rows = {r.doc_id: r.component_id for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == reach


def test_near_duplicates_send_no_table_through_the_driver(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:k] + ["x"] + words[k + 1:]) for k in range(0, 100, 5)] + ["another text"]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        assert without_near_copies(_docs(spark, texts)).count() == 2
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_texts_are_hashed_in_small_batches():
    texts = ["a" * (BATCH_BYTES // 4)] * 9 + [None, "", "b" * (2 * BATCH_BYTES), "c"]
    parts = list(small_batches([pa.RecordBatch.from_pydict({"text": texts}), pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})]))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    sizes = [[len(t or "") for t in part.column("text").to_pylist()] for part in parts]
    assert all(sum(own) - max(own) <= BATCH_BYTES for own in sizes)


def test_near_duplicates_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (None, "c d"), (8, "e f"), (8, "e f")], "doc_id bigint, text string")
    rows = sorted((r.component_id or 0, r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [(0, 0, True), (7, 0, False), (7, 7, True), (8, 8, True), (8, 8, True)]


def test_components_of_a_long_chain(spark):
    ids = random.Random(1).sample(range(1000), 60)
    links = [(a, b) for a, b in zip(ids, ids[1:])] + [(5000, 5000), (2000, 3000), (2000, 3000)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()}
    assert found == {**{i: min(ids) for i in ids if i != min(ids)}, 3000: 2000}


def test_near_duplicate_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(60, 16))
    vectors = [(b + random_.normal(size=16) * s).tolist() for b in base for s in (0, 0, 0.05, 0.3)]
    rows = [(i, v, i % 3 if i % 17 else None) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [], [1e308] * 16, [1.0] * 16, [1e-308] * 16]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)]
    unit = [None] * len(rows)
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            a = np.array(v) / np.abs(v).max()
            unit[i] = a / np.linalg.norm(a)
    linked = lambda i, j: (i != j and unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2]
                           and unit[i] @ unit[j] >= 0.93)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(rows))] == [sum(linked(i, j) for j in range(len(rows))) for i in range(len(rows))]
    assert [got[i].component_id for i in range(len(rows))] == _smallest_reachable(len(rows), linked)
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_repeated_rows_and_null_ids_are_decided_one_by_one(spark):
    words = " ".join(f"w{i}" for i in range(200))
    rows = [(5, "a", "x"), (5, "a", "x"), (None, "b", "x"), (None, "b", "y"), (None, "c", "x"), (7, "a", "x"), (8, words, "x"),
            (8, words, "x"), (None, words + " more", "x"), (6, words + " end", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = sorted(map(tuple, without_copies(docs).select("doc_id", "text").collect()), key=key)
    assert found == sorted([(7, "a"), (None, "b"), (None, "c"), (8, words), (None, words + " more"), (6, words + " end")], key=key)
    found = sorted(map(tuple, without_near_copies(docs).select("doc_id", "text").collect()), key=key)
    assert found == sorted([(5, "a"), (None, "b"), (None, "c"), (6, words + " end")], key=key)


def test_near_copies_leave_the_training_data_from_a_similarity_of_four_fifths(spark):
    import corpus_pipeline
    words = [f"w{i}" for i in range(104)]
    docs = _docs(spark, [" ".join(words), " ".join(words[:94] + [f"v{i}" for i in range(10)]), " ".join(words[:80] + ["x"] * 24)])
    assert sorted(r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == [0, 2]
    assert without_near_copies(docs, similar_percent=85).count() == 3


def test_every_link_between_vectors_counts_for_both(spark):
    """Many vectors in few tight groups, in several blocks of one shard."""
    random_ = np.random.default_rng(4)
    base = random_.normal(size=(700, 64))
    vectors = np.repeat(base, 4, axis=0) + random_.normal(size=(2800, 64)) * 0.19
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert linked.any() and [got[i] for i in range(len(vectors))] == linked.sum(axis=1).tolist()


def test_vectors_of_a_divided_label_share_shards_with_their_links(spark, monkeypatch):
    """Small shards, so that a label has as many pivots as in a large table."""
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 20)
    random_ = np.random.default_rng(6)
    vectors = np.repeat(random_.normal(size=(3000, 64)), 2, axis=0) + random_.normal(size=(6000, 64)) * 0.24
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = int((unit @ unit.T >= 0.93).sum()) - len(unit)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>, label int")
    found = near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0]
    print("links", links, "found", found)
    assert links > 1000 and 0.98 * links <= found <= links


def test_table_keys_are_shuffled_once_for_each_column_added(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: df)
    found = near_dedup._with_hubs(spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 3)], "key bigint, id bigint"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1), (1, 2, 1)]
