"""Tokenisation, packing and the token store against the tokenizer libraries."""

import hashlib
import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxiflow.llm.bpe import PerfectHash, byte_pair_codec, encoded, round_trip_digests
from taxiflow.llm.packing import completion_plan, packed_sequences
from taxiflow.llm.token_ids import rank_encoding, read_definition, vocabulary_ranks, word_encoder
from taxiflow.llm.token_store import pack_ids, read_token_store, unpack_ids, write_token_store

FOLDER = os.environ["TOKENIZER_DIR"]
MULTI = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
#: Made up for the tests.
TEXTS = [None, "", " ", "It's the 42nd  test.\n\n ok", "<|endoftext|> naïve É é", "中文 字符。 🏽👍", "a\x1cb 　x", "ΑΣ, b.,", "zq" * 3000,
         "the and of " * 5000, "Re."]


@cache
def _tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _docs(spark):
    return spark.createDataFrame([(i * 3, t, 0, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, piece int, start int")


def test_perfect_hash_has_a_slot_for_each_key():
    tokens = list(vocabulary_ranks(read_definition(MULTI)))
    hashed = PerfectHash(tokens)
    assert (hashed.find(tokens) == np.arange(len(tokens))).all()
    assert (hashed.find([b"no such token here", b"\xff\xfe\xfd"]) == -1).all()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_codecs_equal_the_libraries(text):
    codec, ranks = byte_pair_codec(read_definition(MULTI)), rank_encoding(read_definition(MULTI))
    assert codec.encode(text) == ranks.encode_ordinary(text)
    assert codec.decode(codec.encode(text)).decode() == text
    ids = np.frombuffer(next(word_encoder(read_definition(WORDS)).encode([text])), "<u4").tolist()
    assert ids == _tokenizer(WORDS).encode(text, add_special_tokens=False).ids


def test_round_trip_digests(spark):
    ranks = rank_encoding(read_definition(MULTI))
    rows = {r.doc_id: r for r in round_trip_digests(_docs(spark), MULTI).collect()}
    ids = {r.doc_id: r.ids for r in encoded(_docs(spark), MULTI).collect()}
    for i, text in enumerate(TEXTS):
        want, row = ranks.encode_ordinary(text or ""), rows[i * 3]
        assert row.n_tokens == len(want) and ids[i * 3] == want
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_keeps_every_token_once(spark):
    whole = _tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = packed_sequences(_docs(spark), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i * 3].sort_values("piece")
        assert own.length.sum() == ids.size and (own.start == own.length.cumsum() - own.length).all()
        assert (own.length[1:] == 2048).all() and (ids.size > 2048 or len(own) == 1)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    lengths = rows.groupby("sequence_id").length
    assert (lengths.sum() <= 2048).all() and (rows.offset == lengths.cumsum() - rows.length).all()
    assert lengths.ngroups == -(-rows.length.sum() // 2048)


def test_packing_of_many_empty_texts(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")
    rows = packed_sequences(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).toPandas()
    assert len(rows) == 3000 and sorted(rows.groupby("sequence_id").length.sum()) == [952, 2048]
    assert not rows.duplicated(["sequence_id", "offset"]).any()


def test_repeated_rows_and_null_ids_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    rows = packed_sequences(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 1, 1] and len({(r.sequence_id, r.offset) for r in rows}) == 4


@pytest.mark.parametrize("lengths, capacity, sequences", [
    ([6, 5, 5, 4], 10, 2), ([7, 6, 5, 4, 4, 3, 1], 10, 3), ([6, 6, 6], 10, 3), ([], 10, 0), ([5, 5, 5, 4, 4, 4, 3, 3, 3], 12, 3)])
def test_plan_needs_the_fewest_sequences(lengths, capacity, sequences):
    counts = np.bincount(lengths, minlength=capacity + 1)
    plan = completion_plan(counts, capacity)
    assert sum(n for n, _ in plan) == sequences and all(sum(f) <= capacity for _, f in plan)
    assert sorted(length for n, f in plan for length in f * n) == sorted(lengths)


@pytest.mark.parametrize("size, top", [(1, 1), (1023, 2), (1024, 300), (5000, 50_000), (3000, 2**32 - 1)])
def test_blocks_unpack_to_the_same_ids(size, top):
    ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint64).astype(np.uint32)
    ids[::97] = top
    payload, starts = pack_ids(ids)
    assert (unpack_ids(payload, starts, size) == ids).all()


def test_token_store_round_trip(spark, tmp_path):
    whole = _tokenizer(WORDS)
    write_token_store(_docs(spark), WORDS, 2, str(tmp_path / "store"))
    rows, start = sorted(read_token_store(spark, str(tmp_path / "store")).collect()), 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, ids.size, zlib.crc32(ids.tobytes()))
        start += ids.size
    write_token_store(_docs(spark).where("false"), WORDS, 2, str(tmp_path / "none"))
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_of_many_mixed_lengths_meets_the_lower_bound(seed):
    """Few short pieces among many that fit badly with each other: the short ones must last to the end."""
    rng = np.random.default_rng(seed)
    lengths = np.r_[rng.integers(341, 513, 400), rng.integers(1025, 1700, 100), rng.integers(5, 340, 300)]
    plan = completion_plan(np.bincount(lengths, minlength=2049), 2048)
    assert sum(n for n, _ in plan) == -(-lengths.sum() // 2048)
    assert sorted(length for n, f in plan for length in f * n) == sorted(lengths)
