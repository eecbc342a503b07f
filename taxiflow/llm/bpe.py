"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens of running text are tokens themselves. A minimal perfect hash
finds those in one probe each, for all new pre-tokens of a batch at once. The
others are merged byte by byte: a heap over linked pieces always joins the pair of
lowest rank next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.token_ids import GROUP_CHARS, SPLIT_PATTERN, read_definition, text_chunks, vocabulary_ranks

KNOWN_PRETOKENS = 300_000
KEYS_PER_BUCKET = 4

_CODECS: dict[bytes, "BytePairCodec"] = {}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _slots(hashes: np.ndarray, shift: np.ndarray | int, n: int) -> np.ndarray:
    moved = (hashes + np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return ((moved >> np.uint64(32)) % np.uint64(n)).astype(np.int64)


class PerfectHash:
    """Maps each of ``n`` keys to its own slot below ``n``; keys are compared, so strangers are told apart.

    Keys are hashed into small buckets. Buckets are placed from the largest to the
    smallest, each with the first shift that sends its keys to free slots; a bucket
    of one key names its slot directly, as a negative shift.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // KEYS_PER_BUCKET)
        hashes = _hashes(keys)
        own = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(own, kind="stable")
        groups = np.split(order, np.searchsorted(own[order], np.arange(1, self.buckets)))
        self.shifts, place = np.zeros(self.buckets, np.int64), np.full(self.size, -1)
        tried = np.arange(256)[:, None]
        groups = sorted((g for g in groups if g.size), key=lambda g: -g.size)
        for group in groups:
            if group.size == 1:
                continue
            first = 0
            while True:
                slots = _slots(hashes[group][None, :], tried + first, self.size)
                free = (place[slots] < 0).all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if free.any():
                    break
                first += len(tried)
            at = int(free.argmax())
            place[slots[at]] = group
            self.shifts[own[group[0]]] = first + at
        singles = [g[0] for g in groups if g.size == 1]
        holes = np.flatnonzero(place < 0)
        place[holes] = singles
        self.shifts[own[singles]] = -1 - holes
        self.order = place
        self.keys = [keys[i] for i in place]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The position of each key in the list the hash was built from, or -1."""
        if not keys or not self.size:
            return np.full(len(keys), -1)
        hashes = _hashes(keys)
        shift = self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        slots = np.where(shift < 0, -1 - shift, _slots(hashes, np.maximum(shift, 0), self.size))
        same = np.fromiter((self.keys[s] == k for s, k in zip(slots.tolist(), keys)), bool, len(keys))
        return np.where(same, self.order[slots], -1)


def merged(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of ``piece``: adjacent pieces are joined lowest rank first, leftmost on ties."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, i, i + 1, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, left, middle, right = heappop(heap)
        if end[left] != middle or middle >= size or end[middle] != right:
            continue
        end[left], end[middle] = right, 0
        if right < size:
            before[right] = left
            if (rank := ranks.get(piece[left:end[right]])) is not None:
                heappush(heap, (rank, left, right, end[right]))
        if left and (rank := ranks.get(piece[before[left]:right])) is not None:
            heappush(heap, (rank, before[left], left, right))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return tuple(ids)


class BytePairCodec:
    """Encodes texts to token ids and back, without special tokens."""

    def __init__(self, definition: bytes):
        self._ranks = vocabulary_ranks(definition)
        tokens = list(self._ranks)
        self._ids = np.array(list(self._ranks.values()))
        self._whole = PerfectHash(tokens)
        self._tokens = dict(zip(self._ranks.values(), tokens))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def _learn(self, pretokens: set[str]) -> None:
        new = pretokens.difference(self._known)
        if len(self._known) + len(new) > KNOWN_PRETOKENS:
            self._known.clear()
            new = pretokens
        pieces = [p.encode() for p in new]
        found = self._whole.find(pieces)
        ids = self._ids[found].tolist()
        self._known.update((p, (i,) if at >= 0 else merged(piece, self._ranks))
                           for p, piece, at, i in zip(new, pieces, found.tolist(), ids))

    def encode_group(self, texts: list[str]) -> list[list[int]]:
        pretokens = [self._split(text) for text in texts]
        self._learn(set().union(*pretokens))
        return [list(chain.from_iterable(map(self._known.__getitem__, p))) for p in pretokens]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.encode_group([chunk])[0] for chunk in text_chunks(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def byte_pair_codec(definition: bytes) -> BytePairCodec:
    """The codec of a rank file's content, built once per Python worker."""
    if definition not in _CODECS:
        _CODECS.clear()
        _CODECS[definition] = BytePairCodec(definition)
    return _CODECS[definition]


def _groups(texts: list[str]) -> Iterator[tuple[list[str], bool]]:
    """Texts of about ``GROUP_CHARS`` together; a longer text comes alone, in chunks, the last one marked."""
    group, size = [], 0
    for text in texts:
        if len(text) > GROUP_CHARS:
            if group:
                yield group, True
            chunks = list(text_chunks(text))
            for chunk in chunks[:-1]:
                yield [chunk], False
            yield [chunks[-1]], True
            group, size = [], 0
            continue
        group.append(text)
        size += len(text)
        if size > GROUP_CHARS:
            yield group, True
            group, size = [], 0
    if group:
        yield group, True


def _digests(definition: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pair_codec(definition)
        decimals = list(map(str, range(max(codec._tokens, default=0) + 1)))
        for batch in batches:
            rows, n, ids_digest, text_digest = [], 0, hashlib.sha256(), hashlib.sha256()
            for group, ended in _groups([t or "" for t in batch.column("text").to_pylist()]):
                for ids in codec.encode_group(group):
                    ids_digest.update((("," if n and ids else "") + ",".join(map(decimals.__getitem__, ids))).encode())
                    text_digest.update(codec.decode(ids))
                    n += len(ids)
                    if ended:
                        rows.append((n, ids_digest.hexdigest(), text_digest.hexdigest()))
                        n, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()
            counts, ids_hex, text_hex = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(text_hex, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _ids(definition: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pair_codec(definition)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs(doc_id, text)``; a null text has none."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _ids(read_definition(ranks_path)), "doc_id bigint, ids array<int>")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode its ids again, keeping digests of both.

    Returns a row per row of ``docs(doc_id, text)``: ``doc_id, n_tokens, ids_sha256``
    (of the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    bytes). A null text counts as empty, other columns are ignored, repeated rows
    are encoded each, and an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _digests(read_definition(ranks_path)),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
