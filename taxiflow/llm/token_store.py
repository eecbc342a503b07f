"""Token ids on disk in patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK`` values. A block keeps its smallest id once and
packs the differences at the bit width that ``PACKED_PERCENT`` of them need; the
few larger ones are patched in from an exception list. Blocks are joined into
segments of whole documents, and an index holds where each block of a segment
starts. Segments are the rows of Parquet files: these can lie in any store that
Spark writes to, appear only when complete, and stay in ascending document order.

Layout of a block: smallest id (4 bytes), bit width (2), number of exceptions (2),
``BLOCK * width / 8`` packed bytes, exception positions (2 each), exception values
(4 each). Numbers are little-endian. Value ``i`` of a block lies in lane ``i % 32``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxiflow.llm.token_ids import read_definition, word_encoder

BLOCK = 1024
LANES = 32
PACKED_PERCENT = 98
SEGMENT_IDS = 1 << 16

_HEAD = np.dtype([("least", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
_SEGMENT = ("part int, segment int, doc_ids array<bigint>, lengths array<bigint>, "
            "block_starts array<int>, payload binary")


def pack_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids`` and the byte at which each starts."""
    padded = np.r_[ids, np.repeat(ids[-1:], -ids.size % BLOCK)].astype(np.uint32).reshape(-1, BLOCK)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    common = np.partition(rest, BLOCK * PACKED_PERCENT // 100 - 1, axis=1)[:, BLOCK * PACKED_PERCENT // 100 - 1]
    widths = np.where(common > 0, np.floor(np.log2(np.maximum(common, 1))) + 1, 0).astype(np.int64)
    packed: list[bytes] = [b""] * len(padded)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        values = (rest[own] & np.uint32((1 << width) - 1)).reshape(len(own), BLOCK // LANES, LANES)
        words = np.zeros((len(own), width * BLOCK // LANES // 32, LANES), np.uint32)
        for i in range(BLOCK // LANES if width else 0):
            word, shift = divmod(i * width, 32)
            words[:, word] |= values[:, i] << np.uint32(shift)
            if shift + width > 32:
                words[:, word + 1] |= values[:, i] >> np.uint32(32 - shift)
        for i, block in zip(own.tolist(), words.astype("<u4")):
            packed[i] = block.tobytes()
    blocks = []
    for i, over in enumerate(rest >> widths.astype(np.uint32)[:, None] if len(padded) else []):
        at = np.flatnonzero(over)
        head = np.array((least[i], widths[i], at.size), _HEAD)
        blocks.append(head.tobytes() + packed[i] + at.astype("<u2").tobytes() + rest[i, at].astype("<u4").tobytes())
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].astype(np.int32)


def unpack_ids(payload: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` ids of packed blocks."""
    heads = np.array([np.frombuffer(payload, _HEAD, 1, s)[0] for s in starts.tolist()], _HEAD)
    ids = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        own, n = np.flatnonzero(heads["width"] == width), width * BLOCK // 32
        words = np.stack([np.frombuffer(payload, "<u4", n, s + _HEAD.itemsize) for s in starts[own].tolist()])
        words = words.reshape(len(own), -1, LANES)
        values = np.zeros((len(own), BLOCK // LANES, LANES), np.uint32)
        for i in range(BLOCK // LANES if width else 0):
            word, shift = divmod(i * width, 32)
            values[:, i] = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                values[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
        ids[own] = values.reshape(len(own), BLOCK) & np.uint32((1 << width) - 1)
    for i in np.flatnonzero(heads["exceptions"]).tolist():
        n, at = int(heads["exceptions"][i]), int(starts[i]) + _HEAD.itemsize + int(heads["width"][i]) * BLOCK // 8
        ids[i, np.frombuffer(payload, "<u2", n, at)] = np.frombuffer(payload, "<u4", n, at + 2 * n)
    return (ids + heads["least"][:, None]).ravel()[:size]


def _segments(definition: bytes, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode sorted documents and pack them into segments of whole documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = word_encoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()

        def closed(docs: list[int], ids: list[bytes]) -> pa.RecordBatch:
            payload, starts = pack_ids(np.frombuffer(b"".join(ids), "<u4"))
            row = {"part": part, "segment": segment, "doc_ids": docs, "lengths": [len(i) // 4 for i in ids],
                   "block_starts": starts, "payload": payload}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int32())), ("payload", pa.binary())]))

        docs, ids, size = [], [], 0
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                docs.append(doc_id)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= SEGMENT_IDS:
                    yield closed(docs, ids)
                    docs, ids, size, segment = [], [], 0, segment + 1
        if docs:
            yield closed(docs, ids)
    return run


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"])
            ends = np.cumsum(lengths)
            ids = unpack_ids(row["payload"], np.array(row["block_starts"]), int(ends[-1])).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["segment"]] * len(ends), pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["part", "segment", "doc_id", "before", "n_tokens", "ids_crc32"])


def write_token_store(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text of ``docs(doc_id, text)``, end it with ``end_id`` and write the ids to ``path``.

    Documents are stored in ascending ``doc_id``, rows that repeat one next to each
    other. A null text counts as empty and stores the end id alone. Other columns
    are ignored; an empty table writes an empty store.
    """
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_segments(read_definition(tokenizer_path), end_id), _SEGMENT).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it. It is summed up in two
    steps, over the parts of the store and over the segments of each part.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    index = segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    parts = index.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before_segment = F.coalesce(F.sum("n").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (index.withColumn("inner", before_segment).join(parts.select("part", before_part.alias("outer")), "part")
              .select("part", "segment", (F.col("inner") + F.col("outer")).alias("first")))
    documents = segments.mapInArrow(
        _documents, "part int, segment int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
