"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of fixed size. Sorting the blocks gives every
distinct one an integer name; adjacent names are then paired and the pairs named
in the same way, level by level, until one name is left per document. Two
documents share their last level and name exactly when their texts are equal, so
no comparison rests on a digest.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.storage import numbered, stored

BLOCK_BYTES = 4096

_PLACE = [pa.field("row", pa.int64()), pa.field("pos", pa.int64()), pa.field("n", pa.int64())]
_FIRST = [*_PLACE, pa.field("doc_id", pa.int64()), pa.field("text_sha256", pa.string())]
_PLACE_DDL = "row bigint, pos bigint, n bigint"
_FIRST_DDL = f"{_PLACE_DDL}, doc_id bigint, text_sha256 string"


def _task_base() -> int:
    return TaskContext.get().partitionId() << 40


def _gathered(keys: dict[str, pa.Array], places: pa.StructArray) -> pa.RecordBatch:
    """One row per distinct key with the places where it occurs in the batch.

    A block shared by very many documents thus travels once per batch, not once
    per document.
    """
    where = defaultdict(list)
    for i, key in enumerate(zip(*(k.to_pylist() for k in keys.values()))):
        where[key].append(i)
    firsts = pa.array([w[0] for w in where.values()], pa.int64())
    ends = np.cumsum([0, *map(len, where.values())]).astype(np.int32)
    order = pa.array(list(chain.from_iterable(where.values())), pa.int64())
    lists = pa.ListArray.from_arrays(pa.array(ends), places.take(order))
    return pa.RecordBatch.from_arrays([*(k.take(firsts) for k in keys.values()), lists], [*keys, "places"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each text; the document's id and digest go with its first block."""
    for batch in batches:
        blocks, places = [], []
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
            n = max(1, -(-len(text) // BLOCK_BYTES))
            blocks += [text[i * BLOCK_BYTES:(i + 1) * BLOCK_BYTES] for i in range(n)]
            places.append((row, 0, n, doc_id, hashlib.sha256(text).hexdigest()))
            places += [(row, i, n, None, None) for i in range(1, n)]
        columns = [pa.array(c, f.type) for c, f in zip(zip(*places), _FIRST)]
        if places:
            yield _gathered({"block": pa.array(blocks, pa.binary())}, pa.StructArray.from_arrays(columns, fields=_FIRST))


def _pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = pa.StructArray.from_arrays([batch.column(f.name) for f in _PLACE], fields=_PLACE)
        yield _gathered({"a": batch.column("a"), "b": batch.column("b")}, places)


def _number(keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the distinct keys of a sorted partition, and return a row per place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = _task_base() - 1, None
        for batch in batches:
            names = []
            for key in zip(*(batch.column(k).to_pylist() for k in keys)):
                name, last = name + (key != last), key
                names.append(name)
            lists = batch.column("places")
            places = lists.flatten()
            own = np.repeat(np.array(names, np.int64), lists.value_lengths().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*places.flatten(), pa.array(own)],
                                             [*(f.name for f in places.type), "name"])
    return run


def _named(gathered: DataFrame, keys: list[str], places: str) -> DataFrame:
    """Sort equal keys together and give each an integer name, unique over all partitions."""
    ordered = gathered.repartition(*keys).sortWithinPartitions(*keys)
    return stored(ordered.mapInArrow(_number(keys), f"{places}, name bigint"), "block-names")


def text_identities(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(row, doc_id, text)``: ``row, doc_id, text_sha256, level, name``.

    ``(level, name)`` is equal for two rows exactly when their texts are; a null
    text counts as empty. ``row`` tells rows apart that repeat a ``doc_id``.
    """
    texts = docs.select("row", F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = texts.mapInArrow(_cut, f"block binary, places array<struct<{_FIRST_DDL}>>")
    first = names = _named(blocks, ["block"], _FIRST_DDL)
    level, ends = 0, []
    while True:
        ends.append(names.filter("n = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = names.filter("n > 1")
        if rest.isEmpty():
            break
        pairs = (rest.groupBy("row", F.expr("pos div 2").alias("pos"), F.expr("(n + 1) div 2").alias("n"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")))
        gathered = pairs.mapInArrow(_pair, f"a bigint, b bigint, places array<struct<{_PLACE_DDL}>>")
        names = _named(gathered, ["a", "b"], _PLACE_DDL)
        level += 1
    last = ends[0]
    for more in ends[1:]:
        last = last.unionByName(more)
    return first.filter("pos = 0").select("row", "doc_id", "text_sha256").join(last, "row")


def _decided(docs: DataFrame) -> DataFrame:
    """The columns of :func:`exact_duplicates` for every row of ``docs(row, doc_id, text)``, after its ``row``."""
    rows = stored(text_identities(docs), "text-identities")
    copies = stored(rows.groupBy("level", "name")
                    .agg(F.max(F.struct(F.coalesce("doc_id", F.lit(-1 << 63)), "row")).alias("keep"), F.count("*").alias("size"))
                    .filter("size > 1").select("level", "name", F.col("keep.row").alias("keep_row"),
                                               F.col("keep.col1").alias("keep_id"), "size"), "copies")
    return (rows.join(copies, ["level", "name"], "left")
            .select("row", "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), "text_sha256"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by equal text; the largest ``doc_id`` stays.

    Returns a row per input row, dropped ones too: ``doc_id, keep_id, group_size,
    kept, text_sha256``. Texts are compared whole and unchanged, a null text as an
    empty one. Rows that repeat a ``doc_id`` are rows of their own, of which one is
    kept at most per text. Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    return _decided(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")).drop("row")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    rows = numbered(docs)
    kept = _decided(rows.select("row", "document.doc_id", "document.text")).filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("document.*")
