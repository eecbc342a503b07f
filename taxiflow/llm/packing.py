"""Packing of tokenised documents into sequences of fixed capacity by bin completion.

Pieces of equal length are interchangeable, so the search runs on the number of
pieces per length: a table of at most ``capacity`` rows, however many documents
there are. It takes the longest piece left, enumerates the undominated fillings of
the space beside it, and repeats the best one as often as the counts allow. The
resulting plan is again bounded by the capacity, and every piece finds its own
place in it from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.storage import stored
from taxiflow.llm.token_ids import rank_encoding, read_definition

CAPACITY = 2048
END_ID = 0
FILLING_STEPS = 500
PLAN_STEPS = 4_000
WASTE_ALLOWANCES = (0, 1, 2, 4, 8)

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def fillings(left: np.ndarray, space: int, waste: int = 0) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``space`` with the lengths that are left, least waste first.

    The first is the best fit, the longest length that fits taken again and again.
    Others are looked for until one leaves no more than ``waste`` empty. A filling
    is dominated when a longer piece that is left over could stand in for one of its
    own. ``FILLING_STEPS`` bounds how long better ones are looked for. All pieces of a
    length are taken in one step, so the depth follows the distinct lengths.
    """
    left, found, steps = left.copy(), [], 0

    def longest(limit: int) -> int:
        return int(np.flatnonzero(left[:limit + 1]).max(initial=0))

    def extend(chosen: tuple[int, ...], room: int, limit: int) -> None:
        nonlocal steps
        steps += 1
        if not longest(room):
            if not any(left[c + 1:c + room + 1].any() for c in set(chosen)):
                found.append((room, chosen))
            return
        length = longest(min(room, limit))
        while length:
            for n in range(min(int(left[length]), room // length), 0, -1):
                if found and (found[-1][0] <= waste or steps > FILLING_STEPS):
                    return
                left[length] -= n
                extend(chosen + (length,) * n, room - n * length, length - 1)
                left[length] += n
            length = longest(length - 1)

    extend((), space, space)
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def completion_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for ``counts[length]`` pieces of each length, as ``(repeats, lengths)``, as few as can be found.

    The search starts anew for each allowance of ``WASTE_ALLOWANCES`` until a plan
    meets the lower bound: the sequences that all tokens fill, or one for every
    piece above half the capacity. Fillings that may leave some tokens empty save
    short pieces for the sequences that need them.
    """
    lengths = np.arange(counts.size)
    bound = max(-(-int(counts @ lengths) // capacity), int(counts[capacity // 2 + 1:].sum()))
    best, fewest = [], None
    for allowance in WASTE_ALLOWANCES:
        plan = _branch_and_bound(counts, capacity, bound, allowance, fewest)
        if plan:
            best, fewest = plan, sum(repeats for repeats, _ in plan)
        if fewest in (None, bound):
            break
    return best


def _branch_and_bound(counts: np.ndarray, capacity: int, bound: int, allowance: int,
                      fewest: int | None) -> list[tuple[int, tuple[int, ...]]]:
    """The best plan with less than ``fewest`` sequences, or none.

    Every step completes a sequence around the longest piece left and repeats it as
    often as the counts allow. The first descent takes the best fillings and is the
    incumbent; others are tried until a plan meets the lower bound, or for
    ``PLAN_STEPS`` steps. A branch ends when its sequences and the tokens still left
    cannot beat the incumbent.
    """
    left = counts.astype(np.int64).copy()
    lengths = np.arange(left.size)
    best, path, used, steps = [], [], 0, 0

    def options() -> Iterator[tuple[int, ...]]:
        first = int(np.flatnonzero(left).max())
        open_sequences = max(bound - used, 1)
        share = max(open_sequences * capacity - int(left @ lengths), 0) // open_sequences
        left[first] -= 1
        ways = fillings(left, capacity - first, share + allowance)
        left[first] += 1
        return iter([(first, *way) for way in ways])

    def put(repeats: int, filling: tuple[int, ...]) -> None:
        for length, n in Counter(filling).items():
            left[length] -= repeats * n

    stack = [options()] if left.any() else []
    while stack and (fewest is None or (fewest > bound and steps < PLAN_STEPS)):
        steps += 1
        filling = next(stack[-1], None)
        if filling is None:
            stack.pop()
            if path:
                repeats, last = path.pop()
                put(-repeats, last)
                used -= repeats
            continue
        repeats = min(int(left[length]) // n for length, n in Counter(filling).items())
        put(repeats, filling)
        path.append((repeats, filling))
        used += repeats
        if not left.any() and (fewest is None or used < fewest):
            best, fewest = list(path), used
        if left.any() and (fewest is None or used - (-int(left @ lengths) // capacity) < fewest):
            stack.append(options())
        else:
            path.pop()
            put(-repeats, filling)
            used -= repeats
    return best


def _slots(plan: list[tuple[int, tuple[int, ...]]], size: int) -> dict[str, np.ndarray]:
    """For runs of equal lengths in the plan: which ranks of that length they take, and where they go."""
    rows, taken, sequence = [], np.zeros(size, np.int64), 0
    for repeats, filling in plan:
        offset = 0
        for length, n in Counter(filling).items():
            rows.append((length, int(taken[length]), n, sequence, offset))
            taken[length] += repeats * n
            offset += n * length
        sequence += repeats
    return dict(zip(("length", "first", "n", "sequence", "offset"), np.array(sorted(rows), np.int64).reshape(-1, 5).T))


def _placed(slots: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = slots["length"] << 48 | slots["first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            own = np.searchsorted(keys, length << 48 | rank, "right") - 1
            turn = rank - slots["first"][own]
            sequence = slots["sequence"][own] + turn // slots["n"][own]
            offset = slots["offset"][own] + turn % slots["n"][own] * length
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def _cut(ranks: bytes, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode each text, end it with ``END_ID`` and cut it into pieces, of which only the first may be short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), END_ID).astype("<u4")
                cuts = [0, *range(ids.size % capacity or capacity, ids.size + 1, capacity)] if ids.size > capacity else [0, ids.size]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(next(columns), pa.int64()), pa.array(next(columns), pa.int32()),
                                                  *(pa.array(c, pa.int64()) for c in columns)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def packed_sequences(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as can be found.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and gives the
    end id alone. ``ranks_path`` names a byte-level vocabulary as ranks. Returns a
    row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than a sequence are cut. Rows that repeat a ``doc_id``
    are packed each, other columns are ignored, and no documents give no pieces.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    pieces = stored(texts.mapInArrow(_cut(read_definition(ranks_path), capacity), _PIECE), "pieces")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    per_bucket = stored(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_bucket.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("inside", inside).join(starts, ["length", "bucket"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("inside") + F.col("before")).alias("rank"))
    slots = _slots(completion_plan(counts, capacity), capacity + 1)
    return ranked.mapInArrow(_placed(slots), f"{_PIECE}, sequence_id bigint, offset bigint")
