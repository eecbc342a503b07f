"""Hard negatives for contrastive training, found by angular triangle filtering.

Vectors are turned into integers, so that scores (inner products) are exact. For every
vector the norm and the angles to a few reference directions are stored. The angle
between two vectors is at least the difference of their angles to a reference and at
most the sum. Times both norms, its cosine gives bounds on the score, widened by more
than the rounding of the angles. Only vectors whose bounds overlap a wanted window of
scores are scored.

Anchors meet all vectors in blocks: a task holds one block of either side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.storage import stored

STEPS_PER_UNIT = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95
REFERENCES = 16
ANCHOR_BLOCK = 8192
VECTOR_BLOCK = 8192
ANGLE_SLACK = 1e-6
LARGEST_NORM = 2.0**31
EXACT_NORM = 2.0**26

_VECTOR = "vec_id bigint, label string, size bigint, vector binary, norm double, angles binary"


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer vectors with their norms; rows without a label or with a component that is no number are left out."""
    for batch in batches:
        rows = []
        for vec_id, label, values in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
            if vec_id is None or label is None or not values or None in values:
                continue
            vector = np.floor(STEPS_PER_UNIT * np.array(values, np.float64))
            largest = np.abs(vector).max()
            if largest < LARGEST_NORM and np.linalg.norm(vector) < LARGEST_NORM:
                rows.append((vec_id, label, vector.size, vector.astype(np.int64).tobytes(), float(np.linalg.norm(vector))))
        columns = zip(*rows) if rows else ((),) * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["vec_id", "label", "size", "vector", "norm"])


def _references(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors of up to ``REFERENCES`` rows, by the number of components."""
    found: dict[int, list[np.ndarray]] = {}
    for size, vector, norm in vectors.filter("norm > 0").orderBy(F.xxhash64("vec_id"), "vec_id").select("size", "vector", "norm").limit(REFERENCES).collect():
        found.setdefault(size, []).append(np.frombuffer(vector, np.int64) / norm)
    return {size: np.stack(own) for size, own in found.items()}


def _with_angles(references: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each vector's angles to the references of its size; a zero vector has a right angle to all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = []
            for size, vector, norm in zip(*(batch.column(c).to_pylist() for c in ("size", "vector", "norm"))):
                own = references.get(size, np.empty((0, size)))
                angles.append(np.arccos(np.clip(own @ np.frombuffer(vector, np.int64) / max(norm, 1.0), -1, 1)).tobytes())
            yield batch.append_column("angles", pa.array(angles, pa.binary()))
    return run


class _Block:
    """The vectors of one block, and exact scores of those whose bounds overlap a window."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.norms = rows.column("vec_id").to_numpy(), rows.column("norm").to_numpy()
        self.labels = np.array(rows.column("label").to_pylist(), object)
        self.vectors = np.stack([np.frombuffer(v, np.int64) for v in rows.column("vector").to_pylist()])
        self.angles = np.stack([np.frombuffer(v) for v in rows.column("angles").to_pylist()])
        if self.norms.max(initial=0) < EXACT_NORM:  # products then stay below 2 ** 53, which doubles hold exactly
            self.vectors = self.vectors.astype(np.float64)

    def bounds(self, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each vector can have with the one of this norm and angles."""
        apart, sums = np.abs(self.angles - angles), self.angles + angles
        least = apart.max(axis=1, initial=0.0) - ANGLE_SLACK
        most = np.minimum(sums, 2 * np.pi - sums).min(axis=1, initial=np.pi) + ANGLE_SLACK
        product, slack = self.norms * norm, 1 + self.norms * norm * 1e-9
        return product * np.cos(np.minimum(most, np.pi)) - slack, product * np.cos(np.maximum(least, 0.0)) + slack

    def scored(self, vector: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores and ids of the wanted vectors, the highest score and then the smallest id first."""
        at = np.flatnonzero(wanted)
        scores = (self.vectors[at] @ vector.astype(self.vectors.dtype)).astype(np.int64)
        order = np.lexsort((self.ids[at], -scores))
        return scores[order], self.ids[at][order]


def _anchors(table: pa.Table) -> Iterator[tuple[int, str, np.ndarray, float, np.ndarray]]:
    columns = (table.column(c).to_pylist() for c in ("vec_id", "label", "vector", "norm", "angles"))
    for vec_id, label, vector, norm, angles in zip(*columns):
        yield vec_id, label, np.frombuffer(vector, np.int64), norm, np.frombuffer(angles)


def _block_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each anchor, the best ``POSITIVES`` vectors of this block, which has the anchors' label."""
    found: list[tuple[int, int, int]] = []
    if anchors.num_rows and rows.num_rows:
        block = _Block(rows)
        for vec_id, _, vector, norm, angles in _anchors(anchors):
            others = block.ids != vec_id
            low, high = block.bounds(norm, angles)
            enough = np.partition(low[others], -POSITIVES)[-POSITIVES] if others.sum() >= POSITIVES else -np.inf
            scores, ids = block.scored(vector, others & (high >= enough))
            found += [(vec_id, int(i), int(s)) for s, i in zip(scores[:POSITIVES], ids[:POSITIVES])]
    columns = zip(*found) if found else ((),) * 3
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "positive_id", "positive_score"), columns)})


def _block_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """For each anchor and positive, the best ``NEGATIVES`` vectors of this block in the positive's window."""
    found: list[tuple[int, int, int, int, int]] = []
    if anchors.num_rows and rows.num_rows:
        block = _Block(rows)
        for (vec_id, label, vector, norm, angles), positives in zip(_anchors(anchors), anchors.column("positives").to_pylist()):
            low, high = block.bounds(norm, angles)
            windows = [(-(-LEAST_PERCENT * p["score"] // 100), MOST_PERCENT * p["score"] // 100) for p in positives]
            wanted = np.zeros(low.size, bool)
            for first, last in windows:
                wanted |= (high >= first) & (low <= last) if first <= last else False
            scores, ids = block.scored(vector, wanted & (block.labels != label))
            for positive, (first, last) in zip(positives, windows):
                start = int(np.searchsorted(-scores, -last))
                for score, negative in zip(scores[start:start + NEGATIVES].tolist(), ids[start:start + NEGATIVES].tolist()):
                    if score >= first:
                        found.append((vec_id, positive["id"], positive["score"], negative, score))
    columns = zip(*found) if found else ((),) * 5
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns)})


def _in_blocks(anchors: DataFrame, vectors: DataFrame, keys: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``compare`` on every block of anchors with every block of vectors that has the same ``keys``."""
    def count(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias(name))

    sizes = stored(count(anchors, ANCHOR_BLOCK, "anchor_blocks").join(count(vectors, VECTOR_BLOCK, "vector_blocks"), keys), "block-counts")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        placed = rows.join(sizes, keys).withColumn(own, F.pmod(F.xxhash64("vec_id"), own))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    places = [*keys, "anchor_blocks", "vector_blocks"]
    return (dealt(anchors, "anchor_blocks", "vector_blocks").groupBy(*places)
            .cogroup(dealt(vectors, "vector_blocks", "anchor_blocks").groupBy(*places)).applyInArrow(compare, schema))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, embedding, label)`` for which ``is_anchor`` holds.

    A component x counts as floor(256 x), and a score is an inner product of such
    integers. Higher scores come first, and equal scores by the smaller id. An anchor's
    positives are its best ``POSITIVES`` other vectors of the same label. For each of
    them, its best ``NEGATIVES`` vectors of other labels are returned that score 50 % to 95 % of
    the positive: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Where there are fewer, all are returned.

    Rows take no part if the id, label or vector is null, the vector is empty, a
    component is null or not finite, or a norm of 2 ** 31 could push scores past 64 bits.
    Vectors of different lengths never meet. Ids should be unique: rows that share an id
    are never each other's positives, and a repeated anchor is still one anchor. An empty
    table gives an empty result, and other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    units = stored(rows.mapInArrow(_integers, "vec_id bigint, label string, size bigint, vector binary, norm double"), "integer-vectors")
    units = stored(units.mapInArrow(_with_angles(_references(units)), _VECTOR), "vector-angles")
    anchors = stored(units.filter(is_anchor).dropDuplicates(["vec_id"]), "anchors")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (_in_blocks(anchors, units, ["size", "label"], _block_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
                 .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= POSITIVES)
                 .groupBy(F.col("anchor_id").alias("vec_id"))
                 .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    asked = stored(anchors.join(positives, "vec_id"), "anchor-positives")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_in_blocks(asked, units, ["size"], _block_negatives,
                       "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
