"""Near-duplicate vectors found by range search in a robust-pruned neighbour graph.

Vectors of one label are dealt to overlapping shards, each to its nearest pivots. How
many those are is measured: a sample of vectors is compared with all others of its
label, and the overlap, ``OVERLAP`` at least, is raised until ``LEAST_RECALL`` of the
links found there lie within shards. Each shard builds a pruned graph of its vectors, and
the neighbour lists that a vector got in its shards are joined. Every vector is then searched
for in its shards, from the medoids on and through all vectors in range, and the recall of each
search is audited (see ``pruned_graph``). Links are confirmed by their exact cosine and
count for both of their vectors, whichever found the other. A pair that shares several
shards counts in the first of them only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.components import connected_components
from taxiflow.llm.pruned_graph import RangeSearch, pruned_neighbours
from taxiflow.llm.storage import stored

LEAST_COSINE = 0.93
SHARD_VECTORS = 1000
SHARD_BLOCK = 2048
PIVOT_SAMPLE = 4096
PIVOT_COSINE = 0.8
OVERLAP = 3
AUDITED_VECTORS = 2048
LEAST_RECALL = 0.99

_AUDITED = pa.schema([("space", pa.string()), ("id", pa.int64()), ("overlap", pa.int64()), ("n", pa.int64())])
_UNIT = "vec_id bigint, space string, vector binary"
_DEALT = "space string, id bigint, copies bigint, vector binary, shards array<bigint>"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one in double precision; those without a direction or a label are left out."""
    for batch in batches:
        rows = []
        for vec_id, label, values in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
            if label is None or not values or None in values:
                continue
            vector = np.array(values, np.float64)
            if np.isfinite(vector).all() and vector.any():
                vector /= np.abs(vector).max()
                rows.append((vec_id, f"{label}/{vector.size}", (vector / np.linalg.norm(vector)).tobytes()))
        ids, spaces, vectors = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spaces, pa.string()), pa.array(vectors, pa.binary())],
                                         ["vec_id", "space", "vector"])


def _pivots(classes: DataFrame) -> dict[str, np.ndarray]:
    """Pivots of each label, far from one another, from a sample of about ``PIVOT_SAMPLE`` vectors at most."""
    total = classes.count()
    share = min(1.0 / SHARD_VECTORS, PIVOT_SAMPLE / max(total, 1))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample: dict[str, list[np.ndarray]] = {}
    for space, vector in classes.filter(draw < share).orderBy("id").select("space", "vector").limit(2 * PIVOT_SAMPLE).collect():
        unit, chosen = np.frombuffer(vector), sample.setdefault(space, [])
        if not chosen or (np.stack(chosen) @ unit).max() < PIVOT_COSINE:
            chosen.append(unit)
    return {space: np.stack(chosen) for space, chosen in sample.items()}


def _nearest(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All pivots for each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")


def _overlap_needed(ours: np.ndarray, theirs: np.ndarray) -> int:
    """How many nearest pivots two vectors must be dealt to until they share one."""
    places = np.empty((2, ours.size), np.int64)
    places[0, ours] = places[1, theirs] = np.arange(ours.size)
    return int(places.max(axis=0).min()) + 1


def _audit(pivots: dict[str, np.ndarray], sample: dict[str, tuple[np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each sampled vector, its links with others by the overlap that they need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = {space: _nearest(pivots[space], vectors) for space, (_, vectors) in sample.items()}
        for batch in batches:
            spaces, found = np.array(batch.column("space").to_pylist(), object), Counter()
            for space in sample.keys() & set(spaces.tolist()):
                own = batch.filter(pa.array(spaces == space))
                ids, vectors = own.column("id").to_numpy(), _matrix(own.column("vector"))
                sampled, theirs = sample[space]
                close = (vectors @ theirs.T >= LEAST_COSINE) & (ids[:, None] != sampled)
                linked = np.flatnonzero(close.any(axis=1))
                for i, order in zip(linked.tolist(), _nearest(pivots[space], vectors[linked])):
                    for k in np.flatnonzero(close[i]).tolist():
                        found[space, int(sampled[k]), _overlap_needed(order, orders[space][k])] += 1
            rows = [(*key, n) for key, n in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(_AUDITED.names, row)) for row in rows], schema=_AUDITED)
    return run


def _overlaps(classes: DataFrame, pivots: dict[str, np.ndarray]) -> dict[str, int]:
    """Overlap of each label at which its sampled vectors share shards with ``LEAST_RECALL`` of their links on average."""
    total = classes.count()
    draw = F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1 << 30)) / float(1 << 30)
    drawn: dict[str, list[tuple[int, np.ndarray]]] = {}
    divided = [space for space, own in pivots.items() if len(own) > OVERLAP]
    if not divided:
        return {}
    chosen = classes.filter(F.col("space").isin(divided)).filter(draw < AUDITED_VECTORS / max(total, 1))
    for space, id_, vector in chosen.select("space", "id", "vector").limit(2 * AUDITED_VECTORS).collect():
        drawn.setdefault(space, []).append((id_, np.frombuffer(vector)))
    sample = {space: (np.array([i for i, _ in own]), np.stack([v for _, v in own])) for space, own in drawn.items()}
    audited = (classes.select("space", "id", "vector").mapInArrow(_audit(pivots, sample), "space string, id bigint, overlap bigint, n bigint")
               .groupBy("space", "id", "overlap").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("space", "id"))
    recall: dict[str, dict[int, float]] = {}
    for space, overlap, found in audited.withColumn("share", share).groupBy("space", "overlap").agg(F.sum("share")).collect():
        recall.setdefault(space, {})[overlap] = found
    needed = {}
    for space, by_overlap in recall.items():
        steps = sorted(by_overlap)
        reached = np.cumsum([by_overlap[k] for k in steps]) / sum(by_overlap.values())
        needed[space] = max(OVERLAP, steps[int(np.argmax(reached >= LEAST_RECALL))])
    return needed


def _deal(pivots: dict[str, np.ndarray], overlaps: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shards of each vector within its label; a label without pivots is one shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = []
            for space, vector in zip(batch.column("space").to_pylist(), batch.column("vector").to_pylist()):
                if space in pivots:
                    near = _nearest(pivots[space], np.frombuffer(vector)[None, :])[0, :overlaps.get(space, OVERLAP)]
                    shards.append(sorted(near.tolist()))
                else:
                    shards.append([-1])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("space", "id", "copies", "vector")),
                                              pa.array(shards, pa.list_(pa.int64()))], ["space", "id", "copies", "vector", "shards"])
    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in column.to_pylist()])


def _shard_graph(group: pa.Table) -> pa.Table:
    """Neighbours of each vector in the pruned graph of one block of a shard, in both directions."""
    ids, places = group.column("id").to_numpy(), pruned_neighbours(_matrix(group.column("vector")))
    own, k = np.nonzero(places >= 0)
    one, other = np.r_[own, places[own, k]], np.r_[places[own, k], own]
    order = np.argsort(one, kind="stable")
    ends = np.r_[0, np.cumsum(np.bincount(one, minlength=len(ids)))].astype(np.int32)
    return pa.table({"id": ids, "near": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[other[order]]))})


def _places(ids: np.ndarray, near: list[list[int]]) -> np.ndarray:
    """Neighbour lists as positions in ``ids``; -1 stands for vectors of other blocks and fills short lists."""
    lists = np.full((len(near), max(map(len, near), default=0) or 1), -1, np.int64)
    for row, own in zip(lists, near):
        row[:len(own)] = own
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, lists, sorter=order), len(ids) - 1)]
    return np.where(ids[at] == lists, at, -1)


def _compare(group: pa.Table) -> pa.Table:
    """Search the vectors of one block of a shard in the graph of another, or of the same.

    Returns each vector's number of links here and the smallest id that it reaches
    through them.
    """
    shard, a, b = (group.column(c)[0].as_py() for c in ("shard", "a", "b"))
    ids, vectors, copies = group.column("id").to_numpy(), _matrix(group.column("vector")), group.column("copies").to_numpy()
    block, near = group.column("block").to_numpy(), group.column("near").to_pylist()
    ours, theirs = np.flatnonzero(block == a), np.flatnonzero(block == b)

    def found(queries: np.ndarray, among: np.ndarray) -> np.ndarray:
        known, graph = (_places(ids[among], [near[i] for i in of.tolist()]) for of in (queries, among))
        return RangeSearch(vectors[queries], known, vectors[among], graph, LEAST_COSINE).links(LEAST_RECALL)

    if not ours.size or not theirs.size:
        linked = np.zeros((ours.size, theirs.size), bool)
    else:
        linked = found(ours, theirs)
        linked |= linked.T if a == b else found(theirs, ours).T
    left, right = np.nonzero(linked)
    left, right = ours[left], theirs[right]
    if a == b:
        left, right = left[left < right], right[left < right]
    earlier = [frozenset(s for s in own if s < shard) for own in group.column("shards").to_pylist()]
    kinds = {own: k for k, own in enumerate(dict.fromkeys(earlier))}
    kind = np.array([kinds[own] for own in earlier])
    met, place = np.unique(kind[left] * len(kinds) + kind[right], return_inverse=True)
    sets = list(kinds)
    new = np.array([sets[m // len(kinds)].isdisjoint(sets[m % len(kinds)]) for m in met.tolist()], bool)[place]
    left, right = np.r_[left[new], right[new]], np.r_[right[new], left[new]]
    counts, reach = np.zeros(len(ids), np.int64), ids.copy()
    np.add.at(counts, left, copies[right])
    while True:
        before = reach.copy()
        np.minimum.at(reach, left, reach[right])
        if (reach == before).all():
            return pa.table({"id": ids, "n": counts, "reach": reach})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is 0.93 or more.

    ``vectors`` has a unique ``vec_id``, an ``embedding`` and a ``label``. Returns a
    row per vector: ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept``. Vectors
    that are null, zero or have null or non-finite components, and vectors without
    a label, link with nothing. Equal vectors are compared once. Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    units = stored(rows.mapInArrow(_units, _UNIT), "unit-vectors")
    classes = stored(units.groupBy("space", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    pivots = _pivots(classes)
    dealt = stored(classes.mapInArrow(_deal(pivots, _overlaps(classes, pivots)), _DEALT), "dealt-vectors")
    places = dealt.select("*", F.explode("shards").alias("shard"))
    sizes = stored(places.groupBy("space", "shard").agg(F.ceil(F.count("*") / SHARD_BLOCK).alias("blocks")), "shard-sizes")
    placed = places.join(sizes, ["space", "shard"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    graph = stored(placed.groupBy("space", "shard", "block").applyInArrow(_shard_graph, "id bigint, near array<bigint>")
                   .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "neighbour-lists")
    placed = placed.join(graph, "id", "left")
    searched = stored(placed.select("space", "shard", "block", "id", "copies", "vector", "shards", "near", F.explode(tasks).alias("task"))
                      .select("*", "task.a", "task.b").drop("task")
                      .groupBy("space", "shard", "a", "b").applyInArrow(_compare, "id bigint, n bigint, reach bigint"), "vector-links")
    links = connected_components(searched.select(F.col("id").alias("u"), F.col("reach").alias("v")))
    found = (searched.groupBy("id").agg(F.sum("n").alias("n")).join(links, "id", "left")
             .join(classes, "id").select("space", "vector", (F.col("n") + F.col("copies") - 1).alias("n_links"),
                                         F.coalesce("component_id", "id").alias("component_id")))
    own = units.join(found.filter("n_links > 0"), ["space", "vector"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id").join(own, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
