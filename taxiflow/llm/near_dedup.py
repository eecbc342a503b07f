"""Near duplicates by MinHash with tensored banding, confirmed on whole shingle sets.

Small collections of ``BAND_HASHES`` minimum hashes are computed per document, and
every pair of collections forms the key of one table. 66 tables of 8 hashes each
thus need 48 minimum hashes instead of 528. Two documents meet in a table when two
of their collections agree. There are as many collections as it takes for this to
happen to ``LEAST_MET`` of the pairs at the similarity asked for: 12 at 0.85, 16 at 0.8.

Documents that meet are compared on their full shingle sets, but none that are
already known to be connected. Under every key, all documents are first compared
with one hub, the document that has the most company over all its keys: that is
the text from which the other copies were made, if it is there. This connects most
groups of copies with one comparison per document. Documents that still meet others
of another component are then compared with those, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.components import connected_components
from taxiflow.llm.shingles import mixed, shingle_hashes, small_batches
from taxiflow.llm.storage import merged, numbered, stored

BAND_HASHES = 4
LEAST_MET = 0.997
SIMILAR_PERCENT = 85
GROUP_BLOCK = 256
COLUMN_BLOCK = 4096

_SIGNATURE = "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"


def collections_needed(similar_percent: int) -> int:
    """The fewest collections of which two agree for ``LEAST_MET`` of the pairs at this similarity."""
    agree, n = (similar_percent / 100) ** BAND_HASHES, 2
    while (1 - agree) ** n + n * agree * (1 - agree) ** (n - 1) > 1 - LEAST_MET:
        n += 1
    return n


def _bands(hashes: np.ndarray, starts: np.ndarray, n_bands: int) -> np.ndarray:
    """One hash per document and collection of minimum hashes; documents without shingles are left out."""
    bands = np.zeros((starts.size, n_bands), np.uint64)
    multipliers = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, n_bands * BAND_HASHES, dtype=np.uint64) | np.uint64(1)
    for k, multiplier in enumerate(multipliers):
        least = np.minimum.reduceat(hashes * multiplier, starts)
        bands[:, k // BAND_HASHES] = mixed(bands[:, k // BAND_HASHES] + least)
    return bands


def _signatures(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, starts = shingle_hashes(batch.column("text"))
            full = np.diff(starts) > 0
            counts, names = np.zeros(len(batch), np.int64), [None] * len(batch)
            for i in np.flatnonzero(full):
                own = np.unique(hashes[starts[i]:starts[i + 1]])
                counts[i], names[i] = own.size, hashlib.blake2b(own, digest_size=16).digest()
            bands = _bands(hashes, starts[:-1][full], n_bands) if full.any() else np.empty((0, n_bands), np.uint64)
            ends = np.r_[0, np.cumsum(full * n_bands)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.view(np.int64).ravel()))],
                ["doc_id", "n_shingles", "set_id", "bands"])
    return run


def _table_keys(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys of each document in all tables, one for every pair of collections."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.array(list(combinations(range(n_bands), 2)))
        for batch in batches:
            if not len(batch):
                continue
            bands = batch.column("bands").flatten().to_numpy().view(np.uint64).reshape(-1, n_bands)
            keys = mixed(bands[:, pairs[:, 0]] * np.uint64(3) + bands[:, pairs[:, 1]] + np.arange(len(pairs), dtype=np.uint64))
            owners = np.repeat(batch.column("doc_id").to_numpy(), len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(owners)], ["key", "id"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes, starts = shingle_hashes(batch.column("text"))
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(sets: list[np.ndarray], similar_percent: int) -> np.ndarray:
    """Which pairs of the sets reach the similarity, by exact intersection sizes."""
    sizes = np.array([s.size for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owners, column = owners[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if column.size else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, [first, first + COLUMN_BLOCK])
        held = np.zeros((len(sets), min(COLUMN_BLOCK, int(column[-1]) + 1 - first)), np.float32)
        held[owners[a:b], column[a:b] - first] = 1
        common += (held @ held.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= similar_percent * (sizes[:, None] + sizes[None, :] - common)


def _confirmed(similar_percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links from each document of a group to the smallest one that it reaches within the group."""
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        similar = _similar([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()], similar_percent)
        reach = ids.copy()
        while True:
            least = np.where(similar, reach[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (least == reach).all():
                break
            reach = least
        linked = ids != reach
        return pa.table({"u": ids[linked], "v": reach[linked]})
    return run


def _similar_to_hub(similar_percent: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Links between a hub and those documents of one of its blocks that reach the similarity."""
    def run(place: tuple, block: pa.Table) -> pa.Table:
        hub, ids = place[0].as_py(), block.column("id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        own = sets[int(np.argmax(ids == hub))]
        common = np.array([(own[np.minimum(np.searchsorted(own, s), own.size - 1)] == s).sum() for s in sets])
        union = np.array([s.size for s in sets]) + own.size - common
        linked = ids[(100 * common >= similar_percent * union) & (ids != hub)]
        return pa.table({"u": linked, "v": np.full(linked.size, hub)})
    return run


def _with_hubs(tables: DataFrame) -> DataFrame:
    """Add to ``tables(key, id)`` the hub of each key; keys with a single document are left out.

    The table has a row for each document and key, far more than there are documents. Windows
    send it over the network once for each column added, where joins with its sums would do so twice."""
    by_key = Window.partitionBy("key")
    shared = tables.withColumn("n", F.count("*").over(by_key)).filter("n > 1")
    known = shared.select("key", "id", F.sum("n").over(Window.partitionBy("id")).alias("company"))
    first = F.max(F.struct("company", (-F.col("id")).alias("least"))).over(by_key)
    return stored(known.select("key", "id", (-first["least"]).alias("hub")), "hubs")


def _hub_links(sets: DataFrame, tables: DataFrame, similar_percent: int) -> DataFrame:
    """Compare each document with the hubs of its keys, at most about ``GROUP_BLOCK`` documents in a task's group."""
    pairs = tables.filter("id <> hub").select("id", "hub").distinct()
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    members = merged(pairs, blocks, "hub").select("id", "hub", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    hubs = blocks.select(F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (merged(sets, members.unionByName(hubs), "id").groupBy("hub", "block")
            .applyInArrow(_similar_to_hub(similar_percent), "u bigint, v bigint"))


def _unsettled(tables: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``tables`` under keys where documents other than the hub belong to several components."""
    part = F.coalesce("component_id", "id")
    others = merged(tables.filter("id <> hub"), components, "id", "left").select("key", "id", part.alias("part"))
    by_key = Window.partitionBy("key")
    return (others.withColumns({"a": F.min("part").over(by_key), "b": F.max("part").over(by_key)})
            .filter("a < b").select("key", "id", "part"))


def _links_between_parts(sets: DataFrame, unsettled: DataFrame, similar_percent: int) -> DataFrame:
    """Compare documents that meet under a key of ``unsettled(key, id, part)`` and belong to different parts.

    Documents that meet, directly or through others, form a group. A part of
    ``GROUP_BLOCK`` documents or more has blocks of its own, which are never compared
    with each other; smaller parts share blocks. Each pair of blocks is a task's work
    of its own, so no task holds more than two blocks.
    """
    anchors = unsettled.groupBy("key").agg(F.min("id").alias("v"))
    groups = connected_components(merged(unsettled, anchors, "key").select(F.col("id").alias("u"), "v"))
    members = (merged(unsettled.select("id", "part").distinct(), groups, "id", "left")
               .select("id", "part", F.coalesce("component_id", "id").alias("g")))
    parts = members.groupBy("g", "part").agg(F.count("*").alias("n"))
    parts = parts.withColumn("large", F.when(F.col("n") >= GROUP_BLOCK, F.col("part")))
    blocks = parts.groupBy("g", "large").agg(F.ceil(F.sum("n") / GROUP_BLOCK).alias("blocks"))
    layout = (blocks.select("g", "large", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))
              .groupBy("g").agg(F.collect_list(F.struct("large", F.xxhash64("large", "i").alias("block"))).alias("layout")))
    own = F.xxhash64("large", F.pmod(F.xxhash64("id"), "blocks"))
    others = F.filter("layout", lambda b: b["large"].isNull() | F.col("large").isNull() | (b["large"] != F.col("large")))
    places = F.transform(others, lambda b: F.struct(F.col("g"), F.least(own, b["block"]).alias("a"),
                                                    F.greatest(own, b["block"]).alias("b")))
    owned = merged(merged(members, parts.select("g", "part", "large"), ["g", "part"]),
                   blocks.select("g", F.col("large").alias("whose"), "blocks"), "g").filter("large <=> whose")
    placed = merged(owned, layout, "g").select("id", places.alias("places"))
    return (merged(sets, placed, "id").select("id", "shingles", F.explode("places").alias("place"))
            .groupBy("place").applyInArrow(_confirmed(similar_percent), "u bigint, v bigint"))


def _components(docs: DataFrame, tables: DataFrame, similar_percent: int) -> DataFrame:
    """Components of the documents of ``tables(key, id)`` by links confirmed on whole texts."""
    tables = _with_hubs(tables)
    sets = stored(merged(docs, tables.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .mapInArrow(_sets, "id bigint, shingles binary"), "shingles")
    links = stored(_hub_links(sets, tables, similar_percent), "hub-links")
    components = connected_components(links)
    unsettled = stored(_unsettled(tables, components), "unsettled-keys")
    if unsettled.isEmpty():
        return components
    return connected_components(links.unionByName(_links_between_parts(sets, unsettled, similar_percent)))


def near_duplicates(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Components of documents whose shingle sets are alike to ``similar_percent`` or more.

    ``docs`` has a unique ``doc_id`` and ``text``. Returns a row per document:
    ``doc_id, n_shingles, component_id, kept``, where ``component_id`` is the
    smallest ``doc_id`` reachable through links and the document with that id is
    kept. A document without words, or with a null text, has no shingles and links
    with nothing. A row without an id joins the component of a row with the same
    shingles, if there is one, and is kept otherwise; rows with the same id are linked
    as one document. Other columns are ignored; an empty table gives an empty result.
    """
    docs, n_bands = docs.select(F.col("doc_id").cast("bigint"), "text"), collections_needed(similar_percent)
    signatures = stored(docs.mapInArrow(_signatures(n_bands), _SIGNATURE), "signatures")
    classes = stored(signatures.filter("set_id IS NOT NULL").groupBy("set_id")
                     .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                     .filter("id IS NOT NULL"), "shingle-sets")
    keys = classes.select(F.col("id").alias("doc_id"), "bands").mapInArrow(_table_keys(n_bands), "key bigint, id bigint")
    joined = stored(merged(classes, _components(docs, keys, similar_percent), "id", "left")
                    .filter("copies > 1 OR component_id IS NOT NULL")
                    .select("set_id", F.coalesce("component_id", "id").alias("component_id")), "set-components")
    found = merged(signatures, joined, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def without_near_copies(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near copies, with all their columns.

    Rows are compared one by one, whatever their ids. Of each component the row with
    the smallest ``doc_id`` stays; a row without an id stays only among its like.
    """
    rows = numbered(docs)
    found = (near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), similar_percent)
             .select(F.col("doc_id").alias("row"), "component_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (merged(rows.select("row", "document.doc_id"), found, "row").groupBy("component_id").agg(F.min(order).alias("first"))
            .select("first.row"))
    return merged(rows, kept, "row", "left_semi").select("document.*")
