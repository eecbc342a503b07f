"""Prefix tree of conversations, built from range-partitioned shards and a skeleton.

A conversation is the path of its turns, each turn named by a digest. Splitter paths
from a sample cut the sorted paths into shards of about ``SHARD_TURNS`` turns. A node
whose conversations lie in several shards is a prefix of a splitter. These prefixes form
the skeleton, which every task knows. Each shard is read once in sorted order: it
finishes all other nodes by itself and gives partial sums for those of the skeleton,
which are then added up. A start that very many conversations share thus costs each
shard one row.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.storage import stored

SHARD_TURNS = 20_000
SAMPLED_PER_SHARD = 16
DIGEST_BYTES = 16
CHUNK_IDS = 100_000
BATCH_NODES = 10_000

_PART = pa.schema([
    ("skeleton", pa.int64()), ("depth", pa.int64()), ("up", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("size", pa.int64()), ("ends_sha256", pa.string()), ("shard", pa.int64()), ("chunk", pa.int64()), ("ends", pa.string())])
_PART_SQL = """skeleton bigint, depth bigint, up bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint,
    n_leaves bigint, saved_tokens bigint, size bigint, ends_sha256 string, shard bigint, chunk bigint, ends string"""
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turns' digests in order, joined, and the bytes of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    step = F.struct(F.col("turn").isNotNull().alias("placed"), "turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    paths = (turns.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
             .agg(F.array_sort(F.collect_list(step)).alias("steps"))
             .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes")))
    if conversations is None:
        return paths
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
    return (ids.join(paths, "conv_id", "full")
            .select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes")))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Evenly spaced ``(path, conv_id)`` of a sample, one fewer than there are shards."""
    n, turns = paths.agg(F.count("*"), F.sum(F.size("sizes") + 1)).first()
    shards = math.ceil((turns or 0) / SHARD_TURNS)
    if shards < 2:
        return []
    draw = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted((bytes(path), conv_id) for path, conv_id in
                    paths.filter(draw < SAMPLED_PER_SHARD * shards / n).select("path", "conv_id").collect())
    return [sample[k * len(sample) // shards] for k in range(1, shards)] if len(sample) >= shards else sample


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    if a[:high * DIGEST_BYTES] == b[:high * DIGEST_BYTES]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * DIGEST_BYTES] == b[:middle * DIGEST_BYTES] else (low, middle)
    return low


class _Node:
    """An open node of a shard. ``skeleton`` names a node that other shards may share."""

    __slots__ = ("children", "chunks", "conv_id", "convs", "depth", "digest", "ids", "leaves", "saved", "size", "skeleton", "waiting")

    def __init__(self, depth: int, size: int, skeleton: int | None) -> None:
        self.depth, self.size, self.skeleton = depth, size, skeleton
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.digest, self.ids, self.chunks, self.waiting = hashlib.sha256(), [], 0, []


class _Shard:
    """Reads the sorted paths of one shard and yields rows of ``_PART``."""

    def __init__(self, number: int, splitters: list[tuple[bytes, int]]) -> None:
        self.number, self.names = number, [path for path, _ in splitters]
        self.bounds = self.names[max(number - 1, 0):number + 1]
        self.last, self.open = b"", [_Node(0, 0, 0)]

    def add(self, path: bytes, conv_id: int, sizes: list[int]) -> Iterator[dict]:
        if path != self.last:
            shared = shared_turns(path, self.last)
            yield from self.close(shared)
            known = max((shared_turns(path, bound) for bound in self.bounds), default=0)
            for depth in range(shared + 1, len(sizes) + 1):
                name = bisect_left(self.names, path[:depth * DIGEST_BYTES]) if depth <= known else None
                self.open.append(_Node(depth, sizes[depth - 1], name))
            self.last = path
        node = self.open[-1]
        node.convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.ids.append(conv_id)
        if len(node.ids) == CHUNK_IDS:
            yield from self.name_ends(node)

    def name_ends(self, node: _Node) -> Iterator[dict]:
        """Hash the gathered ids of conversations that end here, or hand them on if the node is shared."""
        if not node.ids:
            return
        ids = ",".join(map(str, node.ids))
        if node.skeleton is None:
            node.digest.update(("," * (node.chunks > 0) + ids).encode())
        else:
            yield {"skeleton": node.skeleton, "depth": node.depth, "shard": self.number, "chunk": node.chunks, "ends": ids}
        node.ids, node.chunks = [], node.chunks + 1

    def close(self, depth: int) -> Iterator[dict]:
        """Finish all open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            node, parent = self.open.pop(), self.open[-1]
            yield from self.name_ends(node)
            if node.skeleton is not None:
                yield self.partial(node, parent)
                continue
            node.leaves += not node.children
            node.saved += (node.convs - 1) * node.size
            row = {"conv_id": node.conv_id, "depth": node.depth, "n_convs": node.convs, "n_children": node.children,
                   "n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.digest.hexdigest()}
            parent.convs, parent.children = parent.convs + node.convs, parent.children + 1
            parent.leaves, parent.saved = parent.leaves + node.leaves, parent.saved + node.saved
            parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
            if parent.skeleton is None:
                parent.waiting.append(row)
            else:
                yield row | {"up": parent.skeleton}
            for child in node.waiting:
                yield child | {"parent_conv_id": node.conv_id}

    def partial(self, node: _Node, parent: _Node | None) -> dict:
        return {"skeleton": node.skeleton, "depth": node.depth, "up": parent and parent.skeleton, "conv_id": node.conv_id, "size": node.size,
                "n_convs": node.convs, "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved}

    def end(self) -> Iterator[dict]:
        yield from self.close(0)
        yield from self.name_ends(self.open[0])
        yield self.partial(self.open[0], None)


def _dealt(splitters: list[tuple[bytes, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(splitters, key) for key in keys], pa.int64()))
    return run


def _shard_parts(splitters: list[tuple[bytes, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard = None
        for batch in batches:
            for number, path, conv_id, sizes in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "sizes"))):
                if shard is None or number != shard.number:
                    yield from shard.end() if shard else ()
                    shard = _Shard(number, splitters)
                yield from shard.add(path, conv_id, sizes)
        yield from shard.end() if shard else ()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for row in rows(batches):
            gathered.append(row)
            if len(gathered) == BATCH_NODES:
                yield pa.RecordBatch.from_pylist(gathered, _PART)
                gathered = []
        yield pa.RecordBatch.from_pylist(gathered, _PART)
    return run


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From chunks of ids in order, the digest of all ids of each skeleton node."""
    found, key, digest = [], None, hashlib.sha256()
    for batch in batches:
        for *node, ends in zip(*(batch.column(c).to_pylist() for c in ("skeleton", "depth", "ends"))):
            if node != key:
                found += [(*key, digest.hexdigest())] if key else []
                key, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    found += [(*key, digest.hexdigest())] if key else []
    names, depths, digests = zip(*found) if found else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
                                     ["skeleton", "depth", "ends_sha256"])


def _rolled_up(skeleton: pa.Table) -> pa.Table:
    """Add up the skeleton from its deepest nodes to the root; a parent's name and depth come before its children's."""
    nodes = {(row["skeleton"], row["depth"]): row for row in skeleton.to_pylist()}
    for (_, depth), node in sorted(nodes.items(), key=lambda item: -item[0][1]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if depth:
            parent = nodes[node["up"], depth - 1]
            parent["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                parent[total] += node[total]
            parent["conv_id"] = min(c for c in (parent["conv_id"], node["conv_id"]) if c is not None)
    for (_, depth), node in nodes.items():
        node["parent_conv_id"] = nodes[node["up"], depth - 1]["conv_id"] if depth else None
    return pa.Table.from_pylist(list(nodes.values()), pa.schema([f for f in _PART if f.name not in ("size", "shard", "chunk", "ends")]))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of ``turns(conv_id, turn, role, text)``, one row per node.

    Conversations are ordered by ``turn``, null first; turns at the same place are put
    in a fixed order of their digests, and repeated rows are turns of their own. A null
    role or text counts as empty, and rows without a ``conv_id`` take no part.
    ``conversations(conv_id)`` may list more conversations, which have no turns.

    Each distinct sequence of first turns is a node. Its members are the conversations
    that start with it, and ``conv_id`` is the smallest of them. The other columns are
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` members,
    ``n_children``, ``n_leaves`` of its subtree, ``saved_tokens`` (bytes of text in its
    subtree that a trainer reading shared turns once does not read again) and
    ``ends_sha256``, the digest of the comma-joined ids of members that end here.
    Without conversations there is no node. A conversation's path takes 16 bytes a turn and
    has to fit one row.
    """
    paths = stored(_paths(turns, conversations), "conversation-paths")
    splitters = _splitters(paths)
    dealt = paths.mapInArrow(_dealt(splitters), "conv_id bigint, path binary, sizes array<bigint>, shard bigint")
    parts = stored(dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
                   .mapInArrow(_shard_parts(splitters), _PART_SQL), "conversation-parts")
    chunks = parts.filter("ends IS NOT NULL").select("skeleton", "depth", "shard", "chunk", "ends")
    digests = (chunks.repartition("skeleton", "depth").sortWithinPartitions("skeleton", "depth", "shard", "chunk")
               .mapInArrow(_hashed_ends, "skeleton bigint, depth bigint, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = (parts.filter("skeleton IS NOT NULL AND ends IS NULL").groupBy("skeleton", "depth")
              .agg(F.min("conv_id").alias("conv_id"), F.max("up").alias("up"), F.max("size").alias("size"), *sums)
              .join(digests, ["skeleton", "depth"], "left")
              .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]))
    skeleton = stored(shared.groupBy().applyInArrow(
        _rolled_up, """skeleton bigint, depth bigint, up bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint,
        n_leaves bigint, saved_tokens bigint, ends_sha256 string"""), "conversation-skeleton")
    own = parts.filter("skeleton IS NULL")
    above = skeleton.select(F.col("skeleton").alias("up"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    below = (own.filter("up IS NOT NULL").drop("parent_conv_id").join(above, ["up", "depth"])
             .withColumnRenamed("above", "parent_conv_id"))
    return skeleton.select(_NODE).unionByName(own.filter("up IS NULL").select(_NODE)).unionByName(below.select(_NODE))
