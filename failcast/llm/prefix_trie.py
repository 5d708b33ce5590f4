"""Tree of the shared beginnings of conversations.

Every distinct sequence of first turns is a node.  Conversations become rows of fixed-size turn keys, so that
sorting them puts those with a common beginning side by side.  In each range of the sorted rows, neighbours are
joined at the number of turns they share, longest first, with a union-find: every join is
a node where conversations part or end.  Nodes on the outer edges of a range may go on in the next one.  They are
reduced to sums and merged across ranges, where each range gives only the turns of its first and last row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.storage import saved

#: Bytes of a turn's key: 16 of the MD5 of role and text, 8 of the text's length.
KEY = 24
#: Turns in a range of sorted conversations, which one task holds as keys.
TURNS_PER_RANGE = 500_000
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
        "key binary, parent binary, size long")
_ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in NODE.split(", "))])
NO_ENDS = hashlib.sha256().hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """A binary key that is the same for equal turns only and ends with the text's size in bytes."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 16, "0")))


def conversation_keys(conversations: DataFrame) -> DataFrame:
    """One row per conversation, (conv_id, turns), with the keys of its turns in order of `turn`, null first.

    Null roles and texts are empty; turns of the same number go by role and key; repeated rows are turns
    of their own.  Rows without a conv_id belong to no conversation.  A conversation is one row of 24 bytes a turn.
    """
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn", F.coalesce("role", F.lit("")).alias("role"), turn_key(F.col("role"), F.col("text")).alias("key"))
    turns = F.transform(F.sort_array(F.collect_list(place)), lambda x: x["key"])
    return conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))


def shared(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from the start."""
    n = min(len(a), len(b)) // KEY * KEY
    if a[:n] == b[:n]:
        return n // KEY
    x, y = (np.frombuffer(s, np.uint8, n) for s in (a, b))
    return int(np.argmax(x != y)) // KEY


def join_neighbours(common: np.ndarray, conv_ids: np.ndarray, starts: np.ndarray, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row after each node, and its lowest conv_id.

    Row i shares common[i] turns with the row before it and adds the nodes starts[i] up to starts[i + 1], by depth.
    Writes the parent of each row's first node into `parent`.
    """
    leader, stop, lowest = list(range(len(common))), list(range(1, len(common) + 1)), conv_ids.tolist()
    stops, ids = np.full(starts[-1], -1), np.full(starts[-1], -1)

    def find(row: int) -> int:
        while leader[row] != row:
            leader[row] = leader[leader[row]]
            row = leader[row]
        return row

    edges = np.argsort(-common[1:], kind="stable") + 1
    for level in np.split(edges, np.flatnonzero(np.diff(common[edges])) + 1) if len(edges) else []:
        for row in level.tolist():
            a, b = find(row - 1), find(row)
            leader[b], stop[a], lowest[a] = a, stop[b], min(lowest[a], lowest[b])
        for row in level.tolist():
            a = find(row)
            node = starts[a] + common[row] - common[a] - 1
            stops[node], ids[node], parent[starts[row]] = stop[a], lowest[a], node
    last = starts[1:] - 1
    alone = stops[last] < 0
    stops[last[alone]], ids[last[alone]] = np.flatnonzero(alone) + 1, conv_ids[alone]
    # A node without a join of its own holds the same conversations as the node below it.
    source = np.minimum.accumulate(np.where(stops >= 0, np.arange(len(stops)), len(stops))[::-1])[::-1]
    return stops[source], ids[source]


def path_keys(path: bytes) -> list[bytes]:
    """A key for each node from the root to the end of the path."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for i in range(0, len(path), KEY):
        digest.update(path[i : i + KEY])
        keys.append(digest.copy().digest())
    return keys


def branch(paths: list[bytes], conv_ids: list[int], copies: list[int], ends: list[str]) -> pa.RecordBatch:
    """Nodes of a range of distinct, sorted paths, each with its lowest conv_id, number and digest of conversations.

    Nodes that hold the first or last path are open: they get a key, and hold only what no open node below them holds.
    """
    common = np.array([-1, *(shared(a, b) for a, b in zip(paths, paths[1:], strict=False))])
    starts = np.append(0, np.cumsum(np.array([len(p) // KEY for p in paths]) - common))
    row = np.repeat(np.arange(len(paths)), np.diff(starts))
    here = np.arange(starts[-1])
    depth, parent = here - starts[row] + common[row] + 1, here - 1
    stop, lowest = join_neighbours(common, np.array(conv_ids), starts, parent)
    added = b"".join([p[KEY * max(c, 0) :] for p, c in zip(paths, common.tolist(), strict=True)])
    size = np.append(0, np.frombuffer(added, np.uint8).reshape(-1, KEY)[:, 16:].copy().view(">i8").ravel().astype(np.int64))

    def under(values: np.ndarray) -> np.ndarray:
        """Sum over each node's subtree, which runs up to the first row after it."""
        total = np.append(0, np.cumsum(values))
        return total[starts[stop]] - total[here]

    is_open = (row == 0) | (stop == len(paths))
    numbers = np.append(0, np.cumsum(copies))
    members, children = numbers[stop] - numbers[row], np.bincount(parent[1:], minlength=len(here))
    sums = [members, under(~is_open & (children == 0)), under(np.where(is_open, 0, (members - 1) * size)), children]
    below = np.flatnonzero(is_open)[1:]
    for values, part in zip(sums, [*(x[below] for x in sums[:3]), 1], strict=True):
        np.subtract.at(values, parent[below], part)

    first, last = path_keys(paths[0]), path_keys(paths[-1])
    keys = {i: (last if row[i] else first)[depth[i]] for i in np.flatnonzero(is_open).tolist()}
    digests = np.full(len(here), None, object)
    digests[starts[1:] - 1] = ends
    known = ~is_open & ~is_open[parent]
    return pa.RecordBatch.from_arrays([
        pa.array(lowest), pa.array(depth), pa.array(lowest[parent], mask=~known), pa.array(sums[0]), pa.array(sums[3]), pa.array(sums[1]), pa.array(sums[2]),
        pa.array(digests, pa.string()), pa.array([keys.get(i) for i in here.tolist()], pa.binary()),
        pa.array([keys.get(i) for i in parent.tolist()], pa.binary()), pa.array(size)], schema=_ARROW)


def branch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of (path, conv_id), sorted; equal paths are taken together as they come in."""
    paths, ids, copies, ends, digest = [], [], [], [], hashlib.sha256()
    for batch in batches:
        for path, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if paths and path == paths[-1]:
                digest.update(b",%d" % conv)
                copies[-1] += 1
                continue
            ends.append(digest.hexdigest())
            digest = hashlib.sha256(b"%d" % conv)
            paths.append(path)
            ids.append(conv)
            copies.append(1)
    if paths:
        nodes = branch(paths, ids, copies, [*ends[1:], digest.hexdigest()])
        for start in range(0, len(nodes), 10_000):
            yield nodes.slice(start, 10_000)


def close_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add open nodes up from the deepest to the root."""
    nodes = {node["key"]: node for batch in batches for node in batch.to_pylist()}
    order = sorted(nodes.values(), key=lambda node: -node["depth"])
    for node in order:
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if above := nodes.get(node["parent"]):
            above["n_children"] += 1
            above["conv_id"] = min(above["conv_id"], node["conv_id"])
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
    for node in order:
        node["parent_conv_id"] = nodes[node["parent"]]["conv_id"] if node["parent"] else None
    if order:
        yield pa.RecordBatch.from_pylist(order, _ARROW)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from (conv_id, turns) as conversation_keys gives them.

    conv_id is the lowest of the n_convs conversations that begin so, parent_conv_id that of the node one turn up;
    n_children and n_leaves count the next nodes and the childless ones in the subtree; saved_tokens sums, over
    the subtree, the bytes of last turns that need not be stored again; ends_sha256 is the digest of the comma-joined ids of
    conversations that end here.  Conversations without turns end at the root; without conversations there are no nodes.

    Ranges hold about TURNS_PER_RANGE turns.  The open nodes of all ranges meet in one task: two paths for each range.
    Copies of one conversation are read by one task, as a digest needs them in order, but never held there.
    """
    path = F.unhex(F.array_join(F.transform("turns", F.hex), ""))
    paths = saved(conversations.select(path.alias("path"), F.col("conv_id").cast("long").alias("conv_id")))
    turns = paths.agg(F.sum(F.octet_length("path") / KEY + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(int(turns) // TURNS_PER_RANGE + 1, "path").sortWithinPartitions("path", "conv_id")
    nodes = saved(ranges.mapInArrow(branch_ranges, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key is not null").groupBy("key", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    closed = saved(merged.select(*nodes.columns).repartition(1).mapInArrow(close_nodes, NODE))

    inner = nodes.where("key is null")
    above = closed.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    under_open = inner.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    out = [c for c in nodes.columns if c not in ("key", "parent", "size")]
    every = inner.where("parent is null").select(out).union(under_open.select(out)).union(closed.select(out))
    return every.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
