"""Groups of similar sets: candidates that share a key, exact Jaccard similarity, distributed union-find.

Operators bring *nodes* (distinct sets, named by a 64-bit hash of their content) with *keys* such that
similar sets share one. A key may be shared by very many nodes, so pairs are not listed within a key:
each node is first compared with the node that heads its keys, which joins a family of copies in as many
comparisons as it has members; then with the heads of its other keys. Only where a key
still holds nodes of different groups are the pairs across groups compared as well, so no link that
decides a group is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.staging import map_batches, parted, stage


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one task: each node with the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    below = [(x, root(x)) for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in below], pa.int64()) for i in (0, 1)], ["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``): ``node``, ``component`` (its smallest node).

    Each task first joins its own links by union-find. What remains is contracted by alternating
    stars: every node hands its larger neighbours, then its smaller ones, to the smallest it knows,
    until nothing changes. That takes a number of rounds that grows with the logarithm of the size, and
    no task ever holds a component. Nodes without links are not returned.
    """
    tree = map_batches(links.select("a", "b").where("a <> b"), _forest, "u long, v long")
    tree = stage(tree.distinct(), "links")
    seen = None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tree = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = tree.groupBy("u").agg(F.min("v").alias("m"))
        below = tree.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = stage(below.union(least).distinct(), "links")
        now = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                tree.select("v", "v").distinct())
        seen = now


def _similar(percent: int, read: Callable[[pa.Array], Iterator[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(read(batch.column(2)), read(batch.column(3)), strict=True):
                both = np.concatenate([a, b])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return check


def _listed(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, begins = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True))


def verified(pairs: DataFrame, sets: DataFrame, percent: int, read: Callable[[pa.Array], Iterator[np.ndarray]] = _listed) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets (``node``, ``items``) share at least ``percent`` % of their union."""
    full = (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b").select("a", "b", "x", "y"))
    return map_batches(full, _similar(percent, read), "a long, b long")


def groups(nodes: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int, close: Callable[[Column, Column], Column],
           possible: Callable[[Column, Column], Column] | None = None, outline: Callable[[DataFrame], DataFrame] | None = None,
           read: Callable[[pa.Array], Iterator[np.ndarray]] = _listed) -> DataFrame:
    """Groups of nodes linked by a Jaccard similarity of at least ``percent`` %: ``node``, ``component``.

    ``nodes`` has ``node`` and ``keys`` (array), and may repeat rows. ``fetch`` returns ``node`` and ``items`` for a table of
    wanted nodes, and ``read`` makes the sets from a column of ``items``. ``close`` says in few instructions from two
    profiles whether the similarity can be reached. Profiles (structs) are a column ``profile`` of ``nodes``, and ``possible``
    may look at them more closely; or ``outline`` makes them from fetched rows, and then all nodes that share
    a key are fetched, once. Nodes without a link are not returned.
    """
    posted = nodes.select("node", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y"), F.count(F.lit(1)).alias("n"))
    # Most keys have one node. They are dropped where they are read, before the rest is joined.
    shared = stage(shared.where("x < y").select("key", "n"), "shared")
    members = stage(parted(posted, shared, "key")[0].join(shared, "key").distinct(), "members")
    # The head of a key is its node that meets most others in all its keys, such as the original of edited copies.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    heads = members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("head"))
    members = stage(members.select("key", "node").join(heads, "key").select("key", "node", "head.met", F.col("head.node").alias("pivot")), "members")
    own = members.select("node").distinct()
    if outline:
        sets = stage(fetch(own), "sets")
        profiles = stage(outline(sets), "profiles")
    else:
        sets = None
        profiles = stage(nodes.join(own, "node", "left_semi").groupBy("node", "profile").agg(F.lit(1).alias("one")).drop("one"), "profiles")

    links = tested = members.select(F.col("node").alias("a"), F.col("pivot").alias("b")).limit(0)
    grouped = members.select("node", F.col("node").alias("component")).limit(0)
    for propose in (_nearest, _pivots, _across):
        labelled = members.join(grouped, "node", "left").select(
            "key", "node", "met", "pivot", F.coalesce("component", "node").alias("label"))
        pairs = propose(labelled, profiles, close).join(tested, ["a", "b"], "left_anti")
        if possible:
            pairs = pairs.join(_as(profiles, "a", "p"), "a").join(_as(profiles, "b", "q"), "b").where(possible(F.col("p"), F.col("q")))
        pairs = stage(pairs.select("a", "b"), "pairs")
        if pairs.isEmpty():
            continue
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        links = stage(links.union(verified(pairs, sets if outline else stage(fetch(wanted), "sets"), percent, read)), "similar")
        tested = tested.union(pairs)
        grouped = components(links)
    return grouped


def _as(profiles: DataFrame, node: str, profile: str) -> DataFrame:
    return profiles.select(F.col("node").alias(node), F.col("profile").alias(profile))


def _nearest(labelled: DataFrame, _profiles: DataFrame, _close: Callable) -> DataFrame:
    """Each node with one other: the foremost of the heads of its keys."""
    return (labelled.groupBy("node").agg(F.max(F.struct("met", "pivot")).alias("head")).where("head.pivot <> node")
            .select(F.col("head.pivot").alias("a"), F.col("node").alias("b")))


def _pivots(labelled: DataFrame, _profiles: DataFrame, _close: Callable) -> DataFrame:
    """Each node with the heads of all its keys, where they are not yet in one group."""
    heads = labelled.select(F.col("node").alias("pivot"), F.col("label").alias("head")).distinct()
    return (labelled.where("node <> pivot").select("node", "pivot", "label").distinct().join(heads, "pivot")
            .where("label <> head").select(F.col("pivot").alias("a"), F.col("node").alias("b")))


def _across(labelled: DataFrame, profiles: DataFrame, close: Callable[[Column, Column], Column]) -> DataFrame:
    """All pairs across groups within the keys that still hold nodes of several groups."""
    mixed = (labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count(F.lit(1)).alias("n"))
             .where("x < y AND n > 2").select("key"))
    small = profiles.select("node", F.col("profile").dropFields("counts").alias("profile"))
    rest = labelled.select("key", "node", "label").join(mixed, "key", "left_semi").join(small, "node")
    s, t = rest.alias("s"), rest.alias("t")
    found = s.join(t, (F.col("s.key") == F.col("t.key")) & (F.col("s.node") < F.col("t.node"))
                   & (F.col("s.label") != F.col("t.label")) & close(F.col("s.profile"), F.col("t.profile")))
    return found.select(F.col("s.node").alias("a"), F.col("t.node").alias("b")).distinct()
