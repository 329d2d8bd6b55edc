"""Clusters of a density-based clustering (HDBSCAN) from its minimum spanning tree.

Removing the tree's edges, heaviest first, splits the vertices into ever
smaller components.  A split with at least ``min_cluster_size`` vertices on
both sides starts two clusters; smaller pieces are points that fall out of
theirs.  A cluster's stability is the summed density range over which its
points belong to it; the most stable clusters on each branch are selected,
never the one of all vertices (Campello, Moulavi and Sander, PAKDD 2013).

The work runs the other way, by contraction: each round merges the components
that the next lightest edges connect, a bounded number of edges at a time.
Between rounds a component is one row with its size, the density sums of its
open cluster and the stability selected below it, never a list of its points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.operators.ranking import with_global_rank

EDGES_IN_ROUND = 500_000

_STATE = "id long, size long, points array<long>, cluster long, density double, endless long, below double"
_RESULT = pa.schema([("kind", pa.string()), ("id", pa.int64()), ("top", pa.int64()), ("up", pa.int64()),
                     ("size", pa.int64()), ("points", pa.list_(pa.int64())), ("cluster", pa.int64()),
                     ("density", pa.float64()), ("endless", pa.int64()), ("below", pa.float64())])
#: What a point contributes that shares its place with others: more than any finite density.
_ENDLESS = 1e300


@dataclass
class Component:
    """Vertices that the edges so far connect.

    ``points`` lists them while they are too few for a cluster.  ``density``
    sums the densities at which points left the open cluster, ``endless``
    counts those that never do, ``below`` is the stability selected inside it.
    """

    id: int
    size: int = 1
    points: list[int] | None = None
    cluster: int | None = None
    density: float = 0.0
    endless: int = 0
    below: float = 0.0

    def add(self, count: int, density: float) -> None:
        if math.isinf(density):
            self.endless += count
        else:
            self.density += count * density

    def stability(self, birth: float) -> float:
        if math.isinf(birth):
            return 0.0
        return self.density - birth * (self.size - self.endless) + _ENDLESS * self.endless


@dataclass
class Round:
    """Merges components along edges and records what becomes final."""

    min_size: int
    components: dict[int, Component]
    merged: dict[int, int] = field(default_factory=dict)
    parents: dict[int, tuple[int, bool]] = field(default_factory=dict)
    points: list[tuple[int, int]] = field(default_factory=list)

    def find(self, vertex: int) -> int:
        root = vertex
        while root in self.merged:
            root = self.merged[root]
        while vertex != root:
            self.merged[vertex], vertex = root, self.merged[vertex]
        return root

    def _take(self, vertex: int) -> Component:
        root = self.find(vertex)
        return self.components.pop(root, None) or Component(root, points=[root])

    def merge(self, a: int, b: int, weight: float, name: int) -> None:
        """Connect two components; ``name`` is the id of a cluster that this may start."""
        density = math.inf if weight <= 0 else 1.0 / weight
        one, other = sorted((self._take(a), self._take(b)), key=lambda c: -c.size)
        whole = Component(one.id, one.size + other.size)
        if one.cluster is not None and other.cluster is not None:
            whole.cluster = name
            whole.add(whole.size, density)
            for part in (one, other):
                stability = part.stability(density)
                selected = part.below <= stability * (1 + 1e-12)
                whole.below += stability if selected else part.below
                self.parents[part.cluster] = (name, selected)
        elif one.cluster is not None or whole.size >= self.min_size:
            leaving = other.points if one.cluster is not None else one.points + other.points
            whole.cluster = name if one.cluster is None else one.cluster
            whole.density, whole.endless, whole.below = one.density, one.endless, one.below
            whole.add(len(leaving), density)
            self.points += [(p, whole.cluster) for p in leaving]
        else:
            whole.points = one.points + other.points
        self.merged[other.id] = one.id
        self.components[one.id] = whole

    def rows(self, last: bool) -> list[tuple]:
        """What later rounds need: components, and where points and clusters belong so far.

        ``top`` is the outermost selected cluster around a point or cluster
        among those that ended in this round, ``up`` the one still open.
        """
        open_ones = {c.cluster for c in self.components.values() if c.cluster is not None}
        around = {c: (None, None if last else c) for c in open_ones}
        for cluster in sorted(self.parents, reverse=True):
            parent, selected = self.parents[cluster]
            top, up = around.get(parent, (None, parent))
            around[cluster] = (cluster if top is None and selected else top, up)
        out = [("cluster", c, *around[c]) for c in (around if last else self.parents)]
        out += [("point", p, *around.get(c, (None, c))) for p, c in self.points]
        out += [("merged", v, self.find(v), None) for v in list(self.merged)]
        out = [(*row, *[None] * 6) for row in out]
        return out + [("component", c.id, None, None, c.size, c.points, c.cluster, c.density, c.endless, c.below)
                      for c in self.components.values()]


def _contract(min_size: int, rounds: int):
    def run(edges: pa.Table, states: pa.Table) -> pa.Table:
        known = {row["id"]: Component(**row) for row in states.drop_columns("round").to_pylist()}
        work = Round(min_size, known)
        number = edges["round"][0].as_py()
        ordered = edges.sort_by([(c, "ascending") for c in ("w", "a", "b")])
        ends = (ordered[c].to_pylist() for c in ("from", "to", "w"))
        for place, (a, b, w) in enumerate(zip(*ends, strict=True)):
            work.merge(a, b, w, number * EDGES_IN_ROUND + place)
        columns = zip(*work.rows(number == rounds - 1), strict=True)
        return pa.table([pa.array(c, t.type) for c, t in zip(columns, _RESULT, strict=True)], schema=_RESULT)
    return run


def _renamed(edges: DataFrame, merged: DataFrame) -> DataFrame:
    """Edges whose ends are the components that the merges so far have made."""
    for end in ("from", "to"):
        new = merged.select(F.col("id").alias(end), F.col("top").alias("_new"))
        edges = edges.join(new, end, "left").withColumn(end, F.coalesce("_new", end)).drop("_new")
    return edges


def tree_clusters(vertices: DataFrame, tree: DataFrame, min_cluster_size: int = 5,
                  edges_in_round: int = EDGES_IN_ROUND) -> DataFrame:
    """(id, cluster_id) of every vertex; -1 is noise.

    ``tree`` holds the edges (a, b, w) of a spanning tree over the vertices'
    ids; equal weights are removed in the reverse order of (a, b).  Clusters
    are numbered from 0 by their smallest vertex.  Fewer vertices than
    ``min_cluster_size`` are all noise.
    """
    if not 2 <= min_cluster_size <= edges_in_round <= EDGES_IN_ROUND:
        raise ValueError("a cluster needs 2 vertices or more, and a round at least as many edges")
    spark = tree.sparkSession
    rounds = max(1, math.ceil(tree.count() / edges_in_round))
    edges = tree.select("a", "b", "w", F.col("a").alias("from"), F.col("b").alias("to"))
    if rounds > 1:
        place = F.floor((F.col("rank") - 1) / edges_in_round).cast("int")
        edges = with_global_rank(edges, ["w", "a", "b"]).withColumn("round", place).drop("rank")
    else:
        edges = edges.withColumn("round", F.lit(0))
    schema = ", ".join(f"{f.name} {'string' if f.name == 'kind' else t}" for f, t in zip(
        _RESULT, ["", "long", "long", "long", "long", "array<long>", "long", "double", "long", "double"], strict=True))
    states, settled = spark.createDataFrame([], _STATE), []
    for number in range(rounds):
        now = edges.filter(F.col("round") == number)
        ends = now.select(F.col("from").alias("id")).unionByName(now.select(F.col("to").alias("id"))).distinct()
        touched = states.join(ends, "id", "left_semi").withColumn("round", F.lit(number))
        done = (now.groupBy("round").cogroup(touched.groupBy("round"))
                .applyInArrow(_contract(min_cluster_size, rounds), schema).checkpoint())
        settled.append(done.filter("kind in ('point', 'cluster')").select("kind", "id", "top", "up"))
        if number < rounds - 1:
            columns = states.columns
            states = (states.join(ends, "id", "left_anti")
                      .unionByName(done.filter("kind = 'component'").select(columns)).checkpoint())
            edges = _renamed(edges.filter(F.col("round") > number), done.filter("kind = 'merged'")).checkpoint()

    places = settled[-1].filter("kind = 'point'")
    for earlier in reversed(range(rounds - 1)):
        places = places.unionByName(settled[earlier].filter("kind = 'point'"))
    for later in settled[1:]:
        around = later.filter("kind = 'cluster'").select(F.col("id").alias("up"), F.col("top").alias("_top"),
                                                         F.col("up").alias("_up"), F.lit(True).alias("_ended"))
        places = (places.join(around, "up", "left")
                  .select("kind", "id", F.coalesce("_top", "top").alias("top"),
                          F.when(F.col("_ended"), F.col("_up")).otherwise(F.col("up")).alias("up")).checkpoint())
    placed = places.filter("top is not null").select("id", "top")
    firsts = placed.groupBy("top").agg(F.min("id").alias("first"))
    numbered = with_global_rank(firsts, ["first"]).select("top", (F.col("rank") - 1).cast("int").alias("cluster_id"))
    return (vertices.select("id").join(placed.join(numbered, "top"), "id", "left")
            .select("id", F.coalesce("cluster_id", F.lit(-1)).alias("cluster_id")))
