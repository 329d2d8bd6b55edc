"""The trie of conversation prefixes: what shared beginnings save.

Conversations that start with the same turns share a path from the root, so a
model that caches prefixes reads those turns once.  Totals over subtrees come
from an Euler tour: every node has an arc that enters it and one that leaves
it, each arc knows the next one, and the sums along this list (see
``list_ranking``) at a node's two arcs differ by what lies in its subtree.  No
task follows a path or gathers the children, members or turns of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexatlas.llm.list_ranking import SMALL_LIST, rank_list
from lexatlas.llm.spread import look_up
from lexatlas.llm.storage import stored
from lexatlas.operators.ranking import with_global_rank

NODE = ["depth", "k1", "k2"]
PARENT = ["depth", "p1", "p2"]
IDS_IN_PIECE = 10_000
_TWO_62 = 1 << 62


def _running(rows: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a conversation's rows up to each row.

    ``rows`` come in sorted parts, numbered by ``part``.  A long conversation
    lies in several parts; each is summed for itself and then lifted by what
    the earlier ones hold.
    """
    within = Window.partitionBy("part", "conv_id").orderBy(*order)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("value", value.cast("decimal(20,0)"))
    before = (rows.groupBy("part", "conv_id").agg(F.sum("value").alias("value"))
              .select("part", "conv_id", F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("before")))
    summed = rows.withColumn("within", F.sum("value").over(within))
    return (summed.join(before, ["part", "conv_id"])
            .withColumn(name, F.col("within") + F.col("before")).drop("value", "within", "before"))


def prefix_steps(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, depth (from 1), the key of the prefix it ends and of the one before, its bytes.

    A prefix key is the sum of 124-bit hashes of its turns and their places,
    so that the parts of a long conversation can be summed apart.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["turn", "role", "content"]
    rows = (turns.filter("conv_id is not null")
            .select("conv_id", "turn", role.alias("role"), F.md5(F.to_json(F.array(role, text))).alias("content"),
                    F.octet_length(text).cast("long").alias("n_bytes")))
    ordered = rows.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    ordered = stored(ordered.withColumn("part", F.spark_partition_id())
                     .withColumn("row", F.monotonically_increasing_id()), "turns-in-order")
    steps = _running(ordered, ["row"], F.lit(1), "depth").withColumn("depth", F.col("depth").cast("long"))
    for i in (1, 2):
        steps = steps.withColumn(f"h{i}", F.pmod(F.xxhash64(F.lit(i), "depth", "content"), F.lit(_TWO_62)))
        steps = _running(steps, ["row"], F.col(f"h{i}"), f"sum{i}")
    keys = [F.pmod(F.col(f"sum{i}"), F.lit(_TWO_62)).cast("long").alias(f"k{i}") for i in (1, 2)]
    before = [F.pmod(F.col(f"sum{i}") - F.col(f"h{i}"), F.lit(_TWO_62)).cast("long").alias(f"p{i}") for i in (1, 2)]
    return steps.select("conv_id", "depth", *keys, *before, "n_bytes")


def _digest_pieces(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order, joined by commas."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    for batch in tables:
        for *key, piece in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
            if key != node:
                if node is not None:
                    yield finished()
                node, digest = key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
    if node is not None:
        yield finished()


def _ends(last_steps: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids in ascending order."""
    ranked = with_global_rank(last_steps, [*NODE, "conv_id"], "place")
    pieces = (ranked.groupBy(*NODE, F.floor(F.col("place") / IDS_IN_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    in_order = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return in_order.select(*NODE, "ids").mapInArrow(_digest_pieces, "depth long, k1 long, k2 long, ends_sha256 string")


def _euler_tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: item, next, and the leaves and savings that an arc brings in.

    Node n has the arcs 2n (enter) and 2n + 1 (leave); siblings have
    consecutive numbers.
    """
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    down = F.when(F.col("n_children") > 0, F.col("first_child") * 2).otherwise(leave)
    after = (F.when(F.col("parent").isNull(), F.lit(-1)).when(F.col("node") < F.col("last_child"), enter + 2)
             .otherwise(F.col("parent") * 2 + 1))
    arcs = F.array(
        F.struct(enter.alias("item"), down.alias("next"), (F.col("n_children") == 0).cast("long").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")),
        F.struct(leave.alias("item"), after.alias("next"), F.lit(0).cast("long").alias("leaves"),
                 F.lit(0).cast("long").alias("saved")))
    return nodes.select(F.inline(arcs))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL_LIST) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` holds conv_id (a long), turn, role and text; ``conversations`` may
    add the conv_id of conversations without turns.  A node stands for the
    conversations that start with the same ``depth`` turns (role and text):

    - conv_id: the smallest of them; with depth it names the node
    - parent_conv_id: the same of the node one turn shorter, null at the root
    - n_convs, n_children: conversations and longer nodes by one turn
    - n_leaves: nodes of the subtree without children, a node counts in its own
    - saved_bytes: bytes of text in the subtree that need no second reading
    - ends_sha256: digest of the ids, ascending and comma-joined, of the
      conversations that end here

    Turns are ordered by turn, nulls first, rows with the same turn by role and
    then by a digest of their content; repeated rows are turns of their own.
    Null roles and texts count as empty, rows without a conv_id as absent.
    Without any conversation there is no row.
    """
    steps = stored(prefix_steps(turns), "prefix-steps")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null"))
    last = F.max(F.struct(*NODE)).alias("last")
    top = steps.select("conv_id", *NODE).unionByName(
        ids.distinct().select("conv_id", *[F.lit(0).cast("long").alias(k) for k in NODE]))
    ends = stored(top.groupBy("conv_id").agg(last).select("conv_id", "last.*"), "last-steps")
    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    below = steps.groupBy(*NODE, "p1", "p2").agg(*members, F.max("n_bytes").alias("n_bytes"))
    root = (ends.agg(*members).filter("n_convs > 0")
            .select(*[F.lit(0).cast("long").alias(k) for k in NODE],
                    *[F.lit(None).cast("long").alias(p) for p in ("p1", "p2")], "conv_id", "n_convs",
                    F.lit(0).cast("long").alias("n_bytes")))
    nodes = stored(with_global_rank(below.unionByName(root), ["depth", "p1", "p2", "conv_id"], "node"), "trie-nodes")

    families = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), "p1", "p2")
                .agg(F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child"),
                     F.max("node").alias("last_child")))
    families = families.select("depth", F.col("p1").alias("k1"), F.col("p2").alias("k2"),
                               "n_children", "first_child", "last_child")
    nodes = stored(nodes.join(families, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                   "trie-families").withColumnRenamed("last_child", "last_own")
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("last_own").alias("last_child"))
    placed = stored(look_up(nodes.filter("depth > 0"), parents, PARENT, ["node"]).unionByName(
        nodes.filter("depth = 0"), allowMissingColumns=True), "trie-parents")

    sums = rank_list(_euler_tour(placed), ["leaves", "saved"], small)
    sign = F.when(F.col("item") % 2 == 0, 1).otherwise(-1)
    subtrees = (sums.groupBy(F.floor(F.col("item") / 2).alias("node"))
                .agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_bytes")))
    none = hashlib.sha256(b"").hexdigest()
    return (placed.join(subtrees, "node").join(_ends(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
