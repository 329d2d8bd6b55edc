"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection.  Vectors close to a split go to both sides (spill), so that near
neighbours are rarely parted, and several trees make it rarer still.  Vectors
are compared only within leaves, exactly and in double precision.

Splits are fitted on bounded samples and only their thresholds are kept;
directions follow from a split's number.  Leaves that are still too large are
sampled and split further, but never with less spill than linked vectors need.
A leaf too dense for that stays whole and is compared block against block.
Equal vectors are one node with a weight.  A leaf reports how many links each
member has and a spanning forest of them, never its pairs; a pair that shares
several leaves counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.components import connected_components
from lexatlas.llm.storage import stored

TREES = 4
LEAF_ROWS = 1000
SAMPLE_ROWS = 20_000
#: Sampled rows that each leaf still to be split gets on average; fewer would not split it.
LEAF_SAMPLE = 128
DIRECTIONS = 8
#: A split must leave at most this share of a leaf's comparisons.
MOST_WORK = 0.8
#: How far from a split vectors still go to both sides, as a share of the typical
#: distance along a projection between two vectors that just link.  Rows multiply
#: with the spill at every level; a further tree finds what a narrow one parts.
SPILL = 0.5

#: Direction and both thresholds of each split; None for a leaf that stays whole.
Forest = dict[int, tuple[int, float, float] | None]


def _child(leaf: int, side: int) -> int:
    """Number of a split's side; the tree's number stays in the highest bits."""
    x = (leaf * 2 + side + 1) * 0x9E3779B97F4A7C15 & ((1 << 64) - 1)
    x = (x ^ (x >> 29)) * 0xBF58476D1CE4E5B9 & ((1 << 64) - 1)
    return leaf >> 56 << 56 | (x ^ (x >> 32)) & ((1 << 56) - 1)


def _root(tree: int, label: int) -> int:
    return _child(tree << 56 | (label & 0xFFFFFFFF), 7)


def _direction(leaf: int, number: int, size: int) -> np.ndarray:
    direction = np.random.default_rng((leaf, number)).normal(size=size)
    return direction / np.linalg.norm(direction)


def route(vectors: np.ndarray, leaf: int, forest: Forest) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves below a node and the rows that reach them."""
    open_ = [(leaf, np.arange(len(vectors)))]
    while open_:
        leaf, rows = open_.pop()
        split = forest.get(leaf)
        if split is None:
            yield leaf, rows
            continue
        number, low, high = split
        along = vectors[rows] @ _direction(leaf, number, vectors.shape[1])
        for side, inside in enumerate((along <= high, along >= low)):
            if inside.any():
                open_.append((_child(leaf, side), rows[inside]))


def _best_split(leaf: int, part: np.ndarray, spill: float) -> tuple[float, tuple[int, float, float]]:
    """The split that leaves the fewest comparisons, and their share."""
    best = None
    for number in range(DIRECTIONS):
        along = np.sort(part @ _direction(leaf, number, part.shape[1]))
        middle = np.quantile(along, np.linspace(0.1, 0.9, 17))
        below = np.searchsorted(along, middle + spill, side="right") / len(along)
        above = 1 - np.searchsorted(along, middle - spill, side="left") / len(along)
        work = below ** 2 + above ** 2
        at = int(work.argmin())
        if best is None or work[at] < best[0]:
            best = float(work[at]), (number, float(middle[at] - spill), float(middle[at] + spill))
    return best


def grow(forest: Forest, leaf: int, sample: np.ndarray, rows: float, limit: int, spill: float) -> None:
    """Split a leaf of about ``rows`` vectors until its leaves hold half the limit, or the sample ends.

    A leaf over the limit that no split makes cheaper to compare stays whole.
    """
    open_ = [(leaf, sample)]
    per_row = rows / len(sample)
    while open_:
        leaf, part = open_.pop()
        if len(part) * per_row <= limit / 2 or len(part) < 64 and per_row > 1 or len(part) < 2:
            continue
        work, split = _best_split(leaf, part, spill)
        if work <= MOST_WORK:
            number, low, high = forest[leaf] = split
            along = part @ _direction(leaf, number, part.shape[1])
            open_ += [(_child(leaf, 0), part[along <= high]), (_child(leaf, 1), part[along >= low])]
        elif len(part) * per_row > limit:
            forest[leaf] = None


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _leaves(batch: pa.RecordBatch, trees: int, forest: Forest) -> list[list[int]]:
    """All leaves of each row, ascending, over labels and vector sizes."""
    found: list[list[int]] = [[] for _ in range(batch.num_rows)]
    sizes = np.diff(batch.column(3).offsets.to_numpy())
    label = batch.column(2).to_numpy()
    for own, size in sorted(set(zip(label.tolist(), sizes.tolist()))):
        rows = np.flatnonzero((label == own) & (sizes == size))
        vectors = _unit(batch.column(3).take(pa.array(rows)))
        for tree in range(trees):
            for leaf, inside in route(vectors, _root(tree, own * 8191 + size), forest):
                for row in rows[inside]:
                    found[row].append(leaf)
    return [sorted(leaves) for leaves in found]


def _deal(shared, trees: int):
    """One row for each vector and leaf it reaches, with all its leaves.

    ``whole`` tells whether the leaf stays whole, and ``met`` is the vector's
    first whole leaf when that comes before this one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for all_rows in batches:
            for i in range(0, all_rows.num_rows, 2000):
                batch = all_rows.slice(i, 2000)
                leaves = _leaves(pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in batch.columns],
                                                            batch.schema.names), trees, forest)
                rows = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
                whole = [[leaf in forest for leaf in own] for own in leaves]
                first = [own[flags.index(True)] if True in flags else None for own, flags in zip(leaves, whole)]
                met = [f if f is not None and f < leaf else None for own, f in zip(leaves, first) for leaf in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([leaf for own in leaves for leaf in own], pa.int64()),
                     pa.array([flag for flags in whole for flag in flags], pa.bool_()), pa.array(met, pa.int64()),
                     batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(leaves, pa.list_(pa.int64())).take(rows), batch.column(3).take(rows)],
                    ["leaf", "whole", "met", "id", "n", "leaves", "vector"])
    return run


def _in_blocks(dealt: DataFrame, large: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``, ``low`` and ``high``: every two blocks of a leaf meet in one group (leaf, low, high).

    Vectors that met in an earlier whole leaf were compared there, so blocks
    of the largest such party do not meet each other again.
    """
    blocks = large.select("leaf", "party", F.ceil(F.col("party_rows") / block_rows).alias("party_blocks"),
                          F.ceil((F.col("rows") - F.col("party_rows")) / block_rows).alias("other_blocks"))
    known, others = F.coalesce("party_blocks", F.lit(0)), F.coalesce("other_blocks", F.lit(1))
    in_party, spread = F.coalesce(F.col("met") == F.col("party"), F.lit(False)), F.xxhash64("id")
    return (dealt.join(blocks, "leaf", "left").filter(others > 0)
            .withColumn("block", F.when(in_party, F.pmod(spread, F.greatest(known, F.lit(1))))
                        .otherwise(known + F.pmod(spread, F.greatest(others, F.lit(1)))))
            .withColumn("facing", F.explode(F.sequence(F.when(in_party, known).otherwise(F.lit(0)), known + others - 1)))
            .select("leaf", "id", "n", "leaves", "vector", "block", F.least("block", "facing").alias("low"),
                    F.greatest("block", "facing").alias("high")))


def _earlier_leaves(lists: pa.ListArray, leaf: int) -> np.ndarray:
    """A bit for each leaf before ``leaf`` that several rows reach."""
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    leaves = lists.flatten().to_numpy()
    rows, leaves = rows[leaves < leaf], leaves[leaves < leaf]
    _, place, count = np.unique(leaves, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    shared = count[place] > 1
    bits = np.zeros((len(lists), -(-(int((count > 1).sum()) or 1) // 64) * 64), dtype=bool)
    bits[rows[shared], column[place[shared]]] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _first_shared(earlier: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows a and b share no earlier leaf."""
    first = np.ones(len(a), dtype=bool)
    for i in range(0, len(a), 100_000):
        first[i:i + 100_000] = ~(earlier[a[i:i + 100_000]] & earlier[b[i:i + 100_000]]).any(axis=1)
    return first


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, n, block = (table.column(name).to_numpy() for name in ("id", "n", "block"))
        leaf, low, high = (table.column(name)[0].as_py() for name in ("leaf", "low", "high"))
        vectors = _unit(table.column("vector").combine_chunks())
        earlier = _earlier_leaves(table.column("leaves").combine_chunks(), leaf)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        facing = vectors[right].T
        links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i in range(0, len(left), 256):
            a, b = np.nonzero(vectors[left[i:i + 256]] @ facing >= threshold)
            a, b = left[a + i], right[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            first = _first_shared(earlier, a, b)
            for one, two in ((a[first], b[first]), (b[first], a[first])):
                links += np.bincount(one, n[two], len(ids)).astype(np.int64)
            owners, begins = np.unique(a, return_index=True)
            for own, near in zip(owners, np.split(b, begins[1:])):
                joined = np.unique(group[np.append(near, own)])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        top = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(top, group, ids)
        found = (links > 0) | (top[group] != ids)
        return pa.table({"id": ids[found], "links": links[found], "top": top[group][found]})
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", trees: int = TREES,
                 leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Returns one row per vector row: the id, ``n_links`` (other vectors linked
    directly) and ``component_id`` (smallest id that links reach, its own
    included).  Vectors that are null, empty or all zero or have a null or
    non-finite component, and vectors with a null label or id, link with
    nothing.  No pair below the threshold is linked; the forest finds nearly
    all others.  Ids and labels must be integers; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                          F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) \
        & F.col("label").isNotNull() & F.col("id").isNotNull()
    nodes = stored(rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
                   .select("id", "n", "label", "vector"), "distinct-vectors")
    kind = nodes.schema["vector"].dataType.simpleString()
    dealt_as = f"leaf long, whole boolean, met long, id long, n long, leaves array<long>, vector {kind}"
    forest: Forest = {}
    while True:
        dealt = nodes.mapInArrow(_deal(spark.sparkContext.broadcast(dict(forest)), trees), dealt_as)
        parties = dealt.groupBy("leaf", "whole", "met").agg(F.count(F.lit(1)).alias("rows"))
        party = F.when(F.col("met").isNotNull(), F.struct("rows", "met"))
        large = stored(parties.groupBy("leaf", "whole").agg(F.sum("rows").alias("rows"), F.max(party).alias("party"))
                       .filter(F.col("rows") > leaf_rows)
                       .select("leaf", "whole", "rows", F.col("party.met").alias("party"),
                               F.coalesce("party.rows", F.lit(0)).alias("party_rows")), "large-leaves")
        unsettled = large.filter("not whole").select("leaf", "rows")
        total, leaves = unsettled.agg(F.sum("rows"), F.count(F.lit(1))).first()
        if not total:
            break
        sample_rows = max(sample_rows, leaves * LEAF_SAMPLE)
        chance = F.pmod(F.xxhash64("id", "leaf", F.lit(len(forest))), F.lit(total)) < sample_rows
        sample = (dealt.select("leaf", "id", "vector").filter(chance).join(unsettled, "leaf")
                  .select("leaf", "rows", "vector").toArrow())
        leaf, before = sample.column("leaf").to_numpy(), len(forest)
        for own in np.unique(leaf):
            part = sample.filter(pa.array(leaf == own))
            points = _unit(part.column("vector").combine_chunks())
            spill = SPILL * float(np.sqrt(2 * max(0.0, 1 - threshold) / points.shape[1]))
            if len(points) > 1:
                grow(forest, int(own), points, part.column("rows")[0].as_py(), leaf_rows, spill)
        if len(forest) == before:
            sample_rows *= 2
    found = stored(_in_blocks(dealt, large, 2 * leaf_rows).groupBy("leaf", "low", "high").applyInArrow(
        _compare(threshold), "id long, links long, top long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("top").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (nodes.join(linked, "id", "left").join(components, nodes["id"] == components["node"], "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    own = rows.withColumn("usable", usable)
    return (own.filter("usable").join(known, ["label", "vector"])
            .select("id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
            .unionByName(own.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"),
                                                         F.col("id").alias("component_id")))
            .withColumnRenamed("id", id_col))
