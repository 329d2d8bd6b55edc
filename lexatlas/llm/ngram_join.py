"""Documents whose word n-grams overlap, by a join of parity sketches.

A document is the set of its word n-grams.  XOR-hashing the set into bits
gives a sketch; the Hamming distance of two sketches is at most the size of
the sets' symmetric difference, which a Jaccard similarity bounds.  Sketches
are cut into more parts than that bound, so two similar documents agree in at
least one part (pigeonhole) and meet in its bucket.  Sizes are split into
bands, as the bound grows with size.  Meeting pairs are verified on the sets.

Links are found, not listed: equal sets are one node, and a pair in one
component already needs no check, so a group of many copies costs about one
check per member.  No similar pair is missed: after the first round every
pair that meets across two components is compared by one finer sketch per set,
in blocks.  Each set is first verified against its nearest one; sets that may
still link two components meet once more with their n-grams, and a block
returns only links that join components.  A large group of documents that are
alike but not similar enough to link therefore costs the square of its size in
comparisons inside tasks, not in rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexatlas.llm.components import connected_components
from lexatlas.llm.storage import stored, stored_alone
from lexatlas.llm.text_arrays import (SPACED, binary_column, find_words, list_array, mix,
                                      ngram_hashes, slices)

BAND_GROWTH = 1.4
COMMON_BUCKET = 32
BLOCK_SETS = 1000
BLOCK_SHINGLES = 4_000_000
FINE_BITS = 1 << 16

_SALT = np.uint64(0xA0761D6478BD642F)
_FINE_SALT = np.uint64(0xE7037ED1A0B428DB)


def band_edges() -> np.ndarray:
    """First set size of each band."""
    edges = [1]
    while edges[-1] < 1 << 31:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return np.array(edges)


_EDGES = band_edges()


def parts_of_band(band: int, percent: int) -> tuple[int, int, int]:
    """Parts of a band's sketches, and how many agreeing parts may be spared as empty or common.

    The smaller of two similar sets has at most m n-grams, so they differ in
    at most m * (100 - percent) / percent.  They agree in all other parts: one
    more than may be spared.
    """
    least, most = int(_EDGES[band]), int(_EDGES[band + 1]) - 1
    differ = most * (100 - percent) // percent
    parts = 1.15 * differ + 1
    empty = 1 + math.ceil(1.3 * parts * math.exp(-least / parts))
    common = 2 + differ // 20
    return differ + 1 + empty + common, empty, common


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text.

    A text with fewer words is one n-gram of all its words; one without words
    has none.
    """
    for i, j in slices(offsets):
        words = find_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SPACED, lower=True)
        grams = ngram_hashes(words.hashes, size)
        for first, last in zip(words.first[:-1], words.first[1:]):
            if last - first >= size:
                yield np.unique(grams[first:last - size + 1])
            elif last > first:
                yield ngram_hashes(words.hashes[first:last], int(last - first)) ^ np.uint64(last - first)
            else:
                yield np.zeros(0, dtype=np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    total = np.add.reduce(mix(shingles ^ _SALT)) + np.uint64(len(shingles)) if len(shingles) else np.uint64(0)
    return int(np.uint64(total).view(np.int64))


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Bucket of each part of a set's parity sketches, in every band where it may meet a similar set.

    Every n-gram flips one of 2**32 bits of its part.  A part is named by the
    XOR of a random number for each set bit, so equal names mean equal bits.
    The low seven bits of a bucket's number name its band.

    Parts without a set bit say nothing.  They are left out unless a set has
    more of them than may be spared.
    """
    n, out = len(shingles), []
    if not n:
        return np.zeros(0, dtype=np.uint64)
    lowest = np.searchsorted(_EDGES, -(-n * percent // 100), side="right") - 1
    highest = np.searchsorted(_EDGES, n, side="right") - 1
    bit = mix(shingles + _SALT)
    for band in range(int(lowest), int(highest) + 1):
        parts, empty, _ = parts_of_band(band, percent)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sketch = np.bitwise_xor.reduceat(bit, begins)
        place = part[begins]
        place, sketch = place[sketch != 0], sketch[sketch != 0]
        if parts - len(place) > empty:
            full = np.zeros(parts, dtype=np.uint64)
            full[place.astype(np.int64)] = sketch
            place, sketch = np.arange(parts, dtype=np.uint64), full
        key = mix(sketch ^ mix(place * np.uint64(128) + np.uint64(band) + _SALT))
        out.append(key & ~np.uint64(127) | np.uint64(band))
    return np.concatenate(out)


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch of a whole set, with four to eight bits an n-gram and at most ``FINE_BITS``.

    Its length is a power of two, so XOR-ing its halves gives the shorter
    sketch of the same set.
    """
    bits = min(FINE_BITS, 64 << (len(shingles) // 16).bit_length())
    place = (mix(shingles ^ _FINE_SALT) & np.uint64(bits - 1)).astype(np.int64)
    odd = np.bincount(place, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s)) for s in shingle_sets(*binary_column(batch.column(1)), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([s for _, s in found], pa.int64())], ["id", "n_shingles", "set"])
    return run


def _keys(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            sets, keys, rows = [], [], 0
            for shingles in shingle_sets(*binary_column(batch.column(0)), size):
                own = set_id(shingles)
                if not len(shingles) or own in seen:
                    continue
                seen.add(own)
                keys.append(sketch_keys(shingles, percent))
                sets.append(np.full(len(keys[-1]), own, dtype=np.int64))
                rows += len(sets[-1])
                if rows > 500_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sets))],
                        ["key", "set"])
                    sets, keys, rows = [], [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sets))],
                    ["key", "set"])
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, out = batch.column(0).to_numpy(zero_copy_only=False), []
            for own, shingles in zip(expected, shingle_sets(*binary_column(batch.column(1)), size)):
                if set_id(shingles) == own:
                    out.append((own, len(shingles), fine_sketch(shingles).tobytes(), shingles.tobytes()))
            own, sizes, sketches, shingles = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(shingles, pa.binary())], ["set", "size", "sketch", "shingles"])
    return run


def _overlap(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` per cent of what either has."""
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(two) - common)


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for row in range(batch.num_rows):
                one = np.frombuffer(batch.column(2)[row].as_buffer(), dtype=np.uint64)
                two = np.frombuffer(batch.column(3)[row].as_buffer(), dtype=np.uint64)
                keep[row] = _overlap(one, two, percent)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep))
    return run


def _meetings(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, set) of every bucket in which possibly similar sets meet.

    Similar sets agree in more parts than their band spares, so a set that
    meets others in no more buckets than that has no similar set.  A set in no
    more common buckets than may be spared leaves those: another bucket still
    holds it with every similar set.
    """
    rows = docs.select("text").mapInArrow(_keys(size, percent), "key long, set long")
    by_key = Window.partitionBy("key").orderBy("set")
    near = (rows.withColumn("before", F.lag("set").over(by_key))
            .withColumn("after", F.lead("set").over(by_key)))
    shared = stored(near.filter("coalesce(before, set) != set or coalesce(after, set) != set")
                    .select("key", "set").distinct(), "sketch-buckets")
    band = F.col("key").bitwiseAND(127)
    spared = F.get(F.array(*[F.lit(parts_of_band(b, percent)[2]) for b in range(len(_EDGES) - 1)]), F.col("band"))
    for _ in range(2):
        often = (shared.groupBy("set", band.alias("band")).count().filter(F.col("count") > spared)
                 .select("set", "band"))
        shared = shared.withColumn("band", band).join(often, ["set", "band"], "left_semi")
        several = shared.groupBy("key").count().filter("count > 1").select("key")
        shared = stored(shared.join(several, "key", "left_semi").select("key", "set"), "sketch-buckets")
    common = (shared.groupBy("key").count().filter(F.col("count") > COMMON_BUCKET)
              .select("key", F.lit(True).alias("common")))
    marked = shared.join(common, "key", "left").withColumn("band", band)
    light = (marked.filter("common").groupBy("set", "band").count().filter(F.col("count") <= spared)
             .select("set", "band", F.lit(True).alias("light")))
    kept = (marked.join(light, ["set", "band"], "left")
            .filter("common is null or light is null").select("key", "set"))
    return kept


def _likeliest_pairs(meetings: DataFrame) -> DataFrame:
    """For each set the smaller neighbour that it meets most often."""
    before = F.lag("set").over(Window.partitionBy("key").orderBy("set"))
    pairs = (meetings.withColumn("a", before).filter("a is not null")
             .groupBy("a", F.col("set").alias("b")).count())
    return pairs.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")


def _neighbourhoods(meetings: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """(home, set, size, component, block, low, high): sets to compare, in blocks of bounded size.

    All buckets with the same smallest set are one neighbourhood, which holds
    a set once however many buckets it shares.  Only buckets that more than
    one component enters count.  A neighbourhood is cut into blocks, and every
    two blocks meet in one group (home, low, high), except two blocks of the
    neighbourhood's largest component.
    """
    labelled = (meetings.join(components.withColumnRenamed("node", "set"), "set", "left")
                .select("key", "set", F.coalesce("component", "set").alias("component")))
    mixed = (labelled.groupBy("key").agg(F.min("set").alias("home"), F.min("component").alias("least"),
                                         F.max("component").alias("most"))
             .filter("least != most").select("key", "home"))
    members = stored(labelled.join(mixed, "key").select("home", "set", "component").distinct()
                     .join(sets.select("set", "size"), "set"), "neighbourhoods")
    room = F.greatest(F.lit(BLOCK_SHINGLES // BLOCK_SETS), "size")
    sizes = (members.groupBy("home", "component").agg(F.sum(room).alias("room")).groupBy("home")
             .agg(F.max_by("component", F.struct("room", "component")).alias("main"),
                  F.ceil(F.max("room") / BLOCK_SHINGLES).alias("main_blocks"),
                  F.ceil((F.sum("room") - F.max("room")) / BLOCK_SHINGLES).alias("other_blocks")))
    in_main, spread = F.col("component") == F.col("main"), F.xxhash64("set")
    return (members.join(sizes, "home")
            .withColumn("block", F.when(in_main, F.pmod(spread, "main_blocks"))
                        .otherwise(F.col("main_blocks") + F.pmod(spread, "other_blocks")))
            .withColumn("facing", F.explode(F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(F.lit(0)),
                                                       F.col("main_blocks") + F.col("other_blocks") - 1)))
            .select("home", "set", "size", "component", "block", F.least("block", "facing").alias("low"),
                    F.greatest("block", "facing").alias("high")))


def _maybe_similar(group: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row of a group's lower block, the rows it may be similar to, and their sketches' distances.

    Only rows of different components are compared.  The Hamming distance of
    two sketches is at most the sets' symmetric difference, so no similar pair
    is left out.
    """
    component, size, block, low, high = (
        group[name].to_numpy() for name in ("component", "size", "block", "low", "high"))
    sketches = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group["sketch"].combine_chunks()]
    words = min(map(len, sketches))
    sketches = np.stack([np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in sketches])
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for at, row in enumerate(left):
        facing = right[at + 1:] if low[0] == high[0] else right
        facing = facing[component[facing] != component[row]]
        apart = np.bitwise_count(sketches[facing] ^ sketches[row]).sum(axis=1, dtype=np.int64)
        near = apart * (100 + percent) <= (size[facing] + size[row]) * (100 - percent)
        if near.any():
            yield row, facing[near], apart[near]


def _nearest(percent: int):
    def run(group: pa.Table) -> pa.Table:
        sets = group["set"].to_numpy()
        least = np.full(len(sets), np.iinfo(np.int64).max)
        nearest = np.full(len(sets), -1)
        for row, facing, apart in _maybe_similar(group, percent):
            closer = apart < least[facing]
            least[facing[closer]], nearest[facing[closer]] = apart[closer], row
            if apart.min() < least[row]:
                least[row], nearest[row] = apart.min(), facing[apart.argmin()]
        found = nearest >= 0
        return pa.table({"set": sets[found], "other": sets[nearest[found]], "apart": least[found]})
    return run


def _joining_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        sets, component = group["set"].to_numpy(), group["component"].to_numpy()
        shingles = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group["shingles"].combine_chunks()]
        label = component.copy()
        links = []
        for row, facing, apart in _maybe_similar(group, percent):
            for other in facing[np.argsort(apart, kind="stable")]:
                if label[row] != label[other] and _overlap(shingles[row], shingles[other], percent):
                    links.append((sets[row], sets[other]))
                    label[label == label[other]] = label[row]
        one, two = zip(*links) if links else ([], [])
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(two, pa.int64())})
    return run


def _nearest_sets(meetings: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set, other): each set that may be similar to one of another component, and the nearest such set."""
    return (_neighbourhoods(meetings, components, sets).join(sets.select("set", "sketch"), "set")
            .groupBy("home", "low", "high").applyInArrow(_nearest(percent), "set long, other long, apart long")
            .groupBy("set").agg(F.min_by("other", F.struct("apart", "other")).alias("other")))


def _links_between(meetings: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar sets, at most one fewer than a group has sets."""
    return (_neighbourhoods(meetings, components, sets).join(sets.select("set", "sketch", "shingles"), "set")
            .groupBy("home", "low", "high").applyInArrow(_joining_links(percent), "a long, b long"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of documents linked by overlapping word n-grams.

    Two documents link when the n-grams they share are at least ``percent``
    per cent of those either has.  Words are what ASCII white space separates,
    with A-Z lower-cased.  Returns one row per document row: the id,
    ``n_shingles`` (size of its set) and ``component_id`` (smallest id that
    links reach, its own included).  Null texts and texts without words have
    an empty set and link with nothing, and so do rows with a null id.  Rows
    that repeat an id are one document with several texts.  Other columns are
    ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(docs.mapInArrow(_sets(size), f"id {kind}, n_shingles long, set long"), "shingle-sets")
    linkable = docs.filter("id is not null")
    meetings = stored_alone(lambda: _meetings(linkable, size, percent), "sketch-meetings")
    holders = (rows.filter("id is not null").join(meetings.select("set").distinct(), "set")
               .groupBy("set").agg(F.min("id").alias("id")))
    sets = stored(linkable.join(holders, "id").select("set", "text")
                  .mapInArrow(_shingles(size), "set long, size long, sketch binary, shingles binary")
                  .dropDuplicates(["set"]), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("one"))
        two = sets.select(F.col("set").alias("b"), F.col("shingles").alias("two"))
        return stored(pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")
                      .mapInArrow(_similar(percent), "a long, b long"), "similar-sets")

    links = verified(_likeliest_pairs(meetings))
    components = connected_components(links)
    near = stored_alone(lambda: _nearest_sets(meetings, components, sets, percent), "nearest-sets")
    pairs = near.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
    links = links.unionByName(verified(pairs))
    components = connected_components(links)
    unsettled = meetings.join(near.select("set"), "set", "left_semi")
    between = stored_alone(lambda: _links_between(unsettled, components, sets, percent), "similar-sets")
    components = connected_components(links.unionByName(between))
    grouped = (rows.join(components.withColumnRenamed("node", "set"), "set", "left")
               .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set"))))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return (grouped.join(least.filter("component is not null"), "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
