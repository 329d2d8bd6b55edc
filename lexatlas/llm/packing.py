"""Training sequences of several permitted lengths, packed by best fit.

Documents are laid into sequences largest first, each into the open sequence
with the least room that still takes it.  When none does, a new one is opened.
Which size to open is settled by cost: a group is packed once for every
smallest size to open, every sequence is cut down to the smallest permitted
length that holds its contents, and the cheapest result stays.

Groups of bounded size are packed independently, so the work spreads over the
cluster; within a group best fit leaves little room, and more groups cost at
most a few open sequences each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PIECES = 50_000
ATTENTION_SPAN = 65_536


def sequence_cost(length: int) -> float:
    """Cost of one training sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / ATTENTION_SPAN)


def _fit(lengths: Sequence[int], capacities: Sequence[int], smallest: int) -> tuple[list[int], list[int]]:
    """Best fit of descending lengths; new sequences have at least the size ``smallest``."""
    rooms: list[tuple[int, int]] = []
    used, place = [], []
    for length in lengths:
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, own = rooms.pop(at)
        else:
            room, own = next(c for c in capacities if c >= max(length, smallest)), len(used)
            used.append(0)
        place.append(own)
        used[own] += length
        if room > length:
            insort(rooms, (room - length, own))
    return place, used


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[list[int], list[int]]:
    """Sequence of each of the descending lengths, and every sequence's final size."""
    capacities, best = sorted(capacities), None
    for smallest in capacities:
        place, used = _fit(lengths, capacities, smallest)
        sizes = [capacities[bisect_left(capacities, n)] for n in used]
        cost = sum(map(sequence_cost, sizes))
        if best is None or cost < best[0]:
            best = cost, place, sizes
    return best[1], best[2]


def pack_documents(docs: DataFrame, capacities: Sequence[int] = (8192, 16384, 32768), id_col: str = "doc_id",
                   text_col: str = "text", length_col: str | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Lay every document into sequences of the permitted lengths.

    A document is as long as ``length_col`` says, or as its UTF-8 bytes for
    byte-level models, plus one end mark; null counts as 0.  One longer than
    the largest sequence is split, every piece but the last filling one.
    Returns a row per piece: the id, ``piece`` (from 0), ``start`` in the
    document, ``length``, ``sequence``, its ``capacity`` and the piece's
    ``offset`` in it.  Rows with a null or repeated id are each laid out like any
    other.  Other columns are ignored; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    largest = max(capacities)
    length = F.col(length_col) if length_col else F.octet_length(F.col(text_col))
    pieces = (docs.select(F.col(id_col).alias("id"), (F.coalesce(length, F.lit(0)).cast("long") + 1).alias("total"))
              .select("id", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / largest).cast("int")))
                      .alias("piece"))
              .select("id", "piece", (F.col("piece").cast("long") * largest).alias("start"), "total")
              .withColumn("length", F.least(F.lit(largest), F.col("total") - F.col("start")).cast("int"))
              .drop("total"))
    groups = -(-pieces.count() // group_pieces) or 1

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        lengths = group.column("length").to_pylist()
        place, sizes = best_fit(lengths, capacities)
        first = group.column("bucket")[0].as_py() * (2 * group_pieces + 1_000_000)
        filled, offsets = [0] * len(sizes), []
        for own, length in zip(place, lengths):
            offsets.append(filled[own])
            filled[own] += length
        return (group.drop_columns("bucket")
                .append_column("sequence", pa.array([first + own for own in place], pa.int64()))
                .append_column("capacity", pa.array([sizes[own] for own in place], pa.int32()))
                .append_column("offset", pa.array(offsets, pa.int32())))

    bucket = F.pmod(F.xxhash64("id", "piece", "start", "length"), F.lit(groups)).cast("int")
    packed = (pieces.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(
        pack, f"id {kind}, piece int, start long, length int, sequence long, capacity int, offset int"))
    return packed.withColumnRenamed("id", id_col)
