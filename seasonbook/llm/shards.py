"""Output shards of near-equal weight, by histogram sort.

Rows are ordered by the hash of a group key (for documents: the text), then by
the hash of an id.  The boundaries between shards are found by counting: each
pass sums the exact weight below many probes at once and narrows the range of
every boundary, until the weight below it is close enough to its target.  Only
these sums reach the Spark driver.  The rows themselves are then exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.llm.tables import packed, read_table, unpacked
from seasonbook.workspace import fresh_folder

#: Each pass splits a range into at most two to this power steps.
PROBE_BITS = 10
LARGEST = 2**63 - 1
#: Share of a shard's weight by which a boundary may move to keep a group whole.
WHOLE_GROUPS = 0.125


@dataclass(frozen=True)
class Boundary:
    """Where a shard begins: the rows from (group, tie) on belong to it or a later one."""

    group: int
    tie: int


@dataclass
class _Search:
    """The range that still holds one boundary: of group hashes, or of tie hashes within one group."""

    target: float
    group: int | None = None
    low: int = 0
    high: int = LARGEST
    below: int = 0
    found: Boundary | None = None

    def at(self, value: int) -> Boundary:
        return Boundary(value, 0) if self.group is None else Boundary(self.group, value)

    def narrow(self, bins: list, tolerance: float, whole: float) -> None:
        """``bins``: (smallest hash, largest hash, weight) of this range's rows, in order.

        A boundary may miss its target by ``tolerance``, or by ``whole`` to keep one group together.
        """
        for first, last, weight in bins:
            if self.below + weight < self.target:
                self.below += weight
                continue
            missing, excess = self.target - self.below, self.below + weight - self.target
            if missing <= min(tolerance, excess):
                self.found = self.at(first)
            elif excess <= tolerance:
                self.found = self.at(last + 1) if last < LARGEST else self.at(last)
            elif first < last:
                self.low, self.high = first, last
            elif self.group is None and min(missing, excess) <= whole:
                self.found = self.at(first if missing <= excess or first == LARGEST else first + 1)
            elif self.group is None:
                self.group, self.low, self.high = first, 0, LARGEST
            else:
                self.found = self.at(first if missing <= excess or first == LARGEST else first + 1)
            return
        self.found = self.at(self.high)


def _hash(*values: Column) -> Column:
    """A hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*values), 1)


def _bins(rows: DataFrame, searches: list[_Search]) -> dict[tuple, list]:
    """The rows of each search's range, summed over equal steps of the hash."""
    ranges = sorted({(s.group is not None, s.group or 0, s.low, s.high) for s in searches})
    places = []
    for number, (in_group, group, low, high) in enumerate(ranges):
        value = F.col("tie") if in_group else F.col("group")
        inside = value.between(low, high)
        if in_group:
            inside &= F.col("group") == group
        step = F.shiftright(value - F.lit(low), max(0, (high - low).bit_length() - PROBE_BITS))
        places.append(F.when(inside, F.struct(F.lit(number).alias("range"), step.alias("bin"), value.alias("value"))))
    held = F.array_compact(F.array(*places))
    summed = (
        rows.select(F.explode(held).alias("place"), "weight")
        .groupBy("place.range", "place.bin")
        .agg(F.min("place.value").alias("first"), F.max("place.value").alias("last"), F.sum("weight").alias("weight"))
    )
    found: dict[tuple, list] = {key: [] for key in ranges}
    for row in summed.collect():
        found[ranges[row["range"]]].append((row["first"], row["last"], row["weight"]))
    return {key: sorted(bins) for key, bins in found.items()}


def boundaries(rows: DataFrame, shards: int, tolerance: float) -> list[Boundary]:
    """The starts of shards 1 to ``shards`` - 1 over ``rows`` (group, tie, weight).

    ``tolerance`` is the share of a shard's weight by which a boundary may miss
    its target.  To keep a group whole it may miss by ``WHOLE_GROUPS``; a group
    too large for that is split between its rows, at the row edge nearest to the
    target.
    """
    total = rows.agg(F.sum("weight")).first()[0] or 0
    searches = [_Search(target=total * k / shards) for k in range(1, shards)]
    while open_ones := [s for s in searches if s.found is None]:
        bins = _bins(rows, open_ones)
        for search in open_ones:
            search.narrow(bins[(search.group is not None, search.group or 0, search.low, search.high)], tolerance * total / shards, WHOLE_GROUPS * total / shards)
    return [s.found for s in searches]


def shard_rows(
    rows: DataFrame,
    shards: int,
    weight: Column,
    group: Column,
    tie: Column,
    tolerance: float = 0.01,
    lane_weight: int = 32 << 20,
) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shards have near-equal sums of ``weight`` (a positive whole number).  Rows
    of one ``group`` share a shard unless the group is too large for that.
    Each shard is dealt into lanes of about ``lane_weight`` by the hash of
    ``tie``, so that no task holds a whole shard; slots run lane by lane, and
    inside a lane in a random order that also keeps repeated rows apart.

    NULL groups and ties count as values like any other, and repeated rows keep
    one slot each.  An empty table stays empty.  Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced.
    """
    keyed = rows.select(
        packed(rows).alias("row"), _hash(group).alias("group"), _hash(tie).alias("tie"), weight.cast("long").alias("weight")
    )
    counted = keyed.select("group", "tie", "weight").checkpoint()
    starts = boundaries(counted, shards, tolerance)
    lanes = max(1, round((counted.agg(F.sum("weight")).first()[0] or 0) / shards / lane_weight))
    shard = F.lit(0)
    for start in starts:
        after = (F.col("group") > start.group) | ((F.col("group") == start.group) & (F.col("tie") >= start.tie))
        shard = shard + after.cast("int")
    lane = (F.xxhash64("tie") % lanes + lanes) % lanes
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy(shard.alias("shard"), lane.alias("lane"))
        .count()
        .select("shard", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    # Rows that share group and tie are told apart by their number, or they would follow each other.
    same = Window.partitionBy("shard", "lane", "group", "tie").orderBy("weight")
    in_lane = Window.partitionBy("shard", "lane").orderBy(F.xxhash64("group", "tie", "copy"), "group", "tie", "copy")
    placed = (
        keyed.select("row", "group", "tie", "weight", shard.alias("shard"), lane.alias("lane"))
        .repartition("shard", "lane")
        .withColumn("copy", F.row_number().over(same))
        .withColumn("place", F.row_number().over(in_lane) - 1)
        .join(offsets, ["shard", "lane"])
    )
    return unpacked(placed, "row", rows.columns, {"shard": F.col("shard"), "slot": F.col("offset") + F.col("place")})


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (NULL: none) plus 1, for the separator that follows it in a file."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` (doc_id, text, ...) in shards of near-equal bytes, equal texts together."""
    return shard_rows(documents, shards, text_bytes(F.col("text")), F.col("text"), F.col("doc_id"))


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write rows that have their ``shard`` and ``slot`` to the new Parquet folder ``path``, and read them back.

    Each shard has a folder of its own.  Inside a file, rows are in the order of their slots.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Write all documents, whole, to shards in the shared folder and read them back, one digest row each.

    A row has the document's shard and slot, its size in bytes and the CRC-32 of its text (NULL: as if empty).
    """
    documents = read_table(spark, folder, "documents")
    placed = shard_rows(documents, shards, text_bytes(F.col("text")), F.xxhash64("text"), F.col("doc_id"))
    return write_shards(placed, fresh_folder(spark, "shards")).select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
