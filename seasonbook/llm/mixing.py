"""A training mix in which each source has a chosen share of the words.

Every source's documents are put in random order and cut into blocks of equal
length in words.  A source's target says how many blocks the mix takes, going
round again once all are used.  These exact quotas are split among the output
parts by a tree: each node deals its blocks to two halves by a multivariate
hypergeometric draw, as if all blocks were shuffled together.  A part then gets
its own blocks, which no other part has, and orders them at random.

Only one row per source reaches the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.llm.tables import packed, read_table, unpacked

#: Blocks in the whole mix, to within one per source.
BLOCKS = 1 << 16
#: Each source's random order is summed up in lanes, so that no task holds a whole source: this many at least, and about
#: so many words in each.
LANES, LANE_WORDS = 1 << 10, 4_000_000
#: Beginnings tried for each source's line.
STARTS = 16


@dataclass(frozen=True)
class Share:
    """One source: its words, and the words that the mix takes of it."""

    source: str | None
    size: int
    target: float


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: int) -> list[float]:
    """1, 2, 3, 1, 2, 3, ..."""
    return [1.0 + k % 3 for k in range(sources)]


def fill_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its own size; what is over goes to the others by weight."""
    targets = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        weight = math.fsum(weights[k] for k in free)
        full = {k for k in free if left * weights[k] / weight > most * sizes[k]}
        if not full:
            for k in free:
                targets[k] = left * weights[k] / weight
            break
        for k in full:
            targets[k] = most * float(sizes[k])
        left -= math.fsum(targets[k] for k in full)
        free -= full
    return targets


def split_blocks(blocks: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """Deal each source's ``blocks`` to ``parts``: one row per part, equally many blocks in each to within one."""
    if parts == 1:
        return blocks[None]
    half = parts // 2
    left = random.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // parts, method="marginals")
    return np.vstack([split_blocks(left, half, random), split_blocks(blocks - left, parts - half, random)])


def lane_bits(words: int) -> int:
    """The number of lanes for a corpus, as a power of two."""
    return max(LANES, -(-words // LANE_WORDS)).bit_length() - 1


def _source_key(source: Column) -> Column:
    return F.struct(source.isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name"))


def _plan(spark: SparkSession, shares: list[Share], parts: int, seed: int) -> DataFrame:
    """One row per source: its size and target, and how its blocks are permuted and dealt to the parts."""
    random = np.random.default_rng(seed)
    length = max(1, math.ceil(sum(share.size for share in shares) / BLOCKS))
    blocks = np.array([math.ceil(share.target / length) for share in shares], np.int64)
    ends = np.cumsum(split_blocks(blocks, parts, random), axis=0).T if shares else []
    rows = []
    for share, count, end in zip(shares, blocks.tolist(), ends, strict=True):
        factor = next(k for k in range(int(count * 0.618) + 1, 2 * count + 2) if math.gcd(k, max(1, count)) == 1)
        key = (share.source is None, share.source or "")
        rows.append((key, share.size, share.target, length, max(1, count), factor, end.tolist()))
    return spark.createDataFrame(
        rows,
        "key struct<missing:boolean,name:string>, source_size long, target double, length long, blocks long, factor long, ends array<long>",
    )


def plan_mix(
    documents: DataFrame, size: Column, identity: Column, weights=cyclic_weights, most: int = 3, parts: int = 8, seed: int = 7
) -> DataFrame:
    """``documents`` (source, ...) with how often the mix takes each, and where.

    Adds ``source_size`` and ``target`` of the document's source, in words, and
    ``uses``: the part that gets the document, for each time it is taken, at most
    ``most`` times.  Documents are taken whole, so a source misses its target by half
    a document at most, and mostly by far less.  ``weights`` gives the weights for a number of sources,
    which are in the order of their code points, NULL last.

    ``size`` is a document's words (0 allowed) and ``identity`` what the random
    order is drawn from: the same documents give the same mix.  Repeated rows
    are documents of their own.  Existing columns of these names are replaced.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 1)
    keyed = documents.select(
        packed(documents).alias("row"), _source_key(F.col("source")).alias("key"), size.alias("size"), order.alias("order")
    )
    narrow = keyed.select("key", "order", "size").checkpoint()
    lane = F.shiftright("order", 63 - lane_bits(narrow.agg(F.sum("size")).first()[0] or 0))
    keyed, narrow = keyed.withColumn("lane", lane), narrow.withColumn("lane", lane)
    lanes = narrow.groupBy("key", "lane").agg(F.sum("size").alias("size"))
    totals = lanes.groupBy("key").agg(F.sum("size").alias("size")).collect()
    sources = sorted((row["key"]["missing"], row["key"]["name"], row["size"]) for row in totals)
    sizes = [size for _, _, size in sources]
    targets = fill_targets(sizes, weights(len(sizes)), most)
    shares = [Share(None if missing else name, size, target) for (missing, name, size), target in zip(sources, targets, strict=True)]
    plan = _plan(documents.sparkSession, shares, parts, seed)

    earlier = Window.partitionBy("key").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lanes.select("key", "lane", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")).join(plan, "key")
    in_lane = Window.partitionBy("key", "lane").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)

    def placed(rows: DataFrame, offsets: DataFrame) -> DataFrame:
        """``rows`` with the middle of each document on its source's line of words."""
        lined = rows.withColumn("end", F.sum("size").over(in_lane)).join(offsets, ["key", "lane"])
        return lined.withColumn("middle", F.col("offset") + F.col("end") - F.ceil(F.col("size") / 2))

    def place(turn: int, start: Column) -> Column:
        """Where the document is in the given turn if the line is turned to begin at ``start``; NULL beyond the blocks dealt."""
        at = F.col("source_size") * turn + F.pmod(F.col("middle") - start, F.greatest("source_size", F.lit(1)))
        return F.when(F.floor(at / F.col("length")) < F.element_at("ends", -1), at)

    def begins(k: int) -> Column:
        return F.floor(F.col("source_size") * k / STARTS)

    # A line may begin anywhere: take the beginning from which whole documents come nearest to the target.
    misses = [
        F.abs(F.sum(F.col("size") * sum(place(turn, begins(k)).isNotNull().cast("int") for turn in range(most))) - F.first("target"))
        for k in range(STARTS)
    ]
    nearest = F.array_min(F.array(*(F.struct(miss.alias("miss"), F.first(begins(k)).alias("start")) for k, miss in enumerate(misses))))
    starts = placed(narrow, offsets).groupBy("key").agg(nearest["start"].alias("start"))

    def part(turn: int) -> Column:
        at = place(turn, F.col("start"))
        dealt = F.floor(at / F.col("length")) * F.col("factor") % F.col("blocks")
        return F.when(at.isNotNull(), F.size(F.filter("ends", lambda end: end <= dealt)))

    uses = F.array_compact(F.array(*(part(turn) for turn in range(most))))
    return unpacked(
        placed(keyed, offsets.join(starts, "key")), "row", documents.columns, {"source_size": F.col("source_size"), "target": F.col("target"), "uses": uses}
    )


def mix_documents(documents: DataFrame, parts: int = 8, seed: int = 7) -> DataFrame:
    """The mix itself: ``documents`` (doc_id, text, source, ...), each row as often as the mix takes it.

    Rows of a part are together and in random order; columns are unchanged.
    """
    # Rows may share a doc_id: with the text, their order is the same each time.
    identity = F.xxhash64("doc_id", "text").alias("identity")
    rows = documents.select(packed(documents).alias("row"), "source", "doc_id", identity, word_count(F.col("text")).alias("size"))
    planned = plan_mix(rows, F.col("size"), F.col("identity"), parts=parts, seed=seed)
    taken = planned.select("row", "doc_id", "source_size", F.posexplode("uses").alias("turn", "part"))
    # A large source's rows go to many tasks.
    lanes = F.greatest(F.lit(16), F.ceil(F.col("source_size") / (parts * LANE_WORDS)))
    lane = F.pmod(F.xxhash64("doc_id", "turn"), lanes)
    mixed = taken.repartition("part", lane).sortWithinPartitions("part", F.xxhash64("turn", "doc_id"))
    return unpacked(mixed, "row", documents.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, for which parts, and its source's size and target."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = plan_mix(documents, F.col("size"), F.col("doc_id"))
    taken = (F.size("uses") * F.col("size")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, F.col("uses").alias("parts"))
