"""Documents that hold passages of an evaluation benchmark.

A document is contaminated if a window as long as a benchmark item has a
weighted similarity of at least ``similarity`` to it: over shingles of five
words, each weighing as often as it occurs, the shared weight by the joint
weight.

1. Anchors.  A window that similar misses fewer than a known number of the
   item's shingles, so of that many chosen shingles plus one, at least one
   occurs in it.  Only windows around such an anchor are looked at, and only
   compared with the items that have it.
2. Fingerprints.  Windows and items get a 64-bit SimHash over their words.  Pairs
   whose fingerprints differ in more bits than similar texts' do are dropped.
3. Verification.  The exact similarity of each pair found decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.tables import packed, read_table, unpacked

SHINGLE_WORDS = 5
SEPARATORS = r"""[\s.,;:!?"'()*_-]+"""
#: Anchors sent to every executor at once: 32 bytes each, so well under 64 MB.
ANCHORS_AT_ONCE = 500_000


def words_of(text: Column) -> Column:
    """Lower-case words between white space and common punctuation."""
    # A text that starts or ends with a separator has an empty piece there.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def shingle_at(words: Column, place: Column) -> Column:
    """The hash of the five words from ``place`` (from 0) on."""
    return F.xxhash64(*(F.get(words, place + k) for k in range(SHINGLE_WORDS)))


def shingle_places(words: Column) -> Column:
    """Where the runs of five words start; fewer words have one run, which no run of five equals."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))


def shingles_of(words: Column) -> Column:
    """Hashes of the runs of five words, repeats included."""
    return F.transform(shingle_places(words), lambda place: shingle_at(words, place))


def fingerprint_of(words: str) -> Column:
    """The SimHash of an array column of words: a bit is set if it is set in over half the words' hashes."""
    return F.expr(
        f"""aggregate(sequence(0, 63), struct(0L AS bits, transform({words}, w -> xxhash64(w)) AS hashes),
            (s, bit) -> struct(
                s.bits | shiftleft(CAST(2 * size(filter(s.hashes, h -> (shiftright(h, bit) & 1L) = 1L)) > size(s.hashes) AS bigint), bit) AS bits,
                s.hashes AS hashes),
            s -> s.bits)"""
    )


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared by joint weight of two arrays of hashes, each hash weighing as often as it occurs."""

    def times(hashes: Column, one: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == one))

    shared = F.aggregate(
        F.array_distinct(left), F.lit(0), lambda total, one: total + F.least(times(left, one), times(right, one))
    )
    return shared / (F.size(left) + F.size(right) - shared)


def _items(benchmark: DataFrame) -> DataFrame:
    words = benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
    return words.where(F.size("item_words") >= SHINGLE_WORDS).select(
        "item_id",
        F.xxhash64("item_words").alias("item"),
        "item_words",
        F.size("item_words").alias("length"),
        shingles_of(F.col("item_words")).alias("item_shingles"),
    )


def _anchors(items: DataFrame, similarity: float) -> DataFrame:
    """Evenly spaced shingles of each item, one more than a similar window can miss: (shingle, offset, length, item)."""
    size = F.size("item_shingles")
    count = F.floor(size * F.lit(1 - similarity) + F.lit(1e-9)).cast("int") + 1
    offsets = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.floor(k * size / count).cast("int"))
    spread = items.select("item", "length", "item_shingles", F.explode(F.array_distinct(offsets)).alias("offset"))
    return spread.select(F.element_at("item_shingles", F.col("offset") + 1).alias("shingle"), "offset", "length", "item").distinct()


def _windows(documents: DataFrame, anchors: DataFrame, similarity: float) -> DataFrame:
    """Item-sized windows around every anchor that occurs in a document: (doc_id, item, start, length, words)."""
    anchors = anchors.checkpoint()
    slices = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    anchors = anchors.withColumn("slice", F.pmod(F.hash("shingle", "offset", "item"), F.lit(slices)))
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    placed = words.select("doc_id", "words", F.explode(shingle_places(F.col("words"))).alias("place")).withColumn(
        "shingle", shingle_at(F.col("words"), F.col("place"))
    )
    found = None
    for number in range(slices):
        part = anchors.where(F.col("slice") == number).drop("slice")
        start = F.greatest(F.least(F.col("place") - F.col("offset"), F.size("words") - F.col("length")), F.lit(0))
        hits = placed.join(F.broadcast(part), "shingle").select(
            "doc_id", "item", start.alias("start"), "length", F.slice("words", start + 1, F.col("length")).alias("words")
        )
        found = hits if found is None else found.unionAll(hits)
    return found


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, distance: int = 20) -> DataFrame:
    """Benchmark items found in ``documents``: doc_id, item_id, ``start`` (word, from 0) and ``similarity``.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  One row per document and item, for the most similar
    window, the first of them at ties.  Words are compared in lower case and
    without punctuation.

    NULL and empty texts, and items of fewer than five words, never match.
    Repeated items are each reported.  Documents that share a doc_id count as one.
    """
    items = _items(benchmark)
    windows = _windows(documents, _anchors(items, similarity), similarity).checkpoint()
    texts = windows.select("item", "length", "words").distinct()
    texts = texts.withColumn("fingerprint", fingerprint_of("words")).withColumn("shingles", shingles_of(F.col("words")))
    known = items.withColumn("item_fingerprint", fingerprint_of("item_words"))
    pairs = texts.join(known, ["item", "length"]).where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= distance
    )
    verified = pairs.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles"))).where(
        F.col("similarity") >= similarity
    )
    best = F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start")))
    return (
        windows.join(verified.select("item", "length", "words", "item_id", "similarity"), ["item", "length", "words"])
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.start", "best.similarity")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, distance: int = 20) -> DataFrame:
    """``documents`` without those that hold a benchmark passage, columns unchanged."""
    found = contaminated_passages(documents, benchmark, similarity, distance).select(F.col("doc_id").alias("found")).distinct()
    rows = documents.select(F.col("doc_id").alias("id"), packed(documents).alias("row"))
    return unpacked(rows.join(found, F.col("id").eqNullSafe(F.col("found")), "left_anti"), "row", documents.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document repeats."""
    return contaminated_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
