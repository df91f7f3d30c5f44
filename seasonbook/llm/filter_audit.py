"""How quality filters interact: what each removes, alone and after the others, in every order.

A filter that looks strict may only remove what another one removes anyway, and
the order decides which of them is blamed for lost good documents.  The audit
finds all filters that each document fails, counts the documents of each
combination, and works out every order from these few counts.

Documents fail for
A: few words, B: repetitive words, C: many capitals, D: symbols of markup or
code, E: repeating the text of a document with a smaller id.
A and B are decided on the rows of a document-term matrix.
"""

from __future__ import annotations

import hashlib
import string
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.tables import read_table
from seasonbook.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3

CAPITALS, SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"
#: In UTF-8, every character but its first byte.
FOLLOWING = bytes(range(0x80, 0xC0))


def many_capitals(text: bytes) -> bool:
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return 100 * capitals > MOST_CAPITALS_PERCENT * len(text.translate(None, FOLLOWING))


MEASURES = {
    "digest": (pa.binary(), lambda text: hashlib.sha256(text).digest()),
    "capitals": (pa.bool_(), many_capitals),
    "symbols": (pa.bool_(), lambda text: any(symbol in text for symbol in SYMBOLS)),
}


def _letters(failed: dict[str, Column]) -> Column:
    """The letters of the filters that a document fails, as one string."""
    return F.concat(*(F.when(F.coalesce(fails, F.lit(False)), F.lit(letter)).otherwise(F.lit("")) for letter, fails in failed.items()))


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: part, good, toxic, ``failed`` (letters of the filters) and ``n``.

    ``documents`` has doc_id, text and part, and ``labels`` doc_id, quality and
    toxic: a document is good or toxic if any of its labels has a 1 there.  NULL
    texts count as empty, and texts may have any length.  A document repeats
    another if that one has the same text and a smaller doc_id; repeated rows
    share their doc_id, so they don't repeat each other, and each counts.  A NULL
    doc_id is smaller than all others and has no label.  Other columns are ignored.
    """
    matrix, _ = term_matrix(documents.select(F.struct("part", "doc_id").alias("key"), "text"), MEASURES)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    measured = row_totals(matrix).select("key.*", "n_words", "n_distinct", *MEASURES).join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    failed = _letters(
        {
            "A": F.col("n_words") < LEAST_WORDS,
            "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
            "C": F.col("capitals"),
            "D": F.col("symbols"),
        }
    )
    # Copies fail the same of these filters, so a text has few combinations, however often it occurs.
    kinds = ["digest", "part", "good", "toxic", "failed"]
    by_id = measured.withColumn("failed", failed).groupBy(*kinds, "doc_id").count()
    # In a struct, a NULL doc_id is smaller than all others.
    by_text = by_id.groupBy(*kinds).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first")).checkpoint()
    originals = by_text.groupBy("digest").agg(F.min(F.struct("first.doc_id")).alias("original"))
    first = F.when(F.struct("first.doc_id") == F.col("original"), F.col("first.count")).otherwise(0)
    split = F.explode(F.array(F.struct(F.lit("").alias("copy"), first.alias("n")), F.struct(F.lit("E").alias("copy"), (F.col("n") - first).alias("n"))))
    return (
        by_text.join(originals, "digest")
        .select("part", "good", "toxic", "failed", split.alias("split"))
        .groupBy("part", "good", "toxic", F.concat("failed", "split.copy").alias("failed"))
        .agg(F.sum("split.n").alias("n"))
    )


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at its place in every order, from ``counts`` as ``failed_filters`` gives them.

    One row per part, ``filter_order`` and ``step`` (from 1), with documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter,
    but were removed before), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (of those removed).  ``shapley`` is what the
    filter removes in all orders together.
    """
    orders = ",".join("".join(order) for order in permutations(filters))
    steps = counts.select("*", F.explode(F.split(F.lit(orders), ",")).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    letter = F.expr("substring(filter_order, step, 1)")
    # Without the failed letters, the filters before this step are as many as before: none of them removed the document.
    there = F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) = step - 1")
    fails = F.expr("contains(failed, substring(filter_order, step, 1))")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # Of the filters that a document fails, each comes first in equally many orders.
    orders_first = (F.lit(len(orders.split(","))) / F.length("failed")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(there & ~fails).alias("kept"),
        total(there & fails).alias("removed"),
        total(~there & fails).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(there & fails & F.col("good")).alias("good_lost"),
        total(there & fails & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * orders_first).otherwise(0)).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents in every order, by language."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    return filter_interactions(failed_filters(documents, read_table(spark, folder, "labels")))
