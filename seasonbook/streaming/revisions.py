"""Bring the published top pitchers report up to date with the lines that have arrived, and list what changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.contracts.model import get_contract
from seasonbook.plans.publishing import check_and_publish
from seasonbook.plans.top_pitchers import CONTRACT_NAME, top_pitchers
from seasonbook.streaming.upsert import upsert_feed

ROW = ["Year", "Player"]
AVERAGES = ["regular_ERA", "regular_win_loss", "post_ERA", "post_win_loss"]
#: Averages that differ by less are equal.
TOLERANCE = 1e-9


def _differs(name: str) -> Column:
    old, new = F.col(f"old_{name}"), F.col(f"new_{name}")
    return F.coalesce(F.abs(old - new) >= TOLERANCE, old.isNull() != new.isNull())


def report_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` adds to, removes from or changes in ``old``, with the averages of both top pitchers reports."""
    sides = [report.toDF(*ROW, *(f"{side}_{name}" for name in AVERAGES)).withColumn(side, F.lit(True)) for side, report in (("old", old), ("new", new))]
    changed = _differs(AVERAGES[0])
    for name in AVERAGES[1:]:
        changed = changed | _differs(name)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    both = sides[0].join(sides[1], ROW, "full").withColumn("change", change).where("change IS NOT NULL")
    return both.select(*ROW, "change", *(f"{side}_{name}" for name in AVERAGES for side in ("old", "new")))


def revise_top_pitchers(
    spark: SparkSession, landing: str, pitching: DataFrame, pitching_post: DataFrame, snapshot: str, checkpoint: str, published: str
) -> DataFrame:
    """Add newly landed feed files to the pitching table, publish the report from it, and return the revisions.

    The old report is the one of ``pitching`` as it was before any feed.  If the
    new one fails a check of its contract, the published file stays as it is.
    """
    current = upsert_feed(spark, landing, pitching, snapshot, checkpoint)
    new, _ = check_and_publish(top_pitchers(current, pitching_post), get_contract(CONTRACT_NAME), published, order_by=ROW, strict=False)
    return report_revisions(top_pitchers(pitching, pitching_post), new)
