"""How likely a career like each player's is to lead to the Hall of Fame."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.plans.publishing import materialise
from seasonbook.plans.teammates import PLACEHOLDER_PLAYER
from seasonbook.sources.tables import SeasonTables

#: Players are dealt to this many parts; each part is scored by a model that learned from the others.
PARTS = 4
#: A career is finished if it ended so many seasons before the latest one.
YEARS_SINCE_LAST_SEASON = 5
REGULARISATION = 1e-4

#: Column of the career table: how it is worked out from its source.
APPEARANCES = {"seasons": "count(DISTINCT yearID)", "games": "sum(G_all)", "pitched": "sum(G_P)", "caught": "sum(G_C)"}
PITCHING = {"wins": "sum(W)", "losses": "sum(L)", "saves": "sum(SV)", "outs": "sum(IPouts)", "runs": "sum(ER)", "strikeouts": "sum(SO)"}
SALARIES = {"best_pay": "max(relative_pay)", "mean_pay": "avg(relative_pay)"}
ALLSTAR = {"selections": "count(DISTINCT yearID)", "starts": "count(startingPos)"}
MEASURES = [*APPEARANCES, *PITCHING, *SALARIES, *ALLSTAR]


def careers(appearances: DataFrame, pitching: DataFrame, salaries: DataFrame, allstar: DataFrame) -> DataFrame:
    """One row per player with the career's ``MEASURES`` and last season; exact copies count once, and what is unknown is 0.

    Pay is relative to the season's mean, as amounts rise over the years.
    """

    def totals(table: DataFrame, measures: dict[str, str]) -> DataFrame:
        return table.groupBy("playerID").agg(*(F.expr(measure).alias(name) for name, measure in measures.items()))

    def rows_by_player(table: DataFrame) -> DataFrame:
        """Without copies, and dealt out by player once: leaving out copies, totals and joins then need no other exchange."""
        return table.where(F.col("playerID") != PLACEHOLDER_PLAYER).repartition("playerID").distinct()

    paid = salaries.distinct()
    usual = paid.groupBy("yearID").agg(F.avg("salary").alias("usual"))
    relative = paid.join(F.broadcast(usual), "yearID").withColumn("relative_pay", F.try_divide(F.col("salary").cast("double"), "usual"))
    found = totals(rows_by_player(appearances), APPEARANCES | {"last_season": "max(yearID)"})
    for table, measures in ((rows_by_player(pitching), PITCHING), (relative, SALARIES), (rows_by_player(allstar), ALLSTAR)):
        found = found.join(totals(table, measures), "playerID", "left")
    return found.na.fill(0, MEASURES)


def hall_of_fame_outlook(career_table: DataFrame, hall_of_fame: DataFrame) -> DataFrame:
    """(playerID, inducted, score): ``score`` estimates the probability that such a career leads to induction.

    A logistic regression learns from finished careers.  No player is scored by a
    model that saw whether this player was inducted.  Where the other parts hold
    only inductees or none, their share is the score, and 0 where they hold nobody.
    """
    inductees = hall_of_fame.where("inducted = 'Y'").select("playerID", F.lit(True).alias("inducted")).distinct()
    # Logarithms beside the plain totals let the model bend.
    bent = [F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))).alias(f"log_{name}") for name in MEASURES]
    players = career_table.join(inductees, "playerID", "left").select(
        "playerID",
        "last_season",
        F.coalesce("inducted", F.lit(False)).alias("inducted"),
        F.pmod(F.xxhash64("playerID"), F.lit(PARTS)).alias("part"),
        *(F.col(name).cast("double").alias(name) for name in MEASURES),
        *bent,
    )
    players = materialise(players, "careers")
    latest = players.agg(F.max("last_season")).first()[0] or 0
    finished = players.where(F.col("last_season") <= latest - YEARS_SINCE_LAST_SEASON).withColumn("label", F.col("inducted").cast("double"))
    shares = {row.part: row for row in finished.groupBy("part").agg(F.count(F.lit(1)).alias("players"), F.sum("label").alias("inducted")).collect()}
    inputs = [*MEASURES, *(f"log_{name}" for name in MEASURES)]
    steps = [
        VectorAssembler(inputCols=inputs, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, maxIter=60, standardization=False),
    ]

    def scored(part: int) -> DataFrame:
        own = players.where(F.col("part") == part)
        others = [row for number, row in shares.items() if number != part]
        known, inducted = sum(row.players for row in others), sum(row.inducted for row in others)
        if inducted in (0, known):
            return own.select("playerID", "inducted", F.lit(inducted / known if known else 0.0).alias("score"))
        model = Pipeline(stages=steps).fit(finished.where(F.col("part") != part))
        return model.transform(own).select("playerID", "inducted", vector_to_array("probability")[1].alias("score"))

    return reduce(DataFrame.unionAll, map(scored, range(PARTS)))


def hall_of_fame_outlook_job(spark: SparkSession, folder: str) -> DataFrame:
    """The Hall of Fame outlook of every player."""
    tables = SeasonTables(spark, folder)
    return hall_of_fame_outlook(careers(tables.appearances, tables.pitching, tables.salaries, tables.allstar_full), tables.hall_of_fame)
