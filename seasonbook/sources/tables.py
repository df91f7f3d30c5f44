"""Declared schemas of the season tables and a reader that uses them.

Reading with a declared schema keeps a job from depending on what a file
happens to say about itself, and lets Spark prune columns and push filters
into the Parquet scan from the first plan on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_I, _S, _L, _D = IntegerType(), StringType(), LongType(), DoubleType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "teams": _schema(
        ("yearID", _I), ("lgID", _S), ("teamID", _S), ("franchID", _S), ("divID", _S),
        ("Rank", _I), ("G", _I), ("W", _I), ("L", _I), ("R", _I), ("H", _I), ("AB", _I),
        ("name", _S), ("park", _S),
    ),
    "appearances": _schema(
        ("yearID", _I), ("teamID", _S), ("lgID", _S), ("playerID", _S), ("G_all", _I),
        ("GS", _I), ("G_batting", _I), ("G_defense", _I), ("G_P", _I), ("G_C", _I),
        ("G_1B", _I), ("G_2B", _I), ("G_3B", _I), ("G_SS", _I), ("G_LF", _I), ("G_CF", _I),
        ("G_RF", _I), ("G_OF", _I), ("G_DH", _I),
    ),
    "salaries": _schema(
        ("yearID", _I), ("teamID", _S), ("lgID", _S), ("playerID", _S), ("salary", _L),
    ),
    "pitching": _schema(
        ("playerID", _S), ("yearID", _I), ("stint", _I), ("teamID", _S), ("lgID", _S),
        ("W", _I), ("L", _I), ("G", _I), ("GS", _I), ("CG", _I), ("SV", _I), ("IPouts", _I),
        ("H", _I), ("ER", _I), ("HR", _I), ("BB", _I), ("SO", _I), ("ERA", _D),
    ),
    "pitching_post": _schema(
        ("playerID", _S), ("yearID", _I), ("round", _S), ("teamID", _S), ("lgID", _S),
        ("W", _I), ("L", _I), ("G", _I), ("IPouts", _I), ("ER", _I), ("ERA", _D),
    ),
    "allstar_full": _schema(
        ("playerID", _S), ("yearID", _I), ("gameNum", _I), ("gameID", _S), ("teamID", _S),
        ("lgID", _S), ("GP", _I), ("startingPos", _I),
    ),
    "hall_of_fame": _schema(
        ("playerID", _S), ("yearID", _I), ("votedBy", _S), ("ballots", _I), ("needed", _I),
        ("votes", _I), ("inducted", _S), ("category", _S), ("needed_note", _S),
    ),
    "pitching_feed": _schema(
        ("feed_id", _L), ("loaded_at", TimestampNTZType()), ("yearID", _I), ("playerID", _S),
        ("teamID", _S), ("stint", _I), ("W", _I), ("L", _I), ("IPouts", _I), ("ER", _I),
        ("ERA", _D),
    ),
}

# The eight source tables, in the order reports and profiles list them.
SEASON_TABLES = (
    "teams",
    "appearances",
    "salaries",
    "pitching",
    "pitching_post",
    "allstar_full",
    "hall_of_fame",
    "pitching_feed",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_season_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one season table from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class SeasonTables:
    """Lazy access to the season tables of one folder, each read with its schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_season_table(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self[name]
        raise AttributeError(name)
