"""Load the season tables into stored tables that can be read season by season.

A load is one new folder with a table for each source, the rows set aside from
it, and a summary that is written last.  Readers take the newest load that has
its summary, so they never see half of one, and a new load takes the place of the
one before it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seasonbook.functions.names import quoted
from seasonbook.plans.publishing import materialise
from seasonbook.sinks.filesystem import HadoopPaths
from seasonbook.sources.guards import require_rows
from seasonbook.sources.tables import SEASON_TABLES, TABLE_SCHEMAS, SeasonTables
from seasonbook.streaming.feed import new_version
from seasonbook.workspace import shared_folder

STORED_TABLES = tuple(name for name in SEASON_TABLES if name != "pitching_feed")


def sorted_out(table: DataFrame) -> DataFrame:
    """Every different row of ``table`` once, with ``times`` (how often it is stored) and ``reasons`` (why it is unusable; empty if it isn't)."""
    reasons = [F.when(quoted(f.name) < 0, F.lit(f"{f.name} is below 0")) for f in table.schema if isinstance(f.dataType, NumericType)]
    if "playerID" in table.columns:
        reasons.append(F.when(F.col("playerID").isNull(), F.lit("playerID is missing")))
    once = table.groupBy(*map(quoted, table.columns)).agg(F.count(F.lit(1)).alias("times"))
    return once.withColumn("reasons", F.array_compact(F.array(*reasons)))


def _store_table(table: DataFrame, name: str, load: str) -> DataFrame:
    """Write the usable rows and those set aside; return the counts of each season."""
    rows = materialise(sorted_out(table), name)
    usable = F.size("reasons") == 0
    # Few files for each season, and several tasks for a large one.
    rows.where(usable).select(*map(quoted, table.columns)).hint("rebalance", "yearID").write.partitionBy("yearID").parquet(f"{load}/{name}")
    rows.where(~usable).drop("times").write.parquet(f"{load}/{name}_set_aside")
    return rows.groupBy(F.lit(name).alias("table_name"), "yearID").agg(
        F.sum("times").alias("rows_read"),
        (F.sum("times") - F.count(F.lit(1))).alias("copies"),
        F.count_if(~usable).alias("set_aside"),
        F.count_if(usable).alias("loaded"),
    )


def load_season_tables(tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Store ``tables`` as a new load under ``store``; return its summary, one row per table and season.

    Fails if a table is empty, and then stores nothing.
    """
    require_rows(tables)
    spark = next(iter(tables.values())).sparkSession
    load = new_version(store, "load")
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        counts = list(pool.map(lambda name: _store_table(tables[name], name, load), tables))
    summary = counts[0]
    for more in counts[1:]:
        summary = summary.unionAll(more)
    summary.coalesce(1).write.parquet(f"{load}/summary")
    return spark.read.parquet(f"{load}/summary")


def latest_load(spark: SparkSession, store: str) -> str:
    """The folder of the newest complete load under ``store``."""
    paths = HadoopPaths(spark)
    for name in sorted(paths.list_names(store), reverse=True):
        if paths.exists(f"{store}/{name}/summary/_SUCCESS"):
            return f"{store}/{name}"
    raise FileNotFoundError(f"no complete load under {store}")


def read_stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The usable rows of table ``name``; a filter on ``yearID`` reads only these seasons' files."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{latest_load(spark, store)}/{name}").select(*map(quoted, schema.names))


def season_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven season tables of ``folder`` into the shared folder's ``season-tables``."""
    tables = SeasonTables(spark, folder)
    return load_season_tables({name: tables[name] for name in STORED_TABLES}, f"{shared_folder(spark)}/season-tables")


def _season_counts_sql(name: str) -> str:
    numbers = ", ".join(f'"{f.name}"' for f in TABLE_SCHEMAS[name] if isinstance(f.dataType, NumericType))
    missing = " OR playerID IS NULL" if "playerID" in TABLE_SCHEMAS[name].names else ""
    return f"""
SELECT '{name}' AS table_name, yearID, sum(times)::BIGINT AS rows_read, (sum(times) - count(*))::BIGINT AS copies,
       count(*) FILTER (unusable) AS set_aside, count(*) FILTER (NOT unusable) AS loaded
FROM (SELECT *, coalesce(least({numbers}) < 0, false){missing} AS unusable FROM (SELECT *, count(*) AS times FROM {name} GROUP BY ALL))
GROUP BY yearID"""


SEASON_TABLES_LOAD_SQL = " UNION ALL ".join(map(_season_counts_sql, STORED_TABLES))
