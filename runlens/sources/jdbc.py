"""SQL database sources for the cost measurements.

The batch rollup is pushed to the database as a query, so only one row per
batch crosses the network; instrument slices are read with the slice filter
in the WHERE clause and split into parallel range reads on ``calc_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.dates import business_date, weekday_name
from runlens.functions.numeric import nan_to_null

# Batch rollup executed by the database: one row per business date and phase.
BATCH_ROLLUP_QUERY = """
SELECT CAST(eodDate AS DATE) AS eodDate, phase,
       SUM(calls) AS total_grid_calls,
       SUM(CASE WHEN cpuTime <> cpuTime THEN NULL ELSE cpuTime END) AS cpu_time_seconds,
       COUNT(DISTINCT secId) AS cnt
FROM (SELECT DISTINCT calc_id, eodDate, phase, secId, calls, cpuTime FROM {table}) t
WHERE eodDate IS NOT NULL AND phase IS NOT NULL
GROUP BY CAST(eodDate AS DATE), phase
"""


def read_batch_jdbc(spark: SparkSession, url: str, table: str = "calc_statistics",
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Batch rollup aggregated at the source, with calendar columns added."""
    reader = spark.read.format("jdbc").option("url", url).option("query", BATCH_ROLLUP_QUERY.format(table=table))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(
        F.to_date("eodDate").alias("eodDate"), "phase",
        F.col("total_grid_calls").cast("bigint").alias("total_grid_calls"),
        F.col("cpu_time_seconds").cast("double").alias("cpu_time_seconds"),
        F.col("cnt").cast("bigint").alias("cnt"),
    ).withColumn("date", F.col("eodDate")).withColumn("day_of_week", weekday_name("eodDate"))


def read_instrument_jdbc(spark: SparkSession, url: str, slices: DataFrame, table: str = "calc_statistics",
                         properties: Mapping[str, str] | None = None, num_partitions: int = 8,
                         bounds: tuple[int, int] | None = None) -> DataFrame:
    """Instrument rows of the given ``(eodDate, phase)`` slices, read in
    ``num_partitions`` parallel ranges of ``calc_id`` when ``bounds`` are given.
    The slice match is a semi join on Spark's side, so the slice list is never
    turned into a driver-side loop of per-slice queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if bounds is not None:
        reader = (reader.option("partitionColumn", "calc_id").option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    rows = raw.select(
        "calc_id", business_date("eodDate").alias("eodDate"), "phase", "secId",
        F.col("calls").alias("num_calls"), nan_to_null("cpuTime").alias("cpu_time"),
    ).dropDuplicates(["calc_id"])
    keys = slices.select("eodDate", "phase").distinct()
    return (
        rows.join(keys, ["eodDate", "phase"], "left_semi")
        .withColumn("date", F.col("eodDate")).withColumn("day_of_week", weekday_name("eodDate"))
    )
