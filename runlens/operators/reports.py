"""Datasets of the slow-batch report: headline, top trades, anomalous batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.numeric import two_decimals

TOP_K = 20
SLOW_TRADE_COLUMNS = ("calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time", "slow_score")
BATCH_TABLE_COLUMNS = ("eodDate", "phase", "cpu_time_seconds", "total_grid_calls", "cpu_per_secId", "batch_anomaly")


def slow_trades(scored_rows: DataFrame) -> DataFrame:
    """Flagged instrument rows with their score."""
    return scored_rows.where("slow_trade").select(*SLOW_TRADE_COLUMNS)


def report_summary(scored_batches: DataFrame, trades: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """One row: anomalous batches, slow trades, distinct affected instruments,
    floor of the mean score (0 when none) and whether there are more than
    ``top_k`` trades. Two global aggregates, each reduced map-side to one row."""
    batches = scored_batches.agg(F.count_if(F.col("batch_anomaly")).alias("anomalous_batches"))
    t = trades.agg(
        F.count("*").alias("slow_trades"),
        F.count_distinct("secId").alias("affected_instruments"),
        F.coalesce(F.floor(F.avg("slow_score")), F.lit(0)).cast("bigint").alias("avg_score"),
    ).withColumn("more_than_20", F.col("slow_trades") > top_k)
    return batches.crossJoin(t).select(
        F.coalesce("anomalous_batches", F.lit(0)).cast("bigint").alias("anomalous_batches"),
        "slow_trades", "affected_instruments", "avg_score", "more_than_20",
    )


def top_slow_trades(trades: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest scores, ties by ``secId, eodDate, phase, calc_id``; ranked
    1..k. The rank filter is planned as a per-partition group limit, so only
    ``k`` rows per map task reach the final ordering."""
    order = [F.col("slow_score").desc(), F.col("secId").asc(), F.col("eodDate").asc(),
             F.col("phase").asc(), F.col("calc_id").asc()]
    ranked = trades.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), *SLOW_TRADE_COLUMNS)


def batch_anomaly_table(scored_batches: DataFrame) -> DataFrame:
    """Anomalous batches with their key measures, in date then phase order."""
    cols = [c for c in BATCH_TABLE_COLUMNS if c in scored_batches.columns]
    return scored_batches.where("batch_anomaly").select(*cols).orderBy("eodDate", "phase")


def format_report_values(table: DataFrame) -> DataFrame:
    """Two-decimal text for the report's float columns; ``N/A`` for missing values."""
    return table.select(
        "eodDate", "phase",
        two_decimals("cpu_time_seconds").alias("cpu_text"),
        two_decimals("cpu_per_secId").alias("per_secid_text"),
    )


def combine_results(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
