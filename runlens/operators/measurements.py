"""Instrument rows, batch rows and their calendar and cost features.

Instrument rows come from the raw cost table ``calc_statistics``: a re-delivered
measurement is an exact copy with the same ``calc_id`` and is counted once, rows
with no business date or phase are dropped, and NaN CPU reads as NULL.
Batch rows come either from the delivered ``batch_summary`` totals or from
rolling instrument rows up per business date and phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.dates import business_date, leading_date, weekday_name
from runlens.functions.numeric import exact_sum, nan_to_null, safe_ratio

BATCH_KEYS = ("eodDate", "phase")


def instrument_rows(calc_statistics: DataFrame) -> DataFrame:
    """Clean instrument rows: ``calc_id, eodDate (date), phase, secId, num_calls, cpu_time``.

    A re-delivered measurement is an exact copy of every column, so removing
    copies is a ``distinct`` over the projected columns. Unlike a
    de-duplication on ``calc_id`` alone, it is a hash aggregate, and no later
    step can prune columns out of it, so every branch of a plan (rows, peer
    thresholds, rollups) shares one shuffle of the raw table. Copies meet by
    ``calc_id`` before they are removed: they are rare, so looking for them in
    each part of the table first would only fill the memory of its task. The null
    filter runs first and is pushed into the Parquet scan."""
    return (
        calc_statistics
        .where(F.col("eodDate").isNotNull() & F.col("phase").isNotNull())
        .select(
            "calc_id",
            business_date("eodDate").alias("eodDate"),
            "phase",
            "secId",
            F.col("calls").alias("num_calls"),
            nan_to_null("cpuTime").alias("cpu_time"),
        )
        .repartition("calc_id")
        .distinct()
    )


def with_calendar(df: DataFrame, date_col: str = "eodDate") -> DataFrame:
    """Add ``date`` (calendar date, time cut) and ``day_of_week`` (English name)."""
    return (
        df.withColumn("date", business_date(date_col))
        .withColumn("day_of_week", weekday_name("date"))
    )


def measurement_calendar(calc_statistics: DataFrame) -> DataFrame:
    """One row per distinct ``calc_id`` with its business date and weekday name."""
    return (
        calc_statistics.select("calc_id", business_date("eodDate").alias("date"))
        .dropDuplicates(["calc_id"])
        .withColumn("day_of_week", weekday_name("date"))
    )


def batch_rows(batch_summary: DataFrame) -> DataFrame:
    """Delivered batch totals: exact duplicate rows once, ``eodDate`` from the
    leading ``yyyy-mm-dd`` of the delivered text."""
    return (
        batch_summary.distinct()
        .select(
            leading_date("eodDate").alias("eodDate"),
            "phase",
            F.col("total_grid_calls").cast("bigint").alias("total_grid_calls"),
            nan_to_null(F.col("cpu_time_seconds").cast("double")).alias("cpu_time_seconds"),
            F.col("cnt").cast("bigint").alias("cnt"),
        )
    )


def batch_rollup(rows: DataFrame) -> DataFrame:
    """Per (business date, phase): sum of calls, sum of CPU (NULL and NaN
    skipped, NULL when none), and the number of distinct non-null instruments.

    Partial aggregation runs before the shuffle, and the distinct count is
    planned as a two-level aggregate on ``(eodDate, phase, secId)``, so a hot
    instrument collapses to one row per map task before any data moves."""
    return rows.groupBy(*BATCH_KEYS).agg(
        F.sum("num_calls").alias("total_grid_calls"),
        exact_sum("cpu_time").alias("cpu_time_seconds"),
        F.count_distinct("secId").alias("cnt"),
    )


def batch_unit_costs(batches: DataFrame) -> DataFrame:
    """Add ``cpu_per_secId`` and ``cpu_per_call``; a zero or NULL divisor gives NULL."""
    return (
        batches.withColumn("cpu_per_secId", safe_ratio("cpu_time_seconds", "cnt"))
        .withColumn("cpu_per_call", safe_ratio("cpu_time_seconds", "total_grid_calls"))
    )


def weekday_baseline(batches: DataFrame) -> DataFrame:
    """Median CPU per (phase, weekday) over all history, interpolated between the
    middle two values. The result has one row per phase and weekday."""
    return (
        batches.withColumn("day_of_week", weekday_name("eodDate"))
        .groupBy("phase", "day_of_week")
        .agg(F.percentile("cpu_time_seconds", 0.5).alias("dow_cpu_median"))
    )


def with_weekday_baseline(batches: DataFrame) -> DataFrame:
    """Attach the (phase, weekday) median CPU to each batch row. Later dates count
    in the median too. The baseline has one row per phase and weekday; adaptive
    execution broadcasts it once its measured size is below the threshold."""
    base = weekday_baseline(batches)
    return (
        batches.withColumn("day_of_week", weekday_name("eodDate"))
        .join(base, ["phase", "day_of_week"], "left")
    )


def instrument_extract_rows(instrument_data: DataFrame) -> DataFrame:
    """Rows of the CSV fallback extract: exact duplicates once, ``eodDate`` from the
    leading ``yyyy-mm-dd``, no ``calc_id``."""
    return (
        instrument_data.distinct()
        .select(
            F.lit(None).cast("bigint").alias("calc_id"),
            leading_date("eodDate").alias("eodDate"),
            "phase",
            "secId",
            F.col("num_calls").cast("bigint").alias("num_calls"),
            nan_to_null(F.col("cpu_time").cast("double")).alias("cpu_time"),
        )
    )
