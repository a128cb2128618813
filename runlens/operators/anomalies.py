"""Batch and instrument anomaly detectors and the slow-trade score.

* Batches: per phase, a rolling z-score of CPU, CPU per instrument and call
  count; a batch is anomalous when any z exceeds the threshold.
* Peers: within one batch slice (date, phase), an instrument with fewer calls
  than the 25th percentile yet more CPU than the 90th percentile.
* History: a rolling z-score of an instrument's CPU over its own past rows.
* Score: 45 per flag plus up to 10 for the z-score, at most 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.dates import weekday_name
from runlens.operators.measurements import BATCH_KEYS, batch_unit_costs
from runlens.operators.quantiles import exact_quantiles_of
from runlens.operators.rolling import rolling_zscores
from runlens.session import stored

WINDOW = 7
MIN_PERIODS = 3
Z_THRESHOLD = 2.0
CALLS_QUANTILE = 0.25
CPU_QUANTILE = 0.90
MIN_PEERS = 2
FLAG_POINTS = 45
BONUS_CAP = 10
SCORE_CAP = 100

# Delivered batch totals form one series per phase, in date order; rows of one
# date are ordered by their values so that the order is total.
BATCH_SERIES_ORDER = ("eodDate", "total_grid_calls", "cpu_time_seconds", "cnt")


def rolling_cpu_zscore(batches: DataFrame, *, order: Sequence[str] = BATCH_SERIES_ORDER,
                       window: int = WINDOW, min_periods: int = MIN_PERIODS,
                       threshold: float = Z_THRESHOLD) -> DataFrame:
    """Rolling median, deviation, z and flag of batch CPU per phase."""
    return rolling_zscores(
        batches, {"cpu_time_seconds": ("roll_med", "roll_std", "z", "flag")},
        keys=["phase"], order=order, window=window, min_periods=min_periods, threshold=threshold,
    )


def batch_anomalies(batches: DataFrame, *, order: Sequence[str] = BATCH_SERIES_ORDER,
                    window: int = WINDOW, min_periods: int = MIN_PERIODS,
                    threshold: float = Z_THRESHOLD) -> DataFrame:
    """Score batches: ``cpu_z``, ``secid_z``, ``calls_z`` and ``batch_anomaly``.

    The window runs on batch rows (one per date and phase), never on raw
    measurements, so its per-phase partitions stay small at any data volume.
    CPU per call is computed but not tested."""
    costs = batch_unit_costs(batches).withColumn("day_of_week", weekday_name("eodDate"))
    scored = rolling_zscores(
        costs,
        {
            "cpu_time_seconds": (None, None, "cpu_z", "_f_cpu"),
            "cpu_per_secId": (None, None, "secid_z", "_f_secid"),
            "total_grid_calls": (None, None, "calls_z", "_f_calls"),
        },
        keys=["phase"], order=order, window=window, min_periods=min_periods, threshold=threshold,
    )
    return (
        scored.withColumn("batch_anomaly", F.col("_f_cpu") | F.col("_f_secid") | F.col("_f_calls"))
        .drop("_f_cpu", "_f_secid", "_f_calls")
    )


def flagged_pairs(scored_batches: DataFrame) -> DataFrame:
    """Distinct (eodDate, phase) keys of anomalous batches, with the date as text."""
    return (
        scored_batches.where("batch_anomaly").select(*BATCH_KEYS).distinct()
        .withColumn("eod_text", F.date_format("eodDate", "yyyy-MM-dd"))
    )


def flagged_slices(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Instrument rows of flagged batches only (a semi join on the batch key).
    With rows stored partitioned by date, dynamic partition pruning reads only
    the flagged dates."""
    return rows.join(pairs.select(*BATCH_KEYS), list(BATCH_KEYS), "left_semi")


def peer_thresholds(rows: DataFrame, keys: Sequence[str] = BATCH_KEYS, *,
                    calls_q: float = CALLS_QUANTILE, cpu_q: float = CPU_QUANTILE,
                    approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per slice: row count ``n``, ``p25_calls`` and ``p90_cpu`` over non-null values."""
    keys = list(keys)
    if approximate:
        return rows.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.percentile_approx("num_calls", calls_q, accuracy).cast("double").alias("p25_calls"),
            F.percentile_approx("cpu_time", cpu_q, accuracy).cast("double").alias("p90_cpu"),
        )
    return exact_quantiles_of(
        rows, keys, {"p25_calls": ("num_calls", calls_q), "p90_cpu": ("cpu_time", cpu_q)}, rows_name="n")


def cross_anomalies(rows: DataFrame, keys: Sequence[str] = BATCH_KEYS, *,
                    min_peers: int = MIN_PEERS, **kwargs) -> DataFrame:
    """Add ``n``, ``p25_calls``, ``p90_cpu`` and ``cross_anomaly`` (few calls yet
    high CPU, both strict; false for small slices and missing values).

    The thresholds table has one row per slice. It is stored first, so that Spark
    knows its size and need not shuffle the rows to join it."""
    th = stored(peer_thresholds(rows, keys, **kwargs))
    flag = (
        (F.col("n") >= min_peers)
        & (F.col("num_calls") < F.col("p25_calls"))
        & (F.col("cpu_time") > F.col("p90_cpu"))
    )
    return rows.join(th, list(keys), "left").withColumn("cross_anomaly", F.coalesce(flag, F.lit(False)))


def ts_anomalies(rows: DataFrame, series_keys: Sequence[str] = ("secId",),
                 order: Sequence[str] = ("eodDate", "phase", "calc_id"), *,
                 chunk_by: Sequence[str] | None = ("eodDate", "phase"),
                 window: int = WINDOW, min_periods: int = MIN_PERIODS,
                 threshold: float = Z_THRESHOLD) -> DataFrame:
    """Add ``roll_med_cpu``, ``roll_std_cpu``, ``zscore_cpu`` and ``ts_anomaly``.

    Series are cut into chunks along ``chunk_by`` (a prefix of the order) so
    that a hot instrument is spread over many tasks."""
    return rolling_zscores(
        rows, {"cpu_time": ("roll_med_cpu", "roll_std_cpu", "zscore_cpu", "ts_anomaly")},
        keys=series_keys, order=order, window=window, min_periods=min_periods,
        threshold=threshold, chunk_by=chunk_by,
    )


def slow_trade_flag(df: DataFrame) -> DataFrame:
    """``slow_trade = cross_anomaly OR ts_anomaly``, a missing flag counting as false."""
    return df.withColumn(
        "slow_trade",
        F.coalesce(F.col("cross_anomaly"), F.lit(False)) | F.coalesce(F.col("ts_anomaly"), F.lit(False)),
    )


def score_expr(cross: Column, ts: Column, z: Column) -> Column:
    """45 per true flag, plus ``min(floor(z / 5 * 10), 10)`` when ``round(z, 9) > 0``,
    at most 100. A NULL or non-positive z adds nothing."""
    z9 = F.round(z, 9)
    bonus = F.when(z9 > 0, F.least(F.floor(z9 / 5 * 10), F.lit(BONUS_CAP))).otherwise(F.lit(0))
    flags = (F.when(F.coalesce(cross, F.lit(False)), FLAG_POINTS).otherwise(0)
             + F.when(F.coalesce(ts, F.lit(False)), FLAG_POINTS).otherwise(0))
    return F.least(flags + bonus, F.lit(SCORE_CAP)).cast("int")


def slow_score(df: DataFrame) -> DataFrame:
    """Add ``slow_score`` from ``cross_anomaly``, ``ts_anomaly`` and ``zscore_cpu``."""
    return df.withColumn("slow_score", score_expr(F.col("cross_anomaly"), F.col("ts_anomaly"), F.col("zscore_cpu")))
