"""Cost-anomaly jobs: score batches, score instruments, drill down into the
instruments that made flagged batches slow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.dates import business_date, weekday_name
from runlens.functions.numeric import exact_sum, nan_to_null
from runlens.session import stored
from runlens.operators.anomalies import (
    batch_anomalies,
    cross_anomalies,
    flagged_pairs,
    flagged_slices,
    slow_score,
    slow_trade_flag,
    ts_anomalies,
)
from runlens.operators.measurements import (
    BATCH_KEYS,
    batch_rollup,
    batch_rows,
    instrument_extract_rows,
    instrument_rows,
)

INSTRUMENT_STAGE_COLUMNS = (
    "calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time", "day_of_week",
    "cross_anomaly", "roll_med_cpu", "roll_std_cpu", "zscore_cpu", "ts_anomaly", "slow_trade",
)
BATCH_STAGE_COLUMNS = (
    "eodDate", "phase", "day_of_week", "total_grid_calls", "cpu_time_seconds", "cnt",
    "cpu_per_secId", "cpu_z", "secid_z", "calls_z", "batch_anomaly",
)
HISTORY_SCAN_COLUMNS = (
    "calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time", "zscore_cpu",
    "cross_anomaly", "ts_anomaly", "slow_score",
)
DRILLDOWN_COLUMNS = (
    "eodDate", "phase", "secId", "calc_id", "source", "num_calls", "cpu_time",
    "cross_anomaly", "ts_anomaly", "slow_score",
)


def batch_stage(calc_statistics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roll measurements up to batches and score them; returns the scored
    batches and the flagged (eodDate, phase) keys."""
    batches = batch_rollup(instrument_rows(calc_statistics))
    scored = batch_anomalies(batches, order=("eodDate",)).select(*BATCH_STAGE_COLUMNS)
    return scored, flagged_pairs(scored)


def delivered_batch_scores(batch_summary: DataFrame) -> DataFrame:
    """Scored delivered batch totals."""
    return batch_anomalies(batch_rows(batch_summary))


def score_instruments(rows: DataFrame, *, series_keys: Sequence[str] = ("secId",),
                      order: Sequence[str] = ("eodDate", "phase", "calc_id"),
                      chunk_by: Sequence[str] | None = ("eodDate", "phase"),
                      peer_keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Both instrument detectors, the slow-trade flag and the score.

    The rows feed several branches (peer thresholds, series sizes, the two
    window paths), so they are stored once first, by column."""
    rows = stored(rows)
    scored = cross_anomalies(rows, peer_keys)
    scored = ts_anomalies(scored, series_keys, order, chunk_by=chunk_by)
    return slow_score(slow_trade_flag(scored))


def instrument_stage(calc_statistics: DataFrame) -> DataFrame:
    """Every instrument row with its peer and history flags; one cpu series per
    instrument across phases, ordered by date, phase and calc_id."""
    scored = score_instruments(instrument_rows(calc_statistics))
    return scored.withColumn("day_of_week", weekday_name("eodDate")).select(*INSTRUMENT_STAGE_COLUMNS)


def full_history_scan(calc_statistics: DataFrame) -> DataFrame:
    """Score every instrument row with a separate history per (phase, secId),
    and keep the slow trades."""
    scored = score_instruments(
        instrument_rows(calc_statistics), series_keys=("phase", "secId"),
        order=("eodDate", "calc_id"), chunk_by=("eodDate",))
    return scored.where("slow_trade").select(*HISTORY_SCAN_COLUMNS)


def flagged_batch_history_scores(calc_statistics: DataFrame, batch_summary: DataFrame) -> DataFrame:
    """Slow trades scored on their full per-phase history, restricted after
    scoring to batches flagged on the delivered totals."""
    pairs = flagged_pairs(delivered_batch_scores(batch_summary))
    return flagged_slices(full_history_scan(calc_statistics), pairs).select(
        "calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time", "slow_score")


def prefer_source(primary: DataFrame, fallback: DataFrame, slices: DataFrame) -> DataFrame:
    """Per slice, rows of ``primary`` (source ``db``); for slices it lacks, rows of
    ``fallback`` (source ``csv``). Slices in neither give nothing.

    Both sides are semi-joined to the slice list, and the fallback is
    anti-joined on the distinct slice keys that the primary holds: no per-slice
    loop, one scan of each source."""
    keys = list(BATCH_KEYS)
    slices = slices.select(*keys).distinct()
    db = primary.join(slices, keys, "left_semi").withColumn("source", F.lit("db"))
    present = db.select(*keys).distinct()
    csv = (
        fallback.join(slices, keys, "left_semi")
        .join(present, keys, "left_anti")
        .withColumn("source", F.lit("csv"))
    )
    cols = ["eodDate", "phase", "secId", "num_calls", "cpu_time", "calc_id", "source"]
    return db.select(*cols).unionByName(csv.select(*cols))


def drilldown(batch_summary: DataFrame, calc_statistics: DataFrame,
              instrument_data: DataFrame) -> DataFrame:
    """Score the instruments of flagged delivered batches, each slice on its own:
    peers per slice, and a history per (date, phase, secId) ordered by calc_id.
    Database rows are used first, the CSV extract only for flagged slices the
    database lacks. One row per flagged instrument row."""
    pairs = flagged_pairs(delivered_batch_scores(batch_summary))
    rows = prefer_source(instrument_rows(calc_statistics), instrument_extract_rows(instrument_data), pairs)
    scored = score_instruments(
        rows, series_keys=("eodDate", "phase", "secId"), order=("calc_id",), chunk_by=None)
    return scored.where("slow_trade").select(*DRILLDOWN_COLUMNS)


def batch_summary_reconciliation(batch_summary: DataFrame, calc_statistics: DataFrame) -> DataFrame:
    """Delivered totals against totals rebuilt from the measurements, per batch;
    a full outer join on (eodDate, phase)."""
    keys = list(BATCH_KEYS)
    delivered = batch_rows(batch_summary).groupBy(*keys).agg(
        exact_sum("cpu_time_seconds").alias("delivered_cpu"),
        F.sum("total_grid_calls").alias("delivered_calls"),
        F.sum("cnt").alias("delivered_cnt"),
        F.lit(True).alias("_left"),
    )
    rebuilt = batch_rollup(instrument_rows(calc_statistics)).select(
        *keys,
        F.col("cpu_time_seconds").alias("rebuilt_cpu"),
        F.col("total_grid_calls").alias("rebuilt_calls"),
        F.col("cnt").alias("rebuilt_cnt"),
        F.lit(True).alias("_right"),
    )
    both = delivered.join(rebuilt, keys, "full_outer")
    in_both = F.col("_left").isNotNull() & F.col("_right").isNotNull()
    return both.select(
        *keys, "delivered_cpu", "rebuilt_cpu",
        F.when(in_both, F.col("delivered_cpu") - F.col("rebuilt_cpu")).alias("cpu_diff"),
        "delivered_calls", "rebuilt_calls",
        F.when(in_both, F.col("delivered_calls") - F.col("rebuilt_calls")).alias("calls_diff"),
        "delivered_cnt", "rebuilt_cnt",
        in_both.alias("in_both"),
    )


def raw_instrument_rows(calc_statistics: DataFrame) -> DataFrame:
    """Every measurement as an instrument row, copies and NULL keys included."""
    return calc_statistics.select(
        "calc_id", business_date("eodDate").alias("eodDate"), "phase", "secId",
        F.col("calls").alias("num_calls"), nan_to_null("cpuTime").alias("cpu_time"))


def write_report_tables(batch_summary: DataFrame, calc_statistics: DataFrame, out_dir: str) -> DataFrame:
    """Build and store the slow-batch report datasets under ``out_dir``:
    ``summary``, ``top_slow_trades``, ``batch_anomaly_table`` and
    ``slow_trades``. A rerun replaces the previous output. Returns the summary
    as stored."""
    from runlens.operators.reports import batch_anomaly_table, report_summary, top_slow_trades

    scored = delivered_batch_scores(batch_summary)
    trades = full_history_scan(calc_statistics).select(
        "calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time", "slow_score")
    trades.write.mode("overwrite").parquet(f"{out_dir}/slow_trades")
    written = calc_statistics.sparkSession.read.parquet(f"{out_dir}/slow_trades")
    report_summary(scored, written).write.mode("overwrite").parquet(f"{out_dir}/summary")
    top_slow_trades(written).write.mode("overwrite").parquet(f"{out_dir}/top_slow_trades")
    batch_anomaly_table(scored).write.mode("overwrite").parquet(f"{out_dir}/batch_anomaly_table")
    return calc_statistics.sparkSession.read.parquet(f"{out_dir}/summary")
