"""Numbers behind the diagnostic charts: CPU trend lines and bands, batch CPU
series, Friday split, CPU per call and CPU by stress phase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import weekday_name
from runlens.functions.numeric import safe_ratio
from runlens.operators.measurements import BATCH_KEYS
from runlens.session import stored


def cpu_trend_fit(rows: DataFrame, keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Least squares of ``cpu_time`` on ``num_calls`` per slice, over rows with
    both values (``m`` of them, at least 2). With equal call counts the line is
    flat at the mean CPU. ``sigma`` is the sample deviation of the residuals.

    Two passes: the line comes from Spark's regression aggregates (merged
    map-side), then the residuals are measured against it. The line table has
    one row per slice and is stored first, so Spark knows that it is small and
    need not shuffle the rows to join it; measuring real residuals keeps sigma exact for
    near-perfect fits, where a one-pass moment formula would cancel."""
    keys = list(keys)
    x, y = F.col("num_calls").cast("double"), F.col("cpu_time")
    complete = rows.where(F.col("num_calls").isNotNull() & y.isNotNull())
    line = (
        complete.groupBy(*keys)
        .agg(
            F.count("*").alias("m"),
            F.regr_slope(y, x).alias("_slope"),
            F.regr_intercept(y, x).alias("_icpt"),
            F.avg(y).alias("_ybar"),
            F.var_pop(x).alias("_vx"),
        )
        .where(F.col("m") >= 2)
    )
    flat = F.col("_slope").isNull() | (F.col("_vx") == 0)
    line = stored(line.select(
        *keys, "m",
        F.when(flat, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(flat, F.col("_ybar")).otherwise(F.col("_icpt")).alias("intercept"),
    ))
    residual = y - (F.col("intercept") + F.col("slope") * x)
    spread = complete.join(line, keys).groupBy(*keys).agg(F.stddev_samp(residual).alias("sigma"))
    return line.join(spread, keys).select(*keys, "m", "slope", "intercept", "sigma")


def cpu_trend_bands(rows: DataFrame, fit: DataFrame, keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Fitted CPU and the two- and three-sigma bands for every row of a fitted
    slice; NULL where ``num_calls`` is NULL. The fit has one row per slice."""
    fit = stored(fit)
    fitted = F.col("intercept") + F.col("slope") * F.col("num_calls")
    return (
        rows.join(fit, list(keys), "inner")
        .withColumn("fitted", F.when(F.col("num_calls").isNotNull(), fitted))
        .withColumn("lo2", F.col("fitted") - 2 * F.col("sigma"))
        .withColumn("hi2", F.col("fitted") + 2 * F.col("sigma"))
        .withColumn("lo3", F.col("fitted") - 3 * F.col("sigma"))
        .withColumn("hi3", F.col("fitted") + 3 * F.col("sigma"))
    )


def batch_cpu_series(scored_batches: DataFrame) -> DataFrame:
    """CPU per batch split into ``normal`` and ``anomaly`` points; anomalies are
    labelled with their phase."""
    anomaly = F.coalesce(F.col("batch_anomaly"), F.lit(False))
    return scored_batches.select(
        "eodDate", "phase", "cpu_time_seconds",
        F.when(anomaly, "anomaly").otherwise("normal").alias("series"),
        F.when(anomaly, F.col("phase")).alias("label"),
    )


def friday_split(scored_rows: DataFrame) -> DataFrame:
    """Tag rows ``Friday`` or ``Other`` (weekends included); slow trades are
    labelled with their instrument."""
    return scored_rows.select(
        "calc_id",
        F.when(weekday_name("eodDate") == "Friday", "Friday").otherwise("Other").alias("day_group"),
        "num_calls", "cpu_time", "slow_trade",
        F.when(F.col("slow_trade"), F.col("secId")).alias("label"),
    )


def instrument_cpu_per_call(scored_rows: DataFrame) -> DataFrame:
    """CPU per grid call, NULL at zero or missing calls, with the slow-trade flag."""
    return scored_rows.select(
        "calc_id", safe_ratio("cpu_time", "num_calls").alias("cpu_per_call"), "slow_trade")


def phase_codes(phases: DataFrame) -> DataFrame:
    """0-based code of each distinct non-null phase in ascending text order. The
    input is the distinct phase list (a handful of stress scenarios), so the
    unpartitioned ranking window runs on a tiny table."""
    distinct = phases.where(F.col("phase").isNotNull()).select("phase").distinct()
    return distinct.withColumn("phase_code", (F.dense_rank().over(Window.orderBy("phase")) - 1).cast("int"))


def cpu_by_phase(measurements: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the phase code (-1 for a NULL phase) to measurement rows. Adaptive
    execution broadcasts the code table once it has measured its size."""
    return (
        measurements.join(codes, "phase", "left")
        .withColumn("phase_code", F.coalesce("phase_code", F.lit(-1)).cast("int"))
    )
