"""Which instruments made abnormal batches expensive, and since when an instrument costs more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.numeric import exact_sum
from runlens.operators.anomalies import ts_anomalies
from runlens.session import stored

EARLIER_BATCHES = 6
HISTORY_DAYS = 30
LEAST_VALUES = 7


def slow_batch_attribution(rows: DataFrame, scored_batches: DataFrame, earlier: int = EARLIER_BATCHES) -> DataFrame:
    """Instruments of every abnormal batch by the CPU they added over their usual level.

    The usual level is the mean over up to ``earlier`` batches of the phase before it, an
    instrument that is absent counting as 0. So the excesses of a batch add up to its CPU
    less the mean CPU of those batches. Rows without ``secId`` count as one instrument.

    Each abnormal batch lists its few dates of comparison, and measurements meet them by
    date and phase, after they are summed per instrument."""
    series = Window.partitionBy("phase").orderBy("eodDate").rowsBetween(-earlier, -1)
    dates = scored_batches.withColumn("before", F.collect_list("eodDate").over(series)).where("batch_anomaly").select(
        F.col("eodDate").alias("slow_date"), "phase", F.size("before").alias("batches"),
        F.explode(F.concat("before", F.array("eodDate"))).alias("eodDate"))
    dates = stored(dates)
    sums = rows.join(dates.select("eodDate", "phase").distinct(), ["eodDate", "phase"], "left_semi").groupBy(
        "eodDate", "phase", "secId").agg(F.coalesce(exact_sum("cpu_time"), F.lit(0.0)).alias("cpu"))
    own = F.col("eodDate") == F.col("slow_date")
    compared = sums.join(dates, ["eodDate", "phase"]).groupBy("slow_date", "phase", "secId", "batches").agg(
        F.coalesce(exact_sum(F.when(own, F.col("cpu"))), F.lit(0.0)).alias("cpu"),
        F.coalesce(exact_sum(F.when(~own, F.col("cpu"))), F.lit(0.0)).alias("earlier"))
    usual = F.coalesce(F.try_divide("earlier", "batches"), F.lit(0.0))
    ranked = Window.partitionBy("eodDate", "phase").orderBy(F.col("excess").desc(), F.col("secId").asc_nulls_last())
    return compared.select(
        F.col("slow_date").alias("eodDate"), "phase", "secId", "cpu", usual.alias("usual_cpu"),
        (F.round(F.col("cpu") - usual, 6) + 0.0).alias("excess")).withColumn("rank", F.row_number().over(ranked).cast("int"))


def flagged_instrument_history(rows: DataFrame, extract: DataFrame, flagged: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """The rolling CPU history of the instruments in each flagged batch over the ``days`` up to it.

    A batch's instruments come from ``rows``, or from ``extract`` if ``rows`` has none of
    the batch. Only series of such instruments are scored, each over its whole length. Every
    row carries the flagged batches it belongs to through the scoring, at most one per day, so
    scored rows need not be shuffled again."""
    keys = ["eodDate", "phase"]
    rows = stored(rows)
    flagged = stored(flagged.select(*keys).distinct())
    measured = rows.join(flagged, keys, "left_semi").select(*keys, "secId").distinct()
    extracted = extract.join(flagged, keys, "left_semi").join(measured.select(*keys).distinct(), keys, "left_anti")
    wanted = measured.union(extracted.select(*keys, "secId").distinct()).where(F.col("secId").isNotNull())
    dates = stored(wanted.groupBy("phase", "secId").agg(F.collect_list("eodDate").alias("flagged_dates")))
    near = F.filter("flagged_dates", lambda date: date.between(F.col("eodDate"), F.date_add("eodDate", days - 1)))
    # read back from storage, a long series can be dealt to many tasks
    series = stored(rows.join(dates, ["phase", "secId"]).withColumn("flagged_dates", near))
    scored = ts_anomalies(series, ("phase", "secId"), ("eodDate", "calc_id"), chunk_by=("eodDate",))
    return scored.select(
        F.explode("flagged_dates").alias("flagged_date"), "phase", "secId", "calc_id", "eodDate", "cpu_time", "roll_med_cpu", "roll_std_cpu", "zscore_cpu", "ts_anomaly")


def cpu_level_shifts(rows: DataFrame, least: int = LEAST_VALUES) -> DataFrame:
    """When the CPU per call of each (phase, secId) changed for good.

    A series has one value per date. Of all dates that leave ``least`` values on each
    side, the one counts whose two means explain most of the series' squared deviations
    (``explained``). Rows are summed per date first, so a series is no longer than the
    calendar. Series that are too short or flat give no row."""
    usable = rows.where("secId is not null and cpu_time is not null and num_calls >= 1")
    daily = usable.groupBy("phase", "secId", "eodDate").agg(exact_sum("cpu_time").alias("cpu"), F.sum("num_calls").alias("calls"))
    # whole billionths, so that sums are exact
    value = F.round(F.round(F.col("cpu") / F.col("calls"), 9) * 1e9).cast("decimal(20,0)")
    series = Window.partitionBy("phase", "secId")
    before = series.orderBy("eodDate").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.withColumn("value", value).select(
        "phase", "secId", "eodDate", F.count("*").over(series).alias("dates"), F.sum("value").over(series).alias("total"),
        F.count("*").over(before).alias("n"), F.sum("value").over(before).alias("sum"),
        F.min("value").over(series).alias("least"), F.max("value").over(series).alias("most"),
        (F.col("value").cast("double") - F.avg("value").over(series).cast("double")).alias("off"))
    sums = sums.withColumn("spread", F.sum(F.col("off") * F.col("off")).over(series)).where(
        (F.col("n") >= least) & (F.col("dates") - F.col("n") >= least) & (F.col("least") < F.col("most")))
    mean_before, mean_after = F.col("sum").cast("double") / F.col("n"), (F.col("total") - F.col("sum")).cast("double") / (F.col("dates") - F.col("n"))
    gap = mean_after - mean_before
    explained = F.col("n") * (F.col("dates") - F.col("n")) / F.col("dates") * gap * gap / F.col("spread")
    splits = sums.select("phase", "secId", "eodDate", "dates", (mean_before / 1e9).alias("before"), (mean_after / 1e9).alias("after"),
                         F.round(explained, 6).alias("explained"))
    best = F.min(F.struct((-F.col("explained")).alias("less"), F.col("eodDate").alias("shift_date"), "dates", "before", "after", "explained"))
    return splits.groupBy("phase", "secId").agg(best.alias("best")).select(
        "phase", "secId", "best.shift_date", "best.dates", "best.before", "best.after", "best.explained")
