"""Batch nights: what ran, waited or failed from one noon to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import night_of, seconds_between
from runlens.operators.exports import run_blocks
from runlens.operators.graph import final_jobs, reach
from runlens.operators.runs import BASELINE_RUNS


def _newest_first(time: str) -> Column:
    """A number that falls as a time grows, so that a minimum picks the latest."""
    return F.timestamp_diff("MICROSECOND", F.col(time), F.lit("9999-01-01").cast("timestamp_ntz"))


def job_run_gaps(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job and night, how long its first run started after the last of its parents had ended.

    ``wait_seconds`` is negative if a parent ended, or ran again, after the job had
    started. Jobs without a parent that night have no ``last_parent``. Parents are reduced
    to their last end per night before they meet their children."""
    runs = runs.withColumn("night", night_of("start_time"))
    first = runs.groupBy("job", "night").agg(
        F.min(F.struct("start_time", (-seconds_between("start_time", "end_time")).alias("less"))).alias("first"))
    ends = runs.groupBy(F.col("job").alias("parent"), "night").agg(F.max("end_time").alias("parents_end"))
    last = (
        edges.where("job != parent").join(ends, "parent").groupBy("job", "night")
        .agg(F.max("parents_end").alias("parents_end"),
             F.min(F.struct(_newest_first("parents_end").alias("_"), "parent"))["parent"].alias("last_parent"))
    )
    return first.join(last, ["job", "night"], "left").select(
        "job", "night", F.col("first.start_time").alias("start_time"), (-F.col("first.less") + 0.0).alias("run_seconds"),
        "last_parent", "parents_end", seconds_between(F.col("parents_end"), F.col("first.start_time")).alias("wait_seconds"))


def night_delays(runs: DataFrame, baseline_runs: int = BASELINE_RUNS) -> DataFrame:
    """Per job and night its last run's ``delay``: how much longer it took than the job's
    newest ``baseline_runs`` runs on average, itself included."""
    order = ["start_time", "end_time", F.col("duration_seconds").asc_nulls_first()]
    series = Window.partitionBy("job").orderBy(*order)
    latest = Window.partitionBy("job", "night").orderBy(
        F.col("start_time").desc(), F.col("end_time").desc(), F.col("duration_seconds").desc_nulls_last())
    usual = F.avg("duration_seconds").over(series.rowsBetween(1 - baseline_runs, 0))
    return (
        runs.withColumn("delay", F.round(F.col("duration_seconds") - usual, 6))
        .withColumn("_newest", F.row_number().over(latest)).where("_newest = 1").select("job", "night", "delay"))


def slow_nights(scored_batches: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per night: phases with an abnormal cost batch beside late and failed jobs.

    ``late_seconds`` adds up the delays of late jobs, and ``worst_job`` has the largest
    delay. Nights with only batches or only runs are listed too."""
    flagged = scored_batches.where(F.col("eodDate").isNotNull()).groupBy(F.col("eodDate").alias("night")).agg(
        F.sort_array(F.collect_set(F.when(F.col("batch_anomaly"), F.col("phase")))).alias("flagged_phases"))
    runs = runs.withColumn("night", night_of("start_time"))
    failed = F.col("status").isNotNull() & (F.col("status") != "SUCCESS")
    ran = runs.groupBy("night").agg(F.count_distinct("job").alias("jobs"), F.count_if(failed).alias("failed_runs"))
    late = night_delays(runs).groupBy("night").agg(
        F.sum(F.when(F.col("delay") > 0, F.col("delay"))).alias("late_seconds"),
        F.min(F.when(F.col("delay").isNotNull(), F.struct((-F.col("delay")).alias("less"), "job"))).alias("worst"))
    return flagged.join(ran.join(late, "night"), "night", "full_outer").select(
        "night", F.coalesce("flagged_phases", F.array().cast("array<string>")).alias("flagged_phases"),
        F.coalesce("jobs", F.lit(0)).alias("jobs"), F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"),
        F.coalesce("late_seconds", F.lit(0.0)).alias("late_seconds"),
        F.col("worst.job").alias("worst_job"), (-F.col("worst.less") + 0.0).alias("worst_delay"))


def running_jobs(run_exports: DataFrame, edges: DataFrame, baseline_runs: int = BASELINE_RUNS) -> DataFrame:
    """Jobs whose newest run has no end in their newest export, how far they are past their
    baseline, and how many final jobs wait for them.

    ``run_exports`` holds one export per job. An impossible end time still means that a
    run ended. The baseline is the mean of the newest finished runs of that export."""
    blocks = run_blocks(run_exports).where(F.col("start_time").isNotNull())
    newest = blocks.groupBy("job", "exported_at").agg(F.max(F.struct("start_time", (~F.col("ended")).alias("running"))).alias("last"))
    running = newest.where("last.running").select("job", F.col("last.start_time").alias("start_time"), "exported_at")
    finished = blocks.where(F.col("end_time").isNotNull()).select("job", "start_time", "end_time").distinct()
    order = Window.partitionBy("job").orderBy(F.col("start_time").desc(), F.col("end_time").desc())
    baseline = (
        finished.withColumn("_newest", F.row_number().over(order)).where(F.col("_newest") <= baseline_runs)
        .groupBy("job").agg(F.avg(seconds_between("start_time", "end_time")).alias("baseline")))
    links = edges.select(F.col("parent").alias("src"), F.col("job").alias("dst"))
    waiting = (
        reach(running.select(F.col("job").alias("root"), "job"), links, "root").where("root != job")
        .join(final_jobs(edges), "job", "left_semi").groupBy(F.col("root").alias("job")).agg(F.count("*").alias("waiting_targets")))
    elapsed = seconds_between("start_time", "exported_at")
    return running.join(baseline, "job", "left").join(waiting, "job", "left").select(
        "job", "start_time", "exported_at", elapsed.alias("elapsed"), "baseline", (elapsed - F.col("baseline")).alias("overdue"),
        F.coalesce("waiting_targets", F.lit(0)).alias("waiting_targets"))
