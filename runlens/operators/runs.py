"""Run-history statistics: durations, newest runs, baselines, delays.

A job's runs are ordered newest first by start time, then end time, then
status (NULL last), then the longest duration, which is a total order on distinct run rows. Every
per-job window partitions by job; a job's history is a few hundred runs, and
the top-N filters are planned as group limits ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import night_of, seconds_between

BASELINE_RUNS = 10
TOP_JOBS = 50


def newest_first() -> list[Column]:
    return [F.col("start_time").desc(), F.col("end_time").desc(), F.col("status").asc_nulls_last(),
            F.col("duration_seconds").desc_nulls_last()]


def run_rows(job_runs: DataFrame) -> DataFrame:
    """Stored runs with identical rows once."""
    return job_runs.distinct()


def run_durations(runs: DataFrame) -> DataFrame:
    """``end_time - start_time`` in seconds, fractions kept, negatives kept."""
    return runs.select("job", "start_time", "end_time",
                       seconds_between("start_time", "end_time").alias("duration"))


def last_runs(runs: DataFrame) -> DataFrame:
    """Each job's newest run as a whole row, listed newest first."""
    w = Window.partitionBy("job").orderBy(*newest_first())
    return (
        runs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        .orderBy(F.col("start_time").desc(), F.col("job").asc())
    )


def slowest_jobs(runs: DataFrame, k: int = TOP_JOBS) -> DataFrame:
    """The ``k`` jobs with the longest mean duration (NULL last, ties by job)."""
    per_job = runs.groupBy("job").agg(
        F.avg("duration_seconds").alias("avg_dur"), F.count("*").alias("runs"))
    w = Window.orderBy(F.col("avg_dur").desc_nulls_last(), F.col("job").asc())
    # Filtering on the bare row number lets Spark limit every partition to k
    # rows before the single ordered partition.
    return (
        per_job.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k).select(F.col("rank").cast("int").alias("rank"), "job", "avg_dur", "runs")
    )


def job_baseline(runs: DataFrame, n: int = BASELINE_RUNS) -> DataFrame:
    """Mean duration of each job's ``n`` newest runs, the newest included; a NULL
    duration takes a slot but is not averaged."""
    w = Window.partitionBy("job").orderBy(*newest_first())
    return (
        runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
        .groupBy("job").agg(F.avg("duration_seconds").alias("baseline"))
    )


def job_latest(runs: DataFrame) -> DataFrame:
    """Newest non-null duration, and the start and end of the newest run."""
    w = Window.partitionBy("job").orderBy(*newest_first())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        runs.withColumn("_rn", F.row_number().over(w))
        .withColumn("latest", F.first("duration_seconds", ignorenulls=True).over(whole))
        .where("_rn = 1")
        .select("job", "latest", F.col("start_time").alias("latest_start"),
                F.col("end_time").alias("latest_end"))
    )


def job_delays(nodes: DataFrame, runs: DataFrame, n: int = BASELINE_RUNS) -> DataFrame:
    """Per graph job: latest and baseline duration (0 when missing) and
    ``delay = latest - baseline``. Per-job aggregates join on the job key."""
    stats = job_latest(runs).select("job", "latest").join(job_baseline(runs, n), "job", "full_outer")
    return (
        nodes.select("job").join(stats, "job", "left")
        .select(
            "job",
            F.coalesce("latest", F.lit(0.0)).alias("latest"),
            F.coalesce("baseline", F.lit(0.0)).alias("baseline"),
        )
        .withColumn("delay", F.col("latest") - F.col("baseline"))
    )


def node_weights(nodes: DataFrame, runs: DataFrame, n: int = BASELINE_RUNS) -> DataFrame:
    """Critical-path weight per graph job: latest, else baseline, else 0."""
    stats = job_latest(runs).select("job", "latest").join(job_baseline(runs, n), "job", "full_outer")
    return nodes.select("job").join(stats, "job", "left").select(
        "job", F.coalesce("latest", "baseline", F.lit(0.0)).alias("weight"))


FAILED_STATUSES = ("FAILURE", "TERMINATED")


def job_rerun_cost(runs: DataFrame) -> DataFrame:
    """Per job: runs, failed runs (``FAILURE`` or ``TERMINATED``), reruns (runs that
    directly follow a failed one in the same night, from noon to noon), seconds
    spent in failed runs, all seconds, and the failed share of the time."""
    night = Window.partitionBy("job", night_of("start_time")).orderBy("start_time", "end_time", "duration_seconds", "status")
    tagged = runs.withColumn("_failed", F.coalesce(F.col("status").isin(*FAILED_STATUSES), F.lit(False))).withColumn(
        "_rerun", F.coalesce(F.lag("_failed").over(night), F.lit(False)))
    per_job = tagged.groupBy("job").agg(
        F.count("*").alias("runs"),
        F.count_if("_failed").alias("failed_runs"),
        F.count_if("_rerun").alias("reruns"),
        F.coalesce(F.sum(F.when(F.col("_failed"), F.col("duration_seconds"))), F.lit(0.0)).alias("failed_seconds"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0.0)).alias("total_seconds"),
    )
    return per_job.withColumn("failed_share", F.try_divide(F.col("failed_seconds"), F.when(F.col("total_seconds") != 0, F.col("total_seconds"))))
