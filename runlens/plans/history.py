"""How the job graph changed over time: dependencies from export to export, and critical paths night by night."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.exports import definition_parents, first_seen_runs, parse_run_history
from runlens.operators.graph import critical_path, final_jobs
from runlens.session import stored
from runlens.sources.files import read_dependency_json


def export_nights(*exports: DataFrame) -> list[dt.date]:
    """Distinct dates of ``exported_at``, ascending: at most one per day of the calendar."""
    dates = [e.select(F.to_date("exported_at").alias("night")).distinct() for e in exports]
    every = dates[0]
    for some in dates[1:]:
        every = every.union(some)
    return sorted(r["night"] for r in every.distinct().collect())


def _nights_within(nights: list[dt.date], since: Column, until: Column) -> Column:
    """The nights from ``since`` to before ``until``; a null border is open."""
    every = F.array(*map(F.lit, nights)).cast("array<date>")
    return F.filter(every, lambda n: F.coalesce(n >= since, F.lit(True)) & F.coalesce(n < until, F.lit(True)))


def nightly_edges(job_definitions: DataFrame, nights: list[dt.date]) -> DataFrame:
    """Edges of every night's graph, with ``job`` and ``parent`` as pairs of night and name.

    A night knows each job by its newest definition so far, or by its oldest one if it
    was exported only later."""
    defs = definition_parents(job_definitions).select(
        "job", F.to_date("exported_at").alias("day"), F.struct("exported_at", "def_id", "parents").alias("version"))
    by_day = Window.partitionBy("job").orderBy("day")
    daily = defs.groupBy("job", "day").agg(F.max("version").alias("version")).select(
        "job", "version", F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"))
    early = defs.groupBy("job").agg(
        F.min("version").alias("version"), F.lit(None).cast("date").alias("since"), F.min("day").alias("until"))
    valid = daily.unionByName(early).select(
        "job", "version.parents", F.explode(_nights_within(nights, F.col("since"), F.col("until"))).alias("night"))
    named = valid.select("night", "job", F.explode("parents").alias("parent"))
    return named.select(F.struct("night", "job").alias("job"), F.struct("night", F.col("parent").alias("job")).alias("parent")).distinct()


def nightly_weights(run_exports: DataFrame, nights: list[dt.date]) -> DataFrame:
    """For each night and job with a run by then, the duration of its latest run."""
    runs = first_seen_runs(parse_run_history(run_exports))
    first_night = F.array_min(_nights_within(nights, F.to_date("end_time"), F.lit(None).cast("date")))
    updates = runs.withColumn("since", first_night).where("since is not null").groupBy("job", "since").agg(
        F.max(F.struct("start_time", "duration_seconds")).alias("run"))
    series = Window.partitionBy("job").orderBy("since")
    return updates.select("job", "since", F.lead("since").over(series).alias("until"), F.max("run").over(series).alias("run")).select(
        F.explode(_nights_within(nights, F.col("since"), F.col("until"))).alias("night"), "job", "run").select(
        F.struct("night", "job").alias("job"), F.col("run.duration_seconds").alias("weight"))


def critical_path_history(job_definitions: DataFrame, run_exports: DataFrame) -> DataFrame:
    """The critical path of each final job on every export night, and whether it changed.

    The graphs of all nights are searched as one, whose jobs are pairs of night and name.
    A path on a cycle is null, and ``changed`` is null without an earlier path to compare."""
    nights = export_nights(job_definitions, run_exports)
    edges = stored(nightly_edges(job_definitions, nights))
    paths = critical_path(edges, nightly_weights(run_exports, nights), final_jobs(edges))
    by_night = Window.partitionBy("target").orderBy("night")
    return paths.select(
        F.col("target.night").alias("night"), F.col("target.job").alias("target"),
        F.transform("path", lambda node: node["job"]).alias("path"), "total", "hops", "cyclic",
    ).withColumn("changed", F.col("path") != F.lag("path").over(by_night))


def dependency_observations(snapshots: DataFrame, job_definitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When each job's parents were seen, ``(job, at)``, and which, ``(job, at, parent)``.

    Definitions count with an empty list of parents too; saved crawls only with a filled one,
    as their leaves may just lack a definition. Failed exports say nothing."""
    exported = definition_parents(job_definitions.where(F.col("body").contains("insert_job:")), conditions_only=True).select(
        "job", F.col("exported_at").alias("at"), F.explode_outer("parents").alias("parent"))
    crawled = read_dependency_json(snapshots)[0].select("snapshot_id", "job", "parent").join(
        snapshots.select("snapshot_id", F.col("written_at").alias("at")), "snapshot_id").select("job", "at", "parent")
    seen = stored(exported.union(crawled).distinct())
    return seen.select("job", "at").distinct(), seen.where("parent is not null")


def dependency_history(snapshots: DataFrame, job_definitions: DataFrame) -> DataFrame:
    """From when to when each job waited for each parent.

    A period is an unbroken run of the job's observations that list the parent, and it
    ends with the first one that doesn't; a parent that came back has several."""
    times, listed = dependency_observations(snapshots, job_definitions)
    of_job = Window.partitionBy("job").orderBy("at")
    numbered = times.select("job", "at", F.row_number().over(of_job).alias("number"), F.lead("at").over(of_job).alias("next"))
    of_edge = Window.partitionBy("job", "parent").orderBy("at")
    periods = listed.join(numbered, ["job", "at"]).withColumn("period", F.col("number") - F.row_number().over(of_edge))
    return periods.groupBy("job", "parent", "period").agg(
        F.min("at").alias("valid_from"), F.max(F.struct("at", "next"))["next"].alias("valid_to"), F.count("*").alias("seen")).drop("period")
