"""Job-delay jobs: from scheduler exports or the job store to critical paths
and jobs ranked by delay; dependency crawls and their exported maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.exports import (
    definition_edges,
    definition_parents,
    first_seen_runs,
    is_error_body,
    latest_definitions,
    parse_run_history,
)
from runlens.operators.graph import (
    critical_path,
    delay_attribution,
    final_jobs,
    graph_edges,
    node_list,
    reach,
)
from runlens.operators.runs import job_delays, node_weights, run_rows
from runlens.session import checkpointed


def critical_paths(edges: DataFrame, runs: DataFrame, by: str = "duration") -> DataFrame:
    """Critical path of every final job, weighted by node durations."""
    edges = graph_edges(edges)
    nodes = node_list(edges)
    return critical_path(edges, node_weights(nodes, runs), final_jobs(edges), by)


def delay_report(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Jobs on each final job's critical path, ranked by delay."""
    edges = checkpointed(graph_edges(edges))
    runs = checkpointed(runs)
    nodes = node_list(edges)
    paths = critical_path(edges, node_weights(nodes, runs), final_jobs(edges), "duration")
    return delay_attribution(paths, job_delays(nodes, runs))


def job_delay_analysis(job_definitions: DataFrame, run_exports: DataFrame) -> DataFrame:
    """Export text in, ranked delays on every critical path out: edges from each
    job's latest definition, runs from every export (one per job and start,
    the earliest export's version)."""
    edges = checkpointed(definition_edges(job_definitions))
    runs = checkpointed(run_rows(first_seen_runs(parse_run_history(run_exports))))
    return delay_report(edges, runs)


def _crawl(job_definitions: DataFrame, conditions_only: bool, error_is_leaf: bool):
    latest = definition_parents(latest_definitions(job_definitions), conditions_only)
    if error_is_leaf:
        latest = latest.withColumn(
            "parents", F.when(is_error_body(F.col("body")), F.array().cast("array<string>")).otherwise(F.col("parents")))
    parents = latest.select("job", "parents")
    named = parents.select(F.explode("parents").alias("job")).distinct()
    roots = parents.select("job").join(named, "job", "left_anti")
    links = parents.select(F.col("job").alias("src"), F.explode("parents").alias("dst")).distinct()
    closure = reach(roots.select(F.col("job").alias("root"), "job"), links, "root")
    return closure, parents


def crawl_dependencies(job_definitions: DataFrame) -> DataFrame:
    """Crawl condition lines upward from every final job: one row per (root,
    visited job, parent position); a leaf gives one row with NULL pos and parent.
    Jobs without a definition, or whose export failed, are leaves."""
    closure, parents = _crawl(job_definitions, conditions_only=True, error_is_leaf=True)
    return (
        closure.join(parents, "job", "left")
        .select("root", "job", F.posexplode_outer("parents").alias("pos", "parent"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def export_dependency_map(job_definitions: DataFrame) -> DataFrame:
    """Adjacency map of every job reached from each final job: ``(root, job,
    parents)`` with parents in extraction order, repeats kept, empty for leaves."""
    closure, parents = _crawl(job_definitions, conditions_only=False, error_is_leaf=False)
    return closure.join(parents, "job", "left").select(
        "root", "job", F.coalesce("parents", F.array().cast("array<string>")).alias("parents"))


def newest_exports(run_exports: DataFrame) -> DataFrame:
    """Each job's newest run-history export (latest ``exported_at``, then highest id)."""
    from runlens.functions.text import export_job

    with_job = run_exports.withColumn("_job", export_job(F.col("file_name"))).where(F.col("_job").isNotNull())
    w = Window.partitionBy("_job").orderBy(F.col("exported_at").desc(), F.col("export_id").desc())
    return with_job.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_job")


def export_runs(run_exports: DataFrame) -> DataFrame:
    """Runs of each job's newest export, in text order, repeated blocks kept."""
    parsed = parse_run_history(newest_exports(run_exports))
    return parsed.orderBy("job", "pos").select("job", "start_time", "end_time", "duration_seconds")
