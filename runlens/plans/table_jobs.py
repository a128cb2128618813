"""One job per named query, reading its tables from a table folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one ``<table>.parquet`` per table. Jobs that also write output
put it in a fresh folder under the session's shared root
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.dates import leading_date
from runlens.functions.numeric import nan_to_null
from runlens.operators import (
    anomalies, attribution, diagnostics, exports, graph, logs, measurements, nights, queueing, reports, runs,
)
from runlens.plans import cost, delays, history
from runlens.session import new_work_dir
from runlens.sources import files
from runlens.sources.store import load_measurements as store_measurements
from runlens.sources.tables import read_table


def _calc(spark, d):
    return read_table(spark, d, "calc_statistics")


def _batches(spark, d):
    return measurements.batch_rows(read_table(spark, d, "batch_summary"))


def _rows(spark, d):
    return measurements.instrument_rows(_calc(spark, d))


def _edges(spark, d):
    return graph.graph_edges(read_table(spark, d, "job_dependencies"))


def _runs(spark, d):
    return runs.run_rows(read_table(spark, d, "job_runs"))


# Cost anomalies -------------------------------------------------------------

def batch_stage(spark: SparkSession, d: str) -> DataFrame:
    scored, keys = cost.batch_stage(_calc(spark, d))
    keys.write.parquet(f"{new_work_dir(spark, 'batch_stage')}/flagged_pairs")
    return scored


def instrument_stage(spark: SparkSession, d: str) -> DataFrame:
    return cost.instrument_stage(_calc(spark, d))


def drilldown(spark: SparkSession, d: str) -> DataFrame:
    result = cost.drilldown(read_table(spark, d, "batch_summary"), _calc(spark, d),
                            read_table(spark, d, "instrument_data"))
    out = new_work_dir(spark, "drilldown")
    result.write.mode("overwrite").parquet(f"{out}/slow_trades")
    return spark.read.parquet(f"{out}/slow_trades")


def full_history_scan(spark: SparkSession, d: str) -> DataFrame:
    return cost.full_history_scan(_calc(spark, d))


def flagged_batch_history_scores(spark: SparkSession, d: str) -> DataFrame:
    return cost.flagged_batch_history_scores(_calc(spark, d), read_table(spark, d, "batch_summary"))


def batch_summary_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return cost.batch_summary_reconciliation(read_table(spark, d, "batch_summary"), _calc(spark, d))


def prefer_source(spark: SparkSession, d: str) -> DataFrame:
    slices = read_table(spark, d, "batch_summary").select(
        leading_date("eodDate").alias("eodDate"), "phase")
    return cost.prefer_source(_rows(spark, d),
                              measurements.instrument_extract_rows(read_table(spark, d, "instrument_data")),
                              slices)


def write_report_tables(spark: SparkSession, d: str) -> DataFrame:
    return cost.write_report_tables(read_table(spark, d, "batch_summary"), _calc(spark, d),
                                    new_work_dir(spark, "slow_batch_report"))


def with_calendar(spark: SparkSession, d: str) -> DataFrame:
    return measurements.measurement_calendar(_calc(spark, d))


def batch_unit_costs(spark: SparkSession, d: str) -> DataFrame:
    return measurements.batch_unit_costs(_batches(spark, d)).select(
        "eodDate", "phase", "cpu_time_seconds", "cpu_per_secId", "cpu_per_call")


def instrument_cpu_per_call(spark: SparkSession, d: str) -> DataFrame:
    return diagnostics.instrument_cpu_per_call(cost.instrument_stage(_calc(spark, d)))


def flagged_pairs(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.flagged_pairs(anomalies.batch_anomalies(_batches(spark, d)))


def slow_trade_flag(spark: SparkSession, d: str) -> DataFrame:
    return cost.instrument_stage(_calc(spark, d)).select("calc_id", "cross_anomaly", "ts_anomaly", "slow_trade")


def slow_score(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.slow_score(cost.instrument_stage(_calc(spark, d))).select("calc_id", "slow_score")


def slow_trades(spark: SparkSession, d: str) -> DataFrame:
    return reports.slow_trades(anomalies.slow_score(cost.instrument_stage(_calc(spark, d))))


def batch_cpu_series(spark: SparkSession, d: str) -> DataFrame:
    return diagnostics.batch_cpu_series(anomalies.batch_anomalies(_batches(spark, d)))


def friday_split(spark: SparkSession, d: str) -> DataFrame:
    return diagnostics.friday_split(cost.instrument_stage(_calc(spark, d)))


def with_weekday_baseline(spark: SparkSession, d: str) -> DataFrame:
    return measurements.with_weekday_baseline(_batches(spark, d)).select(
        "eodDate", "phase", "day_of_week", "cpu_time_seconds", "dow_cpu_median")


def flagged_slices(spark: SparkSession, d: str) -> DataFrame:
    pairs = anomalies.flagged_pairs(anomalies.batch_anomalies(_batches(spark, d)))
    return anomalies.flagged_slices(_rows(spark, d), pairs)


def batch_rollup(spark: SparkSession, d: str) -> DataFrame:
    return measurements.batch_rollup(_rows(spark, d))


def weekday_baseline(spark: SparkSession, d: str) -> DataFrame:
    return measurements.weekday_baseline(_batches(spark, d))


def peer_thresholds(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.peer_thresholds(_rows(spark, d)).select("eodDate", "phase", "n", "p25_calls", "p90_cpu")


def approx_peer_thresholds(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.peer_thresholds(_rows(spark, d), approximate=True).select(
        "eodDate", "phase", "n", "p25_calls", "p90_cpu")


def rolling_zscore(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.rolling_cpu_zscore(_batches(spark, d)).select(
        "eodDate", "phase", "cpu_time_seconds", "roll_med", "roll_std", "z", "flag")


def batch_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.batch_anomalies(_batches(spark, d)).select(*cost.BATCH_STAGE_COLUMNS)


def cross_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.cross_anomalies(_rows(spark, d)).select(
        "calc_id", "eodDate", "phase", "p25_calls", "p90_cpu", "cross_anomaly")


def ts_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return anomalies.ts_anomalies(_rows(spark, d)).select(
        "calc_id", "roll_med_cpu", "roll_std_cpu", "zscore_cpu", "ts_anomaly")


def cpu_by_phase(spark: SparkSession, d: str) -> DataFrame:
    calc = _calc(spark, d)
    flagged = cost.instrument_stage(calc).select("calc_id", "phase", "cpu_time", "slow_trade")
    dropped = (
        calc.where(F.col("eodDate").isNull() | F.col("phase").isNull())
        .select("calc_id", "phase", nan_to_null("cpuTime").alias("cpu_time"), F.lit(False).alias("slow_trade"))
        .dropDuplicates(["calc_id"])
    )
    every = flagged.unionByName(dropped)
    codes = diagnostics.phase_codes(calc.select("phase"))
    return diagnostics.cpu_by_phase(every, codes).select("calc_id", "phase", "phase_code", "cpu_time", "slow_trade")


def cpu_trend_fit(spark: SparkSession, d: str) -> DataFrame:
    return diagnostics.cpu_trend_fit(_rows(spark, d))


def cpu_trend_bands(spark: SparkSession, d: str) -> DataFrame:
    rows = _rows(spark, d)
    return diagnostics.cpu_trend_bands(rows, diagnostics.cpu_trend_fit(rows)).select(
        "calc_id", "num_calls", "cpu_time", "fitted", "lo2", "hi2", "lo3", "hi3")


def report_summary(spark: SparkSession, d: str) -> DataFrame:
    scored = anomalies.batch_anomalies(_batches(spark, d))
    return reports.report_summary(scored, cost.full_history_scan(_calc(spark, d)))


def top_slow_trades(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_slow_trades(cost.full_history_scan(_calc(spark, d)))


def batch_anomaly_table(spark: SparkSession, d: str) -> DataFrame:
    return reports.batch_anomaly_table(anomalies.batch_anomalies(_batches(spark, d)))


def combine_results(spark: SparkSession, d: str) -> DataFrame:
    db = cost.raw_instrument_rows(_calc(spark, d))
    csv = read_table(spark, d, "instrument_data").select(
        leading_date("eodDate").alias("eodDate"), "phase", "secId", "num_calls",
        nan_to_null("cpu_time").alias("cpu_time"))
    return reports.combine_results(db, csv).select(
        "calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time")


def format_report_values(spark: SparkSession, d: str) -> DataFrame:
    return reports.format_report_values(reports.batch_anomaly_table(anomalies.batch_anomalies(_batches(spark, d))))


def load_measurements(spark: SparkSession, d: str) -> DataFrame:
    return store_measurements(_calc(spark, d), new_work_dir(spark, "measurements"))


# Job runs and graph ---------------------------------------------------------

def run_durations(spark: SparkSession, d: str) -> DataFrame:
    return runs.run_durations(_runs(spark, d))


def list_dependencies(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "job_dependencies").select("job", "parent")


def last_runs(spark: SparkSession, d: str) -> DataFrame:
    return runs.last_runs(_runs(spark, d))


def slowest_jobs(spark: SparkSession, d: str) -> DataFrame:
    return runs.slowest_jobs(_runs(spark, d))


def job_baseline(spark: SparkSession, d: str) -> DataFrame:
    return runs.job_baseline(_runs(spark, d))


def job_latest(spark: SparkSession, d: str) -> DataFrame:
    return runs.job_latest(_runs(spark, d))


def job_delays(spark: SparkSession, d: str) -> DataFrame:
    return runs.job_delays(graph.node_list(_edges(spark, d)), _runs(spark, d))


def node_weights(spark: SparkSession, d: str) -> DataFrame:
    return runs.node_weights(graph.node_list(_edges(spark, d)), _runs(spark, d))


def delay_attribution(spark: SparkSession, d: str) -> DataFrame:
    return delays.delay_report(_edges(spark, d), _runs(spark, d))


def graph_nodes(spark: SparkSession, d: str) -> DataFrame:
    return graph.graph_nodes(_edges(spark, d))


def source_jobs(spark: SparkSession, d: str) -> DataFrame:
    return graph.source_jobs(_edges(spark, d))


def upstream_closure(spark: SparkSession, d: str) -> DataFrame:
    edges = _edges(spark, d)
    return graph.upstream_closure(edges, graph.final_jobs(edges))


def adjacency_map(spark: SparkSession, d: str) -> DataFrame:
    edges = _edges(spark, d)
    return graph.adjacency_map(graph.upstream_closure(edges, graph.final_jobs(edges)), edges)


def reaching_sources(spark: SparkSession, d: str) -> DataFrame:
    edges = _edges(spark, d)
    closure = graph.upstream_closure(edges, graph.final_jobs(edges))
    return graph.reaching_sources(closure, graph.source_jobs(edges))


def downstream_closure(spark: SparkSession, d: str) -> DataFrame:
    edges = _edges(spark, d)
    closure, subgraph = graph.downstream_closure(edges, graph.source_jobs(edges))
    subgraph.write.mode("overwrite").parquet(f"{new_work_dir(spark, 'downstream_subgraphs')}/edges")
    return closure


def critical_path(spark: SparkSession, d: str) -> DataFrame:
    return delays.critical_paths(_edges(spark, d), _runs(spark, d), "duration")


def critical_path_by_hops(spark: SparkSession, d: str) -> DataFrame:
    return delays.critical_paths(_edges(spark, d), _runs(spark, d), "hops")


# Scheduler text -------------------------------------------------------------

def extract_parents(spark: SparkSession, d: str) -> DataFrame:
    return exports.extract_parents(read_table(spark, d, "job_definitions"))


def condition_parents(spark: SparkSession, d: str) -> DataFrame:
    return exports.extract_parents(read_table(spark, d, "job_definitions"), conditions_only=True)


def parse_run_history(spark: SparkSession, d: str) -> DataFrame:
    return exports.parse_run_history(read_table(spark, d, "run_exports")).drop("exported_at")


def parse_run_status(spark: SparkSession, d: str) -> DataFrame:
    return exports.parse_run_status(read_table(spark, d, "run_exports"))


def parse_run_events(spark: SparkSession, d: str) -> DataFrame:
    return exports.parse_run_events(read_table(spark, d, "run_exports"))


def read_job_exports(spark: SparkSession, d: str) -> DataFrame:
    return exports.export_files(read_table(spark, d, "run_exports"))


def read_job_logs(spark: SparkSession, d: str) -> DataFrame:
    return files.job_logs_table(read_table(spark, d, "job_logs"))


def read_dependency_json(spark: SparkSession, d: str) -> DataFrame:
    edges, quarantine = files.read_dependency_json(read_table(spark, d, "dependency_snapshots"))
    quarantine.write.mode("overwrite").parquet(f"{new_work_dir(spark, 'dependency_json')}/quarantine")
    return edges


def write_runs_csv(spark: SparkSession, d: str) -> DataFrame:
    parsed = exports.parse_run_history(read_table(spark, d, "run_exports"))
    path = files.write_runs_csv(parsed, f"{new_work_dir(spark, 'runs_csv')}/runs")
    return files.read_runs_csv(spark, path).drop("status")


def export_runs_csv(spark: SparkSession, d: str) -> DataFrame:
    rows = delays.export_runs(read_table(spark, d, "run_exports"))
    path = files.write_runs_csv(rows, f"{new_work_dir(spark, 'export_runs')}/runs")
    return files.read_runs_csv(spark, path).drop("status")


def write_dependency_files(spark: SparkSession, d: str) -> DataFrame:
    return files.write_dependency_files(_edges(spark, d), new_work_dir(spark, "dependency_files"))


def job_delay_analysis(spark: SparkSession, d: str) -> DataFrame:
    return delays.job_delay_analysis(read_table(spark, d, "job_definitions"), read_table(spark, d, "run_exports"))


def crawl_dependencies(spark: SparkSession, d: str) -> DataFrame:
    rows = delays.crawl_dependencies(read_table(spark, d, "job_definitions"))
    files.write_crawl_files(rows, new_work_dir(spark, "crawl"))
    return rows


def export_dependency_map(spark: SparkSession, d: str) -> DataFrame:
    rows = delays.export_dependency_map(read_table(spark, d, "job_definitions"))
    files.write_root_maps(rows, f"{new_work_dir(spark, 'dependency_maps')}/maps")
    return rows


def job_rerun_cost(spark: SparkSession, d: str) -> DataFrame:
    return runs.job_rerun_cost(_runs(spark, d))


# Causes of slow nights ------------------------------------------------------

def slow_batch_attribution(spark: SparkSession, d: str) -> DataFrame:
    return attribution.slow_batch_attribution(_rows(spark, d), cost.batch_stage(_calc(spark, d))[0])


def flagged_instrument_history(spark: SparkSession, d: str) -> DataFrame:
    flagged = anomalies.flagged_pairs(anomalies.batch_anomalies(_batches(spark, d)))
    return attribution.flagged_instrument_history(
        _rows(spark, d), measurements.instrument_extract_rows(read_table(spark, d, "instrument_data")), flagged)


def cpu_level_shifts(spark: SparkSession, d: str) -> DataFrame:
    return attribution.cpu_level_shifts(_rows(spark, d))


def slow_nights(spark: SparkSession, d: str) -> DataFrame:
    return nights.slow_nights(anomalies.batch_anomalies(_batches(spark, d)), _runs(spark, d))


def job_run_gaps(spark: SparkSession, d: str) -> DataFrame:
    return nights.job_run_gaps(_edges(spark, d), _runs(spark, d))


def running_jobs(spark: SparkSession, d: str) -> DataFrame:
    return nights.running_jobs(delays.newest_exports(read_table(spark, d, "run_exports")), _edges(spark, d))


def failed_run_logs(spark: SparkSession, d: str) -> DataFrame:
    return logs.failed_run_logs(read_table(spark, d, "run_exports"), read_table(spark, d, "job_logs"))


def error_outbreaks(spark: SparkSession, d: str) -> DataFrame:
    return logs.error_outbreaks(read_table(spark, d, "job_logs"))


def dependency_cycles(spark: SparkSession, d: str) -> DataFrame:
    return graph.dependency_cycles(_edges(spark, d))


def job_slack(spark: SparkSession, d: str) -> DataFrame:
    edges = _edges(spark, d)
    return graph.job_slack(edges, runs.node_weights(graph.node_list(edges), _runs(spark, d)), graph.final_jobs(edges))


def critical_path_history(spark: SparkSession, d: str) -> DataFrame:
    return history.critical_path_history(read_table(spark, d, "job_definitions"), read_table(spark, d, "run_exports"))


def dependency_history(spark: SparkSession, d: str) -> DataFrame:
    return history.dependency_history(read_table(spark, d, "dependency_snapshots"), read_table(spark, d, "job_definitions"))


def queue_blockers(spark: SparkSession, d: str) -> DataFrame:
    return queueing.queue_blockers(read_table(spark, d, "scheduler_runs"))


def finish_time_breakdown(spark: SparkSession, d: str) -> DataFrame:
    return queueing.finish_time_breakdown(read_table(spark, d, "scheduler_runs"), _edges(spark, d))


def finish_forecast(spark: SparkSession, d: str) -> DataFrame:
    return queueing.finish_forecast(read_table(spark, d, "scheduler_runs"), _edges(spark, d))
