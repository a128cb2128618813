"""Readers, writers, the job store and the streaming jobs, on small inputs
built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runlens.operators import exports
from runlens.plans import table_jobs
from runlens.sources import files, store
from runlens.sources.tables import read_table
from runlens.streaming import rollup
from runlens.streaming.rollup import incremental_batch_rollup
from runlens.streaming.run_ingest import ingest_incremental


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_metrics_csv_date_column_rules(spark):
    d = scratch()
    with open(f"{d}/m.csv", "w") as fh:
        fh.write("date,phase,secId,num_calls,cpu_time,extra\n2024-01-05T18:30:00,BASE,S1,3,1.5,x\n"
                 "2024-01-06,BASE,S2,,2.0,y\n")
    df = files.read_metrics_csv(spark, f"{d}/m.csv")
    rows = df.orderBy("secId").collect()
    assert [r["eodDate"] for r in rows] == [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    assert rows[0]["day_of_week"] == "Friday" and rows[1]["num_calls"] is None and rows[0]["extra"] == "x"
    with open(f"{d}/bad.csv", "w") as fh:
        fh.write("day,phase\n2024-01-05,BASE\n")
    with pytest.raises(ValueError):
        files.read_metrics_csv(spark, f"{d}/bad.csv")


def test_runs_csv_round_trip(spark, tables_root):
    parsed = exports.parse_run_history(read_table(spark, os.path.join(tables_root, "sf0.001"), "run_exports"))
    path = files.write_runs_csv(parsed, f"{scratch()}/runs")
    back = files.read_runs_csv(spark, path)
    assert back.schema["start_time"].dataType.typeName() == "timestamp_ntz"
    cols = list(files.RUN_CSV_COLUMNS)
    assert back.select(*cols).exceptAll(parsed.select(*cols)).count() == 0
    assert parsed.select(*cols).exceptAll(back.select(*cols)).count() == 0
    with open(f"{path}/" + [f for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "job,start_time,end_time,duration_seconds"


def test_dependency_json_quarantine(spark):
    # Made-up saved maps: one valid, one truncated, one of the wrong shape.
    rows = [(1, "R", dt.datetime(2024, 3, 1), '{"a": ["b", "b"], "b": []}'),
            (2, "R", dt.datetime(2024, 3, 1), '{"a": ["b", '),
            (3, "R", dt.datetime(2024, 3, 1), '{"a": "b"}')]
    df = spark.createDataFrame(rows, "snapshot_id long, root_job string, written_at timestamp_ntz, body string")
    edges, quarantine = files.read_dependency_json(df)
    assert [(r["job"], r["pos"], r["parent"]) for r in edges.orderBy("pos").collect()] == [("a", 0, "b"), ("a", 1, "b")]
    assert sorted(r["snapshot_id"] for r in quarantine.collect()) == [2, 3]


def test_dependency_files(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "a"), ("c", "b")], "job string, parent string")
    out = scratch()
    rows = {r["job"]: r for r in files.write_dependency_files(edges, out).collect()}
    assert rows["c"]["map_line"] == "c: a b" and rows["a"]["map_line"] == "a:" and rows["a"]["parents"] == []
    lines = spark.read.text(f"{out}/edges").collect()
    assert sorted(r["value"] for r in lines) == ["a b", "a c", "b c"]


def test_job_logs_names(spark):
    logs = spark.createDataFrame([(1, "J1_logs.txt", "ok"), (2, "J2_logs.log", "x"), (3, "J3_logs.txt.1", "y"),
                                  (4, "J4_logs.txt", "")], "log_id long, file_name string, body string")
    got = {r["log_id"]: r["job"] for r in files.job_logs_table(logs).collect()}
    assert got == {1: "J1", 4: "J4"}


def test_ingest_twice_changes_nothing(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    root = scratch()
    args = (read_table(spark, d, "run_exports"), read_table(spark, d, "job_definitions"), read_table(spark, d, "job_logs"))
    first = store.ingest_job_tables(spark, root, *args)
    counts = {t: store.read_store_table(spark, root, t).count() for t in store.STORE_TABLES}
    second = store.ingest_job_tables(spark, root, *args)
    assert {t: store.read_store_table(spark, root, t).count() for t in store.STORE_TABLES} == counts
    assert first.count() == second.count()
    assert first.groupBy("job", "start_time").count().where("count > 1").count() == 0


def test_streaming_ingest_resumes_without_duplicates(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    exports_df = read_table(spark, d, "run_exports")
    root, src, ckpt = scratch(), scratch() + "/src", scratch() + "/ckpt"
    nights = [r[0] for r in exports_df.select(F.to_date("exported_at").alias("n")).distinct().orderBy("n").collect()]
    exports_df.where(F.to_date("exported_at") == nights[0]).coalesce(1).write.parquet(src)
    ingest_incremental(spark, src, root, ckpt)
    for n in nights[1:]:
        exports_df.where(F.to_date("exported_at") == n).coalesce(1).write.mode("append").parquet(src)
    streamed = ingest_incremental(spark, src, root, ckpt)
    again = ingest_incremental(spark, src, root, ckpt)
    batch = store.ingest_job_tables(spark, scratch(), exports_df, exports_df.limit(0).select(
        F.lit(1).cast("long").alias("def_id"), F.lit("x").alias("job"), F.col("exported_at"), F.col("body")),
        spark.createDataFrame([], "log_id long, file_name string, body string"))
    assert again.count() == streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_incremental_rollup_counts_late_copies_once(spark):
    # Made-up measurements: calc 2 is delivered again in a later load, calc 3 arrives late for an old date.
    schema = "calc_id long, eodDate timestamp_ntz, phase string, secId string, calls long, cpuTime double, loaded_at timestamp_ntz"
    d1, d2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 8)
    load1 = [(1, d1, "BASE", "S1", 2, 1.5, dt.datetime(2024, 1, 6, 1)), (2, d1, "BASE", "S2", 3, 2.5, dt.datetime(2024, 1, 6, 1))]
    load2 = [(2, d1, "BASE", "S2", 3, 2.5, dt.datetime(2024, 1, 6, 1)), (3, d1, "BASE", "S3", 1, float("nan"), dt.datetime(2024, 1, 9, 1)),
             (4, d2, "BASE", "S1", 5, 4.0, dt.datetime(2024, 1, 9, 1))]
    src, root, ckpt = scratch() + "/src", scratch(), scratch() + "/ckpt"
    spark.createDataFrame(load1, schema).coalesce(1).write.parquet(src)
    incremental_batch_rollup(spark, src, root, ckpt)
    spark.createDataFrame(load2, schema).coalesce(1).write.mode("append").parquet(src)
    out = {r["eodDate"]: r for r in incremental_batch_rollup(spark, src, root, ckpt).collect()}
    assert (out[d1.date()]["total_grid_calls"], out[d1.date()]["cpu_time_seconds"], out[d1.date()]["cnt"]) == (6, 4.0, 3)
    assert (out[d2.date()]["total_grid_calls"], out[d2.date()]["cnt"]) == (5, 1)


def test_a_large_load_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rollup, "TASK_ROWS", 100)
    rows = spark.range(1000).selectExpr(
        "id as calc_id", "timestamp'2024-01-02' as eodDate", "'EOD' as phase", "concat('s', id) as secId", "2L as calls",
        "0.5D as cpuTime", "timestamp'2024-01-03' as loaded_at")
    rows.coalesce(1).write.parquet(f"{tmp_path}/in")
    got = incremental_batch_rollup(spark, f"{tmp_path}/in", f"{tmp_path}/store", f"{tmp_path}/state").collect()
    assert [(r.total_grid_calls, r.cpu_time_seconds, r.cnt) for r in got] == [(2000, 500.0, 1000)]
    for table in ("seen", "parts"):
        sizes = [spark.read.parquet(str(f)).count() for f in (tmp_path / "store" / table).rglob("*.parquet")]
        assert sum(sizes) == 1000 and max(sizes) < 300


@pytest.mark.parametrize("name", ["instrument_stage", "full_history_scan", "batch_stage", "critical_path",
                                  "parse_run_history", "crawl_dependencies"])
def test_plans_have_no_python_udf(spark, tables_root, name):
    df = getattr(table_jobs, name)(spark, os.path.join(tables_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns(spark, tables_root):
    df = table_jobs.batch_rollup(spark, os.path.join(tables_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in plan and "PushedFilters: [IsNotNull(eodDate), IsNotNull(phase)]" in plan


def test_text_file_readers(spark):
    d = scratch()
    os.makedirs(f"{d}/logs")
    # Made-up captured logs and a made-up export, written as files.
    for name, body in [("J1_logs.txt", "line one\nline two"), ("J2_logs.txt.1", "rotated"), ("J3_runs.txt", "Start Time: 2024-03-01 01:00:00  End Time: 2024-03-01 01:00:10  Exit Status: SUCCESS")]:
        with open(f"{d}/logs/{name}", "w") as fh:
            fh.write(body)
    raw = files.read_text_files(spark, f"{d}/logs", "*")
    assert raw.count() == 3
    logs = files.job_logs_table(raw.withColumn("log_id", F.monotonically_increasing_id()))
    assert sorted(r["job"] for r in logs.collect()) == ["J1", "J3_runs.txt"]
    parsed = exports.parse_run_history(raw.select(F.lit(1).cast("long").alias("export_id"), "file_name",
                                                  F.lit(None).cast("timestamp_ntz").alias("exported_at"), "body"))
    assert [(r["job"], r["duration_seconds"]) for r in parsed.collect()] == [("J3", 10.0)]


def test_approx_thresholds_are_close_in_rank(spark, tables_root):
    d = os.path.join(tables_root, "sf0.01")
    approx = {(r["eodDate"], r["phase"]): r for r in table_jobs.approx_peer_thresholds(spark, d).collect()}
    rows = table_jobs._rows(spark, d).select("eodDate", "phase", "num_calls", "cpu_time").toPandas()
    for (day, phase), g in rows.groupby(["eodDate", "phase"]):
        a = approx[(day, phase)]
        assert a["n"] == len(g)
        for col, q, got in (("num_calls", 0.25, a["p25_calls"]), ("cpu_time", 0.9, a["p90_cpu"])):
            vals = sorted(g[col].dropna())
            if not vals:
                assert got is None
                continue
            m = len(vals)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not a value of the slice"
            assert min(abs(r - q * m) for r in ranks) <= max(0.01 * m, 1)


@pytest.mark.parametrize("name", ["top_slow_trades", "slowest_jobs"])
def test_top_k_is_limited_before_the_global_order(spark, tables_root, name):
    df = getattr(table_jobs, name)(spark, os.path.join(tables_root, "sf0.001"))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Either a per-partition group limit or a top-k sort ahead of the window.
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan
