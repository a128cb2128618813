"""Values at the edge of what parsers and sums accept."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from runlens.functions.dates import parse_timestamp_text
from runlens.functions.numeric import exact_sum
from runlens.functions.text import condition_parents
from runlens.operators.graph import reach
from runlens.sources.files import read_dependency_json, read_runs_csv, write_runs_csv
from runlens.streaming.rollup import incremental_batch_rollup


def test_sum_keeps_small_and_infinite_values(spark):
    rows = spark.createDataFrame([("small", 4e-7)] * 1000 + [("huge", float("inf")), ("none", None)], "k string, x double")
    sums = dict(map(tuple, rows.groupBy("k").agg(exact_sum("x")).collect()))
    assert abs(sums["small"] - 4e-4) < 1e-12
    assert sums["huge"] == float("inf") and sums["none"] is None


def test_second_60_is_impossible(spark):
    rows = spark.createDataFrame([("2024-01-05 23:59:60",), ("2024-01-05 23:59:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp_text(F.col("t"))).collect()] == [True, False]


def test_parents_are_trimmed_of_tabs_and_line_breaks(spark):
    rows = spark.createDataFrame([("s(\tA\n) & s(\n) & f( B )",)], "t string")
    assert rows.select(condition_parents(F.col("t"))).first()[0] == ["A", "B"]


def test_run_csv_keeps_blanks_around_names(spark, tmp_path):
    runs = spark.sql("SELECT ' J1 ' job, timestamp_ntz'2024-01-05 01:00:00' start_time, "
                     "timestamp_ntz'2024-01-05 02:00:00' end_time, 3600D duration_seconds")
    assert read_runs_csv(spark, write_runs_csv(runs, str(tmp_path / "runs"))).first()["job"] == " J1 "


def test_dependency_maps_hold_names_only(spark):
    # Made-up saved maps, of which only the last has the right shape.
    bodies = ['{"a":["b",3]}', '{"a":["b",null]}', '{"a":[["b"]]}', "{'a':['b']}", '{"a":["b"]} more', '{"a":null}',
              '{"a":["b"],"a":["c"]}', "[]", "", None, '{"a":["b"],"c":[]}']
    rows = spark.createDataFrame([(k, "R", b) for k, b in enumerate(bodies)], "snapshot_id long, root_job string, body string")
    edges, quarantine = read_dependency_json(rows)
    assert [tuple(r) for r in edges.collect()] == [(10, "R", "a", 0, "b")]
    assert sorted(r.snapshot_id for r in quarantine.collect()) == [*range(10)]


def test_walk_through_a_shared_job_and_a_cycle(spark):
    links = spark.createDataFrame([("r1", "hub"), ("r2", "hub"), ("hub", "x"), ("x", "y"), ("y", "hub"), ("other", "hub")], "src string, dst string")
    seeds = spark.createDataFrame([("r1", "r1"), ("r2", "r2")], "root string, job string")
    found = {tuple(r) for r in reach(seeds, links, "root").collect()}
    assert found == {(r, job, depth) for r in ("r1", "r2") for job, depth in ((r, 0), ("hub", 1), ("x", 2), ("y", 3))}


def test_rollup_without_dates_is_empty_and_small_values_count(spark):
    schema = "calc_id long, eodDate timestamp_ntz, phase string, secId string, calls long, cpuTime double, loaded_at timestamp_ntz"
    folder, day = tempfile.mkdtemp(dir="/tmp"), dt.datetime(2024, 1, 5)
    spark.createDataFrame([(1, None, "BASE", "S", 1, 1.0, day)], schema).coalesce(1).write.parquet(f"{folder}/in")
    assert incremental_batch_rollup(spark, f"{folder}/in", f"{folder}/store", f"{folder}/state").count() == 0
    rows = [(k, day, "BASE", "S", 1, 4e-7, day) for k in range(2, 1002)]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    [row] = incremental_batch_rollup(spark, f"{folder}/in", f"{folder}/store", f"{folder}/state").collect()
    assert row.total_grid_calls == 1000 and abs(row.cpu_time_seconds - 4e-4) < 1e-12
