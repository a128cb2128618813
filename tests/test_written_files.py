"""What the writers leave on disk, and statistics that are spread over many tasks."""

import datetime as dt
import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.operators import quantiles, runs
from runlens.plans import delays
from runlens.sources import files, store
from runlens.schemas import JOB_RUNS


def test_empty_and_missing_names_stay_apart_in_csv(spark, tmp_path):
    at = dt.datetime(2024, 5, 1)
    rows = [("", at, at, 0.0), (None, at, None, None), (" a,\"b\" ", at, at, 1.5), ("x", None, None, None)]
    frame = spark.createDataFrame(rows, "job string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double")
    back = files.read_runs_csv(spark, files.write_runs_csv(frame, str(tmp_path / "runs"))).drop("status")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, frame.collect()))


def written(folder: Path) -> dict[str, list[str]]:
    """Lines of every root's files."""
    return {d.name.removeprefix("root="): sorted(line for f in d.glob("part-*") for line in f.read_text().splitlines())
            for d in folder.iterdir() if d.is_dir()}


def test_each_crawl_root_gets_its_own_files(spark, tmp_path):
    at = dt.datetime(2024, 5, 1)
    bodies = {"end": "condition: s(b) & s(a) & f(b)", "b": "condition: s(a)", "other": "condition: s(leaf)", "a": "no conditions"}
    definitions = spark.createDataFrame([(k, job, at, body) for k, (job, body) in enumerate(bodies.items())],
                                        "def_id long, job string, exported_at timestamp_ntz, body string")
    files.write_crawl_files(delays.crawl_dependencies(definitions), str(tmp_path / "crawl"))
    assert written(tmp_path / "crawl/jobs") == {"end": ["a", "b", "end"], "other": ["leaf", "other"]}
    assert written(tmp_path / "crawl/map") == {"end": ["a:", "b: a", "end: b a b"], "other": ["leaf:", "other: leaf"]}
    assert written(tmp_path / "crawl/edges") == {"end": ["a b", "a end", "b end", "b end"], "other": ["leaf other"]}
    files.write_root_maps(delays.export_dependency_map(definitions), str(tmp_path / "maps"))
    maps = {root: [json.loads(line) for line in lines] for root, lines in written(tmp_path / "maps").items()}
    assert maps == {"end": [{"end": ["b", "a", "b"], "b": ["a"], "a": []}], "other": [{"other": ["leaf"], "leaf": []}]}


def test_a_rerun_after_midnight_counts_and_later_runs_do_not(spark):
    def run(day, hour, minute, status):
        start = dt.datetime(2024, 5, day, hour, minute)
        return ("job", start, start + dt.timedelta(seconds=10), 10.0, status)

    rows = [run(1, 23, 59, "FAILURE"), run(2, 0, 10, "SUCCESS"), run(2, 1, 0, "SUCCESS"), run(2, 11, 0, "TERMINATED"), run(2, 13, 0, "SUCCESS")]
    got = runs.job_rerun_cost(spark.createDataFrame(rows, JOB_RUNS)).first()
    assert (got.runs, got.failed_runs, got.reruns, got.failed_seconds, got.total_seconds) == (5, 2, 1, 20.0, 50.0)


def test_quantiles_of_one_group_are_exact_and_spread(spark):
    pick = random.Random(1)
    values = {"big": [pick.choice([pick.gauss(0, 1), pick.gauss(0, 1e5), 0.0, 3.0]) for _ in range(3000)],
              "pair": [1.0, 2.0], "none": [None, None], None: [5.0, None, -7.5]}
    rows = [(k, v, None if v is None else int(v)) for k, own in values.items() for v in own]
    got = quantiles.exact_quantiles_of(
        spark.createDataFrame(rows, "k string, v double, n long"), ["k"], {"low": ("n", 0.25), "high": ("v", 0.9), "least": ("v", 0.0)})
    for row in got.collect():
        own = [v for v in values[row.k] if v is not None]
        assert row._rows == len(values[row.k])
        want = [np.quantile([int(v) for v in own], 0.25), np.quantile(own, 0.9), min(own)] if own else [None] * 3
        assert [row.low, row.high, row.least] == (pytest.approx(want, rel=1e-12) if own else want)
    ranges = spark.createDataFrame([(v,) for v in sorted(values["big"])], "v double").select(quantiles.value_range(F.col("v")).alias("r"))
    numbers = [r.r for r in ranges.collect()]
    assert numbers == sorted(numbers) and max(map(numbers.count, set(numbers))) < 2000 and len(set(numbers)) > 300


def test_new_runs_read_only_the_weeks_they_cover(spark, tmp_path):
    def rows(days):
        return spark.createDataFrame([("j", dt.datetime(2024, 5, d), dt.datetime(2024, 5, d, 1), 3600.0, None) for d in days], JOB_RUNS)

    rows([1, 2, 3, 10]).write.parquet(str(tmp_path / "known"))
    parsed = rows([3, 4, 5]).withColumns({"exported_at": F.lit(dt.datetime(2024, 5, 6)), "export_id": F.lit(1), "pos": F.lit(0)})
    fresh = store.new_runs(parsed, spark.read.parquet(str(tmp_path / "known")))
    assert sorted(r.start_time.day for r in fresh.collect()) == [4, 5]
    assert "GreaterThanOrEqual(start_time,2024-05-03" in fresh._jdf.queryExecution().toString()
    assert store.new_runs(parsed.limit(0), spark.read.parquet(str(tmp_path / "known"))).count() == 0
