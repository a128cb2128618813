"""Hand-worked cases for the detectors, the score, the trend line, the job
graph and the text parsers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from runlens.operators import anomalies, diagnostics, exports, graph, runs
from runlens.operators.rolling import rolling_zscores


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


ROLLING_CASES = [
    ([10, 90], None, None, None, False),
    ([10, 10, 10], 10, 0, None, False),
    ([10, 10, 40], 10, 17.3205, 1.7321, False),
    ([10, 10, 10, 50], 10, 20, 2, False),
    ([10, 10, 10, 10, 60], 10, 22.3607, 2.2361, True),
    ([60, 60, 60, 60, 10], 60, 22.3607, -2.2361, False),
    ([999, 10, 10, 10, 10, 10, 10, 80], 10, 26.4575, 2.6458, True),
    ([0, 0, 0, 0, 2, 2, 10], 0, 3.6515, 2.7386, True),
    ([10, None, 20, 30], 20, 10, 1, False),
]


@pytest.mark.parametrize("chunked", [False, True])
@pytest.mark.parametrize("series,med,std,z,flag", ROLLING_CASES)
def test_rolling_last_row(spark, series, med, std, z, flag, chunked):
    rows = [("s", i, i // 2, float(v) if v is not None else None) for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "key string, pos int, chunk int, x double")
    out = rolling_zscores(df, {"x": ("med", "std", "z", "flag")}, keys=["key"], order=["pos"],
                          chunk_by=["chunk"] if chunked else None, chunk_rows=1)
    last = out.orderBy(F.col("pos").desc()).first()
    assert approx(last["med"], med) and approx(last["std"], std) and approx(last["z"], z)
    assert last["flag"] is flag


def test_chunked_rolling_matches_plain_window(spark):
    # Made-up series: one hot key spread over many chunks, small keys, a NULL key.
    rows = [("hot", d, p, float((d * 7 + p * 3) % 11) + (50.0 if (d, p) == (9, 1) else 0.0))
            for d in range(20) for p in range(3)]
    rows += [("small", d, 0, float(d % 3)) for d in range(6)] + [(None, 1, 0, 5.0)]
    df = spark.createDataFrame(rows, "key string, d int, p int, x double")
    spec = {"x": ("med", "std", "z", "flag")}
    plain = rolling_zscores(df, spec, ["key"], ["d", "p"]).orderBy("key", "d", "p").collect()
    split = rolling_zscores(df, spec, ["key"], ["d", "p"], chunk_by=["d"], chunk_rows=10).orderBy("key", "d", "p").collect()
    assert len(plain) == len(split)
    for a, b in zip(plain, split):
        assert a["key"] == b["key"] and approx(a["med"], b["med"], 1e-12) and approx(a["z"], b["z"], 1e-12)
        assert a["flag"] == b["flag"]


PEER_CASES = [
    ([(1, 100), (5, 10), (6, 20), (7, 30), (8, 40)], 5, 76, [True, False, False, False, False]),
    ([(5, 100), (5, 10), (6, 20), (7, 30), (8, 40)], 5, 76, [False] * 5),
    ([(1, 100), (9, 10)], 3, 91, [True, False]),
    ([(1, 100)], 1, 100, [False]),
]


@pytest.mark.parametrize("pairs,p25,p90,flags", PEER_CASES)
def test_peer_test(spark, pairs, p25, p90, flags):
    rows = [(i, dt.date(2024, 1, 5), "BASE", f"S{i}", c, float(cpu)) for i, (c, cpu) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "calc_id long, eodDate date, phase string, secId string, num_calls long, cpu_time double")
    out = anomalies.cross_anomalies(df).orderBy("calc_id").collect()
    assert approx(out[0]["p25_calls"], p25) and approx(out[0]["p90_cpu"], p90)
    assert [r["cross_anomaly"] for r in out] == flags


@pytest.mark.parametrize("cross,ts,z,score", [
    (False, False, None, 0), (False, False, float("nan"), 0), (False, False, -1.0, 0),
    (False, False, 1.2, 2), (True, False, None, 45), (False, True, 2.2361, 49),
    (True, True, 2.7386, 95), (True, True, 9.0, 100),
])
def test_score(spark, cross, ts, z, score):
    df = spark.createDataFrame([(cross, ts, z)], "cross_anomaly boolean, ts_anomaly boolean, zscore_cpu double")
    df = df.withColumn("zscore_cpu", F.nanvl("zscore_cpu", F.lit(None).cast("double")))
    assert anomalies.slow_score(df).first()["slow_score"] == score


@pytest.mark.parametrize("points,slope,intercept,sigma", [
    ([(1, 3), (2, 5), (3, 6), (4, 10)], 2.2, 0.5, 0.7746),
    ([(1, 1), (1, 3)], 0.0, 2.0, 1.4142),
])
def test_trend_fit(spark, points, slope, intercept, sigma):
    rows = [(dt.date(2024, 1, 5), "BASE", x, float(y)) for x, y in points]
    df = spark.createDataFrame(rows, "eodDate date, phase string, num_calls long, cpu_time double")
    fit = diagnostics.cpu_trend_fit(df).first()
    assert approx(fit["slope"], slope) and approx(fit["intercept"], intercept) and approx(fit["sigma"], sigma)


def test_trend_fit_needs_two_rows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), "BASE", 1, 3.0)],
                               "eodDate date, phase string, num_calls long, cpu_time double")
    assert diagnostics.cpu_trend_fit(df).count() == 0


# A small job graph: parent -> job edges and run durations, oldest first.
EDGES = [("fx", "load"), ("curves", "fx"), ("publish", "curves"), ("risk", "load"),
         ("publish", "risk"), ("archive", "publish")]
DURATIONS = {"load": [10, 10, 10], "fx": [5, 5, None], "risk": [40, 40, 100],
             "publish": [30, 20, 10], "archive": [500]}


def _graph(spark, edges=EDGES):
    e = spark.createDataFrame(edges, "job string, parent string")
    base = dt.datetime(2024, 3, 1, 22, 0, 0)
    rows = []
    for job, ds in DURATIONS.items():
        for i, d in enumerate(ds):
            start = base + dt.timedelta(days=i)
            rows.append((job, start, start + dt.timedelta(seconds=d or 0), float(d) if d is not None else None, "SUCCESS"))
    r = spark.createDataFrame(rows, "job string, start_time timestamp_ntz, end_time timestamp_ntz, "
                                    "duration_seconds double, status string")
    return graph.graph_edges(e), r


def _target(spark, name):
    return spark.createDataFrame([(name,)], "job string")


def test_latest_baseline_and_delay(spark):
    edges, r = _graph(spark)
    got = {row["job"]: row for row in runs.job_delays(graph.node_list(edges), r).collect()}
    expect = {"load": (10, 10, 0), "fx": (5, 5, 0), "curves": (0, 0, 0), "risk": (100, 60, 40),
              "publish": (10, 20, -10), "archive": (500, 500, 0)}
    for job, (latest, baseline, delay) in expect.items():
        assert (got[job]["latest"], got[job]["baseline"], got[job]["delay"]) == (latest, baseline, delay)
    newest = {row["job"]: row["duration_seconds"] for row in runs.last_runs(r).collect()}
    assert newest["fx"] is None
    assert {row["job"]: row["latest"] for row in runs.job_latest(r).collect()}["fx"] == 5


def test_critical_path_by_duration_and_by_hops(spark):
    edges, r = _graph(spark)
    w = runs.node_weights(graph.node_list(edges), r)
    by_duration = graph.critical_path(edges, w, _target(spark, "publish")).first()
    assert by_duration["path"] == ["load", "risk", "publish"] and by_duration["total"] == 120
    assert by_duration["hops"] == 2 and by_duration["cyclic"] is False
    by_hops = graph.critical_path(edges, w, _target(spark, "publish"), by="hops").first()
    assert by_hops["path"] == ["load", "fx", "curves", "publish"] and by_hops["total"] == 25


def test_delay_attribution_order(spark):
    edges, r = _graph(spark)
    nodes = graph.node_list(edges)
    paths = graph.critical_path(edges, runs.node_weights(nodes, r), _target(spark, "publish"))
    ranked = graph.delay_attribution(paths, runs.job_delays(nodes, r)).orderBy("rank").collect()
    assert [row["job"] for row in ranked] == ["risk", "load", "publish"]


def test_upstream_closure_excludes_descendants(spark):
    edges, _ = _graph(spark)
    closure = {(r["job"], r["depth"]) for r in graph.upstream_closure(edges, _target(spark, "publish")).collect()}
    assert closure == {("publish", 0), ("curves", 1), ("risk", 1), ("fx", 2), ("load", 2)}


def test_cycle_ends_walk_and_marks_path(spark):
    edges, r = _graph(spark, EDGES + [("load", "publish")])
    closure = graph.upstream_closure(edges, _target(spark, "archive"))
    assert closure.count() == 6
    w = runs.node_weights(graph.node_list(edges), r)
    row = graph.critical_path(edges, w, _target(spark, "archive")).first()
    assert row["cyclic"] is True and row["path"] is None


def test_isolated_target_is_one_node_path(spark):
    edges, r = _graph(spark, EDGES + [("solo", "solo_src")])
    w = runs.node_weights(graph.node_list(edges), r)
    row = graph.critical_path(edges, w, _target(spark, "solo")).first()
    assert row["path"] == ["solo_src", "solo"] and row["hops"] == 1


def test_critical_path_matches_brute_force(spark):
    # Made-up layered graph with diamonds; every source-to-target path is enumerated.
    import itertools
    import random

    rnd = random.Random(7)
    layers = [[f"n{l}_{i}" for i in range(3)] for l in range(4)]
    edges = [(b, a) for l in range(3) for a, b in itertools.product(layers[l], layers[l + 1]) if rnd.random() < 0.6]
    weights = {n: float(rnd.choice([1, 2, 3])) for layer in layers for n in layer}
    e = graph.graph_edges(spark.createDataFrame(edges, "job string, parent string"))
    w = spark.createDataFrame(list(weights.items()), "job string, weight double")
    nodes = {n for pair in edges for n in pair}
    parents = {}
    for job, parent in edges:
        parents.setdefault(job, []).append(parent)

    def paths_to(n):
        if n not in parents:
            return [[n]]
        return [p + [n] for q in parents[n] for p in paths_to(q)]

    targets = sorted(nodes - {p for _, p in edges})
    got = {r["target"]: r for r in graph.critical_path(e, w, graph.final_jobs(e)).collect()}
    for t in targets:
        best = min(paths_to(t), key=lambda p: (-sum(weights[n] for n in p), p))
        assert got[t]["path"] == best


@pytest.mark.parametrize("text,parents", [
    ("condition: f(c) & s(a) & s( b )", ["a", "b", "c"]),
    ("condition: success(a) & failure(b) & d(c) & S(e)", ["a"]),
    ("condition: s(a) & s(a) & s( )", ["a", "a"]),
    ("description: reloads(cache)", ["cache"]),
    ("condition: s(A,12)", ["A,12"]),
])
def test_extract_parents(spark, text, parents):
    df = spark.createDataFrame([(1, "j", text)], "def_id long, job string, body string")
    got = [r["parent"] for r in exports.extract_parents(df).orderBy("pos").collect()]
    assert got == parents


def test_condition_lines_only(spark):
    df = spark.createDataFrame([(1, "j", "description: reloads(cache)\nCondition: s(a)")],
                               "def_id long, job string, body string")
    assert [r["parent"] for r in exports.extract_parents(df, conditions_only=True).collect()] == ["a"]


# Made-up run-history export in the scheduler's text layout.
RUN_TEXT = """Event: STARTED   Event Time: 2024-03-01 23:59:00
Start Time: 2024-03-01 23:59:00
End Time: 2024-03-02 00:01:00
Exit Status: SUCCESS
Start Time: 2024-03-02 23:00:00
Start Time: 2024-03-03 01:00:00  End Time: 2024-03-03 01:00:30  Exit Status: FAILURE
Start Time: 2024-13-04 01:00:00
End Time: 2024-03-04 01:05:00
"""


def _export(spark, text=RUN_TEXT, name="JOB_A_detailed.txt"):
    return spark.createDataFrame([(1, name, dt.datetime(2024, 6, 28, 22), text)],
                                 "export_id long, file_name string, exported_at timestamp_ntz, body string")


def test_run_history_text(spark):
    got = exports.parse_run_history(_export(spark)).orderBy("pos").collect()
    assert [(r["duration_seconds"], r["status"], r["pos"]) for r in got] == [(120.0, "SUCCESS", 0), (30.0, "FAILURE", 2)]
    assert all(r["job"] == "JOB_A" for r in got)
    events = exports.parse_run_events(_export(spark)).collect()
    assert [(e["event"], e["event_time"]) for e in events] == [("STARTED", dt.datetime(2024, 3, 1, 23, 59))]
    one_line = exports.parse_run_status(_export(spark)).collect()
    assert [(r["line_no"], r["status"]) for r in one_line] == [(5, "FAILURE")]


def test_unpadded_and_lower_case_labels(spark):
    text = "start time: 2024-3-5 7:04:05  end time: 2024-3-5 7:05:05  exit status: TERMINATED"
    got = exports.parse_run_history(_export(spark, text, "J_runs.txt")).first()
    assert got["start_time"] == dt.datetime(2024, 3, 5, 7, 4, 5) and got["duration_seconds"] == 60.0
    assert got["status"] == "TERMINATED"


def test_other_file_names_give_nothing(spark):
    assert exports.parse_run_history(_export(spark, RUN_TEXT, "JOB_A_logs.txt")).count() == 0
