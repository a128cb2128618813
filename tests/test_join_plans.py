"""How growing tables meet: what is sent to one place, and what each task has to hold."""

import pytest
from pyspark.sql import functions as F

from runlens.llm import minhash, top_k
from runlens.operators import anomalies, attribution, graph, measurements, quantiles
from runlens.operators.rolling import rolling_zscores
from runlens.schemas import CALC_STATISTICS
from runlens.streaming import run_ingest
from runlens.sources.store import read_store_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Plans of all tables that a module stores on its way, by module."""
    def watch(module, *names):
        plans = []
        for name in names:
            write = getattr(module, name)

            def noted(df, *rest, write=write):
                plans.append(plan(df))
                return write(df, *rest)

            monkeypatch.setattr(module, name, noted)
        return plans

    return watch


def test_packed_vectors_are_not_broadcast(spark, monkeypatch, written):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 60)
    plans = written(top_k, "stored")
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    assert top_k.top_k(table, "id % 20 = 0", k=3).count() == 45
    searches = [p for p in plans if "queries" in p and "Join" in p]
    assert searches and not any("BroadcastHashJoin" in p for p in searches)


def test_rounds_over_a_graph_broadcast_nothing(spark, written):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("c", "a"), ("d", "c")], "job string, parent string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 4.0), ("d", 8.0)], "job string, weight double")
    plans = written(graph, "stored", "checkpointed")
    slack = graph.job_slack(edges, weights, spark.createDataFrame([("d",)], "job string"))
    assert {(r.job, r.through) for r in slack.collect()} == {(job, 15.0) for job in "abcd"}
    assert not any("BroadcastHashJoin" in p for p in [*plans, plan(slack)])


def test_each_frame_is_measured_once(spark):
    rows = spark.createDataFrame([("a", 1, 2.0)], "key string, pos int, x double")
    scored = rolling_zscores(rows, {"x": ("median", "deviation", "z", "flag")}, ["key"], ["pos"])
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("windowspecdefinition(") == 2


def test_copies_are_not_sought_before_they_meet(spark):
    rows = measurements.instrument_rows(spark.createDataFrame([], CALC_STATISTICS))
    assert "HashAggregate" not in plan(rows.select("*")).rpartition("Exchange")[2]


def test_scored_history_is_not_joined_again(spark):
    rows = spark.createDataFrame([], "calc_id long, eodDate date, phase string, secId string, num_calls long, cpu_time double")
    history = attribution.flagged_instrument_history(rows, rows, anomalies.flagged_pairs(rows.withColumn("batch_anomaly", F.lit(True))))
    assert "Join" not in plan(history).partition("Window")[0]


def test_exports_of_one_file_are_parsed_by_many_tasks(spark, monkeypatch, tmp_path):
    # made-up exports
    body = "Start Time: 2024-01-02 01:00:00  End Time: 2024-01-02 02:00:00  Exit Status: SUCCESS"
    exports = spark.range(50).select(
        F.col("id").alias("export_id"), F.format_string("J%d_runs.txt", "id").alias("file_name"),
        F.lit("2024-01-03 00:00:00").cast("timestamp_ntz").alias("exported_at"), F.lit(body).alias("body"))
    exports.coalesce(1).write.parquet(f"{tmp_path}/exports")
    tasks, parse = [], run_ingest.parse_run_history

    def noted(batch):
        tasks.append(batch.rdd.getNumPartitions())
        return parse(batch)

    monkeypatch.setattr(run_ingest, "parse_run_history", noted)
    run_ingest.ingest_incremental(spark, f"{tmp_path}/exports", f"{tmp_path}/store", f"{tmp_path}/stream")
    assert read_store_table(spark, f"{tmp_path}/store", "job_runs").count() == 50 and tasks == [8]


def test_only_values_near_a_quantile_are_shuffled(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("part"), (F.col("id") + 0.5).alias("cost"))
    found = quantiles.exact_quantiles_of(rows, ["part"], {"p90": ("cost", 0.9)})
    assert "Exchange" not in plan(found).partition("BroadcastHashJoin")[2].partition("+- Range")[0]
    assert {(r.part, round(r.p90, 6)) for r in found.collect()} == {(0, 4498.7), (1, 4499.7)}


def test_only_sets_of_undecided_buckets_are_compared_again(spark, monkeypatch):
    def text(word, own, n=200, tail=28):
        return " ".join([*(f"{word}{i}" for i in range(n)), *(f"{own}{i}" for i in range(tail))])

    # two near copies, and three texts that share 78 % of their runs of words
    texts = [text("a", "b", tail=5), text("a", "c", tail=5), text("d", "e"), text("d", "f"), text("d", "g")]
    given, confirm = [], minhash._confirmed

    def noted(pairs, sets, percent):
        given.append(sets.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_confirmed", noted)
    found = minhash.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), words=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}
    assert given == [5, 3, 3]
