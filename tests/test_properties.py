"""Properties: z-scores ignore shift and positive scaling, scores stay within
0..95 under the default rules, and results do not depend on how the input is
partitioned or ordered."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlens.operators import anomalies
from runlens.operators.rolling import rolling_zscores
from runlens.plans import cost
from runlens.sources.tables import read_table
from tests.compare import rows_of, same

series = st.lists(st.one_of(st.none(), st.integers(0, 50).map(float)), min_size=1, max_size=12)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _z(spark, values, a=1.0, b=0.0, chunked=False):
    rows = [("k", i, i // 3, None if v is None else a * v + b) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, pos int, chunk int, x double")
    out = rolling_zscores(df, {"x": (None, None, "z", "flag")}, ["key"], ["pos"],
                          chunk_by=["chunk"] if chunked else None, chunk_rows=1)
    return [(r["z"], r["flag"]) for r in out.orderBy("pos").collect()]


@SLOW
@given(values=series, a=st.sampled_from([0.5, 3.0, 1000.0]), b=st.sampled_from([-7.0, 0.0, 123.25]))
def test_z_ignores_shift_and_scale(spark, values, a, b):
    base = _z(spark, values)
    moved = _z(spark, values, a, b, chunked=True)
    for (z1, f1), (z2, f2) in zip(base, moved):
        assert (z1 is None) == (z2 is None)
        if z1 is not None:
            assert abs(z1 - z2) < 1e-6
            if abs(z1 - 2) > 1e-6:
                assert f1 == f2


@SLOW
@given(values=series, cross=st.booleans())
def test_scores_stay_within_95(spark, values, cross):
    rows = [("k", i, None if v is None else v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "secId string, pos int, cpu_time double")
    scored = rolling_zscores(df, {"cpu_time": (None, None, "zscore_cpu", "ts_anomaly")}, ["secId"], ["pos"])
    scored = anomalies.slow_score(scored.withColumn("cross_anomaly", F.lit(cross)))
    assert all(0 <= r["slow_score"] <= 95 for r in scored.collect())


def test_results_ignore_partitioning(spark, tables_root):
    calc = read_table(spark, os.path.join(tables_root, "odd"), "calc_statistics")
    shuffled = calc.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    a = cost.instrument_stage(calc).toPandas()
    b = cost.instrument_stage(shuffled).toPandas()
    left, right = rows_of(a, a.columns), rows_of(b, a.columns)
    assert len(left) == len(right)
    assert all(all(same(p, q) for p, q in zip(x, y)) for x, y in zip(left, right))
