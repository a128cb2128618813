"""Rolling median, deviation and z-score over the last rows of a series.

The frame counts rows: the current row and up to ``window - 1`` rows before it.
Median (middle pair averaged) and sample deviation use the non-null values of
the frame and are NULL below ``min_periods`` values. ``z = (x - median) / std``
is NULL unless ``x`` is non-null and the deviation positive, and a row is
flagged when ``round(z, 9) > threshold`` (rounding keeps a z of exactly 2 from
being decided by float noise). Rows with a NULL series key get NULL statistics
and no flag.

Skew. A window sends a whole series to one task, which is fine for a batch series (one
row per day) but not for an instrument that holds a tenth of all measurements. With
``chunk_by``, columns that don't fall along the series (for example the business date),
a series is cut into chunks of about ``chunk_rows`` rows, and each chunk gets the
``window - 1`` rows before it as a halo. Only series longer than one chunk have borders
to look up; their list is stored first, so it is small and known to be so when the rows
are joined with it. All rows then go through one window per series and chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import stored

# Output names for one metric: (median, deviation, z, flag); None skips a column.
Outputs = tuple[str | None, str | None, str | None, str | None]

#: Rows of a series that one task works through, about.
CHUNK_ROWS = 1_000_000

_PART = "_rz_part"
_HALO = "_rz_halo"


def _with_stats(df: DataFrame, metrics: Mapping[str, Outputs], w, min_periods: int, threshold: float,
                key_ok: Column) -> DataFrame:
    """Add the outputs of all metrics. Each frame is gathered and measured once; all
    outputs are then derived from the sorted values and their deviation."""
    framed = df.select("*", *[c for i, m in enumerate(metrics) for c in (
        F.sort_array(F.collect_list(m).over(w)).alias(f"_rz_values_{i}"), F.stddev_samp(m).over(w).alias(f"_rz_std_{i}"))])
    cols = []
    for i, (value, outputs) in enumerate(metrics.items()):
        x, values = F.col(value), F.col(f"_rz_values_{i}")
        n = F.size(values)
        enough = key_ok & (n >= min_periods)
        middle = [F.get(values, F.floor(place).cast("int")) for place in ((n - 1) / 2, n / 2)]
        med = F.when(enough, 0.5 * middle[0] + 0.5 * middle[1])
        std = F.when(enough, F.col(f"_rz_std_{i}"))
        z = F.when(x.isNotNull() & (std > 0), (x - med) / std)
        flag = F.coalesce(F.round(z, 9) > F.lit(threshold), F.lit(False))
        cols += [expr.alias(name) for name, expr in zip(outputs, (med, std, z, flag), strict=True) if name]
    return framed.select(*df.columns, *cols)


def rolling_zscores(
    df: DataFrame,
    metrics: Mapping[str, Outputs],
    keys: Sequence[str],
    order: Sequence[str],
    *,
    window: int = 7,
    min_periods: int = 3,
    threshold: float = 2.0,
    chunk_by: Sequence[str] | None = None,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add rolling statistics for every metric column in ``metrics`` over one
    shared window spec (one shuffle and one sort for all metrics)."""
    keys, order = list(keys), list(order)
    if not chunk_by:
        return _plain(df, metrics, keys, order, window, min_periods, threshold)
    return _chunked(df, metrics, keys, order, list(chunk_by), window, min_periods, threshold, chunk_rows or CHUNK_ROWS)


def _plain(df, metrics, keys, order, window, min_periods, threshold):
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(window - 1), 0)
    return _with_stats(df, metrics, w, min_periods, threshold, key_ok)


def _chunked(df, metrics, keys, order, chunk_by, window, min_periods, threshold, chunk_rows):
    values = list(metrics)
    carried = list(dict.fromkeys(keys + order + values))
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    keyed = df.where(key_ok)

    # 1. Chunk numbers along each long series; all other series are chunk 0.
    long = stored(keyed.groupBy(*keys).agg(F.count("*").alias("_rz_n")).where(F.col("_rz_n") > chunk_rows).select(*keys))
    place = list(dict.fromkeys(keys + chunk_by))
    earlier = Window.partitionBy(*keys).orderBy(*chunk_by).rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        keyed.join(long, keys, "left_semi").groupBy(*place).agg(F.count("*").alias("_rz_n"))
        .select(*place, F.floor(F.coalesce(F.sum("_rz_n").over(earlier), F.lit(0)) / chunk_rows).alias(_PART)))
    #    The last window-1 rows of every chunk. The row_number filter becomes a
    #    group limit that runs before the shuffle.
    last_first = Window.partitionBy(*keys, _PART).orderBy(*[F.col(c).desc() for c in order])
    tails = (
        keyed.select(*carried, *[c for c in chunk_by if c not in carried]).join(parts, place).select(*carried, _PART)
        .withColumn("_rz_rn", F.row_number().over(last_first))
        .where(F.col("_rz_rn") < window)
        .drop("_rz_rn")
    )
    # 2. In series order, the window-1 tail rows before a chunk's first tail row
    #    are exactly the window-1 rows of the series before that chunk.
    series = Window.partitionBy(*keys).orderBy(*order)
    before = series.rowsBetween(-(window - 1), -1)
    rest = [c for c in carried if c not in keys]
    halo = (
        tails.withColumn("_rz_prev_part", F.lag(_PART).over(series))
        .withColumn("_rz_before", F.collect_list(F.struct(*rest)).over(before))
        .where(F.col("_rz_prev_part").isNull() | (F.col("_rz_prev_part") != F.col(_PART)))
        .select(*keys, _PART, F.explode("_rz_before").alias("_rz_row"))
        .select(*keys, _PART, *[F.col(f"_rz_row.{c}").alias(c) for c in rest])
        .withColumn(_HALO, F.lit(True))
    )
    body = keyed.join(parts, place, "left").select(*keyed.columns, F.coalesce(_PART, F.lit(0)).alias(_PART), F.lit(False).alias(_HALO))
    stacked = body.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _PART).orderBy(*order).rowsBetween(-(window - 1), 0)
    scored = _with_stats(stacked, metrics, w, min_periods, threshold, F.lit(True)).where(~F.col(_HALO)).drop(_PART, _HALO)

    # Rows with a NULL key are no series: NULL statistics, no flag.
    nulls = []
    for out in metrics.values():
        for i, name in enumerate(out):
            if name:
                nulls.append((F.lit(False) if i == 3 else F.lit(None).cast("double")).alias(name))
    unkeyed = df.where(~key_ok).select("*", *nulls)
    return scored.unionByName(unkeyed)
