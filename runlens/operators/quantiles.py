"""Per-group quantiles: exact with linear interpolation, or approximate.

The values of a group are counted by range first (about 45 ranges from a value to its
double), which needs no shuffle of the rows. These few counts tell which range holds the
quantile, and only the values in it are shuffled, as a histogram of distinct values, and
sorted. So a group is spread over many tasks, however many distinct values it has.

Interpolation follows the usual definition: among the ``m`` sorted non-null
values, position ``q * (m - 1)`` (0-based); between two order statistics the
result is ``lo + frac * (hi - lo)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import stored


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Mapping[str, float]) -> DataFrame:
    """One row per group with a non-null value: ``keys`` plus one column per
    named quantile of ``value``. Groups without a non-null value are absent."""
    spec = {name: (value, q) for name, q in quantiles.items()}
    out = exact_quantiles_of(df.where(F.col(value).isNotNull()), keys, spec)
    return out.drop("_rows")


def exact_quantiles_of(df: DataFrame, keys: Sequence[str],
                       spec: Mapping[str, tuple[str, float]], rows_name: str = "_rows") -> DataFrame:
    """Several exact quantiles, of one or more columns, from one pair of passes.

    ``spec`` maps an output name to ``(column, q)``. All columns are stacked
    into ``(measure, value)`` pairs as doubles, so one aggregation and one
    window pass serve every quantile. Also returns ``rows_name``, the number
    of rows per group (NULL values included). A quantile is NULL for a group
    whose column has no non-null value."""
    keys = list(keys)
    names = list(spec)
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("m"), F.col(col).cast("double").alias("v"))
        for i, (col, _) in enumerate(spec.values())
    ])).alias("_s")).select(*keys, "_s.m", "_s.v", value_range(F.col("_s.v")).alias("_range"))
    series = Window.partitionBy(*keys, "m")
    q = F.lit(None).cast("double")
    for i, (_, qi) in enumerate(spec.values()):
        q = F.when(F.col("m") == i, F.lit(float(qi))).otherwise(q)
    ranges = (
        stacked.groupBy(*keys, "m", "_range").agg(F.count("_range").alias("_own"), F.count("*").alias("_with_null"))
        .withColumn("_upto", F.sum("_own").over(series.orderBy(F.col("_range").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_m", F.sum("_own").over(series)).withColumn("_all", F.sum("_with_null").over(series))
        .withColumn("_pos", q * (F.col("_m") - 1))
        .withColumn("_below", F.col("_upto") - F.col("_own"))
    )
    ranges = stored(ranges)
    lo_rank, hi_rank = F.floor("_pos"), F.ceil("_pos")

    def holds(rank: Column) -> Column:
        return (F.col("_below") <= rank) & (rank < F.col("_upto"))

    # one or two ranges per group and measure; stored, so that Spark knows how few there are
    wanted = stored(ranges.where(F.col("_range").isNotNull() & (holds(lo_rank) | holds(hi_rank))).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("m").alias("_of"), F.col("_range").alias("_in"), "_pos", F.col("_below").alias("_before")))
    same = (F.col("m") == F.col("_of")) & (F.col("_range") == F.col("_in"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    within = Window.partitionBy(*keys, "m", "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    hist = stacked.join(wanted, same).groupBy(*keys, "m", "_range", "v", "_pos", "_before").agg(F.count("*").alias("_n"))
    found = hist.withColumn("_upto", F.col("_before") + F.sum("_n").over(within)).withColumn("_below", F.col("_upto") - F.col("_n"))
    found = found.select(*keys, "m", F.when(holds(lo_rank), F.col("v")).alias("_lo"), F.when(holds(hi_rank), F.col("v")).alias("_hi"),
                         (F.col("_pos") - lo_rank).alias("_frac"), F.lit(None).cast("bigint").alias("_all"))
    empty = F.lit(None).cast("double")
    both = found.union(ranges.select(*keys, "m", empty, empty, empty, "_all"))
    aggs = [F.max(F.when(F.col("m") == 0, F.col("_all"))).alias(rows_name)]
    for i, name in enumerate(names):
        aggs += [F.max(F.when(F.col("m") == i, F.col(c))).alias(f"_{c}_{i}") for c in ("_lo", "_hi", "_frac")]
    out = both.groupBy(*keys).agg(*aggs)
    for i, name in enumerate(names):
        lo, hi, frac = F.col(f"__lo_{i}"), F.col(f"__hi_{i}"), F.col(f"__frac_{i}")
        out = out.withColumn(name, F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)))
    return out.select(*keys, rows_name, *names)


def value_range(value: Column) -> Column:
    """A whole number that never falls as the value grows; null for null."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 64)).cast("int")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from Spark's mergeable sketch: each result is an
    actual value whose rank is within ``m / accuracy`` of the requested rank.
    One pass with map-side merging and fixed memory per group."""
    aggs = [F.percentile_approx(value, float(q), accuracy).cast("double").alias(name)
            for name, q in quantiles.items()]
    return df.groupBy(*keys).agg(*aggs)
