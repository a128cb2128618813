"""Batch rollup kept current while measurements load, late rows included.

Measurement files stream in load order. Each micro-batch:

1. drops rows without a business date or phase and copies within the batch;
2. drops calc_ids already counted, by an anti join against the ``seen`` index
   of earlier batches, read only for the business months and dates present in
   the batch (the index is partitioned by month, so the read is pruned);
3. stores the new rows' partial sums per (date, phase, secId) in ``parts``;
4. recomputes the rollup of every month it touched from ``parts`` and
   overwrites just those month partitions of ``rollup``.

Every write of batch ``b`` replaces only partitions tagged ``b`` (or the months
it touched), and step 2 reads only earlier batches, so replaying a batch after
a failure gives the same store: nothing is counted twice. A late row, however
old its business date, updates exactly its own batch. Month partitions keep
the directory count small; a nightly load touches one or two of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.measurements import instrument_rows
from runlens.schemas import CALC_STATISTICS
from runlens.sources.store import path_exists

CPU_SCALE = 6
#: Rows that one task sorts and writes, about.
TASK_ROWS = 1_000_000
ROLLUP_SCHEMA = ("eodDate date, phase string, total_grid_calls bigint, cpu_time_seconds double, cnt bigint, "
                 "eod_month string")


def _write_partitions(df: DataFrame, path: str, *cols: str, spread: Sequence[str] = (), rows: int = 0) -> None:
    """Replace only the partitions present in ``df``. Rows of a partition are brought
    together first. Of more than ``TASK_ROWS`` rows, each task gets a stretch in the order
    of ``cols`` and ``spread``, because a stream's plans don't adapt to the size of a partition."""
    (df.repartitionByRange(1 + rows // TASK_ROWS, *cols, *spread).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def incremental_batch_rollup(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                             *, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process the measurement files available under ``source_dir``, update the
    stored rollup under ``store_dir``, then stop. Returns the stored rollup."""
    seen_path, parts_path, rollup_path = (f"{store_dir}/{n}" for n in ("seen", "parts", "rollup"))
    reader = spark.readStream.schema(CALC_STATISTICS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = instrument_rows(batch).withColumn("eod_month", F.date_format("eodDate", "yyyy-MM")).persist()
        # Distinct business dates of one load: bounded by the calendar.
        dates = [r[0] for r in rows.select("eodDate").distinct().collect()]
        if not dates:
            rows.unpersist()
            return
        months = sorted({d.strftime("%Y-%m") for d in dates})
        new = rows
        if path_exists(spark, seen_path):
            seen = (spark.read.schema("calc_id bigint, eodDate date, eod_month string, batch bigint").parquet(seen_path)
                    .where(F.col("eod_month").isin(months) & (F.col("batch") < batch_id) & F.col("eodDate").isin(dates)))
            new = rows.join(seen.select("eodDate", "calc_id"), ["eodDate", "calc_id"], "left_anti")
        new = new.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        count = new.count()
        _write_partitions(new.select("calc_id", "eodDate", "eod_month", "batch"), seen_path, "eod_month", "batch",
                          spread=["eodDate", "calc_id"], rows=count)
        # exact in decimals; what a value has beyond them is summed apart
        whole = F.when(F.col("cpu_time").isNotNull(), F.coalesce(
            F.col("cpu_time").try_cast(f"decimal(38,{CPU_SCALE})"), F.lit(0).cast(f"decimal(38,{CPU_SCALE})")))
        parts = new.groupBy("eod_month", "eodDate", "phase", "secId", "batch").agg(
            F.sum("num_calls").alias("calls"),
            F.sum(whole).alias("cpu"),
            F.sum(F.col("cpu_time") - whole.cast("double")).alias("cpu_rest"),
        )
        _write_partitions(parts, parts_path, "eod_month", "batch", spread=["eodDate", "phase", "secId"], rows=count)
        touched = (spark.read.schema(f"eodDate date, phase string, secId string, calls bigint, "
                                     f"cpu decimal(38,{CPU_SCALE}), cpu_rest double, eod_month string, batch bigint").parquet(parts_path)
                   .where(F.col("eod_month").isin(months) & (F.col("batch") <= batch_id)))
        rollup = touched.groupBy("eod_month", "eodDate", "phase").agg(
            F.sum("calls").alias("total_grid_calls"),
            (F.sum("cpu").cast("double") + F.sum("cpu_rest")).alias("cpu_time_seconds"),
            F.count_distinct("secId").alias("cnt"),
        )
        _write_partitions(rollup, rollup_path, "eod_month")
        new.unpersist()
        rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, rollup_path):  # no row had a business date yet
        return spark.createDataFrame([], ROLLUP_SCHEMA).drop("eod_month")
    return spark.read.schema(ROLLUP_SCHEMA).parquet(rollup_path).select(
        "eodDate", "phase", "total_grid_calls", "cpu_time_seconds", "cnt")
