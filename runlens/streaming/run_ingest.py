"""Nightly ingest of run-history exports as a file stream.

Each micro-batch parses its export files and appends the runs whose
``(job, start_time)`` is not stored yet, the earliest export's version first.
The stream's checkpoint records which files were processed, so every file is
ingested once; if a batch is replayed after a failure, its runs are already
stored and the anti join adds nothing, so the effect is exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators.exports import parse_run_history
from runlens.schemas import RUN_EXPORTS
from runlens.sources.store import _append, create_store, new_runs, read_store_table


def ingest_incremental(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                       *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the export files available under ``source_dir`` (Parquet files of
    ``run_exports`` rows), merge their runs into ``store_dir``, then stop.
    Returns the stored runs."""
    create_store(spark, store_dir)
    reader = spark.readStream.schema(RUN_EXPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = read_store_table(spark, store_dir, "job_runs")
        # a night's exports may come in one file, but parsing them is work for many tasks
        spread = batch.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "export_id")
        _append(new_runs(parse_run_history(spread), stored), spark, store_dir, "job_runs")

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_store_table(spark, store_dir, "job_runs")
