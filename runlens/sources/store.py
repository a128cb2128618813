"""The stored tables: the job store (runs, dependency edges, logs) and the
clean measurement table.

Ingest is idempotent. New rows are anti-joined against what is stored on the
table's natural key and appended by name, so loading the same exports twice,
or overlapping nightly exports, never duplicates a run, an edge or a log.
Stored rows are never rewritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.dates import business_date
from runlens.functions.numeric import nan_to_null
from runlens.operators.exports import definition_edges, first_seen_runs, parse_run_history
from runlens.schemas import JOB_DEPENDENCIES, JOB_LOGS, JOB_RUNS
from runlens.session import stored

STORE_TABLES: dict[str, T.StructType] = {
    "job_runs": JOB_RUNS,
    "job_dependencies": JOB_DEPENDENCIES,
    "job_logs": JOB_LOGS,
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def create_store(spark: SparkSession, store_dir: str) -> None:
    """Create the job tables that are absent, empty, with their schemas."""
    for name, schema in STORE_TABLES.items():
        path = f"{store_dir}/{name}"
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)


def read_store_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return spark.read.schema(STORE_TABLES[name]).parquet(f"{store_dir}/{name}")


def _append(df: DataFrame, spark: SparkSession, store_dir: str, name: str) -> None:
    cols = [F.col(f.name).cast(f.dataType) for f in STORE_TABLES[name].fields]
    df.select(*cols).write.mode("append").parquet(f"{store_dir}/{name}")


def new_runs(parsed_runs: DataFrame, known: DataFrame) -> DataFrame:
    """Parsed runs whose ``(job, start_time)`` is not in ``known`` yet, one version per
    key: the one from the earliest export.

    Only known runs between the first and the last parsed start are read. Each file of
    the store covers the weeks of one load, so Parquet skips most of a long history."""
    runs = stored(first_seen_runs(parsed_runs))
    first, last = runs.agg(F.min("start_time"), F.max("start_time")).first()
    between = F.col("start_time").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    return runs.join(known.select("job", "start_time").where(between), ["job", "start_time"], "left_anti")


def ingest_job_tables(spark: SparkSession, store_dir: str, run_exports: DataFrame,
                      job_definitions: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Merge run exports, definition edges and logs into the store; returns the
    stored runs afterwards.

    * runs: every export parsed, appended unless ``(job, start_time)`` is stored;
    * edges: ``(job, parent)`` of each job's latest definition, if not stored;
    * logs: files named ``*_logs.txt``, if ``(job, log)`` is not stored.

    Each append is computed in full and then committed by Spark's file output
    commit protocol, so a failed run leaves no partial rows behind."""
    create_store(spark, store_dir)
    runs = read_store_table(spark, store_dir, "job_runs")
    _append(new_runs(parse_run_history(run_exports), runs), spark, store_dir, "job_runs")

    deps = read_store_table(spark, store_dir, "job_dependencies")
    edges = definition_edges(job_definitions).join(deps.select("job", "parent").distinct(), ["job", "parent"], "left_anti")
    _append(edges, spark, store_dir, "job_dependencies")

    logs = read_store_table(spark, store_dir, "job_logs")
    incoming = (
        job_logs.where(F.col("file_name").endswith("_logs.txt"))
        .select(F.expr("substring(file_name, 1, length(file_name) - 9)").alias("job"),
                F.lit(None).cast("timestamp_ntz").alias("run_date"), F.col("body").alias("log"))
        .dropDuplicates(["job", "log"])
    )
    fresh_logs = incoming.join(logs.select("job", "log"), ["job", "log"], "left_anti")
    _append(fresh_logs, spark, store_dir, "job_logs")
    return read_store_table(spark, store_dir, "job_runs")


def load_measurements(calc_statistics: DataFrame, out_dir: str) -> DataFrame:
    """Validate the raw cost table and publish clean instrument rows.

    Writes under ``out_dir``:

    * ``clean``: one row per ``calc_id`` with a business date and a phase,
      partitioned by ``eodDate`` so later jobs prune to the dates they need;
    * ``quarantine``: rows with a NULL ``eodDate`` or ``phase``, with the reason;
    * ``copies``: how many re-delivered copies were dropped.

    Returns the clean table as read back from storage."""
    spark = calc_statistics.sparkSession
    bad = F.col("eodDate").isNull() | F.col("phase").isNull()
    reason = (
        F.when(F.col("eodDate").isNull() & F.col("phase").isNull(), "eodDate and phase are null")
        .when(F.col("eodDate").isNull(), "eodDate is null")
        .otherwise("phase is null")
    )
    calc_statistics.where(bad).dropDuplicates(["calc_id"]).withColumn("reason", reason).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = calc_statistics.where(~bad).dropDuplicates(["calc_id"]).select(
        "calc_id", business_date("eodDate").alias("eodDate"), "phase", "secId",
        F.col("calls").alias("num_calls"), nan_to_null("cpuTime").alias("cpu_time"), "loaded_at",
    )
    # rows of a date go together, in as many tasks as their size asks for
    clean.hint("rebalance", "eodDate").write.mode("overwrite").partitionBy("eodDate").parquet(f"{out_dir}/clean")
    calc_statistics.agg(
        F.count("*").alias("rows"), F.count_distinct("calc_id").alias("distinct_calc_ids"),
    ).withColumn("copies", F.col("rows") - F.col("distinct_calc_ids")).write.mode("overwrite").parquet(f"{out_dir}/copies")
    schema = "calc_id bigint, phase string, secId string, num_calls bigint, cpu_time double, " \
             "loaded_at timestamp_ntz, eodDate date"
    back = spark.read.schema(schema).parquet(f"{out_dir}/clean")
    return back.select("calc_id", "eodDate", "phase", "secId", "num_calls", "cpu_time", "loaded_at")
