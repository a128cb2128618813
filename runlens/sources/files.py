"""CSV, JSON and text files: metrics and run CSVs, export and log files,
adjacency-map documents, and the dependency files the crawler writes.

Writers never gather a dataset into one task: output is written by as many tasks as
the data has partitions, and what belongs to one crawl root goes to a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.dates import leading_date, weekday_name
from runlens.schemas import ADJACENCY, JOB_RUNS
from runlens.session import stored

#: What a quoted empty CSV field is read as, to tell it from a missing one.
QUOTED_EMPTY = "\u0001"
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
RUN_CSV_COLUMNS = ("job", "start_time", "end_time", "duration_seconds")


def read_metrics_csv(spark: SparkSession, path: str, date_col: str = "eodDate") -> DataFrame:
    """Read a headed metrics CSV of instrument rows.

    The business date comes from ``date_col``, else from a column named
    ``date``; a file with neither fails with ``ValueError``. ``eodDate`` becomes
    the calendar date of the leading ``yyyy-mm-dd`` (any time of day is cut),
    ``day_of_week`` is added, measures are typed, empty fields are NULL and
    extra columns pass through."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if date_col in raw.columns:
        source = date_col
    elif "date" in raw.columns:
        source = "date"
    else:
        raise ValueError(f"no date column: neither {date_col!r} nor 'date' in {raw.columns}")
    typed = {
        "eodDate": leading_date(F.col(source)),
        "num_calls": F.col("num_calls").try_cast("bigint") if "num_calls" in raw.columns else None,
        "cpu_time": F.col("cpu_time").try_cast("double") if "cpu_time" in raw.columns else None,
    }
    cols = []
    for name in ("eodDate", "phase", "secId", "num_calls", "cpu_time"):
        expr = typed.get(name)
        if expr is None:
            expr = F.col(name) if name in raw.columns else F.lit(None).cast("string")
        cols.append(expr.alias(name))
    known = {"eodDate", "phase", "secId", "num_calls", "cpu_time"}
    extras = [F.col(f"`{c}`") for c in raw.columns if c not in known]
    return raw.select(*cols, weekday_name(F.col("eodDate")).alias("day_of_week"), *extras)


def write_runs_csv(runs: DataFrame, path: str) -> str:
    """Write runs as headed CSV: ``job,start_time,end_time,duration_seconds``. Empty text
    is quoted, null is not."""
    (
        runs.select(*RUN_CSV_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_runs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed run CSV into the typed run table; ``status`` is NULL when
    the file has no such column. Columns bind by name. A quoted empty field is
    empty text, any other empty field is NULL."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("emptyValue", QUOTED_EMPTY).csv(path)
    raw = raw.replace(QUOTED_EMPTY, "")
    from runlens.functions.dates import parse_timestamp_text

    def ts(c):
        return parse_timestamp_text(F.col(c)) if c in raw.columns else F.lit(None).cast("timestamp_ntz")

    status = F.col("status") if "status" in raw.columns else F.lit(None).cast("string")
    duration = F.col("duration_seconds").try_cast("double") if "duration_seconds" in raw.columns \
        else F.lit(None).cast("double")
    out = raw.select(
        F.col("job"), ts("start_time").alias("start_time"), ts("end_time").alias("end_time"),
        duration.alias("duration_seconds"), status.alias("status"))
    return out.select([F.col(f.name).cast(f.dataType) for f in JOB_RUNS.fields])


def read_text_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Whole files as rows of ``(file_name, body)``. Spark skips empty files and
    names starting with ``_`` or ``.``."""
    return (
        spark.read.text(path, wholetext=True, pathGlobFilter=glob)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    )


def job_logs_table(log_files: DataFrame) -> DataFrame:
    """Captured logs named ``*.txt``: ``log_id, job, run_date, log``. The job is the
    file name with ``_logs.txt`` removed; ``run_date`` is unknown (NULL)."""
    return (
        log_files.where(F.col("file_name").endswith(".txt"))
        .select(
            "log_id",
            F.replace(F.col("file_name"), F.lit("_logs.txt"), F.lit("")).alias("job"),
            F.lit(None).cast("timestamp_ntz").alias("run_date"),
            F.col("body").alias("log"),
        )
    )


def read_dependency_json(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten saved adjacency maps ``{job: [parent, ...]}`` to edges.

    Returns ``(snapshot_id, root_job, job, pos, parent)`` rows, one per listed
    parent (a job with an empty list gives none, repeats stay), and the
    quarantine: ``snapshot_id, root_job, reason`` for bodies that are not a JSON
    object of string lists."""
    strict = F.try_parse_json("body")
    lists = F.try_variant_get(strict, "$", "map<string,array<variant>>")
    names_only = F.forall(F.map_values(lists), lambda ps: F.coalesce(
        F.forall(ps, lambda p: F.coalesce(F.schema_of_variant(p) == "STRING", F.lit(False))), F.lit(False)))
    parsed = snapshots.withColumn("_map", F.when(names_only & F.col("body").rlike(r"\}\s*$"), F.from_json("body", ADJACENCY)))
    edges = (
        parsed.where(F.col("_map").isNotNull())
        .select("snapshot_id", "root_job", F.explode("_map").alias("job", "_parents"))
        .select("snapshot_id", "root_job", "job", F.posexplode("_parents").alias("pos", "parent"))
        .withColumn("pos", F.col("pos").cast("int"))
    )
    quarantine = parsed.where(F.col("_map").isNull()).select(
        "snapshot_id", "root_job", F.lit("not a JSON object of string lists").alias("reason"))
    return edges, quarantine


def dependency_lines(edges: DataFrame) -> DataFrame:
    """One row per job of the graph: sorted parents and ``job: p1 p2``."""
    from runlens.operators.graph import node_list, parent_lists

    rows = node_list(edges).join(parent_lists(edges), "job", "left").select(
        "job", F.coalesce("parents", F.array().cast("array<string>")).alias("parents"))
    return rows.withColumn(
        "map_line",
        F.concat(F.col("job"), F.lit(":"), F.array_join(F.transform("parents", lambda p: F.concat(F.lit(" "), p)), "")),
    )


def write_dependency_files(edges: DataFrame, out_dir: str) -> DataFrame:
    """Write the graph four ways under ``out_dir``: ``adjacency`` (JSON lines,
    one ``{job: [parents]}`` object each), ``jobs`` (one name per line),
    ``map`` (``job: p1 p2``) and ``edges`` (``parent child``). Returns the rows
    behind them."""
    rows = dependency_lines(edges)
    rows.select(F.to_json(F.create_map("job", "parents")).alias("value")).write.mode("overwrite").text(f"{out_dir}/adjacency")
    rows.select(F.col("job").alias("value")).write.mode("overwrite").text(f"{out_dir}/jobs")
    rows.select(F.col("map_line").alias("value")).write.mode("overwrite").text(f"{out_dir}/map")
    edges.select(F.concat_ws(" ", "parent", "job").alias("value")).write.mode("overwrite").text(f"{out_dir}/edges")
    return rows


def write_crawl_files(rows: DataFrame, out_dir: str) -> None:
    """Write a crawl's results as text, in one folder ``root=<name>`` per root: ``jobs``
    (one name per line), ``map`` (``job: p1 p2``) and ``edges`` (``parent child``)."""
    rows = stored(rows)
    _write_per_root(rows.select("root", F.col("job").alias("value")).distinct(), f"{out_dir}/jobs")
    lines = rows.groupBy("root", "job").agg(F.sort_array(F.collect_list(F.when(F.col("parent").isNotNull(), F.struct("pos", "parent")))).alias("_p"))
    named = F.array_join(F.transform("_p", lambda s: F.concat(F.lit(" "), s["parent"])), "")
    _write_per_root(lines.select("root", F.concat(F.col("job"), F.lit(":"), named).alias("value")), f"{out_dir}/map")
    _write_per_root(rows.where(F.col("parent").isNotNull()).select("root", F.concat_ws(" ", "parent", "job").alias("value")), f"{out_dir}/edges")


def write_root_maps(rows: DataFrame, path: str) -> None:
    """Write per root one JSON object from job to parent list, in a folder ``root=<name>``.
    It holds only the root's own upstream closure."""
    _write_per_root(
        rows.groupBy("root").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("job", "parents")))).alias("value")), path)


def _write_per_root(lines: DataFrame, path: str) -> None:
    """One text file per root, unless a root has too many lines for one task."""
    lines.select("root", "value").hint("rebalance", "root").write.mode("overwrite").partitionBy("root").text(path)
