"""Captured job logs: which run each line belongs to, and errors that hit many jobs at once.

A line that starts with a time is timed; any other one, such as a traceback, has the time
of the nearest timed line above it in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import night_of, parse_timestamp_text
from runlens.operators.exports import first_seen_runs, parse_run_history, run_blocks

LOG_SUFFIX = "_logs.txt"
#: The time at the start of a log line.
LINE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
ERROR_WORD, TRACEBACK = "ERROR", "Traceback"


def log_lines(job_logs: DataFrame) -> DataFrame:
    """Lines of all files named ``<job>_logs.txt``: ``log_id, job, line_no, line, timed, time``.

    Blank lines are left out. ``time`` is null above the first timed line of a file."""
    own_time = parse_timestamp_text(F.regexp_extract("line", LINE_TIME, 0))
    above = Window.partitionBy("log_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = (
        job_logs.where(F.col("file_name").endswith(LOG_SUFFIX))
        .select("log_id", F.expr(f"left(file_name, length(file_name) - {len(LOG_SUFFIX)})").alias("job"),
                F.posexplode(F.split("body", r"\r\n|\r|\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("own_time", own_time)
    )
    return lines.select("log_id", "job", "line_no", "line", F.col("own_time").isNotNull().alias("timed"),
                        F.last("own_time", ignorenulls=True).over(above).alias("time"))


def failed_run_logs(run_exports: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Every run that did not end in success, with what its job logged until the next run.

    A line belongs to the latest start of its job, of unfinished runs too, that is not
    after its time. Lines are summed up by time before they are matched with starts, so
    the match sees one row per second that a job logged in."""
    runs = first_seen_runs(parse_run_history(run_exports)).where(F.upper("status") != "SUCCESS")
    is_error, is_traceback = F.col("line").contains(ERROR_WORD), F.col("line").startswith(TRACEBACK)
    first_error = F.min(F.when(is_error | is_traceback, F.struct("log_id", "line_no", "line")))
    seconds = log_lines(job_logs).where(F.col("time").isNotNull()).groupBy("job", "time").agg(
        F.count("*").alias("lines"), F.count_if(is_error).alias("errors"),
        F.max(is_traceback).alias("traceback"), first_error.alias("first"))
    starts = run_blocks(run_exports).where(F.col("start_time").isNotNull()).select("job", F.col("start_time").alias("time")).distinct()
    # at equal times a start comes before what is logged
    series = Window.partitionBy("job").orderBy("time", F.col("run").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        starts.withColumn("run", F.col("time")).unionByName(seconds, allowMissingColumns=True)
        .withColumn("start_time", F.last("run", ignorenulls=True).over(series)).where("lines is not null")
        .groupBy("job", "start_time").agg(
            F.sum("lines").alias("lines"), F.sum("errors").alias("errors"), F.max("traceback").alias("traceback"), F.min("first").alias("first"))
    )
    return runs.join(matched, ["job", "start_time"], "left").select(
        "job", "start_time", "end_time", "status", F.coalesce("lines", F.lit(0)).alias("log_lines"),
        F.coalesce("errors", F.lit(0)).alias("error_lines"), F.coalesce("traceback", F.lit(False)).alias("traceback"),
        F.col("first.line").alias("first_error"))


def error_message(text: Column) -> Column:
    """A message without its numbers, so that equal causes read alike."""
    return F.regexp_replace(text, "[0-9]+", "#")


def logged_errors(job_logs: DataFrame) -> DataFrame:
    """``(job, time, text)`` of every error, once: timed lines that say so, and the last line of each traceback."""
    lines = log_lines(job_logs)
    starts_traceback = ~F.col("timed") & F.col("line").startswith(TRACEBACK)
    above = Window.partitionBy("log_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    # a timed line or the next traceback ends a traceback
    begun = lines.withColumn("begin", F.when(F.col("timed") | starts_traceback, F.struct("line_no", starts_traceback.alias("traceback"))))
    begun = begun.withColumn("begin", F.last("begin", ignorenulls=True).over(above))
    tracebacks = begun.where("begin.traceback and time is not null").groupBy("log_id", "begin.line_no").agg(
        F.max(F.struct(lines["line_no"].alias("at"), "job", "time", "line")).alias("last")).select(
        "last.job", "last.time", F.col("last.line").alias("text"))
    timed = lines.where(F.col("timed") & F.col("line").contains(ERROR_WORD)).select(
        "job", "time", F.regexp_replace("line", LINE_TIME, "").alias("text"))
    return timed.union(tracebacks).withColumn("text", F.regexp_replace("text", r"(?U)^\s+|\s+$", "")).distinct()


def error_outbreaks(job_logs: DataFrame) -> DataFrame:
    """Errors of all jobs by night and message: how many jobs and times, and where it began."""
    errors = logged_errors(job_logs).select(
        night_of("time").alias("night"), error_message(F.col("text")).alias("message"), "job", "time")
    return errors.groupBy("night", "message").agg(
        F.count_distinct("job").alias("jobs"), F.count("*").alias("errors"), F.min(F.struct("time", "job")).alias("first")
    ).select("night", "message", "jobs", "errors", F.col("first.time").alias("first_time"), F.col("first.job").alias("first_job"))
