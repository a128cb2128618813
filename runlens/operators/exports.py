"""Extraction from scheduler text: dependency conditions in job definitions,
and runs and events in run-history exports.

All parsing is built-in string and regex functions on whole-file text rows,
so one Spark job parses every export at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import parse_timestamp_text, seconds_between
from runlens.functions.text import (
    TIMESTAMP_CHARS,
    condition_lines,
    condition_parents,
    empty_to_null,
    export_job,
    export_kind,
    labelled_timestamp,
)

# Label of the first line of every run block, in any case.
START_LABEL = "(?i)start time:"


def latest_definitions(job_definitions: DataFrame) -> DataFrame:
    """Each job's definition with the latest ``exported_at``, then highest ``def_id``."""
    w = Window.partitionBy("job").orderBy(F.col("exported_at").desc(), F.col("def_id").desc())
    return job_definitions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def is_error_body(body) -> object:
    """A definition export that failed holds a single ``ERROR:`` line."""
    return F.trim(body).startswith("ERROR:")


def definition_parents(defs: DataFrame, conditions_only: bool = False) -> DataFrame:
    """Add ``parents``: the parent list of each definition body, in extraction
    order with repeats. With ``conditions_only``, only ``condition:`` lines count."""
    text = condition_lines(F.col("body")) if conditions_only else F.col("body")
    return defs.withColumn("parents", condition_parents(text))


def extract_parents(job_definitions: DataFrame, conditions_only: bool = False) -> DataFrame:
    """One row per extracted parent: ``def_id, job, pos, parent``."""
    return (
        definition_parents(job_definitions, conditions_only)
        .select("def_id", "job", F.posexplode("parents").alias("pos", "parent"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def definition_edges(job_definitions: DataFrame, conditions_only: bool = False) -> DataFrame:
    """Distinct ``(job, parent)`` edges of each job's latest definition."""
    latest = latest_definitions(job_definitions)
    return extract_parents(latest, conditions_only).select("job", "parent").distinct()


def export_files(run_exports: DataFrame) -> DataFrame:
    """Run-history export files with the job and kind from the file name;
    other file names are dropped."""
    return (
        run_exports.select(
            "export_id",
            export_job(F.col("file_name")).alias("job"),
            export_kind(F.col("file_name")).alias("kind"),
            "exported_at",
            F.col("body").alias("text"),
        )
        .where(F.col("job").isNotNull())
    )


def run_blocks(run_exports: DataFrame) -> DataFrame:
    """Every run block of every export, unfinished ones and those with impossible times too:
    ``export_id, job, exported_at, pos, start_time, end_time, ended, status``.

    A body is split at each ``Start Time:`` label (any case); in a block the end is the
    first ``End Time:`` and the status the word after ``Exit Status:``. ``ended`` tells
    whether there is an end label at all. ``pos`` counts blocks from 0."""
    files = export_files(run_exports)
    pieces = files.select(
        "export_id", "job", "exported_at",
        F.posexplode(F.split(F.col("text"), f"(?=({START_LABEL}))")).alias("_idx", "block"),
        F.col("text").rlike(f"^{START_LABEL}").alias("_lead"),
    )
    return (
        pieces.where(F.col("block").rlike(f"^{START_LABEL}"))
        .select(
            "export_id", "job", "exported_at",
            (F.col("_idx") - F.when(F.col("_lead"), 0).otherwise(1)).cast("int").alias("pos"),
            labelled_timestamp(F.col("block"), "(?i)^start time:").alias("start_time"),
            labelled_timestamp(F.col("block"), "(?i)end time:").alias("end_time"),
            F.col("block").rlike("(?i)end time:").alias("ended"),
            empty_to_null(F.regexp_extract("block", r"(?i)exit status:\s*(\w+)", 1)).alias("status"),
        )
    )


def parse_run_history(run_exports: DataFrame) -> DataFrame:
    """Runs of every export: ``export_id, job, pos, start_time, end_time,
    duration_seconds, status`` (plus ``exported_at``).

    A block without a valid start and end is dropped, so an unfinished run or an
    impossible date costs only its own run; ``pos`` counts it all the same."""
    finished = run_blocks(run_exports).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return finished.select(
        "export_id", "job", "pos", "start_time", "end_time",
        seconds_between("start_time", "end_time").alias("duration_seconds"), "status", "exported_at")


def first_seen_runs(parsed: DataFrame) -> DataFrame:
    """One run per ``(job, start_time)``: the version from the earliest export
    (``exported_at``, then ``export_id``, then place in the file)."""
    w = Window.partitionBy("job", "start_time").orderBy("exported_at", "export_id", "pos")
    return (
        parsed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        .select("job", "start_time", "end_time", "duration_seconds", "status")
    )


def _lines(run_exports: DataFrame) -> DataFrame:
    return run_exports.select(
        "export_id", "file_name",
        F.posexplode(F.split(F.col("body"), "\n")).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))


# One-line run layout: Start Time, later End Time, later Exit Status and a word.
ONE_LINE_RUN = (
    f"(?i)start time:({TIMESTAMP_CHARS}).*?end time:({TIMESTAMP_CHARS}).*?exit status:\\s*(\\w+)"
)


def parse_run_status(run_exports: DataFrame) -> DataFrame:
    """Runs written one per line, with their exit status as written."""
    lines = _lines(run_exports).where(F.col("line").rlike(ONE_LINE_RUN))
    return (
        lines.select(
            "export_id", "line_no",
            parse_timestamp_text(F.regexp_extract("line", ONE_LINE_RUN, 1)).alias("start_time"),
            parse_timestamp_text(F.regexp_extract("line", ONE_LINE_RUN, 2)).alias("end_time"),
            F.regexp_extract("line", ONE_LINE_RUN, 3).alias("status"),
        )
        .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    )


# Event lines: "Event: <WORD>   Event Time: <timestamp>", labels case-sensitive.
EVENT_LINE = r"Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)"


def parse_run_events(run_exports: DataFrame) -> DataFrame:
    """Scheduler events and their times, a table of their own."""
    lines = (
        _lines(run_exports)
        .withColumn("line", F.trim("line"))
        .withColumn("job", export_job(F.col("file_name")))
        .where(F.col("job").isNotNull() & F.col("line").rlike(EVENT_LINE))
    )
    return lines.select(
        "export_id", "line_no", "job",
        F.regexp_extract("line", EVENT_LINE, 1).alias("event"),
        parse_timestamp_text(F.regexp_extract("line", EVENT_LINE, 2)).alias("event_time"),
    )
