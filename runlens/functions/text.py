"""Regular expressions for scheduler definition and run-history text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.dates import parse_timestamp_text

# Dependency conditions name their parents as s(NAME) for success and f(NAME)
# for failure; the inner text runs up to the first closing parenthesis.
SUCCESS_CONDITION = r"s\(([^)]+)\)"
FAILURE_CONDITION = r"f\(([^)]+)\)"

# Run-history export files are named <job>_detailed.txt or <job>_runs.txt.
EXPORT_FILE_NAME = r"^(.*)_(detailed|runs)\.txt$"

# A timestamp value is the digits, dashes, colons and spaces after its label.
TIMESTAMP_CHARS = "[0-9: -]*"


def condition_parents(text: Column) -> Column:
    """Parents named in a text: every s(...) match, then every f(...) match,
    trimmed of any white space, blanks dropped, repeats kept. Case-sensitive, so S(X) is ignored
    while success(X) and jobs(X) both name X."""
    found = F.concat(
        F.regexp_extract_all(text, F.lit(SUCCESS_CONDITION), 1),
        F.regexp_extract_all(text, F.lit(FAILURE_CONDITION), 1),
    )
    return F.filter(F.transform(found, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", "")), lambda p: p != "")


def condition_lines(text: Column) -> Column:
    """Only the lines holding ``condition:`` (any case), joined by line breaks."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda ln: F.lower(ln).contains("condition:")), "\n")


def labelled_timestamp(text: Column, label_regex: str) -> Column:
    """Timestamp after the first occurrence of a label (a regex), or NULL."""
    raw = F.regexp_extract(text, f"{label_regex}({TIMESTAMP_CHARS})", 1)
    return parse_timestamp_text(raw)


def export_job(file_name: Column) -> Column:
    """Job named by a run-history export file; NULL for other file names."""
    job = F.regexp_extract(file_name, EXPORT_FILE_NAME, 1)
    return F.when(file_name.rlike(EXPORT_FILE_NAME), job)


def export_kind(file_name: Column) -> Column:
    """``detailed`` or ``runs`` from the export file name; NULL for other names."""
    kind = F.regexp_extract(file_name, EXPORT_FILE_NAME, 2)
    return F.when(file_name.rlike(EXPORT_FILE_NAME), kind)


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)
