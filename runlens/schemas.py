"""Declared schemas of the tables the toolkits read and write.

Column names follow the cost database and scheduler exports so their files load
unchanged. Timestamps are naive wall-clock times (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

CALC_STATISTICS = T.StructType([
    T.StructField("calc_id", T.LongType()),
    T.StructField("eodDate", T.TimestampNTZType()),
    T.StructField("phase", T.StringType()),
    T.StructField("secId", T.StringType()),
    T.StructField("calls", T.LongType()),
    T.StructField("cpuTime", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

INSTRUMENT_ROWS = T.StructType([
    T.StructField("calc_id", T.LongType()),
    T.StructField("eodDate", T.DateType()),
    T.StructField("phase", T.StringType()),
    T.StructField("secId", T.StringType()),
    T.StructField("num_calls", T.LongType()),
    T.StructField("cpu_time", T.DoubleType()),
])

BATCH_ROWS = T.StructType([
    T.StructField("eodDate", T.DateType()),
    T.StructField("phase", T.StringType()),
    T.StructField("total_grid_calls", T.LongType()),
    T.StructField("cpu_time_seconds", T.DoubleType()),
    T.StructField("cnt", T.LongType()),
])

JOB_RUNS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

JOB_DEPENDENCIES = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("parent", T.StringType()),
])

JOB_LOGS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("run_date", T.TimestampNTZType()),
    T.StructField("log", T.StringType()),
])

RUN_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

JOB_DEFINITIONS = T.StructType([
    T.StructField("def_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

ADJACENCY = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
