"""Readers and writers: Parquet tables, CSV and text exports, JDBC, the job store."""
