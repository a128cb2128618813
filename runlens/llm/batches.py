"""Helpers for functions that run over Arrow batches of a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.types import StructType


def extended(schema: StructType, columns: str) -> StructType:
    """A schema with more columns, given as in ``name type, name type``."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, which bounds the memory in use."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
