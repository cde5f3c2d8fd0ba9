"""Columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterlab.llm.words import text_slices


def add_text_columns(
    docs: DataFrame, text: str, fields: str, compute: Callable[..., Sequence], *inputs: str
) -> DataFrame:
    """Add the columns ``fields`` (a DDL list), computed from the column ``text``.

    ``compute`` gets the texts of a slice of rows, and the columns ``inputs`` of the same rows,
    and returns one array or list for each field. Existing columns of the same names are replaced.
    """
    added = StructType.fromDDL(fields)
    names = docs.columns
    kept = [name for name in names if name not in added.names]
    types = [to_arrow_type(field.dataType) for field in added]
    schema = StructType([docs.schema[name] for name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(names.index(text))):
                rows = batch.slice(begin, len(texts))
                new = compute(texts, *(rows.column(names.index(name)) for name in inputs))
                new = [pa.array(v, t) if isinstance(v, list) else v for v, t in zip(new, types, strict=True)]
                old = [rows.column(names.index(name)) for name in kept]
                yield pa.RecordBatch.from_arrays([*old, *new], names=schema.names)

    return docs.mapInArrow(run, schema)
