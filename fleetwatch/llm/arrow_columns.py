"""Columns computed from whole texts in Python, batch by batch."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def with_columns_from_text(docs: DataFrame, keep: list[str], fields: str,
                           worker: Callable[[], Callable[[list], list]], text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row, and new ones computed from its text.

    ``fields`` names and types the new columns.  ``worker`` runs once per task
    and returns a function from a list of texts (UTF-8 bytes or None) to one
    list or array for each new column.  Rows stay where they are: no shuffle.
    """
    new = T.StructType.fromDDL(fields)
    kept = docs.select(*[F.col(f"`{c}`") for c in keep if c not in new.names])
    names, kinds = [*kept.columns, *new.names], [to_arrow_type(f.dataType) for f in new.fields]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = worker()
        for batch in batches:
            columns = run(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns, kinds)], names)

    source = docs.select(*kept.columns, F.col(text).cast("binary").alias("_text"))
    return source.mapInArrow(rows, T.StructType([*kept.schema.fields, *new.fields]))
