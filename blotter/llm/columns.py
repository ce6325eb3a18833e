"""Adding columns that Python computes from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_from_text(
    docs: DataFrame,
    text_col: str,
    added: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[pa.RecordBatch, list[pa.Array]]]],
) -> DataFrame:
    """``docs`` with the columns ``added`` (as in a table definition).

    ``compute`` gets the batches of a task, in which the text is the last column,
    and yields them again, whole or in pieces, each with its arrays of new values.
    A column of ``docs`` named like an added one, in any case of letters, is replaced.
    """
    fields = T.StructType.fromDDL(added)
    new = {name.lower() for name in fields.names}
    kept = [c for c in docs.columns if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in kept] + fields.fields)
    quoted = ["`" + c.replace("`", "``") + "`" for c in (*kept, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in compute(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *values], names=schema.names)

    return docs.select(*map(F.col, quoted)).mapInArrow(run, schema)
