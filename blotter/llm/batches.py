"""Arrow batches in portions, so that few texts are Python objects at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

PORTION = 1_000


def portions(batches: Iterable[pa.RecordBatch], rows: int = PORTION) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
