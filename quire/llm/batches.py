"""Plain Python over the texts of a table, fed in bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
}
SLICE_ROWS = 256
SLICE_BYTES = 4_000_000


def text_slices(batches):
    """Record batches of ``doc_id, text`` in slices of at most ``SLICE_ROWS`` rows and a few megabytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(sizes, before + SLICE_BYTES, "right"))))
            yield batch.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, columns: dict[str, str], start: Callable[[], Callable]) -> DataFrame:
    """``doc_id`` and ``columns`` (name to SQL type) for every document.

    ``start()`` runs once in each task and returns a function from a list of texts to one list
    of values per column. A task holds one Arrow batch and the Python values of a few megabytes
    of text at a time (or of one longer text), whatever the size of its partition.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *columns]

    def run(batches):
        compute = start()
        for part in text_slices(batches):
            values = compute(part.column(1).to_pylist())
            arrays = [pa.array(v, ARROW_TYPES[t]) for v, t in zip(values, columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names)

    schema = ", ".join([f"doc_id {id_type}", *(f"`{n}` {t}" for n, t in columns.items())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
