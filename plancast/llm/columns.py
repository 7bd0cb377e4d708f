"""Run a function over Arrow batches and add what it returns as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


#: Bytes of a batch that are worked on at once.
PART_BYTES = 8 << 20


def parts(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that a part holds about ``size`` bytes; a larger row stays whole."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def with_batch_columns(
    df: DataFrame,
    source: str,
    fields: list[T.StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    size: int = PART_BYTES,
) -> DataFrame:
    """``df`` with ``fields`` added, computed from column ``source`` batch by batch.

    ``make`` runs once per task and returns the function that turns one batch of
    ``source``, of about ``size`` bytes, into one Arrow array per field.  An existing column with the name
    of a new field (in any case) is replaced.  Rows are neither added nor lost.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType(kept + fields)
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in parts(batches, size):
            added = compute(batch.column(source))
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [a.cast(t) for a, t in zip(added, types)],
                names=schema.names,
            )

    return df.mapInArrow(run, schema)
