"""Add computed columns to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 500


def add_columns(
    frame: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Sequence[Sequence]],
    added: StructType,
) -> DataFrame:
    """Every row of ``frame`` with the columns ``added``; no row moves between tasks.

    ``compute`` gets the ``inputs`` of some rows as lists and returns one list
    (or array) for each added column. A column of ``frame`` that is named like an added
    one is replaced by it.
    """
    names = {name.lower() for name in added.names}
    kept = [f for f in frame.schema.fields if f.name.lower() not in names]
    places = [[f.name.lower() for f in frame.schema.fields].index(i.lower()) for i in inputs]
    stay = [i for i, f in enumerate(frame.schema.fields) if f.name.lower() not in names]
    types = [to_arrow_type(f.dataType) for f in added.fields]
    labels = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A worker keeps the memory of its largest step for later tasks, so few texts are unpacked at once.
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = compute(*(part.column(i).to_pylist() for i in places))
                new = [pa.array(values, kind) for values, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in stay), *new], labels)

    return frame.mapInArrow(run, StructType([*kept, *added.fields]))


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
