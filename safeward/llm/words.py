"""What counts as a word, and how Python code runs over batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII blanks. ``bytes.split()`` cuts
#: UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_columns(df: DataFrame, columns: list[str], schema: str,
                 compute: Callable[[dict[str, list]], dict[str, list]]) -> DataFrame:
    """One output row per input row, with the input's columns but those only computed on.

    ``columns`` are handed to ``compute`` as lists, batch by batch; it returns the
    columns that ``schema`` (``"name type, ..."``) declares, one value per row.
    Columns of ``df`` named in ``columns`` with a leading underscore are dropped.
    """
    kept = [c for c in df.columns if not (c in columns and c.startswith("_"))]
    new = df.sparkSession.createDataFrame([], schema).schema
    out = df.select(*kept).schema
    for field in new.fields:
        out = out.add(field)
    from pyspark.sql.pandas.types import to_arrow_type
    types = [(f.name, to_arrow_type(f.dataType)) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute({c: batch.column(c).to_pylist() for c in columns})
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(found[n], t) for n, t in types],
                names=kept + [n for n, _ in types])

    return df.mapInArrow(run, out)
