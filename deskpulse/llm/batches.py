"""Running a text function over whole documents in Arrow batches.

Operators that need code Spark SQL has no function for work on slices of
Arrow record batches: enough documents to make array code worthwhile, few
enough bytes that a worker's memory does not depend on the corpus.  Every
document is processed whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text in a slice; a longer document makes a slice of its own.
SLICE_BYTES = 4 << 20
# Up to so many ids (a few megabytes) go to every task, to pick their texts where they are read.
SENT_IDS = 500_000


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text, 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` holding about ``limit`` bytes of text each."""
    ends = np.cumsum(byte_lengths(batch.column(text)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text_columns(
    docs: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    make: Callable[[pa.Array], list[pa.Array]],
    carry: Sequence[str] | None = None,
    kind: str = "string",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with the columns ``fields`` that ``make`` derives from the column ``text``.

    ``make`` gets an Arrow array of texts (nulls included) and returns one
    array per field.  ``carry`` names the input columns to keep, all by
    default; leaving out the text saves sending it back.  An input column
    named like a new one is replaced by it.  ``kind`` is the type that
    ``make`` takes, ``string`` or ``binary``, and ``limit`` the bytes of text
    it gets at once; a longer text comes alone.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in new]
    # Positional names: the text may be carried or not, and names may need no quoting.
    frame = docs.select(docs[text].cast(kind).alias("text"), *[docs[c].alias(f"c{i}") for i, c in enumerate(kept)])
    schema = T.StructType([*[T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(kept)], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", limit):
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *make(part.column(0))], names=names)

    out = frame.mapInArrow(run, schema)
    return out.select(*[out[f"c{i}"].alias(c) for i, c in enumerate(kept)], *[out[f.name] for f in fields])


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is among the distinct, stored ``ids``.

    A bounded number of ids is broadcast, so that only the texts needed are
    shuffled afterwards; beyond it the join shuffles both sides.
    """
    few = ids.count() <= SENT_IDS
    return texts.join(F.broadcast(ids) if few else ids, "id", "left_semi")
