"""Running Python code over a text column in Arrow batches."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEPT = "kept"


#: ASCII letters and digits, and every character beyond ASCII, make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def named(column: str):
    """The column of exactly this name, whatever characters the name has."""
    return F.col("`" + column.replace("`", "``") + "`")


def slices(batches: Iterable[pa.RecordBatch], rows: int | None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; without a number as they come."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows or max(batch.num_rows, 1)):
            yield batch.slice(at, rows)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[pa.Array], Sequence]], fields: list[T.StructField],
              keep: Sequence[str] = ("doc_id",), text: str = "text", at_once: int | None = None) -> DataFrame:
    """Compute new columns from each row's text, without a shuffle.

    ``make`` runs once per task and returns a function from an Arrow array of
    texts (nulls included) to one array or list for each of ``fields``.  It gets
    at most ``at_once`` texts, else those of an Arrow batch.  The result has the struct ``kept`` with the columns named in ``keep``, and
    ``fields``; input columns can therefore have any name.
    """
    rows = docs.select(F.struct(*[named(c) for c in keep]).alias(KEPT), named(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[KEPT], *fields])

    def run(batches):
        process = make()
        arrow_types = None
        for batch in slices(batches, at_once):
            columns = process(batch.column(1))
            if arrow_types is None:
                from pyspark.sql.pandas.types import to_arrow_type
                arrow_types = [to_arrow_type(f.dataType) for f in fields]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, arrow_types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[KEPT, *(f.name for f in fields)])

    return rows.mapInArrow(run, schema)


def worker_local(name: str, build: Callable[[], object]) -> object:
    """An object that a Python worker keeps between its tasks, built on first use.

    Only for caches and loaded models: a new worker builds its own.
    """
    store = sys.modules.setdefault("crmflow_worker_objects", types.ModuleType("crmflow_worker_objects"))
    if not hasattr(store, name):
        setattr(store, name, build())
    return getattr(store, name)
