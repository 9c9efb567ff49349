"""Shared ways of handing whole texts to numpy code in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.session import ship_package

#: Rows handled at once inside a task, so that a batch of long texts is never copied as a whole.
ROWS_AT_ONCE = 256


def map_texts(
    docs: DataFrame,
    function: Callable[..., dict[str, list]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    others: dict | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """One narrow pass over whole texts.

    ``function(ids, texts, *others)`` gets lists of equal length, texts as UTF-8 bytes (a null text
    is empty), and returns the columns of ``schema``. ``others`` names further columns to pass.
    Only the named columns are read, so any other column of ``docs`` may have any name. With
    ``whole_rows``, each result has its row of ``docs`` beside it, as a struct ``row``; the function must
    then return one result for each text, in their order.
    """
    ship_package(docs.sparkSession)
    others = others or {}
    added = list(others)
    fields = docs.sparkSession.createDataFrame([], schema).schema
    names = [f.name for f in fields]
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in fields])

    def columns(part: pa.RecordBatch) -> list[list]:
        if not whole_rows:
            return [c.to_pylist() for c in part.columns]
        row = part["row"]  # the text is in it and not sent a second time
        texts = [t or b"" for t in row.field(text_col).cast(pa.binary()).to_pylist()]
        return [row.field(id_col).to_pylist(), texts, *[part[n].to_pylist() for n in added]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = function(*columns(part))
                arrays = [pa.array(made[n], arrow.field(n).type) for n in names]
                if whole_rows:
                    yield pa.RecordBatch.from_arrays([*arrays, part["row"]], names=[*names, "row"])
                else:
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    own = [F.struct("*").alias("row")] if whole_rows else [F.col(id_col).alias("id"), text.alias("text")]
    picked = docs.select(*own, *[c.alias(n) for n, c in others.items()])
    return picked.mapInArrow(run, T.StructType([*fields, *[T.StructField("row", docs.schema)] * whole_rows]))


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
