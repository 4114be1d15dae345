"""Small helpers shared by the operators: words, folds, Arrow columns, small sides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word in Java and Python regular expressions: no ASCII white space inside.
WORD = r"[^\x20\x09-\x0D]+"

#: A side of a join up to this many rows is broadcast; each row here is a few numbers.
SMALL_ROWS = 10_000


def n_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, parts: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``parts`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column, b"" for null. ``bytes.split()``
    of one gives its words, since it cuts at ASCII white space only."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one hold about ``limit`` bytes, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if i > start and held + n > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def small_side(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is checked to be small; else as it is,
    for a shuffled join. Give it a checkpointed or cheap frame: it is counted."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """From batches sorted by ``key``: frames that hold only whole groups, each
    with the places where its groups start and, at last, its length."""
    def cut(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        k = rows[key].to_numpy()
        return rows, np.concatenate([[0], np.flatnonzero(k[1:] != k[:-1]) + 1, [len(k)]])

    held: list[pd.DataFrame] = []  # rows of the group that the last batch left open
    for batch in batches:
        if not len(batch):
            continue
        k = batch[key].to_numpy()
        last = int(np.flatnonzero(k != k[-1])[-1]) + 1 if k[0] != k[-1] else 0
        if held and (last or held[-1][key].iloc[-1] != k[0]):
            yield cut(pd.concat([*held, batch[:last]], ignore_index=True))
            held = []
        elif last:
            yield cut(batch[:last])
        held.append(batch[last:])
    if held:
        yield cut(pd.concat(held, ignore_index=True))
