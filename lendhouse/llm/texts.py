"""Shared helpers: words of a text as bytes, and tables kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lendhouse.sources.store import shared_work_dir

#: Lower-cases A-Z and turns every other ASCII byte except 0-9 and a-z into a space.
ALNUM = bytes(b if b > 127 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased."""
    return text.translate(ALNUM).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes the empty text."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and reads it back.

    This cuts the lineage: a lost executor costs no recomputation of what led here.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)


Batches = Iterator[pa.RecordBatch]
