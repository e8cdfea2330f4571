"""Text helpers that Spark's built-in functions do not cover."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC form, applied to Arrow batches (Spark has no built-in normaliser)."""
    return _nfc(c)


def normalized_email(c: Column) -> Column:
    """NFC, trimmed of white space, lower case; null when empty or without '@'."""
    e = F.lower(F.regexp_replace(nfc(c), r"(?U)^\s+|\s+$", ""))
    return F.when((F.length(e) > 0) & e.contains("@"), e)
