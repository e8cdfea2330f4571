"""Small hand-built feeds for golden tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lendhouse.schemas import FEEDS, LOAD_STATUS_SCHEMA
from lendhouse.sources.feeds import Feeds

T0 = dt.datetime(2024, 1, 1, 20, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, FEEDS[name].schema)


def feeds(spark, **tables) -> Feeds:
    out = {n: frame(spark, n, tables.get(n, [])) for n in FEEDS}
    return Feeds(out, spark.createDataFrame([], LOAD_STATUS_SCHEMA))


def D(x: str) -> Decimal:
    return Decimal(x)
