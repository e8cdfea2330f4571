"""Snapshot extraction of the source feeds.

Each feed is read whole, projected to its declared columns and checked against
its declared types, so a feed that drifts from its contract fails loudly
instead of loading silently wrong values. Column pruning and filters applied
later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendhouse.schemas import FEEDS, LOAD_STATUS_SCHEMA, FeedSpec


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or carries it with another type."""


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Project ``df`` to the declared column names, order and types.

    Raises :class:`SchemaMismatch` when a column is missing or typed
    differently; nothing is cast silently.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        got = actual.get(f.name)
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got.dataType != f.dataType:
            problems.append(f"{f.name} is {got.dataType.simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[actual[f.name].name for f in schema.fields]).toDF(*schema.fieldNames())


def snapshot_extract(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """The whole feed, projected to its configured columns and types."""
    return conform_schema(spark.read.parquet(feed_path(root, spec.name)), spec.schema, spec.name)


def read_load_status(spark: SparkSession, root: str) -> DataFrame:
    """The source's own per-table load status report."""
    df = spark.read.parquet(feed_path(root, "data_load_status"))
    return conform_schema(df, LOAD_STATUS_SCHEMA, "data_load_status")


class Feeds:
    """The seven business feeds and the load status table, read on first use.

    Tables are read lazily so a query plans only the feeds it touches.
    """

    def __init__(self, tables: dict[str, DataFrame] | None = None, load_status: DataFrame | None = None,
                 spark: SparkSession | None = None, root: str | None = None):
        self._tables = dict(tables or {})
        self._load_status = load_status
        self._spark, self._root = spark, root

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(spark=spark, root=root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._root is None:
                raise KeyError(name)
            self._tables[name] = snapshot_extract(self._spark, self._root, FEEDS[name])
        return self._tables[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All seven business feeds."""
        return {name: self[name] for name in FEEDS}

    @property
    def load_status(self) -> DataFrame:
        if self._load_status is None:
            self._load_status = read_load_status(self._spark, self._root)
        return self._load_status

    def up_to(self, batch) -> "Feeds":
        """Only the deliveries stamped at or before ``batch``; each feed is read on first use."""
        return _FeedsUpTo(self, batch)


class _FeedsUpTo(Feeds):
    def __init__(self, base: Feeds, batch):
        super().__init__()
        self._base, self._batch = base, batch

    def __getitem__(self, name: str) -> DataFrame:
        from pyspark.sql import functions as F

        from lendhouse.functions.columns import ntz

        if name not in self._tables:
            self._tables[name] = self._base[name].where(F.col("load_dttm") <= ntz(self._batch))
        return self._tables[name]

    @property
    def load_status(self) -> DataFrame:
        return self._base.load_status


def load_stamp(df: DataFrame, load_dttm) -> DataFrame:
    """Stamps every row with one batch instant (timestamp without time zone)."""
    from lendhouse.functions.columns import ntz

    return df.withColumn("load_dttm", ntz(load_dttm))


def batch_slice(df: DataFrame, day) -> DataFrame:
    """Rows staged on calendar day ``day``; the date filter reaches the Parquet scan as a range."""
    from pyspark.sql import functions as F

    return df.where(F.to_date("load_dttm") == F.lit(day))
