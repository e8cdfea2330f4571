"""Line deduplication that follows a growing corpus: documents can be added and taken out again.

A :class:`LineIndex` knows which lines documents share. Its exact tables hold
which document has which line, and how many documents hold a line. Each shard
of line hashes also has a cuckoo filter of the lines held so far. When
documents are added, the filters tell which of their lines may be known; only
these are looked up in the exact table, so new text, which is most of it, costs
no look at the old. When documents are taken out, their lines leave the tables
and the filters, and a line whose first holder goes is the next one's again.

A line is told from others by a 128-bit hash of its text without outer white space and
with A-Z lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.llm.cuckoo import CuckooFilter
from lendhouse.llm.texts import Batches, record_batch, saved, utf8

MIN_CHARS = 10
#: A line with more than one in so many of all line places is common; so there are never more common lines than this.
COMMON = 10_000
DOCUMENTS_A_SHARD = 10_000
TABLES = ("references", "counts", "shared", "filters")


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """None for a line that is too short to compare."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``doc, line``: the hash of every different line of every row that has an id."""
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).cast("string"))

    def listed(batches: Batches) -> Batches:
        for batch in batches:
            found = [{h for x in t.split(b"\n") if (h := line_hash(x, min_chars))} for t in utf8(batch.column(1))]
            row = pa.array([i for i, lines in enumerate(found) for _ in lines], pa.int64())
            lines = pa.array([h for lines in found for h in lines], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), lines], names=["doc", "line"])

    return source.mapInArrow(listed, f"doc {source.schema['doc'].dataType.simpleString()}, line binary")


def through_filters(lines: DataFrame, filters: DataFrame, shards: int, change: str) -> DataFrame:
    """Takes each line to its shard's filter.

    With ``change`` ``""``, returns ``line`` for those that the filter may hold. With
    ``"add"`` or ``"discard"``, changes the filters and returns them as ``shard, filter``.
    """
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")
    rows = (lines.select(shard.alias("shard"), "line", F.lit(None).cast("array<binary>").alias("filter"))
            .unionByName(filters.select("shard", F.lit(None).cast("binary").alias("line"), "filter"))
            .repartition("shard").sortWithinPartitions("shard", F.col("line").isNotNull()))
    schema = pa.schema([("line", pa.binary())] if not change else [("shard", pa.int32()), ("filter", pa.list_(pa.binary()))])

    def looked_up(batches: Batches) -> Batches:
        current, held = None, None
        for batch in batches:
            hits = []
            for n, line, stored in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if n != current:
                    if change and held:
                        yield record_batch(schema, [current], [held.to_bytes()])
                    current, held = n, CuckooFilter()
                if stored is not None:
                    held = CuckooFilter.from_bytes(stored)
                    continue
                h = int.from_bytes(line[:8], "little")
                if change:
                    getattr(held, change)(h)
                elif h in held:
                    hits.append(line)
            if hits:
                yield record_batch(schema, hits)
        if change and held:
            yield record_batch(schema, [current], [held.to_bytes()])

    return rows.mapInArrow(looked_up, "shard int, filter array<binary>" if change else "line binary")


def counted(references: DataFrame) -> DataFrame:
    """``line, first, n``: the smallest id that holds each line and the number of holders."""
    return references.groupBy("line").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))


def merged(counts: DataFrame) -> DataFrame:
    return counts.groupBy("line").agg(F.min("first").alias("first"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class LineIndex:
    """Which lines documents share. Every change gives a new index; the old one stays as it was.

    ``references`` has one row for each document and line, ``counts`` the holders of each
    line (one row for each addition that brought some), ``shared`` those of lines with two
    holders or more, and ``filters`` one filter a shard. A filter takes a little over two bytes for
    each line of its shard and is quickest below some 100,000 lines, so ``shards`` should suit the corpus to come.
    """

    references: DataFrame
    counts: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int = 256
    min_chars: int = MIN_CHARS

    @classmethod
    def empty(cls, spark: SparkSession, id_type: str = "bigint", shards: int = 256, min_chars: int = MIN_CHARS) -> LineIndex:
        made = lambda schema: spark.createDataFrame([], schema)
        counts = made(f"line binary, first {id_type}, n bigint")
        return cls(made(f"doc {id_type}, line binary"), counts, counts, made("shard int, filter array<binary>"), shards, min_chars)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with ``docs``, none of which it may hold yet."""
        references = saved(line_references(docs, self.min_chars, id_col, text_col), "line-references")
        fresh = saved(counted(references), "line-counts")
        known = self.counts
        if not self.filters.isEmpty():
            maybe = through_filters(fresh.select("line"), self.filters, self.shards, "")
            known = saved(self.counts.join(maybe, "line", "left_semi"), "known-lines")
        new = fresh.select("line").join(known, "line", "left_anti")
        filters = saved(through_filters(new, self.filters, self.shards, "add"), "line-filters")
        # Lines of this addition that two documents hold now: counts of both sides belong to them.
        touched = fresh.join(known.select("line", F.lit(True).alias("known")).distinct(), "line", "left")
        touched = merged(touched.where("known or n > 1").drop("known").unionByName(known))
        shared = saved(self.shared.join(touched, "line", "left_anti").unionByName(touched), "shared-lines")
        return replace(self, references=self.references.unionByName(references), counts=self.counts.unionByName(fresh),
                       shared=shared, filters=filters)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids are the only column of ``ids``, as if they had never been added."""
        gone = ids.toDF("gone").distinct()
        references = saved(self.references.join(gone, F.col("doc") == F.col("gone"), "left_anti"), "line-references")
        counts = saved(counted(references), "line-counts")
        dropped = self.counts.select("line").distinct().join(counts, "line", "left_anti")
        filters = saved(through_filters(dropped, self.filters, self.shards, "discard"), "line-filters")
        return replace(self, references=references, counts=counts, shared=saved(counts.where("n > 1"), "shared-lines"), filters=filters)

    def repeats(self) -> DataFrame:
        """``doc, lines``: the lines of each document that one with a smaller id holds too.

        A common line has a row for each of its many documents. There are few such lines, so
        they are sent to all tasks, and no task gets all rows of one.
        """
        limit = self.references.count() // COMMON
        common = F.broadcast(self.shared.where(F.col("n") > limit).select("line", F.col("first").alias("common_first")))
        marked = self.references.join(common, "line", "left")
        others = marked.where("common_first is null").join(self.shared.where(F.col("n") <= limit), "line")
        found = (marked.where("common_first <> doc").select("doc", "line")
                 .unionByName(others.where("first <> doc").select("doc", "line")))
        return found.groupBy("doc").agg(F.collect_set("line").alias("lines"))

    def cleaned(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, n_lines, n_dropped, kept`` for every row of ``docs``, which the index must hold.

        A line that several documents hold stays in the one with the smallest id, as often
        as it has it. Rows with the same id count as one document. A row without an id
        keeps all its lines and takes none from others. Null and empty texts are one empty line.
        """
        source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        rows = (source.where("id is not null").join(self.repeats(), F.col("id") == F.col("doc"), "left").select("id", "text", "lines")
                .unionByName(source.where("id is null").withColumn("lines", F.lit(None).cast("array<binary>"))))
        schema = pa.schema([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept", pa.string())])
        min_chars = self.min_chars

        def cut(batches: Batches) -> Batches:
            for batch in batches:
                out = []
                for text, repeated in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                    lines, gone = text.split(b"\n"), set(repeated or ())
                    kept = [x for x in lines if line_hash(x, min_chars) not in gone] if gone else lines
                    out.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
                made = record_batch(schema, *zip(*out)) if out else record_batch(schema, [], [], [])
                yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=[id_col, *schema.names])

        return rows.mapInArrow(cut, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, n_lines bigint, n_dropped bigint, kept string")

    def write(self, path: str) -> None:
        """Keeps the index under the new folder ``path``."""
        for name in TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str, shards: int = 256, min_chars: int = MIN_CHARS) -> LineIndex:
        """The index under ``path``; ``shards`` and ``min_chars`` must be those it was made with."""
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in TABLES], shards, min_chars)


def without_repeated_lines(docs: DataFrame, portions: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_lines, n_dropped, kept`` for every row of a corpus.

    The corpus is added in portions dealt by id, so that one step never sorts all lines
    at once; see :meth:`LineIndex.cleaned` for what stays.
    """
    shards = 64 + docs.count() // DOCUMENTS_A_SHARD
    index = LineIndex.empty(docs.sparkSession, docs.schema[id_col].dataType.simpleString(), shards)
    for i in range(portions):
        index = index.add(docs.where(F.pmod(F.xxhash64(id_col), F.lit(portions)) == i), id_col, text_col)
    return index.cleaned(docs, id_col, text_col)
