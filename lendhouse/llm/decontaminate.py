"""Removal of benchmark passages from training documents with FM-indexes.

Each batch of documents is a shard with an FM-index of its own. The benchmark's
windows are the search phrases; all are searched at once, from their last word
to their first. A word that the benchmark never uses cannot be part of a match,
so it only ends a run of indexed words, and runs shorter than the shortest
window are not indexed.

The benchmark reaches the tasks in parts of bounded size. A larger benchmark
means more parts, each searched in a further pass that adds its spans to
those already found.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendhouse.llm.fmindex import FMIndex
from lendhouse.llm.texts import ALNUM, Batches, alnum_words, saved, utf8

WINDOW = 10
#: A benchmark is searched for in parts of this size: as phrases, one takes some 30 times as much in every worker.
PART_BYTES = 4 << 20


class Phrases:
    """The windows of some benchmark items as word numbers, and which items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in alnum_words((text or "").encode())]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[i:i + window])].update(() if item_id is None else (item_id,))
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: np.array(p, np.int32) for n, p in by_length.items()}
        self.owners = {n: [sorted(owners[p]) for p in phrases] for n, phrases in by_length.items()}
        self.shortest = min(by_length, default=0)


def runs(ids: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of non-zero ``ids`` of at least ``shortest``, each ended by a 0, and the place of every symbol in ``ids``."""
    ends = np.flatnonzero(ids == 0)
    starts = np.concatenate(([0], ends[:-1] + 1))
    long = ends - starts >= shortest
    edges = np.zeros(len(ids) + 1, np.int32)
    edges[starts[long]] += 1
    edges[ends[long] + 1] -= 1
    places = np.flatnonzero(np.cumsum(edges[:-1]))
    return ids[places], places


def occurrences(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[list[int]]], list[set[str]]]:
    """Per text: its number of words, the merged spans ``[first, last]`` of hit words, and the items found."""
    number = phrases.words.get
    numbered = [[number(w, 0) for w in alnum_words(t)] for t in texts]
    sizes = [len(n) for n in numbered]
    spans: list[list[list[int]]] = [[] for _ in texts]
    found: list[set[str]] = [set() for _ in texts]
    # A 0 after each text keeps matches inside it.
    starts = np.concatenate(([0], np.cumsum(np.array(sizes, np.int64) + 1)))
    ids = np.zeros(starts[-1], np.int32)
    for start, n in zip(starts.tolist(), numbered):
        ids[start:start + len(n)] = n
    if not phrases.shortest or not len(ids):
        return sizes, spans, found
    symbols, places = runs(ids, phrases.shortest)
    if not len(symbols):
        return sizes, spans, found
    index = FMIndex(symbols, len(phrases.words) + 1)
    covered = np.zeros(len(ids) + 1, np.int64)
    for length, table in phrases.by_length.items():
        low, high = index.search(table)
        counts = high - low
        phrase = np.repeat(np.arange(len(table)), counts)
        first = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        at = places[index.locate(first + np.arange(len(first)))]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + length, -1)
        text = np.searchsorted(starts, at, side="right") - 1
        for pair in np.unique(text * len(table) + phrase).tolist():
            found[pair // len(table)].update(phrases.owners[length][pair % len(table)])
    hit = np.concatenate(([False], np.cumsum(covered[:-1]) > 0, [False]))
    edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
    for (a, b), t in zip(edges.tolist(), (np.searchsorted(starts, edges[:, 0], side="right") - 1).tolist()):
        spans[t].append([a - int(starts[t]), b - 1 - int(starts[t])])
    return sizes, spans, found


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
                      T.StructField("items", T.ArrayType(T.StringType()))])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                   keep_text: bool = True, cut: bool = False) -> DataFrame:
    """``docs`` with one more column ``found``: ``n_words``, ``spans`` of hit words (first and last, from 0) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. An item's windows are its runs of ``window``
    words; a shorter item is one window, and one without words has none. Items
    without an id count as hits but are not named. Null texts have no words. An
    existing column ``found`` is replaced. ``keep_text=False`` leaves the text out, ``cut=True``
    takes the hit words out of it. What the parts of a large benchmark find is written out in between, so
    workers and the driver hold one part at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    rest = [c for c in docs.columns if c not in ("found", text_col)]
    frame = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"),
                        F.lit(None).cast(FOUND).alias("found"))
    for part in range(parts):
        of_part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        phrases = Phrases([tuple(r) for r in of_part.collect()], window)
        last = part + 1 == parts
        frame = frame.mapInArrow(searcher(phrases, keep_text or not last, cut and last), frame.schema)
        if not last:
            frame = saved(frame, "benchmark-hits")
    columns = [F.col("text").alias(text_col) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns
               if c != "found" and (keep_text or c != text_col)]
    return frame.select(*columns, "found")


def searcher(phrases: Phrases, keep_text: bool, cut: bool):
    def search(batches: Batches) -> Batches:
        for batch in batches:
            texts = utf8(batch.column(0))
            sizes, spans, items = occurrences(texts, phrases)
            earlier = batch.column(2).to_pylist()
            rows = [{"n_words": n, "spans": merged(s + e["spans"]) if e else s, "items": sorted(i.union(e["items"] if e else ()))}
                    for n, s, i, e in zip(sizes, spans, items, earlier)]
            text = batch.column(0) if keep_text else pa.nulls(batch.num_rows, batch.column(0).type)
            if cut and (dirty := [i for i, r in enumerate(rows) if r["spans"]]):
                left = [without_spans(texts[i], rows[i]["spans"]).decode() for i in dirty]
                mask = np.isin(np.arange(batch.num_rows), dirty)
                text = pc.replace_with_mask(text, pa.array(mask), pa.array(left, text.type))
            yield pa.RecordBatch.from_arrays([text, batch.column(1), pa.array(rows, batch.column(2).type)],
                                             names=["text", "rest", "found"])
    return search


def without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    plain = text.translate(ALNUM)
    ends, at = [], 0
    for word in plain.split():
        at = plain.index(word, at) + len(word)
        ends.append((at - len(word), at))
    kept, last = [], 0
    for a, b in spans:
        kept.append(text[last:ends[a][0]])
        last = ends[b][1]
    return b"".join([*kept, text[last:]])


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text, and ``found`` as in :func:`benchmark_hits`."""
    return benchmark_hits(docs, benchmark, window, text_col, cut=True)
