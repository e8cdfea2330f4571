"""Removal of byte strings that repeat across or inside documents.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is
removed. Suffixes are ordered by most-significant-digit radix passes, no
further than ``LENGTH`` bytes; after each pass a suffix that is alone in its
group leaves, and the groups left after the last pass are exactly the
repeated strings.

Moving every suffix between machines would take many times the corpus, so
neighbouring suffixes travel together. A string's *anchor* is its 32-byte piece
with the smallest hash; equal strings have equal anchors at equal places, and
some 35 neighbouring strings share one and form a block. The first digit is the
anchor, the second all bytes of the block: blocks that agree in both repeat as
a whole. Blocks that agree in the anchor only meet once more, with their bytes,
and their strings are grouped one place after the other.

A short line that stands in very many documents, each time between other words,
would gather all those places under one anchor. Pieces that are common in a
sample of the texts are therefore chosen last. This moves work, never results:
the rule depends on the string alone, so equal strings still agree.

Digits are compared by 64-bit hashes, two for every decision. Copies inside
one batch of documents are settled before anything is shuffled, so a passage
found in a third of all documents reaches the shuffle once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.texts import Batches, record_batch, saved, utf8

LENGTH, ANCHOR = 100, 32
PLACES = LENGTH - ANCHOR + 1
SEGMENT, CHUNK = 1 << 20, 1 << 17
PLACE_BITS = 21  # a chunk is shorter than CHUNK + SEGMENT bytes
PLACE_MASK = np.uint64((1 << PLACE_BITS) - 1)
SAMPLE, SLOT_BITS = 1024, 20


class RollingHash:
    """Hashes of all strings of one length in a byte array, from one running sum."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.values = random.integers(0, 1 << 64, 256, np.uint64)
        base = int(random.integers(0, 1 << 61)) * 8 + 5
        size = SEGMENT + CHUNK + 1
        self.powers, self.inverse = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, b, np.uint64))))
                                     for b in (base, pow(base, -1, 1 << 64)))

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((sums[stop] - sums[start]) * self.inverse[start])

    def every(self, sums: np.ndarray, length: int) -> np.ndarray:
        return mixed((sums[length:] - sums[:-length]) * self.inverse[:len(sums) - length])


def mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


_hashes: dict[int, RollingHash] = {}


def rolling(seed: int) -> RollingHash:
    """The hash with this seed, built once for each Python worker."""
    if seed not in _hashes:
        _hashes[seed] = RollingHash(seed)
    return _hashes[seed]


def chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to chunks: the bytes, and where each piece starts in them, its text's number and its offset there.

    A long text is cut into pieces that overlap by less than one string, so every
    string lies in exactly one piece.
    """
    parts, rows, offsets, size = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - LENGTH + 1), SEGMENT - LENGTH + 1):
            parts.append(text[offset:offset + SEGMENT])
            rows.append(row)
            offsets.append(offset)
            size += len(parts[-1])
            if size >= CHUNK:
                yield chunk(parts, rows, offsets)
                parts, rows, offsets, size = [], [], [], 0
    if parts:
        yield chunk(parts, rows, offsets)


def chunk(parts: list[bytes], rows: list[int], offsets: list[int]):
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    return np.frombuffer(b"".join(parts), np.uint8), starts, np.array(rows), np.array(offsets)


def common_pieces(texts: DataFrame) -> np.ndarray:
    """Marks the slots (leading hash bits) of pieces found in many of about ``SAMPLE`` different texts."""
    text = F.col(texts.columns[0])
    share = texts.count() // SAMPLE + 1
    schema = pa.schema([("slot", pa.int32()), ("n", pa.int32())])

    def counted(batches: Batches) -> Batches:
        total = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            for data, starts, _, _ in chunks(utf8(batch.column(0))):
                slots = slots_of(rolling(1).every(rolling(1).sums(data), ANCHOR))
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    total[np.unique(slots[a:b])] += 1
        held = np.flatnonzero(total)
        yield record_batch(schema, held, total[held])

    drawn = texts.where(F.pmod(F.xxhash64(text), F.lit(share)) == 0).distinct()
    found = drawn.mapInArrow(counted, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")).where(f"n >= {SAMPLE // 64}")
    common = np.zeros(1 << SLOT_BITS, bool)
    common[found.toPandas()["slot"].to_numpy(np.int64)] = True
    return common


def slots_of(pieces: np.ndarray) -> np.ndarray:
    return (pieces >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def blocks(texts: list[bytes], common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring strings with one anchor.

    Their ``anchor`` and ``block`` hashes, text number, start, number of strings, and
    where the anchor stands after the start.
    """
    rolled, found = rolling(1), []
    for data, starts, rows, offsets in chunks(texts):
        sums = rolled.sums(data)
        grams = rolled.every(sums, ANCHOR)
        least = (grams >> np.uint64(1)) & ~PLACE_MASK | np.arange(len(grams), dtype=np.uint64)
        least |= common[slots_of(grams)].astype(np.uint64) << np.uint64(63)
        width = 1
        while 2 * width <= PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = PLACES - width
        least = np.minimum(least[:-rest], least[rest:]) if rest else least
        anchor = (least & PLACE_MASK).astype(np.int64)
        # Strings that would run over the end of their piece belong to no block.
        bad = (starts[1:-1, None] - np.arange(1, LENGTH)).ravel()
        anchor[bad] = -1
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        last = np.concatenate((first[1:], [len(anchor)]))
        good = anchor[first] >= 0
        first, last = first[good], last[good]
        piece = np.searchsorted(starts, first, side="right") - 1
        found.append((grams[anchor[first]], rolled.between(sums, first, last - 1 + LENGTH), rows[piece],
                      first - starts[piece] + offsets[piece], last - first, anchor[first] - first))
    kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64)
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, k) for i, k in enumerate(kinds))


def settled(first: np.ndarray, second: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One radix pass for each of two digits over suffixes in corpus order.

    Returns the numbers of suffixes that are the earliest of their group, of those
    that repeat an earlier one, and of earliest ones whose first digit alone
    also occurs in other groups. ``doc`` tells documents apart: a row given
    twice repeats nothing.
    """
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    new_a = np.concatenate(([True], a[1:] != a[:-1]))[:len(a)]
    new_b = new_a | np.concatenate(([True], b[1:] != b[:-1]))[:len(a)]
    earliest = order[new_b]
    leader = earliest[np.cumsum(new_b) - 1] if len(a) else order
    repeats = order[~new_b & ((doc[order] != doc[leader]) | (start[order] != start[leader]))]
    groups = np.add.reduceat(new_b.astype(np.int64), np.flatnonzero(new_a)) if len(a) else np.zeros(0, np.int64)
    return earliest, repeats, order[new_b & (groups[np.cumsum(new_a) - 1] > 1)] if len(a) else order


BLOCK = {"anchor": "<u8", "block": "<u8", "id": "<i8", "mark": "<i8", "start": "<i4", "n": "<u1", "at": "<u1"}
#: A block's bytes, placed so that all anchors stand in the same column.
WIDTH = 2 * PLACES - 2 + ANCHOR
CONTEXT = {"anchor": "<u8", "id": "<i8", "mark": "<i8", "start": "<i4", "n": "<u1", "at": "<u1", "bytes": f"V{WIDTH}"}
FOUND = pa.schema([("id", pa.int64()), ("mark", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])
SETTLED = pa.schema([*FOUND, ("at", pa.int32()), ("anchor", pa.int64())])  # no anchor: a repeat


def by_part(columns: tuple[np.ndarray, ...], kinds: dict[str, str], anchor: np.ndarray, parts: int) -> pa.RecordBatch:
    """Packs rows for the shuffle: one row for each part, which the anchor gives.

    Anchors are the smallest of many hashes, so they are hashed again to spread evenly.
    """
    part = (mixed(anchor.copy()) >> np.uint64(32)).astype(np.int64) * parts >> 32
    order = np.argsort(part, kind="stable")
    columns = tuple(c[order] for c in columns)
    ends = np.cumsum(np.bincount(part, minlength=parts))
    held = np.flatnonzero(np.diff(ends, prepend=0))
    slices = [[c[ends[p - 1] if p else 0:ends[p]].astype(kind).tobytes() for p in held.tolist()]
              for c, kind in zip(columns, kinds.values(), strict=True)]
    return record_batch(pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in kinds)]), held, *slices)


def unpacked(batches: Batches, kinds: dict[str, str]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for values in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            yield tuple(np.frombuffer(v, kind) for v, kind in zip(values, kinds.values(), strict=True))


def dealt(ids: np.ndarray, marks: np.ndarray, found: tuple[np.ndarray, ...], parts: int) -> Batches:
    """Settles repeats inside a batch; the other blocks go to the part given by their most significant digit.

    Settled repeats travel along as records without hashes.
    """
    anchor, block, row, start, n, at = found
    doc = np.unique(np.stack((ids, marks), axis=1), axis=0, return_inverse=True)[1].ravel() if len(ids) else ids
    order = np.lexsort((start, doc[row]))
    anchor, block, row, start, n, at = (x[order] for x in (anchor, block, row, start, n, at))
    earliest, repeats, _ = settled(anchor, block, doc[row], start)
    for chosen, is_repeat in ((np.sort(earliest), False), (repeats, True)):
        hashes = (np.zeros(len(chosen), "V0"),) * 2 if is_repeat else (anchor[chosen], block[chosen])
        kinds = BLOCK | ({"anchor": "V0", "block": "V0"} if is_repeat else {})
        yield by_part((*hashes, ids[row[chosen]], marks[row[chosen]], start[chosen], n[chosen], at[chosen]), kinds,
                      anchor[chosen], parts)


def settle_blocks(batches: Batches) -> Batches:
    """Settles one part: rows for blocks that repeat, and for the first of those that share only their anchor."""
    held: list[tuple[np.ndarray, ...]] = []
    for record in unpacked(batches, BLOCK):
        if len(record[0]):
            held.append(record)
        else:
            _, _, ids, marks, start, n, at = record
            yield record_batch(SETTLED, ids, marks, start, n.astype(np.int32), at.astype(np.int32), pa.nulls(len(ids), pa.int64()))
    if held:
        anchor, block, ids, marks, start, n, at = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        # Suffixes alone after the first digit leave.
        order = np.argsort(anchor, kind="stable")
        same = anchor[order][1:] == anchor[order][:-1]
        stay = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        stay = stay[np.lexsort((start[stay], marks[stay], ids[stay]))]
        anchor, block, ids, marks, start, n, at = (x[stay] for x in (anchor, block, ids, marks, start, n, at))
        doc = np.cumsum(np.concatenate(([0], (np.diff(ids) != 0) | (np.diff(marks) != 0))))[:len(ids)]
        _, repeats, open_ = settled(anchor, block, doc, start)
        for chosen, is_open in ((repeats, False), (open_, True)):
            anchors = pa.array(anchor[chosen].view(np.int64)) if is_open else pa.nulls(len(chosen), pa.int64())
            yield record_batch(SETTLED, ids[chosen], marks[chosen], start[chosen], n[chosen].astype(np.int32),
                               at[chosen].astype(np.int32), anchors)


def contexts(ids: np.ndarray, marks: np.ndarray, texts: list[bytes], wanted: pa.ListArray, parts: int) -> pa.RecordBatch:
    """The bytes of the wanted blocks of each text, for the part of their anchor."""
    fields = [wanted.values.field(f).to_numpy() for f in ("start", "n", "at", "anchor")]
    start, n, at, anchor = (f[wanted.offsets[0].as_py():wanted.offsets[-1].as_py()] for f in fields)
    row = np.repeat(np.arange(len(texts)), np.diff(wanted.offsets.to_numpy()))
    left = PLACES - 1 - at
    filled = [(bytes(before) + texts[r][s:s + size]).ljust(WIDTH, b"\0")
              for r, s, size, before in zip(row.tolist(), start.tolist(), (n - 1 + LENGTH).tolist(), left.tolist(), strict=True)]
    anchor = anchor.view(np.uint64)
    return by_part((anchor, ids[row], marks[row], start, n, at, np.frombuffer(b"".join(filled), f"V{WIDTH}")), CONTEXT, anchor, parts)


def settle_strings(batches: Batches) -> Batches:
    """Finds the strings that also start in an earlier block with the same anchor.

    Equal strings hold the anchor at the same place. One such place is taken after
    the other, with one running hash for each block, so memory stays at a few
    hundred bytes for each.
    """
    held = list(unpacked(batches, CONTEXT))
    if not held:
        return
    anchor, ids, marks, start, n, at, data = (np.concatenate(c) for c in zip(*held, strict=True))
    held.clear()
    order = np.lexsort((start, marks, ids, anchor))
    # A row given twice sends its blocks twice.
    new = np.any([x[order][1:] != x[order][:-1] for x in (anchor, ids, marks, start)], axis=0)
    order = order[np.concatenate(([True], new))]
    anchor, ids, marks, start, n, at = (x[order] for x in (anchor, ids, marks, start, n.astype(np.int32), at.astype(np.int32)))
    data = np.ascontiguousarray(data[order].view(np.uint8).reshape(-1, WIDTH).T)
    group = np.cumsum(np.concatenate(([0], anchor[1:] != anchor[:-1])))
    rolled = rolling(2)
    term = lambda column: rolled.values[data[column]] * rolled.powers[column]
    total = np.zeros(len(anchor), np.uint64)
    for column in range(LENGTH):
        total += term(column)
    repeated = np.zeros((len(anchor), PLACES + 1), bool)
    for first in range(PLACES):
        place = at - (PLACES - 1 - first)  # of the string in its block
        some = np.flatnonzero((place >= 0) & (place < n))
        digit = mixed(total[some] * rolled.inverse[first])
        order = np.lexsort((digit, group[some]))
        later = order[1:][(digit[order][1:] == digit[order][:-1]) & (group[some][order][1:] == group[some][order][:-1])]
        repeated[some[later], place[some[later]]] = True
        if first + 1 < PLACES:
            total += term(first + LENGTH) - term(first)
    # Neighbouring strings are returned as one run.
    edges = np.flatnonzero(np.diff(repeated.ravel(), prepend=False)).reshape(-1, 2)
    row, place = np.divmod(edges[:, 0], PLACES + 1)
    yield record_batch(FOUND, ids[row], marks[row], (start[row] + place).astype(np.int32), (edges[:, 1] - edges[:, 0]).astype(np.int32))


def in_parts(packed: DataFrame, parts: int, settle, schema: pa.Schema) -> DataFrame:
    names = {pa.int64(): "bigint", pa.int32(): "int"}
    return packed.repartitionById(parts, F.col("part")).mapInArrow(settle, ", ".join(f"{f.name} {names[f.type]}" for f in schema))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Removes every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document;
    strings never cross documents and are judged on the input. Returns ``id_col,
    n_bytes, n_removed, n_spans`` (separate removed runs), ``kept_sha256`` and, if asked
    for, ``kept`` (what is left, as binary: a cut can fall inside a character).
    Ids are integers; a null id comes before all others. Null texts are empty.
    Rows with equal id and text are one document and get equal results; different
    texts under one id are ordered by hash.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    whole = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)).cast("bigint")).alias("id"),
                        F.xxhash64(text).alias("mark"), text.alias("text"))
    common = common_pieces(whole.select("text"))
    packed = lambda kinds: "part int, " + ", ".join(f"{name} binary" for name in kinds)
    longs = lambda column: np.array(column.to_pylist(), np.int64)

    def deal_blocks(batches: Batches) -> Batches:
        for batch in batches:
            yield from dealt(longs(batch.column(0)), longs(batch.column(1)), blocks(utf8(batch.column(2)), common), parts)

    def deal_contexts(batches: Batches) -> Batches:
        for batch in batches:
            yield contexts(longs(batch.column(0)), longs(batch.column(1)), utf8(batch.column(2)), batch.column(3), parts)

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            ids, rows = batch.column(0), []
            for text, spans in zip(utf8(batch.column(2)), batch.column(3), strict=True):
                rows.append(cut_text(text, spans.values if spans.is_valid else None, keep_text))
            yield record_batch(result, ids, *zip(*rows, strict=True))

    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.binary())])
    found = saved(in_parts(whole.mapInArrow(deal_blocks, packed(BLOCK)), parts, settle_blocks, SETTLED), "repeats")
    contested = (found.where("anchor is not null").groupBy("id", "mark")
                 .agg(F.collect_list(F.struct("start", "n", "at", "anchor")).alias("wanted")))
    strings = in_parts(whole.join(contested, ["id", "mark"]).mapInArrow(deal_contexts, packed(CONTEXT)), parts, settle_strings, FOUND)
    spans = (found.where("anchor is null").select("id", "mark", "start", "n").unionByName(strings).groupBy("id", "mark")
             .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    kept = (whole.join(spans, ["id", "mark"], "left")
            .mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"))
    own_id = F.when(F.col("id") != -(1 << 63), F.col("id")).alias(id_col)
    return kept.select(own_id, "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * keep_text)


def cut_text(text: bytes, spans: pa.StructArray | None, keep_text: bool) -> tuple:
    """Length, removed bytes, removed runs and checksum of one text, whose repeated strings start in ``spans``."""
    if spans is None:
        return len(text), 0, 0, hashlib.sha256(text).hexdigest(), text if keep_text else None
    start = spans.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
    stop = start + spans.field("n").to_numpy(zero_copy_only=False) - 1 + LENGTH
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    gap = np.flatnonzero(start[1:] > stop[:-1]) + 1
    first, last = start[np.concatenate(([0], gap))], stop[np.concatenate((gap - 1, [len(stop) - 1]))]
    edges = np.concatenate(([0], np.stack((first, last), axis=1).ravel(), [len(text)])).tolist()
    kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
    return len(text), len(text) - len(kept), len(first), hashlib.sha256(kept).hexdigest(), kept if keep_text else None
