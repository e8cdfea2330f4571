"""Token ids in binary shards with Elias-Fano document boundaries.

Documents are ordered by id across shards. A shard is one file of blocks; a
block holds the ids of consecutive documents in one array, the boundaries
between them in an Elias-Fano structure of about two bits plus
``log2(tokens / documents)`` bits each, and the documents' own ids. Shards are
written by Spark's Parquet writer, so a lost executor or a repeated task
leaves no half-written shard behind.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendhouse.llm.texts import Batches, record_batch, utf8

#: The split pattern of byte-level BPE files: merges never cross the parts it finds.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that libraries may class differently, depending on their Unicode version.
UNSETTLED = re.compile("[^\x00-\x1b\x20-\u052f\u2010-\u2027\u3001-\u3002\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]")
#: A space with white space (or the end) on its right and white space on its left: parts may hold several such spaces.
LOOSE_SPACE = re.compile(r" (?!\S)(?<=\s )")
WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
KNOWN_PIECES = 1_000_000
BLOCK_TOKENS = 1 << 20


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with ``select``.

    Each value's low bits are packed together; its high part is kept as a one bit
    at position ``high + index``. A directory of ones before every 512 bits
    finds the i-th one by a binary search and a look at one piece.
    """

    PIECE = 512

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.add.reduceat(np.bitwise_count(self.high).astype(np.int64),
                               np.arange(0, len(self.high), self.PIECE // 8)) if len(self.high) else np.zeros(0, np.int64)
        self.before = np.concatenate(([0], np.cumsum(ones)))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        bits = np.zeros((top >> low_bits) + n + 1, np.uint8)
        bits[(values >> low_bits) + np.arange(n)] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel()).tobytes(), np.packbits(bits).tobytes())

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low)], "<i8").tobytes()
        return head + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, size = np.frombuffer(data, "<i8", 3).tolist()
        return cls(n, low_bits, data[24:24 + size], data[24 + size:])

    def select(self, i: int) -> int:
        """The i-th value, from one piece of the high bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        piece = int(np.searchsorted(self.before, i, side="right")) - 1
        start = piece * self.PIECE // 8
        ones = np.flatnonzero(np.unpackbits(self.high[start:start + self.PIECE // 8]))
        high = piece * self.PIECE + int(ones[i - self.before[piece]]) - i
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8])[first % 8:][:self.low_bits]
        return (high << self.low_bits) | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self.high))[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low)[:self.n * self.low_bits].reshape(self.n, self.low_bits).astype(np.int64)
        return (high << self.low_bits) | (bits << np.arange(self.low_bits)).sum(axis=1)


def byte_letters() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class KnownPieces(dict):
    """Ids by piece; ``ids`` works out a new one on first use. Starts anew when full."""

    def __init__(self, ids: Callable[[str], bytes]):
        super().__init__()
        self.ids = ids

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        found = self[piece] = self.ids(" " + piece)
        return found


class Encoder:
    """Encodes whole texts with a byte-level BPE file of the ``tokenizers`` library.

    The ids are those of ``encode(text, add_special_tokens=False)``. A text that
    holds one of the file's added tokens is encoded in one call, as these have ids
    of their own and may take in the space around them.

    Otherwise such a tokenizer never joins characters across a single space between two
    words, so a text's ids are those of its space-separated pieces in order. Pieces
    repeat, and each is encoded once while it stays among the remembered ones. A new
    piece goes straight to the library's BPE model, part by part, which spares the
    character offsets that only a full call needs.
    """

    LETTERS = byte_letters()

    def __init__(self, path: str):
        # Each Spark task has one core: threads of the tokenizer would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.normalizer or "ByteLevel(add_prefix_space=False" not in str(self.tokenizer.pre_tokenizer):
            raise ValueError(f"{path} is no byte-level BPE file without a prefix space")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = KnownPieces(self.ids)

    def ids(self, text: str) -> bytes:
        """The ids of a text or piece, worked out anew."""
        is_word = text[:1] == " " and text[1:].isalpha()
        if is_word and text.isascii():
            ids = [t.id for t in self.model.tokenize(self.LETTERS[32] + text[1:])]
        elif UNSETTLED.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            parts = [text] if is_word else PARTS.findall(text)
            ids = [t.id for p in parts for t in self.model.tokenize(p.encode().decode("latin-1").translate(self.LETTERS))]
        return self.packed(ids)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian integers of ``dtype``."""
        if any(a in text for a in self.added):
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *pieces = WORD_SPACE.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return b"".join([self.ids(first), *map(self.known.__getitem__, pieces)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Writes the ids of every document, each followed by ``end_id``, to shards under the new folder ``path``.

    Documents are in ascending order of id, null ids first; rows with equal ids are
    ordered by their text's hash. A null text has only its end id. A document
    longer than a block gets a block of its own.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
                        ("id_bytes", pa.int32()), ("ids", pa.binary()), ("ends", pa.binary())])

    def blocks(batches: Batches) -> Batches:
        coder, shard, written = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], coder.dtype).tobytes()
        keys, held, size = [], [], 0

        def block():
            ends = np.cumsum([len(h) // coder.dtype.itemsize for h in held])
            out = record_batch(schema, [shard], [written], [int(ends[-1])], [coder.dtype.itemsize], [b"".join(held)],
                               [EliasFano.encode(ends).to_bytes()])
            ids = pa.chunked_array(keys).combine_chunks()
            listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays([*out.columns, listed], names=[*schema.names, "doc_ids"])

        for batch in batches:
            first = 0
            for i, text in enumerate(utf8(batch.column(1))):
                held.append(coder.encode(text.decode()) + end)
                size += len(held[-1]) // coder.dtype.itemsize
                if size >= block_tokens:
                    keys.append(batch.column(0)[first:i + 1])
                    yield block()
                    written, first, keys, held, size = written + size, i + 1, [], [], 0
            if first < batch.num_rows:
                keys.append(batch.column(0)[first:])
        if held:
            yield block()

    id_type = source.schema["id"].dataType.simpleString()
    (source.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(blocks, "shard int, shard_start bigint, n_tokens bigint, id_bytes int, ids binary, ends binary, "
                         f"doc_ids array<{id_type}>")
     .write.parquet(path))


def read_shards(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """What the shards hold, one row per document: ``id_col, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards. The
    checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row per shard: small however long the shards are.
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    schema = pa.schema([("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                start, width, ids, ends = (batch.column(k)[i].as_py() for k in range(4))
                ends = EliasFano.from_bytes(ends).values()
                starts = np.concatenate(([0], ends[:-1]))
                wide = np.frombuffer(ids, f"<u{width}").astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                out = record_batch(schema, starts + start, ends - starts, sums)
                yield pa.RecordBatch.from_arrays([batch.column(4)[i].values, *out.columns], names=[id_col, *schema.names])

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("shard_start") + F.col("before")).alias("start"), "id_bytes", "ids", "ends", "doc_ids")
            .mapInArrow(documents, f"`{id_col}` {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", lasting: bool = True) -> DataFrame:
    """``id_col, n_tokens`` for every row, without an end id; null text has none.

    Workers keep the pieces they know for their next task. With ``lasting`` off they
    forget them, which leaves their memory to other work.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def counted(batches: Batches) -> Batches:
        coder = encoder(tokenizer)
        for batch in batches:
            n = [len(coder.encode(t.decode())) // coder.dtype.itemsize for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], names=[id_col, "n_tokens"])
        if not lasting:
            coder.known.clear()

    return source.mapInArrow(counted, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_tokens bigint")
