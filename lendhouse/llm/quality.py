"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a named, versioned set of rules. What
a policy keeps, and what each of its rules alone is responsible for, follow
from the bits without reading a text again.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.texts import Batches, record_batch, utf8

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 5
#: Insults; one in 250 words marks a text as abusive.
ABUSIVE = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
ABUSE = re.compile(rb"(?i)\b(?:%s)\b" % "|".join(ABUSIVE).encode())

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
            "n_abusive")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    points = len(text.decode())
    seen, copies, filled = set(), 0, 0
    for line in text.split(b"\n"):
        if line.split(None, 1):
            filled += 1
            copies += line in seen
            seen.add(line)
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), points - sum(text.count(s) for s in SPACES), len(text) - len(text.translate(None, SYMBOLS)),
            copies, repeated_words(words), filled, upper, text.count(b"!!"), len(ABUSE.findall(text)))


@dataclass(frozen=True)
class Rule:
    """A rule and its bit in the ledger; ``fails`` is a condition on the measurements. Bits are never reused."""

    bit: int
    name: str
    fails: Column


def rules() -> tuple[Rule, ...]:
    c = F.col
    return (
        Rule(0, "few_words", c("n_words") < 10),
        Rule(1, "repeated_windows", 100 * c("n_repeat_words") > 20 * c("n_words")),
        Rule(2, "symbols", 10 * c("n_symbols") > 3 * c("n_words")),
        Rule(3, "repeated_lines", 10 * c("n_dup_lines") > 4 * c("n_lines")),
        Rule(4, "shouting", 2 * c("n_upper") > c("word_chars")),
        Rule(5, "exclamations", 10 * c("n_marks") > c("n_words")),
        Rule(6, "word_length", (c("word_chars") > 15 * c("n_words")) | (c("word_chars") < 2 * c("n_words"))),
        Rule(7, "abusive", (c("n_abusive") > 0) & (250 * c("n_abusive") >= c("n_words"))),
    )


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept when it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self) -> int:
        bits = {r.name: r.bit for r in rules()}
        return sum(1 << bits[name] for name in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
TRAINING = Policy("training", 1, tuple(
    "few_words repeated_windows symbols repeated_lines shouting exclamations word_length abusive".split()))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements and ``failed`` (bigint, one bit per failed rule) of every row.

    Null and empty texts have no words and fail ``few_words``. Rows are judged one
    by one: copies get equal rows and extra columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = pa.schema([(m, pa.int64()) for m in MEASURES])

    def measured(batches: Batches) -> Batches:
        for batch in batches:
            table = np.array([measure(t) for t in utf8(batch.column(1))], np.int64).reshape(-1, len(MEASURES))
            out = record_batch(schema, *[pa.array(table[:, i]) for i in range(len(MEASURES))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *out.columns], names=[id_col, *MEASURES])

    id_type = source.schema[0].dataType.simpleString()
    found = source.mapInArrow(measured, f"`{id_col}` {id_type}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    failed = F.lit(0).cast("long")
    for rule in rules():
        failed = failed.bitwiseOR(F.when(rule.fails, F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return found.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask()).cast("long")) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """``rule, n_failed, n_only``: rows that fail each rule of the policy, and rows that only this rule removes.

    ``n_only`` is how many more rows the policy would keep without the rule. The
    ledger is first folded to one row per bit pattern.
    """
    mask = F.lit(policy.mask()).cast("long")
    patterns = rows.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    chosen = [r for r in rules() if r.name in policy.rules]
    bit = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                              for r in chosen]))
    amount = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return (patterns.select("bits", "n", bit.alias("r")).groupBy("r.rule")
            .agg(amount(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)("n_failed"),
                 amount(F.col("bits") == F.col("r.bit"))("n_only")))
