"""License statements in documents, in Spark expressions only.

Two searches share one pass over a text's words. Short names ("mit license")
are matched word by word. License statements, whose wording varies, are
matched as sets: a block of consecutive words belongs to a statement when it
holds at least a given share of the statement's distinct words.

The set search is exact. All statements' words are ordered by how many
documents of the corpus hold them, rarest first. A block that holds enough of
a statement must hold one of its first ``n - needed + 1`` words, so only
blocks around those rare words are looked at; the word's place in the order
bounds how many words can still follow, and the block's length is fixed by
the statement's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Statement:
    label: str
    text: str


#: Statements by which a work or a file is put under a license.
STATEMENTS = (
    Statement("cc-by-nc", "licensed under cc by nc 4 0"),
    Statement("cc-by-sa", "licensed under cc by sa 4 0"),
    Statement("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Statement("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Statement("apache", "licensed under the apache license version 2 0"),
    Statement("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                     "gnu general public license"),
    Statement("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Statement("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def words_of(text: Column) -> Column:
    """The words of a text: ASCII digits and letters, lower-cased, and all other characters outside ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), WORD_BREAK, -1), "")


def document_frequencies(docs: DataFrame, words: set[str], text_col: str = "text") -> dict[str, int]:
    """In how many rows of ``docs`` each of ``words`` occurs."""
    wanted = F.array(*[F.lit(w) for w in sorted(words)])
    held = docs.select(F.explode(F.array_intersect(wanted, words_of(F.col(text_col)))).alias("word"))
    found = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {w: found.get(w, 0) for w in words}


def prefix_index(statements: tuple[Statement, ...], frequencies: dict[str, int], threshold: float) -> Column:
    """Array of ``word, words, needed, width, label``: each statement under each word of its prefix."""
    entries = []
    for s in statements:
        words = sorted(set(s.text.split()), key=lambda w: (frequencies[w], w))
        needed = math.ceil(threshold * len(words) - 1e-9)
        for word in words[:len(words) - needed + 1]:
            entries.append(F.struct(F.lit(word).alias("word"), F.array(*map(F.lit, words)).alias("words"),
                                    F.lit(needed).alias("needed"), F.lit(math.ceil(1.25 * len(s.text.split()))).alias("width"),
                                    F.lit(s.label).alias("label")))
    return F.array(*entries)


def license_scan(docs: DataFrame, threshold: float = 0.9, statements: tuple[Statement, ...] = STATEMENTS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row.

    ``n_base`` counts the places of the short names and ``first_word`` and ``last_word``
    are the smallest and largest of their starts (words from 0; null without a
    place). ``labels`` adds those of the statements found; both lists are
    distinct, sorted and comma-joined. ``score`` is 1 with a short name, else the
    largest share of a statement's words in a block, or 0 below ``threshold``.
    Null and empty texts have no words. Rows are judged one by one, so copies and
    repeated ids get equal rows.
    """
    frequencies = document_frequencies(docs, {w for s in statements for w in s.text.split()}, text_col)
    index = prefix_index(statements, frequencies, threshold)
    rare = F.array_distinct(F.transform(index, lambda e: e["word"]))
    words = F.col("words")

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        at = lambda i: [F.get(words, i - (len(parts) - 1 - k)) == F.lit(p) for k, p in enumerate(parts[:-1])]
        ends = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _all([F.get(words, i) == parts[-1], *at(i)]))
        return F.transform(ends, lambda i: F.struct((i - (len(parts) - 1)).cast("long").alias("start"), F.lit(label).alias("label")))

    def blocks(entry: Column) -> Column:
        """The largest number of the entry's words in a block around each place of its rare word."""
        near = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == entry["word"])
        shares = F.transform(near, lambda i: F.array_max(F.transform(
            F.sequence(F.greatest(i - entry["width"] + 1, F.lit(0)), i),
            lambda start: F.size(F.array_intersect(entry["words"], F.slice(words, start + 1, entry["width"]))))))
        return F.struct(entry["label"].alias("label"), (F.array_max(shares) >= entry["needed"]).alias("found"),
                        (F.array_max(shares) / F.size(entry["words"])).alias("share"))

    named = F.flatten(F.array(*[places(p, label) for p, label in PHRASES.items()]))
    stated = F.filter(F.transform(F.filter(index, lambda e: F.array_contains(words, e["word"])), blocks), lambda b: b["found"])
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    split = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words"))
    found = split.select(
        F.col(id_col), F.size(words).cast("long").alias("n_words"),
        F.when(F.array_contains(words, "license"), named).otherwise(empty("struct<start:bigint,label:string>")).alias("places"),
        F.when(F.arrays_overlap(words, rare), stated).otherwise(empty("struct<label:string,found:boolean,share:double>"))
        .alias("stated"))
    base, more = F.col("places.label"), F.col("stated.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, more)).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("stated.share"), F.lit(0.0))).alias("score"))


def _all(conditions: list[Column]) -> Column:
    both = conditions[0]
    for c in conditions[1:]:
        both = both & c
    return both
