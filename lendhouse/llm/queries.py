"""One entry point for each operator: ``(spark, root) -> DataFrame`` over the tables under ``root``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.llm import (decontaminate, language, licenses, lines, packing, perplexity, phrases, pii, quality, repeats,
                           resample, simhash, tokens)
from lendhouse.sources.store import shared_work_dir

#: Session setting that holds the key of the pseudonyms. Spark hides settings with "secret" in their name from its logs.
KEY_SETTING = "spark.lendhouse.pseudonymSecret"
#: The key where none is set: pseudonyms then agree within one run of the program only.
RANDOM_KEY = secrets.token_hex(32)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, RANDOM_KEY)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(documents(spark, root), shingle_words=3, max_bits=2)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failure bits and the verdicts of the base and the training policy."""
    rows = quality.ledger(documents(spark, root))
    base = quality.passes(quality.BASE)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~base).alias("base_failed"), (base & quality.passes(quality.TRAINING)).alias("kept"), "failed")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License names and statements found in each document."""
    return licenses.license_scan(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language, by a model learned from four fifths of the labelled documents."""
    docs = documents(spark, root)
    return language.identified(docs, language.train(docs))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as binary token shards and returns what the shards hold of each."""
    path = shared_work_dir(spark, "token-shards")
    tokens.write_shards(documents(spark, root), path, tokenizer_file())
    return tokens.read_shards(spark, path)


def training_batches(spark: SparkSession, root: str) -> DataFrame:
    """Places the tokens of all documents in batches of similar length."""
    return packing.packed(tokens.token_counts(documents(spark, root), tokenizer_file()))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by format-preserving pseudonyms."""
    return pii.pseudonymised(documents(spark, root), pseudonym_key(spark))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words these cover."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    hits = decontaminate.benchmark_hits(documents(spark, root).select("doc_id", "text"), benchmark, keep_text=False)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0] + 1)
    return hits.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and the checksum of what is left."""
    return repeats.without_repeats(documents(spark, root))


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like those labelled as good and not toxic."""
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and toxic = 0")
    return perplexity.scored(documents(spark, root), good)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document an earlier document holds too, and the checksum of what is left."""
    return (lines.without_repeated_lines(documents(spark, root))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words meet far more often than by chance."""
    return phrases.collocations(documents(spark, root))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A random quarter of the documents, drawn towards those that use the words of the benchmark."""
    return resample.resampled(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
