"""From raw documents to training batches: language, near-duplicates, benchmark passages, personal data, packing.

Each stage takes ``(spark, docs, root)`` and works on everything the one before
it kept. The result of each is written to the shared folder and read back, so a
lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.llm import decontaminate, language, packing, pii, simhash, tokens
from lendhouse.llm.queries import documents, pseudonym_key, tokenizer_file
from lendhouse.llm.texts import saved

#: A language is accepted from this probability on.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents whose language is one of the learned ones; texts without letters and unclear ones go."""
    model = language.train(docs)
    place = docs.columns.index("text")

    def known(batches):
        for batch in batches:
            yield batch.filter(pa.array([model.predict(t.as_py() or "")[1] >= LEAST_SCORE for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Ids can be missing or repeated, so rows are told apart by a key of their own. It is
    written out first, because it could differ when worked out again.
    """
    keyed = saved(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_bits=2, id_col="row_key")
    first = (keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").drop("row_key")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; documents with nothing else in them go."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    cut = decontaminate.decontaminated(docs, benchmark)
    emptied = (F.size("found.spans") > 0) & ~F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    return with_lengths(cut.where(~emptied).drop("found"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by pseudonyms."""
    return with_lengths(pii.pseudonymised(docs, pseudonym_key(spark)).drop("n_replaced"))


def in_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places the tokens of what is left in batches."""
    return packing.packed(tokens.token_counts(docs, tokenizer_file(), lasting=False))


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("pseudonymisation", without_personal_data),
    ("packing", in_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
