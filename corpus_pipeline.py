"""Turns the raw ``documents`` table into token ids for training, one stored step after the other.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; ``run`` writes it to the shared folder and reads it back
for the next step, so that no step repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language, personal, pieces, simhash
from quarry.llm.common import free_name, stored
from quarry.session import read_table

#: Documents whose most probable language has less than this probability are rejected.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labels know; texts without a letter go."""
    model = language.train(docs.filter(F.col("doc_id").isNotNull() & ~language.held_out()))
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    judged = language.identify(docs, model, lang=lang, score=score)
    return judged.filter((F.col(lang) != language.UNKNOWN) & (F.col(score) >= LEAST_SCORE)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least id; of repeated rows one.

    Null texts and those without a word form one group.
    """
    return simhash.deduplicate(docs, shingle=3, radius=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null and empty texts stay."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters anew; null texts stay null. Repeated rows change alike."""
    clean = personal.redact(docs, *personal.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: a row with id, language, source and token ids for every document, repeated ones too; a null text has null ids."""
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), pieces.default_model()).drop("text")


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; each result is written as Parquet and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
