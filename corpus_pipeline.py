"""From raw documents to packed training sequences.

Each stage works on what the one before it kept and passes whole documents on;
the last one returns the pieces of the packed sequences. Between two stages the
documents are written to the shared folder, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.llm import language, packing, simhash, toxicity
from playlake.session import stored
from playlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the confirmed toxic ones rejects."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus' languages."""
    return language.keep_identified(docs, language.train_language(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table.

    A document without a letter, so also a null or empty one, is dropped by the language stage. Rows that repeat
    an id are documents of their own, unless their texts are alike.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
