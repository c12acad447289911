"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is stored
before the next stage reads it. All but the last return the columns of the documents, whatever
these are called. An empty table stays empty in every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.near_duplicates import near_duplicate_groups
from blotter.llm.packing import pack_documents
from blotter.llm.passages import repeated_passages, without_passages
from blotter.llm.quality import GOOD_SCORE, learn_quality, score_quality
from blotter.llm.secrets import scan_documents
from blotter.llm.stages import stored
from blotter.sources.tables import read_table


def set_apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns but the text under numbers, so that none clashes with what an operator adds."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c == "text" else f"_{i}") for i, c in enumerate(docs.columns)])


def named_again(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Undo `set_apart`, with the text from the column `text`, and `n_chars`, if there is one, counted anew where the text is another."""
    def column(i: int, name: str) -> Column:
        if name == "n_chars" and text != "text":
            return F.length(F.col(text)).cast(docs.schema[name].dataType)
        return F.col(text if name == "text" else f"_{i}")

    return found.select(*[column(i, c).alias(c) for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly bad, by a field learnt from the labels table. Null and blank texts go too."""
    field = learn_quality(docs, read_table(spark, folder, "labels"))
    return named_again(score_quality(set_apart(docs), field).where((F.col("score") >= GOOD_SCORE) & F.col("text").rlike(r"\S")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and equal rows once. Null and blank texts are one group."""
    groups = near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one copy of every passage that documents share, word for word or nearly so; documents left without text go."""
    clean = without_passages(docs, repeated_passages(docs)).where("text <> ''")
    return named_again(set_apart(clean).withColumn("clean", F.col("text")), docs, "clean")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets, also those under encodings, by a mark. Null texts stay null."""
    return named_again(scan_documents(set_apart(docs)), docs, "redacted")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens. Null texts are empty ones."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
