"""From raw documents to token files in five stages, each written before the next one reads it.

Toxic documents go, one document stays of each group of near copies, documents
with benchmark passages go, sources are mixed to target weights, and the result
is written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.config import new_work_dir
from spokeline.llm import decontamination, mixing, simhash, token_files, toxicity
from spokeline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar, fitted on all labels, doesn't call toxic."""
    grammar = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, grammar, score_column="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_FROM).drop("_toxicity")


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with ``_row``, a hash of all columns: ids may be missing or repeated, and then don't tell rows apart."""
    return docs.withColumn("_row", F.xxhash64(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or one without an id if none has any."""
    rows = with_row_key(docs)
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row").alias("rank"), "text")
    keep = simhash.near_copies(ranked, id_column="rank").select("component_id._row").distinct()
    return rows.dropDuplicates(["_row"]).join(keep, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    rows = with_row_key(docs)
    found = decontamination.find_benchmark(rows, read_table(spark, sf_dir, "benchmark"), id_column="_row").where("n_hit > 0")
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, repeated where a source's share exceeds it."""
    return mixing.mixed_documents(docs)


def to_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Position, length and checksum of each document in the token files that hold the result."""
    path = new_work_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, token_files.default_tokenizer())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", to_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; the last stage's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
