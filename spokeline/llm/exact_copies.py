"""Remove exact copies against a persistent index of text digests.

The index is a catalog table, bucketed and sorted by digest. New documents
are reduced to one row per digest, checked against the index by a sort-merge
anti-join that leaves the index where it lies, and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.config import new_work_dir
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

BUCKETS = 64


def digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and the SHA-256 of each text's UTF-8 bytes; null counts as empty."""
    return documents.select(F.col(id_column).alias("doc_id"),
                            F.sha2(F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8"), 256).alias("digest"))


def add_to_index(new: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Append the digests that the index lacks, each with its largest id and its number of copies.

    ``new`` has doc_id and digest. The table is made at ``path`` if it doesn't exist yet.
    """
    spark = new.sparkSession
    groups = new.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    if spark.catalog.tableExists(table):
        groups = groups.join(spark.table(table).select("digest"), "digest", "left_anti")
    (groups.repartition(buckets, "digest").write.bucketBy(buckets, "digest").sortBy("digest")
     .mode("append").format("parquet").option("path", path).saveAsTable(table))


def drop_copies(documents: DataFrame, table: str, path: str, buckets: int = BUCKETS, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Each document with the one that stays for its text, after adding new texts to the index.

    Returns doc_id, digest, keep_id, group_size (copies in the batch that
    brought the text) and kept. A text that an earlier batch brought keeps
    that batch's document. Of a batch's equal texts the largest id stays
    (a null id only if there is no other). Rows that repeat the id that stays
    are kept as one document.
    """
    new = written(digests(documents, id_column, text_column), "digests")
    add_to_index(new, table, path, buckets)
    # Read by its path, the index is shuffled like the documents, so that a text with very many copies can be split.
    spark = documents.sparkSession
    index = spark.read.schema(spark.table(table).schema).parquet(path)
    return new.join(index, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, from an index that starts empty."""
    name = f"text_digests_{uuid.uuid4().hex[:12]}"
    return drop_copies(read_table(spark, folder, "documents"), name, new_work_dir(spark, name)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
