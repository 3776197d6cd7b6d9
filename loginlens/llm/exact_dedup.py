"""Exact deduplication against a persistent digest index.

The index holds one row for each distinct text ever accepted: its SHA-256 and the
document that stays. It is bucketed and sorted by digest, so a new batch, reduced to one
row per distinct text, meets it in a sort-merge join that moves only the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.rows import rows_of_keys
from loginlens.sources.store import default_store_root


class DigestIndex:
    """A catalog table of accepted digests, stored under ``folder``.

    Without arguments a new, empty index is made in shared storage. Pass the table's name
    and folder to go on with an existing one; ``buckets`` counts only when it is new."""

    def __init__(self, spark: SparkSession, table: str | None = None, folder: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.table = table or f"digest_index_{uuid.uuid4().hex}"
        self.folder = (folder or default_store_root(spark, "digest_index")).rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], "digest binary, keep_id bigint")
        return self.spark.table(self.table)

    def accept(self, found: DataFrame) -> None:
        """Append the digests of ``found`` (digest, keep_id) that the index lacks."""
        new = found.join(self.read(), "digest", "left_anti")
        (new.select("digest", "keep_id").repartition(self.buckets, "digest")
            .write.mode("append").option("path", f"{self.folder}/index")
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find which documents of a batch stay, and enter the new texts into the index.

    Texts are equal when their bytes are; NULL counts as empty. Of equal texts in the batch
    the one with the largest id stays, unless the index already has the text: then its
    earlier document stays and none of the batch. Rows repeated with their id are listed
    as often as they come, all with the same verdict; so are rows without id if no equal text
    has one. An empty batch gives no rows.

    Returns id, ``keep_id``, ``group_size`` (rows of the batch with this text), ``kept``
    and ``text_sha256``."""
    spark = docs.sparkSession
    path = f"{index.folder}/batch_{uuid.uuid4().hex}"
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    docs.select(F.col(id_col).alias("_id"), digest.alias("digest")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    groups = rows.groupBy("digest").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    index.accept(groups)
    decided = groups.drop("keep_id").join(index.read(), "digest")
    decided.write.parquet(f"{path}/decided")
    # Both sides are read from files, so that Spark can split the rows of a very common text.
    out = rows.join(spark.read.parquet(f"{path}/decided"), "digest")
    return out.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                      F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                      F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text that is new to the index."""
    kept = deduplicate(docs, index, id_col, text_col).where("kept")
    return rows_of_keys(docs, kept.select(F.xxhash64(id_col, "text_sha256").alias("_row")), id_col, text_col)
