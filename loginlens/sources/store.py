"""Day-partitioned history tables on shared storage.

Each history table is a Parquet folder partitioned by ``evnt_dt``. Replacing a day
writes straight into that day's partition folder with overwrite, which clears the day
even when the new result is empty (a dynamic partition overwrite would leave the old
rows in place). Other days are never touched.

The store lives under a folder given by the caller; :func:`default_store_root` picks a
fresh folder under the session's ``spark.checkpoint.dir``, which on a cluster names
shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; history and staging tables need a "
                         "shared folder")
    return root.rstrip("/")


def default_store_root(spark: SparkSession, name: str = "loginlens") -> str:
    """A new, unique folder for one run's tables under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


class HistoryStore:
    """History tables (``last_auth``, ``context_customer``, ``context_fact``,
    ``daily_segments``) under one root folder."""

    def __init__(self, spark: SparkSession, root: str, day_col: str = "evnt_dt"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day_col = day_col
        self._ensured: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure(self, name: str, schema: StructType) -> None:
        """Create an empty table with ``schema`` unless one exists (checked once per
        store object)."""
        if name in self._ensured:
            return
        (self.spark.createDataFrame([], schema).write.mode("ignore")
             .partitionBy(self.day_col).parquet(self.path(name)))
        self._ensured.add(name)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The table with its declared schema; columns come back in schema order."""
        self.ensure(name, schema)
        df = (self.spark.read.schema(schema).option("basePath", self.path(name))
                  .parquet(self.path(name)))
        return df.select(*schema.fieldNames())

    def read_day(self, name: str, schema: StructType, day: dt.date) -> DataFrame:
        return self.read(name, schema).where(F.col(self.day_col) == F.lit(day))

    def replace_day(self, df: DataFrame, name: str, day: dt.date, schema: StructType) -> None:
        """Delete ``day`` from the table and insert ``df`` (rows of that day only)."""
        self.ensure(name, schema)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                if f.name != self.day_col]
        (df.where(F.col(self.day_col) == F.lit(day)).select(*cols)
           .write.mode("overwrite").parquet(f"{self.path(name)}/{self.day_col}={day.isoformat()}"))

    def replace_days(self, df: DataFrame, name: str, schema: StructType) -> None:
        """Replace every day present in ``df`` (used to seed a history in one pass)."""
        self.ensure(name, schema)
        (df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
           .hint("rebalance", self.day_col)  # files by size, not one per task and day
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(self.day_col)
           .parquet(self.path(name)))

    def replace_each(self, df: DataFrame, name: str, schema: StructType, cleared: list[dt.date]) -> None:
        """Replace every day present in ``df``, and empty those in ``cleared`` first."""
        nothing = self.spark.createDataFrame([], schema)
        for day in cleared:
            self.replace_day(nothing, name, day, schema)
        self.replace_days(df, name, schema)


class BucketedHistoryStore(HistoryStore):
    """History tables that are also laid out by context within each day.

    Joining a day with years of history then moves the day's rows only. The tables are in the
    session's catalog as ``<prefix>_<name>``, with their files under ``root``; tables without the
    bucketing column are stored as in :class:`HistoryStore`. Choose ``buckets`` for the size that
    the history will have, and at least ``spark.sql.shuffle.partitions``, its default."""

    def __init__(self, spark: SparkSession, root: str, prefix: str, buckets: int | None = None,
                 key: str = "context_id", day_col: str = "evnt_dt"):
        super().__init__(spark, root, day_col)
        self.prefix, self.key = prefix, key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def table(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def ensure(self, name: str, schema: StructType) -> None:
        super().ensure(name, schema)
        if self.key in schema.fieldNames() and not self.spark.catalog.tableExists(self.table(name)):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"""CREATE TABLE {self.table(name)} ({columns}) USING parquet PARTITIONED BY ({self.day_col})
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{self.path(name)}'""")
            self.spark.sql(f"MSCK REPAIR TABLE {self.table(name)}")  # finds the days of an earlier session

    def read(self, name: str, schema: StructType) -> DataFrame:
        if self.key not in schema.fieldNames():
            return super().read(name, schema)
        self.ensure(name, schema)
        return self.spark.table(self.table(name)).select(*schema.fieldNames())

    def replace_day(self, df: DataFrame, name: str, day: dt.date, schema: StructType) -> None:
        if self.key not in schema.fieldNames():
            return super().replace_day(df, name, day, schema)
        self.ensure(name, schema)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != self.day_col]
        # Finished first, as Spark refuses to overwrite a table that it is reading.
        rows = df.where(F.col(self.day_col) == F.lit(day)).select(*columns).repartition(self.buckets, self.key).checkpoint()
        self.spark.sql(f"""INSERT OVERWRITE {self.table(name)} PARTITION ({self.day_col} = DATE'{day.isoformat()}')
            SELECT * FROM {{rows}}""", rows=rows)

    def replace_days(self, df: DataFrame, name: str, schema: StructType) -> None:
        if self.key not in schema.fieldNames():
            return super().replace_days(df, name, schema)
        self.ensure(name, schema)
        columns = [f.name for f in schema.fields if f.name != self.day_col] + [self.day_col]
        (df.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in columns]).repartition(self.buckets, self.key)
           .write.option("partitionOverwriteMode", "dynamic").insertInto(self.table(name), overwrite=True))


def insert_rows(df: DataFrame, path: str, columns: list[str], partition_by: list[str] | None = None) -> None:
    """Append rows in the target's column order."""
    w = df.select(*columns).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def truncate_reload(df: DataFrame, path: str, columns: list[str]) -> None:
    """Delete every row of an unpartitioned table and reload it, keeping its columns."""
    df.select(*columns).write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int) -> None:
    """Store a table laid out by its join key so later joins on the key co-locate
    without a shuffle (needs a catalog-backed table)."""
    df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
