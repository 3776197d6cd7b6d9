"""Loading raw deliveries into day-partitioned tables.

``event_log``: a row is unusable when its key, day, time or family is missing, or its
day is not the UTC date of its time; such rows go to a quarantine table with the
reason. All other deliveries are added to the table, each load in a folder of its own,
and reading keeps the earliest delivery of each event. So nothing stored is ever
rewritten, and loading the same input twice, in parts or in any order gives the same
table. A file that was loaded is not loaded again, as long as its path, size and time stay
the same. A load that stopped halfway is repaired by running it again.

``checkout_report``: rows without token or day are rejected; every other row is kept
as delivered (repeated tokens are part of the report), and loading a day replaces
that day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginlens.sources.schemas import CHECKOUT_REPORT, EVENT_LOG

EVENT_PARTITIONS = ("evnt_dt", "biz_evnt_key")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_LOG).parquet(path)


def utc_date_of_epoch_ms(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(86_400_000)).cast("int"))


def unusable_reason(df: DataFrame) -> Column:
    return (F.when(F.col("evnt_key").isNull(), F.lit("missing evnt_key"))
             .when(F.col("evnt_dt").isNull(), F.lit("missing evnt_dt"))
             .when(F.col("evnt_ts_epoch").isNull(), F.lit("missing evnt_ts_epoch"))
             .when(F.col("biz_evnt_key").isNull(), F.lit("missing biz_evnt_key"))
             .when(F.col("evnt_dt") != utc_date_of_epoch_ms(F.col("evnt_ts_epoch")),
                   F.lit("evnt_dt differs from event time")))


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    marked = raw.withColumn("_reason", unusable_reason(raw))
    usable = marked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return usable, rejected


def _new_files(raw: DataFrame, record: str) -> tuple[DataFrame, DataFrame, str | None]:
    """The rows of ``raw`` in files that ``record`` lacks, these files, and a name for loading
    just these (None if there are none)."""
    spark = raw.sparkSession
    spark.createDataFrame([], "file long").write.mode("ignore").parquet(record)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    known = spark.read.schema("file long").parquet(record).withColumn("known", F.lit(True))
    files = raw.select(file.alias("file")).distinct().join(known, "file", "left")
    new = files.where("known is null").select("file")
    found = files.agg(F.count("*").alias("n"), F.count("known").alias("known"),
                      F.bit_xor(F.when(F.col("known").isNull(), F.col("file"))).alias("all")).first()
    if found.n == found.known:
        return raw.where(F.lit(False)), new, None
    rows = raw
    if found.known:
        rows = raw.withColumn("_file", file).join(new.withColumnRenamed("file", "_file"), "_file", "left_semi").drop("_file")
    return rows, new, f"{found['all'] & (2**64 - 1):016x}"


def _store_load(rows: DataFrame, target: str, load: str, partition_cols: tuple[str, ...]) -> None:
    """Write one load. Rebalancing gives each partition as many files as its size needs."""
    rows.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols) \
        .parquet(f"{target}/load={load}")


def ingest_event_batch(raw: DataFrame, target: str, quarantine: str, load: str) -> None:
    """Add the deliveries of ``raw`` to the event table and the unusable ones to the
    quarantine. Running the same ``load`` again replaces what it wrote."""
    usable, rejected = split_usable(raw)
    _store_load(usable, target, load, EVENT_PARTITIONS)
    day = F.coalesce(F.col("evnt_dt"), F.to_date(F.col("load_ts")))
    _store_load(rejected.withColumn("_day", day), quarantine, load, ("_day",))


def ingest_event_log(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load the files in a folder of deliveries that were not loaded before; returns the table,
    one row per event."""
    raw, record = read_events(spark, source), f"{target}_files"
    rows, files, load = _new_files(raw, record)
    if load:
        ingest_event_batch(rows, target, quarantine, load)
        files.write.mode("append").parquet(record)
    return read_event_table(spark, target)


def read_event_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """The table as stored, one row per delivery; day and family filters prune its folders."""
    return spark.read.schema(EVENT_LOG).option("basePath", target).parquet(target).select(*EVENT_LOG.fieldNames())


def read_event_table(spark: SparkSession, target: str) -> DataFrame:
    """One row per event, the earliest delivery. Few events have copies, so the rows are sorted
    once, after the shuffle; an aggregate would sort them before it too, to merge almost none."""
    copies = Window.partitionBy("evnt_key").orderBy("load_ts")
    earlier = F.lag(F.lit(True)).over(copies)
    return read_event_deliveries(spark, target).withColumn("_earlier", earlier).where("_earlier is null").drop("_earlier")


def ingest_checkout_report(spark: SparkSession, source: str, target: str, rejects: str) -> DataFrame:
    """Load a checkout report; returns the table. The days in ``source`` are replaced each time;
    rejected rows are added once for each file."""
    raw, record = spark.read.schema(CHECKOUT_REPORT).parquet(source), f"{target}_files"
    ok = F.col("ec_token_id").isNotNull() & F.col("ec_cre_dt").isNotNull()
    rows, files, load = _new_files(raw, record)
    if load:
        rows.where(~ok).write.mode("overwrite").parquet(f"{rejects}/load={load}")
        files.write.mode("append").parquet(record)
    (raw.where(ok).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("ec_cre_dt").parquet(target))
    return (spark.read.schema(CHECKOUT_REPORT).option("basePath", target).parquet(target)
                 .select(*CHECKOUT_REPORT.fieldNames()))
