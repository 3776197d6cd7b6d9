"""Structured Streaming over arriving event deliveries.

The source is a folder that receives Parquet files of deliveries; it is read with the
declared event schema, a bounded amount per micro-batch. Files may land in any
order and as late as they like: no delivery is dropped, and copies of an event change
nothing, wherever they arrive.

* ``ingest``: the event table; each micro-batch adds its deliveries.
* ``exposure``: each (day, context)'s first exposure, replaced when an earlier event arrives.
* ``last_auth``: each (day, context)'s latest auth event.
* ``context_status``: each (day, context)'s arm, accepted password, auth outcome and last page.
* ``funnel``: each (day, context)'s raw funnel flags, OR-ed across batches.
* ``windows``: 15-minute event counts per family.

``exposure``, ``last_auth`` and ``context_status`` keep one row per day and context, merged by
key with each micro-batch. The others write what a micro-batch adds and merge on reading. Running a
micro-batch again after a restart gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginlens.functions import order_key
from loginlens.plans.experiment import ExperimentIds, label_exposure
from loginlens.plans.funnel import flag_aggregates
from loginlens.plans.outcomes import page_event_rows
from loginlens.plans.staging import AUTH_EVENT_COLUMNS, auth_event_rows, login_event_rows
from loginlens.rules import DEFAULT_FUNNEL
from loginlens.sources.ingest import ingest_event_batch
from loginlens.sources.schemas import EVENT_LOG


def read_deliveries(spark: SparkSession, landing: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Micro-batches are bounded by size, as each one rewrites the days that it touches: with a
    bound on files, many small files would rewrite the same days again and again."""
    return (spark.readStream.schema(EVENT_LOG).option("maxBytesPerTrigger", bytes_per_batch)
                 .parquet(landing))


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has arrived, then stop; a later call resumes from the
    checkpoint."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def ingest(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_event_batch(batch, target, quarantine, f"stream-{batch_id}")
    run_available(read_deliveries(spark, landing), sink, checkpoint)


def _add(rows: DataFrame, target: str, batch_id: int) -> None:
    """Store what a micro-batch adds, in place of what it may have stored before."""
    rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def upsert(rows: DataFrame, target: str, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Merge ``rows`` into a table partitioned by ``evnt_dt``; ``merge`` leaves one row per key.

    Only the days in ``rows`` are rewritten. The merged days are first stored beside the table
    and marked as ready. If the run stops while they replace the old ones, running the
    micro-batch again puts them in place from there. Two such copies exist at most, as
    micro-batches take turns with their places."""
    spark, staged, ready = rows.sparkSession, f"{target}_staged/turn={batch_id % 2}", f"{target}_ready"
    empty = spark.createDataFrame([], rows.schema)
    empty.write.mode("ignore").partitionBy("evnt_dt").parquet(target)
    marks = "batch LONG"
    spark.createDataFrame([], marks).write.mode("ignore").parquet(ready)
    if spark.read.schema(marks).parquet(ready).where(F.col("batch") == batch_id).isEmpty():
        days = rows.select("evnt_dt").distinct()
        stored = read_table(spark, target, rows.schema).join(days, ["evnt_dt"], "left_semi")
        merge(stored.unionByName(rows)).select(*rows.columns).write.mode("overwrite").parquet(staged)
        spark.createDataFrame([(batch_id,)], marks).write.mode("append").parquet(ready)
    spark.read.schema(rows.schema).parquet(staged).hint("rebalance", "evnt_dt").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("evnt_dt").parquet(target)


def read_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", target).parquet(target).select(*schema.fieldNames())


def _pick(df: DataFrame, order_cols: tuple[str, ...], latest: bool) -> DataFrame:
    """One row per day and context: the latest or earliest by ``order_cols``."""
    keys = ["evnt_dt", "context_id"]
    values = [c for c in df.columns if c not in keys]
    agg = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(agg(F.struct(*values), F.struct(*order_cols)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


EXPOSURE_STATE_COLUMNS = ("evnt_dt", "context_id", "user_session_guid", "is_cookied", "test_group",
                          "exper_name", "country", "has_ts", "evnt_ts", "evnt_key", "load_ts")
EXPOSURE_ORDER = ("has_ts", "evnt_ts", "evnt_key", "load_ts")


def exposure(spark: SparkSession, landing: str, ids: ExperimentIds, target: str, checkpoint: str) -> None:
    """Keep each (day, context)'s first exposure; an earlier event that arrives later
    replaces it."""
    fields = ("evnt_dt", "user_session_guid", "is_cookied", "experimentation_experience",
              "experimentation_treatment", "evnt_ts", "evnt_key", "load_ts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = login_event_rows(batch.where("evnt_key IS NOT NULL"), None, extra=("load_ts",))
        picked = rows.where(ids.is_exposure()).groupBy("evnt_dt", "context_id").agg(
            F.min_by(F.struct(*[F.col(c) for c in fields]),
                     F.struct(order_key(), F.col("load_ts"))).alias("_exposure"))
        labelled = label_exposure(picked, ids, extra=(F.col("_exposure.evnt_ts").alias("evnt_ts"),
                                                      F.col("_exposure.evnt_key").alias("evnt_key"),
                                                      F.col("_exposure.load_ts").alias("load_ts")))
        upsert(labelled.withColumn("has_ts", F.col("evnt_ts").isNotNull()).select(*EXPOSURE_STATE_COLUMNS), target,
               lambda df: _pick(df, EXPOSURE_ORDER, latest=False), batch_id)

    run_available(read_deliveries(spark, landing), sink, checkpoint)


def funnel(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Store each micro-batch's raw step flags per (day, context); the view ORs them."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _add(login_event_rows(batch, None).groupBy("evnt_dt", "context_id").agg(*flag_aggregates()), target, batch_id)

    run_available(read_deliveries(spark, landing), sink, checkpoint)


def funnel_view(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.parquet(target).drop("batch")
    steps = [c for c in df.columns if c not in ("evnt_dt", "context_id")]
    return df.groupBy("evnt_dt", "context_id").agg(*[F.max(c).alias(c) for c in steps])


def last_auth(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Keep each (day, context)'s latest auth event, whatever the order of arrival."""
    def latest(df: DataFrame) -> DataFrame:
        ordered = df.withColumn("has_ts", F.col("evnt_ts").isNotNull())
        return _pick(ordered, ("has_ts", "evnt_ts", "evnt_key"), latest=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(latest(auth_event_rows(batch, None)).select(*AUTH_EVENT_COLUMNS), target, latest, batch_id)

    run_available(read_deliveries(spark, landing), sink, checkpoint)


def _place(sign: int = 1) -> Column:
    """Where an event stands in time; of copies of one event, the earliest delivery counts."""
    return F.struct(order_key().alias("order"), (sign * F.unix_micros("load_ts")).alias("arrival"))


def status_rows(deliveries: DataFrame, ids: ExperimentIds, blocked: DataFrame) -> DataFrame:
    """What some deliveries say about each (day, context): its first exposure, whether a password
    was accepted, its latest auth event and its last page, each with its own place in time."""
    deliveries, arrival = deliveries.where("evnt_key IS NOT NULL"), ("load_ts",)
    keys = ["evnt_dt", "context_id"]
    accepted = DEFAULT_FUNNEL.step("pwd_success").condition() | DEFAULT_FUNNEL.step("hybrid_pwd_success").condition()
    labels = F.struct(_place().alias("at"), ids.test_group().alias("test_group"), ids.exper_name().alias("exper_name"),
                      ids.country().alias("country"))
    login = login_event_rows(deliveries, None, extra=arrival).groupBy(*keys).agg(
        F.min(F.when(ids.is_exposure(), labels)).alias("exposure"), F.max(F.coalesce(accepted, F.lit(False))).alias("accepted"))
    auth = auth_event_rows(deliveries, None, extra=arrival).groupBy(*keys).agg(
        F.max(F.struct(_place(-1).alias("at"), "auth_req_status")).alias("auth"))
    page = page_event_rows(deliveries, blocked, None, extra=arrival).groupBy(*keys).agg(
        F.max(F.struct(_place(-1).alias("at"), "feed_name")).alias("page"))
    return merge_status(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (login, auth, page)))


def merge_status(rows: DataFrame) -> DataFrame:
    """One row per day and context. Each part is an extreme, so no order of arrival matters."""
    return rows.groupBy("evnt_dt", "context_id").agg(
        F.min("exposure").alias("exposure"), F.max("accepted").alias("accepted"), F.max("auth").alias("auth"), F.max("page").alias("page"))


def context_status(spark: SparkSession, landing: str, ids: ExperimentIds, blocked: DataFrame, target: str,
                   checkpoint: str) -> None:
    """Keep what is known of each (day, context) while events of all families arrive. Contexts
    without an exposure are kept too, as one may arrive later."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(status_rows(batch, ids, blocked), target, merge_status, batch_id)

    run_available(read_deliveries(spark, landing), sink, checkpoint)


def context_status_view(spark: SparkSession, target: str) -> DataFrame:
    """The exposed contexts with their arm, login and last page."""
    return spark.read.parquet(target).where(F.col("exposure").isNotNull()).select(
        "evnt_dt", "context_id", "exposure.test_group", "exposure.exper_name", "exposure.country",
        F.coalesce("accepted", F.lit(False)).cast("int").alias("pwd_accepted"),
        F.coalesce(F.col("auth.auth_req_status") == "0", F.lit(False)).cast("int").alias("auth_success"),
        F.col("page.feed_name").alias("last_page"))


def windows(spark: SparkSession, landing: str, target: str, checkpoint: str, width: str = "15 minutes") -> None:
    """Store which events each micro-batch adds to which event-time window; the view counts
    an event once, however often and late it was delivered."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("evnt_key").isNotNull() & F.col("evnt_ts_epoch").isNotNull()
                             & F.col("biz_evnt_key").isNotNull())
        w = F.window(F.timestamp_millis(F.col("evnt_ts_epoch")), width)
        _add(events.select(w.alias("w"), "biz_evnt_key", "evnt_key").distinct()
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "biz_evnt_key", "evnt_key"), target, batch_id)

    run_available(read_deliveries(spark, landing), sink, checkpoint)


def windows_view(spark: SparkSession, target: str) -> DataFrame:
    events = spark.read.parquet(target).select("window_start", "window_end", "biz_evnt_key", "evnt_key").distinct()
    return events.groupBy("window_start", "window_end", "biz_evnt_key").agg(F.count("*").alias("events"))


def funnel_counts(flags: DataFrame) -> DataFrame:
    """Per day and raw step: contexts whose flag is 1 (steps without any are absent)."""
    steps = [c for c in flags.columns if c not in ("evnt_dt", "context_id")]
    long = flags.unpivot(["evnt_dt", "context_id"], steps, "step", "v")
    return long.where(F.col("v") == 1).groupBy("evnt_dt", "step").agg(F.count(F.lit(1)).alias("contexts"))
