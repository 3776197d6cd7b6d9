"""Conclusions over the whole test rather than one day: the pooled result, what moved the
completion rate from one week to the next, and whether visitors come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions import order_key
from loginlens.plans.experiment import ExperimentIds

DRIVER_DIMENSIONS = ("test_group", "exper_name", "country", "is_cookied", "browser_type", "device_type", "last_pub_cred")
PERIOD_DAYS = 7
RETURN_DAYS = 7


def experiment_readout(facts: DataFrame) -> DataFrame:
    """Difference in completion between Test and Control per experience, pooled over markets.

    ``facts`` is the stored fact history. A context counts once, with the labels of its earliest
    day. Each market's difference weighs as much as its two arms tell together (n_t n_c / (n_t + n_c)),
    so that markets of different size and rate don't distort the result. Markets with one arm only
    can't be compared and are left out. The interval covers 95 %."""
    eligible = F.col("official_conversion_y_n") == "Y"
    contexts = facts.groupBy("context_id").agg(
        F.min_by(F.struct("test_group", "exper_name", "country"), "evnt_dt").alias("first"),
        F.coalesce(F.bool_or(eligible), F.lit(False)).alias("eligible"),
        F.coalesce(F.bool_or(eligible & (F.col("dones") == 1)), F.lit(False)).alias("completed"))
    in_test, in_control = F.col("first.test_group") == "Test", F.col("first.test_group") == "Control"
    markets = contexts.groupBy(F.col("first.exper_name").alias("exper_name"), F.col("first.country").alias("country")).agg(
        F.count_if(in_test & F.col("eligible")).alias("n_t"), F.count_if(in_test & F.col("completed")).alias("x_t"),
        F.count_if(in_control & F.col("eligible")).alias("n_c"), F.count_if(in_control & F.col("completed")).alias("x_c"))
    rated = markets.where("n_t > 0 AND n_c > 0").withColumn("p_t", F.expr("x_t / n_t")).withColumn("p_c", F.expr("x_c / n_c")) \
        .withColumn("weight", F.expr("CAST(n_t AS DOUBLE) * n_c / (n_t + n_c)")) \
        .withColumn("variance", F.expr("p_t * (1 - p_t) / n_t + p_c * (1 - p_c) / n_c"))
    pooled = rated.groupBy("exper_name").agg(
        *[F.sum(c).alias(c) for c in ("n_t", "x_t", "n_c", "x_c")],
        (F.sum(F.expr("weight * (p_t - p_c)")) / F.sum("weight")).alias("lift"),
        (F.sqrt(F.sum(F.expr("weight * weight * variance"))) / F.sum("weight")).alias("se"))
    return pooled.withColumn("ci_low", F.expr("lift - 1.96D * se")).withColumn("ci_high", F.expr("lift + 1.96D * se"))


def conversion_change_drivers(segments: DataFrame) -> DataFrame:
    """Split the change of the completion rate between the last two weeks of the stored segments.

    Per value of each dimension, ``mix_effect`` is what its changed share of eligible traffic did
    and ``rate_effect`` what its changed rate did; over a dimension both add up to the whole
    change. A value new in the later week counts as if it had had the average rate before. NULL
    is a value of its own. Without eligible traffic in one of the weeks both effects are NULL."""
    days = [r.evnt_dt for r in segments.select("evnt_dt").distinct().orderBy(F.desc("evnt_dt")).limit(2 * PERIOD_DAYS).collect()]
    later = F.col("evnt_dt").isin(days[:PERIOD_DAYS])
    kept = segments.where(F.col("evnt_dt").isin(days) & (F.col("official_conversion_y_n") == "Y"))
    done = F.col("dones") == 1

    def tokens(condition):
        return F.sum(F.when(condition, F.col("count_tokens")).otherwise(0))

    few = kept.groupBy(*DRIVER_DIMENSIONS).agg(tokens(~later).alias("n0"), tokens(~later & done).alias("x0"),
                                               tokens(later).alias("n1"), tokens(later & done).alias("x1"))
    counts = ("n0", "x0", "n1", "x1")
    values = few.unpivot(list(counts), list(DRIVER_DIMENSIONS), "dimension", "value") \
                .groupBy("dimension", "value").agg(*[F.sum(c).alias(c) for c in counts])
    whole = Window.partitionBy("dimension")
    rated = values.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in counts]).select(
        "dimension", "value", *counts, F.expr("n0 / nullif(all_n0, 0)").alias("share0"),
        F.expr("n1 / nullif(all_n1, 0)").alias("share1"), F.expr("all_x0 / nullif(all_n0, 0)").alias("average0"),
        F.expr("coalesce(x0 / nullif(n0, 0), all_x0 / nullif(all_n0, 0))").alias("rate0"),
        F.expr("x1 / nullif(n1, 0)").alias("rate1"))
    return rated.select("dimension", "value", *counts, F.expr("(share1 - share0) * (rate0 - average0)").alias("mix_effect"),
                        F.expr("CASE WHEN n1 > 0 OR share1 IS NULL OR share0 IS NULL THEN share1 * (rate1 - rate0) ELSE 0D END")
                         .alias("rate_effect"))


def visitor_return_by_arm(login_rows: DataFrame, ids: ExperimentIds, last_day) -> DataFrame:
    """Share of visitors that enter the test with another checkout 1 to 7 days after their first.

    A visitor belongs to the arm of its first exposure, whatever comes later. Only visitors whose
    whole week lies before ``last_day`` or ends on it count. Days on which nobody returned are
    there with 0. A visitor's checkouts are reduced to one row per day before days meet, so one
    with very many of them stays small."""
    fields = ("visitor_id", "experimentation_treatment", "experimentation_experience", "evnt_ts", "evnt_key")
    exposures = login_rows.groupBy("evnt_dt", "context_id").agg(
        F.min_by(F.struct(*fields), F.when(ids.is_exposure(), order_key())).alias("first")).where("first.visitor_id IS NOT NULL")
    days = exposures.select("evnt_dt", "context_id", "first.*").groupBy("visitor_id", "evnt_dt").agg(
        F.min_by(F.struct("context_id", "experimentation_treatment", "experimentation_experience"), order_key()).alias("first"),
        F.min("context_id").alias("low"), F.max("context_id").alias("high"))
    starts = days.groupBy("visitor_id").agg(F.min("evnt_dt").alias("start"), F.min_by("first", "evnt_dt").alias("first")) \
                 .where(F.col("start") <= F.date_sub(F.lit(last_day), RETURN_DAYS))
    arm = (ids.test_group("first.experimentation_treatment").alias("test_group"),
           ids.exper_name("first.experimentation_experience").alias("exper_name"))
    week = starts.select(*arm, F.explode(F.sequence(F.lit(1), F.lit(RETURN_DAYS))).alias("days_after"), F.lit(0).alias("back"))
    back = days.select("visitor_id", "evnt_dt", "low", "high").join(starts, "visitor_id") \
               .withColumn("days_after", F.date_diff("evnt_dt", "start")) \
               .where(F.col("days_after").between(1, RETURN_DAYS)) \
               .where("low <> first.context_id OR high <> first.context_id").select(*arm, "days_after", F.lit(1).alias("back"))
    return week.unionByName(back).groupBy("test_group", "exper_name", "days_after").agg(
        F.count_if(F.col("back") == 0).alias("visitors"), F.count_if(F.col("back") == 1).alias("returned")) \
        .withColumn("return_rate", F.expr("returned / visitors"))
