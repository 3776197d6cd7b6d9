"""Models and resampling over the fact table: login-success prediction, conversion
uplift, bot-likeness scoring, CUPED variance reduction and a bootstrap interval.

Training and scoring run as Spark ML pipelines (distributed gradient steps over
the training rows); the bootstrap draws its resampling weights from a hash of the
context and replicate, so every replicate is reproducible and computed by the cluster.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_CATEGORY = "<null>"
LOGIN_FEATURES = ("test_group", "exper_name", "country", "is_cookied", "browser_type", "device_type",
                  "buyer_ip_country", "last_pub_cred")
UPLIFT_FEATURES = ("exper_name", "country", "is_cookied", "browser_type", "device_type", "buyer_ip_country",
                   "last_pub_cred")


def categorical_pipeline(features: tuple[str, ...], label: str, reg: float = 0.05) -> Pipeline:
    """One-hot encoded categories (NULL is its own category, unseen ones share an
    extra slot) into an L2-regularized logistic regression."""
    idx = StringIndexer(inputCols=[f"_c_{f}" for f in features], outputCols=[f"_i_{f}" for f in features],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"_i_{f}" for f in features], outputCols=[f"_v_{f}" for f in features],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"_v_{f}" for f in features], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, maxIter=100,
                            probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    return Pipeline(stages=[idx, ohe, vec, lr])


def with_categories(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(f).cast("string"), F.lit(NULL_CATEGORY)).alias(f"_c_{f}")
                            for f in features])


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("_prob"))[1]


def per_context_label(fact: DataFrame, features: tuple[str, ...], label: Column, name: str) -> DataFrame:
    """One row per (day, context): its features (identical on every fact row of the
    context) and the label, 1 if any row has it."""
    return fact.groupBy("evnt_dt", "context_id").agg(
        *[F.first(f, ignorenulls=False).alias(f) for f in features],
        F.max(F.when(label, 1.0).otherwise(0.0)).alias(name))


def login_success_model(spark: SparkSession, history: DataFrame, day: dt.date, model_path: str) -> DataFrame:
    """Train on every processed day before ``day`` and score the contexts of ``day``.
    The fitted pipeline is stored at ``model_path`` with the days it was trained on."""
    # One row per (day, context), computed once: every pipeline stage and every
    # optimizer pass reads these rows instead of re-deriving the fact history.
    rows = per_context_label(history, LOGIN_FEATURES, F.col("auth_success") == 1, "label").checkpoint()
    train = with_categories(rows.where(F.col("evnt_dt") < F.lit(day)), LOGIN_FEATURES)
    model = categorical_pipeline(LOGIN_FEATURES, "label").fit(train)
    model.write().overwrite().save(f"{model_path}/pipeline")
    days = train.select("evnt_dt").distinct().orderBy("evnt_dt")
    days.coalesce(1).write.mode("overwrite").parquet(f"{model_path}/training_days")
    spark.createDataFrame([(json.dumps({"scored_day": day.isoformat(), "label": "auth_success",
                                        "features": list(LOGIN_FEATURES)}),)], "meta string") \
         .coalesce(1).write.mode("overwrite").json(f"{model_path}/meta")
    loaded = PipelineModel.load(f"{model_path}/pipeline")
    score = with_categories(rows.where(F.col("evnt_dt") == F.lit(day)), LOGIN_FEATURES)
    return loaded.transform(score).select("context_id", positive_probability(score).alias("p_auth_success"))


def conversion_uplift_model(history: DataFrame, day: dt.date) -> DataFrame:
    """Two-model (T-learner) uplift: completion among eligible contexts is modelled
    separately in each randomized arm on earlier days; a context's uplift is the
    difference of the two predicted completion probabilities."""
    history = history.checkpoint()
    eligible = history.where(F.col("official_conversion_y_n") == F.lit("Y"))
    rows = per_context_label(eligible.withColumn("_arm", F.col("test_group")), (*UPLIFT_FEATURES, "_arm"),
                             F.col("dones") == 1, "label").checkpoint()
    train = with_categories(rows.where(F.col("evnt_dt") < F.lit(day)), UPLIFT_FEATURES)
    target = per_context_label(history.where(F.col("evnt_dt") == F.lit(day)), (*UPLIFT_FEATURES, "test_group"),
                               F.lit(False), "_unused")
    target = with_categories(target, UPLIFT_FEATURES)
    out = target.select("context_id", "test_group")
    for arm in ("Test", "Control"):
        m = categorical_pipeline(UPLIFT_FEATURES, "label").fit(train.where(F.col("_arm") == arm))
        s = m.transform(target).select("context_id", positive_probability(target).alias(f"p_{arm.lower()}"))
        out = out.join(s, "context_id")
    return out.select("context_id", "test_group", F.col("p_test").alias("p_complete_test"),
                      F.col("p_control").alias("p_complete_control"),
                      (F.col("p_test") - F.col("p_control")).alias("uplift"))


def bot_context_scores(log: DataFrame, checkout: DataFrame) -> DataFrame:
    """Bot-likeness of each context over the whole log: volume, days active, events
    per session and per visitor, repeated screen/action pairs and report rows, each as
    a robust z-score (distance from the median in median absolute deviations) of its
    logarithm; the score is their mean. Distinct counts use HyperLogLog sketches."""
    per = log.where(F.col("context_id").isNotNull() & (F.col("context_id") != F.lit("#"))).groupBy("context_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("evnt_key").alias("events"),
        F.approx_count_distinct("evnt_dt").alias("active_days"),
        F.approx_count_distinct("sessn_id").alias("sessions"),
        F.approx_count_distinct("visitor_id").alias("visitors"),
        F.approx_count_distinct(F.concat_ws("|", "state_name", "transition_name")).alias("screen_actions"))
    chk = checkout.groupBy(F.col("ec_token_id").alias("context_id")).agg(
        F.count(F.lit(1)).alias("report_rows"))
    per = per.join(chk, "context_id", "left").fillna(0, ["report_rows"])
    feats = {
        "volume": F.log1p("events"),
        "days": F.log1p("active_days"),
        "per_session": F.log1p(F.col("events") / F.greatest(F.col("sessions"), F.lit(1))),
        "per_visitor": F.log1p(F.col("events") / F.greatest(F.col("visitors"), F.lit(1))),
        "repetition": F.log1p(F.col("events") / F.greatest(F.col("screen_actions"), F.lit(1))),
        "report_rows": F.log1p("report_rows"),
    }
    f = per.select("*", *[e.alias(f"_f_{n}") for n, e in feats.items()]).checkpoint()
    # Medians and median absolute deviations are one row of numbers each, fetched
    # once and applied as literals.
    med = f.agg(*[F.percentile_approx(f"_f_{n}", 0.5, 10_000).alias(n) for n in feats]).first()
    mad = f.agg(*[F.percentile_approx(F.abs(F.col(f"_f_{n}") - F.lit(med[n] or 0.0)), 0.5, 10_000).alias(n)
                  for n in feats]).first()
    z = [((F.col(f"_f_{n}") - F.lit(med[n] or 0.0)) / F.lit(max((mad[n] or 0.0) * 1.4826, 0.25))).alias(f"z_{n}")
         for n in feats]
    f = f.select("context_id", "deliveries", "events", "active_days", "sessions", "visitors", "report_rows", *z)
    score = sum((F.col(f"z_{n}") for n in feats), F.lit(0.0)) / len(feats)
    return f.select("context_id", "deliveries", "events", "active_days", "sessions", "visitors", "report_rows",
                    score.alias("bot_score"))


def cuped_lift(expo: DataFrame, fact: DataFrame, pre_activity: DataFrame) -> DataFrame:
    """Completion difference Test minus Control per experience, raw and adjusted by
    CUPED: y' = y - theta (x - mean x) with theta = cov(x, y) / var(x) pooled over both
    arms, where x is the visitor's login events before the exposure day."""
    y = fact.groupBy("context_id").agg(
        F.max(F.when((F.col("official_conversion_y_n") == "Y") & (F.col("dones") == 1), 1.0).otherwise(0.0)).alias("y"))
    base = (expo.where(F.col("test_group").isin("Test", "Control"))
                .join(y, "context_id").join(pre_activity, "visitor_id", "left")
                .select("exper_name", "test_group", "y", F.coalesce(F.col("x"), F.lit(0.0)).alias("x")))
    stats = base.groupBy("exper_name").agg(
        F.covar_samp("x", "y").alias("_cov"), F.var_samp("x").alias("_varx"), F.avg("x").alias("_mx"))
    theta = F.when(F.col("_varx") > 0, F.col("_cov") / F.col("_varx")).otherwise(F.lit(0.0))
    adj = base.join(stats.select("exper_name", theta.alias("theta"), "_mx"), "exper_name") \
              .withColumn("y_adj", F.col("y") - F.col("theta") * (F.col("x") - F.col("_mx")))
    arm = adj.groupBy("exper_name", "test_group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("m"), F.var_samp("y").alias("v"),
        F.avg("y_adj").alias("ma"), F.var_samp("y_adj").alias("va"), F.first("theta").alias("theta"))

    def side(name: str, col: str) -> Column:
        return F.max(F.when(F.col("test_group") == name, F.col(col)))
    g = arm.groupBy("exper_name").agg(
        side("Test", "n").alias("n_t"), side("Control", "n").alias("n_c"),
        side("Test", "m").alias("m_t"), side("Control", "m").alias("m_c"),
        side("Test", "v").alias("v_t"), side("Control", "v").alias("v_c"),
        side("Test", "ma").alias("ma_t"), side("Control", "ma").alias("ma_c"),
        side("Test", "va").alias("va_t"), side("Control", "va").alias("va_c"), F.max("theta").alias("theta"))
    se = F.sqrt(F.col("v_t") / F.col("n_t") + F.col("v_c") / F.col("n_c"))
    se_adj = F.sqrt(F.col("va_t") / F.col("n_t") + F.col("va_c") / F.col("n_c"))
    return g.where(F.col("n_t").isNotNull() & F.col("n_c").isNotNull()).select(
        "exper_name", "n_t", "n_c", "theta",
        (F.col("m_t") - F.col("m_c")).alias("raw_lift"), se.alias("raw_se"),
        (F.col("ma_t") - F.col("ma_c")).alias("cuped_lift"), se_adj.alias("cuped_se"),
        F.when(se > 0, 1 - (se_adj * se_adj) / (se * se)).alias("variance_reduction"))


def _poisson1_cdf() -> list[float]:
    """P(K <= k) of a Poisson(1) count for k = 0, 1, ... as far as a double can tell it from 1."""
    out, p = [], math.exp(-1)
    while not out or out[-1] + p > out[-1]:
        out.append((out[-1] if out else 0.0) + p)
        p /= len(out)
    return out


POISSON1_CDF = _poisson1_cdf()


def poisson1_weight(seed: Column) -> Column:
    """A Poisson(1) draw from a uniform value derived from ``seed`` (inverse CDF)."""
    u = (F.abs(seed) % F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    w = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        w = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w


def lift_bootstrap_ci(fact: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 17) -> DataFrame:
    """Poisson bootstrap of the Test-minus-Control completion rate among eligible
    contexts, per market. Each context gets an independent Poisson(1) weight per
    replicate; weighted sums are aggregated per (market, arm, replicate) on the
    cluster and the interval is read from the replicate distribution."""
    per = fact.where(F.col("test_group").isin("Test", "Control")).groupBy("country", "test_group", "context_id").agg(
        F.max(F.when(F.col("official_conversion_y_n") == "Y", 1).otherwise(0)).alias("e"),
        F.max(F.when((F.col("official_conversion_y_n") == "Y") & (F.col("dones") == 1), 1).otherwise(0)).alias("c"))
    per = per.where(F.col("e") == 1)
    point = per.groupBy("country").agg(
        F.sum(F.when(F.col("test_group") == "Test", 1).otherwise(0)).alias("n_t"),
        F.sum(F.when(F.col("test_group") == "Control", 1).otherwise(0)).alias("n_c"),
        (F.sum(F.when(F.col("test_group") == "Test", F.col("c"))) / F.sum(F.when(F.col("test_group") == "Test", 1))
         - F.sum(F.when(F.col("test_group") == "Control", F.col("c")))
         / F.sum(F.when(F.col("test_group") == "Control", 1))).alias("lift"))
    reps = per.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    reps = reps.withColumn("w", poisson1_weight(F.xxhash64("context_id", "b", F.lit(seed))))
    arm = reps.groupBy("country", "b", "test_group").agg(
        F.try_divide(F.sum(F.col("w") * F.col("c")), F.sum("w")).alias("rate"))
    diff = arm.groupBy("country", "b").agg(
        (F.max(F.when(F.col("test_group") == "Test", F.col("rate")))
         - F.max(F.when(F.col("test_group") == "Control", F.col("rate")))).alias("d"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = diff.where(F.col("d").isNotNull()).groupBy("country").agg(
        F.percentile_approx("d", [lo, hi], 10_000).alias("_ci"), F.count(F.lit(1)).alias("replicates"))
    return point.join(ci, "country", "left").select(
        "country", F.col("n_t").cast("long"), F.col("n_c").cast("long"), "lift",
        F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"),
        F.coalesce(F.col("replicates"), F.lit(0)).cast("long").alias("replicates"))
