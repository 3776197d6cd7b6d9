"""Paths through the login screens: transitions between consecutive events, the
most common step paths, and the chance of reaching an accepted password from each
screen (an absorbing Markov chain)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators import top_k_per_group
from loginlens.operators.sequence import with_previous
from loginlens.rules import DEFAULT_FUNNEL, FunnelRules

START = "<start>"
NONE_STATE = "<none>"
PATH_LABELS = ("hybrid_shown", "hybrid_submit", "hybrid_pwd_shown", "hybrid_pwd_submit",
               "email_shown", "email_submit", "pwd_shown", "pwd_submit")
STILL_UNDERWAY = 1e-13


def _order():
    ts = F.col("evnt_ts")
    return [ts.isNotNull(), ts, F.col("evnt_key")]


def login_state_transitions(login_rows: DataFrame) -> DataFrame:
    """Counts of (screen, action) -> (screen, action) between consecutive events of a
    context; a context's first event comes from (<start>, <start>)."""
    paired = with_previous(login_rows, "context_id", _order(), ["state_name", "transition_name"], START)
    return paired.groupBy(F.col("prev_state_name").alias("from_state"),
                          F.col("prev_transition_name").alias("from_transition"),
                          F.col("state_name").alias("to_state"),
                          F.col("transition_name").alias("to_transition")) \
                 .agg(F.count(F.lit(1)).alias("transitions"))


def success_moves(login_rows: DataFrame, funnel: FunnelRules = DEFAULT_FUNNEL) -> DataFrame:
    """Moves between screens (NULL screen as <none>) plus each context's final move
    into 'success' (its password was accepted) or 'exit'."""
    rows = login_rows.withColumn("state", F.coalesce(F.col("state_name"), F.lit(NONE_STATE)))
    paired = with_previous(rows, "context_id", _order(), ["state"], START)
    inner = paired.where(F.col("prev_state") != F.lit(START)).select(
        F.col("prev_state").alias("src"), F.col("state").alias("dst"))
    ok = funnel.step("pwd_success").condition() | funnel.step("hybrid_pwd_success").condition()
    last = rows.groupBy("context_id").agg(
        F.max_by("state", F.struct(*_order())).alias("src"),
        F.max(F.when(ok, 1).otherwise(0)).alias("_ok"))
    final = last.select("src", F.when(F.col("_ok") == 1, F.lit("success")).otherwise(F.lit("exit")).alias("dst"))
    return inner.unionByName(final).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("moves"))


def success_absorption(moves: DataFrame) -> DataFrame:
    """Chance of ending in 'success' from each screen.

    Starts from the chances of one move and doubles the number of moves each round, by
    joining the chances with themselves, until hardly any context is still on its way."""
    out = moves.groupBy("src").agg(F.sum("moves").alias("out"))
    chances = moves.join(out, "src").select("src", "dst", (F.col("moves") / F.col("out")).alias("p")).checkpoint()
    ended = F.col("dst").isin("success", "exit")
    while (left := chances.where(~ended).groupBy("src").agg(F.sum("p").alias("p")).agg(F.max("p")).first()[0]) \
            and left > STILL_UNDERWAY:
        onward = chances.where(~ended).select(F.col("src").alias("from"), F.col("dst").alias("src"), F.col("p").alias("q"))
        further = onward.join(chances, "src").select(F.col("from").alias("src"), "dst", (F.col("q") * F.col("p")).alias("p"))
        chances = chances.where(ended).unionByName(further).groupBy("src", "dst").agg(F.sum("p").alias("p")).checkpoint()
    return chances.groupBy(F.col("src").alias("state_name")).agg(
        F.least(F.lit(1.0), F.sum(F.when(F.col("dst") == "success", F.col("p")).otherwise(0.0))).alias("p_success"))


def funnel_paths(login_rows: DataFrame, funnel: FunnelRules = DEFAULT_FUNNEL) -> DataFrame:
    """Per context: the labels it reached, ordered by each label's earliest event time
    (NULL first), joined by '>'."""
    ts = F.col("evnt_ts")
    aggs = [F.min(F.when(funnel.step(lbl).condition(), F.struct(ts.isNotNull().alias("t0"), ts.alias("t1"))))
            .alias(lbl) for lbl in PATH_LABELS]
    per = login_rows.groupBy("context_id").agg(*aggs)
    items = F.array(*[F.struct(F.col(lbl).alias("k"), F.lit(i).alias("i"), F.lit(lbl).alias("label"))
                      for i, lbl in enumerate(PATH_LABELS)])
    reached = F.filter(items, lambda x: x["k"].isNotNull())
    ordered = F.array_sort(reached)
    return per.select("context_id", F.array_join(F.transform(ordered, lambda x: x["label"]), ">").alias("path"))


def funnel_paths_top(paths: DataFrame, expo: DataFrame, k: int = 10) -> DataFrame:
    labelled = paths.join(expo.select("context_id", "test_group"), ["context_id"])
    counts = labelled.groupBy("test_group", "path").agg(F.count(F.lit(1)).alias("contexts"))
    return top_k_per_group(counts, ["test_group"], "contexts", "path", k) \
        .select("test_group", "path", "contexts", F.col("rnk").cast("int"))
