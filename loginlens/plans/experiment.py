"""Experiment assignment: which arm, experience and market each context entered.

The experiment ids live in a small catalog table. Matching is by substring over the
first 100 characters of the id lists (so ``19712`` counts as ``9712``), which a join
cannot express without comparing every event with every id. The catalog is therefore
read once and compiled into one pattern per label, which runs inside the scan's
generated code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions import sqltext as q
from loginlens.operators import require_unique
from loginlens.plans.staging import login_event_rows
from loginlens.rules import DEFAULT_EXPERIMENT, ExperimentRules

EXPOSURE_COLUMNS = ("evnt_dt", "user_session_guid", "context_id", "is_cookied",
                    "test_group", "exper_name", "country")


def _array(values: tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


@dataclass(frozen=True)
class ExperimentIds:
    """Catalogued ids, as the decimal text matched inside the payload lists."""

    test: tuple[str, ...]
    control: tuple[str, ...]
    uncookied: tuple[str, ...]
    experiences: tuple[str, ...]
    markets: tuple[tuple[str, tuple[str, ...]], ...]
    rules: ExperimentRules = DEFAULT_EXPERIMENT

    # --- column expressions (column names, dotted for struct fields) ----------
    def is_exposure_sql(self, experience: str = "experimentation_experience") -> str:
        return f"coalesce({q.contains_id(experience, self.experiences)}, false)"

    def is_exposure(self, experience: str = "experimentation_experience") -> Column:
        return F.expr(self.is_exposure_sql(experience))

    def lists_exposure(self, experiences: str = "experience_ids") -> Column:
        """Whether an array of ids holds a catalogued experience as a whole element."""
        return F.coalesce(F.arrays_overlap(experiences, _array(self.experiences)), F.lit(False))

    def listed_group(self, treatments: str = "treatment_ids") -> Column:
        """The arm by whole elements of an array of ids."""
        return F.when(F.arrays_overlap(treatments, _array(self.test)), "Test") \
            .when(F.arrays_overlap(treatments, _array(self.control)), "Control").otherwise("Others")

    def test_group(self, treatment: str = "experimentation_treatment") -> Column:
        return F.expr(f"CASE WHEN {q.contains_id(treatment, self.test)} THEN 'Test' "
                      f"WHEN {q.contains_id(treatment, self.control)} THEN 'Control' ELSE 'Others' END")

    def shows_test(self, treatment: str = "experimentation_treatment") -> Column:
        return F.expr(f"coalesce({q.contains_id(treatment, self.test)}, false)")

    def shows_control(self, treatment: str = "experimentation_treatment") -> Column:
        return F.expr(f"coalesce({q.contains_id(treatment, self.control)}, false)")

    def exper_name(self, experience: str = "experimentation_experience") -> Column:
        return F.expr(f"CASE WHEN {q.contains_id(experience, self.uncookied)} "
                      f"THEN {q.lit(self.rules.uncookied_experience)} ELSE {q.lit(self.rules.cookied_experience)} END")

    def country(self, experience: str = "experimentation_experience") -> Column:
        if not self.markets:
            return F.lit(None).cast("string")
        branches = " ".join(f"WHEN {q.contains_id(experience, ids)} THEN {q.lit(m)}" for m, ids in self.markets)
        return F.expr(f"CASE {branches} END")


def experiment_ids(catalog: DataFrame, rules: ExperimentRules = DEFAULT_EXPERIMENT) -> ExperimentIds:
    """Read the experiment catalog: one row per id of the test, whatever the size of the log."""
    rows = catalog.select("exp_id", "id_kind", "test_group", "exper_name", "country").collect()
    rows = sorted(rows, key=lambda r: r.exp_id)
    treat = [r for r in rows if r.id_kind == "treatment"]
    exper = [r for r in rows if r.id_kind == "experience"]
    by_market: dict[str, list[str]] = {}
    for r in exper:
        if r.country is not None:
            by_market.setdefault(r.country, []).append(str(r.exp_id))
    order = [m for m in rules.market_order if m in by_market]
    order += sorted(m for m in by_market if m not in rules.market_order)
    return ExperimentIds(
        test=tuple(str(r.exp_id) for r in treat if r.test_group == "Test"),
        control=tuple(str(r.exp_id) for r in treat if r.test_group == "Control"),
        uncookied=tuple(str(r.exp_id) for r in exper if r.exper_name == rules.uncookied_experience),
        experiences=tuple(str(r.exp_id) for r in exper),
        markets=tuple((m, tuple(by_market[m])) for m in order),
        rules=rules,
    )


EXPOSURE_PICK_FIELDS = ("evnt_dt", "user_session_guid", "is_cookied",
                        "experimentation_experience", "experimentation_treatment")


def exposure_pick(ids: ExperimentIds) -> Column:
    """Aggregate: the earliest exposure event of the group (NULL time first, then the
    lower event key), or NULL when the group has none."""
    payload = "struct(" + ", ".join(q.ident(c) for c in EXPOSURE_PICK_FIELDS) + ")"
    return F.expr(f"min_by({payload}, CASE WHEN {ids.is_exposure_sql()} THEN {q.ORDER_KEY} END)")


def label_exposure(picked: DataFrame, ids: ExperimentIds, pick_col: str = "_exposure",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn a picked exposure struct into the arm, experience and market labels."""
    e = f"{pick_col}."
    # Prefer the grouping column so Catalyst keeps the aggregate's partitioning.
    day = F.col("evnt_dt") if "evnt_dt" in picked.columns else F.col(e + "evnt_dt").alias("evnt_dt")
    return (picked.where(F.col(pick_col).isNotNull())
                  .select(day,
                          F.col(e + "user_session_guid").alias("user_session_guid"),
                          "context_id",
                          F.col(e + "is_cookied").alias("is_cookied"),
                          ids.test_group(e + "experimentation_treatment").alias("test_group"),
                          ids.exper_name(e + "experimentation_experience").alias("exper_name"),
                          ids.country(e + "experimentation_experience").alias("country"),
                          *extra))


def exposure_from_rows(rows: DataFrame, ids: ExperimentIds,
                       keys: tuple[str, ...] = ("context_id",)) -> DataFrame:
    """First exposure per key from login event rows, labelled."""
    picked = rows.groupBy(*keys).agg(exposure_pick(ids).alias("_exposure"))
    return label_exposure(picked, ids)


def exposure(log: DataFrame, catalog: DataFrame, day: dt.date,
             rules: ExperimentRules = DEFAULT_EXPERIMENT, check_unique: bool = False) -> DataFrame:
    """Each context's first exposure event of ``day``, with its arm, experience and
    market. ``check_unique`` refuses a result whose context repeats."""
    ids = experiment_ids(catalog, rules)
    out = exposure_from_rows(login_event_rows(log, day, rules), ids).select(*EXPOSURE_COLUMNS)
    # Kept, so that the check and the caller share one computation.
    return require_unique(out.persist(), ["context_id"], "exposure") if check_unique else out


def exposure_all_days(log: DataFrame, catalog: DataFrame, through: dt.date | None = None,
                      rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Exposure rows of every day (optionally up to ``through``), one per day and
    context."""
    ids = experiment_ids(catalog, rules)
    rows = login_event_rows(log, None, rules)
    if through is not None:
        rows = rows.where(F.col("evnt_dt") <= F.lit(through))
    picked = rows.groupBy("evnt_dt", "context_id").agg(exposure_pick(ids).alias("_exposure"))
    return label_exposure(picked, ids).select(*EXPOSURE_COLUMNS)


def official_conversion(rules: ExperimentRules = DEFAULT_EXPERIMENT) -> Column:
    """'Y' for checkout rows that count toward the official conversion measure."""
    ec = F.col("xo_product") == F.lit("EC")
    for flag in rules.official_exclusion_flags:
        ec = ec & (F.col(flag) == F.lit("N"))
    ec = ec & F.col("cntxt_type").isNotNull() & ~F.col("cntxt_type").isin(*rules.excluded_context_types)
    wps = ((F.col("xo_product") == F.lit("WPS")) & (F.col("wps_official_conversion_y_n") == F.lit("Y"))
           & (F.col("wps_bot_y_n") == F.lit("N")))
    return F.when(F.coalesce(ec, F.lit(False)) | F.coalesce(wps, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


EXPOSURE_CHECKOUT_COLUMNS = ("evnt_dt", "context_id", "user_session_guid", "is_cookied",
                             "test_group", "exper_name", "country", "subsequent_y_n",
                             "official_conversion_y_n", "starts", "prepare_rvw_y_n", "dones")


def checkout_rows(checkout: DataFrame, rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Checkout rows keyed like exposure rows: (evnt_dt, context_id)."""
    return (checkout.select(F.col("ec_cre_dt").alias("evnt_dt"), F.col("ec_token_id").alias("context_id"),
                            "subsequent_y_n",
                            official_conversion(rules).alias("official_conversion_y_n"),
                            "starts", "prepare_rvw_y_n", "dones"))


def attach_checkout(expo: DataFrame, checkout: DataFrame, day: dt.date,
                    rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Left join exposure rows to the checkout rows of the same day; repeated checkout
    rows repeat the exposure row, and a missing one gives 'N' and NULL measures."""
    chk = checkout_rows(checkout, rules).where(F.col("evnt_dt") == F.lit(day))
    joined = expo.join(chk, ["evnt_dt", "context_id"], "left")
    return joined.select(
        *[c for c in EXPOSURE_CHECKOUT_COLUMNS if c != "official_conversion_y_n"][:8],
        F.coalesce(F.col("official_conversion_y_n"), F.lit("N")).alias("official_conversion_y_n"),
        "starts", "prepare_rvw_y_n", "dones")


def exposure_checkout(log: DataFrame, catalog: DataFrame, checkout: DataFrame, day: dt.date,
                      rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    return attach_checkout(exposure(log, catalog, day, rules), checkout, day, rules)
