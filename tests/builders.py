"""Small hand-made inputs for tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from loginlens.sources.schemas import (
    BLOCKED_CONTEXTS, CHECKOUT_REPORT, EVENT_LOG, EXPERIMENT_CATALOG,
)

DAY = dt.date(2024, 3, 15)
REPORT = dt.date(2024, 3, 16)
BASE_MS = 1710460800000  # 2024-03-15 00:00:00 UTC

# Treatment ids of the Test and Control arms, as the experiment catalog lists them.
TEST_IDS = (9712, 9714, 11171, 11177, 11572, 11575, 11577, 11579, 11581, 11583, 11585, 11587, 11589, 11591, 11593, 11595)
CONTROL_IDS = (9713, 9715, 11172, 11178, 11571, 11574, 11576, 11578, 11580, 11582, 11584, 11586, 11588, 11590, 11592, 11594)
# Market, uncookied experience id, cookied experience id.
MARKETS = (("IN", 4637, 4639), ("US", 4075, 4076), ("DE", 4791, 4792), ("GB", 4793, 4794),
           ("AUCA", 4795, 4796), ("EMEA", 4797, 4798), ("LATAM", 4799, 4800), ("APAC", 4801, 4802))


def catalog_rows():
    rows = [(i, "treatment", "Test", None, None) for i in TEST_IDS]
    rows += [(i, "treatment", "Control", None, None) for i in CONTROL_IDS]
    for m, unc, ck in MARKETS:
        rows += [(unc, "experience", None, "Hybrid-Uncookied", m), (ck, "experience", None, "Hybrid-cookied", m)]
    return rows


class EventLogBuilder:
    """Accumulates made-up event_log rows with sensible defaults."""

    def __init__(self):
        self.rows = []
        self.key = 1000

    def event(self, context="ctx-1", family=37, state=None, transition=None, day=DAY, ms=0, msecs=0,
              payload=None, component=None, error=None, key=None, load_delay_s=60, **cols):
        self.key += 1
        k = key if key is not None else self.key
        epoch = BASE_MS + (day - DAY).days * 86_400_000 + ms
        comp = component or {37: "login_ui", 140: "token_service", 99: "token_service", 23: "checkout_ui"}.get(family, "other")
        row = {f: None for f in EVENT_LOG.fieldNames()}
        row.update(evnt_key=k, evnt_dt=day, evnt_ts_epoch=epoch, evnt_ts_msecs=msecs, biz_evnt_key=family,
                   component=comp, context_id=context, sessn_id=f"sess-{context}", visitor_id=f"vis-{context}",
                   state_name=state, transition_name=transition, int_error_code=error, payload=payload,
                   load_ts=dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
                   + dt.timedelta(milliseconds=ms, seconds=load_delay_s))
        row.update(cols)
        self.rows.append(row)
        return k

    def login(self, context, state, transition, ms, experience=None, treatment=None, cookied="N", cred=None,
              **kw):
        parts = []
        if cookied is not None:
            parts.append(f"is_cookied={cookied}")
        if experience is not None:
            parts.append(f"experimentation_experience={experience}")
        if treatment is not None:
            parts.append(f"experimentation_treatment={treatment}")
        if cred is not None:
            parts.append(f"pub_cred_type={cred}")
        for k, v in kw.pop("extra", {}).items():
            parts.append(f"{k}={v}")
        return self.event(context, 37, state, transition, ms=ms, payload="&".join(parts) or None, **kw)


def write_tables(spark: SparkSession, root: str, events, checkout=(), blocked=()):
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame([tuple(r[f] for f in EVENT_LOG.fieldNames()) for r in events], EVENT_LOG) \
         .write.mode("overwrite").parquet(f"{root}/event_log.parquet")
    spark.createDataFrame(list(checkout), CHECKOUT_REPORT).write.mode("overwrite").parquet(f"{root}/checkout_report.parquet")
    spark.createDataFrame(catalog_rows(), EXPERIMENT_CATALOG).write.mode("overwrite").parquet(
        f"{root}/experiment_catalog.parquet")
    spark.createDataFrame(list(blocked), BLOCKED_CONTEXTS).write.mode("overwrite").parquet(
        f"{root}/blocked_contexts.parquet")


def checkout_row(token, day=DAY, product="EC", starts=1, dones=1, deduped="N", subsequent="Y", **kw):
    row = dict(ec_token_id=token, ec_cre_dt=day, xo_product=product, test_merch_y_n="N", intrnl_traffic_y_n="N",
               rt_rp_txn_y_n="N", redirect_blacklist_y_n="N", multi_slr_unilateral_y_n="N",
               ec_token_deduped_y_n=deduped, noise_y_n="N", cntxt_type="token", wps_official_conversion_y_n="Y",
               wps_bot_y_n="N", subsequent_y_n=subsequent, starts=starts, prepare_rvw_y_n="Y", dones=dones)
    row.update(kw)
    return tuple(row[f] for f in CHECKOUT_REPORT.fieldNames())


def report_row(day=REPORT):
    """A checkout row on the report date so the gate opens."""
    return checkout_row("ctx-gate", day=day)
