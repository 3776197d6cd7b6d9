"""Physical plans: filters reach the scan, the funnel is one aggregate, and the
report needs no row-at-a-time Python."""

import datetime as dt
import os

from loginlens import jobs
from loginlens.plans.funnel import context_funnel
from loginlens.sources import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_and_family_filters_are_pushed(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(context_funnel(t.event_log, dt.date(2024, 3, 15)))
    assert "PushedFilters: [IsNotNull(evnt_dt), IsNotNull(biz_evnt_key), EqualTo(evnt_dt" in plan
    assert "EqualTo(biz_evnt_key,37)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(context_funnel(t.event_log, dt.date(2024, 3, 15)))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "feed_name" not in read_schema and "encr_cust_id" not in read_schema


def test_report_has_no_row_at_a_time_python(spark, data_root):
    df = jobs.daily_segments(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
