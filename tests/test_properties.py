"""Properties of the plans: the fused funnel equals the step-by-step formulation,
results do not depend on partitioning, and the key checks refuse repeats."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from loginlens import jobs
from loginlens.operators import UniqueKeyViolation, require_unique, update_from
from loginlens.plans import funnel as fu
from loginlens.plans import refresh as rf
from loginlens.rules import CREDENTIAL_COLUMNS
from loginlens.sources import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "odd")


def test_fused_funnel_equals_picks_then_updates(spark, sf):
    t = Tables(spark, sf)
    _, d = rf.resolve_day(t)
    fused = fu.context_funnel(t.event_log, d)
    step = fu.funnel_flags(t.event_log, d).select("*", *[F.lit("#").alias(c) for c in CREDENTIAL_COLUMNS])
    for c in CREDENTIAL_COLUMNS:
        pick = fu.credential_pick(t.event_log, d, c)
        step = update_from(step, pick, ["context_id"], {c: "pub_cred_type"})
    a = [tuple(r) for r in fused.collect()]
    b = [tuple(r) for r in step.select(*fused.columns).collect()]
    assert a and compare.same_multiset(a, b), compare.diff(a, b)


def test_results_do_not_depend_on_partition_count(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in jobs.daily_segments(spark, sf).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [tuple(r) for r in jobs.daily_segments(spark, sf).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a and compare.same_multiset(a, b)


def test_success_implies_submit(spark, sf):
    rows = jobs.funnel_flags(spark, sf).collect()
    assert rows
    for r in rows:
        assert r.email_success <= r.email_submit and r.pwd_success <= r.pwd_submit
        assert r.hybrid_success <= r.hybrid_submit and r.hybrid_pwd_success <= r.hybrid_pwd_submit


def test_exposure_is_unique_and_repeats_are_refused(spark, sf):
    expo = jobs.exposure(spark, sf)
    assert expo.count() == expo.select("context_id").distinct().count()
    with pytest.raises(UniqueKeyViolation):
        require_unique(expo.unionByName(expo.limit(1)), ["context_id"], "exposure")
