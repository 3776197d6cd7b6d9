"""Reports over the whole test, against values worked out by hand. All rows are invented for the tests."""

import datetime as dt

import pytest

from builders import DAY, EventLogBuilder, write_tables
from loginlens import jobs
from loginlens.plans.readout import DRIVER_DIMENSIONS, conversion_change_drivers, experiment_readout


def _day(n):
    return DAY + dt.timedelta(days=n)


def test_readout_pools_markets(spark):
    rows = [("a", 0, "Test", "US", "Y", 1), ("b", 0, "Test", "US", "Y", 0), ("c", 0, "Control", "US", "Y", 0),
            ("d", 0, "Control", "US", "Y", 0), ("d", 0, "Control", "US", "N", 1),  # completed, but not officially
            ("e", 0, "Test", "DE", "N", None), ("e", 1, "Control", "US", "Y", 1),  # keeps its first day's labels
            ("f", 1, "Control", "DE", "Y", 1),
            ("g", 1, "Test", "GB", "Y", 1), ("h", 1, "Control", "GB", "N", 1)]  # nobody to compare with
    facts = spark.createDataFrame(
        [(c, _day(n), arm, "Hybrid-cookied", market, official, dones) for c, n, arm, market, official, dones in rows],
        "context_id string, evnt_dt date, test_group string, exper_name string, country string, official_conversion_y_n string, dones int")
    found, = experiment_readout(facts).collect()
    assert (found.n_t, found.x_t, found.n_c, found.x_c) == (3, 2, 3, 1)
    se = 0.125 ** 0.5 / 1.5  # US weighs 1 with a difference of 1/2, DE weighs 1/2 with none
    assert (found.lift, found.se) == pytest.approx((1 / 3, se))
    assert (found.ci_low, found.ci_high) == pytest.approx((1 / 3 - 1.96 * se, 1 / 3 + 1.96 * se))
    assert experiment_readout(facts.where("test_group = 'Test'")).isEmpty()


def _segments(spark, rows):
    """Rows of (day, country, official, dones, contexts); the other dimensions are NULL."""
    names = ", ".join(f"{c} string" for c in DRIVER_DIMENSIONS)
    values = [(_day(n), official, dones, tokens, *[country if c == "country" else None for c in DRIVER_DIMENSIONS])
              for n, country, official, dones, tokens in rows]
    return spark.createDataFrame(values, f"evnt_dt date, official_conversion_y_n string, dones int, count_tokens long, {names}")


def test_drivers_add_up_to_the_change(spark):
    week = [(n, "A", "N", 1, 99) for n in range(1, 8)]  # stored days without eligible traffic count as days
    segments = _segments(spark, [(0, "A", "Y", 1, 5), (0, "A", "Y", 0, 5), (0, "B", "Y", None, 10), *week,
                                 (1, "A", "Y", 1, 15), (7, "A", "Y", 0, 15), (7, None, "Y", 1, 10)])
    found = {(r.dimension, r.value): r for r in conversion_change_drivers(segments).collect()}
    effects = {value: (r.n0, r.x0, r.n1, r.x1, r.mix_effect, r.rate_effect) for (d, value), r in found.items() if d == "country"}
    assert effects == {"A": (10, 5, 30, 15, 0.0625, 0.0), "B": (10, 0, 0, 0, 0.125, 0.0), None: (0, 0, 10, 10, 0.0, 0.1875)}
    for dimension in DRIVER_DIMENSIONS:
        assert sum(r.mix_effect + r.rate_effect for (d, _), r in found.items() if d == dimension) == pytest.approx(25 / 40 - 5 / 20)


def test_drivers_of_a_single_week(spark):
    found = conversion_change_drivers(_segments(spark, [(0, "A", "Y", 1, 5), (1, "B", "N", 1, 5)])).collect()
    assert len(found) == len(DRIVER_DIMENSIONS)
    assert {(r.n0, r.n1, r.mix_effect, r.rate_effect) for r in found} == {(0, 5, None, None)}
    assert conversion_change_drivers(_segments(spark, [])).isEmpty()


def test_visitors_that_return(spark, tmp_path):
    log = EventLogBuilder()

    def enters(visitor, context, day, treatment=9712):
        log.login(context, "begin_email", "prepare_email", 0, experience="4076", treatment=str(treatment), day=_day(day), visitor_id=visitor)

    enters("v1", "a", 0)
    enters("v1", "a", 1)  # the same checkout
    enters("v1", "b", 2, 9713)  # another one, in the other arm
    enters("v1", "c", 2)
    enters("v1", "d", 8)  # after its week
    enters("v2", "e", 1)
    enters("v2", "f", 1)  # on the first day
    enters("v2", "e", 8)
    enters("v2", "f", 8)
    enters("v3", "g", 1, 9713)
    enters("v4", "h", 2)  # without a full week
    enters(None, "i", 0)
    write_tables(spark, str(tmp_path), log.rows)
    found = {(r.test_group, r.days_after): (r.visitors, r.returned, r.return_rate)
             for r in jobs.visitor_return_by_arm(spark, str(tmp_path)).collect()}
    expected = {("Test", n): (2, 0, 0.0) for n in range(1, 8)} | {("Control", n): (1, 0, 0.0) for n in range(1, 8)}
    assert found == expected | {("Test", 2): (2, 1, 0.5), ("Test", 7): (2, 1, 0.5)}
