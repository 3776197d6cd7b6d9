"""The funnel repair against a direct Python statement of the rule, for all 2^8
combinations of the shown and submit flags in three cookie states."""

import itertools

from loginlens.plans.funnel import repair_funnel, tracking_gaps

FLAGS = ("email_shown", "email_submit", "pwd_shown", "pwd_submit",
         "hybrid_shown", "hybrid_submit", "hybrid_pwd_shown", "hybrid_pwd_submit")


def expected(f, cookie):
    def pick(inferred, raw):
        return inferred if cookie == "N" else raw if cookie == "Y" else 0
    return {
        "page_shown": int(f["email_shown"] or f["pwd_shown"] or f["hybrid_shown"] or f["hybrid_pwd_shown"]),
        "email_shown": pick(int(f["email_shown"] or f["email_submit"] or f["pwd_shown"] or f["pwd_submit"]), f["email_shown"]),
        "email_submit": pick(int(f["email_submit"] or f["pwd_shown"] or f["pwd_submit"]), f["email_submit"]),
        "pwd_shown": int(f["pwd_shown"] or f["pwd_submit"]),
        "hybrid_shown": pick(int(f["hybrid_shown"] or f["hybrid_submit"] or f["hybrid_pwd_shown"]
                                 or f["hybrid_pwd_submit"]), f["hybrid_shown"]),
        "hybrid_submit": pick(int(f["hybrid_submit"] or f["hybrid_pwd_shown"] or f["hybrid_pwd_submit"]),
                              f["hybrid_submit"]),
        "hybrid_pwd_shown": int(f["hybrid_pwd_shown"] or f["hybrid_pwd_submit"]),
        "missing_tracking": int((f["pwd_submit"] == 1 and f["email_shown"] + f["email_submit"] + f["pwd_shown"] == 0)
                                or (f["hybrid_pwd_submit"] == 1
                                    and f["hybrid_shown"] + f["hybrid_submit"] + f["hybrid_pwd_shown"] == 0)),
    }


def test_all_flag_combinations(spark):
    rows = []
    for i, bits in enumerate(itertools.product((0, 1), repeat=len(FLAGS))):
        for cookie in ("N", "Y", None, "y"):
            rows.append((f"c{i}-{cookie}", cookie, "Test", *bits))
    schema = "context_id string, is_cookied string, test_group string, " + ", ".join(f"{f} int" for f in FLAGS)
    fact = spark.createDataFrame(rows, schema).selectExpr("date'2024-03-15' AS evnt_dt", "*")
    got = {r.context_id: r for r in repair_funnel(fact).collect()}
    gaps = {r.context_id: r.missing_tracking for r in tracking_gaps(fact).collect()}
    assert len(got) == len(rows)
    for r in rows:
        f = dict(zip(FLAGS, r[3:]))
        want = expected(f, r[1])
        g = got[r[0]]
        for k, v in want.items():
            actual = gaps[r[0]] if k == "missing_tracking" else g[k]
            assert actual == v, (r, k, actual, v)
