"""Customer history checked against a plain-Python reading of the SCD rules."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tierforge.operators.dimensions import merge_scd2
from tierforge.plans import customers as c

WS = re.compile(r"[\s   -     　\x1c-\x1f\x85]+")


def _norm(v):
    if v is None:
        return None
    v = WS.sub(" ", v).strip(" ")
    return v or None


def _python_scd2(rows):
    out = {}
    rows = {(r.customer_id, _norm(r.full_name), (_norm(r.email) or "").lower() or None, _norm(r.city), r.signup_date,
             r.updated_at) for r in rows}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)

    def order(r):
        return (r[5], *[(x is not None, x or "") for x in (r[2], r[3], r[1])])

    for key, rs in by_key.items():
        rs.sort(key=order)
        versions, prev = [], None
        for r in rs:
            cur = ((r[1] or "").lower() if r[1] is not None else None, r[2], r[3])
            if prev is None or cur != prev:
                versions.append(r)
            prev = cur
        for i, v in enumerate(versions):
            nxt = versions[i + 1][5] if i + 1 < len(versions) else None
            out[(key, i + 1)] = (v[1], v[2], v[3], v[5], nxt, nxt is None)
    return out


def test_scd2_matches_python(spark, sf001):
    raw = c.read_table(spark, sf001, "buyers").collect()
    want = _python_scd2(raw)
    got = {(r.customer_id, r.version): (r.full_name, r.email, r.city, r.valid_from, r.valid_to, r.is_current)
           for r in c.customer_scd2(spark, sf001).collect()}
    assert got == want


def test_one_current_row_and_no_overlap(spark, sf001):
    h = c.customer_scd2(spark, sf001)
    assert h.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("n")).where("n <> 1").count() == 0
    assert h.where(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_merge_equals_full_rebuild(spark, sf001):
    buyers = c.read_table(spark, sf001, "buyers")
    cut = dt.datetime(2026, 9, 1)
    history = c.scd2_frame(buyers.where(F.col("updated_at") < cut))
    batch = c.normalise_buyers(buyers.where(F.col("updated_at") >= cut))
    merged = merge_scd2(history, batch, "customer_id", c.TRACKED, "updated_at", c.ORDER, c.compare_rules())
    full = c.scd2_frame(buyers)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_scd3_and_current(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "Ana", "a@x.io", "A", dt.date(2020, 1, 1), t),
            (1, "ANA ", " A@X.IO", "A", dt.date(2020, 1, 1), t + dt.timedelta(days=1)),
            (1, "Ana", "b@x.io", "A", dt.date(2020, 1, 1), t + dt.timedelta(days=2)),
            (1, "Ana", "b@x.io", "B", dt.date(2020, 1, 1), t + dt.timedelta(days=3)),
            (2, "Bo", None, "C", dt.date(2020, 1, 1), t)]
    df = spark.createDataFrame(rows, "customer_id long, full_name string, email string, city string, signup_date date, "
                                     "updated_at timestamp_ntz")
    v = c.scd2_frame(df)
    assert v.where("customer_id = 1").count() == 3
    s3 = {r.customer_id: r for r in c.scd3_previous(v, "customer_id", "email").collect()}
    assert s3[1].current_email == "b@x.io" and s3[1].previous_email == "a@x.io"
    assert s3[1].email_changed_at == t + dt.timedelta(days=2)
    assert s3[2].previous_email is None and s3[2].email_changed_at is None
    cur = {r.customer_id: r for r in c.current_frame(df).collect()}
    assert cur[1].city == "B"


def test_current_matches_check_sql(spark, sf001):
    from tests.oracle import assert_matches

    assert_matches(c.customer_current(spark, sf001), c.CUSTOMER_CURRENT_SQL, sf001, ["customer_id"])
