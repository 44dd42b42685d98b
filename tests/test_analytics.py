"""Hierarchy, identity clusters, name folding, approximations and forecasts,
checked against brute-force Python over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.conftest import duck_rows
from tillbook.operators.forecast import linear_trend_forecast
from tillbook.plans import reference_sql, reports


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck_rows(base, reference_sql.CLEAN_CUSTOMERS + " ")
    cols = ["customer_id", "first_name", "last_name", "phone", "email"]
    ids = [r[0] for r in rows]
    parent = {i: i for i in ids}
    seen = {}
    for r in rows:
        rec = dict(zip(cols, r[:5]))
        keys = []
        if rec["email"] is not None and rec["email"].strip().lower() != "":
            keys.append("e" + rec["email"].strip().lower())
        if rec["phone"] is not None and "".join(rec["phone"].split()) != "":
            keys.append("p" + "".join(rec["phone"].split()))
        for k in keys:
            if k in seen:
                a, b = _find(parent, seen[k]), _find(parent, rec["customer_id"])
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = rec["customer_id"]
    members = defaultdict(list)
    for i in ids:
        members[_find(parent, i)].append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in reports.customer_identity_clusters(spark, base).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_staff_hierarchy_matches_walk_up(spark, sf001):
    staff = {r[0]: r[1] for r in duck_rows(sf001, "SELECT staff_id, manager_id FROM staffs")}
    own = {r[0]: r[1] for r in duck_rows(
        sf001, reference_sql.STAFF_REVENUE_RANK)}
    team = defaultdict(lambda: Decimal(0))
    depth = {}
    for s in staff:
        chain, cur = [s], staff[s]
        while cur is not None:
            chain.append(cur)
            cur = staff[cur]
        depth[s] = len(chain) - 1
        for a in chain:
            team[a] += own.get(s, Decimal(0)) or Decimal(0)
    got = {r.staff_id: r for r in reports.staff_hierarchy_revenue(spark, sf001).collect()}
    assert set(got) == set(staff)
    for s in staff:
        assert got[s].depth == depth[s]
        assert got[s].own_revenue == own.get(s, Decimal(0))
        assert got[s].team_revenue == team[s]
    root = [s for s in staff if staff[s] is None][0]
    assert got[root].team_revenue == sum(own.values())


def test_name_folding(spark, odd):
    def fold(name):
        plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        return re.sub(r"\s+", " ", plain.lower()).strip()

    assert fold("Renée  X ") == fold("RENEE X") == "renee x"
    got = {r.emp_name: tuple(r)[1:] for r in reports.ledger_name_variants(spark, odd).collect()}
    rows = duck_rows(odd, "SELECT DISTINCT emp_name, emp_id FROM ledger_raw "
                          "WHERE emp_name IS NOT NULL")
    key = {n: fold(n) for n, _ in rows}
    names = defaultdict(set)
    ids = defaultdict(set)
    for n, i in rows:
        names[key[n]].add(n)
        if i is not None:
            ids[key[n]].add(i)
    assert got == {n: (key[n], len(names[key[n]]), len(ids[key[n]])) for n in key}


def test_approximations_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duck_rows(
        sf001, reference_sql.SALES_FACT.replace("SELECT * FROM fact",
            "SELECT store_id, month, count(DISTINCT customer_id) FROM fact "
            "WHERE customer_id IS NOT NULL GROUP BY ALL"))}
    est = {(r.store_id, r.month): r.customers_est
           for r in reports.approx_distinct_customers(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    amounts = defaultdict(list)
    for store, amount in duck_rows(sf001, reference_sql.SALES_FACT.replace(
            "SELECT * FROM fact", "SELECT store_id, sum(net) FROM fact GROUP BY store_id, "
                                  "order_id HAVING sum(net) IS NOT NULL")):
        amounts[store].append(float(amount))
    got = {r.store_id: r for r in reports.approx_order_value_quantiles(spark, sf001).collect()}
    assert set(got) == set(amounts)
    for store, values in amounts.items():
        values.sort()
        assert got[store].orders == len(values)
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_q = values[int(np.ceil(q * len(values))) - 1]
            assert abs(getattr(got[store], field) - exact_q) <= 0.05 * abs(exact_q)

    units = dict(duck_rows(sf001, reference_sql.SALES_FACT.replace(
        "SELECT * FROM fact", "SELECT product_id, sum(quantity) FROM fact GROUP BY 1")))
    total = sum(units.values())
    heavy = {r.product_id: r for r in reports.approx_top_products(spark, sf001).collect()}
    assert 1 in heavy
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(heavy)
    assert all(units[p] >= 0.005 * total for p in heavy)
    assert all(abs(r.units_est - units[p]) <= 0.05 * units[p] for p, r in heavy.items())


def test_linear_trend_is_exact_on_a_line_and_counts_gaps_as_zero(spark):
    rows = [("a", f"2024-{m:02d}", 100.0 + 10 * m) for m in range(1, 13)]
    rows += [("b", "2024-12", 60.0), ("b", "2024-10", 30.0)]
    df = spark.createDataFrame(rows, "k string, month string, v double")
    got = {(r.k, r.month): r.f for r in
           linear_trend_forecast(df, ["k"], "month", "v", horizon=2, out="f").collect()}
    assert got[("a", "2025-01")] == pytest.approx(230.0)
    assert got[("a", "2025-02")] == pytest.approx(240.0)
    slope, icpt = np.polyfit(np.arange(3), [30.0, 0.0, 60.0], 1)
    assert got[("b", "2025-01")] == pytest.approx(icpt + slope * 3)


def test_every_employee_gets_a_forecast(spark, odd):
    got = {(r.emp_id, r.emp_name): r for r in reports.ledger_employee_forecast(spark, odd).collect()}
    sellers = duck_rows(odd, reference_sql.CLEAN_LEDGER.replace(
        "SELECT * FROM clean", "SELECT * FROM clean"))
    assert len(got) == len({(r[0], r[1]) for r in sellers if r[2] is not None})


def test_profile_counts_match_a_plain_count(spark, odd):
    import pandas as pd

    stocks = pd.read_parquet(f"{odd}/stocks.parquet")
    found = {r.column_name: r for r in reports.table_profile(spark, odd).collect()
             if r.table_name == "stocks"}
    assert set(found) == set(stocks.columns)
    for name, row in found.items():
        assert row.null_count == stocks[name].isna().sum()
        assert row.distinct_count == stocks[name].nunique()


def test_forecast_held_out_months_beat_a_flat_mean(spark, sf001):
    rows = duck_rows(sf001, reference_sql.SALES_FACT.replace(
        "SELECT * FROM fact", "SELECT store_id, month, sum(net) FROM fact "
                              "WHERE month IS NOT NULL GROUP BY ALL"))
    df = spark.createDataFrame([(s, m, float(v)) for s, m, v in rows],
                               "store_id int, month string, revenue double")
    history = df.where("month < '2025-07'")
    fc = {(r.store_id, r.month): r.f for r in linear_trend_forecast(
        history, ["store_id"], "month", "revenue", horizon=6, out="f").collect()}
    actual = {(s, m): float(v) for s, m, v in rows if m >= "2025-07"}
    flat = {s: np.mean([float(v) for s2, m, v in rows if s2 == s and "2023-07" <= m < "2025-07"])
            for s, _ in actual}
    err_trend = sum(abs(fc[k] - v) for k, v in actual.items())
    err_flat = sum(abs(flat[k[0]] - v) for k, v in actual.items())
    assert err_trend < err_flat


def test_repeat_interval_matches_brute_force_on_built_orders(spark):
    from datetime import date, timedelta
    from statistics import median

    from tillbook.plans import retail

    d0 = date(2024, 1, 1)
    # customer 1: several orders on one day plus later ones (even number of gaps);
    # customer 2: a single shipped order and an unshipped one; customer 3: odd gap count;
    # customer 4: every order on the same day; a NULL customer and NULL order date are ignored
    spec = [(1, 0), (1, 0), (1, 0), (1, 3), (1, 10), (2, 5), (3, 1), (3, 2), (3, 9),
            (4, 7), (4, 7), (None, 2), (3, None)]
    rows = [(i, c, d0 + timedelta(days=off) if off is not None else None,
             d0 + timedelta(days=40)) for i, (c, off) in enumerate(spec)]
    rows.append((len(rows), 2, d0 + timedelta(days=8), None))
    orders = spark.createDataFrame(
        rows, "order_id bigint, customer_id bigint, order_date date, shipped_date date")
    got = {r["customer_id"]: r for r in retail.customer_repeat_interval(orders).collect()}

    per_customer = defaultdict(list)
    for _, c, d, shipped in rows:
        if c is not None and d is not None and shipped is not None:
            per_customer[c].append(d)
    assert set(got) == set(per_customer)
    for c, dates in per_customer.items():
        dates.sort()
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        r = got[c]
        assert r["orders"] == len(dates)
        assert (r["first_order_date"], r["last_order_date"]) == (dates[0], dates[-1])
        if gaps:
            assert r["median_gap_days"] == median(gaps)
            assert r["mean_gap_days"] == Decimal(sum(gaps) / len(gaps)).quantize(Decimal("0.0001"))
        else:
            assert r["median_gap_days"] is None and r["mean_gap_days"] is None
