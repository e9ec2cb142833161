"""Queries without exact reference SQL, checked against brute force or their stated laws."""

import math
from collections import defaultdict

from starforge import jobs
from starforge.plans import graph
from tests.conftest import data_root

ROOT_SCALES = ["sf0.001", "odd"]


def test_distinct_customer_estimates_within_five_percent(spark):
    for scale in ROOT_SCALES:
        root = data_root(scale)
        got = {r.order_month: r.approx_customers for r in jobs.approx_distinct_customers_monthly(spark, root).collect()}
        silver = jobs.silver_crm_sales_details(spark, root)
        exact = {r[0]: r[1] for r in silver.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
                 .selectExpr("trunc(sls_order_dt, 'MM') AS m", "sls_cust_id").distinct().groupBy("m").count().collect()}
        assert set(got) == set(exact)
        assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_have_small_rank_error(spark):
    root = data_root("sf0.001")
    flat = jobs.sales_flat(spark, root).where("sales_amount IS NOT NULL")
    values = defaultdict(list)
    for r in flat.select("category", "sales_amount").collect():
        values[r.category].append(r.sales_amount)
    for r in jobs.approx_order_value_quantiles(spark, root).collect():
        vals = values[r.category]
        assert r.lines == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * len(vals) - 1 <= below <= (q + 0.01) * len(vals) + 1 or \
                sum(1 for x in vals if x < v) <= q * len(vals) <= below


def union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, k in pairs:
        parent[find(("id", i))] = find(("key", k))
    members = defaultdict(set)
    keys = defaultdict(set)
    for i, k in pairs:
        members[find(("id", i))].add(i)
        keys[find(("id", i))].add(k)
    return {i: (min(members[find(("id", i))]), len(members[find(("id", i))]), len(keys[find(("id", i))]))
            for i, _ in pairs}


def test_identity_clusters_follow_long_chains(spark):
    # Made-up customers: a chain 1-2-...-30 linked by shared numbers, plus padding and case variants.
    raw = [(i, f"CU{i}", None, None, None, None, None) for i in range(1, 31)]
    raw += [(i + 1, f"cu{i} ", None, None, None, None, None) for i in range(1, 30)]
    raw += [(100, "CU100", None, None, None, None, None), (101, None, None, None, None, None, None),
            (None, "CU100", None, None, None, None, None)]
    df = spark.createDataFrame(raw, "cst_id bigint, cst_key string, a string, b string, c string, d string, e date")
    got = {r.cst_id: (r.cluster_id, r.cluster_size, r.keys) for r in graph.customer_identity_clusters(df).collect()}
    pairs = [(i, k.strip().upper()) for i, k, *_ in raw if i is not None and k is not None]
    assert got == union_find_clusters(pairs)


def test_gender_predictions_only_for_unknown_customers(spark):
    root = data_root("sf0.001")
    preds = jobs.gender_imputation(spark, root).collect()
    dim = jobs.Star(spark, root).dim_customers.df
    unknown = {r.customer_id for r in dim.groupBy("customer_id").agg({"gender": "max"}).collect()
               if r[1] == "n/a"}
    assert {p.customer_id for p in preds} <= unknown
    assert all(p.predicted_gender in ("Female", "Male") and 0.5 <= p.probability <= 1 for p in preds)


def test_segments_forecast_and_churn_are_well_formed(spark):
    root = data_root("sf0.001")
    seg = jobs.customer_segments_kmeans(spark, root).collect()
    assert {s.segment for s in seg} <= {0, 1, 2, 3}
    fc = jobs.sales_forecast(spark, root).collect()
    assert all(f.forecast_amount >= 0 and 1 <= f.months_ahead <= 6 for f in fc)
    churn = jobs.churn_propensity(spark, root).collect()
    assert churn and all(0 <= c.churn_probability <= 1 and not math.isnan(c.churn_probability) for c in churn)


def test_product_pairs_brute_force_with_low_threshold(spark):
    from itertools import combinations
    from starforge.plans import reports
    raw = jobs.Star(spark, data_root("sf0.001")).raw["crm_sales_details"]
    got = {(r.product_a, r.product_b): r.orders for r in reports.product_pairs(raw, min_orders=2).collect()}
    baskets = defaultdict(set)
    for r in raw.select("sls_ord_num", "sls_prd_key").collect():
        if r.sls_ord_num is not None and r.sls_prd_key is not None:
            baskets[r.sls_ord_num].add(r.sls_prd_key.rstrip(" ").upper())
    counts = defaultdict(int)
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            counts[(a, b)] += 1
    assert got == {p: n for p, n in counts.items() if n >= 2}
