"""Reports without a single exact answer, checked against brute force on small tables.

Clusters are compared with a union-find over the same edges; the estimates with exact
counts and ranks, within the error each report promises.
"""

import math

import pytest

from comparing import data_dir, duck_for
from docsync.plans import jobs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_document_order_clusters_match_union_find(spark, dataset):
    location = data_dir(dataset)
    con = duck_for(location)
    edges = con.execute("""
        SELECT doc_type || '|' || doc_no, CAST(order_book AS VARCHAR) || '|' || order_no
        FROM order_doc_links WHERE company = 'B'
        UNION
        SELECT h.doc_type || '|' || h.doc_no, CAST(f.order_book AS VARCHAR) || '|' || f.order_no
        FROM fulfilments f JOIN stock_docs h
          ON f.company = 'B' AND h.company = 'B'
         AND rtrim(f.internal_type) = rtrim(h.internal_type) AND rtrim(f.internal_no) = rtrim(h.internal_no)
    """).fetchall()
    header_docs = con.execute(
        "SELECT DISTINCT doc_type, doc_no FROM stock_docs WHERE company = 'B'"
    ).fetchall()

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for doc, order in edges:
        a, b = find(("d", doc)), find(("o", order))
        if a != b:
            parent[a] = b
    for t, n in header_docs:
        find(("d", f"{t}|{n}"))
    members = {}
    for node in list(parent):
        if node[0] == "d":
            members.setdefault(find(node), []).append(node[1])
    want = {}
    for docs in members.values():
        for d in docs:
            want[d] = (min(docs), len(docs))

    got = {f"{r.doc_type}|{r.doc_no}": (r.cluster, r.size) for r in jobs.document_order_clusters(spark, location).collect()}
    expected = {f"{t}|{n}": want[f"{t}|{n}"] for t, n in header_docs}
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_heavy_hitters_cover_every_item_over_one_percent(spark, dataset):
    location = data_dir(dataset)
    con = duck_for(location)
    counts = con.execute("""
        SELECT company, item_code, count(*) AS n, sum(count(*)) OVER (PARTITION BY company) AS total
        FROM stock_lines WHERE item_code IS NOT NULL GROUP BY company, item_code
    """).fetchall()
    got = {(r.company, r.item_code): r.lines for r in jobs.heavy_hitter_items(spark, location).collect()}
    for company, item, n, total in counts:
        if n >= 0.01 * total:
            assert (company, item) in got
        if (company, item) in got:
            assert n >= 0.009 * total
            assert abs(got[(company, item)] - n) <= 0.001 * total


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_distinct_item_estimates_within_five_percent(spark, dataset):
    location = data_dir(dataset)
    exact = dict(
        ((c, w), n) for c, w, n in duck_for(location).execute("""
            SELECT company, warehouse_code, count(DISTINCT item_code) FROM stock_lines GROUP BY ALL
        """).fetchall()
    )
    got = {(r.company, r.warehouse_code): r.items
           for r in jobs.approx_distinct_items_per_warehouse(spark, location).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_total_quantiles_have_ranks_within_one_percent(spark, dataset):
    location = data_dir(dataset)
    rows = duck_for(location).execute(
        "SELECT company, doc_type, total FROM (SELECT DISTINCT * FROM stock_docs)"
    ).fetchall()
    groups = {}
    for c, t, v in rows:
        groups.setdefault((c, t), []).append(float(v))
    got = {(r.company, r.doc_type): (r.p50, r.p90, r.p99)
           for r in jobs.approx_document_total_quantiles(spark, location).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[key]):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (key, q, v)
