"""Validation stays cheap: few scans, and namesakes are only looked up for pending documents."""

import re
from collections import Counter

from comparing import data_dir
from docsync.operators import validate
from docsync.plans import jobs


def test_decisions_read_each_table_at_most_twice(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    split = jobs.split_valid_documents(spark, data_dir("odd"))
    plan = split._jdf.queryExecution().executedPlan().toString()
    scans = Counter(re.findall(r"Location: [^\n]*?/(\w+)\.parquet", plan))
    assert scans["articles"] == scans["warehouses"] == scans["stock_lines"] == 1
    assert max(scans.values()) <= 2


def test_namesakes_are_matched_per_document(spark):
    """Made-up customers: 1,000 on each side share one legal name, and two documents name one each."""
    tables = jobs.plan_for(spark, data_dir("odd")).tables
    customers = spark.createDataFrame(
        [(side, f"{side}{i:04d}", "Same Name " if side == "A" else "Same Name") for side in "AB" for i in range(1000)]
        + [("B", "alone", "Nobody Else"), ("B", "unnamed", None), ("A", "unnamed", None)],
        "company string, customer_code string, legal_name string")
    headers = spark.createDataFrame(
        [(1, "REM", str(i), "R", str(i), code) for i, code in enumerate(["B0001", "B0002 ", "alone", "unnamed", "lost", None])],
        "book int, doc_type string, doc_no string, internal_type string, internal_no string, customer_code string")
    matches = validate.customer_matches(tables.replace(customers=customers), headers)
    assert matches.count() == 2 * 1000 + 4
    found = {r.doc_no: (r.target_customer_code, r.n_candidates) for r in validate.customer_crosswalk(matches).collect()}
    assert found == {"0": ("A0999", 1000), "1": ("A0999", 1000)}
    errors = {(r.doc_no, r.rule, r.value) for r in validate.unmatched_customers(matches).collect()}
    assert errors == {
        ("2", "customer_not_in_target", "alone"), ("3", "customer_not_in_target", "unnamed"),
        ("4", "source_customer_missing", "lost"), ("5", "source_customer_missing", None)}
