"""Physical plans: no Cartesian products, nested-loop joins or row-at-a-time Python."""

from __future__ import annotations

import pytest

from armazem import jobs

# Jobs whose plans are checked (those that only run Spark SQL over the tables).
JOBS = (
    "read_store_csv", "parse_list_cells", "explode_store_lines", "nullify_sentinels", "normalize_email",
    "coerce_numbers", "repair_district", "calendar_attributes", "clean_review_text", "content_tokens",
    "top_terms", "sentiment_polarity", "line_quantities", "collapse_basket", "join_sale_lines",
    "late_online_sales", "lookup_zone", "fact_sales_online", "fact_sales_store", "resolve_online_identity",
    "resolve_store_identity", "customer_crosswalk", "identity_clusters", "dim_zone", "dim_feedback",
    "fact_reviews", "validate_reviews", "dedupe_keep_first", "near_duplicate_reviews",
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_distributed(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"
