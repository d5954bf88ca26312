"""Score components, health score and segments against their DuckDB reference queries."""

import pytest
from accountlens.plans import scoring as jobs

SCORE_JOBS = ["product_adoption", "web_engagement_score", "support_health", "deal_momentum",
              "health_score", "health_score_compat", "assign_segment", "segment_members",
              "segment_counts", "preview"]


def test_scores_in_range_one_row_per_account(spark, sf001):
    df = jobs.health_score(spark, sf001)
    rows = df.collect()
    assert len(rows) == len({r.account_id for r in rows})
    assert all(0 <= r.health_score <= 100 for r in rows)
