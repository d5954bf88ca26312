"""Hand-computed score cases on small tables built by the test."""

import datetime as dt

import pytest

from accountlens.operators import scoring, segments
from accountlens.sources.tables import SCHEMAS

AS_OF = dt.date(2026, 3, 31)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def inputs(spark, accounts, contacts=(), web=(), usage=(), cases=(), deals=()):
    return scoring.ScoreInputs(
        frame(spark, "crm_accounts", accounts), frame(spark, "crm_contacts", contacts),
        frame(spark, "web_analytics", web), frame(spark, "product_usage", usage),
        frame(spark, "crm_cases", cases), frame(spark, "crm_opportunities", deals))


def acct(i="A1"):
    return {"id": i, "name": "Acme", "industry": "Retail"}


def contact(i, email, account="A1"):
    return {"id": i, "account_id": account, "email": email, "last_name": "X"}


def web(email, views, demos, snap=AS_OF):
    return {"user_email": email, "page_views_30d": views, "demo_page_visits": demos,
            "product_pages_viewed": 0, "snapshot_date": snap, "last_visit_date": snap}


def usage(email, score, snap=AS_OF):
    return {"user_email": email, "feature_adoption_score": score, "snapshot_date": snap,
            "api_calls_30d": 1, "active_users": 1, "company_domain": "x", "data_volume_gb": 0.0}


def case(i, status, account="A1"):
    return {"id": i, "account_id": account, "status": status, "origin": "Web", "subject": "s"}


def deal(i, stage, prob, account="A1"):
    return {"id": i, "account_id": account, "stage_name": stage, "probability": prob, "name": "d",
            "type": "New Business", "close_date": AS_OF}


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fan_out_counts_each_case_once(spark):
    inp = inputs(
        spark, [acct()],
        [contact("C1", "a@x"), contact("C2", "b@x"), contact("C3", "c@x")],
        [web("a@x", 137, 2), web("b@x", 216, 2), web("c@x", 130, 4)],
        [usage("a@x", 60), usage("b@x", 75)],
        [case("K1", "Escalated")],
        [deal("D1", "Negotiation/Review", 80), deal("D2", "Negotiation/Review", 80)])
    stats = one(scoring.account_stats(inp, AS_OF))
    assert stats.product_adoption == pytest.approx(67.5)
    # 50 * 161 / 500 + 50 * (8 / 3) / 3
    assert stats.web_engagement == pytest.approx(16.1 + 400 / 9)
    assert stats.support_health == 60 and stats.deal_momentum == 80
    assert one(scoring.health_score(inp, AS_OF)).health_score == 67
    compat = one(scoring.health_score_compat(inp, AS_OF))
    assert compat.support_health == 0 and compat.health_score == 55


def test_empty_account_scores_twenty(spark):
    row = one(scoring.health_score(inputs(spark, [acct()]), AS_OF))
    assert (row.product_adoption, row.web_engagement, row.support_health, row.deal_momentum,
            row.health_score) == (0, 0, 100, 0, 20)
    seg = one(segments.assign_segment(scoring.health_score(inputs(spark, [acct()]), AS_OF)))
    assert seg.segment == "At Risk"


def test_support_floor_and_null_status(spark):
    three = inputs(spark, [acct()], cases=[case(f"K{i}", "Escalated") for i in range(3)])
    assert one(scoring.health_score(three, AS_OF)).support_health == 0
    nulls = inputs(spark, [acct()], cases=[case("K1", None)], deals=[deal("D1", None, 90)])
    assert one(scoring.health_score(nulls, AS_OF)).health_score == 20


def test_half_rounds_up_at_both_boundaries(spark):
    low = inputs(spark, [acct()],
                 [contact(f"C{i}", f"p{i}@x") for i in range(4)],
                 usage=[usage("p0@x", 48), usage("p1@x", 49), usage("p2@x", 49), usage("p3@x", 49)])
    # 0.4 * 48.75 + 0.2 * 100 = 39.5
    assert one(scoring.health_score(low, AS_OF)).health_score == 40
    high = inputs(spark, [acct()], [contact("C1", "p@x")], [web("p@x", 25, 0)], [usage("p@x", 95)],
                  deals=[deal("D1", "Negotiation/Review", 80)])
    # 0.4 * 95 + 0.2 * 2.5 + 0.2 * 100 + 0.2 * 80 = 74.5
    assert one(scoring.health_score(high, AS_OF)).health_score == 75


def test_mean_then_cap(spark):
    inp = inputs(spark, [acct()], [contact("C1", "a@x"), contact("C2", "b@x")],
                 [web("a@x", 1000, 6), web("b@x", 0, 0)])
    assert one(scoring.health_score(inp, AS_OF)).web_engagement == 100


def test_latest_load_wins(spark):
    inp = inputs(spark, [acct()], [contact("C1", "a@x")],
                 usage=[usage("a@x", 82, dt.date(2026, 3, 24)), usage("a@x", 34, AS_OF)])
    assert one(scoring.account_stats(inp, AS_OF)).product_adoption == 34
    assert one(scoring.account_stats(inp, dt.date(2026, 3, 25))).product_adoption == 82


def test_closed_deal_never_changes_score(spark):
    base = [deal("D1", "Prospecting", 10)]
    a = one(scoring.health_score(inputs(spark, [acct()], deals=base), AS_OF))
    b = one(scoring.health_score(inputs(spark, [acct()], deals=base + [deal("D2", "Closed Won", 100)]), AS_OF))
    assert a == b
