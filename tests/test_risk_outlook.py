"""The review list, the forecast and the drivers of the score."""

import datetime as dt

from pyspark.sql import functions as F

from accountlens import DEFAULT_AS_OF
from accountlens.operators import rankings
from accountlens.operators.forecast import at_risk_forecast
from accountlens.operators.scoring import ScoreInputs
from accountlens.plans import actions, scoring
from accountlens.sources.tables import SourceTables
from test_score_cases import acct, contact, inputs, usage


def test_all_rows_are_numbered_in_order(spark):
    rows = [((k * 7919) % 1000, k) for k in range(3000)]
    frame = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = rankings.number_rows(frame, [F.desc("a"), F.asc("b")], "place").collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [tuple(r)[:2] for r in sorted(got, key=lambda r: r.place)] == want
    assert sorted(r.place for r in got) == list(range(1, 3001))
    assert rankings.number_rows(frame.limit(0), [F.asc("b")], "place").collect() == []


def test_review_list(spark, sf001):
    got = {r.account_id: r for r in actions.at_risk_review(spark, sf001).collect()}
    ranked = actions.at_risk_accounts(spark, sf001, k=10_000).collect()
    assert {a: r.urgency for a, r in got.items()} == {r.account_id: r["rank"] for r in ranked}
    contacts = {r.account_id: r.contact_id for r in actions.most_active_contact(spark, sf001).collect()}
    steps = {}
    for r in actions.next_best_actions(spark, sf001).collect():
        steps[r.account_id] = min(steps.get(r.account_id, (9, "")), (r.priority, r.action))
    now = {r.account_id: r for r in scoring.health_score(spark, sf001).collect()}
    before = {r.account_id: r for r in scoring.health_score(spark, sf001, dt.date(2026, 3, 10)).collect()}
    for signals in ranked:
        a = signals.account_id
        assert tuple(got[a])[2:] == (
            now[a].health_score, before[a].product_adoption, now[a].product_adoption, before[a].web_engagement,
            now[a].web_engagement, signals.days_since_login, signals.escalated_cases, steps.get(a, (9, None))[1], contacts.get(a))


def test_review_without_an_earlier_load(spark, sf0001):
    rows = actions.at_risk_review(spark, sf0001, dt.date(2026, 3, 10)).collect()
    assert rows and all(r.adoption_before is None and r.web_before is None for r in rows)


def test_forecast_beats_simple_ones_and_never_looks_ahead(spark, sf001):
    tables = ScoreInputs.from_tables(SourceTables(spark, sf001))
    got = {r.account_id: r.probability for r in actions.at_risk_forecast(spark, sf001).collect()}
    as_of = DEFAULT_AS_OF - dt.timedelta(days=7)

    def at_risk(day):
        return {r.account_id: int(r.segment == "At Risk") for r in scoring.assign_segment(spark, sf001, day).collect()}

    now, then = at_risk(as_of), at_risk(DEFAULT_AS_OF)
    share = sum(now.values()) / len(now)

    def error(forecast):
        return sum((forecast[a] - then[a]) ** 2 for a in then) / len(then)

    assert set(got) == set(then) and all(0 <= p <= 1 for p in got.values())
    assert error(got) <= min(error(now), error(dict.fromkeys(now, share)))

    past = F.col("snapshot_date") <= F.lit(as_of)
    cut = ScoreInputs(tables.accounts, tables.contacts, tables.web.where(past), tables.usage.where(past), tables.cases, tables.deals)
    without = {r.account_id: r.probability for r in at_risk_forecast(cut, as_of).collect()}
    assert all(abs(without[a] - p) < 1e-9 for a, p in got.items())


def test_forecast_without_history_expects_no_change(spark):
    # Made-up accounts: one with high adoption, one without activity.
    inp = inputs(spark, [acct(), acct("A2")], [contact("C1", "a@x")], usage=[usage("a@x", 100)])
    assert {r.account_id: r.probability for r in at_risk_forecast(inp, DEFAULT_AS_OF).collect()} == {"A1": 0.0, "A2": 1.0}


def test_drivers_add_up_to_the_change_of_the_score(spark, sf0001):
    rows = scoring.score_drivers(spark, sf0001).collect()
    trends = {(r.account_id, r.as_of): (r.health_score, r.change_health_score) for r in actions.metric_trends(spark, sf0001).collect()}
    names = ("product_adoption", "web_engagement", "support_health", "deal_momentum")
    assert {(r.account_id, r.as_of): (r.health_score, r.change_health_score) for r in rows} == trends
    for r in rows:
        points = [r[f"{n}_points"] for n in names]
        if r.change_health_score is None:
            assert points == [None] * 4 and r.driver is None
            continue
        assert abs(sum(points) - r.change_health_score) < 1.00001
        most = max(abs(p) for p in points)
        assert r.driver == (next(n for n, p in zip(names, points) if abs(p) == most) if most else None)
    assert any(r.driver for r in rows)
