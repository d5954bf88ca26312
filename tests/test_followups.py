"""Histories, impact, attribution, erasure and alerts, against plain loops over small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accountlens.operators import actions, erasure, impact, profiles, references
from accountlens.operators.visitors import stitch_visitors
from accountlens.plans import actions as action_jobs
from accountlens.plans import identity, links, pipelines, scoring
from accountlens.sources.tables import SCHEMAS, SourceTables, read_table
from accountlens.streaming import alerts
from test_identity import frame

START = dt.datetime(2026, 1, 1)
#: Made-up e-mails as feeds deliver them: padded, in mixed case, blank or missing.
EMAILS = [None, " ", "ann@x.example", " Ann@x.example", "bob@x.example", "CY@y.example", "di@y.example "]


def who(email):
    return (email or "").strip(" ").lower() or None


def moment(pick, days=90):
    return START + dt.timedelta(days=pick.randrange(days), hours=pick.choice((0, 0, 7, 23)))


def contacts_of(pick, n=14):
    return [{"id": f"C{k:02}", "account_id": pick.choice([None, "A1", "A2", "A3"]), "email": pick.choice(EMAILS)} for k in range(n)]


def people_of(contacts):
    people = defaultdict(set)
    for c in contacts:
        if c["account_id"] and who(c["email"]):
            people[c["account_id"]].add(who(c["email"]))
    return people


def test_versions_of_accounts(spark):
    pick = random.Random(5)
    rows = [{"change_id": k, "account_id": pick.choice("AB"), "op": pick.choice(["CREATE", "UPDATE", "UPDATE", "DELETE"]),
             "modstamp": moment(pick, 12), "name": pick.choice("xy"), "industry": pick.choice([None, "Retail"])} for k in range(70)]
    changes = frame(spark, "account_updates", [*rows, *rows[:20]])
    want = set()
    for account in "AB":
        last = {r["modstamp"]: r for r in rows if r["account_id"] == account}  # the greatest change id comes last
        order, before, opened = [last[t] for t in sorted(last)], None, None
        for r in order:
            new = r["op"] != "DELETE" and (before is None or before["op"] == "DELETE" or any(
                before[c] != r[c] for c in ("name", "industry")))
            if (new or r["op"] == "DELETE") and opened:
                want.add((account, opened["modstamp"], r["modstamp"], opened["change_id"], opened["name"], opened["industry"]))
                opened = None
            opened, before = (r if new else opened), r
        if opened:
            want.add((account, opened["modstamp"], None, opened["change_id"], opened["name"], opened["industry"]))
    got = profiles.account_history(changes).select("account_id", "valid_from", "valid_to", "change_id", "name", "industry").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_open_versions_are_the_current_profiles(spark, odd_dir):
    changes = SourceTables(spark, odd_dir).account_updates
    values = ["account_id", "name", "website", "industry", "number_of_employees", "annual_revenue", "owner_id"]
    now = profiles.account_history(changes).where(F.col("valid_to").isNull()).select(values)
    current = profiles.account_profiles(changes).select(values)
    assert now.exceptAll(current).isEmpty() and current.exceptAll(now).isEmpty() and not now.isEmpty()


def test_calls_before_and_after_cases(spark):
    pick = random.Random(6)
    contacts = contacts_of(pick)
    cases = [{"id": f"S{k}", "account_id": pick.choice([None, "A1", "A1", "A2", "A9"]), "subject": "slow",
              "created_date": moment(pick)} for k in range(40)]
    events = [{"event_id": k, "ts": moment(pick), "user_email": pick.choice(EMAILS), "api_calls": pick.choice([None, 1, 20])}
              for k in range(500)]
    people, want, end = people_of(contacts), {}, START + dt.timedelta(days=90)
    for c in cases:
        at, span = c["created_date"], dt.timedelta(days=14)

        def calls(since, until):
            if since < START or until > end:
                return None
            return sum(e["api_calls"] or 0 for e in events if since <= e["ts"] < until and who(e["user_email"]) in people[c["account_id"]])

        before, after = calls(at - span, at), calls(at, at + span)
        want[c["id"]] = (c["account_id"], "slow", before, after, None if None in (before, after) else after - before)
    got = impact.case_impact(frame(spark, "crm_cases", cases), frame(spark, "crm_contacts", contacts),
                             frame(spark, "usage_events", events + events[:50]), 14, "2026-01-01", "2026-03-31").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(v[4] for v in want.values()) and any(v[2] is None for v in want.values())


def test_won_deals_credited_to_pages(spark):
    pick = random.Random(12)
    contacts = contacts_of(pick)
    deals = [{"id": f"D{k}", "account_id": pick.choice([None, "A1", "A2", "A9"]), "stage_name": pick.choice(["Closed Won", "Closed Lost"]),
              "amount": pick.choice([None, 0, 1000]), "close_date": moment(pick, 40).date()} for k in range(40)]
    events = [{"event_id": k, "ts": moment(pick, 40), "user_email": pick.choice(EMAILS), "anonymous_id": f"browser {pick.randrange(60)}",
               "page_type": pick.choice(["docs", "blog", "demo"])} for k in range(200)]
    browsers = defaultdict(list)
    for e in sorted(events, key=lambda e: (e["ts"], e["event_id"])):
        browsers[e["anonymous_id"]].append(e)
    person = {}
    for seen in browsers.values():
        known = [who(e["user_email"]) for e in seen]
        for k, e in enumerate(seen):
            person[e["event_id"]] = next((p for p in [*known[k::-1], *known[k:]] if p), None)
    people, want = people_of(contacts), {}
    for d in deals:
        if d["stage_name"] == "Closed Won":
            pages = Counter(e["page_type"] for e in events
                            if e["ts"].date() <= d["close_date"] and person[e["event_id"]] in people[d["account_id"]])
            for page, n in (pages or {"none": 0}).items():
                share = n / pages.total() if pages else 1
                want[d["id"], page] = (d["account_id"], n, None if d["amount"] is None else pytest.approx(d["amount"] * share))
    got = impact.deal_attribution(frame(spark, "crm_opportunities", deals), frame(spark, "crm_contacts", contacts),
                                  frame(spark, "web_events", events + events[:30])).collect()
    assert {(r.deal_id, r.page_type): (r.account_id, r.views, r.credit) for r in got} == want and len(got) == len(want)
    assert {page for _, page in want} == {"docs", "blog", "demo", "none"}


def test_only_browsers_of_erased_persons_are_stitched(spark, monkeypatch):
    # Made-up visits: Ann's in the browsers 1 and none, where Bob was, too, and Bob's in 2.
    rows = [(1, 0, "1", " ANN@x.test"), (2, 1, "1", None), (3, 2, "1", "bob@x.test"), (4, 3, "1", None), (4, 3, "1", None), (5, 0, "2", None),
            (6, 1, "2", "bob@x.test"), (7, 0, None, None), (8, 1, None, "ann@x.test"), (9, 0, "3", None), (9, 0, "3", None)]
    events = [(e, dt.datetime(2026, 3, 1, 9, minute), browser, email) for e, minute, browser, email in rows]
    visits = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, anonymous_id string, user_email string")
    stitched = []
    monkeypatch.setattr(erasure, "stitch_visitors", lambda views: stitched.append(views) or stitch_visitors(views))
    left = erasure.without_visits(visits, spark.createDataFrame([("ann@x.test",)], "person string"))
    assert sorted(r.event_id for r in left.collect()) == [3, 4, 4, 5, 6, 9, 9]
    assert {r.anonymous_id for r in stitched[0].collect()} == {"1", None}


def test_erased_persons_leave_no_trace(spark, odd_dir, tmp_path):
    t, out = SourceTables(spark, odd_dir), str(tmp_path / "left")
    asked = {r.id for r in t.crm_contacts.where(F.col("title") == "IT Director").collect()}
    requests = spark.createDataFrame([(i,) for i in sorted(asked)], "id string")
    counts = {r.table_name: tuple(r)[1:] for r in pipelines.erase_persons(spark, odd_dir, requests, out).collect()}

    links = identity.identity_links(spark, odd_dir).collect()
    persons = {r.unified_id for r in links if r.source == "crm" and r.party_id in asked}
    gone = {r.party_id for r in links if r.source == "crm" and r.unified_id in persons}
    emails = {r.party_id for r in links if r.source != "crm" and r.unified_id in persons}
    contacts = t.crm_contacts.collect()
    emails |= {who(e) for c in contacts if c.id in gone for e in (c.email, c.alternate_email)}
    emails = {e for e in emails if e and e.split("@")[0].strip() not in ("info", "support")}

    def same(table, rows):
        left = read_table(spark, out, table).collect()
        assert Counter(map(str, left)) == Counter(map(str, rows)), table
        total = t.get(table).count()
        assert counts[table][:2] == (total, total - len(left))

    same("crm_contacts", [c for c in contacts if c.id not in gone])
    for table in ("web_analytics", "product_usage", "usage_events"):
        same(table, [r for r in t.get(table).collect() if who(r.user_email) not in emails])
    cases = t.crm_cases.collect()
    assert counts["crm_cases"] == (len(cases), 0, sum(c.contact_id in gone for c in cases))
    assert not gone & {c.contact_id for c in read_table(spark, out, "crm_cases").collect()}
    assert counts["web_events"][1] > 0 and counts["crm_contacts"][1] >= len(asked)
    again = pipelines.erase_persons(spark, out, requests).collect()
    assert all(r.removed_rows == r.cleared_rows == 0 for r in again)


def test_alerts_follow_late_events_over_restarts(spark, tmp_path):
    pick = random.Random(8)
    contacts = contacts_of(pick)
    accounts = [{"id": a, "name": a, "owner_id": f"U{a}"} for a in ("A1", "A2")]
    feeds = {"web_events": [{"event_id": k, "ts": moment(pick), "user_email": pick.choice(EMAILS), "page_type": pick.choice(["pricing", "docs"])}
                            for k in range(150)],
             "usage_events": [{"event_id": k, "ts": moment(pick), "user_email": pick.choice(EMAILS), "event_type": pick.choice(["login", "export"])}
                              for k in range(30)]}

    def run():
        web, usage = (spark.readStream.schema(SCHEMAS[n]).parquet(str(tmp_path / n)) for n in feeds)
        return {tuple(r) for r in alerts.stream_churn_alerts(
            web, usage, frame(spark, "crm_contacts", contacts), frame(spark, "crm_accounts", accounts),
            str(tmp_path / "table"), str(tmp_path / "checkpoint")).collect()}

    def wanted(part):
        out, people = set(), people_of(contacts)
        for e in part["web_events"]:
            email = who(e["user_email"])
            logins = [u["ts"] for u in part["usage_events"] if u["event_type"] == "login" and who(u["user_email"]) == email and u["ts"] <= e["ts"]]
            if e["page_type"] == "pricing" and email and logins and (days := (e["ts"].date() - max(logins).date()).days) > 14:
                out |= {(e["event_id"], a["id"], a["owner_id"], email, e["ts"], days) for a in accounts if email in people[a["id"]]}
        return out

    results = []
    for arrived, upto in ((0, 0.5), (0.4, 1.0)):
        for name, rows in feeds.items():  # a part of the events comes twice
            new = rows[int(arrived * len(rows)):int(upto * len(rows))]
            frame(spark, name, new).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        results.append(wanted({n: rows[:int(upto * len(rows))] for n, rows in feeds.items()}))
        assert run() == results[-1]
    assert results[0] - results[1] and run() == results[1]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_most_similar_customers(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = SourceTables(spark, source)
    company = {r.account_id: r.group_id for r in links.duplicate_accounts(spark, source).collect()}
    risk = {r.account_id for r in scoring.assign_segment(spark, source).collect() if r.segment == "At Risk"}
    won = {r.account_id for r in t.crm_opportunities.collect() if r.stage_name == "Closed Won"}
    tags = {r.account_id: {x.strip(" ").lower() for x in (r.tech_stack_tags or "").split(",")} - {""}
            for r in links.link_firmographics(spark, source).collect()}
    industry = {r.id: r.industry for r in t.crm_accounts.collect()}
    customers = [a for a in industry if a in won - risk]
    want = {}
    for a in industry:
        found = [(-len(tags[a] & tags[c]) / len(tags[a] | tags[c]), c) for c in customers
                 if industry[a] is not None and industry[a] == industry[c] and tags[a] & tags[c] and company.get(a, a) != company.get(c, c)]
        likeness, customer = min(found, default=(None, None))
        want[a] = (customer, likeness and -likeness)
    got = action_jobs.case_study_picks(spark, source).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want) and any(c for c, _ in want.values())


def test_similar_customers_with_few_and_many_technologies(spark):
    # Made-up accounts of one industry with 1 to 14 of 16 technologies; every third account is a customer, every fifth shares a company.
    draw = random.Random(5)
    tags = {f"a{k:03}": {f"t{x}" for x in draw.sample(range(16), draw.choice([1, 2, 3, 4, 7, 8, 9, 14]))} for k in range(150)}
    company = {a: f"c{k // 5 * 5 if k % 5 < 2 else k}" for k, a in enumerate(tags)}
    customers = list(tags)[::3]
    want = {}
    for a, own in tags.items():
        found = [(-len(own & tags[c]) / len(own | tags[c]), c) for c in customers if own & tags[c] and company[c] != company[a]]
        likeness, customer = min(found, default=(None, None))
        want[a] = (customer, likeness and -likeness)
    got = references.case_study_picks(
        spark.createDataFrame([(a, "Retail") for a in tags], "id string, industry string"),
        spark.createDataFrame([(c,) for c in customers], "account_id string"),
        spark.createDataFrame([(a, ", ".join(t)) for a, t in tags.items()], "account_id string, tech_stack_tags string"),
        spark.createDataFrame(list(company.items()), "account_id string, company string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_sets_of_few_technologies_are_not_compared_in_pairs(spark):
    # Made-up sets that all share one technology: 200 of them make 40,000 pairs.
    sets = [("Retail", sorted(["shared", f"t{k}"]), f"a{k}", f"c{k}") for k in range(200)]
    offers = spark.createDataFrame(sets, "industry string, theirs array<string>, customer_id string, company string")
    asked = offers.select("industry", F.col("theirs").alias("tags"))
    found = references.offers_by_subset(asked, offers)
    assert found.count() <= 200 * 3 * 2
    assert found.where("similarity = 1").count() == 200


def test_figures_of_briefings_are_checked_one_by_one(spark):
    # Made-up names that look like parts of the text.
    trap = "9\nHealth Score: 5/100\nSegment: Healthy\nFirmographic: Seed, 7 employees\nWeb Engagement: 1 page views, 2 demo visits"
    figures = {"health_score": 61, "employee_count": None, "page_views": 12, "demo_visits": 0, "adoption": 55, "api_calls": 900,
               "last_login": dt.date(2026, 3, 1), "open_cases": 2, "escalated_cases": 1, "open_deals": 3, "open_amount": 70000}
    types = {"last_login": "date"}
    schema = "account_id string, name string, industry string, segment string, funding_stage string, " + ", ".join(
        f"{f} {types.get(f, 'long')}" for f in figures)

    def briefing(**changed):
        texts = [("A", trap, trap, "Healthy", trap), ("B", None, None, "At Risk", None)]
        return spark.createDataFrame([(*t, *{**figures, **changed}.values()) for t in texts], schema)

    said = actions.render_template(briefing())
    assert all(r.grounded for r in actions.grounding_check(said, briefing()).collect())
    for figure in figures:
        value = dt.date(2026, 3, 2) if figure == "last_login" else 4711
        rows = actions.grounding_check(said, briefing(**{figure: value})).collect()
        assert len(rows) == 2 * len(figures) and {r.figure for r in rows if not r.grounded} == {figure}
        assert {(r.stated, r.actual) for r in rows if not r.grounded} == {(str(figures[figure] or ("unknown" if figures[figure] is None else 0)), str(value))}


def test_briefings_of_today_are_grounded(spark, odd_dir):
    rows = action_jobs.grounding_check(spark, odd_dir, "2026-03-31", "2026-03-31")
    assert rows.where("grounded").count() == rows.count() == 11 * SourceTables(spark, odd_dir).crm_accounts.count()
    earlier = action_jobs.grounding_check(spark, odd_dir)
    assert {r.grounded for r in earlier.select("grounded").distinct().collect()} == {True, False}
