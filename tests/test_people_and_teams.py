"""Teams, visitors, identity rules, merged accounts and scores over people, against plain loops over the same rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accountlens.operators import actions, identity, visitors
from accountlens.operators.graph import reachable
from accountlens.plans import identity as identity_jobs
from accountlens.plans import links, pipelines, reference_sql, scoring
from accountlens.sources.tables import SourceTables, read_table
from reference import duckdb_rows
from test_identity import frame


def merged_groups(n, same):
    """Smallest member of each item's group, items joined transitively where ``same`` holds."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if same(i, j) and label[i] != label[j]:
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    return [min(k for k in range(n) if label[k] == x) for x in label]


def test_teams_with_a_loop_and_a_long_chain(spark):
    # Made-up users: a chain of 150, three who manage each other with one below, one under nobody known.
    manager = {f"c{k}": f"c{k + 1}" for k in range(149)} | {"c149": None}
    manager |= {"x": "y", "y": "z", "z": "x", "w": "x", "v": "left the company", "u": "u"}
    pick = random.Random(1)
    owners = [*pick.choices(list(manager), k=300), None, "nobody", "x", "w"]
    stats = [(f"a{k}", o, float(pick.choice((0, 90))), 90.0, 100, 50.0, pick.randint(0, 3), pick.randint(0, 99))
             for k, o in enumerate(owners)]
    frame_ = spark.createDataFrame(stats, "account_id string, owner_id string, product_adoption double, web_engagement double, "
                                          "support_health int, deal_momentum double, open_deals long, open_amount long")
    users = frame(spark, "sales_users", [{"user_id": u, "manager_id": m} for u, m in manager.items()])
    got = {r.user_id: tuple(r)[1:] for r in actions.revenue_at_risk(frame_, users).collect()}

    teams = defaultdict(set)
    for user in manager:
        above = user
        while above in manager and user not in teams[above]:
            teams[above].add(user)
            above = manager[above]
    teams["unassigned"] = {None, "nobody"}
    want = {}
    for user, team in teams.items():
        if user is not None and (user in manager or user == "unassigned"):
            own = [s for s in stats if s[1] in team]
            # 0.2 * (90 + 100 + 50) + 0.4 * 0 is 48, so only the lower half of a second scale is At Risk.
            risk = [s for s in own if 0.4 * s[2] + 48 < 40]
            want[user] = (len(own), len(risk), sum(s[6] for s in own), sum(s[7] for s in own),
                          sum(s[6] for s in risk), sum(s[7] for s in risk))
    assert got == want


def test_at_risk_part_of_a_team(spark):
    stats = spark.createDataFrame(
        [("a", "u", 10.0, 0.0, 100, 0.0, 2, 30), ("b", "u", 90.0, 90.0, 100, 50.0, 1, 7)],
        "account_id string, owner_id string, product_adoption double, web_engagement double, support_health int, "
        "deal_momentum double, open_deals long, open_amount long")
    users = frame(spark, "sales_users", [{"user_id": "u"}])
    got = {tuple(r) for r in actions.revenue_at_risk(stats, users).collect()}
    assert got == {("u", 2, 1, 3, 37, 2, 30), ("unassigned", 0, 0, 0, 0, 0, 0)}


def test_reachable_in_random_graphs(spark):
    pick = random.Random(4)
    edges = {(pick.randrange(25), pick.randrange(25)) for _ in range(30)}
    want = set()
    for start in range(25):
        todo = [start]
        while todo:
            node = todo.pop()
            if (start, node) not in want:
                want.add((start, node))
                todo += [b for a, b in edges if a == node]
    got = reachable(spark.range(25).toDF("node"), spark.createDataFrame(list(edges), "node long, above long")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_anonymous_views_go_to_the_person_seen_before_or_after(spark):
    # Made-up events: few visitors, ties in time, copies, and a browser that is shared.
    pick = random.Random(2)
    start = dt.datetime(2026, 1, 1)
    rows = [{"event_id": k, "anonymous_id": pick.choice("abcdefgh"), "page_type": "home",
             "ts": start + dt.timedelta(minutes=10 * pick.randint(0, 60 * (1 + 20 * (k % 3)))),
             "user_email": pick.choice([None, None, None, "", "  ", " Ann@x.example", "bob@x.example "])} for k in range(400)]
    rows += [{"event_id": 1000 + k, "anonymous_id": "nobody", "ts": start} for k in range(3)]
    events = frame(spark, "web_events", rows + rows[:50])
    got = {r.event_id: tuple(r)[1:] for r in visitors.stitch_visitors(events).collect()}

    want, browsers = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["ts"], r["event_id"])):
        browsers[r["anonymous_id"]].append((r, (r.get("user_email") or "").strip().lower() or None))
    for browser, seen in browsers.items():
        for k, (r, person) in enumerate(seen):
            earlier = next((p for _, p in reversed(seen[:k]) if p), None)
            later = next((p for _, p in seen[k:] if p), None)
            match = "own" if person else "earlier" if earlier else "later" if later else "none"
            want[r["event_id"]] = (browser, r["ts"], person or earlier or later, match)
    assert got == want and {m for *_, m in want.values()} == {"own", "earlier", "later", "none"}


RULESETS = [[["email"], ["phone", "last_name"]], [["last_name", "first_name", "account_id"]], [["email", "last_name"], ["phone"]],
            [["phone", "email", "phone"]], []]


@pytest.mark.parametrize("rules", RULESETS, ids=str)
def test_rules_that_combine_identifiers(spark, rules):
    # Made-up people who share some of their details.
    pick = random.Random(3)
    emails = [None, "", "info@a.example", "Ann@a.example", "ann@a.example ", "bob@a.example", "cy@b.example", "di@b.example"]
    contacts = [{"id": f"C{k:02}", "email": pick.choice(emails), "alternate_email": pick.choice(emails),
                 "phone": pick.choice([None, "-", "+1 (650) 555-0100", "650 555 0100", "16505550100", "555-0199", "1"]),
                 "first_name": pick.choice([None, " ", "Ann", "ANN ", "Bob"]), "last_name": pick.choice(["Li", "li ", "Wu"]),
                 "account_id": pick.choice([None, "A1", "a1"])} for k in range(40)]
    active = [{"user_email": e} for e in ("ANN@a.example", "di@b.example", "eve@c.example", "info@a.example", " ")]

    def values(c):
        mail = {(c.get(f) or "").strip().lower() for f in ("email", "alternate_email", "user_email")} - {"", "info@a.example"}
        digits = "".join(x for x in c.get("phone") or "" if x.isdigit())
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        return {"email": mail, "phone": {digits} - {""}, "account_id": {c.get("account_id")} - {None},
                **{f: {(c.get(f) or "").strip().lower()} - {""} for f in ("first_name", "last_name")}}

    parties = [("crm", c["id"], values(c)) for c in contacts]
    parties += [(s, e["user_email"].strip().lower(), values(e)) for s in ("web", "product") for e in active if e["user_email"].strip()]
    parties.sort(key=lambda p: f"{p[0]}:{p[1]}")
    label = merged_groups(len(parties), lambda i, j: any(
        all(parties[i][2][x] & parties[j][2][x] for x in rule) for rule in rules))
    sizes = Counter(label)
    want = {(s, p, "{}:{}".format(*parties[g][:2]), sizes[g]) for (s, p, _), g in zip(parties, label)}
    got = identity.resolve_ruleset(frame(spark, "crm_contacts", contacts), frame(spark, "web_analytics", active),
                                   frame(spark, "product_usage", active), rules).collect()
    # A contact with two e-mails matches a combined rule with each of them; sharing any one value is the same.
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_e_mail_rule_alone_equals_identity_resolution(spark, sf0001):
    got = identity_jobs.resolve_ruleset(spark, sf0001, [["email"]]).select("source", "party_id", "unified_id")
    assert {tuple(r) for r in got.collect()} == set(duckdb_rows(sf0001, reference_sql("identity_resolution"))[1])


@pytest.mark.parametrize("rules", [[[]], [["email"], ["fax"]]])
def test_unknown_identifiers_and_empty_rules_are_errors(spark, sf0001, rules):
    with pytest.raises(ValueError):
        identity_jobs.resolve_ruleset(spark, sf0001, rules)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_merged_accounts(spark, request, tmp_path, folder):
    source, out = request.getfixturevalue(folder), str(tmp_path / "merged")
    got = {r.account_id: tuple(r)[1:] for r in pipelines.merge_accounts(spark, source, out).collect()}
    group = {a: g for a, g, _ in duckdb_rows(source, reference_sql("duplicate_accounts"))[1]}
    t, companies = SourceTables(spark, source), defaultdict(list)
    for r in t.crm_accounts.collect():
        companies[group.get(r.id, r.id)].append(r)
    counts = [Counter(group.get(r.account_id, r.account_id) for r in t.get(table).collect())
              for table in ("crm_contacts", "crm_opportunities", "crm_cases")]
    want = {}
    for company, rows in companies.items():
        rows.sort(key=lambda r: r.id)
        rows.sort(key=lambda r: r.last_modified_date, reverse=True)
        fields = ("name", "website", "industry", "number_of_employees", "annual_revenue", "phone", "owner_id")
        want[company] = (*[next((r[f] for r in rows if r[f] is not None), None) for f in fields], len(rows),
                         *[c[company] for c in counts])
    assert got == want and any(v[7] > 1 for v in want.values())
    # Every child is kept, and there is nothing left to merge.
    for table in ("crm_contacts", "crm_opportunities", "crm_cases"):
        assert read_table(spark, out, table).count() == t.get(table).count()
    again = {r.account_id: tuple(r)[1:] for r in pipelines.merge_accounts(spark, out).collect()}
    assert again == {a: (*v[:7], 1, *v[8:]) for a, v in want.items()}
    assert links.duplicate_accounts(spark, out).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_score_over_people(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = SourceTables(spark, source)
    person = {(s, p): u for s, p, u in duckdb_rows(source, reference_sql("identity_resolution"))[1]}
    people = defaultdict(set)
    for c in t.crm_contacts.collect():
        if c.account_id is not None:
            people[c.account_id].add(person["crm", c.id])

    def latest(table, name):
        rows = {r.user_email: r for r in table.where(F.col("snapshot_date") == table.agg(F.max("snapshot_date")).first()[0]).collect()
                if r.user_email is not None}
        return [(person.get((name, e.strip(" ").lower())), r) for e, r in rows.items()]

    def mean(values):
        known = [v for v in values if v is not None]
        return sum(known) / len(known) if known else 0

    usage, web = latest(t.product_usage, "product"), latest(t.web_analytics, "web")
    plain = {r.account_id: r for r in scoring.health_score(spark, source).collect()}
    rows = scoring.unified_health_score(spark, source).collect()
    assert len(rows) == t.crm_accounts.count()
    for r in rows:
        own = people[r.account_id]
        adoption = mean(u.feature_adoption_score for p, u in usage if p in own)
        seen = [w for p, w in web if p in own]
        engagement = (50 * min(mean(w.page_views_30d for w in seen) / 500, 1)
                      + 50 * min(mean(w.demo_page_visits for w in seen) / 3, 1))
        assert r.people == len(own)
        assert abs(r.product_adoption - adoption) <= 0.500001 and abs(r.web_engagement - engagement) <= 0.500001
        same = plain[r.account_id]
        assert (r.support_health, r.account_name, r.industry) == (same.support_health, same.account_name, same.industry)
        assert abs(r.health_score - 0.4 * adoption - 0.2 * engagement - 0.2 * r.support_health - 0.2 * r.deal_momentum) <= 0.61
