"""Scores that follow every change equal the score of the tables as they are after all changes."""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from accountlens.operators import scoring
from accountlens.plans import streams
from accountlens.sources.tables import SCHEMAS
from accountlens.streaming.snapshots import SnapshotTable
from test_identity import frame

AS_OF = dt.date(2026, 3, 31)
LOADS = [dt.date(2026, 3, d) for d in (10, 17, 24)] + [dt.date(2026, 4, 7)]
TABLES = ("crm_accounts", "crm_contacts", "web_analytics", "product_usage", "crm_cases", "crm_opportunities")


def changes_of(pick, loads):
    """Made-up changes of a few records, some of which change several times, and whole weekly loads."""
    accounts = [None, "A0", "A1", "A2", "A3"]
    emails = [None, "ann@x.example", "Ann@x.example", "bob@x.example", "cy@x.example", "di@x.example"]
    out = {
        "crm_accounts": [{"id": pick.choice(accounts[1:]), "name": pick.choice("xyz"), "industry": pick.choice([None, "Retail"])} for _ in range(3)],
        "crm_contacts": [{"id": f"C{pick.randrange(9)}", "account_id": pick.choice(accounts), "email": pick.choice(emails)} for _ in range(12)],
        "crm_cases": [{"id": f"S{pick.randrange(9)}", "account_id": pick.choice(accounts),
                       "status": pick.choice([None, "New", "Escalated", "Closed"])} for _ in range(9)],
        "crm_opportunities": [{"id": f"D{pick.randrange(9)}", "account_id": pick.choice(accounts), "probability": pick.choice([None, 10, 80]),
                               "stage_name": pick.choice([None, "Prospecting", "Closed Won"])} for _ in range(9)]}
    people = [(day, e) for day in loads for e in pick.sample(emails[1:], 3)]
    out["web_analytics"] = [{"user_email": e, "snapshot_date": d, "page_views_30d": pick.randrange(900),
                             "demo_page_visits": pick.randrange(4)} for d, e in people]
    out["product_usage"] = [{"user_email": e, "snapshot_date": d, "feature_adoption_score": pick.choice([None, 20, 90])} for d, e in people]
    return out


def test_scores_after_any_mix_of_changes(spark, tmp_path, monkeypatch):
    pick, seen, number = random.Random(9), {table: {} for table in TABLES}, 0
    commit, failures = SnapshotTable.commit, []

    def fail_once(table, rows, version, combine=None):
        if table.root.endswith("scores") and version == 1 and not failures:
            failures.append(version)
            raise RuntimeError("stopped half-way")
        commit(table, rows, version, combine)

    monkeypatch.setattr(SnapshotTable, "commit", fail_once)

    def run():
        return {tuple(r) for r in streams.stream_health_score(spark, f"{tmp_path}/feed", AS_OF, f"{tmp_path}/scores").collect()}

    # The last changes hold rows of an old load, which no longer count.
    for loads in (LOADS[:1], LOADS[1:], LOADS[:1]):
        for table, rows in changes_of(pick, loads).items():
            schema, data = T.StructType([*SCHEMAS[table].fields, T.StructField("change_id", T.LongType())]), []
            for row in rows:
                number += 1
                data.append(tuple({**row, "change_id": number}.get(c) for c in schema.names))
                seen[table][row.get("id") or (row["user_email"], row["snapshot_date"])] = row
            spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed/{table}")
        if loads == LOADS[1:]:
            with pytest.raises(Exception, match="stopped half-way"):
                run()
        inputs = scoring.ScoreInputs(*[frame(spark, table, seen[table].values()) for table in TABLES])
        want = {tuple(r) for r in scoring.health_score(inputs, AS_OF).collect()}
        assert run() == want and len({r[-1] for r in want}) > 1
    assert failures
