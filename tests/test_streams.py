"""Streams resume from their checkpoint and end where their batch forms do."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from accountlens.operators import activity, profiles, scoring
from accountlens.plans import streams
from accountlens.sources.tables import SCHEMAS, SourceTables
from accountlens.streaming import jobs

T0 = dt.datetime(2026, 1, 1, 9, 0, 0, 123456)


def change(cid, account, op, minutes, name="Acme"):
    t = T0 + dt.timedelta(minutes=minutes)
    row = {"change_id": cid, "account_id": account, "op": op, "modstamp": t, "name": name,
           "owner_id": "U1", "received_at": t + dt.timedelta(minutes=1)}
    return tuple(row.get(f.name) for f in SCHEMAS["account_updates"].fields)


def drop_file(spark, folder, rows, table="account_updates"):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def run_upsert(spark, folder, root):
    stream = spark.readStream.schema(SCHEMAS["account_updates"]).option("maxFilesPerTrigger", 1).parquet(folder)
    out = jobs.stream_profile_upsert(stream, f"{root}/table", f"{root}/checkpoint")
    return sorted((r.account_id, r.name, r.change_id) for r in out.collect())


def test_profile_upsert_resumes_and_late_versions_lose(spark, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "job")
    first = [change(1, "A1", "INSERT", 10, "Acme v1"), change(2, "A2", "INSERT", 10),
             change(3, "A1", "UPDATE", 20, "Acme v2")]
    drop_file(spark, feed, first)
    assert run_upsert(spark, feed, root) == [("A1", "Acme v2", 3), ("A2", "Acme", 2)]

    # Arrives after the restart: an older A1 version, a replay, A2 deleted, A3 new.
    second = [change(4, "A1", "UPDATE", 15, "Acme stale"), change(3, "A1", "UPDATE", 20, "Acme v2"),
              change(5, "A2", "DELETE", 30), change(6, "A3", "INSERT", 5)]
    drop_file(spark, feed, second)
    got = run_upsert(spark, feed, root)
    assert got == [("A1", "Acme v2", 3), ("A3", "Acme", 6)]

    batch = profiles.account_profiles(spark.createDataFrame(first + second, SCHEMAS["account_updates"]))
    assert got == sorted((r.account_id, r.name, r.change_id) for r in batch.collect())

    # A run with nothing new changes nothing.
    assert run_upsert(spark, feed, root) == got


def event(eid, minutes, email="ann@acme.example"):
    t = T0 + dt.timedelta(minutes=minutes)
    row = {"event_id": eid, "ts": t, "received_at": t + dt.timedelta(hours=30), "user_email": email,
           "event_type": "api_call", "api_calls": 2}
    return tuple(row.get(f.name) for f in SCHEMAS["usage_events"].fields)


def test_append_keeps_one_row_per_event_across_restarts(spark, tmp_path):
    feed, root = str(tmp_path / "events"), str(tmp_path / "sink")

    def run():
        stream = spark.readStream.schema(SCHEMAS["usage_events"]).parquet(feed)
        out = jobs.stream_append_unique(stream, f"{root}/table", f"{root}/checkpoint")
        return sorted(r.event_id for r in out.collect())

    drop_file(spark, feed, [event(1, 0), event(2, 5), event(2, 5)], "usage_events")
    assert run() == [1, 2]
    # Redeliveries of 1 and 2, out of event-time order, with a new event 3 older than both.
    drop_file(spark, feed, [event(2, 5), event(3, -600), event(1, 0)], "usage_events")
    assert run() == [1, 2, 3]


def page_view(eid, day, hour, email="ann@acme.example", page="demo"):
    t = dt.datetime(2026, 3, day, hour, 0)
    row = {"event_id": eid, "ts": t, "received_at": t + dt.timedelta(minutes=5), "user_email": email,
           "anonymous_id": "anon", "page_type": page, "url": "https://acme.example/x", "session_id": "s1",
           "duration_seconds": 30, "user_agent": "test"}
    return tuple(row.get(f.name) for f in SCHEMAS["web_events"].fields)


def daily_rows(df):
    return sorted(tuple(r) for r in df.select("user_email", "day", *activity.DAILY_COLUMNS).collect())


def test_activity_rollup_rewrites_only_touched_days(spark, tmp_path):
    web_feed, usage_feed, root = str(tmp_path / "web"), str(tmp_path / "usage"), str(tmp_path / "rollup")
    first = [page_view(1, 1, 9), page_view(2, 2, 9, page="product"), page_view(3, 3, 9, email="bo@acme.example")]
    second = [page_view(4, 2, 18), page_view(2, 2, 9, page="product")]   # day 2 again, with a redelivery
    drop_file(spark, web_feed, first, "web_events")
    drop_file(spark, usage_feed, [event(10, 60 * 24)], "usage_events")

    def run():
        web = spark.readStream.schema(SCHEMAS["web_events"]).option("maxFilesPerTrigger", 1).parquet(web_feed)
        usage = spark.readStream.schema(SCHEMAS["usage_events"]).parquet(usage_feed)
        return jobs.stream_activity_rollup(web, usage, f"{root}/table", f"{root}/checkpoint")

    run()
    drop_file(spark, web_feed, second, "web_events")
    got = run()

    web_all = spark.createDataFrame(first + second, SCHEMAS["web_events"])
    usage_all = spark.createDataFrame([event(10, 60 * 24)], SCHEMAS["usage_events"])
    assert daily_rows(got) == daily_rows(activity.daily_person_activity(web_all, usage_all))

    manifest = spark.read.parquet(f"{root}/table/manifest")
    last = manifest.agg(F.max("version")).first()[0]
    assert [r.value for r in manifest.where(F.col("version") == last).collect()] == ["2026-03-02"]


def test_refreshed_scores_follow_changed_accounts_across_a_restart(spark, sf0001, tmp_path):
    tables = SourceTables(spark, sf0001)
    before = scoring.ScoreInputs.from_tables(tables)
    as_of = before.usage.agg(F.max("snapshot_date")).first()[0]
    want = {r.account_id: r.health_score for r in scoring.health_score(before, as_of).collect()}
    some = sorted(want)[:3]
    ids = spark.createDataFrame([(i,) for i in some], "account_id string")
    few = scoring.health_score(before, as_of, only=ids).collect()
    assert {r.account_id: r.health_score for r in few} == {i: want[i] for i in some}

    feed, root = str(tmp_path / "feed"), str(tmp_path / "job")

    def refresh(inputs):
        stream = spark.readStream.schema(SCHEMAS["account_updates"]).parquet(feed)
        out = jobs.refresh_insights(stream, inputs, as_of, f"{root}/table", f"{root}/checkpoint")
        return {r.account_id: r.health_score for r in out.collect()}

    drop_file(spark, feed, [change(1, some[0], "UPDATE", 1)])
    assert refresh(before) == want
    # All cases are gone, but only two of the accounts are reported as changed.
    after = dataclasses.replace(before, cases=before.cases.limit(0))
    fresh = {r.account_id: r.health_score for r in scoring.health_score(after, as_of).collect()}
    changed = [i for i in sorted(want) if fresh[i] != want[i]][:2]
    assert len(changed) == 2
    drop_file(spark, feed, [change(2 + k, i, "UPDATE", 2) for k, i in enumerate([*changed, "no account"])])
    assert refresh(after) == want | {i: fresh[i] for i in changed}


def summaries(spark, source):
    """The person summary as the two batch rollups give it."""
    t = SourceTables(spark, source)
    web = activity.web_rollup(t.web_events, dt.date(2026, 3, 31)).drop("company_domain")
    usage = activity.usage_rollup(t.usage_events, dt.date(2026, 3, 31))
    both = web.join(usage, "user_email", "full").fillna(
        0, ["page_views_30d", "product_pages_viewed", "demo_page_visits", "api_calls_30d", "data_volume_gb"])
    return both


def test_person_summary_equals_the_batch_rollups(spark, odd_dir, tmp_path):
    got = streams.stream_person_summary(spark, odd_dir)
    want = summaries(spark, odd_dir)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_sessions_go_on_over_midnight_batches_and_restarts(spark, tmp_path):
    # Made-up events: Ann's first session has views on two days that arrive in three runs.
    feeds = {name: str(tmp_path / name) for name in ("web_events", "usage_events")}

    def run():
        web, usage = (spark.readStream.schema(SCHEMAS[n]).parquet(f) for n, f in feeds.items())
        out = jobs.stream_person_summary(web, usage, dt.date(2026, 3, 31), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        return {r.user_email: (r.page_views_30d, r.avg_session_minutes, r.api_calls_30d, r.last_visit_date, r.active_users)
                for r in out.collect()}

    def login(eid, email, company):
        row = {"event_id": eid, "ts": T0.replace(month=3, day=5), "received_at": T0, "user_email": email, "event_type": "api_call",
               "api_calls": 5, "account_id_external": company}
        return tuple(row.get(f.name) for f in SCHEMAS["usage_events"].fields)

    drop_file(spark, feeds["web_events"], [page_view(1, 20, 23), page_view(1, 20, 23)], "web_events")
    drop_file(spark, feeds["usage_events"], [login(1, "bob@acme.example", "EXT-1")], "usage_events")
    assert run() == {"ann@acme.example": (1, 0.5, 0, dt.date(2026, 3, 20), None), "bob@acme.example": (0, None, 5, None, 1)}
    drop_file(spark, feeds["web_events"], [page_view(2, 21, 0), page_view(1, 20, 23)], "web_events")
    drop_file(spark, feeds["usage_events"], [login(2, "Ann@acme.example ", "EXT-1")], "usage_events")
    day = dt.date(2026, 3, 21)
    assert run() == {"ann@acme.example": (2, 1.0, 5, day, 2), "bob@acme.example": (0, None, 5, None, 2)}
    # A view from long ago still arrives, and one outside the thirty days changes nothing.
    early = list(page_view(4, 1, 0))
    early[1] = dt.datetime(2026, 1, 5)
    drop_file(spark, feeds["web_events"], [page_view(3, 20, 1), tuple(early)], "web_events")
    assert run()["ann@acme.example"] == (3, 1.5, 5, day, 2)
    assert run()["ann@acme.example"] == (3, 1.5, 5, day, 2)
