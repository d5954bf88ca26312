"""Account action jobs: facts, trends, contacts to engage, rankings, actions and briefings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens import DEFAULT_AS_OF
from accountlens.operators import actions, forecast, links, merging, references, scoring, segments
from accountlens.operators.rankings import sample_exact as sample_rows
from accountlens.session import work_dir
from accountlens.sources.tables import SourceTables


#: The load before the last one, whose forecast can be compared with what came.
LAST_FORECAST_LOAD = DEFAULT_AS_OF - dt.timedelta(days=7)


def _inputs(spark: SparkSession, source_dir: str) -> scoring.ScoreInputs:
    return scoring.ScoreInputs.from_tables(SourceTables(spark, source_dir))


def account_facts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-account views, demo visits, adoption, API calls, last login, cases and open pipeline."""
    return actions.account_facts(scoring.account_stats(_inputs(spark, source_dir), as_of))


def metric_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and weekly load: adoption, web engagement, score and user count with changes."""
    return actions.metric_trends(scoring.account_stats_by_load(_inputs(spark, source_dir)))


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose score segment changed between consecutive weekly loads, worse or better."""
    trends = actions.metric_trends(scoring.account_stats_by_load(_inputs(spark, source_dir)))
    return segments.segment_transitions(trends)


def _activity(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return links.contact_activity(t.crm_contacts, scoring.latest_load(t.web_analytics, as_of),
                                  scoring.latest_load(t.product_usage, as_of))


def most_active_contact(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The contact to engage at each account: most API calls, then most page views."""
    return actions.most_active_contact(_activity(spark, source_dir, as_of))


def at_risk_accounts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Ranked At Risk accounts with their four risk signals."""
    return actions.at_risk_accounts(actions.stats_with_changes(_inputs(spark, source_dir), as_of), as_of, k)


def at_risk_review(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Review list of all At Risk accounts: why, how urgent, the next step and whom to contact."""
    contacts = actions.most_active_contact(_activity(spark, source_dir, as_of))
    return actions.at_risk_review(_inputs(spark, source_dir), contacts, as_of)


def at_risk_forecast(spark: SparkSession, source_dir: str, as_of=LAST_FORECAST_LOAD) -> DataFrame:
    """The probability of each account to be At Risk at the weekly load after ``as_of``."""
    return forecast.at_risk_forecast(_inputs(spark, source_dir), as_of)


def revenue_at_risk(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open deal value that hangs on At Risk accounts, per sales user with everyone who reports to them."""
    return actions.revenue_at_risk(scoring.account_stats(_inputs(spark, source_dir), as_of),
                                   SourceTables(spark, source_dir).sales_users)


def upsell_candidates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Ranked Upsell Ready accounts with their readiness evidence."""
    return actions.upsell_candidates(actions.stats_with_changes(_inputs(spark, source_dir), as_of), k)


def next_best_actions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recommended actions per account with their priority."""
    return actions.next_best_actions(actions.stats_with_changes(_inputs(spark, source_dir), as_of))


def account_briefing(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One 360-degree row per account with its contacts and their activity."""
    t = SourceTables(spark, source_dir)
    stats = scoring.account_stats(scoring.ScoreInputs.from_tables(t), as_of)
    firm = links.link_firmographics(t.crm_accounts, t.firmographics)
    return actions.account_briefing(stats, firm, _activity(spark, source_dir, as_of))


def render_briefing(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The briefing template filled for every account, one text per account."""
    return actions.render_template(account_briefing(spark, source_dir, as_of))


def grounding_check(spark: SparkSession, source_dir: str, said_on=DEFAULT_AS_OF - dt.timedelta(days=7), as_of=DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Check every figure in the briefings of ``said_on`` against the data at ``as_of``; the texts are written to ``out_dir``."""
    path = f"{out_dir or work_dir(spark, 'grounding_check')}/texts"
    render_briefing(spark, source_dir, said_on).write.parquet(path)
    return actions.grounding_check(spark.read.parquet(path), account_briefing(spark, source_dir, as_of))


def case_study_picks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every account the most similar successful customer, whose case study sales should send."""
    t = SourceTables(spark, source_dir)
    scores = segments.assign_segment(scoring.health_score(_inputs(spark, source_dir), as_of).select("account_id", "health_score"))
    won = t.crm_opportunities.where(F.col("stage_name") == "Closed Won")
    customers = scores.where(F.col("segment") != "At Risk").join(won, "account_id", "left_semi").select("account_id")
    companies = merging.company_groups(t.crm_accounts).select(F.col("node").alias("account_id"), F.col("label").alias("company"))
    return references.case_study_picks(t.crm_accounts, customers, links.link_firmographics(t.crm_accounts, t.firmographics), companies)


def contacts_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sorted contact ids of each account that has contacts."""
    t = SourceTables(spark, source_dir)
    acc = t.crm_accounts.select(F.col("id").alias("account_id"))
    ids = (t.crm_contacts.join(acc, "account_id", "left_semi").groupBy("account_id")
           .agg(F.sort_array(F.collect_list("id")).alias("contact_ids")))
    return ids.select("account_id", "contact_ids", F.size("contact_ids").cast("long").alias("n_contacts"))


def sample_exact(spark: SparkSession, source_dir: str, k: int = 18, seed: int = 42,
                 invert: bool = False) -> DataFrame:
    """Exactly ``k`` accounts taken, or dropped, in repeatable hash order."""
    acc = SourceTables(spark, source_dir).crm_accounts.select(F.col("id").alias("account_id"))
    return sample_rows(acc, k, "account_id", seed, invert).select("account_id", "u")
