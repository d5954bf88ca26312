"""Score jobs: the four components, the health score, its compatible form and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens import DEFAULT_AS_OF
from accountlens.operators import identity, scoring, segments
from accountlens.session import written
from accountlens.sources.tables import SourceTables


def _inputs(spark: SparkSession, source_dir: str) -> scoring.ScoreInputs:
    return scoring.ScoreInputs.from_tables(SourceTables(spark, source_dir))


def product_adoption(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean feature adoption over each account's contacts in the latest usage load; 0 if none."""
    return scoring.account_stats(_inputs(spark, source_dir), as_of).select("account_id", "product_adoption")


def web_engagement_score(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Capped mean page views and demo visits of each account's contacts in the latest web load."""
    return scoring.account_stats(_inputs(spark, source_dir), as_of).select("account_id", "web_engagement")


def support_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 minus 15 per open case and 25 more per escalated case, floored at 0."""
    stats = scoring.account_stats(_inputs(spark, source_dir), DEFAULT_AS_OF)
    return stats.select("account_id", "support_health", "open_cases", "escalated_cases")


def deal_momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recorded probability of each account's open opportunities; 0 if none."""
    return scoring.account_stats(_inputs(spark, source_dir), DEFAULT_AS_OF).select("account_id", "deal_momentum")


def health_score(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The account health score at ``as_of``, one row per account."""
    return scoring.health_score(_inputs(spark, source_dir), as_of)


def score_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The health score and its components per account at every weekly load up to ``as_of``."""
    return scoring.score_history(_inputs(spark, source_dir), as_of)


def health_score_compat(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The health score as the original six-table join computed it (support penalty fanned out)."""
    return scoring.health_score_compat(_inputs(spark, source_dir), as_of)


def unified_health_score(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The health score over unified people, so activity counts whichever of their e-mails it came under."""
    t = SourceTables(spark, source_dir)
    links = written(identity.identity_links(t.crm_contacts, t.web_analytics, t.product_usage), "unified_health_score")
    return scoring.unified_health_score(scoring.ScoreInputs.from_tables(t), links, as_of)


def score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and weekly load, the component that moved the health score most since the previous load."""
    return scoring.score_drivers(_inputs(spark, source_dir))


def strict_facts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score plus the demo visits and open deals the strict segment rules read."""
    stats = scoring.account_stats(_inputs(spark, source_dir), as_of)
    return stats.select("account_id", scoring.round_int(scoring.health_value()).alias("health_score"),
                        "demo_visits", "open_deals")


def assign_segment(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account in one segment by its rounded score."""
    scores = health_score(spark, source_dir, as_of).select("account_id", "health_score")
    return segments.assign_segment(scores)


def segment_members(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Strict segment membership; some accounts fall in no segment."""
    return segments.segment_members(strict_facts(spark, source_dir, as_of))


def segment_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   rules: str = "score") -> DataFrame:
    """Members per segment name under the score or the strict rules, empty segments as 0."""
    if rules == "score":
        members = assign_segment(spark, source_dir, as_of)
    elif rules == "strict":
        members = segment_members(spark, source_dir, as_of)
    else:
        raise ValueError(f"rules must be 'score' or 'strict', not {rules!r}")
    return segments.segment_counts(spark, members)


def preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` health score rows by score descending, then account id."""
    from accountlens.operators.rankings import preview as preview_rows
    return preview_rows(health_score(spark, source_dir), [F.col("health_score").desc(), F.col("account_id")],
                        n, ["account_id", "account_name", "health_score"])
