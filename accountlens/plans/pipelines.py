"""End-to-end jobs that write their outputs: identity, score snapshots, segments, action tables, metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens import DEFAULT_AS_OF
from accountlens.operators import erasure, identity, merging, metrics, model, scoring, segments
from accountlens.plans import actions as action_jobs
from accountlens.plans.identity import identity_links
from accountlens.session import work_dir, written
from accountlens.sources.tables import SourceTables, read_table, table_path


def identity_resolution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Resolve people across sources; write links, unified profiles and the match report; return the links."""
    out_dir = out_dir or work_dir(spark, "identity_resolution")
    t = SourceTables(spark, source_dir)
    identity_links(spark, source_dir).write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")
    profiles = identity.unified_profiles(links, t.crm_contacts, scoring.latest_load(t.product_usage, as_of),
                                         scoring.latest_load(t.web_analytics, as_of))
    profiles.write.parquet(f"{out_dir}/profiles")
    identity.match_report(links).coalesce(1).write.parquet(f"{out_dir}/match_report")
    return links.select("source", "party_id", "unified_id")


def merge_accounts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts entered more than once and move their contacts, deals and cases; return the merged records.

    Writes ``crosswalk`` (every account id with the surviving one) and the four CRM tables, in which
    every job can read them again, to ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "merge_accounts")
    t = SourceTables(spark, source_dir)
    merging.company_groups(t.crm_accounts).select(
        F.col("node").alias("account_id"), F.col("label").alias("surviving_id")).write.parquet(f"{out_dir}/crosswalk")
    crosswalk = spark.read.parquet(f"{out_dir}/crosswalk")
    merging.merge_accounts(t.crm_accounts, crosswalk).write.parquet(table_path(out_dir, "crm_accounts"))
    merged = spark.read.parquet(table_path(out_dir, "crm_accounts")).withColumnRenamed("id", "account_id")
    children = {"contacts": "crm_contacts", "opportunities": "crm_opportunities", "cases": "crm_cases"}
    for name, table in children.items():
        merging.move_to_survivors(t.get(table), crosswalk).write.parquet(table_path(out_dir, table))
        counts = read_table(spark, out_dir, table).groupBy("account_id").agg(F.count(F.lit(1)).alias(name))
        merged = merged.join(counts, "account_id", "left")
    return merged.select("account_id", "name", "website", "industry", "number_of_employees", "annual_revenue", "phone",
                         "owner_id", "merged", *[F.coalesce(c, F.lit(0)).alias(c) for c in children])


def erase_persons(spark: SparkSession, source_dir: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write all tables about people without the persons behind the contacts in ``requests`` (with ``id``).

    A person goes with all their contacts, e-mails and anonymous visits; their cases stay without a contact. The result counts
    the rows per table: all, removed, and cleared of a contact.
    """
    out_dir = out_dir or work_dir(spark, "erase_persons")
    t = SourceTables(spark, source_dir)
    parties = written(erasure.parties_of(identity_links(spark, source_dir), requests), "erased_parties")
    ids = parties.where(F.col("source") == "crm").select(F.col("party_id").alias("id"))
    emails = written(erasure.emails_of(parties, t.crm_contacts), "erased_emails")
    kept = {"crm_contacts": t.crm_contacts.join(ids, "id", "left_anti"),
            "crm_cases": erasure.without_contacts(t.crm_cases, ids),
            "web_events": erasure.without_visits(t.web_events, emails),
            **{name: erasure.without_people(t.get(name), emails) for name in ("web_analytics", "product_usage", "usage_events")}}
    named = t.crm_cases.join(ids.withColumnRenamed("id", "contact_id"), "contact_id", "left_semi")
    counts = []
    for name, rows in kept.items():
        rows.write.parquet(table_path(out_dir, name))
        left = read_table(spark, out_dir, name)
        parts = {"total_rows": t.get(name), "left": left, "cleared_rows": named if name == "crm_cases" else named.limit(0)}
        counts += [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(part).alias("part"), "n")
                   for part, df in parts.items()]
    by_table = reduce(DataFrame.unionByName, counts).groupBy("table_name").pivot("part", ["total_rows", "left", "cleared_rows"])
    return by_table.agg(F.first("n")).select(
        "table_name", "total_rows", (F.col("total_rows") - F.col("left")).alias("removed_rows"), "cleared_rows")


def write_score_snapshot(scores: DataFrame, path: str) -> None:
    """Write score rows partitioned by ``as_of``, replacing only the snapshots being written."""
    (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(path))


def health_score_insight(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Compute the health score at ``as_of`` and store it as a dated snapshot; return that snapshot."""
    out_dir = out_dir or work_dir(spark, "health_score_insight")
    as_of = scoring.as_date(as_of)
    scores = scoring.health_score(scoring.ScoreInputs.from_tables(SourceTables(spark, source_dir)), as_of)
    dated = scores.withColumn("as_of", F.lit(as_of))
    write_score_snapshot(dated, f"{out_dir}/health_score")
    snap = spark.read.schema(dated.schema).parquet(f"{out_dir}/health_score").where(F.col("as_of") == F.lit(as_of))
    return snap.select("account_id", "account_name", "industry", "product_adoption", "web_engagement",
                       "support_health", "deal_momentum", "health_score", "as_of")


def segment_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Assign score segments, write membership and the per-segment counts; return membership."""
    out_dir = out_dir or work_dir(spark, "segment_build")
    scores = scoring.health_score(scoring.ScoreInputs.from_tables(SourceTables(spark, source_dir)), as_of)
    members = segments.assign_segment(scores.select("account_id", "health_score"))
    members.write.parquet(f"{out_dir}/membership")
    written = spark.read.parquet(f"{out_dir}/membership")
    segments.segment_counts(spark, written).coalesce(1).write.parquet(f"{out_dir}/counts")
    return written.select("account_id", "health_score", "segment")


def account_agent_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10,
                          out_dir: str | None = None) -> DataFrame:
    """Write the four account action tables for all accounts and report rows per table."""
    out_dir = out_dir or work_dir(spark, "account_agent_refresh")
    outputs = {
        "account_briefing": action_jobs.account_briefing(spark, source_dir, as_of),
        "at_risk_accounts": action_jobs.at_risk_accounts(spark, source_dir, as_of, k),
        "upsell_candidates": action_jobs.upsell_candidates(spark, source_dir, as_of, k),
        "next_best_actions": action_jobs.next_best_actions(spark, source_dir, as_of),
    }
    parts = []
    for name, df in outputs.items():
        df.write.parquet(f"{out_dir}/{name}")
        parts.append(spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(name).alias("output_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calculated_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pipeline metrics per industry from the account and sales-order models.

    Aggregates: accounts, deals, open pipeline value, won and lost deals;
    formulas: win rate over closed deals and mean open deal value.
    """
    t = SourceTables(spark, source_dir)
    accounts = model.model_rows(model.MODEL_SPECS["account"], t.crm_accounts, "crm_accounts")
    orders = model.model_rows(model.MODEL_SPECS["sales_order"], t.crm_opportunities, "crm_opportunities")
    rows = accounts.select("account_id", "industry").join(
        orders.select("account_id", "order_id", "stage", "amount"), "account_id", "left")
    return metrics.calculated_insight(
        rows, ["industry"],
        {"accounts": "count(DISTINCT account_id)",
         "deals": "count(order_id)",
         "open_deals": "count_if(stage IS NOT NULL AND stage NOT IN ('Closed Won', 'Closed Lost'))",
         "open_pipeline": "coalesce(sum(CASE WHEN stage NOT IN ('Closed Won', 'Closed Lost') THEN amount END), 0)",
         "won": "count_if(stage = 'Closed Won')",
         "lost": "count_if(stage = 'Closed Lost')"},
        {"win_rate": "try_divide(won, won + lost)",
         "mean_open_deal": "try_divide(open_pipeline, open_deals)"})
