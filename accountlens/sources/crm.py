"""Loading CRM exports: declared schemas, row rules with reasons, parents before children.

A row breaking a rule is quarantined with every reason that applies; a
child row is accepted only under an accepted parent. Parents are written
first and their ids read back from the written table, so the children's
checks never recompute the parents' plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import is_blank


@dataclass(frozen=True)
class ParentCheck:
    """A child column that must name an accepted parent id."""

    column: str
    parent_ids: DataFrame
    reason: str


@dataclass(frozen=True)
class LoadRules:
    """Row rules (reason, condition that marks the row invalid) and parent checks of one table."""

    rules: tuple[tuple[str, Column], ...] = ()
    parents: tuple[ParentCheck, ...] = field(default_factory=tuple)


def check_rows(df: DataFrame, rules: LoadRules) -> DataFrame:
    """Every row with ``reasons``, the array of rules it breaks (empty when it is valid).

    Parent membership is a left join against the distinct accepted parent ids,
    which Spark plans as a broadcast or a sort-merge join by size.
    """
    checked = df
    reasons: list[Column] = [F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in rules.rules]
    for i, p in enumerate(rules.parents):
        flag = f"__known_{i}"
        ids = p.parent_ids.select(F.col("id").alias(f"__ref_{i}")).distinct().withColumn(flag, F.lit(True))
        checked = checked.join(ids, checked[p.column] == ids[f"__ref_{i}"], "left").drop(f"__ref_{i}")
        reasons.append(F.when(F.col(flag).isNull(), F.lit(p.reason)))
    checked = checked.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return checked.drop(*[f"__known_{i}" for i in range(len(rules.parents))])


def crm_rules(table: str, accepted: dict[str, DataFrame]) -> LoadRules:
    """The rejection rules of one CRM export, given the accepted parent tables so far."""
    if table == "crm_accounts":
        return LoadRules((("blank_name", is_blank("name")),))
    if table == "crm_contacts":
        return LoadRules((("blank_last_name", is_blank("last_name")),
                          ("null_account", F.col("account_id").isNull())),
                         (ParentCheck("account_id", accepted["crm_accounts"], "unknown_account"),))
    if table == "crm_opportunities":
        return LoadRules((("blank_name", is_blank("name")),
                          ("null_stage", F.col("stage_name").isNull()),
                          ("null_close_date", F.col("close_date").isNull())),
                         (ParentCheck("account_id", accepted["crm_accounts"], "unknown_account"),))
    if table == "crm_cases":
        return LoadRules((), (ParentCheck("account_id", accepted["crm_accounts"], "unknown_account"),))
    raise ValueError(f"no load rules for {table!r}")


def load_crm(spark: SparkSession, exports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the four CRM exports into ``out_dir/<table>``, partitioned by ``load_status``.

    Each table's checks run once: accepted rows land in
    ``load_status=accepted`` and rejected rows with their reasons in
    ``load_status=quarantined`` of the same write. Returns table_name,
    total_rows, loaded_rows and rejected_rows per table. Rerunning over the
    same input overwrites the same tables with the same rows.
    """
    accepted: dict[str, DataFrame] = {}
    report = []
    for table in ("crm_accounts", "crm_contacts", "crm_opportunities", "crm_cases"):
        checked = check_rows(exports[table], crm_rules(table, accepted))
        status = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
        (checked.withColumn("load_status", status)
         .write.partitionBy("load_status").parquet(f"{out_dir}/{table}"))
        schema = checked.withColumn("load_status", status).schema
        written = spark.read.schema(schema).parquet(f"{out_dir}/{table}")
        accepted[table] = written.where(F.col("load_status") == "accepted").drop("reasons", "load_status")
        quarantined = written.where(F.col("load_status") == "quarantined").drop("load_status")
        report.append((table, accepted[table], quarantined))
    parts = [ok.select(F.lit(True).alias("loaded")).unionByName(bad.select(F.lit(False).alias("loaded")))
             .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("loaded").alias("loaded_rows"),
                  F.count_if(~F.col("loaded")).alias("rejected_rows"))
             .select(F.lit(name).alias("table_name"), "total_rows", "loaded_rows", "rejected_rows")
             for name, ok, bad in report]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
