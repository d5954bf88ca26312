"""The health score kept current from the changes of every table that it reads.

A score comes from ten sums per account. A micro-batch works out what its changed rows
added to them so far and what they add now, and applies the difference, so no source table is
read again. Four snapshot tables hold the state: the newest version of each row, contacts and activity
by e-mail, the date of the current weekly load, and the sums with the score. A difference
is always taken between the state before a batch and the state after it, so a batch that stopped
half-way can run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.attributes import case_flags, deal_flags
from accountlens.operators.links import latest_per_key
from accountlens.operators.scoring import ScoreInputs, as_date, score_rows, with_components
from accountlens.streaming.jobs import run_available
from accountlens.streaming.snapshots import BUCKETS, SnapshotTable, bucket_of, replacing

#: Sums over an account's own cases and deals.
RECORD_SUMS = ("open_cases", "escalated_cases", "probability_sum", "probability_n")
#: Sums over the activity of an account's contacts.
ACTIVITY_SUMS = ("adoption_sum", "adoption_n", "page_views", "views_n", "demo_visits", "demo_n")
SUMS = RECORD_SUMS + ACTIVITY_SUMS

CHANGE_COLUMNS = {"load": "date", "change_id": "long", "account_id": "string", "email": "string", "name": "string",
                  "industry": "string", **{c: "long" for c in SUMS}}


def changed_rows(changes: ScoreInputs, as_of) -> DataFrame:
    """The changes of all tables in one schema, with what each row adds to its account or person."""
    def rows(df: DataFrame, kind: str, key: str, **columns: Column | str) -> DataFrame:
        given = {"change_id": "change_id", **columns}
        values = [(F.col(v) if isinstance(v := given.get(c, F.lit(0 if c in SUMS else None)), str) else v).cast(t).alias(c)
                  for c, t in CHANGE_COLUMNS.items()]
        return df.where(F.col(key).isNotNull()).select(
            F.lit(kind).alias("kind"), F.concat(F.lit(f"{kind}:"), key).alias("key"), *values)

    def known(c: str) -> dict[str, Column]:
        return {"total": F.coalesce(c, F.lit(0)), "count": F.col(c).isNotNull()}

    def of_load(df: DataFrame) -> DataFrame:
        return df.where(F.col("snapshot_date") <= F.lit(as_date(as_of)))

    adoption, views, demos = (known(c) for c in ("feature_adoption_score", "page_views_30d", "demo_page_visits"))
    probability = F.when(F.col("is_open"), F.col("probability"))
    return reduce(DataFrame.unionByName, [
        rows(changes.accounts, "account", "id", account_id="id", name="name", industry="industry"),
        rows(changes.contacts, "contact", "id", account_id="account_id", email="email"),
        rows(case_flags(changes.cases), "case", "id", account_id="account_id", open_cases="is_open",
             escalated_cases="is_escalated"),
        rows(deal_flags(changes.deals), "deal", "id", account_id="account_id",
             probability_sum=F.coalesce(probability, F.lit(0)), probability_n=probability.isNotNull()),
        rows(of_load(changes.usage), "usage", "user_email", load="snapshot_date", email="user_email",
             adoption_sum=adoption["total"], adoption_n=adoption["count"]),
        rows(of_load(changes.web), "web", "user_email", load="snapshot_date", email="user_email",
             page_views=views["total"], views_n=views["count"], demo_visits=demos["total"], demo_n=demos["count"])])


def newest(rows: DataFrame) -> DataFrame:
    """The last change of each row; a weekly load replaces the ones before it."""
    return latest_per_key(rows, F.col("key"), [F.col("load"), F.col("change_id")], "key")


def difference(now: DataFrame | None, before: DataFrame | None, counted: tuple[str, ...]) -> DataFrame | None:
    """Rows of ``now`` as they are and rows of ``before`` with negative numbers, to be added up."""
    if before is None:
        return now
    withdrawn = before.withColumns({c: -F.col(c) for c in counted})
    return withdrawn if now is None else now.unionByName(withdrawn)


def by_person(rows: DataFrame) -> DataFrame:
    """Contacts per e-mail and account, and activity per e-mail and load; what was withdrawn is gone."""
    return (rows.groupBy("email", "account_id", "kind", "load").agg(*[F.sum(c).alias(c) for c in ("n", *ACTIVITY_SUMS)])
            .where(F.col("n") != 0))


def credited(people: DataFrame | None, loads: DataFrame | None) -> DataFrame | None:
    """What the current loads add to each account, through its contacts."""
    if people is None or loads is None:
        return None
    # One row per activity source.
    current = (people.where(F.col("load").isNotNull()).join(F.broadcast(loads), ["kind", "load"], "left_semi")
               .groupBy("email").agg(*[F.sum(c).alias(c) for c in ACTIVITY_SUMS]))
    contacts = people.where(F.col("kind") == "contact").select("email", "account_id", "n")
    return contacts.join(current, "email").select("account_id", *[(F.col("n") * F.col(c)).alias(c) for c in ACTIVITY_SUMS])


def scored(rows: DataFrame) -> DataFrame:
    """Rows of sums added up per account, with the score that they give."""
    sums = rows.groupBy("account_id").agg(F.max("account").alias("account"), *[F.sum(c).alias(c) for c in SUMS])
    return score_rows(with_components(sums), keys=("account_id", "account", *SUMS))


def add_to_scores(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Adds differences to the stored sums and scores only the accounts that they touch."""
    touched = stored.join(fresh.select("account_id"), "account_id", "left_semi")
    return replacing(["account_id"])(stored, scored(touched.unionByName(fresh)))


def stream_health_score(changes: ScoreInputs, as_of, target: str, checkpoint: str, buckets: int = BUCKETS) -> DataFrame:
    """Keep every account's health score at ``as_of`` current from streams of changes.

    Each stream has the columns of its table and ``change_id``, which grows with every change of a
    row. Of a row seen before, the earlier part in the score is withdrawn. A weekly load
    replaces the whole load before it. Changes may come in any order, also before their account. Returns the
    scores of all accounts seen, in the columns of the health score.
    """
    spark = changes.accounts.sparkSession
    rows = SnapshotTable(spark, f"{target}/rows", "bucket", bucket_of("key", buckets))
    people = SnapshotTable(spark, f"{target}/people", "bucket", bucket_of("email", buckets))
    loads = SnapshotTable(spark, f"{target}/loads", "kind")
    scores = SnapshotTable(spark, f"{target}/scores", "bucket", bucket_of("account_id", buckets))

    def later_load(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return stored.unionByName(fresh).groupBy("kind").agg(F.max("load").alias("load"))

    def update(batch: DataFrame, version: int) -> None:
        if scores.has_version(version):
            return
        rows.commit(newest(batch), version, lambda stored, fresh: newest(stored.unionByName(fresh)))
        touched = rows.partitions(version)
        if not touched:
            return
        keys = batch.select("key").distinct()
        now, before = (None if r is None else r.join(keys, "key", "left_semi").withColumn("n", F.lit(1).cast("long"))
                       for r in (rows.read(touched), rows.read(touched, before=version)))
        moved = difference(now, before, ("n", *SUMS))

        persons = moved.where(F.col("email").isNotNull() & ((F.col("kind") != "contact") | F.col("account_id").isNotNull()))
        people.commit(by_person(persons), version, lambda stored, fresh: by_person(stored.unionByName(fresh)))
        dates = batch.where(F.col("load").isNotNull()).groupBy("kind").agg(F.max("load").alias("load"))
        loads.commit(dates, version, later_load)
        new_loads, old_loads = loads.read(), loads.read(before=version)
        same_loads = old_loads is not None and new_loads.exceptAll(old_loads).isEmpty()
        # A new load moves everybody; otherwise only the people of this batch count.
        part = people.partitions(version) if same_loads else None
        new_people, old_people = people.read(part), people.read(part, before=version)
        if same_loads:
            emails = persons.select("email").distinct()
            new_people, old_people = (None if p is None else p.join(emails, "email", "left_semi")
                                      for p in (new_people, old_people))

        account = F.when(F.col("kind") == "account", F.struct("change_id", "name", "industry"))
        changed = moved.where(F.col("account_id").isNotNull() & (F.col("kind") != "contact")).select(
            "account_id", account.alias("account"), *SUMS)
        activity = difference(credited(new_people, new_loads), credited(old_people, old_loads), ACTIVITY_SUMS)
        if activity is not None:
            changed = changed.unionByName(activity, allowMissingColumns=True)
        sums = scored(changed.fillna(0, list(SUMS)))
        moves = reduce(Column.__or__, [F.col(c) != 0 for c in SUMS], F.col("account").isNotNull())
        scores.commit(sums.where(moves), version, add_to_scores)

    all_changes = changed_rows(changes, as_of)
    run_available(all_changes, checkpoint, {"foreach_batch": update})
    state = scores.read()
    if state is None:
        no_rows = spark.createDataFrame([], all_changes.schema)
        state = scored(no_rows.select("account_id", F.struct("change_id", "name", "industry").alias("account"), *SUMS))
    return state.where(F.col("account").isNotNull()).select(
        "account_id", F.col("account.name").alias("account_name"), "account.industry", "product_adoption", "web_engagement",
        "support_health", "deal_momentum", "health_score")
