"""Numbered e-mail addresses for names that many contacts of an account share."""

from accountlens.operators.attributes import unique_emails


def test_a_common_name_is_numbered_across_ranges(spark):
    accounts = spark.createDataFrame([("A", "https://a.example"), ("B", "b.example")], "id string, website string")
    people = [(f"{i:04}", "A", "Ann", "Lee") for i in range(500)] + [("1", "B", "Ann", "Lee"), ("2", "A", "Bo", "Lee")]
    contacts = spark.createDataFrame(people, "id string, account_id string, first_name string, last_name string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = {r.id: r.generated_email for r in unique_emails(contacts, accounts).collect()}
    finally:
        spark.conf.unset(coalesce)
    want = {f"{i:04}": f"ann.lee{i + 1 if i else ''}@a.example" for i in range(500)}
    assert got == want | {"1": "ann.lee@b.example", "2": "bo.lee@a.example"}
