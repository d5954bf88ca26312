"""Small hand-made cases of jobs whose other tests compare whole tables."""

import shutil

import pytest

from accountlens.functions import company_key
from accountlens.operators import quality
from accountlens.sources import files
from accountlens.sources.tables import SCHEMAS
from test_identity import frame


@pytest.fixture
def no_accounts(spark, sf0001, tmp_path):
    """The smallest tables with an empty table of accounts."""
    folder = tmp_path / "source"
    shutil.copytree(sf0001, folder, ignore=lambda *_: ["crm_accounts.parquet"])
    spark.createDataFrame([], SCHEMAS["crm_accounts"]).write.parquet(str(folder / "crm_accounts.parquet"))
    return str(folder)


def test_users_see_granted_fields_of_their_own_accounts(spark):
    # Made-up users and accounts.
    accounts = frame(spark, "crm_accounts", [{"id": "A1", "name": "Acme", "owner_id": "U1", "annual_revenue": 5},
                                             {"id": "A2", "owner_id": "U2", "name": "Beta"}, {"id": "A3", "name": "Nobody's"}])
    users = frame(spark, "sales_users", [{"user_id": "U1", "is_active": True, "permitted_fields": ["name", "phone", "secret", "name"]},
                                         {"user_id": "U2", "is_active": False, "permitted_fields": ["name"]},
                                         {"user_id": "U3", "is_active": True, "permitted_fields": ["name"]}])
    want = {("U1", "A1", "name", "Acme"), ("U1", "A1", "phone", None)}
    rows = quality.apply_access(accounts, users).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == 2
    assert quality.apply_access(accounts, users, "U2").collect() == []


def test_csv_without_line_breaks_in_values_is_split_over_tasks(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("id", "concat('a, \"quoted\" value ', id) AS text")
    files.write_csv(rows.coalesce(1), str(tmp_path / "csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = files.read_csv(spark, str(tmp_path / "csv"), rows.schema, multi_line=False)
        assert back.rdd.getNumPartitions() > 4
        assert back.exceptAll(rows).count() == 0 and back.count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_company_keys_ignore_white_space_and_legal_suffixes(spark):
    names = ["Acme Inc", "ACME\t INC", "Acme Inc LLC", "Acme Inc\t", "\nAcme, GmbH ", "acme"]
    keys = spark.createDataFrame([(n,) for n in names], "name string").select(company_key("name"))
    assert {r[0] for r in keys.collect()} == {"acme"}


def test_defects_of_emails_are_counted_per_row(spark):
    # Made-up e-mails, each with the defects it has.
    emails = [None, "", "  ", " ann@x.example", "ANN@x.example", "ann@x.example", "info@x.example", "bob@@x.example", "bob", "cy@x.example"]
    row = quality.email_quality(spark.createDataFrame([(e,) for e in emails], "email string"), "email", "people").first()
    assert row.asDict() == {"table_name": "people", "rows": 10, "nulls": 1, "blank": 2, "padded": 2, "not_lower": 1, "shared": 1,
                            "malformed": 2, "repeated": 3}
    empty = quality.email_quality(spark.createDataFrame([], "email string"), "email", "people").first()
    assert tuple(empty) == ("people", *[0] * 8)
