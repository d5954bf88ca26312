"""Snapshot tables skip a micro-batch id they have committed, so a replayed batch changes nothing."""

import datetime as dt

import pytest

from accountlens.streaming.snapshots import SnapshotTable, bucket_of, replacing

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_email string, day date, page_views long")


def rows(df):
    return sorted(tuple(r) for r in df.select("user_email", "day", "page_views").collect())


def test_partitioned_table_replaces_keys_and_ignores_replays(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "daily"), "day")
    run = table.batches(replacing(["user_email", "day"]))
    run(frame(spark, [("a", D1, 1), ("b", D1, 2), ("a", D2, 3)]), 0)
    run(frame(spark, [("a", D1, 5)]), 1)
    run(frame(spark, [("a", D1, 99), ("c", D2, 99)]), 1)   # replay of batch 1 with other rows: skipped
    assert rows(table.read()) == [("a", D1, 5), ("a", D2, 3), ("b", D1, 2)]
    assert rows(table.read([D2.isoformat()])) == [("a", D2, 3)]


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "state"), "bucket", bucket_of("user_email"))
    run = table.batches(replacing(["user_email"]))
    run(frame(spark, [(f"p{i}", D1, i) for i in range(50)]), 0)
    run(frame(spark, [("p7", D2, 70)]), 1)
    run(frame(spark, [("p7", D2, 99)]), 1)
    assert rows(table.read()) == sorted([(f"p{i}", D1, i) for i in range(50) if i != 7] + [("p7", D2, 70)])
    (second,) = (tmp_path / "state" / "data").glob("version=1-*")
    assert len(list(second.glob("bucket=*"))) == 1


def test_a_damaged_manifest_is_an_error(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "state"), "day")
    table.commit(frame(spark, [("a", D1, 1)]), 0)
    for part in (tmp_path / "state" / "manifest").glob("part-*"):
        part.write_bytes(b"no parquet")
    for crc in (tmp_path / "state" / "manifest").glob(".part-*"):
        crc.unlink()
    with pytest.raises(Exception, match="(?i)parquet"):
        table.read()
