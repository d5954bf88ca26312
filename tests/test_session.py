"""Shuffle sizing for a given input size, and working folders."""

import pytest

from accountlens.session import ADVISORY_PARTITION_BYTES, remove_folder, shuffle_partitions_for, work_dir


def test_small_inputs_keep_two_waves_of_tasks():
    assert shuffle_partitions_for(10, cores=8) == 16


def test_large_inputs_get_one_partition_per_advisory_size():
    assert shuffle_partitions_for(1000 * ADVISORY_PARTITION_BYTES, cores=8) == 1000
    assert shuffle_partitions_for(1000 * ADVISORY_PARTITION_BYTES + 1, cores=8) == 1001


def test_hundred_terabytes_keep_the_advisory_size():
    assert shuffle_partitions_for(100 * 1024 ** 4, cores=8000) == 409_600


def test_only_own_working_folders_are_removed(spark, tmp_path):
    own = f"{work_dir(spark, 'test')}/part"
    spark.range(3).write.parquet(own)
    remove_folder(spark, own)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(own)
    other = tmp_path / "accountlens" / "kept"
    other.mkdir(parents=True)
    for folder in (str(other), f"{own}/../../.."):
        with pytest.raises(ValueError):
            remove_folder(spark, folder)
    assert other.exists()
