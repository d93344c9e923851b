"""Tests for atomic writes, staging table cleanup and prefix sums."""

import pytest
from pyspark.sql.functions import col

from tapeline.llm.files import new_file, write_folder_atomically
from tapeline.llm.staging import Scratch, with_prefix_sum
from tapeline.storage import Folder
from tests.llm.corpus import to_sorted_tuples


def test_failed_write_leaves_no_file_and_retry_overwrites(spark, tmp_path):
    def write(staging_dir):
        with pytest.raises(InterruptedError), new_file(staging_dir, "lost") as file:
            file.write(b"half")
            raise InterruptedError
        for content in (b"first", b"second"):
            with new_file(staging_dir, "repeated") as file:
                file.write(content)

    write_folder_atomically(spark, str(tmp_path / "files"), write)
    assert [file.read_bytes() for file in tmp_path.glob("files/[!_]*")] == [b"second"]


def test_failed_folder_write_leaves_no_output(spark, tmp_path):
    def write(staging_dir):
        with new_file(staging_dir, "whole") as file:
            file.write(b"content")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_folder_atomically(spark, str(tmp_path / "files"), write)
    assert list(tmp_path.iterdir()) == []


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file, *_ = scratch.stage(spark.range(3)).inputFiles()
        assert (
            spark.conf.get("spark.checkpoint.dir") in file
            and Folder(spark, file).exists()
        )
    assert not Folder(spark, file).exists()


def test_prefix_sum_accumulates_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = with_prefix_sum(
        spark.range(100).repartition(4), "before", col("id"), ["id"]
    )
    assert to_sorted_tuples(totals) == [(i, sum(range(i))) for i in range(100)]
