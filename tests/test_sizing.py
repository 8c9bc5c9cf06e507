"""Test that parallelism scales with input size and that session settings are restored afterwards."""

from __future__ import annotations

import pytest

from starmill.operators.sizing import in_bytes, small_tasks
from starmill.reports.queries import sales_cube
from starmill.sql_specs import load_spec
from tests.comparison import assert_matches_sql

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_parses_spark_size_strings():
    assert list(map(in_bytes, ["-1", "12", "12b", "256k", "64MB", "1g"])) == [
        -1,
        12,
        12,
        2**18,
        2**26,
        2**30,
    ]


def test_partition_count_scales_with_input_and_smaller_split_size_is_preserved(
    spark, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    for row_count, expected_partitions in ((2**22, "20"), (2**23, "40")):
        with small_tasks(spark.range(row_count)):
            assert spark.conf.get(INITIAL_PARTITIONS_KEY) == expected_partitions
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def test_settings_are_restored_after_failure(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    original_conf = spark.conf.getAll
    with pytest.raises(ConnectionError), small_tasks(spark.range(2**22)):
        raise ConnectionError
    assert spark.conf.getAll == original_conf


def test_sales_cube_parallelism_scales_with_input_size(spark, small_dir, most_tasks):
    def run_query() -> None:
        assert_matches_sql(
            sales_cube(spark, small_dir), load_spec("sales_cube"), small_dir
        )

    assert most_tasks(run_query, 3000) > 32
