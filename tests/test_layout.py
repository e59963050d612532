"""Tests for table layout jobs whose results partly depend on the physical file layout."""

from collections import Counter

from cabstand.plans.layout import duckdb_sql, queries
from tests.support import assert_matches_sql


def test_layouts_return_same_results_and_partitioning_reduces_bytes_scanned(
    spark, data_dir, duck
):
    report_df = queries.layout_study(spark, data_dir)
    assert_matches_sql(
        report_df.drop("june_bytes", "trips_bytes"), duck, duckdb_sql.LAYOUT_RESULTS_SQL
    )
    unpartitioned, partitioned, clustered = report_df.collect()
    assert 0 < partitioned.june_bytes < unpartitioned.june_bytes / 2
    assert (
        0 < clustered.trips_bytes <= partitioned.trips_bytes < unpartitioned.trips_bytes
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, data_dir, duck):
    report_df = queries.compact_partitions(spark, data_dir)
    assert_matches_sql(
        report_df.drop("files_before", "files_after"),
        duck,
        duckdb_sql.MONTHLY_CONTENTS_SQL,
    )
    partitions = report_df.collect()
    assert all(1 <= row.files_after <= row.files_before for row in partitions)
    assert any(row.files_after < row.files_before for row in partitions)


def test_preview_returns_subset_of_table_rows(spark, data_dir, duck):
    preview_counts = Counter(
        map(tuple, queries.preview_trips(spark, data_dir).collect())
    )
    assert preview_counts.total() == 100
    assert preview_counts <= Counter(
        duck.sql("SELECT * EXCLUDE (file_month) FROM yellow_tripdata").fetchall()
    )
