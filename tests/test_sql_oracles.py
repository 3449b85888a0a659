"""Jobs whose result plain SQL can state, compared with DuckDB."""

from __future__ import annotations

import pytest

from cdclens.plans import counters, scans, texts
from helpers import duck_rows, rows_of

CASES = [
    (counters.daily_message_count, counters.DAILY_MESSAGE_COUNT_SQL),
    (counters.hourly_message_count, counters.HOURLY_MESSAGE_COUNT_SQL),
    (counters.window_cumulative_count, counters.WINDOW_CUMULATIVE_COUNT_SQL),
    (counters.intraday_count_curve, counters.INTRADAY_COUNT_CURVE_SQL),
    (counters.daily_bucket_total, counters.DAILY_BUCKET_TOTAL_SQL),
    (counters.hourly_bucket_total, counters.HOURLY_BUCKET_TOTAL_SQL),
    (counters.intraday_curve_bucket_total, counters.INTRADAY_CURVE_BUCKET_TOTAL_SQL),
    (counters.late_row_flags, counters.LATE_ROW_FLAGS_SQL),
    (counters.late_row_summary, counters.LATE_ROW_SUMMARY_SQL),
    (counters.partition_share_report, counters.PARTITION_SHARE_REPORT_SQL),
    (counters.partition_offset_summary, counters.PARTITION_OFFSET_SUMMARY_SQL),
    (counters.count_reconciliation, counters.COUNT_RECONCILIATION_SQL),
    (counters.counter_cell_store, counters.COUNTER_CELL_STORE_SQL),
    (texts.topic_dump_with_metadata, texts.TOPIC_DUMP_WITH_METADATA_SQL),
    (scans.topic_list_scan, scans.TOPIC_LIST_SCAN_SQL),
    (scans.topic_pattern_scan, scans.TOPIC_PATTERN_SCAN_SQL),
    (scans.offset_start_mode, scans.OFFSET_START_MODE_SQL),
    (scans.timestamp_seek_scan, scans.TIMESTAMP_SEEK_SCAN_SQL),
    (scans.specific_offset_scan, scans.SPECIFIC_OFFSET_SCAN_SQL),
    (scans.single_partition_read, scans.SINGLE_PARTITION_READ_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    df = job(spark, tables)
    assert rows_of(df) == duck_rows(tables, sql, df.columns)


def test_late_flags_in_small_blocks_match_sql(spark, tables):
    from cdclens.operators.counters import late_flags
    from cdclens.sources.log import read_table
    df = late_flags(read_table(spark, tables, "change_log"), block_offsets=7)
    assert rows_of(df) == duck_rows(tables, counters.LATE_ROW_FLAGS_SQL, df.columns)


def test_latest_start_reads_nothing(spark, tables):
    assert scans.offset_start_mode(spark, tables, "latest").count() == 0
