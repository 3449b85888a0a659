"""Plan shape and layout independence."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cdclens.plans import counters, decoding, reports, texts
from helpers import rows_of
PYTHON_DECODING = [decoding.change_record_decode, decoding.decode_health_report,
                   decoding.daily_inserted_orders, decoding.message_key_decode,
                   reports.extractor_lag_by_day, reports.column_change_summary]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PYTHON_DECODING, ids=lambda j: j.__name__)
def test_python_only_in_the_decoder(spark, job):
    plan = plan_of(job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partition_filter_reaches_the_scan(spark):
    plan = plan_of(decoding.daily_inserted_orders(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(partition), EqualTo(topic,ogg.ord.trade)," \
           " EqualTo(partition,31)]" in plan


def test_layout_changes_nothing(spark, tables, scratch):
    """The same rows in shuffled order, split over several files, give the
    same results."""
    data = pq.read_table(f"{tables}/change_log.parquet")
    order = sorted(range(data.num_rows), key=lambda i: (i * 7919) % data.num_rows)
    shuffled = data.take(order)
    folder = f"{scratch}/change_log.parquet"
    os.makedirs(folder)
    n = shuffled.num_rows
    for i in range(5):
        pq.write_table(shuffled.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5), f"{folder}/part-{i}.parquet")
    for job in (counters.daily_message_count, counters.window_cumulative_count,
                counters.late_row_flags, decoding.decode_health_report):
        assert rows_of(job(spark, scratch)) == rows_of(job(spark, tables)), job.__name__


def test_delay_sweep_gathers_only_partial_counts(spark):
    """The sweep's one global aggregate brings a row of partial counts per
    task to one place, never raw rows."""
    plan = plan_of(reports.watermark_delay_sweep(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"))
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) == 1
    assert "Python" not in plan and "MapInArrow" not in plan
