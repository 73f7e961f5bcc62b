"""Tests for the time ranges and thresholds of the built-in alerts."""

import pytest

from eventlake.functions.times import DAY, HOUR
from eventlake.plans import live, monitoring
from eventlake.plans.defaults import EXPORT_TIME
from tests.support import action, movement, values, write_data_folder


def test_long_outage_is_reported_from_actual_start(spark, tmp_path):
    first = EXPORT_TIME - 40 * DAY
    last = EXPORT_TIME - 20 * DAY
    data_dir = write_data_folder(
        tmp_path,
        inventory_logs=[
            movement(timestamp=t, ingestion_timestamp=t) for t in (first, last)
        ],
        user_activity=[action(timestamp=last, ingestion_timestamp=EXPORT_TIME - HOUR)],
    )

    def collect_stalls(**options):
        alerts_df = monitoring.alert_stalled_ingestion(spark, data_dir, **options)
        return values(alerts_df, "table_name", "silent_from", "silent_until")

    assert collect_stalls() == [
        ("inventory_logs", first, last),
        ("inventory_logs", last, EXPORT_TIME),
        ("orders", first, EXPORT_TIME),
    ]
    yesterday = EXPORT_TIME - DAY
    assert collect_stalls(start=yesterday) == [
        ("inventory_logs", yesterday, EXPORT_TIME),
        ("orders", yesterday, EXPORT_TIME),
        ("user_activity", yesterday, EXPORT_TIME - HOUR),
    ]


@pytest.mark.parametrize(
    ("alert", "threshold", "breach"),
    [
        (live.alert_error_rate, 1, "n_errors > 1"),
        (live.alert_insert_errors, 1, "n_failed > 1"),
        (monitoring.alert_low_throughput, 5, "n_orders < 5"),
        (monitoring.alert_dlq_backlog, 20, "mean_backlog > 20"),
    ],
)
def test_breach_flag_respects_threshold(spark, shop, alert, threshold, breach):
    alerts_df = alert(spark, shop, threshold=threshold).selectExpr(
        "breach", f"{breach} AS expected"
    )
    assert set(values(alerts_df, "breach", "expected")) == {
        (False, False),
        (True, True),
    }
