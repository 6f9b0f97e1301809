"""Test that transactions outside every alert's lookback window are pruned before the shuffle without changing features."""

import pytest

from alertrisk.operators import alert_periods
from alertrisk.operators.alert_periods import AlertPeriodBitmap
from alertrisk.operators.alerts import get_valid_alerts
from alertrisk.plans.feature_table import compute_features
from alertrisk.sources.extracts import Extracts
from tests.support import assert_same_rows, sum_plan_metric, write_extracts


def test_old_transactions_are_not_shuffled_but_still_count_as_history(spark, tmp_path):
    """Use synthetic extracts with many old purchases and one on the alert date."""
    days = [*range(100, 300)] * 10 + [370]
    folder = write_extracts(
        tmp_path,
        custinfo=[{"alert_key": 1, "cust_id": "a"}],
        public_alert=[{"alert_key": 1, "date": 370}],
        cdtx=[
            {"cust_id": "a", "date": day, "amt": 5, "load_date": day} for day in days
        ],
    )
    extracts = Extracts(spark, folder)
    features_df = compute_features(extracts)
    assert sum_plan_metric(features_df, "Exchange", "shuffleRecordsWritten") < 20
    assert features_df.select("cdtxAmt_Accum", "cdtxAmt_ADateDiff").collect() == [
        (0, 5)
    ]
    assert_same_rows(
        features_df.toArrow(),
        compute_features(extracts, alerts=get_valid_alerts(extracts)).toArrow(),
        0,
    )


@pytest.mark.parametrize(
    ("look_back", "slots"), [(1, 1000), (5, 1000), (14, 1000), (14, 1), (600, 70)]
)
def test_bitmap_filter_keeps_every_day_in_lookback_window(
    spark, monkeypatch, look_back, slots
):
    monkeypatch.setattr(alert_periods, "MAX_SLOTS", slots)
    cust_id_expr = "nullif(string(id % 40), '0') AS cust_id"
    alerts_df = spark.range(40).selectExpr(cust_id_expr, "int(id * 23 - 400) AS day")
    lookback_days_df = alerts_df.selectExpr(
        "cust_id", f"explode(sequence(day - {look_back}, day)) AS date"
    )
    assert AlertPeriodBitmap.of(alerts_df, look_back).within(
        lookback_days_df, "date"
    ).count() == 40 * (look_back + 1)
