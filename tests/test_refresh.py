from alertrisk.operators import joins
from alertrisk.plans import refresh
from alertrisk.plans.feature_table import compute_features
from alertrisk.sources.extracts import Extracts
from tests.support import assert_same_rows, get_executed_plan


def test_refresh_filters_customers_before_shuffle_even_above_broadcast_limit(
    spark, odd_dir, tmp_path, monkeypatch
):
    plans, original_diff = [], refresh._differences
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(refresh, "CUSTOMER_SLOTS", 5)
    monkeypatch.setattr(
        refresh,
        "_differences",
        lambda *args: plans.append(get_executed_plan(args[0])) or original_diff(*args),
    )
    table = refresh.store_features_as_of(spark, odd_dir, str(tmp_path), cut=365)
    refresh.refresh_features(spark, odd_dir, str(tmp_path), since=365)
    semi_joins = [line for line in plans[0].splitlines() if "LeftSemi" in line]
    assert len(semi_joins) == 4 and all(
        "BroadcastHashJoin" in line for line in semi_joins
    )
    assert_same_rows(
        table.read().toArrow(), compute_features(Extracts(spark, odd_dir)).toArrow()
    )
