from decimal import Decimal

import numpy as np
import pytest

from alertrisk.functions.expressions import with_sql_columns
from alertrisk.operators import customer_tasks, joins
from alertrisk.operators.alerts import (
    get_conflicting_alerts,
    resolve_alerts,
    get_unresolved_alerts,
    get_valid_alerts,
)
from alertrisk.operators.customer_tasks import CustomerPartitioner
from alertrisk.operators.customers import customer_history, build_statement_features
from alertrisk.operators.daily import CARDS, compute_daily_totals, make_deposit_source
from alertrisk.operators.feature_sets import (
    FEATURE_SETS,
    select_features,
    get_feature_names,
    group_features,
    to_vectors,
)
from alertrisk.operators.features import FeatureSettings, build_features
from alertrisk.operators.rolling import with_baselines
from alertrisk.plans.feature_table import compute_features, run_feature_table
from alertrisk.plans.refresh import refresh_features, store_features_as_of
from alertrisk.queries.features import (
    ALERT_FEATURES_SQL,
    CUSTOMER_DAY_PANEL_SQL,
    FEATURE_NAMES,
    alert_features,
    customer_day_panel,
)
from alertrisk.queries.transactions import deposit_rolling
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    run_sql,
    write_extracts,
)

SPEND_BY_DAY = {0: 10, 1: 20, 4: 40, 9: 70, 20: 5}
TABLES = {
    "custinfo": [
        {"alert_key": key, "cust_id": customer}
        for key, customer in enumerate("aabbcaef", 1)
    ],
    "train_alert": [
        {"alert_key": key, "date": day}
        for key, day in {1: 5, 2: 5, 3: 5, 4: 5, 6: 9, 7: 3}.items()
    ],
    "train_answer": [
        {"alert_key": key, "sar_flag": flag}
        for key, flag in {1: 0, 2: 0, 3: 0, 4: 1, 6: 1}.items()
    ],
    "public_alert": [{"alert_key": 5, "date": 370}, {"alert_key": 6, "date": 371}],
    "cdtx": [
        *(
            {"cust_id": "a", "date": day, "amt": amount, "load_date": day}
            for day, amount in SPEND_BY_DAY.items()
        ),
        {
            "cust_id": "z",
            "date": 1,
            "cur_type": 47,
            "country": 130,
            "amt": 100,
            "load_date": 1,
        },
        {"cust_id": "z", "date": 1, "country": 130, "amt": 50, "load_date": 1},
        {"cust_id": "z", "date": 1, "cur_type": 47, "country": 130, "load_date": 1},
    ],
    "dp": [
        {
            "cust_id": "a",
            "tx_date": 9,
            "debit_credit": "DB",
            "tx_amt": 2,
            "exchg_rate": 30.5,
            "load_date": 9,
        }
    ],
    "ccba": [
        {"cust_id": "a", "byymm": month, "lupay": amount}
        for month, amount in {0: 0, 30: 100, 61: None, 91: 300}.items()
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Extracts(spark, folder)


def test_alerts_are_deduplicated_per_customer_day_when_labels_agree(tables):
    valid_alerts = frame(get_valid_alerts(tables))[["alert_key", "day", "sar_flag"]]
    assert valid_alerts.values.tolist() == [[1, 5, 0], [5, 370, 2], [6, 9, 1]]
    assert frame(get_conflicting_alerts(resolve_alerts(tables))).alert_key.tolist() == [
        3,
        4,
    ]
    assert frame(get_unresolved_alerts(resolve_alerts(tables))).reason.tolist() == [
        "no_label",
        "no_day,no_label",
    ]


def test_missing_codes_are_foreign_and_empty_segments_are_null(tables):
    totals = compute_daily_totals(tables["cdtx"], CARDS).where("cust_id = 'z'").first()
    assert totals[2:] == (150, 3, 100, 2, 50, 1, 150, 3, None, None)


def test_max_decimal_amounts_sum_exactly(spark, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    transactions_df = Extracts(
        spark,
        write_extracts(
            tmp_path, cdtx=[{"cust_id": "a", "date": 0, "amt": max_amount}] * 30
        ),
    )["cdtx"]
    assert (
        compute_daily_totals(transactions_df, CARDS).first().cdtxAmt_ADate
        == 30 * max_amount
    )


@pytest.mark.parametrize("huge", ["999999999999.99", "9999999999999999.99"])
def test_large_amount_and_its_reversal_cancel_in_baselines(spark, tmp_path, huge):
    amounts = enumerate([huge, "0.07", f"-{huge}", "0.01"])
    folder = write_extracts(
        tmp_path,
        custinfo=[{"alert_key": 1, "cust_id": "a"}],
        public_alert=[{"alert_key": 1, "date": 3}],
        dp=[
            {"cust_id": "a", "tx_date": day, "tx_amt": amount, "load_date": day}
            for day, amount in amounts
        ],
    )
    for query, names in (
        (alert_features, FEATURE_NAMES),
        (deposit_rolling, [n for n in FEATURE_NAMES if n.startswith("dp")]),
    ):
        features = dict(
            zip(
                names,
                query(spark, folder).where("day = 3").first().features,
                strict=True,
            )
        )
        actual = [
            features[f"dpAmt_{suffix}"]
            for suffix in ("Accum", "AccumDiff", "ADateDiff")
        ]
        assert actual == pytest.approx([0.07 / 3, 0.07 / 3, -0.04 / 3], abs=1e-12)


def test_deposit_source_applies_fx_and_debit_code_options(tables):
    assert (
        compute_daily_totals(tables["dp"], make_deposit_source(convert_fx=True))
        .first()
        .dpAmtDB_ADate
        == 61
    )
    assert (
        compute_daily_totals(tables["dp"], make_deposit_source(debit_code="CB"))
        .first()
        .dpAmtDB_ADate
        is None
    )


def test_baselines_include_inactive_days_only_after_first_transaction(tables):
    baselines = frame(
        with_baselines(
            compute_daily_totals(tables["cdtx"].where("cust_id = 'a'"), CARDS)
        ),
        "day",
    )
    np.testing.assert_allclose(baselines.cdtxAmt_Accum, [np.nan, 10, 7.5, 40 / 7, 0])
    np.testing.assert_allclose(
        baselines.cdtxAmt_AccumDiff, [np.nan, 10, 7.5, 80 / 7 - 70 / 9, -5]
    )
    np.testing.assert_allclose(
        baselines.cdtxAmt_ADateDiff, [np.nan, 10, 32.5, 70 - 40 / 7, 5]
    )


def test_statement_counts_include_missing_values(tables):
    profile = build_statement_features(tables["ccba"]).first()
    assert (
        profile.ccbalupayAmt_Year,
        profile.ccbalupayCnt_Year,
        profile.ccbabyymmCnt_Year,
    ) == (200, 3, 3)


def test_feature_groups_and_sets(tables):
    features_df = compute_features(tables)
    assert get_feature_names(features_df) == FEATURE_NAMES
    assert [len(members) for members in group_features(FEATURE_NAMES).values()] == [
        4,
        16,
        31,
        31,
        31,
        31,
    ]
    feature_counts = [len(select_features(features_df, name)) for name in FEATURE_SETS]
    assert feature_counts == [31, 31, 62, 35, 35, 66, 66, 66, 128, 82, 82, 144]
    with pytest.raises(ValueError, match="stray_Month"):
        group_features(["stray_Month"])
    with pytest.raises(ValueError, match="lacks features: AGE_Profile"):
        to_vectors(features_df.drop("AGE_Profile"), FEATURE_NAMES)


def test_extra_customer_attributes_become_features(tables):
    assert (
        "tenure_Profile"
        in build_features(
            with_sql_columns(get_valid_alerts(tables), tenure="3"), tables
        ).columns
    )


def test_feature_plan_stays_in_the_jvm_and_aggregates_before_shuffling(tables):
    plan = get_executed_plan(compute_features(tables))
    for operator in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "load_date",
    ):
        assert operator not in plan
    daily_plan = get_executed_plan(compute_daily_totals(tables["cdtx"], CARDS))
    assert daily_plan.count("Exchange") == 1 and daily_plan.index(
        "Exchange"
    ) < daily_plan.index("partial_sum")


def test_customer_filter_is_pushed_down_to_every_scan(tables):
    assert (
        get_executed_plan(customer_history(tables, "a")).count("EqualTo(cust_id,a)")
        == 5
    )


def test_feature_job_reports_dropped_alerts_and_rebuilds_only_when_settings_change(
    spark, folder, tmp_path, caplog
):
    caplog.set_level("INFO", "alertrisk")
    store = VersionedTableStore(spark, str(tmp_path))
    features = frame(run_feature_table(spark, folder, store.root))
    np.testing.assert_allclose(features.cdtxAmt_Accum, [np.nan, np.nan, 40 / 7])
    assert "2 alerts were dropped for conflicting labels" in caplog.text
    assert frame(store.read("quarantine")).alert_key.tolist() == [7, 8]

    initial_location = store.location("features")
    run_feature_table(spark, folder, store.root)
    assert store.location("features") == initial_location
    assert (
        frame(
            run_feature_table(spark, folder, store.root, FeatureSettings(window=5))
        ).cdtxAmt_Accum[2]
        == 8
    )


def test_large_customer_set_is_joined_after_aggregation(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Extracts(session, folder)
    alerts_df = get_valid_alerts(tables).checkpoint()
    plan = get_executed_plan(
        build_features(alerts_df, tables, customers=alerts_df.select("cust_id"))
    )
    scan_stages = [
        part.rpartition("Exchange")[2] for part in plan.split("FileScan")[:-1]
    ]
    assert len(scan_stages) == 4 and all(
        "partial_" in stage and "Join" not in stage for stage in scan_stages
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_refresh_applies_inserts_updates_and_deletes_idempotently(
    spark, folder, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    updated_tables = TABLES | {
        "cdtx": [
            *TABLES["cdtx"],
            {"cust_id": "a", "date": 8, "amt": 7, "load_date": 400},
        ],
        "train_answer": [*TABLES["train_answer"], {"alert_key": 2, "sar_flag": 1}],
    }
    updated_dir = write_extracts(tmp_path / "later", **updated_tables)
    output_dir = str(tmp_path / "out")
    table = store_features_as_of(spark, folder, output_dir, cut=365)
    changes_df = refresh_features(spark, updated_dir, output_dir, since=365)
    assert dict(changes_df.collect()) == {1: "deleted", 5: "inserted", 6: "updated"}
    assert refresh_features(spark, updated_dir, output_dir, since=365).isEmpty()
    assert_same_rows(
        table.read().toArrow(), compute_features(Extracts(spark, updated_dir)).toArrow()
    )


def test_transactions_are_shuffled_once_with_hashed_ids(tables):
    plan = get_executed_plan(
        build_features(get_valid_alerts(tables).checkpoint(), tables)
    )
    # The other two shuffles come from the statement features.
    assert plan.count("Exchange") == 3 and "sha2" in plan.split("Union")[1]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (alert_features, ALERT_FEATURES_SQL),
        (customer_day_panel, CUSTOMER_DAY_PANEL_SQL),
    ],
    ids=["alerts", "panel"],
)
def test_preaggregating_a_skewed_customer_preserves_features(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(customer_tasks, "BUSY_TRANSACTIONS", 500)
    monkeypatch.setattr(customer_tasks, "TRANSACTIONS_PER_TASK", 500)
    assert CustomerPartitioner.of(
        [Extracts(spark, odd_dir)["dp"]]
    ) == CustomerPartitioner(6, ("hot",))
    assert_same_rows(query(spark, odd_dir).toArrow(), run_sql(sql, odd_dir))


def test_transaction_code_columns_are_pruned_before_shuffle(tables):
    after_shuffle, _, before_shuffle = get_executed_plan(
        build_features(get_valid_alerts(tables).checkpoint(), tables)
    ).partition("Union")
    for column in (
        "cur_type",
        "country",
        "debit_credit",
        "info_asset_code",
        "cross_bank",
    ):
        assert column in before_shuffle and column not in after_shuffle
