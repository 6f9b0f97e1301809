"""Tests that feature vectors and long IDs are not shuffled or written unnecessarily."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from alertrisk.functions.batches import from_block, serialize_block
from alertrisk.models.base import ConstantModel
from alertrisk.models.scorer import Scorer
from alertrisk.operators import joins, neighbours
from alertrisk.operators.feature_sets import to_vectors
from alertrisk.operators.resampling import Resampler
from alertrisk.plans.feature_table import compute_features
from alertrisk.plans.streams import stream_scores
from alertrisk.queries.features import customer_day_panel
from alertrisk.sources.extracts import Extracts
from alertrisk.sources.store import VersionedTableStore
from tests.support import (
    assert_same_rows,
    sum_plan_metric,
    get_executed_plan,
    create_vectors_df,
    write_extracts,
)


@pytest.fixture
def resampler(spark):
    rng = np.random.default_rng(43)
    return Resampler(
        create_vectors_df(spark, rng.normal(size=(300, 4)), np.arange(300) < 90)
    )


@pytest.fixture
def cell_shuffles(monkeypatch):
    corpora = []
    original_meet = neighbours._PartitionedCorpus._meet
    monkeypatch.setattr(
        neighbours._PartitionedCorpus,
        "_meet",
        lambda *args: corpora.append(args[0]) or original_meet(*args),
    )
    return corpora


@pytest.mark.parametrize(
    ("copies", "having", "where"),
    [(0, None, "true"), (150, {"sar_flag": 1}, "sar_flag = 1")],
)
def test_search_members_matches_external_query_search(spark, copies, having, where):
    rng = np.random.default_rng(44)
    vectors = rng.permutation(
        np.vstack([rng.integers(0, 6, (400, 3)), np.ones((copies, 3))])
    )
    df = create_vectors_df(
        spark,
        vectors,
        rng.random(len(vectors)) < 0.5,
        space=np.int32(np.arange(len(vectors)) % 2),
    )
    index = neighbours.NeighbourIndex(df, 4, cell_rows=40)
    assert_same_rows(
        index.search_members(3, having).toArrow(),
        index.search(df.where(where), 3).toArrow(),
        0,
    )


def test_borderline_smote_searches_local_cell_without_shuffle(resampler, cell_shuffles):
    assert resampler.borderline_smote().draws.count() == 120
    assert resampler._index()._corpus not in cell_shuffles


def test_svm_smote_searches_local_cell_without_shuffle(resampler, cell_shuffles):
    assert resampler.svm_smote().draws.count() == 120 and not cell_shuffles


def test_tomek_links_search_local_cell_without_shuffle(resampler, cell_shuffles):
    assert (
        resampler.with_tomek_links().where("nearest_row_id IS NOT NULL").count() == 300
        and not cell_shuffles
    )


def test_staged_tables_use_zstd_compression(spark, tmp_path):
    staged_df = VersionedTableStore(spark, str(tmp_path)).stage(
        "features", (), lambda: spark.range(100)
    )
    assert staged_df.count() == 100 and {
        path.split(".")[-2] for path in staged_df.inputFiles()
    } == {"zstd"}


@pytest.fixture
def two_customers(tmp_path):
    """Write synthetic extracts for two customers: one with only an alert, one with only a purchase."""
    return write_extracts(
        tmp_path / "extracts",
        custinfo=[{"alert_key": 1, "cust_id": "alerted"}],
        public_alert=[{"alert_key": 1, "date": 370}],
        cdtx=[{"cust_id": "active", "date": 3, "amt": 5, "load_date": 3}],
    )


def test_customer_day_panel_scans_alerts_once(spark, two_customers):
    panel_df = customer_day_panel(spark, two_customers)
    assert (
        sum(
            "FileScan" in line and "sar_flag" in line
            for line in get_executed_plan(panel_df).splitlines()
        )
        == 1
    )
    assert sorted(panel_df.select("cust_id", "day").collect()) == [
        ("active", 3),
        ("alerted", 370),
    ]


def test_smote_shuffles_each_positive_once_for_all_neighbours(resampler, monkeypatch):
    plan = resampler.smote()
    expected = resampler.added_rows(plan).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    synthetic_df = resampler.added_rows(plan)
    assert (
        sum_plan_metric(synthetic_df, "Exchange", "shuffleRecordsWritten") == 90 + 120
    )
    assert_same_rows(synthetic_df.toArrow(), expected, 0)


def test_stored_cell_compresses_values_repeated_across_distant_rows(spark):
    rng = np.random.default_rng(46)
    vectors = np.hstack(
        [np.tile(rng.random((1000, 100)), (3, 1)), rng.random((3000, 4))]
    )
    index = neighbours.NeighbourIndex(
        create_vectors_df(spark, vectors), 1, cell_rows=3000
    )
    (block,) = index._corpus._cells.toArrow()["block"]
    assert len(block.as_py()) < 0.6 * len(serialize_block(from_block(block), "zstd"))


def test_stream_feature_lookup_excludes_customer_ids(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path / "model"))
    alerts_df = spark.range(3).selectExpr(
        "id AS alert_key", "370 AS day", "2 AS sar_flag"
    )
    store.publish(
        "features",
        alerts_df.selectExpr("*", "string(alert_key) AS cust_id", "1D AS AGE_Profile"),
    )
    Scorer(["AGE_Profile"], model=ConstantModel(0.5)).save(store)
    alerts_df.selectExpr("alert_key", "day AS date").coalesce(1).write.parquet(
        str(tmp_path / "in")
    )
    scores = stream_scores(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), model_dir=store.root
    )
    assert scores.read().where("sar_prob = 0.5").count() == 3
    file_columns = [
        pq.read_schema(path).names
        for path in (tmp_path / "out" / "features_by_key").rglob("*.parquet")
    ]
    assert any("AGE_Profile" in names for names in file_columns) and not any(
        "cust_id" in names for names in file_columns
    )


def test_to_vectors_prunes_customer_id_column(spark, two_customers):
    features_df = compute_features(Extracts(spark, two_customers))
    assert "plain_cust_id" in get_executed_plan(
        features_df
    ) and "plain_cust_id" not in get_executed_plan(to_vectors(features_df))
    assert features_df.select("cust_id", "alert_key").collect() == [("alerted", 1)]
