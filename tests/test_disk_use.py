"""Test that long-running jobs retain only the shuffle files and checkpoints that later steps need."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from alertrisk.models import spark_ml, trunks
from alertrisk.models.trees import fit_random_forest
from alertrisk.session import (
    run_concurrently,
    materialize,
    get_shared_dir,
    temporary_tables,
)
from tests.support import create_vectors_df


def get_active_shuffle_ids(spark) -> set[str]:
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return set(tracker.shuffleStatuses().keySet().mkString(" ").split())


def test_materialize_releases_shuffles_and_keeps_source_usable(spark):
    source_df = (
        spark.range(1000)
        .repartition(3)
        .selectExpr("id % 10 AS digit")
        .groupBy("digit")
        .count()
    )
    shuffles_before = get_active_shuffle_ids(spark)
    materialized_df = materialize(source_df)
    assert get_active_shuffle_ids(spark) <= shuffles_before
    assert (
        sorted(materialized_df.collect())
        == sorted(source_df.collect())
        == [(digit, 100) for digit in range(10)]
    )


def test_random_forest_shuffles_do_not_accumulate_across_levels(spark, monkeypatch):
    rng = np.random.default_rng(33)
    levels = []
    original_map_partitions = trunks.map_partitions

    def map_partitions_spy(*args):
        levels.append((get_active_shuffle_ids(spark), original_map_partitions(*args)))
        return levels[-1][1]

    monkeypatch.setattr(trunks, "map_partitions", map_partitions_spy)
    df = create_vectors_df(spark, rng.normal(size=(400, 4)), rng.random(400) < 0.3)
    fit_random_forest(df, trees=2, depth=3, branch_rows=20)
    assert len(levels) == 3 and levels[-1][0] <= levels[0][0]


def list_checkpoint_dirs(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_dir(spark)).path).glob("rdd-*"))


def test_temporary_tables_removes_only_checkpoints_created_in_context(spark):
    retained_df = materialize(spark.range(5))
    dirs_before = list_checkpoint_dirs(spark)
    with temporary_tables():
        temp_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, [lambda: materialize(retained_df.limit(0))]),
        ]
        assert len(list_checkpoint_dirs(spark) - dirs_before) == 2 and [
            df.count() for df in temp_dfs
        ] == [5, 0]
    assert list_checkpoint_dirs(spark) <= dirs_before and retained_df.count() == 5


def test_boosting_on_a_million_rows_shuffles_one_set_of_histograms_per_core(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        spark_ml,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    training_df = spark.range(1_000_000).selectExpr(
        "array(double(id % 2)) AS features", "int(id % 2) AS sar_flag", "id"
    )
    scores_df = spark_ml.fit_deep_boosting(training_df, trees=1).transform(
        training_df.where("id < 10")
    )
    assert (
        materialized_dfs[0].rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert scores_df.where("int(sar_prob > 0.5) = sar_flag").count() == 10
