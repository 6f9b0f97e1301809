import numpy as np
import pytest
from alertrisk.operators import cells, neighbours
from alertrisk.operators.cells import fit_cell_tree
from alertrisk.operators.neighbours import NeighbourIndex
from tests import brute_force
from tests.support import (
    compute_reference_features,
    frame,
    get_executed_plan,
    create_vectors_df,
)


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case vectors: a third are duplicates; the rest include tied distances, near-duplicates and an outlier."""
    rng = np.random.default_rng(3)
    vector_groups = [
        np.zeros((300, 4)),
        rng.integers(0, 3, (200, 4)),
        rng.normal(size=(380, 4)) * [5, 2, 1, 0.1],
        7 + rng.normal(size=(19, 4)) * 1e-9,
        [[1e6, 0, 0, 0]],
    ]
    return rng.permutation(np.vstack(vector_groups))


def assert_exact_neighbours(actual, vectors, k, **options):
    all_indices = np.arange(len(vectors))
    expected_indices, expected_distances = brute_force.nearest_neighbours(
        vectors, all_indices, all_indices, k, **options
    )
    actual = frame(actual, "alert_key", "rank")
    assert actual.neighbour_alert_key.tolist() == expected_indices.ravel().tolist()
    assert actual.distance.tolist() == expected_distances.ravel().tolist()


@pytest.mark.parametrize(
    ("cell_rows", "squared"), [(5000, False), (40, False), (40, True), (3, False)]
)
def test_search_matches_brute_force(spark, awkward, cell_rows, squared):
    df = create_vectors_df(spark, awkward)
    result_df = NeighbourIndex(df, 5, cell_rows=cell_rows).search(
        df, 5, squared=squared
    )
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)
    assert_exact_neighbours(result_df, awkward, 5, power=1 if squared else 0.5)


@pytest.mark.parametrize(
    "limits",
    [
        {"MAX_LEAVES": 8},
        {"MAX_LEAVES": 8, "MAX_CELL_ROWS": 50},
        {"SAMPLE_ROWS_PER_TASK": 100},
    ],
    ids=str,
)
def test_search_stays_exact_at_the_size_limits(spark, awkward, monkeypatch, limits):
    for name, value in (limits | {"QUERIES_PER_SHARD": 25}).items():
        monkeypatch.setattr(cells if hasattr(cells, name) else neighbours, name, value)
    df = create_vectors_df(spark, awkward)
    assert_exact_neighbours(
        NeighbourIndex(df, 4, cell_rows=30).search(df, 3), awkward, 3
    )


def test_cell_sizes_and_probe_counts_are_bounded(spark):
    vectors = np.random.default_rng(4).normal(size=(20_000, 2)) ** 3
    tree = fit_cell_tree(
        create_vectors_df(spark, vectors, space=np.zeros(20_000, np.int32)),
        {0: 20_000},
        200,
    )
    assert np.bincount(tree.home(0, vectors)).max() < 400
    search_radii = brute_force.nearest_neighbours(
        vectors, range(200), range(20_000), 5
    )[1][:, -1]
    assert len(tree.nearby(0, vectors[:200], search_radii)[0]) < 200


def test_probe_count_grows_sublinearly_with_real_alert_corpus_size(
    spark, large_dir, monkeypatch
):
    alerts = compute_reference_features(large_dir)
    probe_counts = []
    original_meet = neighbours._PartitionedCorpus._meet
    is_labelled = (alerts.sar_flag < 2).to_numpy()
    df = create_vectors_df(
        spark,
        brute_force.min_max_scale(brute_force.zero_filled_matrix(alerts), is_labelled),
        alerts.sar_flag,
    )
    monkeypatch.setattr(
        neighbours._PartitionedCorpus,
        "_meet",
        lambda *args: probe_counts.append(args[1].count()) or original_meet(*args),
    )
    for stride in (8, 1):
        corpus_df = df.where(f"sar_flag < 2 AND alert_key % {stride} = 0")
        NeighbourIndex(corpus_df, 5, cell_rows=300).search(df.where("sar_flag = 2"), 5)
    avg_probes_sample, avg_probes_full = np.reshape(probe_counts, (2, 2)).sum(
        axis=1
    ) / np.count_nonzero(~is_labelled)
    assert avg_probes_full < 3.3 * avg_probes_sample and avg_probes_full < 13


@pytest.mark.parametrize("cell_rows", [1, 100])
def test_feature_spaces_are_searched_separately(spark, cell_rows):
    schema = "space int, alert_key long, features array<double>"
    corpus_df = spark.createDataFrame(
        [(0, 1, [0.0]), (0, 2, [3.0]), (1, 1, [0.0, 0.0]), (2, 1, []), (2, 2, [])],
        schema,
    )
    queries_df = spark.createDataFrame(
        [(0, 1, [0.0]), (1, 9, [3.0, 4.0]), (2, 1, []), (3, 9, [1.0])], schema
    )
    result_df = NeighbourIndex(corpus_df.checkpoint(), 5, cell_rows=cell_rows).search(
        queries_df.checkpoint(), 5
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 3.0, 1),
        (1, 9, 1, 5.0, 1),
        (2, 1, 2, 0.0, 1),
    ]


def test_query_fan_out_is_bounded_regardless_of_subcells_searched(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(2000, 12))
    probe_counts = []
    original_meet = neighbours._PartitionedCorpus._meet
    monkeypatch.setattr(
        neighbours._PartitionedCorpus,
        "_meet",
        lambda *args: probe_counts.append(args[1].count()) or original_meet(*args),
    )
    df = create_vectors_df(spark, vectors)
    assert_exact_neighbours(
        NeighbourIndex(df, 3, cell_rows=20).search(df, 3), vectors, 3
    )
    assert sum(probe_counts) < 20 * len(vectors)


def test_cell_with_multiple_subcells_returns_only_top_k(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_LEAVES", 2)
    vectors = np.random.default_rng(6).normal(size=(300, 3))
    df = create_vectors_df(spark, vectors)
    assert_exact_neighbours(
        NeighbourIndex(df, 3, cell_rows=20).search(df, 3), vectors, 3
    )


def test_probes_are_batched_without_changing_results(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(size=(400, 8))
    probe_counts = []
    original_meet = neighbours._PartitionedCorpus._meet
    monkeypatch.setattr(
        neighbours._PartitionedCorpus,
        "_meet",
        lambda *args: probe_counts.append(args[1].count()) or original_meet(*args),
    )
    monkeypatch.setattr(neighbours, "NUMBERS_PER_WAVE", 8 * 1200)
    df = create_vectors_df(spark, vectors)
    assert_exact_neighbours(
        NeighbourIndex(df, 3, cell_rows=20).search(df, 3), vectors, 3
    )
    assert max(probe_counts) < 1600 < sum(probe_counts[1:])


def test_real_alert_cells_compress_to_a_fraction_of_raw_size(spark, alerts):
    vectors = brute_force.min_max_scale(
        brute_force.zero_filled_matrix(alerts), (alerts.sar_flag < 2).to_numpy()
    )
    cells_df = NeighbourIndex(create_vectors_df(spark, vectors), 5)._corpus._cells
    assert (
        cells_df.selectExpr("sum(octet_length(block))").first()[0] < vectors.nbytes / 4
    )


def test_search_skips_cell_whose_bounding_box_is_empty_near_the_query(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    probe_counts = []
    original_meet = neighbours._PartitionedCorpus._meet
    monkeypatch.setattr(
        neighbours._PartitionedCorpus,
        "_meet",
        lambda *args: probe_counts.append(args[1].count()) or original_meet(*args),
    )
    monkeypatch.setattr(neighbours, "_CELLS_PER_CORE", 0.25)
    # Build two adjacent cells. The right cell's points lie far above and below the left cell's.
    left = rng.random((400, 2)) * [4, 0.01] - [4, 0]
    right = np.column_stack([rng.random(400) * 4, np.tile([-1, 1], 200)])
    queries = np.column_stack([np.full(30, -0.1), np.linspace(0.2, 0.3, 30)])
    index = NeighbourIndex(
        create_vectors_df(spark, np.vstack([left, right])),
        3,
        cell_rows=50,
        stored_rows=600,
    )
    actual = frame(
        index.search(
            create_vectors_df(spark, queries, alert_key=np.arange(30) + 800), 3
        ),
        "alert_key",
        "rank",
    )
    expected_indices, _ = brute_force.nearest_neighbours(
        np.vstack([left, right, queries]), np.arange(800, 830), np.arange(800), 3
    )
    assert actual.neighbour_alert_key.tolist() == expected_indices.ravel().tolist()
    assert probe_counts == [30, 0]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_subcell_bounding_boxes_respect_count_limit_and_cover_all_rows(awkward, parts):
    _, lower_bounds, upper_bounds = cells.BoundingBoxes.of_parts(awkward, parts)
    boxes = cells.BoundingBoxes(
        np.zeros(len(lower_bounds), int), lower_bounds, upper_bounds
    )
    all_indices = np.arange(len(awkward))
    assert (
        len(lower_bounds) <= parts
        and boxes.reached(
            awkward, all_indices * 0.0, all_indices, all_indices * 0
        ).all()
    )
