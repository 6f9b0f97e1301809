import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alertrisk.llm import shared_keys as sharing
from alertrisk.llm.blocks import iter_block_bounds, map_sorted_groups
from alertrisk.llm.components import connected_components
from alertrisk.llm.documents import whole_text
from alertrisk.llm.hashing import WHITESPACE, WordTokenizer, hash_columns
from alertrisk.llm.ragged import merge_spans, find_runs
from alertrisk.llm.shuffles import (
    SpillDirectory,
    skew_aware_join,
    with_deterministic_order,
    checkpoint_and_cleanup,
)
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, to_ragged
from tests.support import get_executed_plan


@given(st.lists(st.text("aAbé \n\x00", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = WordTokenizer(WHITESPACE).hashes(to_ragged(texts))
    words = [text.encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    flat_words = [word for text in words for word in text]
    assert (
        len(set(zip(flat_words, hashes.values)))
        == len(set(flat_words))
        == len(set(hashes.values))
    )


def test_word_hash_resists_thue_morse_collisions():
    thue_morse_words = [
        "".join("ab"[(n.bit_count() + flip) % 2] for n in range(4096))
        for flip in (0, 1)
    ]
    assert (
        len(set(WordTokenizer(WHITESPACE).hashes(to_ragged(thue_morse_words)).values))
        == 2
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged = merge_spans(starts, starts + lengths)
    assert [pos for span in zip(*merged) for pos in range(*span)] == sorted(
        {a + n for a, b in spans for n in range(b)}
    )
    assert (merged[0][1:] > merged[1][:-1]).all()


def test_blocks_respect_size_limit_except_for_one_oversized_row():
    lengths = [100] * 50 + [90_000] + [0] * 400 + [700] * 20
    bounds = list(
        iter_block_bounds(pa.array(["x" * length for length in lengths]), 2_000)
    )
    assert (
        sum(count for _, count in bounds) == len(lengths)
        and max(count for _, count in bounds) < 40
    )
    assert all(
        sum(lengths[start + 1 : start + count]) <= 2_000 for start, count in bounds
    )


def test_sorted_groups_are_not_split_across_blocks(spark):
    def compute_group_sizes(groups):
        starts, counts = find_runs(groups["key"].to_numpy())
        return {"key": groups["key"].take(starts), "size": counts}

    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key", "'text' AS text")
    assert to_multiset(
        map_sorted_groups(df, ["key"], compute_group_sizes, "key long, size long", 500)
    ) == to_multiset(df.groupBy("key").count())


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The text is corrupted on purpose.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text").select(whole_text()).first()[0]
        == "a\ufffdb"
    )


@pytest.mark.parametrize("within_owner", [False, True])
def test_shared_keys_match_brute_force(spark, monkeypatch, within_owner):
    monkeypatch.setattr(sharing, "RECORDS_PER_BUCKET", 200)
    rng = random.Random(2)
    records = [
        (rng.choice([0, rng.randrange(4000), rng.randrange(4000)]), rng.randrange(300))
        for _ in range(3000)
    ]
    records += [(5000, 7), (5000, 7)]

    def compute_signatures(block):
        yield sharing.Signatures(
            hash_columns(block["key"].to_numpy()), block["owner"].to_numpy()
        )

    df = spark.createDataFrame(
        [(*record, "") for record in records], "key long, owner long, text string"
    )
    result_df = sharing.find_shared_keys(
        df, compute_signatures, len(records), within_owner=within_owner
    )
    counts = Counter(key for key, _ in (records if within_owner else set(records)))
    expected = defaultdict(set)
    for key, owner in records:
        if counts[key] > 1:
            expected[owner].add(sharing.to_shared_key_format(hash_columns([key]))[0])
    assert {row.owner: set(row["keys"]) for row in result_df.collect()} == expected


def test_hot_key_is_distributed_across_all_buckets():
    records = np.column_stack([np.full(9000, 1 << 40), np.arange(9000) % 3]).astype(
        np.uint64
    )
    sizes = [
        len(packed.as_py()) // 16 for packed in sharing._pack(records, 10)["records"]
    ]
    assert sum(sizes) == 9000 and max(sizes) < 1200


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(300, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    roots = brute_force.smallest_linked(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    )
    assert to_multiset(result_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_skew_aware_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000 and "skew=true" in get_executed_plan(
        joined_df
    )


def test_skew_aware_join_avoids_round_robin_partitioning(spark):
    df = spark.range(100).selectExpr("id % 7 AS key", "id")
    assert "RoundRobin" not in get_executed_plan(
        skew_aware_join(df, df.groupBy("key").agg({"id": "collect_list"}), ["key"])
    )


def test_deterministic_order_checkpoints_only_shuffled_input(spark):
    scanned_df = spark.range(100).selectExpr("id AS Exchange")
    shuffled_df = with_deterministic_order(scanned_df.repartition(3, "Exchange"))
    assert (
        with_deterministic_order(scanned_df) is scanned_df
        and with_deterministic_order(shuffled_df) is shuffled_df
    )
    assert "Range" not in get_executed_plan(shuffled_df) and to_multiset(
        shuffled_df
    ) == to_multiset(scanned_df)


def test_checkpoint_restores_config_even_after_failure(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    assert checkpoint_and_cleanup(spark.range(9).distinct()).count() == 9
    with pytest.raises(Exception, match="stopped"):
        checkpoint_and_cleanup(
            spark.range(1).selectExpr("raise_error('stopped') AS never")
        )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )


def test_spill_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with SpillDirectory(spark) as spill:
        spill_file = Path(urlparse(spill.write(spark.range(5)).inputFiles()[0]).path)
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        assert spill_file.exists() and spill_file.is_relative_to(checkpoint_dir)
    assert checkpoint_dir.exists() and not spill_file.exists()
