"""Test that the cost of looking up a few keys is roughly independent of table size."""

import pyarrow.parquet as pq
import pytest

from alertrisk.operators.customers import customer_history
from alertrisk.plans.drilldown import run_drilldown
from alertrisk.sources import keyed_table
from alertrisk.sources.extracts import Extracts, load_extracts
from alertrisk.sources.keyed_table import PAGE_ROWS, KeyedTable
from alertrisk.sources.store import LOOKUP_PAGE_ROWS, VersionedTableStore
from tests.support import assert_same_rows, sum_plan_metric, count_scanned_rows


def test_customer_lookup_scans_a_small_fraction_of_loaded_tables(
    spark, large_dir, tmp_path
):
    cust_id = pq.read_table(f"{large_dir}/remit.parquet")["cust_id"][1234].as_py()
    loaded_dir = str(tmp_path / "loaded")
    load_extracts(spark, large_dir, loaded_dir)
    raw_df, loaded_df = (
        customer_history(Extracts(spark, folder), cust_id)
        for folder in (large_dir, loaded_dir)
    )
    assert count_scanned_rows(loaded_df) < count_scanned_rows(raw_df) / 50
    assert_same_rows(
        run_drilldown(spark, loaded_dir, str(tmp_path / "out"), cust_id).toArrow(),
        raw_df.toArrow(),
    )


def test_bloom_filters_skip_files_without_the_key(spark, tmp_path):
    """High key cardinality rules out dictionary encoding, and each file's min/max range covers nearly all keys."""
    keys_df = VersionedTableStore(spark, str(tmp_path)).publish_by_key(
        "keys", spark.range(200_000).selectExpr("2 * id AS key"), "key"
    )
    assert len(keys_df.inputFiles()) > 1
    assert [
        count_scanned_rows(keys_df.where(f"key = {key}")) for key in (100_000, 100_001)
    ] == [LOOKUP_PAGE_ROWS, 0]


def create_customer_days_df(spark, num_customers):
    return spark.range(10 * num_customers).selectExpr(
        "md5(string(id DIV 10)) AS cust_id", "id % 10 AS day", "id AS total"
    )


def test_batch_lookup_scans_similar_row_count_when_table_grows_tenfold(spark, tmp_path):
    lookup_df = create_customer_days_df(spark, 200)
    scanned_counts = []
    for num_customers in (30_000, 300_000):
        table = KeyedTable(
            spark,
            str(tmp_path / str(num_customers)),
            ["cust_id", "day"],
            lookup_df.schema,
        )
        table.replace(create_customer_days_df(spark, num_customers))
        scanned_counts.append(count_scanned_rows(result_df := table.look_up(lookup_df)))
        assert sorted(result_df.collect()) == sorted(lookup_df.collect())
    assert scanned_counts[1] < 1.2 * scanned_counts[0] < 300 * PAGE_ROWS


@pytest.mark.parametrize("max_keys", [keyed_table.MAX_LOOKUP_KEYS, 5])
def test_lookups_reflect_updates_and_deletes(spark, tmp_path, monkeypatch, max_keys):
    monkeypatch.setattr(keyed_table, "MAX_LOOKUP_KEYS", max_keys)
    df = create_customer_days_df(spark, 500)
    table = KeyedTable(spark, str(tmp_path), ["cust_id", "day"], df.schema, buckets=4)
    lookup_df = (
        create_customer_days_df(spark, 700).where("total >= 3000").select("cust_id")
    )
    assert table.look_up(lookup_df).isEmpty()
    table.replace(df)
    table.upsert(
        df.where("total % 3 = 0").selectExpr(
            "cust_id", "day", "-total AS total", "day = 0 AS deleted"
        )
    )
    expected_df = table.read().join(lookup_df, "cust_id", "semi")
    assert sorted(
        table.look_up(lookup_df).join(lookup_df, "cust_id", "semi").collect()
    ) == sorted(expected_df.collect())
    assert table.look_up(lookup_df.limit(0)).isEmpty()


def test_small_changes_are_compacted_without_rewriting_a_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGES", 2)
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["cust_id", "day"],
        create_customer_days_df(spark, 1).schema,
        buckets=1,
    )
    table.replace(create_customer_days_df(spark, 3_000))
    for day in range(3):
        table.upsert(
            create_customer_days_df(spark, 1)
            .where(f"day = {day}")
            .selectExpr("*", "day != 1 AS deleted")
        )
    reopened = KeyedTable(
        spark,
        str(tmp_path),
        ["cust_id", "day"],
        create_customer_days_df(spark, 1).schema,
    )
    assert len([*tmp_path.glob("*-compacted-after-1-*")]) == 2 and not any(
        tmp_path.glob("*-compacted-of-*")
    )
    assert sorted(
        row.day for row in reopened.look_up(create_customer_days_df(spark, 1)).collect()
    ) == [1, *range(3, 10)]
    reopened.upsert(create_customer_days_df(spark, 2_000).where("day > 0"))
    assert any(tmp_path.glob("*-compacted-of-*")) and reopened.read().count() == 29_999


def test_lookup_reads_files_without_slot_column(spark, tmp_path):
    df = create_customer_days_df(spark, 3)
    snapshot_df = df.selectExpr(
        "*", "false AS deleted", "1L AS commit_no", "0 AS bucket"
    )
    snapshot_df.write.partitionBy("bucket").parquet(
        str(tmp_path / "0000000001-snapshot-of-1")
    )
    result_df = KeyedTable(spark, str(tmp_path), ["cust_id", "day"], df.schema).look_up(
        df.where("total = 0")
    )
    assert sorted(result_df.collect()) == df.where("total < 10").collect()


def test_full_scan_does_not_shuffle_single_version_rows(spark, tmp_path, monkeypatch):
    df = create_customer_days_df(spark, 900).selectExpr(
        "*", "repeat(cust_id, 30) AS note"
    )
    table = KeyedTable(spark, str(tmp_path), ["cust_id", "day"], df.schema, buckets=2)
    for batch_filter in ("day < 3", "day >= 3"):
        table.upsert(df.where(batch_filter))
    table.upsert(
        df.where("total < 200").selectExpr(
            "cust_id", "day", "total", "'new' AS note", "day = 0 AS deleted"
        )
    )
    assert sum_plan_metric(table.read(), "Exchange", "dataSize") < 9000 * 200

    expected_df = df.where("total >= 200 OR day > 0").selectExpr(
        "* EXCEPT (note)", "if(total < 200, 'new', note)"
    )
    for bitmap_words in (keyed_table._BITMAP_WORDS, 2):
        monkeypatch.setattr(keyed_table, "_BITMAP_WORDS", bitmap_words)
        assert sorted(table.read().collect()) == sorted(expected_df.collect())
