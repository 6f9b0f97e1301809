import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from alertrisk.queries.transactions import dp_file_parse
from alertrisk.sources import keyed_table
from alertrisk.sources.deliveries import COLUMNS, DeliveryLedger, parse_deliveries
from alertrisk.sources.extracts import Extracts, load_extracts
from alertrisk.sources.keyed_table import KeyedTable
from alertrisk.sources.reconcile import compute_control_totals
from alertrisk.sources.schemas import SOURCE_FILE_NAMES
from alertrisk.sources.store import VersionedTableStore
from tests.support import assert_same_rows

FILES_SCHEMA = "file_name string, content string"


def test_csv_load_round_trips_and_is_idempotent(spark, odd_dir, tmp_path):
    for name, file_name in SOURCE_FILE_NAMES.items():
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        with open(tmp_path / file_name, "w", newline="") as file:
            lines = [
                ["NaN" if value is None else value for value in row.values()]
                for row in table.to_pylist()
            ]
            csv.writer(file).writerows(
                line[::-1] for line in [[*map(str.upper, table.column_names)], *lines]
            )
    for _ in range(2):
        load_extracts(spark, str(tmp_path), str(tmp_path / "out"))
    for name, source_df in Extracts(spark, odd_dir).items():
        assert_same_rows(
            VersionedTableStore(spark, str(tmp_path / "out")).read(name).toArrow(),
            source_df.replace("", None).toArrow(),
        )


def test_csv_values_and_control_totals(spark, tmp_path):
    header = "trans_no,note,cust_id,trade_amount_usd,trans_date"
    (tmp_path / "remit.csv").write_text(f'{header}\n2.0,x," a,""b",1.5,3\n,,c,NaN,4')
    remit_df = Extracts(spark, str(tmp_path))["remit"]
    assert remit_df.collect() == [
        (' a,"b', 3, 2, Decimal("1.50"), None),
        ("c", 4, None, None, None),
    ]
    totals = {
        row.column_name: row[2:]
        for row in compute_control_totals({"remit": remit_df}).collect()
    }
    assert totals["cust_id"] == (2, 0, 6) and totals["trade_amount_usd"] == (2, 1, 1.5)


def test_missing_file_missing_column_and_malformed_value_raise_clear_errors(
    spark, tmp_path
):
    (tmp_path / "train_alert.csv").write_text("alert_key\n1\n")
    (tmp_path / "train_answer.csv").write_text("alert_key,sar_flag\n1,maybe\n")
    extracts = Extracts(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="dp.parquet"):
        extracts.opened("dp")
    with pytest.raises(ValueError, match="train_alert lacks required columns: date"):
        extracts.opened("train_alert")
    with pytest.raises(Exception, match="'maybe'"):
        extracts["train_answer"].collect()


# Edge cases and deliberately malformed lines for the header cust_id,TX_DATE,"memo",tx_amt,tx_amt.
CSV_LINE_CASES = {
    "a,1,,2.345,x": ("ok", "a", 1, Decimal("2.35")),
    '" a",12.00,"x,""y""",-2.345,': ("ok", " a", 12, Decimal("-2.35")),
    '"a""b","-007",,"NULL",': ("ok", 'a"b', -7, None),
    f'a,1,"{"é," * 20000}",0.{"4" * 60},': ("ok", "a", 1, Decimal("0.44")),
    "a,1,,2": ("bad_shape",),
    "a,1,,2,,": ("bad_shape",),
    " ": ("bad_shape",),
    'a,1,x"y,2,': ("bad_shape",),
    'a,1,"x,2,': ("bad_shape",),
    'a,1,"x"y,2,': ("bad_shape",),
    "a,1.5,,2,": ("bad_value",),
    "a, 1,,2,": ("bad_value",),
    "a,1\r,,2,": ("bad_value",),
    "a,+1,,2,": ("bad_value",),
    "a,1,,1e3,": ("bad_value",),
    "a,1,,.5,": ("bad_value",),
    "a,1,,nan,": ("bad_value",),
    "a,2147483648,,2,": ("bad_value",),
    ",1,,9999999999999999.995,": ("bad_value",),
    "cust_id,tx_date,memo,tx_amt,tx_amt": ("bad_value",),
    "NA,1,,2,": ("missing_key",),
    "a,NaN,,2,": ("missing_key",),
}


def test_parse_deliveries_handles_valid_and_malformed_lines(spark):
    content = '\ufeffcust_id,TX_DATE,"memo",tx_amt,tx_amt\r\n\n' + "\r\n".join(
        CSV_LINE_CASES
    )
    files = [
        ("mixed", content),
        ("null", None),
        ("empty", ""),
        ("header", "cust_id\n"),
        ("headless", "\nx"),
    ]
    parsed = sorted(
        parse_deliveries(spark.createDataFrame(files, FILES_SCHEMA)).collect()
    )
    assert parsed[0][:3] == ("headless", 2, "missing_key")
    assert [row.line_no for row in parsed[1:]] == list(
        range(3, len(CSV_LINE_CASES) + 3)
    )
    for row, (line, expected) in zip(parsed[1:], CSV_LINE_CASES.items()):
        assert (row.status, row.cust_id, row.tx_date, row.tx_amt) == (
            *expected,
            None,
            None,
            None,
        )[:4], line
        assert row.text == (None if row.status == "ok" else line)


def test_parsed_deliveries_match_stdlib_csv_reader(spark, data_dir):
    parsed = {
        (row.file_name, row.line_no): row
        for row in dp_file_parse(spark, data_dir).collect()
    }
    records = {}
    for file in pq.read_table(f"{data_dir}/dp_files.parquet").to_pylist():
        header, *lines = (
            next(csv.reader([line]))
            for line in (file["content"] or "").lstrip("\ufeff").split("\n")
        )
        names = [name.lower() for name in header]
        records |= {
            (file["file_name"], line_no): dict(zip(names, line))
            for line_no, line in enumerate(lines, 2)
            if line
        }
    assert parsed.keys() == records.keys()
    valid_rows = {line: row for line, row in parsed.items() if row.status == "ok"}
    assert 0.9 < len(valid_rows) / len(parsed) < 1
    for line, row in valid_rows.items():
        for name in COLUMNS:
            text = records[line].get(name, "")
            parse = str if name in ("cust_id", "debit_credit") else Decimal
            assert row[name] == (
                None if text in ("", "NA", "NaN", "NULL") else parse(text)
            )


def test_ledger_skips_loaded_files_and_retries_incomplete_load(spark, tmp_path):
    files_df = spark.createDataFrame(
        [(name, "cust_id,tx_date\na,1\nb") for name in "xyz"], FILES_SCHEMA
    )
    ledger = DeliveryLedger(spark, str(tmp_path))
    ledger.load(files_df.where("file_name = 'x'"))
    ledger.load(files_df.where("file_name != 'z'"))
    (tmp_path / "load=000002" / "_SUCCESS").unlink()
    for _ in range(2):
        ledger.load(files_df)
    assert sorted(row.file_name for row in ledger.transactions().collect()) == list(
        "xyz"
    )
    assert sorted(ledger.quarantine().collect()) == [
        (name, 3, "bad_shape", "b") for name in "xyz"
    ]


def test_store_keeps_previous_version_when_write_fails(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert store.read("numbers").count() == 3
    assert store.stage("numbers", "a", lambda: spark.range(5)).count() == 5
    assert store.stage("numbers", "a", lambda: spark.range(6)).count() == 5
    assert store.stage("numbers", "b", lambda: spark.range(7)).count() == 7


def test_retention_removes_only_superseded_dirs_from_same_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGES", 1)
    versions = [spark.sql(f"SELECT 7 AS key, {value} AS value") for value in range(4)]
    KeyedTable(spark, str(tmp_path), ["key"], versions[0].schema).upsert(versions[0])
    table = KeyedTable(spark, str(tmp_path), ["key"], versions[0].schema, retention=1)
    for version in versions[1:]:
        assert table.upsert(version).collect() == version.collect()
    assert sorted(
        int(bucket_dir.parent.name[:10]) for bucket_dir in tmp_path.glob("*/bucket=*")
    ) == [1, 5, 6, 7]
    assert KeyedTable(
        spark, str(tmp_path), ["key"], versions[0].schema
    ).read().collect() == [(7, 3)]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGES", 2)

    def create_changes_df(values_sql):
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(value, key, deleted)")

    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        create_changes_df("('', 0, true)").drop("deleted").schema,
    )
    assert table.read().isEmpty()
    table.upsert(create_changes_df("('a', 1, false), ('b', 2, false), ('x', 9, true)"))
    for _ in range(2):
        table.upsert(create_changes_df("('c', 2, false), ('a', 1, true)"))
        assert table.read().collect() == [("c", 2)]
    table.upsert(create_changes_df("('d', 1, false)"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).selectExpr(
                "string(raise_error('stopped')) AS value", "int(id) AS key"
            )
        )
    assert sorted(table.read().collect()) == [("c", 2), ("d", 1)]
    assert any(Path(tmp_path).glob("*-compacted-*"))
