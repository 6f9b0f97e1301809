"""Schemas of the eight source extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY = LongType()
TEXT = StringType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(12, 6)

# ``load_date`` is the day a row was ingested. Only incremental jobs use it, so extracts may omit it.
OPTIONAL_COLUMNS = frozenset({"load_date"})

# File names of the extracts as delivered by the bank.
SOURCE_FILE_NAMES = {
    "custinfo": "public_train_x_custinfo_full_hashed.csv",
    "train_alert": "train_x_alert_date.csv",
    "train_answer": "train_y_answer.csv",
    "public_alert": "public_x_alert_date.csv",
    "cdtx": "public_train_x_cdtx0001_full_hashed.csv",
    "dp": "public_train_x_dp_full_hashed.csv",
    "remit": "public_train_x_remit1_full_hashed.csv",
    "ccba": "public_train_x_ccba_full_hashed.csv",
}
ALERT_TABLES = ("custinfo", "train_alert", "train_answer", "public_alert")


@dataclass(frozen=True)
class ExtractSchema:
    """The schema of an extract. Undeclared columns are dropped, or read as numeric if ``keeps_extra`` is set."""

    name: str
    columns: dict[str, DataType]
    keeps_extra: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


EXTRACT_SCHEMAS = {
    extract.name: extract
    for extract in (
        ExtractSchema(
            "custinfo",
            {
                "alert_key": KEY,
                "cust_id": TEXT,
                "risk_rank": INT,
                "occupation_code": INT,
                "total_asset": MONEY,
                "age": INT,
            },
            keeps_extra=True,
        ),
        ExtractSchema("train_alert", {"alert_key": KEY, "date": INT}),
        ExtractSchema("train_answer", {"alert_key": KEY, "sar_flag": INT}),
        ExtractSchema("public_alert", {"alert_key": KEY, "date": INT}),
        ExtractSchema(
            "cdtx",
            {
                "cust_id": TEXT,
                "date": INT,
                "country": INT,
                "cur_type": INT,
                "amt": MONEY,
                "load_date": INT,
            },
        ),
        ExtractSchema(
            "dp",
            {
                "cust_id": TEXT,
                "tx_date": INT,
                "debit_credit": TEXT,
                "tx_amt": MONEY,
                "exchg_rate": RATE,
                "tx_type": INT,
                "info_asset_code": INT,
                "txbranch": INT,
                "cross_bank": INT,
                "atm": INT,
                "load_date": INT,
            },
        ),
        ExtractSchema(
            "remit",
            {
                "cust_id": TEXT,
                "trans_date": INT,
                "trans_no": INT,
                "trade_amount_usd": MONEY,
                "load_date": INT,
            },
        ),
        ExtractSchema(
            "ccba",
            {
                "cust_id": TEXT,
                "byymm": INT,
                "lupay": MONEY,
                "usgam": MONEY,
                "cycam": MONEY,
                "clamt": MONEY,
                "csamt": MONEY,
                "inamt": MONEY,
                "cucsm": MONEY,
                "cucah": MONEY,
            },
        ),
    )
}
