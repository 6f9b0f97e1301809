"""Aggregate transactions by customer and day, computing all segments of a source in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate
from alertrisk.operators.alerts import CUSTOMER_DAY_KEYS

# Codes used in the bank's extracts.
HOME_CURRENCY = 47
HOME_COUNTRY = 130
IS_COUNTER_CASH = "tx_type <=> 1 AND info_asset_code <=> 12"

DAILY_SUFFIX = "_ADate"


@dataclass(frozen=True)
class TransactionSource:
    """Configuration for aggregating one transaction table into daily measures.

    ``segments`` maps names to SQL predicates. Each segment produces ``<name>Amt<segment>`` and
    ``<name>Cnt<segment>``. Both are null on days with no rows in the segment; null amounts count as 0.
    """

    name: str
    day: str
    amount: str
    segments: Mapping[str, str]
    counts_as: str = "1"
    other_measures: Mapping[str, str] = field(default_factory=dict)

    def prepared(
        self, transactions: DataFrame, amount_col: str = "amount"
    ) -> DataFrame:
        """Rename the date column to ``day`` and add the amount as ``amount_col``, with nulls replaced by 0."""
        renamed_df = transactions.withColumnRenamed(self.day, "day")
        return renamed_df.selectExpr("*", f"coalesce({self.amount}, 0) AS {amount_col}")

    def measures(self, amount_col: str = "amount") -> dict[str, str]:
        """Return the SQL aggregate for each daily column, using the ``amount_col`` added by ``prepared``."""
        measures = {}
        for segment, predicate in self.segments.items():
            measures[f"Amt{segment}"] = f"sum(if({predicate}, {amount_col}, NULL))"
            measures[f"Cnt{segment}"] = f"sum(if({predicate}, {self.counts_as}, NULL))"
        measures |= self.other_measures
        return {
            f"{self.name}{name}{DAILY_SUFFIX}": sql for name, sql in measures.items()
        }


def make_deposit_source(
    convert_fx: bool = False, debit_code: str = "DB"
) -> TransactionSource:
    """Create the account transaction source, in each account's currency or, with ``convert_fx``, the home currency."""
    return TransactionSource(
        name="dp",
        day="tx_date",
        amount="tx_amt * exchg_rate" if convert_fx else "tx_amt",
        segments={
            "": "true",
            "CR": "debit_credit = 'CR'",
            "DB": f"debit_credit = '{debit_code}'",
            "CC": IS_COUNTER_CASH,
            "NCC": f"NOT ({IS_COUNTER_CASH})",
            "CBank": "cross_bank = 1",
            "InBank": "cross_bank = 0",
            "ATM": "atm = 1",
            "NATM": "atm = 0",
        },
        other_measures={"BranchNunique": "count(DISTINCT txbranch)"},
    )


CARDS = TransactionSource(
    name="cdtx",
    day="date",
    amount="amt",
    segments={
        "": "true",
        "NTD": f"cur_type <=> {HOME_CURRENCY}",
        "FC": f"NOT cur_type <=> {HOME_CURRENCY}",
        "TW": f"country <=> {HOME_COUNTRY}",
        "F": f"NOT country <=> {HOME_COUNTRY}",
    },
)
DEPOSITS = make_deposit_source()
REMITTANCES = TransactionSource(
    name="remit",
    day="trans_date",
    amount="trade_amount_usd",
    segments={"": "true"},
    counts_as="int(trans_no IS NOT NULL)",
)
SOURCES = (CARDS, DEPOSITS, REMITTANCES)


def compute_daily_totals(
    transactions: DataFrame, source: TransactionSource
) -> DataFrame:
    """Compute the source's measures per customer and active day, as exact decimals. Also supports streaming input."""
    return aggregate(
        source.prepared(transactions), CUSTOMER_DAY_KEYS, **source.measures()
    )


def get_daily_measures(daily_df: DataFrame) -> list[str]:
    """Return the measure names of a daily table, without ``DAILY_SUFFIX``."""
    return [
        name.removesuffix(DAILY_SUFFIX)
        for name in daily_df.columns
        if name.endswith(DAILY_SUFFIX)
    ]
