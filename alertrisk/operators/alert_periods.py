"""Pre-filter transactions, before any shuffle, to those that may fall in an alert's lookback window.

Customers are hashed to slots, and days are bucketed into periods. A slot has one bit per period, which is set if the
period overlaps the lookback window of an alert for one of its customers. The bitmap is bounded in size and broadcast.
As in a Bloom filter, collisions between customers or periods cause false positives, but never false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate
from alertrisk.operators.joins import BROADCAST_BYTES
from alertrisk.session import materialize

MAX_SLOTS = BROADCAST_BYTES // 8
_SLOTS_PER_ALERT = 4
# The overhead of a broadcast row is several times the size of a slot, so each row (line) packs many slots.
_SLOTS_PER_LINE = 64


def _slot_sql(num_slots: int) -> str:
    return f"pmod(xxhash64(string(cust_id)), {num_slots})"


def _period_bit_sql(day: str, period_days: int) -> str:
    return f"shiftleft(1L, int(pmod(floor(({day}) / {period_days}), 64)))"


@dataclass(frozen=True)
class AlertPeriodBitmap:
    """A bitmap of ``slots`` hash slots packed into the rows of ``lines``, with one bit per ``period`` days."""

    lines: DataFrame
    slots: int
    period: int

    @classmethod
    def of(cls, alerts: DataFrame, lookback_days: int) -> AlertPeriodBitmap:
        """Build a bitmap covering each alert's day and the ``lookback_days`` before it. Scans the alerts twice."""
        num_slots = min(max(_SLOTS_PER_ALERT * alerts.count(), 1), MAX_SLOTS)
        period_days = max(math.ceil(lookback_days / 2), 1)
        # These three offsets are at most one period apart, so they cover every period in the window.
        bits_sql = " | ".join(
            _period_bit_sql(f"bigint(day) - {offset}", period_days)
            for offset in (0, period_days, lookback_days)
        )
        alert_bits_df = alerts.where("day IS NOT NULL").selectExpr(
            f"{_slot_sql(num_slots)} DIV {_SLOTS_PER_LINE} AS line",
            f"{_slot_sql(num_slots)} % {_SLOTS_PER_LINE} AS place",
            f"{bits_sql} AS bits",
        )
        slot_bits_df = aggregate(
            alert_bits_df.repartition("line"), ["line", "place"], bits="bit_or(bits)"
        )
        lines_df = aggregate(
            slot_bits_df,
            ["line"],
            filled="map_from_entries(collect_list(struct(place, bits)))",
        )
        dense_array_sql = f"transform(sequence(0L, {_SLOTS_PER_LINE - 1}L), place -> coalesce(try_element_at(filled, place), 0L))"
        return cls(
            materialize(
                lines_df.selectExpr(
                    "line AS bitmap_line", f"{dense_array_sql} AS bitmap"
                )
            ),
            num_slots,
            period_days,
        )

    def within(self, transactions: DataFrame, day: str) -> DataFrame:
        """Keep the transactions whose ``day`` column falls in a period whose bit is set for their customer."""
        slot_sql = _slot_sql(self.slots)
        bit_is_set_sql = f"(bitmap[int({slot_sql} % {_SLOTS_PER_LINE})] & {_period_bit_sql(f'`{day}`', self.period)}) != 0"
        join_condition = F.expr(
            f"bitmap_line = {slot_sql} DIV {_SLOTS_PER_LINE} AND {bit_is_set_sql}"
        )
        return transactions.join(F.broadcast(self.lines), join_condition, "left_semi")
