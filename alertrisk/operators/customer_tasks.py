"""Co-locate all rows of a customer in one partition, using a single shuffle of compact rows.

Most customers have few transactions per day, so the raw rows are smaller than their daily aggregates and are
aggregated after the shuffle. Only hot keys (the busiest customers) are pre-aggregated, to one row per day. Customer
ids are often longer than the rest of a transaction, so they are replaced by a 128-bit hash before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.draws import DEFAULT_SEED
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.operators.joins import MAX_HOT_KEYS
from alertrisk.session import run_concurrently, get_task_count

# A task can aggregate and sort this many transactions without spilling.
TRANSACTIONS_PER_TASK = 300_000
# A customer with more transactions is a hot key. This corresponds to about _HOT_KEY_SAMPLE_THRESHOLD sampled rows.
BUSY_TRANSACTIONS = 100_000
_HOT_KEY_SAMPLE_THRESHOLD = 50

_CUST_ID_HASH_SQL = "unhex(left(sha2(string(cust_id), 256), 32))"


def hash_customer_ids(rows: DataFrame) -> DataFrame:
    """Replace ``cust_id`` with its 128-bit hash."""
    return with_sql_columns(rows, cust_id=_CUST_ID_HASH_SQL)


@dataclass(frozen=True)
class CustomerPartitioner:
    """The partition count (``tasks``) and the hot-key customer ids (``busy``). Both affect only performance, not results."""

    tasks: int
    busy: tuple[str, ...]

    @classmethod
    def of(cls, transaction_dfs: Iterable[DataFrame]) -> CustomerPartitioner:
        """Choose the partition count and detect hot keys in the transaction tables, reading only ``cust_id``."""
        ids_df = union_by_name(df.select("cust_id") for df in transaction_dfs)
        sample_df = ids_df.sample(
            min(_HOT_KEY_SAMPLE_THRESHOLD / BUSY_TRANSACTIONS, 1.0), DEFAULT_SEED
        )
        hot_keys_df = aggregate(sample_df, ["cust_id"], seen="count(*)").where(
            f"seen > {_HOT_KEY_SAMPLE_THRESHOLD}"
        )
        top_keys_df = hot_keys_df.orderBy(F.desc("seen"), "cust_id").limit(MAX_HOT_KEYS)
        row_count, hot_key_rows = run_concurrently(
            ids_df.sparkSession, [ids_df.count, top_keys_df.collect]
        )
        return cls(
            get_task_count(ids_df.sparkSession, row_count, TRANSACTIONS_PER_TASK),
            tuple(row.cust_id for row in hot_key_rows),
        )

    @property
    def is_busy(self) -> Column:
        """Null-safe predicate for whether a row's unhashed ``cust_id`` is a hot key. Apply it before ``place``."""
        is_non_null_hot_key = F.col("cust_id").isin(
            [cust_id for cust_id in self.busy if cust_id is not None]
        )
        return (
            F.when(F.col("cust_id").isNull(), None in self.busy).otherwise(
                is_non_null_hot_key
            )
            if self.busy
            else F.lit(False)
        )

    def place(self, rows: DataFrame, *hashed_dfs: DataFrame) -> DataFrame:
        """Hash ``cust_id`` and repartition by it. The results are co-partitioned and join without another shuffle.

        Any ``hashed_dfs``, which must already have been through ``hash_customer_ids``, are unioned with ``rows``.
        """
        return union_by_name([hash_customer_ids(rows), *hashed_dfs]).repartition(
            self.tasks, "cust_id"
        )
