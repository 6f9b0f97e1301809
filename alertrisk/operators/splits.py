"""Split and sample alerts: by time, by label, and at random with exact class sizes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from alertrisk.functions.draws import DEFAULT_SEED, random_key_expr
from alertrisk.functions.expressions import with_sql_columns, union_by_name
from alertrisk.operators.alerts import IS_LABELLED, UNLABELLED
from alertrisk.operators.ranking import with_row_index
from alertrisk.session import materialize


@dataclass(frozen=True)
class Holdout:
    """A validation period from day ``start`` (inclusive) to day ``end`` (exclusive)."""

    start: int = 333
    end: int = 365

    @property
    def training_rows(self) -> str:
        """SQL predicate that selects the training set: labelled alerts before the holdout period."""
        return f"{IS_LABELLED} AND day < {self.start}"

    def tag(self, alerts: DataFrame) -> DataFrame:
        """Keep alerts before ``end`` and add ``data_type``: ``tr`` before the holdout period, ``ts`` within it."""
        return with_sql_columns(
            alerts.where(f"day < {self.end}"),
            data_type=f"if(day < {self.start}, 'tr', 'ts')",
        )

    def mask(self, alerts: DataFrame) -> DataFrame:
        """Apply ``tag`` and mask the holdout labels, keeping the original labels in ``sar_flag_raw``."""
        masked_label_expr = f"if(data_type = 'ts', {UNLABELLED}, sar_flag)"
        return with_sql_columns(
            self.tag(alerts), sar_flag=masked_label_expr, sar_flag_raw="sar_flag"
        )


def with_split_tag(alerts: DataFrame) -> DataFrame:
    """Add ``data_type``: ``tr`` for labelled alerts and ``ts`` for unlabelled alerts to be scored."""
    return with_sql_columns(alerts, data_type=f"if({IS_LABELLED}, 'tr', 'ts')")


def _with_random_key(alerts: DataFrame, seed: int, salt: str) -> DataFrame:
    return with_sql_columns(alerts, ticket=random_key_expr(seed, salt, "alert_key"))


def split_by_class(
    alerts: DataFrame, share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``split``: ``val`` for a random ``share`` of each class (rounded to nearest), else ``tr``."""
    fraction = Fraction(str(share))
    val_size_expr = f"(2 * group_size * {fraction.numerator} + {fraction.denominator}) DIV {2 * fraction.denominator}"
    ranked_df = with_row_index(
        _with_random_key(alerts, seed, "split"),
        ["ticket", "alert_key"],
        by=["sar_flag"],
    )
    return ranked_df.selectExpr(
        *alerts.columns, f"if(idx < {val_size_expr}, 'val', 'tr') AS split"
    )


def deal_folds(
    alerts: DataFrame, folds: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``fold`` column.

    Rows are ordered by class, randomly within each, and assigned round-robin to balance class counts and fold sizes.
    """
    ranked_df = with_row_index(
        _with_random_key(alerts, seed, "fold"), ["sar_flag", "ticket", "alert_key"]
    )
    return ranked_df.selectExpr(*alerts.columns, f"int(idx % {folds}) AS fold")


def stratified_sample(
    df: DataFrame, limit: int, class_counts: Mapping[int, int]
) -> DataFrame:
    """Downsample to about ``limit`` rows, preserving class proportions and at least one row per class.

    ``class_counts`` is the input row count per label. The rows with the smallest random key (``ticket``) are kept.
    Only the keys are ranked, not the full rows.
    """
    total = sum(class_counts.values())
    if total <= limit:
        return df
    ranked_df = with_row_index(
        df.select("sar_flag", "ticket"), ["ticket"], by=["sar_flag"]
    )
    cutoffs = ranked_df.where(
        f"idx + 1 = greatest(group_size * {limit} DIV {total}, 1)"
    ).collect()
    return df.where(
        " OR ".join(
            f"sar_flag = {row.sar_flag} AND ticket <= {row.ticket}L" for row in cutoffs
        )
    )


def sample_cohort(
    alerts: DataFrame, sample_sizes: Mapping[int, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly downsample each label in ``sample_sizes`` to the given size, keeping all rows of other labels.

    ``draw`` is the 1-based row number within each label.
    """
    keyed_df = _with_random_key(alerts, seed, "cohort")
    sample_dfs = [
        keyed_df.where(f"sar_flag = {label}").orderBy("ticket", "alert_key").limit(size)
        for label, size in sample_sizes.items()
    ]
    cohort_df = materialize(
        union_by_name(
            [*sample_dfs, keyed_df.where(~keyed_df.sar_flag.isin(list(sample_sizes)))]
        )
    )
    ranked_df = with_row_index(cohort_df, ["ticket", "alert_key"], by=["sar_flag"])
    return ranked_df.selectExpr("idx + 1 AS draw", *alerts.columns)
