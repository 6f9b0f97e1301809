"""Compute ranking and classification metrics for any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate, with_sql_columns, top_n_per_group
from alertrisk.operators.alerts import FALSE_ALARM, REPORTED
from alertrisk.operators.joins import attach
from alertrisk.operators.ranking import with_row_index
from alertrisk.session import materialize

_CONFUSION_COUNTS = {
    "true_pos": f"count_if(sar_prob > 0.5 AND sar_flag = {REPORTED})",
    "false_pos": f"count_if(sar_prob > 0.5 AND sar_flag = {FALSE_ALARM})",
    "false_neg": f"count_if(sar_prob <= 0.5 AND sar_flag = {REPORTED})",
    "true_neg": f"count_if(sar_prob <= 0.5 AND sar_flag = {FALSE_ALARM})",
}
_CONFUSION_RATES = {
    "accuracy": "try_divide(true_pos + true_neg, true_pos + false_pos + false_neg + true_neg)",
    "recall": "coalesce(try_divide(true_pos, true_pos + false_neg), 0D)",
}


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add the predicted class as ``predicted`` and its probability as ``confidence``."""
    return with_sql_columns(
        scores,
        predicted="int(sar_prob > 0.5)",
        confidence="greatest(sar_prob, 1 - sar_prob)",
    )


def ranking_precision(
    scores: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute each group's precision at the rank where all but one of the positives (reported alerts) are found.

    Labelled alerts are ranked by descending ``sar_prob``, then ascending key. ``cutoff_key`` is the
    second-to-last positive and ``idx`` its 0-based position. With ``P`` positives, ``precision`` is
    ``(P - 1) / idx`` and can exceed 1, ``precision_legacy`` is ``P / idx`` and ``precision_standard``
    is the textbook ``(P - 1) / (idx + 1)``. They are null where undefined.

    Finding the cutoff and counting the alerts ranked above it avoids a full sort.
    ``scores`` is scanned twice; ``extra_aggs`` are computed in the same aggregation as the counts.
    """
    lowest_positives_df = top_n_per_group(
        scores.where(f"sar_flag = {REPORTED}"), by, ["sar_prob", "alert_key DESC"], 2
    )
    cutoffs_df = lowest_positives_df.where("rank = 2").selectExpr(
        *by, "sar_prob AS cutoff_prob", "alert_key AS cutoff_key"
    )
    is_above_cutoff = (
        "sar_prob > cutoff_prob OR (sar_prob = cutoff_prob AND alert_key < cutoff_key)"
    )
    counts_df = aggregate(
        attach(
            scores.select(*by, "alert_key", "sar_flag", "sar_prob"),
            materialize(cutoffs_df),
            by,
            "left",
        ),
        by,
        alerts="count(*)",
        positives=f"count_if(sar_flag = {REPORTED})",
        cutoff_key="max(cutoff_key)",
        idx=f"sum(int({is_above_cutoff}))",
        **extra_aggs,
    )
    return with_sql_columns(
        counts_df,
        precision="try_divide(positives - 1, idx)",
        precision_legacy="try_divide(positives, idx)",
        precision_standard="(positives - 1) / (idx + 1)",
    )


def holdout_precision(
    masked_df: DataFrame, score_col: str = "sar_prob"
) -> float | None:
    """Compute ``ranking_precision`` on the held-out labels of a table produced by ``Holdout.mask``."""
    holdout_df = masked_df.where(
        f"data_type = 'ts' AND sar_flag_raw IN ({FALSE_ALARM}, {REPORTED})"
    ).selectExpr(
        "data_type", "alert_key", "sar_flag_raw AS sar_flag", f"{score_col} AS sar_prob"
    )
    result = ranking_precision(materialize(holdout_df), ["data_type"]).first()
    return result.precision if result else None


def ranking_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of labelled alerts, or ``None`` if either class is missing.

    Uses the Mann-Whitney U statistic on the ranks of the positives, so no pairs are formed. Ties count as half.
    """
    ranked_df = with_row_index(
        scores.select("alert_key", "sar_flag", "sar_prob"), ["sar_prob", "alert_key"]
    )
    positive_count_sql = f"count_if(sar_flag = {REPORTED})"
    by_score_df = aggregate(
        ranked_df,
        ["sar_prob"],
        place="avg(idx)",
        alerts="count(*)",
        reports=f"double({positive_count_sql})",
    )
    u_statistic_sql = "sum(place * reports) - sum(reports) * (sum(reports) - 1) / 2"
    return by_score_df.selectExpr(
        f"try_divide({u_statistic_sql}, sum(reports) * sum(alerts - reports))"
    ).first()[0]


def confusion_matrix(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, ``accuracy`` and ``recall`` per group, treating scores above 0.5 as positive."""
    return with_sql_columns(
        aggregate(scores, by, **_CONFUSION_COUNTS), **_CONFUSION_RATES
    )


def quality(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``precision``, ``accuracy`` and ``recall`` per group, in the two passes of ``ranking_precision``."""
    metrics_df = with_sql_columns(
        ranking_precision(scores, by, **_CONFUSION_COUNTS), **_CONFUSION_RATES
    )
    return metrics_df.select(*by, "alerts", "precision", "accuracy", "recall")
