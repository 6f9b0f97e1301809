"""Define feature groups and feature sets, and assemble them into model input vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate, array_expr
from alertrisk.operators.alerts import ALERT_COLUMNS

NON_FEATURE_COLUMNS = (*ALERT_COLUMNS, "sar_flag_nunique")
FEATURE_GROUPS = ("Profile", "Year", "ADate", "ADateDiff", "Accum", "AccumDiff")
ALL_FEATURES = "all"


def _build_feature_sets() -> dict[str, frozenset[str]]:
    """Map each feature set name to its feature groups.

    Each letter selects a group. ``_Diff`` sets use differences instead of levels; ``_Composite`` sets use both.
    """
    level_groups = {"P": "Profile", "D": "ADate", "A": "Accum", "Y": "Year"}
    diff_groups = level_groups | {"D": "ADateDiff", "A": "AccumDiff"}
    feature_sets = {}
    for letters in ("D", "PD", "PDA", "PDAY"):
        levels = frozenset(map(level_groups.get, letters))
        diffs = frozenset(map(diff_groups.get, letters))
        feature_sets |= {
            letters: levels,
            f"{letters}_Diff": diffs,
            f"{letters}_Composite": levels | diffs,
        }
    return feature_sets


FEATURE_SETS = _build_feature_sets()


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names sorted by code point, which is their order in every vector."""
    return sorted(name for name in df.columns if name not in NON_FEATURE_COLUMNS)


def group_features(names: Iterable[str]) -> dict[str, list[str]]:
    """Assign features to ``FEATURE_GROUPS`` by suffix, raising ``ValueError`` for an unknown suffix."""
    groups: dict[str, list[str]] = {group: [] for group in FEATURE_GROUPS}
    for name in names:
        suffix = name.rpartition("_")[2]
        if suffix not in groups:
            raise ValueError(
                f"feature {name} belongs to none of the groups {', '.join(FEATURE_GROUPS)}"
            )
        groups[suffix].append(name)
    return groups


def select_features(df: DataFrame, selection: str = ALL_FEATURES) -> list[str]:
    """Return the feature names for ``selection``: a feature set, a single group or ``ALL_FEATURES``."""
    if selection == ALL_FEATURES:
        return get_feature_names(df)
    if selection not in (*FEATURE_SETS, *FEATURE_GROUPS):
        raise ValueError(
            f"unknown feature selection {selection}; use one of {(*FEATURE_SETS, *FEATURE_GROUPS)}"
        )
    groups = group_features(get_feature_names(df))
    return sorted(
        name
        for group in FEATURE_SETS.get(selection, [selection])
        for name in groups[group]
    )


def zero_filled_vector_sql(names: Iterable[str]) -> str:
    """Return SQL for the model input: an array of the named features as doubles, with nulls replaced by 0."""
    return array_expr(names, "coalesce(double({}), 0D)")


def to_vectors(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Assemble the named features (default: all) into ``features``, keeping each alert's key, day and label."""
    names = get_feature_names(df) if names is None else names
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks features: {', '.join(missing)}")
    passthrough_cols = [
        name for name in ("alert_key", "day", "sar_flag") if name in df.columns
    ]
    return df.selectExpr(
        *passthrough_cols, f"{zero_filled_vector_sql(names)} AS features"
    )


def expand_feature_sets(
    df: DataFrame, selections: Iterable[str] = tuple(FEATURE_SETS)
) -> DataFrame:
    """Return one row per alert and ``feature_set``, with that set's vector as ``features``."""
    map_entries = ", ".join(
        f"'{name}', {zero_filled_vector_sql(select_features(df, name))}"
        for name in selections
    )
    # Build the map in a projection, which gets codegen; inside a generator the expressions would be interpreted.
    sets_df = df.selectExpr("alert_key", "sar_flag", f"map({map_entries}) AS sets")
    # explode_outer stops Spark from building each map a second time to check that it is not empty.
    exploded_df = sets_df.selectExpr(
        "alert_key", "sar_flag", "explode_outer(sets) AS (feature_set, features)"
    )
    return exploded_df.where("feature_set IS NOT NULL")


def describe_features(df: DataFrame) -> DataFrame:
    """Return the group, non-null and null counts, minimum and maximum of each feature."""
    names = get_feature_names(df)
    catalog_df = df.sparkSession.sql(
        "SELECT * FROM VALUES {} AS catalog(position, feature, feature_group)".format(
            ", ".join(
                f"({names.index(name)}, '{name}', '{group}')"
                for group, members in group_features(names).items()
                for name in members
            )
        )
    )
    stats_df = aggregate(
        df.selectExpr(f"posexplode({array_expr(names)}) AS (position, value)"),
        ["position"],
        filled="count(value)",
        missing="count_if(value IS NULL)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return (
        catalog_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, ["filled", "missing"])
    )
