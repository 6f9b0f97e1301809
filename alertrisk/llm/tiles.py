"""Partition the pairwise comparisons within a group of any size into tiles of bounded size.

Each member has a group key, ``place``, and two integer weights: ``down`` for its role as a query and ``across``
for its role as a candidate. A weight of 0 means the member does not have that role. The tiles of a group form a
grid, in which each query is replicated along one row and each candidate along one column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alertrisk.functions.expressions import aggregate, with_sql_columns
from alertrisk.llm.shuffles import skew_aware_join


def compute_tile_grids(
    members: DataFrame, tile_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the grid ``height``, ``width`` and total replicated weight (``copied``) of each group that has a pair."""
    agg_exprs = {
        "seeking": "sum(down)",
        "sought": "sum(across)",
        "both": "sum(least(down, across))",
        "members": "count(*)",
    }
    grids = aggregate(members, [*by, "place"], **agg_exprs).where(
        "seeking > 0 AND sought > 0 AND members > 1"
    )
    grids = with_sql_columns(
        grids,
        height=f"ceil(seeking / {tile_size})",
        width=f"ceil(sought / {tile_size})",
    )
    return grids.selectExpr(
        *by,
        "place",
        "height",
        "width",
        "sought * height + seeking * width - `both` AS copied",
    )


def replicate_to_tiles(members: DataFrame, tile_size: int, id_expr: str) -> DataFrame:
    """Replicate members so that each query-candidate pair in a group appears in exactly one ``tile``.

    ``seeks_here`` and ``sought_here`` flag a replica as a query or a candidate in its tile. Members are
    hash-partitioned by the SQL expression ``id_expr``, so the total weight on each side of a tile is at most
    ``tile_size`` on average.
    """
    assigned = skew_aware_join(
        members, compute_tile_grids(members, tile_size), ["place"]
    )
    assigned = with_sql_columns(
        assigned,
        y=f"pmod(xxhash64({id_expr}), height)",
        x=f"pmod(xxhash64({id_expr}, 1), width)",
    )
    cells_expr = """array_union(
        if(across > 0, transform(sequence(0L, height - 1), each -> each * width + x), array()),
        if(down > 0, sequence(y * width, y * width + width - 1), array()))"""
    role_exprs = (
        "down > 0 AND cell DIV width = y AS seeks_here",
        "across > 0 AND cell % width = x AS sought_here",
    )
    assigned = assigned.selectExpr("*", f"explode({cells_expr}) AS cell")
    return assigned.selectExpr(
        "xxhash64(place, cell) AS tile",
        *members.drop("place", "down", "across").columns,
        *role_exprs,
    )
