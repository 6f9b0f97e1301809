"""Balance training sets by oversampling positives (reported alerts) or undersampling negatives (false alarms).

A sampler first builds a plan of narrow rows: the source positive, the neighbour to interpolate towards, and
the interpolation factor. Vectors are joined last, or not at all if the learner can use the plan directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame

from alertrisk.functions.batches import (
    Columns,
    get_arrow_columns,
    map_batches,
    space_lookup_expr,
    partition_by_column,
    to_matrix,
    with_default_space,
)
from alertrisk.functions.block_search import NEIGHBOUR_PREFIX
from alertrisk.functions.draws import DEFAULT_SEED, choice, uniform
from alertrisk.functions.expressions import aggregate, with_sql_columns, union_by_name
from alertrisk.models.kernel_svm import KernelModel, fit_kernel_svms
from alertrisk.operators.alerts import FALSE_ALARM, REPORTED
from alertrisk.operators.categories import Binning
from alertrisk.operators.joins import NARROW_ROW_BYTES, attach
from alertrisk.operators.neighbour_graph import approximate_nearest_neighbours
from alertrisk.operators.neighbours import NeighbourIndex, nearest_neighbours
from alertrisk.operators.ranking import with_row_index
from alertrisk.session import computed_once, materialize, get_vector_task_count

SAMPLERS = (
    "adasyn",
    "smote_nominal",
    "svm_smote",
    "random_oversample",
    "smote",
    "borderline_smote",
    "tomek_links",
    "borderline_smote_tomek",
)

# Synthetic rows interpolate towards the K nearest positives; a positive's neighbourhood is its M nearest alerts.
SMOTE_K_NEIGHBOURS = 5
SMOTE_M_NEIGHBOURS = 10
# Maximum extrapolation beyond a safe support vector, as a fraction of the distance to its neighbour.
EXTRAPOLATION_STEP = 0.5
# About this many draws from one positive share a ``lot``, which bounds group sizes when grouping by positive and lot.
DRAWS_PER_BATCH = 1024

ANCHOR_KEYS = ["space", "alert_key", "rank"]
_ROW_KEYS = ("added", "row_id")


@dataclass(frozen=True)
class ResamplingPlan:
    """The rows that a sampler adds to or removes from a training set.

    Each row of ``draws`` joins to ``anchors`` on ``ANCHOR_KEYS`` and adds a positive interpolated by the
    factor ``gap`` from ``features`` to ``neighbour_features``; a null ``gap`` copies ``features``
    unchanged. ``dropped`` lists the alerts to remove.
    """

    draws: DataFrame | None = None
    anchors: DataFrame | None = None
    dropped: DataFrame | None = None


class Resampler:
    """Resampling methods for materialized, labelled rows with ``alert_key``, ``sar_flag`` and ``features``.

    Each space is a separate training set. Oversamplers raise its positive count to ``ratio`` times its
    negative count. Neighbour searches are shared between samplers, which may run in parallel threads.

    With ``recall`` below 1, the neighbour searches used to generate synthetic rows are approximate,
    which is cheaper on large datasets. Tomek links and the votes of ``smote_nominal`` are always exact.
    """

    def __init__(
        self,
        rows: DataFrame,
        ratio: float = 1.0,
        seed: int = DEFAULT_SEED,
        recall: float = 1.0,
    ):
        self.rows = with_default_space(rows).select(
            "space", "alert_key", "sar_flag", "features"
        )
        self._reports = self.rows.where(f"sar_flag = {REPORTED}")
        self._seed, self._recall = seed, recall
        space_stats = aggregate(
            self.rows,
            ["space"],
            negatives=f"count_if(sar_flag = {FALSE_ALARM})",
            positives=f"count_if(sar_flag = {REPORTED})",
            width="max(size(features))",
        ).collect()
        self._positives = {s.space: s.positives for s in space_stats}
        self._deficits = {
            s.space: max(
                math.floor(Fraction(str(ratio)) * s.negatives) - s.positives, 0
            )
            for s in space_stats
        }
        self._widths = {s.space: s.width for s in space_stats}

    def plan(self, sampler: str) -> ResamplingPlan:
        """Run one of ``SAMPLERS`` by name."""
        if sampler not in SAMPLERS:
            raise ValueError(f"unknown sampler {sampler}; use one of {SAMPLERS}")
        return getattr(self, sampler)()

    def random_oversample(self) -> ResamplingPlan:
        """Duplicate positives sampled with replacement."""
        return self._copies("repeat", self._reports.drop("sar_flag"))

    def smote(self) -> ResamplingPlan:
        """Interpolate between positives and their nearest positive neighbours (Chawla et al., 2002)."""
        return self._segments(
            "smote", self._draw("smote", self._reports.select("space", "alert_key"))
        )

    @computed_once
    def borderline_smote(self) -> ResamplingPlan:
        """Run ``smote`` from positives whose neighbours are at least half, but not all, negative (Han et al., 2005)."""
        borderline_df = self._hostility(SMOTE_M_NEIGHBOURS).where(
            f"hostile BETWEEN {SMOTE_M_NEIGHBOURS // 2} AND {SMOTE_M_NEIGHBOURS - 1}"
        )
        return self._segments(
            "borderline", self._draw("borderline", borderline_df.drop("hostile"))
        )

    def adasyn(self) -> ResamplingPlan:
        """Run ``smote`` with each positive weighted by its number of negative neighbours (He et al., 2008).

        ``row_id`` is numbered separately for each source positive.
        """
        negative_counts_df = self._hostility(SMOTE_K_NEIGHBOURS)
        total_expr = space_lookup_expr(
            dict(negative_counts_df.groupBy("space").sum("hostile").collect())
        )
        quota_expr = f"bigint(rint(try_divide(hostile * {space_lookup_expr(self._deficits)}, {total_expr})))"
        batches_df = with_sql_columns(negative_counts_df, quota=quota_expr).where(
            "quota > 0"
        )
        batches_df = with_sql_columns(
            batches_df, lot=f"explode(sequence(0L, (quota - 1) DIV {DRAWS_PER_BATCH}))"
        )
        row_ids_expr = f"sequence(lot * {DRAWS_PER_BATCH} + 1, least((lot + 1) * {DRAWS_PER_BATCH}, quota))"
        draws_df = batches_df.repartition(
            self._draw_tasks(), "space", "alert_key", "lot"
        ).selectExpr("space", "alert_key", "lot", f"explode({row_ids_expr}) AS row_id")
        return self._segments("adasyn", draws_df)

    def svm_smote(self) -> ResamplingPlan:
        """Oversample from the positives that are support vectors of a kernel SVM (Nguyen et al., 2011).

        If at least half of a support vector's neighbours are negative, new rows are interpolated towards a
        positive neighbour. Otherwise they are extrapolated away from it and have a negative ``gap``.
        Positives with only negative neighbours are treated as noise.
        """
        svm_models = self.machines()

        def filter_support_vectors(batch: pa.Table) -> Iterator[Columns]:
            for space, group in partition_by_column(batch):
                yield get_arrow_columns(
                    group.filter(
                        svm_models[space].margin(to_matrix(group["features"])) <= 1
                    )
                )

        support_df = map_batches(
            self._reports, filter_support_vectors, "space int, alert_key bigint"
        )
        sources_df = (
            self._hostility(SMOTE_M_NEIGHBOURS)
            .where(f"hostile < {SMOTE_M_NEIGHBOURS}")
            .join(support_df, support_df.columns)
        )
        smote_plan = self._segments(
            "support", self._draw("support", materialize(sources_df))
        )
        gap_expr = f"if(2 * hostile >= {SMOTE_M_NEIGHBOURS}, gap, {-EXTRAPOLATION_STEP}D * gap)"
        return replace(
            smote_plan,
            draws=with_sql_columns(smote_plan.draws, gap=gap_expr).drop("hostile"),
        )

    def smote_nominal(self) -> ResamplingPlan:
        """Add rows with the most frequent ``categories`` among a positive's nearest positive neighbours."""
        encoded_df = materialize(self.binning().encode(self._reports))
        neighbours_df = nearest_neighbours(
            encoded_df.drop("categories"), encoded_df, SMOTE_K_NEIGHBOURS, squared=True
        )
        return self._copies("nominal", materialize(self.binning().vote(neighbours_df)))

    def tomek_links(self) -> ResamplingPlan:
        """Drop each negative that forms a pair of mutual nearest neighbours with a positive (Tomek, 1976)."""
        dropped_df = _find_tomek_negatives(
            self.rows, self._index(), self._exact_surroundings().where("rank = 1")
        )
        return ResamplingPlan(dropped=dropped_df)

    def borderline_smote_tomek(self) -> ResamplingPlan:
        """Run ``borderline_smote``, then ``tomek_links`` over the original and synthetic rows together."""
        smote_plan = self.borderline_smote()
        resampled_df = materialize(
            self._numbered(smote_plan).select(*self.rows.columns, *_ROW_KEYS)
        )
        index = NeighbourIndex(resampled_df, 1, _ROW_KEYS)
        nearest_df = materialize(index.search_members(1, {"sar_flag": REPORTED}))
        return replace(
            smote_plan, dropped=_find_tomek_negatives(resampled_df, index, nearest_df)
        )

    @computed_once
    def machines(self) -> dict[int, KernelModel]:
        """Fit one RBF-kernel SVM per space. ``svm_smote`` samples from their support vectors."""
        return fit_kernel_svms(self.rows, cost=1.0, seed=self._seed)

    @computed_once
    def binning(self) -> Binning:
        """Fit the binning that discretizes features for ``smote_nominal``."""
        return Binning.fit(self.rows)

    def added_rows(self, plan: ResamplingPlan) -> DataFrame:
        """Return the rows that ``plan`` adds, with vectors. A source vector is shuffled once for all its neighbours."""
        source_keys = ANCHOR_KEYS[:-1]
        neighbour_cols = ("neighbour_key", "neighbour_features")
        source_aggs = {
            name: f"first({name})"
            for name in plan.anchors.columns
            if name not in (*ANCHOR_KEYS, *neighbour_cols)
        }
        neighbour_map_expr = f"map_from_entries(collect_list(struct(rank, struct({', '.join(neighbour_cols)}))))"
        row_bytes = NARROW_ROW_BYTES + 8 * (1 + SMOTE_K_NEIGHBOURS) * max(
            self._widths.values(), default=0
        )
        anchors_df = aggregate(
            plan.anchors, source_keys, **source_aggs, partners=neighbour_map_expr
        )
        joined_df = attach(
            plan.draws, anchors_df, source_keys, row_bytes=row_bytes
        ).where("map_contains_key(partners, rank)")
        joined_df = with_sql_columns(
            joined_df, **{name: f"partners[rank].{name}" for name in neighbour_cols}
        )
        joined_df = joined_df.select(
            *dict.fromkeys([*plan.draws.columns, *plan.anchors.columns])
        )
        interpolation_expr = (
            "zip_with(features, neighbour_features, (a, b) -> a + gap * (b - a))"
        )
        added_df = with_sql_columns(
            joined_df,
            origin="'added'",
            sar_flag=str(REPORTED),
            features=f"if(gap IS NULL, features, {interpolation_expr})",
        )
        return added_df.drop("rank", "lot", "neighbour_features")

    def training_rows(self, plan: ResamplingPlan) -> DataFrame:
        """Return the resampled training set. ``origin`` and ``row_id`` identify a row; ``alert_key`` is its source."""
        original_df = with_sql_columns(
            self.rows, origin="'original'", row_id="alert_key"
        )
        if plan.dropped is not None:
            original_df = original_df.join(
                plan.dropped, ["space", "alert_key"], "left_anti"
            )
        return (
            original_df
            if plan.draws is None
            else union_by_name([original_df, self.added_rows(plan)])
        )

    def with_tomek_links(self, plan: ResamplingPlan = ResamplingPlan()) -> DataFrame:
        """Return ``training_rows`` with each row's nearest neighbour and its ``linked`` and ``kept`` flags."""
        resampled_df = materialize(self._numbered(plan))
        vectors_df = resampled_df.select("space", *_ROW_KEYS, "sar_flag", "features")
        nearest_df = _flag_tomek_links(
            NeighbourIndex(vectors_df, 1, _ROW_KEYS).search_members(1), _ROW_KEYS
        ).selectExpr(
            "space",
            *_ROW_KEYS,
            "if(neighbour_added = 1, 'added', 'original') AS nearest_origin",
            "neighbour_row_id AS nearest_row_id",
            "linked",
        )
        flagged_df = with_sql_columns(
            resampled_df.join(nearest_df, ["space", *_ROW_KEYS], "left"),
            linked="linked <=> true",
        )
        return with_sql_columns(
            flagged_df, kept=f"NOT linked OR sar_flag = {REPORTED}"
        ).drop("added")

    def _numbered(self, plan: ResamplingPlan) -> DataFrame:
        """Return ``training_rows`` with an ``added`` key that sorts original rows before synthetic ones."""
        return with_sql_columns(self.training_rows(plan), added="int(origin = 'added')")

    @computed_once
    def _index(self) -> NeighbourIndex:
        return NeighbourIndex(self.rows, SMOTE_M_NEIGHBOURS)

    @computed_once
    def _exact_surroundings(self) -> DataFrame:
        return materialize(
            self._index().search_members(SMOTE_M_NEIGHBOURS, {"sar_flag": REPORTED})
        )

    @computed_once
    def _surroundings(self) -> DataFrame:
        if self._recall >= 1:
            return self._exact_surroundings()
        return materialize(
            approximate_nearest_neighbours(
                self._reports, self.rows, SMOTE_M_NEIGHBOURS, self._recall
            )
        )

    @computed_once
    def _partners(self) -> DataFrame:
        if self._recall >= 1:
            pairs_df = NeighbourIndex(self._reports, SMOTE_K_NEIGHBOURS).search_members(
                SMOTE_K_NEIGHBOURS, vectors=True
            )
        else:
            pairs_df = approximate_nearest_neighbours(
                self._reports,
                self._reports,
                SMOTE_K_NEIGHBOURS,
                self._recall,
                vectors=True,
            )
        return materialize(
            pairs_df.selectExpr(
                *ANCHOR_KEYS,
                "features",
                "neighbour_alert_key AS neighbour_key",
                "neighbour_features",
            )
        )

    def _hostility(self, k: int) -> DataFrame:
        """Count the negatives among each positive's ``k`` nearest neighbours, as ``hostile``."""
        neighbours_df = self._surroundings().where(f"rank <= {k}")
        return aggregate(
            neighbours_df,
            ["space", "alert_key"],
            hostile=f"count_if(neighbour_sar_flag = {FALSE_ALARM})",
        )

    def _draw_tasks(self) -> int:
        num_elements = sum(
            deficit * self._widths[space] for space, deficit in self._deficits.items()
        )
        return get_vector_task_count(self.rows.sparkSession, num_elements)

    def _draw(self, salt: str, sources_df: DataFrame) -> DataFrame:
        """Fill each space's deficit by sampling ``sources_df`` uniformly with replacement, numbering draws by ``row_id``."""
        indexed_df = with_row_index(sources_df, ["alert_key"], by=["space"])
        source_counts = dict(indexed_df.groupBy("space").count().collect())
        source_count_expr = f"bigint({space_lookup_expr(source_counts)})"
        row_ids_df = self.rows.sparkSession.range(
            1, max([0, *self._deficits.values()]) + 1, 1, self._draw_tasks()
        )
        spaces_expr = f"CAST(array({', '.join(map(str, source_counts))}) AS array<int>)"
        row_ids_df = row_ids_df.selectExpr(
            "id AS row_id", f"explode({spaces_expr}) AS space"
        )
        draws_df = with_sql_columns(
            row_ids_df.where(f"row_id <= {space_lookup_expr(self._deficits)}"),
            idx=choice(self._seed, salt, source_count_expr, "row_id"),
            lot=f"row_id DIV ({source_count_expr} * {DRAWS_PER_BATCH})",
        )
        return attach(draws_df, indexed_df, ["space", "idx"]).drop("idx", "group_size")

    def _segments(self, salt: str, draws_df: DataFrame) -> ResamplingPlan:
        """Assign each draw a random neighbour and ``gap``. A space with only one positive has no neighbours and adds no rows."""
        neighbour_count_expr = space_lookup_expr(
            {
                space: min(count - 1, SMOTE_K_NEIGHBOURS)
                for space, count in self._positives.items()
                if count > 1
            }
        )
        rank_expr = f"1 + int({choice(self._seed, f'{salt} partner', f'int({neighbour_count_expr})', 'alert_key', 'row_id')})"
        gap_expr = uniform(self._seed, f"{salt} gap", "alert_key", "row_id")
        return ResamplingPlan(
            with_sql_columns(draws_df, rank=rank_expr, gap=gap_expr).where(
                "rank IS NOT NULL"
            ),
            self._partners(),
        )

    def _copies(self, salt: str, sources_df: DataFrame) -> ResamplingPlan:
        draws_df = with_sql_columns(
            self._draw(salt, sources_df.select("space", "alert_key")),
            rank="0",
            gap="double(NULL)",
        )
        null_neighbour_exprs = {
            "neighbour_key": "bigint(NULL)",
            "neighbour_features": "CAST(NULL AS array<double>)",
        }
        return ResamplingPlan(
            draws_df, with_sql_columns(sources_df, rank="0", **null_neighbour_exprs)
        )


def _flag_tomek_links(nearest_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``linked``, true if a row and its nearest neighbour differ in class and the pair appears in both directions."""
    row_key, neighbour_key = (
        f"array({', '.join(prefix + key for key in keys)})"
        for prefix in ("", NEIGHBOUR_PREFIX)
    )
    pair_count_expr = f"count(*) OVER (PARTITION BY space, least({row_key}, {neighbour_key}), greatest({row_key}, {neighbour_key}))"
    return with_sql_columns(
        nearest_df, linked=f"sar_flag != neighbour_sar_flag AND {pair_count_expr} = 2"
    )


def _find_tomek_negatives(
    rows: DataFrame, index: NeighbourIndex, nearest_to_positives_df: DataFrame
) -> DataFrame:
    """Return the negatives in Tomek links. Only a positive's nearest neighbour can be linked, so only those are searched."""
    cross_class_df = nearest_to_positives_df.where(
        f"neighbour_sar_flag = {FALSE_ALARM}"
    )
    candidate_keys_df = cross_class_df.selectExpr(
        "space", *(f"{NEIGHBOUR_PREFIX}{key} AS {key}" for key in index.keys)
    )
    candidates_df = materialize(
        rows.join(candidate_keys_df, candidate_keys_df.columns, "left_semi")
    )
    links_df = _flag_tomek_links(
        cross_class_df.unionByName(index.search(candidates_df, 1)), index.keys
    )
    return materialize(
        links_df.where(f"linked AND sar_flag = {FALSE_ALARM}").select(
            "space", "alert_key"
        )
    )
