"""Top-k similarity join: find the items with the largest dot product for each probe vector.

A small probe set is broadcast to the items. A large one is first matched against a broadcast of the
highest-norm items, which resolves most probes if norms vary. If many remain, items are partitioned
into cells: a probe's nearest cells give a lower bound on its match scores, and it is then matched
against every cell that could reach that bound. All strategies return the same exact result.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.vectors import posexplode_once
from undertone.operators.cells import FAVOURITES, CellIndex
from undertone.operators.joins import get_broadcast_threshold
from undertone.operators.leaders import Leaders
from undertone.operators.matching import PROBE_COLUMNS, TopKMatcher
from undertone.sources.workspace import ScratchTables, materialize

# Up to this many requested matches, a scan is cheaper than partitioning the items into cells.
FEW_MATCHES = 700_000
# Maximum number of scans, one broadcast each, for probes that the leaders leave unresolved.
MAX_SCANS = 8

Digest = Callable[[DataFrame], DataFrame]


class NearestIndex:
    """A reusable index of items for nearest-neighbour search.

    Args:
        items: a ``vector`` of ``width`` doubles, null for items to skip, and any columns to
            include in the matches.
        width: the vector dimension.
        k: the number of matches per probe.
        preference_expr: SQL for an integer tiebreaker, unique per item. Scores are compared at six
            decimal places, and the higher preference wins a tie.
        one_length: whether all items have the same norm, which skips the search for leaders.
    """

    def __init__(
        self,
        items: DataFrame,
        width: int,
        k: int,
        preference_expr: str,
        one_length: bool = False,
    ):
        if k < 1:
            raise ValueError(f"A search needs at least one match per probe, not {k}.")
        self._items = items.selectExpr(f"bigint({preference_expr}) AS preference", "*")
        match_type = (
            self._items.drop("vector")
            .selectExpr("0D AS level", "*", "0D AS score")
            .schema
        )
        self._matcher = TopKMatcher(width, k, match_type.toNullable())
        self._one_length = one_length
        self._leaders: dict[int, Leaders | None] = {}
        self._cells: dict[int, CellIndex] = {}

    def search(
        self,
        probes: DataFrame,
        barred: str = "array()",
        in_cells: bool = False,
        digest: Digest | None = None,
    ) -> DataFrame:
        """Replace each probe's ``vector`` with its ``matches``: the item columns and ``score``.

        Matches are sorted best first; a null vector has none. Apart from the index, only the
        result, or the probes it is computed from, stays materialized after a search.

        Args:
            probes: a ``vector`` and any other columns.
            barred: SQL for an array with the preferences of the items to exclude for each probe.
            in_cells: skip the plan that broadcasts all probes. Use when they are a whole corpus.
            digest: a row-wise transform that replaces ``matches`` with the required columns, so
                that only those are stored. It must preserve all other columns.
        """
        digest = digest or (lambda df: df)
        search_columns = {
            "probe_id": F.monotonically_increasing_id(),
            "barred": F.expr(barred).cast("array<bigint>"),
            "floor": F.lit(-math.inf),
        }
        with ScratchTables(probes.sparkSession, "search") as scratch:
            indexed_df = scratch.checkpoint(probes.withColumns(search_columns))
            valid_df = indexed_df.filter("vector IS NOT NULL").select(PROBE_COLUMNS)
            stats = valid_df.selectExpr(
                "count(*)", "sum(size(barred))", "max(size(barred))"
            ).first()
            n_probes, n_excluded, max_excluded = (value or 0 for value in stats)

            matcher = self._matcher

            def build_result(
                probes_df: DataFrame, candidates_df: DataFrame
            ) -> DataFrame:
                return digest(matcher.merge(probes_df, candidates_df)).drop(
                    *PROBE_COLUMNS
                )

            n_bytes = 8 * (n_probes * (matcher.width + len(PROBE_COLUMNS)) + n_excluded)
            prefer_scan = n_probes * matcher.k <= FEW_MATCHES and not in_cells
            if (
                not n_probes
                or prefer_scan
                and n_bytes <= get_broadcast_threshold(probes.sparkSession)
            ):
                return build_result(
                    scratch.retain(indexed_df), matcher.scan(valid_df, self._items)
                )

            n_copies = matcher.k + max_excluded
            if n_copies not in self._leaders and not self._one_length:
                self._leaders[n_copies] = Leaders.of(self._items, matcher, n_copies)
            if (leaders := self._leaders.get(n_copies)) is None:
                candidates_df = self._search_cells(valid_df, n_copies, scratch)
                return materialize(build_result(indexed_df, candidates_df))

            matched_df = scratch.checkpoint(digest(leaders.meet(indexed_df)))
            scratch.release(indexed_df)
            result_df = matched_df.filter("vector IS NULL").drop(*PROBE_COLUMNS)
            unresolved_df = scratch.checkpoint(
                matched_df.filter("vector IS NOT NULL").select(indexed_df.columns)
            )
            if not unresolved_df.isEmpty():
                candidates_df = self._search_unsettled(
                    unresolved_df.select(PROBE_COLUMNS), n_copies, scratch
                )
                result_df = result_df.unionByName(
                    materialize(build_result(unresolved_df, candidates_df))
                )
            scratch.retain(matched_df)
            return result_df

    def _search_unsettled(
        self, probes: DataFrame, n_copies: int, scratch: ScratchTables
    ) -> DataFrame:
        """Search unresolved probes, preferring scans because their low scores prune few cells."""
        n_values_sql = f"sum({self._matcher.width + len(PROBE_COLUMNS)} + size(barred))"
        n_bytes = 8 * probes.selectExpr(n_values_sql).first()[0]
        n_scans = math.ceil(
            n_bytes / max(get_broadcast_threshold(probes.sparkSession), 1)
        )
        if n_scans > MAX_SCANS:
            return self._search_cells(probes, n_copies, scratch)
        batches = [
            probes.filter(f"pmod(xxhash64(probe_id), {n_scans}) = {n}")
            for n in range(n_scans)
        ]
        candidate_dfs = [self._matcher.scan(batch, self._items) for batch in batches]
        return reduce(lambda acc, df: acc.union(df), candidate_dfs)

    def _search_cells(
        self, probes: DataFrame, n_copies: int, scratch: ScratchTables
    ) -> DataFrame:
        matcher = self._matcher
        if n_copies not in self._cells:
            self._cells[n_copies] = CellIndex(self._items, matcher.width, n_copies)
        cells = self._cells[n_copies]
        initial_cells_df = cells.first_visits(probes, scratch)
        initial_candidates_df = scratch.checkpoint(
            matcher.join_cells(initial_cells_df, cells.items, scratch)
        )
        visited_agg = F.expr("concat_ws(',', collect_list(cell)) AS visited")
        visited_df = initial_cells_df.groupBy("probe_id").agg(visited_agg)
        matched_df = matcher.merge(probes, initial_candidates_df).join(
            visited_df.hint("merge"), "probe_id", "left"
        )
        columns = *PROBE_COLUMNS, "needed", "nvl(visited, '') AS visited"
        bounded_df = scratch.checkpoint(
            cells.with_needs(matched_df, matcher.k).selectExpr(*columns)
        )
        scratch.release(initial_cells_df)

        extra_candidates_df = matcher.join_cells(
            cells.needed_visits(bounded_df, scratch), cells.items, scratch
        )
        needs_favourites_df = bounded_df.filter(
            f"find_in_set('{FAVOURITES}', visited) = 0"
        )
        return initial_candidates_df.union(extra_candidates_df).union(
            matcher.meet_few(needs_favourites_df, cells.favourites)
        )


def explode_ranked_matches(matched_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per match: the probe columns, a 1-based ``rank`` and the given match columns."""
    probe_columns = matched_df.drop("matches").columns
    exploded_df = matched_df.select(*probe_columns, posexplode_once("matches"))
    return exploded_df.selectExpr(
        *probe_columns, "pos + 1 AS rank", *[f"col.{column}" for column in columns]
    )
