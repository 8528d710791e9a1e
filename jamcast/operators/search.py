"""Filtered, paginated searches of the incident list, run individually or in batches.

A search filters on any subset of six fields, encoded in the ``shape`` bitmask. Each distinct
combination of incident field values is expanded to all 64 bitmasks, with the unset fields blanked,
so searches can be matched with equi-joins. Identical filters are deduplicated and evaluated once.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import batched, chain, pairwise
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
)

from jamcast.operators.joins import (
    salted_lookup_join,
    fits_broadcast,
    semi_join_keys,
    skew_aware_join,
)
from jamcast.operators.ranking import with_sort_order
from jamcast.operators.shaping import collapse_copies, stack_groupings
from jamcast.session import run_concurrently
from jamcast.sources.schemas import SEARCH_FIELDS, TABLES
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics, stage

# Columns displayed in the incident list.
LISTED_COLUMNS = (
    "id",
    "event_type",
    "event_cause",
    "priority",
    "status",
    "requires_road_closure",
    "corridor",
    "zone",
    "police_station",
    "latitude",
    "longitude",
    "start_datetime",
    "end_datetime",
    "duration_mins",
    "gba_identifier",
)
VALUE_LISTS = {
    "corridors": ("corridor",),
    "zones": ("zone",),
    "causes": ("event_cause",),
    "corporations": ("gba_identifier",),
}
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 20

# Target number of blocks of consecutive ids in the index, subject to the minimum block size.
NUM_BLOCKS = 100_000
MIN_BLOCK_ROWS = 1024

# Approximate number of incidents per task when counting matches per block.
COUNTED_ROWS_PER_TASK = 100_000

# Maximum number of ranges used to scan the blocks that overlap the requested pages.
SCANNED_RANGES = 64

# Pages are joined to numbered matches in chunks of this many row numbers.
ROWS_PER_CHUNK = 128

# A single search whose page ends within this many rows uses a plain top-k query.
TOP_ROWS = 10_000

_MAX_SEQUENCE = 10_000
_FILTER_COLUMNS = ("shape", *[f"wanted_{field}" for field in SEARCH_FIELDS])
_MATCH_COLUMNS = tuple(f"has_{field}" for field in SEARCH_FIELDS)
_MATCH_EXPRS = tuple(f"coalesce({field}, '') AS has_{field}" for field in SEARCH_FIELDS)
_CHUNK_KEY = ("filter_id", "stretch")


@dataclass(frozen=True)
class SearchPage:
    """One page of search results, with the total match and page counts."""

    events: DataFrame
    total: int
    page_count: int


@dataclass(frozen=True)
class Listing:
    """The incident list, staged in id order, with one row per id and its row count in ``copies``.

    ``serial`` increases with id, and a ``block`` is a range of ``block_rows`` serials. ``max_rows`` is
    an upper bound on the number of rows.
    """

    rows: DataFrame
    block_rows: int
    max_rows: int

    @classmethod
    def build(cls, cleaned_df: DataFrame) -> Self:
        """Build a reusable index by sorting the cleaned incidents by id once."""
        sorted_df = collapse_copies(cleaned_df.selectExpr(*LISTED_COLUMNS)).orderBy(
            "id"
        )
        staged = stage(sorted_df.withColumn("serial", monotonically_increasing_id()))
        block_rows = max(staged.rows // NUM_BLOCKS, MIN_BLOCK_ROWS)
        return cls(
            staged.frame.selectExpr("*", f"serial DIV {block_rows} AS block"),
            block_rows,
            staged.rows,
        )

    def search(
        self,
        filters: Mapping[str, str],
        page: int = DEFAULT_PAGE,
        page_size: int = DEFAULT_PAGE_SIZE,
    ) -> SearchPage:
        """Run one search. Empty filter values are ignored; the rest are pushed down to the Parquet scan."""
        if unknown_fields := sorted(set(filters) - set(SEARCH_FIELDS)):
            raise ValueError(
                f"incidents can't be searched by {', '.join(unknown_fields)}"
            )
        if page < 1 or page_size < 1:
            raise ValueError("page and page_size must be at least 1")
        matches_df = self.rows
        for field, value in filters.items():
            matches_df = matches_df.where(col(field) == value) if value else matches_df
        total = matches_df.agg(F.sum("copies")).first()[0] or 0
        page_df = (
            replace(self, rows=matches_df)._page(page, page_size).orderBy("row_no")
        )
        return SearchPage(page_df, total, -(-total // page_size))

    def pages(self, searches_df: DataFrame) -> DataFrame:
        """Return the requested page of each valid search; ``row_no`` numbers its matches in id order.

        Row counts per block and combination of field values give each block's row number offset.
        Only the blocks that overlap a requested page are rescanned. Their matches are numbered
        without the display columns, which are joined back last, for the returned rows only.
        """
        valid_df = parse_searches(searches_df).where("is_valid")
        filters = _Filters.of(valid_df, self.rows)
        block_ranges_df = checkpoint_with_metrics(
            _block_row_ranges(filters.matches(self._kinds()))
        ).frame
        page_ranges_df = filters.with_totals(valid_df, block_ranges_df).selectExpr(
            "search_id",
            "filter_id",
            "(page - 1L) * page_size + 1 AS first_no",
            "least(bigint(page) * page_size, coalesce(total, 0)) AS last_no",
        )
        page_chunks = checkpoint_with_metrics(_split_into_chunks(page_ranges_df))
        chunk_keys = replace(
            page_chunks, frame=page_chunks.frame.select(*_CHUNK_KEY).distinct()
        )
        required_blocks = checkpoint_with_metrics(
            semi_join_keys(_split_into_chunks(block_ranges_df), chunk_keys, *_CHUNK_KEY)
            .select("filter_id", "block", "before")
            .distinct(),
            blocks=collect_set("block"),
        )
        candidates_df = self._in_blocks(required_blocks.figures["blocks"])
        numbered_df = _number_matches(
            filters.matches(
                candidates_df.select("serial", "block", "copies", *SEARCH_FIELDS)
            ),
            required_blocks,
        )
        matches_df = semi_join_keys(
            _split_into_chunks(numbered_df), chunk_keys, *_CHUNK_KEY
        )
        return _expand_page_rows(
            page_chunks,
            matches_df.join(candidates_df.select("serial", *LISTED_COLUMNS), "serial"),
        )

    def _kinds(self) -> DataFrame:
        """Sum ``copies`` per block and combination of field values, partitioned by block.

        Otherwise a task could see rows from every block and need a counter per filter for each one.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        partitioned_df = self.rows.repartition(
            max(self.max_rows // COUNTED_ROWS_PER_TASK + 1, parallelism), "block"
        )
        return partitioned_df.groupBy("block", *SEARCH_FIELDS).agg(
            F.sum("copies").alias("copies")
        )

    def _in_blocks(self, block_ids: list[int]) -> DataFrame:
        """Filter to a few ``serial`` ranges that cover the blocks, so the scan can skip the rest."""
        if not block_ids:
            return self.rows.limit(0)
        block_ids = sorted(block_ids)
        widest_gaps = sorted(pairwise(block_ids), key=lambda gap: gap[0] - gap[1])[
            : SCANNED_RANGES - 1
        ]
        bounds = [
            block_ids[0],
            *chain(*sorted(gap for gap in widest_gaps if gap[1] - gap[0] > 1)),
            block_ids[-1],
        ]
        range_predicates = [
            f"serial >= {first * self.block_rows}L AND serial < {(last + 1) * self.block_rows}L"
            for first, last in batched(bounds, 2)
        ]
        return self.rows.where(" OR ".join(range_predicates))

    def _page(self, page: int, page_size: int) -> DataFrame:
        first_row = (page - 1) * page_size + 1
        last_row = page * page_size
        if last_row > TOP_ROWS:
            unfiltered_search = {
                "search_id": 0,
                "page": str(page),
                "page_size": str(page_size),
            }
            search_df = self.rows.sparkSession.createDataFrame(
                [unfiltered_search], TABLES["event_searches"]
            )
            return self.pages(search_df).drop("search_id")
        return (
            self.rows.orderBy("id")
            .limit(last_row)
            .selectExpr("*", "sum(copies) OVER (ORDER BY id) - copies AS before")
            .where(f"before < {last_row}")
            .selectExpr(
                "*",
                f"explode(sequence(before + 1, least(before + copies, {last_row}))) AS row_no",
            )
            .where(f"row_no >= {first_row}")
            .selectExpr("row_no", *LISTED_COLUMNS)
        )


@dataclass(frozen=True)
class _Filters:
    """The distinct filters in a batch of searches, and the field value combinations each one matches."""

    numbered: MeasuredFrame
    accepted: MeasuredFrame

    @classmethod
    def of(cls, searches_df: DataFrame, incidents_df: DataFrame) -> Self:
        distinct_filters = checkpoint_with_metrics(
            searches_df.groupBy(*_FILTER_COLUMNS).agg(
                F.min("search_id").alias("filter_id")
            )
        )
        masked_exprs = [
            f"if(shape & {1 << bit} = 0, '', has_{field}) AS wanted_{field}"
            for bit, field in enumerate(SEARCH_FIELDS)
        ]
        candidates_df = (
            incidents_df.selectExpr(*_MATCH_EXPRS)
            .distinct()
            .selectExpr(
                "*", f"explode(sequence(0, {(1 << len(SEARCH_FIELDS)) - 1})) AS shape"
            )
            .selectExpr("*", *masked_exprs)
        )
        matches_df = skew_aware_join(
            candidates_df, distinct_filters, _FILTER_COLUMNS, "inner"
        ).select(*_MATCH_COLUMNS, "filter_id")
        return cls(
            distinct_filters,
            checkpoint_with_metrics(
                matches_df.groupBy(*_MATCH_COLUMNS).agg(
                    expr("collect_list(filter_id) AS ids")
                )
            ),
        )

    def matches(self, incidents_df: DataFrame) -> DataFrame:
        """Return each row once per matching filter; at most one filter matches per ``shape`` bitmask."""
        joined_df = skew_aware_join(
            incidents_df.selectExpr("*", *_MATCH_EXPRS),
            self.accepted,
            _MATCH_COLUMNS,
            "inner",
        )
        return joined_df.selectExpr(*incidents_df.columns, "explode(ids) AS filter_id")

    def with_totals(self, searches_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Add ``filter_id`` and ``total``, the sum of matching ``copies``, to each search that has matches."""
        totals_df = matches_df.groupBy("filter_id").agg(expr("sum(copies) AS total"))
        filter_totals = replace(
            self.numbered, frame=self.numbered.frame.join(totals_df, "filter_id")
        )
        return skew_aware_join(searches_df, filter_totals, _FILTER_COLUMNS)


def parse_searches(searches_df: DataFrame) -> DataFrame:
    """Parse and deduplicate searches, applying pagination defaults and adding an ``is_valid`` flag."""

    def parse_int_sql(name: str, default: int) -> str:
        cast_expr = rf"CASE WHEN {name} RLIKE r'^[0-9]{{1,9}}\z' THEN try_cast({name} AS INT) END"
        return f"if({name} IS NULL, {default}, {cast_expr}) AS {name}"

    bitmask_expr = " + ".join(
        f"if({field} <> '', {1 << bit}, 0)" for bit, field in enumerate(SEARCH_FIELDS)
    )
    return (
        searches_df.selectExpr(
            "search_id",
            f"{bitmask_expr} AS shape",
            *[f"coalesce({field}, '') AS wanted_{field}" for field in SEARCH_FIELDS],
            parse_int_sql("page", DEFAULT_PAGE),
            parse_int_sql("page_size", DEFAULT_PAGE_SIZE),
        )
        .distinct()
        .withColumn("is_valid", expr("(page >= 1 AND page_size >= 1) IS TRUE"))
    )


def search_totals(cleaned_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return the match count and page count of each search, or nulls for an invalid search.

    Rows are weighted by ``copies`` if that column is present.
    """
    row_count = F.sum("copies") if "copies" in cleaned_df.columns else count("*")
    parsed_df, value_counts_df = run_concurrently(
        lambda: checkpoint_with_metrics(parse_searches(searches_df)).frame,
        lambda: checkpoint_with_metrics(
            cleaned_df.groupBy(*SEARCH_FIELDS).agg(row_count.alias("copies"))
        ).frame,
    )
    filters = _Filters.of(parsed_df.where("is_valid"), value_counts_df)
    return (
        filters.with_totals(parsed_df, filters.matches(value_counts_df))
        .selectExpr(
            "search_id",
            "is_valid",
            "if(is_valid, page, NULL) AS page",
            "if(is_valid, page_size, NULL) AS page_size",
            "if(is_valid, coalesce(total, 0), NULL) AS total",
        )
        .withColumn("page_count", expr("(total + page_size - 1) DIV page_size"))
    )


def value_lists(cleaned_df: DataFrame) -> DataFrame:
    """Return the sorted filter options: distinct corridors, zones, causes and corporations."""
    values_df = stack_groupings(cleaned_df, VALUE_LISTS).selectExpr(
        "grouping AS list_name", "key1 AS value"
    )
    return with_sort_order(values_df.distinct(), ["value"], within=["list_name"])


def _block_row_ranges(matches_df: DataFrame) -> DataFrame:
    """Compute the first and last row number of each filter's matches in each block."""
    return (
        matches_df.groupBy("filter_id", "block")
        .agg(expr("sum(copies) AS copies"))
        .selectExpr(
            "*", "sum(copies) OVER (PARTITION BY filter_id ORDER BY block) AS last_no"
        )
        .selectExpr(
            "*", "last_no - copies AS before", "last_no - copies + 1 AS first_no"
        )
    )


def _number_matches(matches_df: DataFrame, required_blocks: MeasuredFrame) -> DataFrame:
    """Assign each match in the required blocks a row number range that covers its duplicates."""
    running_count_expr = (
        "sum(copies) OVER (PARTITION BY filter_id, block ORDER BY serial)"
    )
    return (
        skew_aware_join(matches_df, required_blocks, ["filter_id", "block"], "inner")
        .selectExpr("*", f"before + {running_count_expr} AS last_no")
        .selectExpr(
            "filter_id", "serial", "last_no - copies + 1 AS first_no", "last_no"
        )
    )


def _expand_page_rows(page_chunks: MeasuredFrame, matches_df: DataFrame) -> DataFrame:
    """Join page chunks to numbered matches and emit one row per overlapping row number."""
    page_chunks = page_chunks.part(
        "search_id", *_CHUNK_KEY, "first_no AS page_first", "last_no AS page_last"
    )
    if fits_broadcast(page_chunks):
        joined_df = skew_aware_join(matches_df, page_chunks, _CHUNK_KEY, "inner")
    else:
        joined_df = salted_lookup_join(
            page_chunks.frame, "search_id", matches_df, _CHUNK_KEY
        )
    row_no_expr = "explode(sequence(greatest(first_no, page_first), least(last_no, page_last))) AS row_no"
    overlapping_df = joined_df.where("first_no <= page_last AND page_first <= last_no")
    return overlapping_df.selectExpr("search_id", row_no_expr, *LISTED_COLUMNS)


def _split_into_chunks(ranges_df: DataFrame) -> DataFrame:
    """Split row number ranges (``first_no`` to ``last_no``) at chunk boundaries."""
    first_chunk = f"first_no DIV {ROWS_PER_CHUNK}"
    last_chunk = f"last_no DIV {ROWS_PER_CHUNK}"
    chunk_ids_expr = f"sequence(run, least(run + {_MAX_SEQUENCE - 1}, {last_chunk}))"
    return (
        ranges_df.where("first_no <= last_no")
        .selectExpr(
            "*",
            f"explode(sequence({first_chunk}, {last_chunk}, {_MAX_SEQUENCE})) AS run",
        )
        .selectExpr("* EXCEPT (run)", f"explode({chunk_ids_expr}) AS stretch")
        .withColumns(
            {
                "first_no": expr(f"greatest(first_no, stretch * {ROWS_PER_CHUNK})"),
                "last_no": expr(
                    f"least(last_no, (stretch + 1) * {ROWS_PER_CHUNK} - 1)"
                ),
            }
        )
    )
