"""Dashboard responses as JSON documents, with columns ``document``, ``success``, ``entries`` and ``body``.

Each document is a single value, so its arrays are collected in one task. Searches are partitioned by
search id. If there are too many hotspots for one document, use ``reports.hotspot_grid`` instead.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from jamcast.operators.search import LISTED_COLUMNS, VALUE_LISTS
from jamcast.storage.scratch import checkpoint_with_metrics

# Map internal report and column names to the names the dashboard expects.
REPORT_NAMES = {
    "closure_rate_by_cause": "closure_rate",
    "median_duration_by_cause": "median_duration",
    "dashboard_summary": "summary",
}
COLUMN_NAMES = {"events": "count"}
INVALID_SEARCH_MESSAGE = "page and page_size must be whole numbers from 1"

# Target number of incident rows per task when aggregating search result pages.
LISTED_ROWS_PER_TASK = 100_000

_MAP_REPORTS = ("hotspots", "congestion_by_corridor")
_JSON_OPTIONS = """map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")"""


def report_documents(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build the 'summary', 'analytics' (all reports) and 'hotspots' (map reports) documents."""
    serialised = reduce(
        DataFrame.union,
        [_serialise_report(name, report) for name, report in reports.items()],
    )
    document_names_expr = f"""array_compact(array(
        'analytics', if(name = 'summary', 'summary', NULL), if(name IN {_MAP_REPORTS}, 'hotspots', NULL)))"""
    content = """CASE document
        WHEN 'summary' THEN '"data":' || only_part WHEN 'analytics' THEN '"data":{' || members || '}'
        ELSE members END"""
    grouped = serialised.withColumn(
        "document", expr(f"explode({document_names_expr})")
    ).groupBy("document")
    members = expr(
        """array_join(sort_array(collect_list('"' || name || '":' || json)), ',') AS members"""
    )
    summary_json = expr("min(json) FILTER (WHERE document = 'summary') AS only_part")
    aggregated = grouped.agg(F.sum("entries").alias("entries"), members, summary_json)
    return _build_documents(aggregated, content)


def value_list_documents(values: DataFrame) -> DataFrame:
    """Build one document per list in ``search.value_lists``, including empty lists."""
    list_names = values.sparkSession.sql(
        f"SELECT explode(array{tuple(VALUE_LISTS)}) AS list_name"
    )
    sorted_values_expr = "sort_array(collect_list(struct(sort_order, value)) FILTER (WHERE value IS NOT NULL)).value"
    lists = (
        values.unionByName(list_names, allowMissingColumns=True)
        .groupBy(col("list_name").alias("document"))
        .agg(
            count("value").alias("entries"),
            expr(f"to_json({sorted_values_expr}) AS json"),
        )
    )
    return _build_documents(lists, """'"' || document || '":' || json""")


def search_documents(totals: DataFrame, pages: DataFrame) -> DataFrame:
    """Build an 'events/<search_id>' document per search from its ``search_totals`` and result page.

    Many pages contain the same few incidents, so the input is skewed towards a few partitions. Rows are
    repartitioned by search id before aggregation, with the partition count scaled to the row count.
    """
    page_rows_expr = "if(is_valid, greatest(least(total - (page - 1L) * page_size, page_size), 1), 1)"
    measured_totals = checkpoint_with_metrics(
        totals, listed=expr(f"coalesce(sum({page_rows_expr}), 0)")
    )
    parallelism = totals.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        measured_totals.figures["listed"] // LISTED_ROWS_PER_TASK + 1, parallelism
    )
    totals, pages = (
        df.repartition(num_partitions, "search_id")
        for df in (measured_totals.frame, pages)
    )
    serialised_pages = pages.groupBy("search_id").agg(
        *map(expr, _json_array_exprs(pages, "row_no", LISTED_COLUMNS))
    )
    searches = totals.join(
        serialised_pages.hint("merge"), "search_id", "left"
    ).withColumns(
        {
            "document": expr("'events/' || search_id"),
            "entries": expr("coalesce(entries, 0)"),
        }
    )
    payload_expr = """concat('"total":', total, ',"page":', page, ',"limit":', page_size, ',"pages":', page_count,
                       ',"events":', coalesce(json, '[]'))"""
    return _build_documents(
        searches,
        f"""if(is_valid, {payload_expr}, '"error":"{INVALID_SEARCH_MESSAGE}"')""",
        success="is_valid",
    )


def _serialise_report(name: str, report: DataFrame) -> DataFrame:
    """Serialise a report to one row with its dashboard ``name``, ``entries`` count and ``json``."""
    if name == "dashboard_summary":
        serialised = report.selectExpr(
            "0L AS entries",
            f"to_json({_json_object_expr(report, report.columns)}, {_JSON_OPTIONS}) AS json",
        )
    else:
        extra_renames = {"event_cause": "cause"} if name == "events_by_cause" else {}
        report = report.withColumnsRenamed(COLUMN_NAMES | extra_renames)
        sort_column = next(
            column
            for column in ("sort_order", "dow", *report.columns)
            if column in report.columns
        )
        serialised = report.selectExpr(
            *_json_array_exprs(
                report, sort_column, report.drop("sort_order", "dow").columns
            )
        )
    return serialised.withColumn("name", lit(REPORT_NAMES.get(name, name)))


def _json_array_exprs(
    rows: DataFrame, sort_column: str, columns: Sequence[str]
) -> list[str]:
    """Return SQL aggregates for the row count (``entries``) and a sorted JSON array (``json``)."""
    objects_expr = f"sort_array(collect_list(struct({sort_column}, {_json_object_expr(rows, columns)} AS object))).object"
    return ["count(1) AS entries", f"to_json({objects_expr}, {_JSON_OPTIONS}) AS json"]


def _json_object_expr(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for a struct of the columns. Non-finite doubles become null, as JSON does not support them."""
    double_columns = {name for name, dtype in rows.dtypes if dtype == "double"}
    fields = [
        (
            f"if(abs({column}) < double('inf'), {column}, NULL) AS {column}"
            if column in double_columns
            else column
        )
        for column in columns
    ]
    return f"struct({', '.join(fields)})"


def _build_documents(rows: DataFrame, content: str, success: str = "true") -> DataFrame:
    body_expr = f"""concat('{{"success":', {success}, ',', {content}, '}}') AS body"""
    return rows.selectExpr("document", f"{success} AS success", "entries", body_expr)
