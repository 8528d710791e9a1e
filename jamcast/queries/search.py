"""Incident search queries."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators.search import Listing, search_totals, value_lists
from jamcast.queries import inputs
from jamcast.sources.tables import read_table


def event_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of incidents for each logged search."""
    search_index = Listing.build(inputs.load_cleaned(spark, data_dir))
    return search_index.pages(read_table(spark, data_dir, "event_searches"))


def event_search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and page count for each logged search."""
    searches = read_table(spark, data_dir, "event_searches")
    return search_totals(inputs.load_cleaned(spark, data_dir), searches)


def filter_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values for each dashboard filter."""
    return value_lists(inputs.load_cleaned(spark, data_dir))
