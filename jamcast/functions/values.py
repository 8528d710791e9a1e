"""Scalar expressions for category normalisation, rounding, percentages and constant lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    get,
    lit,
    lower,
    map_from_arrays,
    try_element_at,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalise_category(text: Column | str) -> Column:
    """Lowercase a category and trim leading and trailing Unicode whitespace."""
    return btrim(lower(text), lit(WHITE_SPACE))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a numeric column, so it doesn't propagate through aggregates."""
    return expr(f"nanvl({column}, NULL)")


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half up, even when floating-point error leaves a value just below the midpoint."""
    return F.round(F.round(value, 10), decimals)


def to_percent(fraction: Column) -> Column:
    """Convert a fraction in [0, 1] to a percentage rounded to one decimal place."""
    return round_half_up(fraction * 100, 1)


def lookup_by_index(values: Sequence, index: Column | str) -> Column:
    """Return the element of a constant sequence at a zero-based index."""
    return get(lit(list(values)), index)


def lookup(mapping: Mapping, key: Column | str, default: object) -> Column:
    """Look up ``key`` in a constant ``mapping``, falling back to ``default``."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, key), lit(default))
