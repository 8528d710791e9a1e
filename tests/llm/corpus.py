"""Synthetic test documents and naive reference implementations of the corpus operators."""

import re
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "size",
    "count",
    "rank",
    "digest",
    "words",
    "site",
    "rest",
    "stays",
    "a.b",
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, varied enough that different seeds do not share a phrase."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            Random(seed).sample(range(len(words)), num_edits),
            generate_words(seed + 10**6, num_edits),
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions from (id, text or word list) tuples."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))


def shingle_set(words: list[str], width: int) -> frozenset:
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(
    shingle_sets: list[frozenset], min_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= min_percent * len(a | b)
    ]


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while any(labels[i] != labels[j] for i, j in edges):
        for i, j in edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels
