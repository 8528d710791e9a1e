"""Tests for benchmark decontamination against a brute-force reference. Benchmark items are synthetic."""

import re
from random import Random

from jamcast.llm import queries
from jamcast.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, replace_random_words, generate_words
from tests.support import read_rows


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).toDF("item_id", "text")


def leaks(result_df) -> dict:
    return {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in result_df.collect()
    }


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> dict:
    def get_shingles(text: str) -> frozenset:
        return corpus.shingle_set(
            re.findall(
                r"[a-z0-9\x80-\U0010ffff]+",
                text.translate(corpus.ASCII_LOWERCASE_TABLE),
            ),
            5,
        )

    benchmark_shingles = sorted(
        (item_id, get_shingles(text)) for item_id, text in items
    )
    return {
        doc_id: [
            (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
            for item_id, item_shingles in benchmark_shingles
            if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
        ]
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in docs
        )
    }


def generate_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Generate items of varying length and documents that embed them intact, truncated, edited, recased or split."""
    rng = Random(0)
    items = [
        generate_words(size, size)
        for size in (5, 6, 7, 9, 12, 13, 14, 20, 21, 36, 37, 68, 69, 133, 500)
    ]
    docs = []
    for words in items:
        half = len(words) // 2
        recased_words = [
            f"{word.translate(str.maketrans('abc', 'ABC'))}," for word in words
        ]
        words_with_gap = words[:half] + generate_words(900, 300) + words[half:]
        for variant in (
            words,
            words[:-2],
            words[:half],
            replace_random_words(words, 1, 1),
            recased_words,
            words_with_gap,
            [],
        ):
            filler = generate_words(1000 + len(docs), rng.choice([0, 3, 100, 3000]))
            offset = rng.randint(0, len(filler))
            docs.append(filler[:offset] + variant + filler[offset:])
    docs.append(items[3] + items[9] + items[3])
    return tuple(list(enumerate(map(" ".join, texts))) for texts in (docs, items))


def test_contamination_matches_brute_force(spark):
    docs, items = generate_contaminated_corpus()
    assert leaks(
        flag_contaminated(
            create_documents_df(spark, docs), create_benchmark_df(spark, items)
        )
    ) == brute_force_contamination(docs, items)


def test_handles_edge_case_rows(spark):
    question = generate_words(1, 15)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (None, generate_words(2, 15)),
            (2, None),
            (3, ""),
            (4, "yes"),
        ],
    )
    rows = [
        (1, generate_words(3, 150_000) + question),
        (1, "same id, other text"),
        (None, generate_words(2, 15)),
        (2, None),
        (3, ""),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, [*rows, (4, "Yes!"), (4, "Yes!"), (5, "yes it is")])
    )
    result_rows = flag_contaminated(docs_df, benchmark_df).collect()
    assert [[leak.item_id for leak in row.leaks] for row in result_rows] == [
        [1],
        [],
        [None],
        [],
        [],
        [4],
        [4],
        [],
    ]
    assert [row.contaminated for row in result_rows] == [
        bool(row.leaks) for row in result_rows
    ]
    corpus.assert_conflicting_columns_preserved(result_rows)
    assert drop_contaminated(docs_df, benchmark_df).collect() == [
        row[:-2] for row in result_rows if not row.contaminated
    ]


def test_handles_empty_tables(spark):
    rows = [(1, generate_words(1, 20))]
    assert leaks(
        flag_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        )
    ) == {1: []}
    assert (
        leaks(
            flag_contaminated(
                create_documents_df(spark, []), create_benchmark_df(spark, rows)
            )
        )
        == {}
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    assert leaks(
        queries.benchmark_leaks(spark, sample_dir)
    ) == brute_force_contamination(docs, items)
