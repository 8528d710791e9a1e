"""Tests for paragraph and substring deduplication against known results and a brute-force reference."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from jamcast.llm import queries
from jamcast.llm.substring_dedup import (
    SubstringDedupRule,
    drop_duplicate_substrings,
    remove_duplicate_spans,
)
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import read_rows


def brute_force_dedup(texts: list[str], min_words: int = 50) -> list[list[str]]:
    """Return the words remaining in each text after deduplication."""
    paragraphs = []
    removed_positions = set()
    first_doc_by_ngram = {}
    for doc_id, text in enumerate(texts):
        words, offset = words_of(text), 0
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(
                    (doc_id, pos) for pos in range(start, start + min_words)
                )
        for line in map(words_of, text.split("\n")):
            if len(line) >= min_words:
                paragraphs.append(
                    (
                        doc_id,
                        range(offset, offset + len(line)),
                        corpus.shingle_set(line, 5),
                    )
                )
            offset += len(line)
    roots = corpus.label_connected_components(
        len(paragraphs),
        corpus.find_similar_pairs([paragraph[2] for paragraph in paragraphs], 80),
    )
    for (doc_id, positions, _), root in zip(paragraphs, roots):
        removed_positions.update(
            (doc_id, pos) for pos in positions if paragraphs[root][0] < doc_id
        )
    return [
        [
            word
            for pos, word in enumerate(words_of(text))
            if (doc_id, pos) not in removed_positions
        ]
        for doc_id, text in enumerate(texts)
    ]


def generate_mixed_texts() -> list[str]:
    """Generate texts whose lines are unique, are near-duplicates of shared paragraphs, or contain an excerpt of one."""
    rng = Random(0)
    shared_paragraphs = [generate_words(seed, 45 + 15 * seed) for seed in range(6)]

    def generate_line(seed: int) -> str:
        unique_words = generate_words(seed, rng.randint(0, 70))
        shared_words = rng.choice(shared_paragraphs)
        spliced_words = (
            unique_words[:9] + shared_words[rng.randint(0, 20) :] + unique_words[9:]
        )
        return " ".join(
            rng.choice(
                [
                    unique_words,
                    spliced_words,
                    replace_random_words(shared_words, seed, seed % 3),
                    replace_random_words(shared_words, seed, 1),
                ]
            )
        )

    return [
        "\n".join(
            generate_line(100 + 5 * doc_id + line_index)
            for line_index in range(doc_id % 5)
        )
        for doc_id in range(120)
    ]


def assert_equals_brute_force(result_df, texts: list[str]) -> None:
    rows = result_df.orderBy("doc_id").collect()
    assert [words_of(row.text) for row in rows] == brute_force_dedup(texts)
    for row, text in zip(rows, texts):
        assert row.removed_words == len(words_of(text)) - len(words_of(row.text))
        assert sum(end - start for start, end in row.removed_spans) == len(
            text.encode()
        ) - len(row.text.encode())
        assert row.removed_words or row.text == text


def test_lsh_banding_is_tuned_to_target_recall():
    assert SubstringDedupRule().banding() == (14, 4)
    assert SubstringDedupRule(similarity=0.9, recall=0.99).banding() == (8, 7)
    with pytest.raises(ValueError, match="recall"):
        SubstringDedupRule(max_hashes=2).banding()


def test_span_removal_matches_brute_force(spark):
    texts = generate_mixed_texts()
    assert_equals_brute_force(
        remove_duplicate_spans(create_documents_df(spark, list(enumerate(texts)))),
        texts,
    )


def test_handles_known_duplicates_and_edge_case_rows(spark):
    words = generate_words(1, 90)
    long_text = " ".join(generate_words(2, 120_000))
    paragraph = " ".join(words)
    min_length_span = " ".join(words[:50])
    near_duplicate = " ".join([*words[:45], "changed", *words[46:]])
    cases = [
        (1, f"{paragraph}\n{paragraph}", f"{paragraph}\n{paragraph}"),
        (2, f"é first\n{near_duplicate}\nlast", "é first\nlast"),
        (3, f"before {min_length_span} after", "before after"),
        (3, f"before {min_length_span} after", "before after"),
        (
            4,
            "ahead " + min_length_span.replace(" ", "\n").replace("a", "A") + "\nnext",
            "ahead \nnext",
        ),
        (5, " ".join(words[:49]), " ".join(words[:49])),
        (6, f"{long_text} {min_length_span}", f"{long_text} "),
        (None, paragraph, ""),
        (7, None, None),
        (7, " ", " "),
    ]
    result_rows = remove_duplicate_spans(
        corpus.with_conflicting_columns(
            create_documents_df(spark, [case[:2] for case in cases])
        )
    ).collect()
    assert [row.text for row in result_rows] == [case[2] for case in cases]
    corpus.assert_conflicting_columns_preserved(result_rows)


def test_drops_fully_duplicated_rows_and_updates_lengths(spark):
    words = generate_words(1, 60)
    docs_df = create_documents_df(
        spark, [(1, words), (2, words), (3, [*words, "\nown"]), (4, "")]
    ).withColumn("n_chars", lit(-1))
    deduplicated_df = drop_duplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {row.doc_id: row.n_chars for row in deduplicated_df.collect()} == {
        1: -1,
        3: len("\nown"),
        4: -1,
    }


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert_equals_brute_force(queries.deduplicated_texts(spark, small_dir), texts)
