"""Tests that each corpus pipeline stage handles its target records and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_words

TEXT, NUMBER = pa.string(), pa.int64()
SCHEMAS = {
    "documents": {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
        "key": TEXT,
    },
    "labels": {"doc_id": NUMBER, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": NUMBER, "text": TEXT},
}


def run(spark, data_dir, **tables: list[dict]) -> dict[str, pa.Table]:
    """Write the input tables, run the pipeline and return each stage's persisted output."""
    for name, column_types in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_produces_expected_output(spark, tmp_path):
    question = generate_words(100, 20)
    passage = generate_words(0, 200)[70:130]
    words_by_doc = {doc_id: generate_words(doc_id, 200) for doc_id in range(10)} | {
        None: generate_words(10, 30_000),
        11: ["too", "short"],
        # Synthetic low-quality text: separator-heavy, like a navigation menu.
        12: [token for word in generate_words(12, 300) for token in (word, "|")],
        13: generate_words(1, 200),
        14: replace_random_words(generate_words(2, 200), 0, 2),
        15: generate_words(15, 80) + passage + generate_words(115, 80),
        16: generate_words(16, 80) + question,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()} | {
        17: None,
        18: "",
    }
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "key": "mine"}
        for doc_id, text in texts.items()
    ]
    labels = [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in range(10)]
    benchmark = [{"item_id": 0, "text": " ".join(question)}]
    *stage_outputs, packed_output = run(
        spark, tmp_path, documents=[*docs, docs[3]], labels=labels, benchmark=benchmark
    ).values()

    dropped_ids = [
        texts.keys() - set(output["doc_id"].to_pylist()) for output in stage_outputs
    ]
    assert dropped_ids == [
        {11, 12, 17, 18} | extra_ids
        for extra_ids in (set(), {13, 14}, {13, 14}, {13, 14, 16})
    ]
    assert all(
        output.schema.types == list(SCHEMAS["documents"].values())
        for output in stage_outputs
    )
    deduplicated_text = " ".join(generate_words(15, 80) + generate_words(115, 80))
    expected = [
        (
            row | {"text": deduplicated_text, "n_chars": len(deduplicated_text)}
            if row["doc_id"] == 15
            else row
        )
        for row in docs
    ]
    expected = [
        row | {"lang": None, "source": None}
        for row in expected
        if row["doc_id"] not in dropped_ids[-1]
    ]
    assert sorted(stage_outputs[-1].to_pylist(), key=lambda row: row["text"]) == sorted(
        expected, key=lambda row: row["text"]
    )
    assert set(packed_output["doc_id"].to_pylist()) == {
        row["doc_id"] for row in expected
    }


def test_handles_empty_tables(spark, tmp_path):
    assert [len(output) for output in run(spark, tmp_path).values()] == [0] * 5
