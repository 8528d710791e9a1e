"""Tests for how compaction partitions a table across tasks."""

from pyspark.sql.functions import input_file_name

from jamcast.storage import tables
from jamcast.storage.outputs import OutputFolder


def test_compaction_splits_highly_compressible_rows_across_sort_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SORTED_BYTES", 100_000)
    table = tables.KeyedTable(OutputFolder(spark, str(tmp_path)), "notes", key="id")
    notes_df = spark.range(1000).selectExpr("id", "repeat('a', 1000) AS note")
    with table.folder.commit() as version:
        table.replace(version, notes_df.where("id > 0"))
    with table.folder.commit() as version:
        table.upsert(version, notes_df.where("id < 5"))
    with table.folder.commit() as version:
        table.compact(version)
    compacted_pdf = (
        table.read().select("id", input_file_name().alias("file")).toPandas()
    )
    assert sorted(compacted_pdf.id) == list(range(1000))
    assert compacted_pdf.file.value_counts().max() * 1000 < 1.5 * tables.SORTED_BYTES
