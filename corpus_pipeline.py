"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from jamcast.llm import quality
from jamcast.llm.decontamination import drop_contaminated
from jamcast.llm.jaccard_join import drop_near_duplicates
from jamcast.llm.packing import pack_documents
from jamcast.llm.queries import read_corpus_table, resolve_tokenizer_path
from jamcast.llm.substring_dedup import drop_duplicate_substrings
from jamcast.storage.scratch import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike those labelled as high quality."""
    trusted_docs = quality.filter_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(
        docs, quality.fit_likelihood_ratio(trusted_docs, docs)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return drop_duplicate_substrings(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its token ids and their checksum."""
    return pack_documents(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written to a new Parquet directory named after the stage, then read back by
    the next. The directories are created under ``output_dir``, which defaults to the cluster's shared
    scratch space.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        apply_stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs
