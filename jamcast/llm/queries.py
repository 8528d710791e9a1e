"""Predefined queries that run the corpus operators on a directory of ``<table>.parquet`` files."""

import os

from pyspark.sql import DataFrame, SparkSession

from jamcast.llm import quality
from jamcast.llm.decontamination import flag_contaminated
from jamcast.llm.html_extraction import extract_main_text
from jamcast.llm.jaccard_join import jaccard_clusters
from jamcast.llm.licences import fit_licence_model, scan_licences
from jamcast.llm.packing import pack_documents
from jamcast.llm.sharding import assign_shards
from jamcast.llm.substring_dedup import remove_duplicate_spans
from jamcast.llm.url_filters import apply_url_rules
from jamcast.sources.tables import table_path

SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = """
SELECT * FROM (VALUES ('org', '/', 'allow'),
                      ('example.org', '/es/', 'block'),
                      ('example.org', '/en/1', 'block'),
                      ('com', '/fr/', 'allow'),
                      ('com', '/de/', 'block')) AS rules (host, path, verdict)"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_clusters(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.9, shingle_words=3
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, spark.sql(URL_RULES)).drop("url")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence notices and the licence inferred from them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id", "licence", "notices"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using documents labelled as good as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = quality.filter_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    assessed = quality.assess_quality(docs, quality.fit_likelihood_ratio(trusted, docs))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that contaminate each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the paragraphs and passages that already occur in an earlier document."""
    return remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
