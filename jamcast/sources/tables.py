"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.sources.csv_exports import read_incident_csv
from jamcast.sources.schemas import INCIDENT, INCIDENT_COLUMNS, OPTIONAL_COLUMNS, TABLES

MAX_BYTES_PER_BATCH = 64 << 30


class MissingColumnsError(ValueError):
    """Raised when an incident table is missing required columns."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the table's declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def stream_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream a table's Parquet files from a directory. A large backlog is split into micro-batches."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # By default, Spark skips files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    # A file source requires a directory or a glob; using a glob also supports single-file tables.
    return stream_parquet(spark, table_path(data_dir, f"{{{table_name}}}"), table_name)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read incidents from Parquet, or from CSV if the path ends in ``.csv``."""
    is_csv = path.rstrip("/").lower().endswith(".csv")
    return conform_incidents(
        read_incident_csv(spark, path) if is_csv else spark.read.parquet(path)
    )


def conform_incidents(incidents: DataFrame) -> DataFrame:
    """Validate required columns, add missing optional ones as null, and move extra columns last."""
    input_columns = incidents.columns
    missing = [
        name
        for name in INCIDENT_COLUMNS
        if name not in (*input_columns, *OPTIONAL_COLUMNS)
    ]
    if missing:
        raise MissingColumnsError(
            f"incidents lack required columns: {', '.join(missing)}"
        )
    schema_columns = [
        (
            field.name
            if field.name in input_columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for field in INCIDENT
    ]
    extra_columns = [
        f"`{name}`" for name in input_columns if name not in INCIDENT_COLUMNS
    ]
    return incidents.selectExpr(*schema_columns, *extra_columns)
