"""Intermediate results, materialised to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from jamcast.storage import files

_staged_paths: list[str] = []


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialised DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    figures: dict

    @property
    def rows(self) -> int:
        """The exact row count."""
        return self.figures["rows"]

    @property
    def size_bytes(self) -> int:
        """The estimated uncompressed in-memory size."""
        return self.figures["size_bytes"] or 0

    def part(self, *columns: str, where: str = "true") -> Self:
        """Filter rows and select columns, keeping the original metrics as upper bounds."""
        return replace(
            self, frame=self.frame.where(where).selectExpr(*(columns or ["*"]))
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Spark creates it if the setting is provided at start-up. Only local sessions may omit the
    setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="jamcast-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Materialise a large DataFrame as Parquet, so later reads benefit from column pruning."""
    _staged_paths.append(path := scratch_path(frame.sparkSession, "stage"))
    return _stage_at(path, frame, metrics)


@contextmanager
def removing_staged_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables staged inside the block. Intended to wrap an entire job."""
    initial_count = len(_staged_paths)
    try:
        yield
    finally:
        while len(_staged_paths) > initial_count:
            files.remove(spark, _staged_paths.pop())


class Workspace:
    """A staging area scoped to a ``with`` block. Checkpoint any result that must outlive the block."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "workspace")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        files.remove(self._spark, self._folder)

    def stage(self, frame: DataFrame, **metrics: Column) -> MeasuredFrame:
        """Materialise a DataFrame as Parquet files that are deleted when the block exits."""
        return _stage_at(f"{self._folder}/{uuid.uuid4().hex}", frame, metrics)


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Write a reliable checkpoint, collecting the given aggregate metrics in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observed_df, observation = _observe(frame, metrics)
    return MeasuredFrame(observed_df.checkpoint(), observation.get)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate a DataFrame's uncompressed size in bytes. Triggers one scan."""
    return frame.select(_size_bytes(frame)).first()[0] or 0


def _stage_at(path: str, frame: DataFrame, metrics: dict[str, Column]) -> MeasuredFrame:
    observed_df, observation = _observe(frame, metrics)
    observed_df.write.parquet(path)
    return MeasuredFrame(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation.get
    )


def _observe(
    frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(1) AS rows"),
        _size_bytes(frame),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return observed_df, observation


def _size_bytes(frame: DataFrame) -> Column:
    row_size_sql = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr(f"sum({row_size_sql}) AS size_bytes")


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in bytes."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=NumericType()):
            size_sql = f"8L * array_size({expr})"
        case ArrayType():
            element_size_sql = _value_size_sql("element", data_type.elementType)
            size_sql = f"aggregate({expr}, 0L, (so_far, element) -> so_far + {element_size_sql})"
        case MapType():
            size_sql = f"octet_length(string({expr}))"
        case _:
            return "8L"
    return f"8L + coalesce({size_sql}, 0)"
