"""Deterministic stratified splits with exact sizes.

Each id is hashed, and each class is split at exact ranks of its hash values. The result depends
only on the ids, their classes and the seed, and does not require a full sort of each class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jamcast.operators.quantiles import order_statistics
from jamcast.storage.scratch import MeasuredFrame

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def with_holdout_side(
    ids: MeasuredFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column ('train' or 'test') to rows with a unique ``id`` and a ``target``."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    split_index = _split_index_sql(ids, [_test_size(test_share)], seed)
    return ids.frame.selectExpr(
        "*", f"if({split_index} = 0, '{TEST}', '{TRAIN}') AS side"
    )


def with_validation_side(ids: MeasuredFrame, seed: int = SEED) -> DataFrame:
    """Like ``with_holdout_side``, but assign a fifth of each class's training rows to 'validation'."""
    test_size = _test_size(TEST_FRACTION)
    split_index = _split_index_sql(
        ids,
        [
            test_size,
            f"{test_size} + floor((events - {test_size}) * {TEST_FRACTION!r}D + 0.5)",
        ],
        seed,
    )
    return ids.frame.selectExpr(
        "*", f"array{TEST, VALIDATION, TRAIN}[{split_index}] AS side"
    )


def with_fold(
    ids: MeasuredFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column; within a class, fold sizes differ by at most one id."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    split_index = _split_index_sql(
        ids, [f"events * {fold} DIV {num_folds}" for fold in range(1, num_folds)], seed
    )
    return ids.frame.selectExpr("*", f"{split_index} + 1 AS fold")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.where(col("side") == split)


def _test_size(test_share: float) -> str:
    return f"least(floor(events * {test_share!r}D + 0.5), events - 1)"


def _split_index_sql(
    ids: MeasuredFrame, boundary_ranks: Sequence[str], seed: int
) -> str:
    """Build SQL that counts the split boundaries of a row's class at or below the row's hash."""
    hash_expr = f"shiftrightunsigned(xxhash64({seed:d}, id), 1)"
    hashes_df = ids.frame.selectExpr("target", f"{hash_expr} AS draw")
    class_boundaries = order_statistics(
        hashes_df, ["target"], "draw", boundary_ranks, ids.rows
    ).collect()
    indicators = [
        f"int(target = {row.target} AND {hash_expr} >= {boundary})"
        for row in class_boundaries
        for boundary in row.picked
    ]
    return f"({' + '.join(indicators) or 0})"
