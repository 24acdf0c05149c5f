"""Assign rows to cross-validation folds, stored in the 1-based integer column ``fold``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fitloom.operators.ordering import with_position, with_position_in_group

FOLD_COUNT = 5
FOLDS = tuple(range(1, FOLD_COUNT + 1))

# Sentinel fold for rows outside cross-validation. Holding it out excludes no training rows.
NO_FOLD = 0


def modulo_fold(value: Column, num_folds: int = FOLD_COUNT) -> Column:
    """Return ``pmod(value, num_folds) + 1``. Needs no shuffle, but fold balance depends on the value distribution."""
    return (pmod(value, lit(num_folds)) + 1).cast("int")


def with_round_robin_folds(
    df: DataFrame, id_col: str, strata: Sequence[str], num_folds: int = FOLD_COUNT
) -> DataFrame:
    """Assign each stratum's rows to folds round-robin in id order, starting at fold 1."""
    numbered_df = with_position_in_group(df, strata, [id_col], "fold")
    return numbered_df.withColumn("fold", modulo_fold(col("fold") - 1, num_folds))


def with_shuffled_folds(
    df: DataFrame,
    id_col: str,
    seed: int,
    strata: Sequence[str] = (),
    num_folds: int = FOLD_COUNT,
) -> DataFrame:
    """Assign rows to folds pseudo-randomly, so that fold sizes differ by at most 1, overall and per stratum.

    Rows are ordered by a hash of the id and seed, so the assignment does not depend on the storage layout.
    """
    numbered_df = with_position(
        df, [*strata, xxhash64(lit(seed), id_col), id_col], "fold"
    )
    return numbered_df.withColumn("fold", modulo_fold(col("fold") - 1, num_folds))
