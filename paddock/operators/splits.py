"""Train/test splits that depend only on the data, never on row order.

A hash split marks a row as test from its key alone, so the same key lands
on the same side whatever the partitioning, the file order or the number
of executors; an era split assigns whole eras.  Neither needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import hash_below


def is_test(key: str | Column, seed: int = 42, test_fraction: float = 0.25) -> Column:
    return hash_below(key, seed, test_fraction)


def hash_split(df: DataFrame, key: str = "resultId", seed: int = 42,
               test_fraction: float = 0.25) -> DataFrame:
    """(key, is_test): test when md5('<seed>:<key>') falls in the first
    `test_fraction` of the 32-bit range."""
    return df.select(key, is_test(key, seed, test_fraction).alias("is_test"))


def era_split(df: DataFrame, train_era: str, test_era: str, era_col: str = "era") -> DataFrame:
    """Adds `split`: 'train' for the training era, 'test' for the test era."""
    era = F.col(era_col)
    return df.where(era.isin(train_era, test_era)).withColumn(
        "split", F.when(era == train_era, F.lit("train")).otherwise(F.lit("test")))
