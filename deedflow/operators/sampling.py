"""Reproducible sampling, bootstrap draws, folds and splits keyed on a stable id.

Every draw is a pure function of (purpose tag, seed, key), so results never depend on
partitioning, row order or the run, and all repeats of a key go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.hashing import keyed_hash, keyed_uniform, poisson_draws
from deedflow.sources.workspace import checkpoint_root

SEED = 42


def sample_rows(df: DataFrame, key: str = "transaction_id", fraction: float = 0.05, seed: int = SEED,
                tag: str = "sample") -> DataFrame:
    """Bernoulli sample without replacement: keep a key when its draw is below ``fraction``."""
    if key is None:
        return df.sample(False, fraction, seed)
    return df.where(keyed_uniform(tag, seed, F.col(key)) < F.lit(fraction))


def bootstrap_weight(member: int | Column, key: str = "transaction_id", seed: int = SEED,
                     tag: str = "bootstrap") -> Column:
    """Times a key enters bootstrap member ``member``'s resample: Poisson(1) by inverse CDF."""
    member_seed = F.lit(seed) + (member if isinstance(member, Column) else F.lit(member))
    return poisson_draws(keyed_uniform(tag, member_seed, F.col(key)))


def bootstrap_rows(df: DataFrame, member: int = 0, key: str = "transaction_id", seed: int = SEED,
                   weight_col: str = "draws") -> DataFrame:
    """Rows of a bootstrap resample carried as a weight column; rows drawn 0 times are dropped.

    Learners that take a weight column see the same resample as if each row were
    repeated ``draws`` times, without the data growing.
    """
    return df.withColumn(weight_col, bootstrap_weight(member, key, seed)).where(F.col(weight_col) > 0)


def expand_bootstrap(df: DataFrame, weight_col: str = "draws") -> DataFrame:
    """Materialise a weighted resample as repeated rows, for learners without weights."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col(weight_col)))).drop("_rep")


def fold_of(key: str = "transaction_id", k: int = 10, seed: int = SEED, tag: str = "fold") -> Column:
    """Fold in [0, k) from the keyed hash."""
    return F.pmod(keyed_hash(tag, seed, F.col(key)), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, key: str = "transaction_id", k: int = 10, seed: int = SEED,
                 fold_col: str = "fold") -> DataFrame:
    """Add a fold column; sizes are only roughly equal."""
    return df.withColumn(fold_col, fold_of(key, k, seed))


def fold_split(df: DataFrame, fold: int, fold_col: str = "fold") -> tuple[DataFrame, DataFrame]:
    """(training rows outside ``fold``, test rows inside it)."""
    return df.where(F.col(fold_col) != fold), df.where(F.col(fold_col) == fold)


def split_label(key: str = "transaction_id", fraction: float = 0.2, seed: int = SEED,
                tag: str = "holdout") -> Column:
    """'test' for keys drawn below ``fraction``, else 'train'."""
    return F.when(keyed_uniform(tag, seed, F.col(key)) < F.lit(fraction), "test").otherwise("train")


def holdout_split(df: DataFrame, key: str = "transaction_id", fraction: float = 0.2, seed: int = SEED,
                  split_col: str = "split") -> DataFrame:
    """Add a seeded train/test split column; the test share is only near ``fraction``."""
    return df.withColumn(split_col, split_label(key, fraction, seed))


def add_row_id(df: DataFrame, col: str = "row_id", key_cols: list[str] | None = None) -> DataFrame:
    """Unique row ids.

    With ``key_cols`` naming a unique key, the id is that key joined as text, which is
    stable by construction. Otherwise 64-bit ids come from ``monotonically_increasing_id``
    and a reliable checkpoint fixes them, so recomputation cannot change them.
    """
    if key_cols:
        return df.withColumn(col, F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]))
    checkpoint_root(df.sparkSession)
    return df.withColumn(col, F.monotonically_increasing_id()).checkpoint(eager=True)
