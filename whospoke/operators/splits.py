"""Repeatable dataset splits, sampling and label dictionaries.

Every random choice is an order by a seeded 64-bit hash of the row's key
(see :mod:`whospoke.functions.ordering`), so results are the same for a
seed whatever the partitioning or input order.  Exact positions in that
order come from :func:`whospoke.operators.ranking.exact_rank`, which never
sorts a whole group in one task.  Only scalars (counts, the winning attempt)
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whospoke.functions.ordering import seeded_hash
from whospoke.operators.ranking import exact_rank
from whospoke.session import checkpoint

SPLITS = ("train", "test", "valid")
HOLDOUT_SIZE = 0.4
FILE_HOLDOUT_SIZE = 0.2
HOLDOUT_ATTEMPTS = 100
# Minutes of audio per budget name; each manifest row is 2 seconds of audio.
BUDGET_MINUTES = {"15-minutes": 15, "30-minutes": 30, "60-minutes": 60}
SECONDS_PER_ROW = 2


class SplitError(ValueError):
    """No split satisfies the requested coverage."""


def holdout_sizes(n: int, test_and_valid_size: float = HOLDOUT_SIZE) -> dict[str, int]:
    """Conversation counts per split: valid gets ceil(h/2) of h = ceil(size * n)."""
    h = math.ceil(test_and_valid_size * n)
    valid = math.ceil(h / 2)
    return {"train": n - h, "test": h - valid, "valid": valid}


def file_split_sizes(n: int, holdout: float = FILE_HOLDOUT_SIZE) -> dict[str, int]:
    """File counts per split: test gets ceil(h/2) of h = ceil(holdout * n)."""
    h = math.ceil(holdout * n)
    test = math.ceil(h / 2)
    return {"train": n - h, "test": test, "valid": h - test}


def _split_by_rank(rank: Column, first: tuple[str, int], second: tuple[str, int]) -> Column:
    a_name, a_n = first
    b_name, b_n = second
    return (F.when(rank <= F.lit(a_n), F.lit(a_name))
            .when(rank <= F.lit(a_n + b_n), F.lit(b_name))
            .otherwise(F.lit("train")))


def _attempt_batches(total: int) -> list[list[int]]:
    """Attempts 1..total in growing batches (1, 4, 16, ...)."""
    batches, start, size = [], 1, 1
    while start <= total:
        end = min(total, start + size - 1)
        batches.append(list(range(start, end + 1)))
        start, size = end + 1, size * 4
    return batches


def holdout_split(pairs: DataFrame, seed: int, test_and_valid_size: float = HOLDOUT_SIZE,
                  attempts: int = HOLDOUT_ATTEMPTS, key: str = "conversation_id") -> DataFrame:
    """Assign whole conversations to train, test and valid, every split holding every label.

    ``pairs`` holds distinct (``key``, label) pairs.  Attempt ``a`` orders the
    conversations by ``hash(seed, a, key)``; the first ``valid`` go to valid,
    the next ``test`` to test, the rest to train.  Attempts are tried in
    growing batches and the lowest attempt whose three splits each hold every
    label wins.  Raises :class:`SplitError` when none of ``attempts`` passes,
    at once when a label lies in fewer than three conversations.
    Returns (``key``, split, attempt).
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    # The pairs feed several small jobs (checks, counts, attempts): materialise once.
    pairs = checkpoint(pairs.select(key, "label").distinct())
    spread = pairs.groupBy("label").agg(F.count_distinct(key).alias("n"))
    thin = spread.where(F.col("n") < 3).limit(5).collect()
    if thin:
        names = ", ".join(str(r["label"]) for r in thin)
        raise SplitError(f"labels found in fewer than 3 conversations cannot cover 3 splits: {names}")
    n_labels = spread.count()
    convs = pairs.select(key).distinct()
    n = convs.count()
    sizes = holdout_sizes(n, test_and_valid_size)
    if min(sizes.values()) < 1:
        raise SplitError(f"{n} conversations cannot fill train, test and valid: {sizes}")

    for batch in _attempt_batches(attempts):
        tries = convs.select(key, F.explode(F.array(*[F.lit(a) for a in batch])).alias("attempt"))
        tries = tries.withColumn("_h", seeded_hash(seed, F.col(key), attempt=F.col("attempt")))
        ranked = exact_rank(tries, "_h", [key], partition_by=["attempt"])
        assigned = ranked.select(key, "attempt", _split_by_rank(
            F.col("rank"), ("valid", sizes["valid"]), ("test", sizes["test"])).alias("split"))
        covered = (assigned.join(pairs, on=key, how="inner")
                   .groupBy("attempt", "split").agg(F.count_distinct("label").alias("k"))
                   .groupBy("attempt").agg(F.count(F.lit(1)).alias("n_splits"), F.min("k").alias("k")))
        winner = (covered.where((F.col("n_splits") == 3) & (F.col("k") == n_labels))
                  .agg(F.min("attempt").alias("a")).collect()[0]["a"])
        if winner is not None:
            return (assigned.where(F.col("attempt") == F.lit(winner))
                    .select(key, "split", F.col("attempt").cast("int").alias("attempt")))
    raise SplitError(f"no split out of {attempts} attempts holds every label in every split")


def file_split(files: DataFrame, seed: int, key: str = "file_id",
               holdout: float = FILE_HOLDOUT_SIZE) -> DataFrame:
    """80/10/10 split of files by seeded order, with no holdout or coverage check."""
    files = checkpoint(files)
    n = files.count()
    sizes = file_split_sizes(n, holdout)
    ranked = exact_rank(files.withColumn("_h", seeded_hash(seed, F.col(key))), "_h", [key])
    split = _split_by_rank(F.col("rank"), ("test", sizes["test"]), ("valid", sizes["valid"]))
    return ranked.withColumn("split", split).drop("_h", "rank")


def seeded_sample(df: DataFrame, n: int | None, seed: int, key: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) rows by seeded order; all rows when n is None or not positive."""
    if n is None or n <= 0:
        return df
    df = checkpoint(df)
    keys = [F.col(k) for k in key]
    ranked = exact_rank(df.withColumn("_h", seeded_hash(seed, *keys)), "_h", list(key))
    return ranked.where(F.col("rank") <= F.lit(int(n))).drop("_h", "rank")


def sample_by_budget(manifest: DataFrame, dataset_size: str, seed: int,
                     key: Sequence[str]) -> DataFrame:
    """Rows for an audio budget: 450 for 15 minutes, 900 for 30, all for 60.

    Raises ValueError when the manifest holds fewer rows than the budget.
    """
    if dataset_size not in BUDGET_MINUTES:
        raise ValueError(f"unknown dataset size {dataset_size!r}; use one of {list(BUDGET_MINUTES)}")
    minutes = BUDGET_MINUTES[dataset_size]
    if minutes >= 60:
        return manifest
    rows = minutes * 60 // SECONDS_PER_ROW
    have = manifest.limit(rows).count()
    if have < rows:
        raise ValueError(f"{dataset_size} needs {rows} rows but the manifest holds {have}")
    return seeded_sample(manifest, rows, seed, key)


def equalize(df: DataFrame, seed: int, key: Sequence[str],
             split: str = "split", label: str = "label") -> DataFrame:
    """In each split keep exactly m rows of every label, m = the split's smallest label count."""
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("_n"))
    smallest = counts.groupBy(split).agg(F.min("_n").alias("_m"))
    keys = [F.col(k) for k in key]
    ranked = exact_rank(df.withColumn("_h", seeded_hash(seed, *keys)), "_h", list(key),
                        partition_by=[split, label], rank_col="_r")
    return (ranked.join(smallest, on=split, how="inner")
            .where(F.col("_r") <= F.col("_m")).drop("_h", "_r", "_m"))


def label_dictionary(labels: DataFrame, label: str = "label") -> DataFrame:
    """Dense ids from 0 in ascending code-point order of the distinct labels.

    The distinct labels are few (one per speaker), so one ordered window over
    them is cheap; Spark compares strings by UTF-8 bytes, which is code-point
    order.
    """
    distinct = labels.select(label).where(F.col(label).isNotNull()).distinct()
    return distinct.select(label, (F.row_number().over(Window.orderBy(label)) - 1)
                           .cast("int").alias("label_id"))


def encode(df: DataFrame, dictionary: DataFrame, label: str = "label") -> DataFrame:
    """Attach ``label_id`` from a label dictionary (joined behind a size check)."""
    return df.join(dictionary, on=label, how="inner")


def missing_labels(dataset: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """(split, label) pairs where a dataset label is absent from that split."""
    every = dataset.select(label).distinct()
    wanted = every.select(F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias(split), label)
    present = dataset.select(split, label).distinct()
    return wanted.join(present, on=[split, label], how="left_anti")


def split_counts(dataset: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Rows per label in each split, 0 where none."""
    pivot = dataset.groupBy(label).pivot(split, list(SPLITS)).agg(F.count(F.lit(1)))
    return pivot.select(label, *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(f"{s}_counts")
                                 for s in SPLITS])


def sound_per_label(dataset: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Per split: number of labels, and mean and population deviation of their seconds of sound."""
    seconds = (F.count(F.lit(1)) * float(SECONDS_PER_ROW)).alias("seconds")
    return dataset.groupBy(split, label).agg(seconds).groupBy(split).agg(
        F.count(F.lit(1)).alias("n_labels"), F.avg("seconds").alias("mean_seconds"), F.stddev_pop("seconds").alias("std_seconds"))
