"""Tables that streaming jobs merge into, kept in the session's shared folder.

* Append tables gain only rows whose key is not in them yet, so replaying a
  micro-batch after a restart adds nothing twice.
* Snapshot tables hold one complete version per micro-batch epoch under
  ``epoch=<n>``; readers take the highest epoch whose write finished, so a
  batch that failed half-way is invisible and is simply redone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whospoke.session import ensure_checkpoint_dir, shared_dir, storage

_EPOCH = re.compile(r"^epoch=(\d+)$")


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one streaming job over one source (checkpoint and tables)."""
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return shared_dir(spark, "streams", job, digest)


def _finished(path: str) -> bool:
    fs, where = storage(os.path.join(path, "_SUCCESS"))
    return fs.exists(where)


def exists(path: str) -> bool:
    return _finished(path)


def append_new(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append rows whose ``key`` is not in the table yet; returns the rows added."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    fresh = rows.dropDuplicates(list(key))
    if not exists(path):  # nothing to compare with, so the rows can be written at once
        fresh.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    fresh = fresh.join(spark.read.parquet(path).select(*key), on=list(key), how="left_anti")
    # Materialise the new rows in the reliable checkpoint folder before the
    # table changes: recomputing them afterwards (say, after losing an
    # executor) would anti-join against the grown table and find nothing.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


class SnapshotTable:
    """A table rewritten as a whole per epoch; the latest finished epoch is current."""

    def __init__(self, root: str):
        self.root = root

    def epochs(self) -> list[int]:
        fs, where = storage(self.root)
        if not fs.exists(where):
            return []
        found = []
        for name in (status.getPath().getName() for status in fs.listStatus(where)):
            m = _EPOCH.match(name)
            if m and _finished(os.path.join(self.root, name)):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest finished version (older than epoch ``before`` when given)."""
        eps = [e for e in self.epochs() if before is None or e < before]
        if not eps:
            return None
        return spark.read.parquet(os.path.join(self.root, f"epoch={eps[-1]}"))

    def commit(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"epoch={epoch}"))
