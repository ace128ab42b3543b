"""Session helpers: building a session and locating the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_OUTPUT_KEY = "whospoke.output.dir"
LONG_ROWS = 32  # rows with long arrays that a task decodes at once


def build_session(master: str = "local[*]", app_name: str = "whospoke",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are written for.

    AQE is on so Spark coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts only after measuring the real
    size of the smaller side.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when unset.

    On a cluster the folder named by ``spark.checkpoint.dir`` is shared by all
    executors and is the only place jobs write intermediate tables.  Where a
    session names none, one that runs on this machine alone gets a temporary
    folder; any other raises, since executors couldn't read such a folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="whospoke-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path for job output below the session's shared folder.

    ``whospoke.output.dir`` wins when set; otherwise the checkpoint folder is
    used.  Callers pass a job name; the same name maps to the same path so a
    restarted job finds its own earlier output.
    """
    root = spark.conf.get(_OUTPUT_KEY, None)
    if not root:
        root = os.path.join(_strip_scheme(ensure_checkpoint_dir(spark)), "whospoke")
    return os.path.join(root, *parts)


def data_key(data_dir: str) -> str:
    """A short stable name for a data folder, to keep outputs of different inputs apart."""
    import hashlib

    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below :func:`shared_dir` for one run of a job."""
    return shared_dir(spark, *parts, uuid.uuid4().hex[:12])


def storage(path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    sc = SparkContext.getOrCreate()
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    fs, where = storage(path)
    return fs.exists(where)


def read_long_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet files whose rows hold long arrays, LONG_ROWS of them at a time.

    By default Spark decodes 4096 rows at once in each task, which takes
    gigabytes when a row is a minute of sound.  That number is a setting of the session
    that reads, so one of its own reads the files; the result belongs to ``spark``.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if reader.conf.get(key, None) != value:
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(LONG_ROWS))
    return spark.read.schema(schema).parquet(path).limit(0).union(reader.read.schema(schema).parquet(path))


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
