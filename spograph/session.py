"""Session helpers: the shared work folder and sensible local defaults.

Jobs that write (staged tables, node-link documents, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a cluster, so a job survives the loss of the
executor that wrote a file.  Only when the setting is missing (a laptop or a
test) does :func:`shared_dir` create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a private folder."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="spograph-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/spograph/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The table is computed once, outlives the executors that wrote it, and ends
    the lineage.  A join of stored tables also lets Spark split a hot key,
    which it can't do when one side comes straight from an aggregation on it.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, table: str) -> str:
    """Path of a named table stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{table}.parquet")


def local_session(app: str = "spograph", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that several later steps read: they are
    computed once, later plans start from the stored table, and a lost
    executor does not send the work back to the raw input.
    """
    shared_dir(df.sparkSession)
    # Without a cache the checkpoint write would compute the data a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored
