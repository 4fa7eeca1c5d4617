"""Session-level settings the jobs rely on.

Jobs never create a SparkSession: the caller owns it. Folders a job writes for
itself lie under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Bumped whenever a job changes the layout of its state or outputs, so new code
# never resumes from a checkpoint written by an older layout.
LAYOUT_VERSION = 5

# Staged tables written by this process, for release_staged().
_staged: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    Read from ``spark.checkpoint.dir``. When the session names none, a folder
    under the session's warehouse is used, which is the same in every
    application, so streams resume where they stopped.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def input_version(spark: SparkSession, source: str) -> str:
    """A digest of a folder's qualified path and of its files' names, sizes and times.

    Hadoop's file system lists the files, so any store that Spark reads works.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [fs.makeQualified(path).toString()]
    if fs.exists(path):
        files = fs.listFiles(path, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A per-job folder under the checkpoint folder.

    When the job reads a given source, the folder's name carries the digest of that
    source's files: runs over other or changed inputs never share state.
    """
    base = f"{checkpoint_dir(spark)}/sirenworks/v{LAYOUT_VERSION}/{job}"
    return base if source is None else f"{base}/{input_version(spark, source)}"


def stage(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    Cuts the lineage: later jobs read the files, also after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/sirenworks/staged/{uuid.uuid4().hex}"
    _staged.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_so_far() -> int:
    """How many tables this process has staged and not released, for ``release_staged``."""
    return len(_staged)


def release_staged(spark: SparkSession, since: int = 0, keep_last: bool = False) -> None:
    """Delete the tables staged by this process, the first ``since`` and, if asked, the last one excepted.

    Frames that still read them stop working.
    """
    until = len(_staged) - keep_last
    released = _staged[since:until]
    del _staged[since:until]
    for name in released:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
