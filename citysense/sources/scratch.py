"""Where jobs put the folders they write: reports, exports, stream sinks.

Output goes under the session's shared checkpoint folder
(`spark.checkpoint.dir`), which a cluster points at storage every executor
can reach.  Only a local session without that setting gets a fresh folder of
its own, which is then registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citysense-"))
    return sc.getCheckpointDir().rstrip("/")


def saved(rows: DataFrame) -> DataFrame:
    """`rows` computed once and saved under the shared folder, for plans that read them several times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


_own_folders: set[str] = set()


def own_folder(path: str) -> str:
    """Note that this process writes the folder `path`; returns it."""
    _own_folders.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process wrote; returns False, and leaves it alone, if it did not."""
    if path not in _own_folders:
        return False
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    _own_folders.discard(path)
    return True


_given_out: ContextVar[list[str] | None] = ContextVar("given_out", default=None)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (paths := _given_out.get()) is not None:
        paths.append(own_folder(path))
    return path


@contextmanager
def temporary_outputs(spark: SparkSession) -> Iterator[None]:
    """Delete, on leaving, all folders at paths that `new_output_path` gave out inside the block."""
    paths: list[str] = []
    token = _given_out.set(paths)
    try:
        yield
    finally:
        _given_out.reset(token)
        for path in paths:
            remove_own_folder(spark, path)
