"""Create and clean up scratch folders in storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hopspan.sources.folders import resolve_hadoop_path


@dataclass
class LocalScratchDefault:
    """Where a session on one machine keeps scratch data if `spark.checkpoint.dir` is not set."""

    folder: Callable[[SparkSession], str]


LOCAL_SCRATCH_DEFAULT = LocalScratchDefault(
    lambda spark: f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
)

_scoped_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which a cluster must set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or LOCAL_SCRATCH_DEFAULT.folder(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that does not exist yet and that no other run will use."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary folder that is deleted on release, or otherwise on application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_scratch_path(spark, label)
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        if (scoped_folders := _scoped_scratch_folders.get()) is not None:
            scoped_folders.append(self)

    def release(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release all scratch folders that this thread created inside the block."""
    scoped_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.release()
