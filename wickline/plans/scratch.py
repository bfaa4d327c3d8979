"""Store intermediate tables in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.filesystem import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint folder for output with no explicit path."""
    return ManagedFolder(spark, get_checkpoint_folder(spark), purpose).location


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "scratch")
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads it back.

    This truncates lineage and gives the planner the table's actual size, so it is broadcast only
    if it is small. The files are deleted when the enclosing ``scratch_scope`` or application exits.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark).location}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def alongside(
    spark: SparkSession, step: Callable, *arguments: object
) -> Iterator[Future]:
    """Run ``step`` concurrently with the ``with`` block, so two small jobs can share the cores.

    Exiting the block waits for the step to finish and re-raises any exception from it.
    """
    thread_target = inheritable_thread_target(spark)(step)
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(copy_context().run, thread_target, *arguments)
        yield future
        future.result()


def materialize_async(rows: DataFrame) -> AbstractContextManager[Future[DataFrame]]:
    """Materialize ``rows`` in a background thread while the ``with`` block runs."""
    return alongside(rows.sparkSession, materialize, rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the ``with`` block."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
