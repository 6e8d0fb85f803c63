"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from parcelshift.session import session_settings
from parcelshift.sources.paths import SharedPath, save_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Save = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the shared folder set in ``spark.checkpoint.dir``. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="parcelshift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return SharedPath(spark, root)


def resolve_output_folder(spark: SparkSession, output: str | None) -> SharedPath:
    """Return the given output folder, or a new temporary path that is deleted on application exit."""
    return (
        SharedPath(spark, output) if output else create_session_folder(spark) / "output"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse in later passes.

    The result is written as Parquet rather than cached, so later passes benefit from column pruning, the planner has
    accurate size statistics and executor loss causes no recomputation. The files are deleted on application exit.
    """
    return save_parquet(df, create_session_folder(df.sparkSession) / "rows")


def create_session_folder(spark: SparkSession) -> SharedPath:
    """Create a shared scratch folder that is deleted on application exit."""
    folder = get_checkpoint_root(spark) / f"scratch-{uuid4().hex}"
    folder.make_temporary_folder()
    return folder


def scratch_folder(spark: SparkSession) -> AbstractContextManager[SharedPath]:
    """Return a context manager that creates a shared scratch folder and deletes it on exit."""
    return (get_checkpoint_root(spark) / f"scratch-{uuid4().hex}").as_temporary_folder()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Save]:
    """Yield a scoped ``materialize`` for an algorithm's intermediate results, which are deleted when the context exits.

    Each step writes a table that later steps read from, so its shuffle files are cleaned up as soon as it completes.
    Use ``materialize`` itself for results that must outlive the context.
    """
    with scratch_folder(spark) as folder, session_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):

        def materialize_step(df: DataFrame) -> DataFrame:
            materialized_df = save_parquet(df, folder / uuid4().hex)
            _trigger_garbage_collection(spark)
            return materialized_df

        yield materialize_step


def _trigger_garbage_collection(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection if the driver heap has grown past a third of its maximum size.

    Spark only releases a step's plans and broadcasts on GC, which it forces every 30 minutes. Dozens of steps in
    quick succession would grow the heap to its limit before then.
    """
    runtime = spark._jvm.Runtime.getRuntime()
    if runtime.totalMemory() > runtime.maxMemory() / 3:
        runtime.gc()
        with suppress(Py4JJavaError):
            _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Return native memory freed after plan compilation to the OS, like ``jcmd <pid> System.trim_native_heap``.

    Not every JVM supports this command. The MBean server's class is not public, so it is invoked via its interface.
    """
    java = spark._jvm.java
    methods = java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    args = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
    args[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    invoke_method.invoke(
        java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )
