"""Release freed memory to the operating system.

Spark reuses Python workers across tasks, and their allocators retain memory freed by earlier batches. Unless it is
released, idle workers hold memory that the JVM needs in later stages. The driver's Python and JVM processes likewise
retain memory freed after model fitting or plan compilation, and would otherwise grow from job to job.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# MBean operation name for the ``jcmd`` command System.trim_native_heap.
_TRIM_COMMAND = "systemTrimNativeHeap"


def release_memory() -> None:
    """Release this process's unused memory from the Arrow pool and the C heap, which NumPy allocates from."""
    pa.default_memory_pool().release_unused()
    # Call malloc_trim directly: ``release_unused`` on PyArrow's system pool does not trim the C heap.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced broadcasts and shuffles on the driver and all executors.

    Spark's ContextCleaner only detects them after a garbage collection, which it triggers just every 30 minutes.
    """
    gc.collect()
    release_memory()
    spark._jvm.System.gc()
    _trim_jvm_native_heap(spark)


def releasing_memory(
    process: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to call ``release_memory`` after the task's last batch."""

    @wraps(process)
    def process_and_release(batches: Iterator) -> Iterator:
        yield from process(batches)
        release_memory()

    return process_and_release


def _trim_jvm_native_heap(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory, if the JVM supports the trim command."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = _TRIM_COMMAND
    # Use reflection: Py4J cannot call the MBean server directly because Java exports only its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
