"""Materialization for multi-step jobs, with cleanup of shuffle files and intermediate tables."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame

from wickline.plans.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def materialize_steps(build_result: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the output of ``build_result`` and delete the intermediate tables it wrote."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(settle, build_result())
