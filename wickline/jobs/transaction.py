"""Transaction context manager used by every job that writes to a store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wickline.plans.scratch import scratch_scope
from wickline.sources.store import Store


@contextmanager
def transaction(
    spark: SparkSession, store_dir: str, recipe: str | None = None
) -> Iterator[Store]:
    """Open a store, commit it if the ``with`` block succeeds, and remove any scratch tables."""
    store = Store(spark, store_dir, recipe)
    with scratch_scope():
        yield store
        store.commit()
