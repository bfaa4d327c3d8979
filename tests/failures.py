"""Fault injection for testing job failures around a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from wickline.sources.store import Store


@contextmanager
def stopped_at_commit(committed: bool) -> Iterator[None]:
    """Inject and expect a failure just before the job commits, or just after if ``committed``."""
    original_commit = Store.commit

    def failing_commit(store: Store) -> None:
        if committed:
            original_commit(store)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="by the test"
    ):
        yield
