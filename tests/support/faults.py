"""Fault injection helpers for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from shelfspark.sources import storage


@contextmanager
def stopped_at_marker(
    marker_number: int, after_creating: bool = False
) -> Iterator[None]:
    """Inject and expect a failure at the nth marker file, once that write's data is on disk."""
    original_create_marker = storage.create_marker
    call_counter = count(1)

    def create_marker_with_fault(spark, location: str) -> None:
        should_fail = next(call_counter) == marker_number
        if after_creating or not should_fail:
            original_create_marker(spark, location)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(storage, "create_marker", create_marker_with_fault):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
