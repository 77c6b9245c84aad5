"""Fault injection: crash a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tickloom.sinks.journal import Journal


@contextmanager
def stopped_at_record(position: int = 1, *, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the n-th journal write and expect the body to raise."""
    original_add, call_counter = Journal.add, count(1)

    def add_with_fault(journal: Journal, number: int, content: dict) -> None:
        should_fail = next(call_counter) == position
        if just_after or not should_fail:
            original_add(journal, number, content)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(Journal, "add", add_with_fault)
        yield
