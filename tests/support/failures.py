"""Fault injection for simulating job crashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tonegrove.sources.tables import Table


@contextmanager
def stopped_at(table: str, write: int = 1, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or `after`) the job's nth write to `table`."""
    original_write = Table._write
    write_counter = count(1)

    def failing_write(self: Table, *args) -> None:
        should_fail = (
            table in self.path.split("/")[-2:] and next(write_counter) == write
        )
        if after or not should_fail:
            original_write(self, *args)
        if should_fail:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", failing_write)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
