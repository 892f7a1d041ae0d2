from contextlib import contextmanager
from itertools import count

import pytest

from plantlytics.sources.stored import StoredTable


@pytest.fixture
def stopped_after(monkeypatch):
    """Simulate a job crash right after the nth commit and assert that the wrapped block raises."""

    @contextmanager
    def inject_failure(max_commits):
        original_append = StoredTable.append
        commit_counter = count(1)

        def append_and_maybe_fail(table, label, rows):
            original_append(table, label, rows)
            if next(commit_counter) == max_commits:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(StoredTable, "append", append_and_maybe_fail)
            yield

    return inject_failure
