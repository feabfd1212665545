"""Fault injection helpers for simulating job failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spendscope.sources.versioned import VersionLog


@contextmanager
def stopping_before_version(number: int, path: str = "") -> Iterator[None]:
    """Inject a failure between writing and committing a version, and assert the block raises."""
    original_commit = VersionLog.commit

    def commit_or_fail(log, version, document):
        if version == number and log.path.startswith(path):
            raise RuntimeError("stopped by the test")
        original_commit(log, version, document)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
