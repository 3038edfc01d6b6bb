"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner: object, name: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch `owner.name` to raise on calls matching `when`; the block must raise that error."""
    original = getattr(owner, name)

    def failing_wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, failing_wrapper)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def match_publish(name: str, after: int = 0) -> Callable[..., bool]:
    """Return a predicate matching publish calls for table `name`, skipping the first `after`."""
    matches = []

    def predicate(table, version):
        matches.append(is_target := table.path.endswith(f"{name}.parquet"))
        return is_target and sum(matches) > after

    return predicate
