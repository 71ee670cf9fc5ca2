"""Fault injection for failing a job at a specific method call."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stops_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure on call number ``call`` to ``method`` and assert that the ``with`` block raises it.

    If ``after`` is true, the original method runs before the failure is raised.
    """
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
