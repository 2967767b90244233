"""Fault injection for simulating a job crash at a chosen point."""

from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a crash."""


def fail_at_call(target, name: str, call_no: int = 1, afterwards: bool = False):
    """Patch ``target.name`` to raise on call ``call_no``, running it first if ``afterwards``."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise InjectedFailure

    return patch.object(target, name, wrapper)
