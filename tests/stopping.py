"""Fault injection helpers that simulate a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""

    def __init__(self) -> None:
        super().__init__("simulated stop")


@contextmanager
def stop_at_call(target: object, attr_name: str, call: int = 1) -> Iterator[None]:
    """Patch `attr_name` on `target` to crash on the given call (1-based), and assert that the block fails with it."""
    original = getattr(target, attr_name)
    call_counter = count(1)

    def call_or_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(target, attr_name, call_or_crash)
        yield
