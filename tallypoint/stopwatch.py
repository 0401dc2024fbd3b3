"""Timing utilities for job steps."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

_log = logging.getLogger(__name__)


class Stopwatch:
    """Logs the elapsed time of each step and records it in ``seconds``."""

    def __init__(self) -> None:
        self.seconds: dict[str, float] = {}

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        self.seconds[name] = time.perf_counter() - start_time
        _log.info("%s took %.3f s", name, self.seconds[name])
