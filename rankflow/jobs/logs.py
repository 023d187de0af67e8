"""Logging for the start, completion and failure of job runs."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("rankflow")


@contextmanager
def logged_run(job: str, scope: object) -> Iterator[None]:
    """Log a job's start and its completion or failure, with its scope and elapsed time."""
    log.info("%s started for %s", job, scope)
    start_time = time.monotonic()
    try:
        yield
    except BaseException:
        log.error(
            "%s failed for %s after %.1f s", job, scope, time.monotonic() - start_time
        )
        raise
    log.info("%s finished for %s in %.1f s", job, scope, time.monotonic() - start_time)
