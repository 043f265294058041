"""A file-based lease that prevents concurrent runs, stored alongside the tables it protects.

Run N acquires the lease by creating ``claims/N``, which points to its run directory. A heartbeat
writes new expiry timestamps to that directory, and the run deletes the directory on exit. The lease
is held while the latest claim's directory contains a future timestamp, so a killed run blocks its
retry for at most one lease term (TTL).
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from py4j.protocol import Py4JError

from adrank.sources.location import Location, OwnedFolder

log = logging.getLogger(__name__)

LEASE_TTL_SECONDS = 180
RENEWALS_PER_TERM, RETRIES_PER_TERM = 3, 20


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lease."""


class LeaseLostError(RuntimeError):
    """Raised when the lease expired mid-run, so another run may have acquired it."""


@contextmanager
def lease(folder: Location, term: float = LEASE_TTL_SECONDS) -> Iterator[None]:
    """Hold the lease in ``folder`` for the duration of a ``with`` block.

    Failed renewals are retried. If the lease still expires, it is not reacquired, and
    ``LeaseLostError`` is raised when the block exits.
    """
    run_dir, stop_event, expires_at = (
        OwnedFolder(folder, "run-"),
        Event(),
        time.time() + term,
    )

    def run_heartbeat() -> None:
        nonlocal expires_at
        interval = term / RENEWALS_PER_TERM
        while not stop_event.wait(interval) and (now := time.time()) < expires_at:
            try:
                (run_dir / str(now + term)).publish_text("")
            except (OSError, Py4JError):
                log.warning("could not renew the lease in %s", folder, exc_info=True)
                interval = term / RETRIES_PER_TERM
            else:
                if time.time() < expires_at:
                    expires_at, interval = now + term, term / RENEWALS_PER_TERM

    (run_dir / str(expires_at)).publish_text("")
    heartbeat = Thread(target=run_heartbeat, daemon=True)
    heartbeat.start()
    try:
        _acquire_lease(folder, run_dir.name)
        yield
        if time.time() >= expires_at:
            raise LeaseLostError(f"the lease in {folder} could not be renewed in time")
    finally:
        stop_event.set()
        heartbeat.join()
        run_dir.delete()


def _acquire_lease(folder: Location, holder: str) -> None:
    claims_dir = folder / "claims"
    latest_claim = max(
        (int(name) for name in claims_dir.names() if name.isdigit()), default=0
    )
    if latest_claim:
        previous_dir = folder / (claims_dir / str(latest_claim)).read_text()
        if any(
            name[0].isdigit() and float(name) > time.time()
            for name in previous_dir.names()
        ):
            raise AlreadyRunningError(f"another run holds {previous_dir}")
    try:
        (claims_dir / str(latest_claim + 1)).publish_text(holder)
    except FileExistsError as error:
        raise AlreadyRunningError(f"another run has just written {error}") from None
