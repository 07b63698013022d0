"""Lease-based filesystem locks that serialize jobs across threads and applications."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event, Lock, Thread
from uuid import uuid4

from recallyard.sources.filesystem import FileSystem

# The lock holder sends several heartbeats per lease period and is presumed dead once it expires.
LEASE_SECONDS = 300.0
_POLL_SECONDS = 0.5

_thread_locks: dict[str, Lock] = {}
_held_locks: ContextVar[frozenset[str]] = ContextVar("held_turns", default=frozenset())


@contextmanager
def take_turn(files: FileSystem, path: str) -> Iterator[bool]:
    """Acquire the lock directory `path`, blocking until it is free, and release it on exit.

    The lock is reentrant: a nested block for the same path, and any steps it runs concurrently,
    share the outer lock. Yields True if this call acquired the lock and False on reentry.
    """
    if path in _held_locks.get():
        yield False
        return
    with _thread_locks.setdefault(path, Lock()), _hold_lease(files, path):
        token = _held_locks.set(_held_locks.get() | {path})
        try:
            yield True
        finally:
            _held_locks.reset(token)


@contextmanager
def _hold_lease(files: FileSystem, path: str) -> Iterator[None]:
    owner_marker = _acquire_lease(files, path)
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 10):
            files.touch(path)

    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        if files.exists(owner_marker):
            files.remove(path)


def _acquire_lease(files: FileSystem, path: str) -> str:
    """Acquire the lease by renaming a directory containing a unique owner marker to `path`.

    Only one contender can succeed. If `path` appears just before the rename, the directory is
    moved inside it instead, where it stays hidden. Returns the path of the owner marker.
    """
    while True:
        owner_id = uuid4().hex
        if not files.exists(path):
            temp_dir = f"{path.rpartition('/')[0]}/_{owner_id}"
            files.make_folder(f"{temp_dir}/{owner_id}")
            if files.move(temp_dir, path) and files.exists(f"{path}/{owner_id}"):
                return f"{path}/{owner_id}"
            files.remove(temp_dir)
        elif files.age(path) > LEASE_SECONDS:
            files.move(path, f"{path}-abandoned-{owner_id}")
        time.sleep(_POLL_SECONDS)
