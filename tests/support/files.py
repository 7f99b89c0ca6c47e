"""Test helpers for reading and writing files, injecting failures and tracking file access."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support.tables import as_bytes


def drop(root: Path, bodies: Mapping[str, str | bytes]) -> None:
    for key, body in bodies.items():
        path = root / "input" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(as_bytes(body))


def read_text_files(folder: Path) -> dict[str, str]:
    files = filter(Path.is_file, sorted(folder.rglob("*")))
    return {str(file.relative_to(folder)): file.read_text() for file in files}


@contextmanager
def stopped_at(target: object, function_name: str) -> Iterator[None]:
    """Patch the named function to raise, and assert that the block fails with that error."""

    def raise_error(*_):
        raise RuntimeError("stopped here")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped here"
    ):
        patch.setattr(target, function_name, raise_error)
        yield


@contextmanager
def opened_under(folder: Path) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the files read and folders listed by the block."""
    paths, accessed = list(folder.rglob("*")), set()
    probe = min(filter(Path.is_file, paths), key=os.path.getsize)
    _reset_access_time(probe)
    probe.read_bytes()
    if not probe.stat().st_atime:
        pytest.skip("This file system keeps no access times")
    for path in paths:
        _reset_access_time(path)
    yield accessed
    accessed.update(
        str(path.relative_to(folder)) for path in paths if path.stat().st_atime
    )


def _reset_access_time(path: Path) -> None:
    os.utime(path, ns=(0, path.stat().st_mtime_ns))
