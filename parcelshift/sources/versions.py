"""Versioned output folders that become visible to readers only once committed.

Every write goes to a new folder and commits by creating a marker file there. Readers ignore uncommitted
folders, so a job can fail at any point and leave the previous output readable. Nothing is ever overwritten or
deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from parcelshift.sources.paths import SharedPath

VERSION_COLUMN = "saved_version"
_COMMIT_MARKER = "_COMMITTED.json"
_VERSION_FOLDER_PATTERN = re.compile(rf"{VERSION_COLUMN}=(\d+)")


@dataclass(frozen=True)
class Version:
    """A committed output folder and its commit metadata (``notes``)."""

    number: int
    folder: SharedPath
    notes: dict[str, Any]


@contextmanager
def new_version(root: SharedPath, **notes: Any) -> Iterator[SharedPath]:
    """Yield the next version's folder and commit it if the block succeeds."""
    folder = _version_folder(root, max(_list_version_numbers(root), default=0) + 1)
    yield folder
    (folder / _COMMIT_MARKER).write_text(json.dumps(notes))


def iter_committed_versions(root: SharedPath) -> Iterator[Version]:
    """Yield the committed versions, newest first."""
    for number in sorted(_list_version_numbers(root), reverse=True):
        folder = _version_folder(root, number)
        marker = folder / _COMMIT_MARKER
        if marker.exists():
            yield Version(number, folder, json.loads(marker.read_text()))


def list_active_versions(root: SharedPath) -> list[Version]:
    """Return the committed versions, newest first, back to and including the latest full snapshot (``whole``)."""
    versions = []
    for version in iter_committed_versions(root):
        versions.append(version)
        if version.notes["whole"]:
            break
    return versions


def list_superseded_folders(root: SharedPath) -> list[str]:
    """Return the folders older than all active versions, committed or not, for a retention policy to delete."""
    oldest_active = min(
        (version.number for version in list_active_versions(root)), default=0
    )
    return [
        str(_version_folder(root, number))
        for number in sorted(_list_version_numbers(root))
        if number < oldest_active
    ]


def _list_version_numbers(root: SharedPath) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION_FOLDER_PATTERN.fullmatch, root.child_names())
        if match
    ]


def _version_folder(root: SharedPath, number: int) -> SharedPath:
    return root / f"{VERSION_COLUMN}={number:06d}"
