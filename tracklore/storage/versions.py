"""Versioned output folders that are replaced atomically.

Overwriting a folder deletes the old output before the new one exists. Instead, each write goes to
a new numbered subfolder, and a commit marker written last makes it the current version. Nothing is
ever deleted; expiring old versions is left to the storage system's retention policy.
"""

import re
from collections.abc import Callable

from tracklore.storage.files import Location

_VERSION_PATTERN = re.compile(r"v\d{8}")
_PUBLISHED = "_PUBLISHED"


def _list_versions(folder: Location) -> list[str]:
    return [name for name in folder.names() if _VERSION_PATTERN.fullmatch(name)]


def get_current_version(folder: Location) -> str | None:
    """Return the path of the latest published version, or None if there is none."""
    for name in reversed(_list_versions(folder)):
        if (folder / name / _PUBLISHED).exists():
            return (folder / name).path
    return None


def publish_version(folder: Location, write: Callable[[str], None]) -> str:
    """Write a new version with ``write``, publish it as the current version and return its path."""
    latest_version = max((int(name[1:]) for name in _list_versions(folder)), default=0)
    version_folder = folder / f"v{latest_version + 1:08d}"
    write(version_folder.path)
    (version_folder / _PUBLISHED).create()
    return version_folder.path
