"""Versioned directories that become visible to readers only once committed.

Versions are immutable: a writer populates a new directory and then commits it. A failed job leaves
earlier versions intact, and a retried job can detect that its version number is already committed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from panelcast.sources.folders import HadoopFolder

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-(changes|full)")
_METADATA_FILE = "_note"


@dataclass(frozen=True)
class Version:
    """A committed directory containing either a full snapshot or the changes since the previous version."""

    number: int
    full: bool
    path: str


@dataclass(frozen=True)
class VersionStore:
    """The versions stored under one directory. Supports a single writer and any number of concurrent readers."""

    folder: HadoopFolder

    def live(self, before: int | None = None) -> list[Version]:
        """Return the latest snapshot and later versions, oldest first, ignoring any numbered ``before`` or higher."""
        live_versions: list[Version] = []
        for version in self._newest_first(before):
            live_versions.insert(0, version)
            if version.full:
                break
        return live_versions

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return next((version.number + 1 for version in self._newest_first()), 0)

    def note(self) -> str | None:
        """Return the most recent metadata stored with a live version, if any."""
        metadata_entries = (
            HadoopFolder(self.folder.spark, version.path).read_text(_METADATA_FILE)
            for version in reversed(self.live())
        )
        return next(filter(None, metadata_entries), None)

    def _newest_first(self, before: int | None = None) -> Iterator[Version]:
        for name in reversed(self.folder.child_names()):
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            version_dir = self.folder / name
            if (
                match
                and (before is None or int(match[1]) < before)
                and version_dir.is_committed()
            ):
                yield Version(int(match[1]), match[2] == "full", version_dir.path)

    def location(self, version_number: int, full: bool) -> HadoopFolder:
        return self.folder / f"v{version_number:010d}-{'full' if full else 'changes'}"

    @contextmanager
    def writing(
        self, version_number: int, full: bool, metadata: str | None = None
    ) -> Iterator[str]:
        """Yield the version's output path, then commit it with its ``metadata`` if the block succeeds."""
        version_dir = self.location(version_number, full)
        yield version_dir.path
        if metadata:
            version_dir.write_text(_METADATA_FILE, metadata)
        version_dir.commit()
