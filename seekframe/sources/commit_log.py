"""A commit log stored as numbered JSON files, where the latest file holds the current state."""

from __future__ import annotations

import json
from typing import Any

from seekframe.errors import CommitConflictError
from seekframe.sources.files import Files


class CommitLog:
    """Provides atomic commits: a change takes effect when its version file becomes visible."""

    def __init__(self, files: Files, folder: str):
        self._files = files
        self._folder = folder

    def path(self, version: int) -> str:
        """Return the path of the commit file for ``version``."""
        return f"{self._folder}/{version:020d}.json"

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        names = self._files.names(self._folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def latest(self) -> int:
        """Return the latest version, or 0 before the first commit."""
        name = self._files.last_name(self._folder, "*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int) -> dict[str, Any]:
        """Read the state at ``version``. Version 0 is empty."""
        return json.loads(self._files.read(self.path(version))) if version else {}

    def append(self, base_version: int, state: dict[str, Any]) -> None:
        """Commit ``state`` as ``base_version + 1``. Raise ``CommitConflictError`` if another writer committed first."""
        conflict = CommitConflictError(
            f"{self._folder} has moved past version {base_version}"
        )
        if self.latest() != base_version:
            raise conflict
        try:
            self._files.publish(self.path(base_version + 1), json.dumps(state).encode())
        except FileExistsError as error:
            raise conflict from error
