"""Atomic, retryable commits on a plain file system."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from chartsift.storage import files


class CommitLog:
    """Tracks which data directories under ``root`` are committed.

    A writer writes its data to a new directory, then commits a small JSON state that references it. A failure
    before the commit leaves an orphaned directory, so readers still see the previous state and
    nothing is ever overwritten. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = str(root)
        self._folder = self.path("journal")
        self._entries = files.list_names(spark, self._folder)
        self._numbers = {
            entry_name.removesuffix(".json").partition("-")[2]: version
            for version, entry_name in enumerate(self._entries)
        }
        self._states: dict[int, dict[str, Any]] = {}

    @property
    def length(self) -> int:
        return len(self._entries)

    @property
    def state(self) -> dict[str, Any]:
        """The latest committed state, or an empty dict if there are no commits."""
        return self.state_at(self.length - 1) if self._entries else {}

    def state_at(self, version: int) -> dict[str, Any]:
        if version not in self._states:
            entry_path = files.join(self._folder, self._entries[version])
            self._states[version] = json.loads(files.read_text(self._spark, entry_path))
        return self._states[version]

    def has(self, name: str) -> bool:
        """Return whether a commit with the given name exists."""
        return quote(name, safe="") in self._numbers

    def number_of(self, name: str) -> int:
        """Return the zero-based version number of the latest commit with the given name."""
        return self._numbers[quote(name, safe="")]

    def commit(self, name: str, state: dict[str, Any]) -> None:
        encoded_name = quote(name, safe="")
        version = self.length
        entry_name = f"{version:010d}-{encoded_name}.json"
        files.write_text_atomically(
            self._spark, self._folder, entry_name, json.dumps(state)
        )
        self._entries.append(entry_name)
        self._numbers[encoded_name], self._states[version] = version, state

    def new_folder(self) -> str:
        """Return a unique data directory path. The path is relative so that the root can be relocated."""
        return f"data/{self.length:010d}-{uuid.uuid4().hex}"

    def path(self, *segments: str) -> str:
        return files.join(self._root, *segments)
