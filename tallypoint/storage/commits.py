"""Atomic commits for jobs that must resume after an interruption."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tallypoint.storage.paths import ManagedFolder, HadoopPath

# Retain superseded folders for this many commits, since readers may still be scanning them.
_RETAINED_COMMITS = 10


class StateChange(NamedTuple):
    """Updates to state keys, with the data folders they add and drop."""

    state: dict[str, Any]
    added: list[str]
    dropped: list[str]

    def with_state(self, **state: Any) -> StateChange:
        return self._replace(state=self.state | state)

    def plus(self, other: StateChange) -> StateChange:
        added = self.added + other.added
        dropped = self.dropped + other.dropped
        return StateChange(self.state | other.state, added, dropped)


class CommitLog:
    """A folder of Parquet data and versioned JSON commit files; the latest holds the job's state.

    Each step writes its data to new folders, then publishes one commit file that references them.
    An interruption therefore leaves either the old state or the new one. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.data = self.root / "data"
        self._notes = self.root / "commits"
        self.version = self._latest_version()
        latest_commit = (
            json.loads(self._note(self.version).read_text()) if self.version else {}
        )
        self.state: dict[str, Any] = latest_commit.get("state", {})
        self._live: set[str] = set(latest_commit.get("folders", []))
        self._made: dict[str, ManagedFolder] = {}
        self._superseded: deque[list[ManagedFolder]] = deque()

    def _note(self, version: int) -> HadoopPath:
        return self._notes / f"{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous from 1, so there is no need to list a long commit history.
        """
        upper_bound = 1
        while self._note(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._note(v).exists()
        )

    def new_folder(self) -> ManagedFolder:
        """Allocate a data folder that is not visible to readers until it is committed."""
        folder = ManagedFolder(self.data, f"write=v{self.version + 1}-")
        self._made[folder.name] = folder
        return folder

    def commit(self, *changes: StateChange, **values: Any) -> None:
        """Atomically commit changes to any number of tables, plus extra state ``values``."""
        state = self.state | values
        active = set(self._live)
        dropped = set()
        for change in changes:
            state |= change.state
            active.update(change.added)
            dropped.update(change.dropped)
        active -= dropped
        commit_json = json.dumps({"state": state, "folders": sorted(active)})
        self._note(self.version + 1).publish_text(commit_json)
        self.version, self.state, self._live = self.version + 1, state, active

        self._superseded.append(
            [self._made.pop(name) for name in dropped & self._made.keys()]
        )
        if len(self._superseded) > _RETAINED_COMMITS:
            for folder in self._superseded.popleft():
                folder.delete()

    @property
    def settings(self) -> dict[str, Any]:
        return self.state.get("settings", {})

    def require_settings(self, **settings: Any) -> None:
        """Record ``settings``, or raise ``ValueError`` if different ones are already stored."""
        stored = self.state.setdefault("settings", settings)
        if stored != settings:
            raise ValueError(
                f"{self.root} holds results for {stored}, not for {settings}"
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, which are safe to delete while no job is running."""
        return [
            str(self.data / name)
            for name in self.data.names()
            if name not in self._live
        ]
