"""Atomic changes to a table's files, recoverable after a job fails at any point.

Spark first writes the new files to a per-change staging directory. Moving the small plan file into
``pending`` is the commit point: from then on, any job that finds the plan can complete the change.
Replaced files are not deleted; they are archived in the change's directory as an audit trail.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from jobmarket.sources import storage

MAX_CONCURRENT_MOVES = 8


@dataclass
class Change:
    """A commit plan. ``moves`` holds (source, target) paths relative to the journal's location."""

    name: str
    moves: list[Sequence[str]] = field(default_factory=list)

    @property
    def folder(self) -> str:
        return f"changes/{self.name}"

    @property
    def replaced(self) -> str:
        return f"{self.folder}/replaced"


@dataclass(frozen=True)
class Journal:
    spark: SparkSession
    location: str

    @contextmanager
    def draft(self, label: str) -> Iterator[Change]:
        """Yield a new change.

        Its directory is deleted on exit unless the change is pending or has archived files.
        """
        change = Change(f"{label}-{uuid.uuid4().hex}")
        try:
            yield change
        finally:
            is_pending = storage.exists(self.spark, self._pending(change))
            if not (
                is_pending or storage.exists(self.spark, self.path(change.replaced))
            ):
                storage.remove_owned_folder(self.spark, self.path(change.folder))

    def commit(self, change: Change) -> None:
        plan_path = self.path(f"{change.folder}/plan.json")
        storage.write_bytes(self.spark, plan_path, json.dumps(asdict(change)).encode())
        storage.move(self.spark, plan_path, self._pending(change))
        self._finish(change)

    def recover(self) -> bool:
        """Complete pending commits left by an interrupted job and return whether there were any."""
        plan_files = storage.list_matching(self.spark, self.path("pending"), "*.json")
        for name in plan_files:
            plan = storage.read_bytes(self.spark, self.path(f"pending/{name}"))
            self._finish(Change(**json.loads(plan)))
        return bool(plan_files)

    def path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def _pending(self, change: Change) -> str:
        return self.path(f"pending/{change.name}.json")

    def _finish(self, change: Change) -> None:
        def move_if_target_missing(move: Sequence[str]) -> None:
            source, target = map(self.path, move)
            if not storage.exists(self.spark, target):
                storage.move(self.spark, source, target)

        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_if_target_missing, change.moves))
        storage.move(
            self.spark, self._pending(change), self.path(f"{change.folder}/plan.json")
        )
