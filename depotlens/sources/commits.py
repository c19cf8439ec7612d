"""Versioned manifests that track a dataset's directories so that updates can be committed atomically."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from depotlens.sources import files

_SLOT_PREFIX = "slot-"


@dataclass(frozen=True)
class ManifestLog:
    """A directory's commit log, with versions numbered from 1. Concurrent writers are not supported.

    Each version is a small, immutable JSON manifest that is written atomically.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none. Binary search avoids listing a long history."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_missing
        )

    def read(self, version: int) -> dict:
        """Read the manifest for the given version."""
        return json.loads(files.read_text(self.spark, self._path(f"{version}.json")))

    def recent(self, n: int) -> list[dict]:
        """Return up to ``n`` of the latest manifests, newest first."""
        return list(map(self.read, range(self.latest(), 0, -1)[:n]))

    def append(self, manifest: dict) -> None:
        """Commit a manifest as the next version."""
        temp_path = self._path(f"draft-{uuid.uuid4().hex}")
        files.write_text(self.spark, temp_path, json.dumps(manifest, sort_keys=True))
        files.rename(self.spark, temp_path, self._path(f"{self.latest() + 1}.json"))

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self.spark, self._path(f"{version}.json"))

    def _path(self, name: str) -> str:
        return files.child_path(files.child_path(self.folder, "_manifests"), name)


def new_slot_name() -> str:
    """Generate a unique name for a data directory (slot). These directories are never overwritten or deleted."""
    return f"{_SLOT_PREFIX}{uuid.uuid4().hex}"


def list_unused_slots(
    spark: SparkSession, base_dir: str, used_slots: Collection[str]
) -> list[str]:
    """Return the paths of the data directories under ``base_dir`` that are not in ``used_slots``."""
    slots = [
        name
        for name in files.list_entry_names(spark, base_dir)
        if name.startswith(_SLOT_PREFIX)
    ]
    return [
        files.child_path(base_dir, slot) for slot in slots if slot not in used_slots
    ]
