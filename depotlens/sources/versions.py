"""Atomic, versioned publishing of document collections."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from depotlens.errors import VersionError
from depotlens.sources import files
from depotlens.sources.commits import ManifestLog, new_slot_name, list_unused_slots
from depotlens.sources.documents import DocumentStore


@dataclass(frozen=True)
class VersionedStore(DocumentStore):
    """A document store that publishes by writing to new directories and then committing a single manifest.

    An interrupted publish is invisible to readers. Earlier versions can be read and restored until their
    ``obsolete_folders`` are deleted. Collections omitted from a publish are unchanged.
    """

    version: int | None = None
    """The version to read. Defaults to the latest version at the time of each call."""

    def __post_init__(self) -> None:
        if any("{collection}" in str(value) for value in self.options.values()):
            raise ValueError("only collections that are folders can have versions")

    def snapshot(self, version: int | None = None) -> VersionedStore:
        """Return the store pinned to one version (the latest by default), for consistent reads across collections."""
        pinned = replace(
            self,
            version=(
                (self.version or self._manifests.latest())
                if version is None
                else version
            ),
        )
        pinned.contents()
        return pinned

    def contents(self) -> dict[str, dict]:
        """Return the manifest: each collection's ``slot`` (its data directory) and ``n_documents``."""
        latest = self._manifests.latest()
        version = latest if self.version is None else self.version
        if not 0 < version <= latest:
            raise VersionError(
                f"{self.folder} has no version {version}; its newest is {latest}"
            )
        return self._manifests.read(version)

    def restore(self, version: int) -> None:
        """Republish an earlier version without copying any documents.

        Raises ``VersionError`` and leaves the store unchanged if the version or any of its directories is missing.
        """
        snapshot = self.snapshot(version)
        manifest = snapshot.contents()
        if missing := [
            name
            for name in manifest
            if not files.exists(self.spark, snapshot.path(name))
        ]:
            raise VersionError(
                f"version {version} of {self.folder} has lost {', '.join(missing)}"
            )
        self._manifests.append(manifest)

    def path(self, name: str) -> str:
        """Return a collection's directory in this version."""
        if name not in (manifest := self.contents()):
            raise VersionError(f"{self.folder} has no collection {name}")
        return files.child_path(
            files.child_path(self.folder, name), manifest[name]["slot"]
        )

    def counts(self, *names: str) -> DataFrame:
        """Count the readable documents (``n_documents``) per ``collection``, from a single snapshot."""
        return DocumentStore.counts(self.snapshot(), *names)

    def obsolete_folders(self, kept_versions: int = 2) -> list[str]:
        """List directories the latest versions do not reference. They can be deleted while no publish is running."""
        used = {
            entry["slot"]
            for m in self._manifests.recent(max(kept_versions, 1))
            for entry in m.values()
        }
        folders = [files.child_path(self.folder, name) for name in self.contents()]
        return [
            path
            for folder in folders
            for path in list_unused_slots(self.spark, folder, used)
        ]

    def _targets(self, names: Collection[str]) -> dict[str, str]:
        return {
            name: files.child_path(files.child_path(self.folder, name), new_slot_name())
            for name in names
        }

    def _switch_to(self, targets: Mapping[str, str], counts: Mapping[str, int]) -> None:
        (current,) = self._manifests.recent(1) or [{}]
        new = {
            name: {"slot": path.rpartition("/")[2], "n_documents": counts[name]}
            for name, path in targets.items()
        }
        self._manifests.append(current | new)

    @property
    def _manifests(self) -> ManifestLog:
        return ManifestLog(self.spark, self.folder)
