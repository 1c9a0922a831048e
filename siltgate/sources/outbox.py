"""The outbox directory, which is replicated from the primary site to the replica.

It contains ``clean/`` and ``quarantine/`` batch folders. Replication copies files individually and
in any order, so each run also writes a numbered manifest of what it wrote and what to load.
The manifests define the load order for both sites. They also let the replica detect batches that
are only partially copied or missing entirely.
"""

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from typing import NamedTuple

from siltgate import schemas
from siltgate.batches import Batch, Status
from siltgate.errors import IncompleteBatchError
from siltgate.sources.batch_folders import BatchFolders
from siltgate.sources.location import Location


class ManifestEntry(NamedTuple):
    """The manifest record for one batch.

    Attributes:
        batch: The batch, or None if the manifest is missing or truncated.
        status: Status assigned by the primary site. If None, the receiving site decides.
        edition: Number of times the primary site had previously loaded the batch.
        checked: Fingerprint of the landing files, rules and threshold that produced the status.
        manifest: Sequence number of the manifest.
        holds: Fingerprints of the batch's ``clean`` and ``quarantine`` folders at write time.
        rows: Fingerprint of the folder to load, which may since have been archived.
    """

    batch: Batch | None
    status: Status | None = None
    edition: int = 0
    checked: str = ""
    manifest: int | None = None
    holds: dict | None = None
    rows: dict | None = None

    @property
    def is_load(self) -> bool:
        """Whether this entry changes, or may change, the current state."""
        return self.status in (Status.LOADED, None)


class Outbox:
    """The clean and quarantine folders of validated batches, with their manifests.

    Args:
        root: Outbox directory.
        schema: Schema of the clean files, or None to infer it from the files.
        trusted: If True, ignore manifests and assume folders are complete and sent in time order.
    """

    def __init__(
        self,
        root: Location,
        schema: str | None = schemas.LANDING,
        trusted: bool = False,
    ):
        self.root = root
        self.clean = BatchFolders(root / "clean", schema)
        self.quarantine = BatchFolders(root / "quarantine", schemas.QUARANTINE)
        self._trusted = trusted
        self._manifests = root / "manifests"
        # Complete manifests are immutable, so cache them after the first read.
        self._read: dict[int, list[ManifestEntry]] = {}

    def batches(self) -> list[Batch]:
        """List the batches that have a clean or quarantine folder."""
        return sorted({*self.clean.batches(), *self.quarantine.batches()})

    def write_manifest(self, entries: Iterable[ManifestEntry]) -> None:
        """Write the entries to a new manifest with their current folder fingerprints.

        An entry that repeats an earlier load still references the clean rows of that load.
        """
        records = []
        for entry in entries:
            fingerprints = self._contents(entry.batch)
            load_fingerprint = entry.rows or fingerprints["clean"]
            records.append(
                entry._replace(holds=fingerprints, rows=load_fingerprint)._asdict()
            )
        with self._manifests.staging() as staging_path:
            staging_path.write_json(records)
            staging_path.move_to(self._manifest(self._next_manifest()))

    def sendings(self) -> list[ManifestEntry]:
        """Return the manifest entries in order, keeping only the latest attempt at each load."""
        if self._trusted:
            clean_batches = set(self.clean.batches())
            return [
                ManifestEntry(b, None if b in clean_batches else Status.STOPPED)
                for b in self.batches()
            ]
        latest_entries: dict[tuple, ManifestEntry] = {}
        for number in range(self._next_manifest()):
            for entry in self._read_manifest(number):
                load_key = (entry.batch or number, entry.edition)
                latest_entries.pop(load_key, None)
                latest_entries[load_key] = entry
        return list(latest_entries.values())

    def last_sendings(self) -> dict[Batch, ManifestEntry]:
        """Return the latest entry for each batch, which describes its current folders."""
        return {entry.batch: entry for entry in self.sendings() if entry.batch}

    def keep_edition(self, batch: Batch) -> None:
        """Archive a loaded batch's clean folder for a replica that has not loaded it yet."""
        entry = self.last_sendings().get(batch)
        folder = self.clean.location(batch)
        if entry and entry.is_load and entry.rows == folder.contents():
            self._kept(entry).take_over(folder, batch)

    def rows_of(self, entry: ManifestEntry) -> BatchFolders | None:
        """Return the folders containing an entry's clean rows, or None if not fully replicated."""
        if self._trusted:
            return self.clean
        for folders in (self.clean, self._kept(entry)) if entry.batch else ():
            if folders.location(entry.batch).contents() == entry.rows:
                return folders
        return None

    def has_arrived(self, entry: ManifestEntry) -> bool:
        """Return whether the batch's current folders are complete and match this entry."""
        return self._trusted or entry.holds == self._contents(entry.batch)

    def require_whole(self, batches: Iterable[Batch]) -> None:
        """Raise if any batch's folders or manifest are not fully replicated."""
        entries = self.last_sendings()
        for batch in batches:
            if batch not in entries or not self.has_arrived(entries[batch]):
                raise IncompleteBatchError(
                    f"Not all files of {batch} have reached {self.root}"
                )

    def _kept(self, entry: ManifestEntry) -> BatchFolders:
        archive_dir = self.root / "earlier" / entry.rows["names"]
        return BatchFolders(archive_dir, self.clean.schema)

    def _contents(self, batch: Batch) -> dict:
        return {
            "clean": self.clean.location(batch).contents(),
            "quarantine": self.quarantine.location(batch).contents(),
        }

    def _manifest(self, number: int) -> Location:
        return self._manifests / f"{number:010d}.json"

    def _next_manifest(self) -> int:
        names = [
            name
            for name in self._manifests.names()
            if re.fullmatch(r"[0-9]{10}\.json", name)
        ]
        return int(names[-1].removesuffix(".json")) + 1 if names else 0

    def _read_manifest(self, number: int) -> list[ManifestEntry]:
        if number not in self._read and (manifest := self._manifest(number)).exists():
            with suppress(json.JSONDecodeError):
                self._read[number] = [
                    _parse_manifest_entry(record, number)
                    for record in manifest.read_json()
                ]
        return self._read.get(number, [ManifestEntry(None, manifest=number)])


def _parse_manifest_entry(record: dict, manifest_number: int) -> ManifestEntry:
    status = record["status"] or (None if record["rows"] else Status.STOPPED)
    parsed_fields = {
        "batch": Batch(*record["batch"]),
        "status": status and Status(status),
    }
    return ManifestEntry(**record | parsed_fields | {"manifest": manifest_number})
