"""Incrementally loaded Parquet tables that stay readable if a load fails partway through."""

import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.execution.joins import Lookup, null_safe_join
from cytospark.execution.ordering import first_per_key
from cytospark.sources import files

COMPACT_AFTER_LOADS = 32
_BASE_DIR = "base"


class StoredTable:
    """A table of Parquet folders, with a versioned manifest that lists the active ones.

    Each commit writes its data files first and its manifest last, and never modifies existing
    files. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = files.CommitLog(spark, f"{path}/_manifests")

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist yet."""
        return self._manifests.latest()

    def read(self) -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame."""
        manifest = self._manifest()
        return self._scan(manifest, list(manifest["folders"]))

    def read_before(self, batch: int) -> DataFrame | None:
        """Read the snapshot before the given batch ID, the starting point for retrying it."""
        for version in range(self.version, 0, -1):
            manifest = self._manifests.read(version)
            if manifest["batch"] is None or manifest["batch"] < batch:
                return self._scan(manifest, list(manifest["folders"]))
        return None

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, {}, _BASE_DIR, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows. Reusing the last batch ID replaces that batch, so retries are idempotent."""
        name = self._load_name(batch)
        self._commit(rows, self._merged_loads(name), name, batch)

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose unique key is not stored yet. Small loads do not shuffle the table."""
        if not self.version:
            return rows
        incoming = Lookup.of(rows)
        existing_keys = self.read().select(*key)
        if incoming.fits_broadcast:
            existing_keys = incoming.join_to(existing_keys, key, "left_semi")
        return null_safe_join(incoming.frame, existing_keys, key, "left_anti")

    def _manifest(self) -> dict:
        version = self.version
        if not version:
            return {"folders": {}, "batch": None}
        return self._manifests.read(version)

    def _load_name(self, batch: int | None) -> str:
        return f"load-{self.version}" if batch is None else f"batch-{batch}"

    def _merged_loads(self, superseded_name: str) -> dict:
        """Run tiered compaction and return the active folders.

        A tier with ``COMPACT_AFTER_LOADS`` folders is merged into one folder of the next tier, so
        the folder count and write amplification grow logarithmically with the number of loads.
        """
        manifest = self._manifest()
        folders = manifest["folders"]
        folders.pop(superseded_name, None)
        for tier in count():
            prefix = f"tier{tier}-" if tier else ("load-", "batch-")
            names = [name for name in folders if name.startswith(prefix)]
            if len(names) < COMPACT_AFTER_LOADS:
                return folders
            compacted_name = f"tier{tier + 1}-{self.version}"
            folders[compacted_name] = self._write(
                self._scan(manifest, names), compacted_name
            )
            for name in names:
                del folders[name]

    def _scan(self, manifest: dict, names: Sequence[str]) -> DataFrame:
        if not names:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        paths = [f"{self.path}/{manifest['folders'][name]}" for name in names]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _write(self, rows: DataFrame, name: str) -> str:
        folder = f"{name}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def _commit(
        self, rows: DataFrame, kept: dict, name: str, batch: int | None
    ) -> None:
        version = self.version + 1
        manifest = {
            "folders": {**kept, name: self._write(rows, name)},
            "batch": batch,
            "schema": rows.schema.jsonValue(),
        }
        self._manifests.write(version, manifest)


class UpsertTable(StoredTable):
    """A merge-on-read table that keeps each key's latest row (``order_by`` descending, nulls last).

    An upsert writes only the incoming rows, so its cost scales with the load rather than the table.
    Reads merge the pending loads, which are compacted every ``COMPACT_AFTER_LOADS`` loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(spark, path)
        self.key = key
        self.newest = order_by

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Insert new keys and replace older rows. This operation is idempotent."""
        self._commit(rows, self._manifest()["folders"], self._load_name(batch), batch)
        if len(self._manifest()["folders"]) > COMPACT_AFTER_LOADS:
            self.replace(self.read(), batch)

    def winners(self, rows: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        return first_per_key(
            rows, self.key, [F.desc_nulls_last(name) for name in self.newest]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Only rows with keys in pending loads are shuffled."""
        manifest = self._manifest()
        pending = [name for name in manifest["folders"] if name != _BASE_DIR]
        if _BASE_DIR not in manifest["folders"]:
            return self.winners(self._scan(manifest, pending))
        base = self._scan(manifest, [_BASE_DIR])
        if not pending:
            return base
        changes = self._scan(manifest, pending)
        changed_keys = Lookup.of(changes.select(*self.key).distinct())
        candidates = changed_keys.join_to(base, self.key, "left_semi").unionByName(
            changes
        )
        return changed_keys.join_to(base, self.key, "left_anti").unionByName(
            self.winners(candidates)
        )
