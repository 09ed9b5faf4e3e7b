"""Access to the raw tables in a data directory and the stage tables derived from them."""

import logging
import posixpath
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offblock import __version__
from offblock.concurrency import map_concurrently
from offblock.operators.joins import broadcast_if_small
from offblock.sources.files import SharedPath, get_application_folder
from offblock.sources.schemas import RAW_TABLES
from offblock.sources.stored import CommitManifest, StoredTable, interim_tables
from offblock.sources.tables import read_table

WAREHOUSE_DIR_KEY = "spark.offblock.warehouse"
# Above this raw input size, a stage's partitions are large enough to write without rebalancing.
MAX_GATHERED_BYTES = 16 * 2**20

log = logging.getLogger(__name__)
_build_locks: dict[str, threading.RLock] = {}


class AuditError(RuntimeError):
    """Raised when a stage table fails its audit. The previous version is left in place."""


@dataclass(frozen=True)
class Stage:
    """Definition of a derived table.

    ``build`` receives one DataFrame per input, where each input is a stage or a raw table name.
    ``audit`` receives the written rows followed by the same inputs; it returns counts to report,
    or raises on failure. ``build_view`` returns the same rows as ``build``, using a plan suited to
    column pruning.

    A ``lookup`` stage is always materialized and counted, so that it can be broadcast if it is
    small. A ``clustered`` stage is already clustered by time. Other small stages are rebalanced by
    year before writing, so that the file count scales with the data size.

    ``derived`` columns are redundant, so they are dropped on write and recomputed by ``restore``
    on read.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple["Stage | str", ...]
    audit: Callable[..., dict[str, int]] | None = None
    lookup: bool = False
    clustered: bool = False
    build_view: Callable[..., DataFrame] | None = None
    derived: tuple[str, ...] = ()
    restore: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def raw_inputs(self) -> set[str]:
        """Names of the raw tables that this stage depends on, directly or transitively."""
        names = set()
        for source in self.inputs:
            names |= {source} if isinstance(source, str) else source.raw_inputs
        return names


class Warehouse:
    """Reads ``<data_dir>/<table>.parquet`` and materializes stage tables in ``folder``.

    ``paths`` overrides the location of individual raw tables with a file, directory or glob.
    ``folder`` defaults to the session's ``spark.offblock.warehouse``, falling back to an
    application-specific directory under ``spark.checkpoint.dir``. Stages other than lookups are
    partitioned by year. A materialized stage is reused as long as its raw input files are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._paths = {
            name: posixpath.join(data_dir, f"{name}.parquet") for name in RAW_TABLES
        }
        self._paths.update(paths or {})
        self.folder = (
            folder
            or spark.conf.get(WAREHOUSE_DIR_KEY, None)
            or f"{get_application_folder(spark)}/{uuid.uuid5(uuid.NAMESPACE_URL, str(self._paths))}"
        )
        self._raw: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without deduplicating or cleaning it."""
        if name not in self._raw:
            self._raw[name] = read_table(
                self.spark, self._paths[name], RAW_TABLES[name]
            )
        return self._raw[name]

    def table(self, stage: Stage) -> DataFrame:
        """Read a stage's table, rebuilding it first if it is missing, incomplete or stale."""
        with self._lock(stage):
            manifest = self.receipt(stage)
            return self._read(stage, manifest) if manifest else self.rebuild(stage)

    def view(self, stage: Stage) -> DataFrame:
        """Return a stage's table if it is up to date, otherwise a lazy plan that computes it.

        For a report that scans a few columns once, the column-pruned plan is faster than a full
        build. Lookup stages are always materialized.
        """
        if stage.lookup:
            return self.table(stage)
        if manifest := self.receipt(stage):
            return self._read(stage, manifest)
        return (stage.build_view or stage.build)(*self._inputs(stage, self.view))

    def rebuild(self, stage: Stage) -> DataFrame:
        """Build a stage from its materialized inputs, write it and read it back.

        The new table replaces the previous version only after its audit passes. DataFrames that
        read the previous version remain valid.
        """
        fingerprint = self._made_from(stage)
        inputs = self._inputs(stage, self.table)
        with self._lock(stage), interim_tables(self.spark):
            df = stage.build(*inputs).drop(*stage.derived)
            manifest = self.stored(stage.name).write(
                df.hint("rebalance", "year") if self._needs_gathering(stage) else df,
                partition_by=() if stage.lookup else ("year",),
                made_from=fingerprint,
                audit=stage.audit and (lambda stored: stage.audit(stored, *inputs)),
            )
        log.info(
            "stored %s: %s", stage.name, {"rows": manifest.rows, **manifest.counts}
        )
        return self._read(stage, manifest)

    def receipt(self, stage: Stage, recheck: bool = False) -> CommitManifest | None:
        """Return a stage's commit manifest, or None if the stage is uncommitted or stale.

        ``recheck`` also verifies the file count.
        """
        manifest = self.stored(stage.name).receipt(recheck)
        return (
            manifest
            if manifest and manifest.made_from == self._made_from(stage)
            else None
        )

    def stored(self, name: str) -> StoredTable:
        """Return a handle to the named table in the warehouse directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def _inputs(
        self, stage: Stage, load_stage: Callable[[Stage], DataFrame]
    ) -> list[DataFrame]:
        def load_input(source: Stage | str) -> DataFrame:
            return self.raw(source) if isinstance(source, str) else load_stage(source)

        return map_concurrently(self.spark, load_input, stage.inputs)

    def _needs_gathering(self, stage: Stage) -> bool:
        input_sizes = (
            SharedPath(self.spark, self._paths[name]).footprint()[1]
            for name in stage.raw_inputs
        )
        return (
            not (stage.lookup or stage.clustered)
            and sum(input_sizes) <= MAX_GATHERED_BYTES
        )

    def _read(self, stage: Stage, manifest: CommitManifest) -> DataFrame:
        df = stage.restore(self.stored(stage.name).read(manifest).drop(*stage.derived))
        return (
            broadcast_if_small(df, manifest.rows, manifest.size) if stage.lookup else df
        )

    def _made_from(self, stage: Stage) -> str:
        """Return a stage's fingerprint, based on the library version and its raw input files.

        Each raw table's fingerprint is cached on first use for the lifetime of this instance.
        """
        for name in stage.raw_inputs - set(self._fingerprints):
            path = self._paths[name]
            self._fingerprints[name] = (
                f"{path}: {SharedPath(self.spark, path).fingerprint()}"
            )
        return "; ".join(
            [
                __version__,
                *sorted(self._fingerprints[name] for name in stage.raw_inputs),
            ]
        )

    def _lock(self, stage: Stage) -> threading.RLock:
        return _build_locks.setdefault(f"{self.folder}/{stage.name}", threading.RLock())
