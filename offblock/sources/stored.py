"""Versioned Parquet tables, replaced atomically using the write-audit-publish pattern."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offblock.sources.files import (
    SharedPath,
    remove_owned_folder,
    allocate_scratch_folder,
    allocate_unique_folder,
)

# Number of previous versions to retain, so DataFrames reading them still work after a rebuild.
RETAINED_VERSIONS = 2

_PARTITIONED_WRITE_CONFIG = {
    # Avoid sorting each task's rows by output partition, which takes gigabytes for wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Clean up shuffle files after the write instead of leaving them on disk until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Each task buffers one row group in memory per open file.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

_verified_versions: set[str] = set()
_working_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_interim_folders: ContextVar[set[str]] = ContextVar("interim_folders")
_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_config_lock = threading.Lock()


@dataclass(frozen=True)
class CommitManifest:
    """Metadata for a committed version: output statistics, schema, provenance and audit counts."""

    version: str
    rows: int
    files: int
    size: int
    schema: dict
    made_from: str
    counts: dict[str, int]


class StoredTable:
    """A Parquet table stored as version folders and numbered commit manifests that reference them.

    A version's manifest is written only after its data is written and audited, and the latest
    readable manifest defines the current version. A failed write therefore leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: str = "",
        audit: Callable[[DataFrame], dict[str, int]] | None = None,
    ) -> CommitManifest:
        """Replace the table, unless ``audit`` raises on the written data.

        Previous versions beyond ``RETAINED_VERSIONS`` are deleted if this process wrote them.
        """
        version_path = allocate_unique_folder(self.path, "version")
        with ExitStack() as stack:
            for name, value in (
                _PARTITIONED_WRITE_CONFIG.items() if partition_by else ()
            ):
                stack.enter_context(_use_default_config(self.spark, name, value))
            rows.write.options(**_PARQUET_OPTIONS).parquet(
                version_path, partitionBy=list(partition_by)
            )
        written_df = self._read(version_path, rows.schema)
        audit_counts = audit(written_df) if audit else {}
        file_count, size_bytes = SharedPath(self.spark, version_path).footprint()
        version = version_path.rpartition("/")[2]
        manifest = CommitManifest(
            version,
            written_df.count(),
            file_count,
            size_bytes,
            rows.schema.jsonValue(),
            made_from,
            audit_counts,
        )
        _verified_versions.add(version_path)
        for expired_file in self._issue(asdict(manifest))[RETAINED_VERSIONS:]:
            if fields := expired_file.read_json():
                remove_owned_folder(self.spark, f"{self.path}/{fields['version']}")
        return manifest

    def receipt(self, recheck: bool = False) -> CommitManifest | None:
        """Return the current manifest, or None if the table is absent, invalidated or missing files.

        Versions are immutable, so files are verified only once per process unless ``recheck`` is set.
        """
        manifest_contents = (file.read_json() for file in self._receipt_files())
        fields = next(
            (fields for fields in manifest_contents if fields is not None), None
        )
        if not fields:
            return None
        manifest = CommitManifest(**fields)
        version_path = f"{self.path}/{manifest.version}"
        if recheck or version_path not in _verified_versions:
            if SharedPath(self.spark, version_path).footprint() != (
                manifest.files,
                manifest.size,
            ):
                _verified_versions.discard(version_path)
                return None
            _verified_versions.add(version_path)
        return manifest

    def invalidate(self) -> None:
        """Mark the table as incomplete without deleting its data."""
        self._issue({})

    def read(self, manifest: CommitManifest | None = None) -> DataFrame:
        """Read the table. Pass ``manifest`` to avoid looking it up again."""
        manifest = manifest or self.receipt()
        if not manifest:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._read(
            f"{self.path}/{manifest.version}", StructType.fromJson(manifest.schema)
        )

    def _receipt_numbers(self) -> list[int]:
        file_names = SharedPath(self.spark, f"{self.path}/_receipt-*.json").names()
        commit_ids = (
            int(name.removeprefix("_receipt-").removesuffix(".json"))
            for name in file_names
        )
        return sorted(commit_ids, reverse=True)

    def _receipt_files(self) -> list[SharedPath]:
        """List all manifest files, newest first."""
        return [self._receipt_file(commit_id) for commit_id in self._receipt_numbers()]

    def _receipt_file(self, commit_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_receipt-{commit_id}.json")

    def _issue(self, fields: dict) -> list[SharedPath]:
        """Write the next manifest and return the previous manifest files, newest first."""
        commit_ids = self._receipt_numbers()
        self._receipt_file(max(commit_ids, default=0) + 1).write_json(fields)
        return [self._receipt_file(commit_id) for commit_id in commit_ids]

    def _read(self, version_path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(version_path).select(*schema.names)
        )


@contextmanager
def _use_default_config(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value unless already set, and unset it when the last overlapping context exits."""
    with _config_lock:
        is_managed = (
            _config_ref_counts[spark, name] > 0 or spark.conf.get(name, None) is None
        )
        if is_managed:
            spark.conf.set(name, value)
            _config_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _config_lock:
            if is_managed:
                _config_ref_counts[spark, name] -= 1
                if not _config_ref_counts[spark, name]:
                    del _config_ref_counts[spark, name]
                    spark.conf.unset(name)


def allocate_working_folder(spark: SparkSession, purpose: str) -> str:
    """Allocate a scratch folder that is deleted when the enclosing ``interim_tables`` context exits."""
    path = allocate_scratch_folder(spark, purpose)
    _interim_folders.get(set()).add(path)
    return path


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared storage, where it survives executor loss.

    If ``compact`` is set, use the same compression as ``StoredTable`` instead of the session's codec.
    """
    spark = rows.sparkSession
    path = allocate_working_folder(spark, purpose)
    rows.write.options(**_PARQUET_OPTIONS if compact else {}).parquet(
        path, partitionBy=list(partition_by)
    )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _working_folders[materialized_df] = path
    return materialized_df


def discard(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``. It must not be read again."""
    remove_owned_folder(df.sparkSession, _working_folders.pop(df))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the intermediate tables this thread created in the context, even after an error.

    Yields a function that exempts a DataFrame returned by ``materialize`` from cleanup. Ownership
    of that table passes to the enclosing context, if there is one.
    """
    cleanup_paths: set[str] = set()
    outer_cleanup_paths = _interim_folders.get(set())
    token = _interim_folders.set(cleanup_paths)

    def retain_table(df: DataFrame) -> DataFrame:
        cleanup_paths.remove(_working_folders[df])
        outer_cleanup_paths.add(_working_folders[df])
        return df

    try:
        yield retain_table
    finally:
        _interim_folders.reset(token)
        for path in cleanup_paths:
            remove_owned_folder(spark, path)
