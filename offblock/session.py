"""Spark session setup with configuration tuned for this project's jobs."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from offblock.sources.files import SharedPath, get_application_folder

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Model selection reuses more distinct plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Limit whole-stage codegen method size: JIT-compiling one for a wide table can take nearly a minute.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # Unlike legacy INT96, this encoding has statistics that enable data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every expression dominates planning time for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. The tuning affects performance only, not results."""
    builder = SparkSession.builder.appName("offblock").config(
        map=SPARK_CONFIG | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, once per application, so it need not be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        archive_path = SharedPath(
            spark, f"{get_application_folder(spark)}/offblock-modules.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.uri())
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
