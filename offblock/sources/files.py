"""Small-file I/O and scratch folders on the cluster's shared file system."""

import atexit
import json
import shutil
import tempfile
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_owned_folders: set[str] = set()


class SharedPath:
    """A path on any Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if the path has no scheme."""
        return self._files.makeQualified(self._path).toString()

    def read_json(self) -> dict | None:
        """Read a small JSON file, returning None if it is missing or partially written."""
        if not self._files.exists(self._path):
            return None
        try:
            with closing(self._files.open(self._path)) as stream:
                return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                return None
            raise

    def write_json(self, content: dict) -> None:
        """Create or overwrite a small JSON file."""
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(bytearray(content))

    def names(self) -> list[str]:
        """List the names of the files and folders matching this path or glob pattern."""
        return [status.getPath().getName() for status in self._matches()]

    def footprint(self) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under this path or glob pattern."""
        summaries = [
            self._files.getContentSummary(status.getPath())
            for status in self._matches()
        ]
        return sum(s.getFileCount() for s in summaries), sum(
            s.getLength() for s in summaries
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files at this path are added, removed or replaced."""
        file_count, size_bytes = self.footprint()
        last_modified = max(
            (status.getModificationTime() for status in self._matches()), default=0
        )
        return f"{file_count} files, {size_bytes} bytes, modified {last_modified}"

    def _matches(self) -> list:
        return list(self._files.globStatus(self._path) or [])


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder under the shared ``spark.checkpoint.dir``.

    The checkpoint directory is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="offblock-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/offblock/{sc.applicationId}"


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the application's shared folder."""
    return allocate_unique_folder(get_application_folder(spark), prefix)


def allocate_unique_folder(parent: str, prefix: str) -> str:
    """Return a unique folder path under ``parent`` and register it as owned by this process."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder only if this process allocated it with ``allocate_unique_folder``."""
    if path in _owned_folders:
        _owned_folders.discard(path)
        folder = SharedPath(spark, path)
        folder._files.delete(folder._path, True)
