"""Read and write a store's versioned manifest files through the Hadoop FileSystem API."""

import bisect
import uuid

from pyspark.sql import SparkSession


class ConcurrentPublish(RuntimeError):
    """Raised when another job published first. Retry the job against the latest version."""


class ManifestLog:
    """Manifests numbered from 1 under ``<root>/_manifests``, each committed by an atomic rename."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._root = self.qualified(root)
        self._files = self._path(self._root).getFileSystem(self._configuration)

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including the file system scheme."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._configuration)
            .makeQualified(hadoop_path)
            .toString()
        )

    def resolve(self, path: str) -> str:
        """Resolve ``path`` against the store root. Absolute URIs are returned unchanged."""
        return self._path(self._root, path).toString()

    def mean_file_bytes(self, directory: str) -> float:
        """Return the mean file size in bytes for a directory in the store."""
        summary = self._files.getContentSummary(self._path(self.resolve(directory)))
        return summary.getLength() / max(summary.getFileCount(), 1)

    def latest_version(self) -> int:
        """Return the latest version, or 0 if none. The binary search relies on gapless versions."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound), False, key=lambda n: not self._exists(n)
        )

    def read(self, version: int) -> str:
        """Return the contents of the manifest for ``version``."""
        stream = self._files.open(self._manifest(version))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, version: int, text: str) -> None:
        """Commit a manifest, or raise :class:`ConcurrentPublish` if ``version`` already exists."""
        temp_path = self._path(self._root, f"_manifests/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._exists(version) or not self._files.rename(
            temp_path, self._manifest(version)
        ):
            raise ConcurrentPublish(f"version {version} of {self._root} already exists")

    def _manifest(self, version: int):
        return self._path(self._root, f"_manifests/{version:010d}.json")

    def _exists(self, version: int) -> bool:
        return self._files.exists(self._manifest(version))
