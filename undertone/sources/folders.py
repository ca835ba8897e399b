"""Directory operations on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"
# Spark readers skip files and directories whose names start with an underscore.
SUPERSEDED = "_superseded"


class Folder:
    """A directory that may not exist yet, with a completion marker for multi-table output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, hadoop_path = self.resolve()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's files and subdirectories."""
        fs, hadoop_path = self.resolve()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def is_complete(self) -> bool:
        """Return whether the completion marker exists."""
        return (self / COMPLETE_MARKER).exists()

    def mark_complete(self, metadata: dict | None = None) -> None:
        """Write the completion marker, storing optional ``metadata`` in it as JSON."""
        fs, marker_path = (self / COMPLETE_MARKER).resolve()
        _, temp_path = (self / f"{COMPLETE_MARKER}.draft").resolve()
        stream = fs.create(temp_path)
        stream.writeBytes(json.dumps(metadata or {}))
        stream.close()
        if not fs.rename(temp_path, marker_path):
            raise OSError(f"Cannot mark {self.path} as complete.")

    def facts(self) -> dict:
        """Read the metadata stored in the completion marker."""
        fs, marker_path = (self / COMPLETE_MARKER).resolve()
        stream = fs.open(marker_path)
        try:
            return json.loads(stream.readAllBytes() or "{}")
        finally:
            stream.close()

    def supersede(self, *partition_columns: str) -> None:
        """Archive all existing Spark output under ``_superseded`` before a new write.

        Raises ``FileExistsError`` if the directory contains anything else, so a mistyped path
        cannot move unrelated files.
        """
        output_prefixes = (
            "_SUCCESS",
            "._SUCCESS",
            "_temporary",
            "part-",
            ".part-",
            ".spark-staging",
        )
        output_prefixes += tuple(f"{column}=" for column in partition_columns)
        existing = [name for name in self.names() if name != SUPERSEDED]
        if unexpected := [
            name for name in existing if not name.startswith(output_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]}, which is no earlier output."
            )
        if not existing:
            return
        archive = self / SUPERSEDED / uuid.uuid4().hex
        fs, hadoop_path = archive.resolve()
        fs.mkdirs(hadoop_path)
        for name in existing:
            if not fs.rename((self / name).resolve()[1], (archive / name).resolve()[1]):
                raise OSError(f"Cannot keep {name} under {archive.path}.")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, hadoop_path = self.resolve()
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this directory."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
