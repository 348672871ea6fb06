"""Paths on any file system supported by Spark: local, HDFS or an object store."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lagline.session import new_scratch_path


@dataclass(frozen=True)
class Location:
    """A file or directory path. Handles listings and small metadata files; Spark reads and writes the table data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def children(self, prefix: str = "") -> list["Location"]:
        """List the entries whose name starts with `prefix`, sorted by name; empty if the directory does not exist."""
        fs, path = self._resolve()
        names = (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return [self / name for name in sorted(names) if name.startswith(prefix)]

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.uri)
        _, temp_path = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )._resolve()
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.uri}")

    def write_hint(self, content: Any) -> None:
        """Create or overwrite a JSON file in place. This is not atomic, so readers must tolerate a truncated file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> Location:
    """Return a job's output directory, defaulting to a new scratch path if `out_dir` is not set."""
    return Location(spark, str(out_dir or new_scratch_path(spark)))
