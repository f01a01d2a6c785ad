"""Helpers for directory listings, marker files and small JSON documents on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``. Hadoop and Spark readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop file system. Its files are written once and never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        apache = spark._jvm.org.apache
        self._hadoop_path = apache.hadoop.fs.Path
        self._paths_of = apache.hadoop.fs.FileUtil.stat2Paths
        self._listed = apache.commons.lang3.ArrayUtils.toString
        root = self._hadoop_path(str(path))
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        matches = self._file_system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not matches:
            return []
        # Fetch all paths as one string, "{<root>/a,<root>/b}", to avoid a JVM call per path.
        root = matches[0].getPath().toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(
            f",{self._listed(self._paths_of(matches))[1:-1]}".split(f",{root}/")[1:]
        )

    def make_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file, which must not exist yet."""
        self._file_system.create(self._child(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_json(self, name: str, document: Any) -> None:
        """Write a new JSON document to a temporary file and rename it, so readers never see a partial write."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        content = json.dumps(document).encode()
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_json(self, name: str) -> Any:
        if not self.exists(name):
            raise FileNotFoundError(f"{self.path}/{name}")
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
