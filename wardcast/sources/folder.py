"""Read and write small metadata files, such as manifests, on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem, and therefore with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on a scratch directory created by the current run."""
        self._files.delete(self._root, True)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None. Hadoop sorts glob results, so only one is fetched."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def paths(self, pattern: str) -> list[str]:
        """Return the relative paths of entries matching a glob pattern of any depth."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer has published {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}") if name else self._root


class Manifests:
    """Versioned JSON manifests under <path>/manifests. The highest version describes the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/manifests")
        self.version = int(
            (self._folder.last_name("[0-9]" * 10 + ".json") or "0").removesuffix(
                ".json"
            )
        )
        self.current: dict = (
            json.loads(self._folder.read_bytes(f"{self.version:010}.json"))
            if self.version
            else {}
        )

    def publish(self, manifest: dict) -> None:
        """Commit a manifest as the next version. Fail if another writer has committed since this object was created."""
        self._folder.write_bytes(
            f"{self.version + 1:010}.json", json.dumps(manifest, indent=2).encode()
        )
        self.version += 1
        self.current = manifest


@dataclass(frozen=True)
class OutputVersion:
    """The directory for one complete set of outputs, and the manifest that will commit it."""

    path: str
    manifest: dict


@contextmanager
def publish_new_version(spark: SparkSession, path: str) -> Iterator[OutputVersion]:
    """Yield a new output version and publish it on success. Until then, readers see the previous version."""
    manifests = Manifests(spark, path)
    dir_name = f"edition-{manifests.version + 1:04}-{uuid.uuid4().hex[:12]}"
    version = OutputVersion(f"{path}/{dir_name}", {"folder": dir_name})
    yield version
    manifests.publish(version.manifest)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest published version, or `path` itself if there is none."""
    dir_name = Manifests(spark, path).current.get("folder")
    return f"{path}/{dir_name}" if dir_name else path
