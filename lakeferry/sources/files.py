"""Small metadata files on any file system Spark supports. Nothing here deletes or overwrites."""

import json
from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import SparkSession

from lakeferry.workspace import unique_name


class Folder:
    """A path on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def count_data_files(self, at_most: int) -> int:
        """Count the files that Spark would read under this path, stopping at ``at_most``."""
        files = self._data_files(self._path) if self.exists() else ()
        return sum(1 for _ in islice(files, at_most))

    def is_smaller_than(self, size_bytes: int) -> bool:
        """Return whether the data files total under ``size_bytes``; stop listing at that limit."""
        sizes = (
            self._system.getFileStatus(file).getLen()
            for file in self._data_files(self._path)
        )
        return all(total < size_bytes for total in accumulate(sizes))

    def read_json(self, name: str) -> dict:
        """Parse the JSON file ``name``."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Atomically create the JSON file ``name``, or raise ``FileExistsError``."""
        temp_path = self._child(unique_name("_draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(document).encode()))
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def move_to(self, target: "Folder") -> None:
        """Atomically move this folder to ``target``, or raise ``FileExistsError``."""
        self._system.mkdirs(target._path.getParent())
        self._rename(self._path, target._path)

    def _child(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def _data_files(self, path) -> Iterator:
        for entry in self._system.listStatus(path):
            child = entry.getPath()
            if not child.getName().startswith(("_", ".")):
                yield from self._data_files(child) if entry.isDirectory() else [child]

    def _rename(self, source, target) -> None:
        if self._system.exists(target):
            raise FileExistsError(target.toString())
        if not self._system.rename(source, target):
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(
                f"cannot rename {source.toString()} to {target.toString()}"
            )


class Journal:
    """An append-only log of JSON documents in a folder, numbered consecutively from 0."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def __len__(self) -> int:
        """Count the documents using binary search, to avoid listing a long history."""
        low, high = 0, 1
        while high - 1 in self:
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if middle - 1 in self else (low, middle)
        return low

    def __contains__(self, number: int) -> bool:
        return self._folder.has(self._name(number))

    def read(self, number: int) -> dict:
        """Read document ``number``; raise ``LookupError`` if it does not exist."""
        if number not in self:
            raise LookupError(f"{self._folder.uri} has no entry {number}")
        return self._folder.read_json(self._name(number))

    def write(self, number: int, document: dict) -> None:
        """Write document ``number``; raise ``FileExistsError`` if another writer already did."""
        self._folder.create_json(self._name(number), document)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
