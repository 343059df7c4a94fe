"""Small-file I/O and directory listings on any file system Spark supports (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name that matches a glob pattern, or None, without fetching the other names."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename `source` unless `target` already exists. Return whether it was renamed."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def swap_in(self, source: str, target: str, keep_old_at: str) -> None:
        """Move the `source` directory to `target`, first moving any existing `target` to `keep_old_at`."""
        self._fs.mkdirs(self._path(target).getParent())
        target_available = not self.exists(target) or self.rename_if_free(
            target, keep_old_at
        )
        if not (target_available and self.rename_if_free(source, target)):
            raise OSError(f"Could not put {source} at {target}")

    def new_folder(self, parent: str, name: str) -> "OwnFolder":
        """Create a directory, raising OSError if it already exists or cannot be created."""
        path = f"{parent}/{name}"
        if self.exists(path) or not self._fs.mkdirs(self._path(path)):
            raise OSError(f"Could not make a new folder at {path}")
        return OwnFolder(path, self._fs, self._path(path))


class OwnFolder:
    """A directory created by this process. The library never deletes any other directory."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._fs = fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
