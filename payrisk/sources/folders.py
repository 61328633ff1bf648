"""Directory operations on the cluster's file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


class AtomicDirectory:
    """A directory whose subdirectories are published atomically.

    Like Spark's own streaming checkpoints, this relies on the file system's atomic rename.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(self.path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._files.mkdirs(root)
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark's readers skip."""
        return sorted(self._statuses())

    def change_times(self) -> dict[str, int]:
        """Return the modification time of each entry in `names`, in epoch milliseconds."""
        return {
            name: status.getModificationTime()
            for name, status in self._statuses().items()
        }

    def set_change_time(self, name: str, mtime_ms: int) -> None:
        """Set an entry's modification time. An empty name refers to the directory itself."""
        self._files.setTimes(self._hadoop_path(self / name), mtime_ms, -1)

    def _statuses(self) -> dict:
        statuses = self._files.listStatus(self._hadoop_path(self.path))
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def mark(self, name: str) -> None:
        """Create an empty subdirectory as a marker for later runs."""
        self._files.mkdirs(self._hadoop_path(self / name))

    def create_once(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` on a hidden staging path and rename it to `name`. No-op if `name` exists."""
        if name not in self:
            staging_path = self / f"_writing-{uuid.uuid4().hex}"
            write(staging_path)
            self.take_in(staging_path, name)
            self._made.add(name)

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file unless it already exists."""

        def write_text(path: str) -> None:
            with closing(self._files.create(self._hadoop_path(path))) as file:
                file.write(text.encode())

        self.create_once(name, write_text)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._hadoop_path(self / name))) as file:
            return file.readAllBytes().decode()

    @contextmanager
    def holding(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """Stage `df` until the `with` block succeeds. Retries read the first attempt's data."""
        self.create_once(name, df.write.parquet)
        yield df.sparkSession.read.schema(df.schema).parquet(self / name)
        self.discard_own(name)

    def take_in(self, path: str, name: str) -> None:
        """Publish the fully written directory at `path` by moving it to the subdirectory `name`."""
        source = self._hadoop_path(path)
        target = self._hadoop_path(self / name)
        if name in self or not self._files.rename(source, target):
            raise OSError(
                f"Could not publish {self / name}; is another job writing there?"
            )

    def discard_own(self, name: str) -> None:
        """Delete a subdirectory only if this instance created it."""
        if name in self._made:
            self._made.remove(name)
            self._files.delete(self._hadoop_path(self / name), True)
