"""Write and range-read multi-member gzip files in a shared directory from Spark tasks.

The directory may be on any file system that PyArrow can open, such as HDFS or an object store.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyarrow import fs
from pyspark.sql import SparkSession

_GZIP_WBITS = 31


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return a directory's fully qualified URI, so Spark and its tasks resolve it identically."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return filesystem.makeQualified(path).toUri().toASCIIString()


class GzipMemberWriter:
    """Writes gzip members to a temporary file, then publishes it under a content-addressed name.

    A retried task therefore writes either an identical file or a separate one, and never changes a
    file that committed rows reference.
    """

    def __init__(self, directory: str, level: int):
        self._files, self._folder = fs.FileSystem.from_uri(directory)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self._level = level
        self.size = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append one member, and return its offset and length."""
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, move it to its final name and return that name."""
        self._stream.close()
        filename = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


def read_members(
    directory: str, locations: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each location (`filename`, `offset`, `length`) with its decompressed gzip member."""
    filesystem, root = fs.FileSystem.from_uri(directory)
    for filename, file_locs in groupby(locations, lambda loc: loc["filename"]):
        with filesystem.open_input_file(f"{root}/{filename}") as file:
            for span, member_locs in groupby(
                file_locs, lambda loc: (loc["length"], loc["offset"])
            ):
                content = zlib.decompress(file.read_at(*span), _GZIP_WBITS)
                yield from ((loc, content) for loc in member_locs)
