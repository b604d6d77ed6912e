"""Directory listing and marker file helpers for any storage accessible to the Spark session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import SparkSession

_REQUESTS_PER_THREAD = 16
_MAX_THREADS = 32


def map_concurrently[Entry, Answer](
    entries: Iterable[Entry], request_fn: Callable[[Entry], Answer]
) -> dict[Entry, Answer]:
    """Call ``request_fn`` on each file or folder and return the results keyed by entry.

    Large batches run in a thread pool to hide object store latency.
    """
    entries = list(entries)
    num_threads = min(len(entries) // _REQUESTS_PER_THREAD, _MAX_THREADS)
    if num_threads < 2:
        return {entry: request_fn(entry) for entry in entries}
    with ThreadPoolExecutor(num_threads) as pool:
        return dict(zip(entries, pool.map(request_fn, entries)))


@lru_cache(maxsize=8)
def _hadoop_path_class(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path


class Folder:
    """A folder on a Hadoop-compatible file system. Does not read or write DataFrame rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return _hadoop_path_class(self.spark)(self.path_of(name))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same on every node."""
        return self._fs.makeQualified(self._locate()).toUri().toASCIIString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry, or of this folder if ``name`` is empty."""
        return f"{self.path}/{name}" if name else self.path

    def child(self, name: str) -> "Folder":
        """Return a subfolder, which does not have to exist."""
        return Folder(self.spark, self.path_of(name))

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Checks this folder if ``name`` is empty."""
        return self._fs.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._locate(pattern)) or []
        paths = (status.getPath().toString() for status in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching a glob. Folder sizes are recursive."""
        sizes = {}
        for status in self._fs.globStatus(self._locate(pattern)) or []:
            path = status.getPath()
            is_file = status.isFile()
            size = (
                status.getLen()
                if is_file
                else self._fs.getContentSummary(path).getLength()
            )
            sizes[path.getName()] = size
        return sizes

    def any_entry(self, name: str) -> str | None:
        """Return the relative path of any entry in a subfolder, or None if missing or empty."""
        location = self._locate(name)
        entries = self._fs.listStatus(location) if self._fs.exists(location) else []
        return f"{name}/{entries[0].getPath().getName()}" if entries else None

    def move_files(self, name: str, target: "Folder") -> None:
        """Move a subfolder's ``part-*`` files to the subfolder of the same name in ``target``."""
        self._fs.mkdirs(target._locate(name))
        for status in self._fs.globStatus(self._locate(f"{name}/part-*")) or []:
            file = status.getPath()
            if not self._fs.rename(file, target._locate(f"{name}/{file.getName()}")):
                raise OSError(f"could not move {file} to {target.path_of(name)}")

    def mark(self, name: str, content: str = "") -> None:
        """Write a marker file. Empty markers are created atomically on every file system."""
        with closing(self._fs.create(self._locate(name))) as stream:
            stream.write(content.encode())

    def read_note(self, name: str) -> str:
        """Return the contents of a marker file written by ``mark``."""
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line_bytes(self, name: str) -> int:
        """Return the length in bytes of a file's first line, including the newline."""
        length = 0
        with closing(self._fs.open(self._locate(name))) as stream:
            while block := bytes(stream.readNBytes(4096)):
                line, newline, _ = block.partition(b"\n")
                length += len(line + newline)
                if newline:
                    break
        return length

    def starts_with_blank_line(self, name: str) -> bool:
        """Return whether a file's first line is blank, stopping at any non-whitespace byte."""
        if not self._fs.isFile(self._locate(name)):
            return False
        with closing(self._fs.open(self._locate(name))) as stream:
            while 0 <= (byte := stream.read()) <= ord(" "):
                if byte == ord("\n"):
                    return True
        return False


class ManagedFolder(Folder):
    """A folder created and owned by this object. The library only ever deletes managed folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} exists already")
        self._fs.mkdirs(self._locate())

    def rename(self, name: str, new_name: str) -> None:
        """Rename or move an entry within this folder."""
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def set_modified(self, name: str, modified_at: datetime) -> None:
        """Set an entry's modification time (UTC), which file stream sources use for ordering."""
        epoch_ms = int(modified_at.replace(tzinfo=UTC).timestamp() * 1000)
        self._fs.setTimes(self._locate(name), epoch_ms, -1)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._locate(), True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._locate())
