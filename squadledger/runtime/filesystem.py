"""Directory listing and small marker file I/O for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession

# Matches the names that Spark reads. Spark skips those with a leading underscore or dot.
VISIBLE_GLOB = "[^_.]*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def parent(path: str) -> str:
    """Return the path without its last component."""
    return path.rpartition("/")[0]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        return self._hadoop.getUri().getScheme()

    def uri(self, path: str) -> str:
        """Return the path as an absolute URI, with special characters encoded."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether the path exists. Raise ``OSError`` if the JVM locale cannot encode it."""
        if not (path.isascii() or self._has_unicode_names()):
            raise OSError(
                f"Java cannot name {path!r} in this locale: set LC_ALL=C.UTF-8"
            )
        return self._hadoop.exists(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """List paths under ``directory`` matching a glob. A missing directory has no matches."""
        matches = self._hadoop.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return sorted(match.getPath().toString() for match in matches or ())

    def visible_names(self, path: str) -> list[str]:
        """List the names Spark would read: a directory's non-hidden entries, or the file itself."""
        if self._hadoop.isFile(self._path(path)):
            return [base_name(path)]
        return [base_name(entry) for entry in self.find(path, VISIBLE_GLOB)]

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the file count and total bytes under a directory, or zeros if it is missing."""
        if not self.exists(directory):
            return 0, 0
        summary = self._hadoop.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, creating parent directories as needed."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, creating parent directories as needed."""
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def new_folder(self, path: str) -> "OwnFolder":
        """Create a directory that must not exist yet. Only those created here can be removed."""
        if self.exists(path):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))
        return OwnFolder(self._hadoop, self._path(path), path)

    def _has_unicode_names(self) -> bool:
        """Check for Unicode path support. The JVM encodes local file names using its locale."""
        return (
            self.scheme != "file"
            or self._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )


class OwnFolder:
    """Handle to a working directory created by this process."""

    def __init__(self, hadoop_fs, hadoop_path, path: str):
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path
        self.path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._hadoop.delete(self._hadoop_path, True)
