"""Path operations on any Hadoop-compatible file system accessible to the Spark session."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, for lightweight driver-side operations that need no Spark job."""

    spark: SparkSession
    path: str

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        file_system, path = self._open()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def is_compressed(self) -> bool:
        """Return whether the file extension matches a compression codec."""
        return self._codec() is not None

    def read_start(self, max_bytes: int) -> bytes:
        """Read up to the first ``max_bytes`` bytes, decompressing first if the file extension matches a codec."""
        file_system, path = self._open()
        codec = self._codec()
        stream = file_system.open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        file_system, path = self._open()
        stream = file_system.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> bool:
        """Rename to ``target`` unless it already exists. Return whether the rename succeeded."""
        file_system, path = self._open()
        return not target.exists() and file_system.rename(path, target._open()[1])

    def remove(self) -> None:
        """Delete recursively. Only use on paths created by the running job."""
        file_system, path = self._open()
        file_system.delete(path, True)

    def _codec(self):
        file_system, path = self._open()
        codec_factory_cls = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return codec_factory_cls(file_system.getConf()).getCodec(path)

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
