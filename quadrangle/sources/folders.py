"""File system utilities for operations that the DataFrame API does not support."""

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_table(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads them back."""
    rows.write.parquet(location, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(location))


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use inside a task."""
    # Arrow uses the s3 scheme where Hadoop uses s3a or s3n.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``location`` of every input file of a scan, including zero-byte files.

    The paths stay in the JVM, which already holds them for the scan.
    """
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return paths_df.select(
        regexp_replace("value", r"^(\w+):///", "$1:/").alias("location")
    )


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the application's configuration."""

    def __init__(self, spark_context: SparkContext, location: str) -> None:
        self._path = spark_context._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark_context._jsc.hadoopConfiguration()
        )
        self._root = self._system.makeQualified(self._path(location))
        self.location: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def create(self) -> "Folder":
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._root)
        return self

    def contains(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._path(self._root, name))

    def names(self) -> list[str]:
        """List the names of the folder's entries. Intended for small folders only."""
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        src, dst = (self._path(self._root, n) for n in (name, new_name))
        if self._system.exists(dst) or not self._system.rename(src, dst):
            raise FileExistsError(f"could not create {self.location}/{new_name}")


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark_context: SparkContext, parent: str) -> None:
        super().__init__(spark_context, f"{parent}/quadrangle-{uuid.uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._root)

    def remove(self) -> None:
        """Recursively delete the folder now."""
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
