"""File system helpers for any storage that Spark supports (HDFS, object stores, local disk)."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, with its scheme and absolute path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def to_escaped_uri(spark: SparkSession, location: str) -> str:
    """Like `qualify_path`, but percent-encode characters such as spaces."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def listed_files(scan: DataFrame) -> DataFrame:
    """Return the paths in a scan's file index as column `file`. Unlike the scan's rows, these include empty files."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    paths = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles())
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_dataset = spark._jsparkSession.createDataset(
        spark._jsc.parallelize(paths).rdd(), encoder
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        to_metadata_file_path(F.col("value")).alias("file")
    )


def to_metadata_file_path(uri: Column) -> Column:
    """Normalize a file URI to the format of `_metadata.file_path`, which omits an empty authority."""
    return F.regexp_replace(uri, "^([^:/]+):///", "$1:/")


def without_patterns(location: str) -> str:
    """Escape glob characters such as brackets and asterisks, so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def get_input_size_bytes(rows: DataFrame, max_files: int) -> int | None:
    """Return the total size of the input files of `rows`, or None if there are none or more than `max_files`."""
    uris = rows._jdf.inputFiles()
    if not 0 < len(uris) <= max_files:
        return None
    resolved_paths = (
        _resolve_hadoop_path(rows.sparkSession, unquote(uri)) for uri in uris
    )
    return sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by someone else in the meantime")


class TemporaryFolder:
    """A new, uniquely named folder in `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._storage, self._path = _resolve_hadoop_path(
            spark, f"{parent}/{prefix}-{uuid4().hex}"
        )
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)
        self.location: str = self._storage.makeQualified(self._path).toString()

    def remove(self) -> None:
        self._storage.delete(self._path, True)
        self._storage.cancelDeleteOnExit(self._path)
