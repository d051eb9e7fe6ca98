"""Helpers for measuring the bytes read and shuffled by the local Spark session."""

from contextlib import suppress
from pathlib import Path


def get_file_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        fs_stats.getBytesRead()
        for fs_stats in statistics
        if fs_stats.getScheme() == "file"
    )


def measure_shuffle_bytes(spark, action):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - existing_files:
        # Spark may clean up the files of completed shuffles at any time.
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes
