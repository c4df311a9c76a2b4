"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Markers that identify a completed write, an interrupted write and a saved model, respectively.
_OUTPUT_MARKERS = (SUCCESS_MARKER, "_temporary", f"metadata/{SUCCESS_MARKER}")


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, directory: str) -> int:
    """Count the files under a directory recursively."""
    file_system, hadoop_path = resolve_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def is_write_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether a Spark write to ``output_dir`` completed successfully."""
    return exists(spark, f"{output_dir}/{SUCCESS_MARKER}")


def get_save_mode(spark: SparkSession, output_dir: str) -> str:
    """Return a save mode that overwrites only an empty directory or a previous Spark output, complete or partial."""
    if not exists(spark, output_dir):
        return "errorifexists"
    file_system, hadoop_path = resolve_path(spark, output_dir)
    is_spark_output = any(
        exists(spark, f"{output_dir}/{marker}") for marker in _OUTPUT_MARKERS
    )
    return (
        "overwrite"
        if is_spark_output or not len(file_system.listStatus(hadoop_path))
        else "errorifexists"
    )
