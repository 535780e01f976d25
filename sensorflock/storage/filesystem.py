"""Path utilities for any Hadoop file system configured in the Spark session."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a Hadoop glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (with scheme and authority), so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or directory into ``folder``. Raise ``OSError`` if the target exists or the rename fails."""
    filesystem, source = _resolve(spark, path)
    _, target = _resolve(spark, f"{folder}/{source.getName()}")
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"cannot move {path} into {folder}")
