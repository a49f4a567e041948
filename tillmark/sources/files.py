"""File system operations missing from the DataFrame API, for any Hadoop-compatible path."""

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, skipping marker and hidden files; empty for a missing folder."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files at or under the path, or 0 if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a run's settings."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_note``."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a completed file or folder to ``target``, which must not already exist."""
    fs, source = _locate(spark, draft)
    _, destination = _locate(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not publish {draft} as {target}")


class ManagedFolder:
    """A folder created by this run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        self.spark, self.path = spark, path
        fs, hadoop_path = _locate(spark, path)
        fs.mkdirs(hadoop_path)

    def publish_as(self, target: str) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        publish(self.spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the folder recursively. Do nothing if it no longer exists."""
        fs, hadoop_path = _locate(self.spark, self.path)
        fs.delete(hadoop_path, True)
