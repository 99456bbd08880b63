"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession

# File name prefixes of a table's data files, marker and metadata files, and their checksums.
_TABLE_FILE_PREFIXES = ("part-", "_", ".part-", "._")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` or any of its immediate partition directories contains Spark part files."""
    file_system, pattern = _resolve(spark, folder + "/{part-*,*/part-*}")
    return len(file_system.globStatus(pattern) or ()) > 0


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of subdirectories with a `_SUCCESS` marker from a completed Spark write."""
    file_system, pattern = _resolve(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than table files, since a Spark overwrite would delete it."""
    unexpected_names = [
        name
        for name in list_folder(spark, path)
        if not name.startswith(_TABLE_FILE_PREFIXES)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not replaced, because {min(unexpected_names)} is no part of a table that Spark wrote"
        )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory created by this application."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Create a working directory and register it for deletion when the application exits."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
