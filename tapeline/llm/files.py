"""Executor-side file I/O on shared storage, for formats that Spark has no writer for.

Tasks use Arrow filesystems, which support local mounts, HDFS, S3, GCS and Azure.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tapeline.storage import Folder


def write_folder_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a staging folder, then atomically commit it as the new folder `path`."""
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(target.path)

    def write_to_staging(staging_path: str) -> None:
        write(Folder(spark, staging_path).create().path)

    parent, name = target.path.rsplit("/", 1)
    Folder(spark, f"{parent}/").publish(name, write_to_staging)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output file in the staging folder of `write_folder_atomically`.

    `name` must be unique to the task. The file is written under a hidden temporary name and then
    renamed, so failed or retried tasks never expose a partial file.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    try:
        filesystem.move(temp_path, f"{path}/{name}")
    except OSError:
        # Some filesystems cannot rename over a file already committed by an earlier task attempt.
        if not filesystem.get_file_info(f"{path}/{name}").is_file:
            raise
        filesystem.delete_file(temp_path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
