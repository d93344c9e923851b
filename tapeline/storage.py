"""Utilities for folders and intermediate results on the cluster's shared file system.

All access goes through the Hadoop FileSystem API, so a path may point to any store that supports
Spark streaming checkpoints. Like those checkpoints, the library requires atomic renames.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapeline.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """Folder accessible to all executors. `folder / "name"` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def labels(self, key: str) -> list[str]:
        """Return the partition values of `key=value` subfolders, sorted lexicographically."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        prefix = f"{key}="
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as `run=*/batch=*`."""
        statuses = self._files.globStatus((self / pattern)._location)
        return [
            status.getPath().toString()[len(self.path) + 1 :]
            for status in statuses or []
        ]

    def numbers(self, key: str) -> list[int]:
        """Return the integer partition values of `key=value` subfolders in ascending order."""
        return sorted(int(value) for value in self.labels(key))

    def remember(self, key: str, initial_value: int) -> int:
        """Return the value stored for `key`, persisting `initial_value` on first use."""
        if not self.numbers(key):
            (self / f"{key}={initial_value}").create()
        return self.numbers(key)[0]

    def move_to(self, target: "Folder") -> None:
        """Atomically rename the folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "PublishedFolder":
        """Call `write_fn` on a hidden staging folder, then atomically rename it to `name`."""
        staging = PublishedFolder(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        target = PublishedFolder(self.spark, f"{self.path}/{name}")
        try:
            write_fn(staging.path)
            staging.move_to(target)
        except Exception:
            staging.withdraw()
            raise
        return target


class PublishedFolder(Folder):
    """Folder written by this process. The library never deletes any other folder."""

    def __truediv__(self, name: str) -> "PublishedFolder":
        return PublishedFolder(self.spark, f"{self.path}/{name}")

    def withdraw(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


@functools.cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="tapeline-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared root, falling back to a temp folder only on a single machine."""
    configured_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


def resolve_job_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return a job's table and checkpoint folder: `path`, or a new one under the shared root."""
    return Folder(
        spark, path or f"{get_shared_root(spark)}/tapeline-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
