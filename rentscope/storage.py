"""Where jobs keep their tables: Parquet datasets under one root folder.

Plain Parquet folders are used instead of catalog tables so that a restarted job on a new session
finds what an earlier one stored. The root must be a folder every executor can reach; by default
it lies under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors can reach"
        )
    return configured.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders right below ``path``; none if it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def literal_path(path: str) -> str:
    """``path`` as Spark's readers take it: they read names with brackets, stars and the like as patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def is_skipped(path: str) -> bool:
    """Whether Spark's readers pass over a file for its name, even when it is asked for."""
    return path.rpartition("/")[2].startswith(("_", "."))


def readable_path(spark: SparkSession, path: str) -> str:
    """``path`` for Spark's readers; a file that they would skip is first copied to the shared folder."""
    if not is_skipped(path):
        return literal_path(path)
    fs, source = _hadoop_path(spark, path)
    copied = f"{shared_dir(spark)}/copied-{uuid.uuid4().hex[:12]}.parquet"
    to, target = _hadoop_path(spark, copied)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source, to, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    return copied


def readable_copies(spark: SparkSession, root: str, paths: list[str], at_once: int = 32) -> tuple[str, list[str]]:
    """Copy files below ``root`` that Spark's readers would skip to a new shared folder, many side by side.

    Gives that folder and each file's name in it, in the order of ``paths``."""
    folder = f"{shared_dir(spark)}/copied-{uuid.uuid4().hex[:12]}"
    names = [f"{i}.parquet" for i in range(len(paths))]
    fs, _ = _hadoop_path(spark, root)
    to, _ = _hadoop_path(spark, folder)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def copy(path: str, name: str) -> None:
        source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{root.rstrip('/')}/{path}", f"{folder}/{name}"))
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, to, target, False, conf)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(copy, paths, names))
    return folder, names


def list_files(spark: SparkSession, root: str, folders_at_once: int = 32) -> DataFrame:
    """Every file below ``root`` at any depth: path below the root, length and modification_time.

    Works on any file system that Spark can read. Folders are listed side by side, as remote stores
    answer slowly. Names that Spark's own readers skip (``_`` and ``.``) are listed too. A missing
    folder is an error, an empty one gives no rows. The list is file metadata, held by the caller as
    Spark holds that of any table it reads."""
    fs, top = _hadoop_path(spark, root)
    if not fs.exists(top):
        raise FileNotFoundError(f"no such folder: {root}")
    top = fs.getFileStatus(top).getPath()
    skipped = len(top.toUri().getPath().rstrip("/")) + 1

    def listed(folder) -> list[tuple[object, tuple | None]]:
        # A folder comes back as itself, a file as its row.
        return [(s.getPath(), None if s.isDirectory() else (s.getPath().toUri().getPath()[skipped:], s.getLen(), s.getModificationTime()))
                for s in fs.listStatus(folder)]

    files, folders = [], [top]
    with ThreadPoolExecutor(folders_at_once) as pool:
        while folders:
            found = [entry for entries in pool.map(listed, folders) for entry in entries]
            folders = [path for path, row in found if row is None]
            files += [row for _, row in found if row is not None]
    rows = spark.createDataFrame(files, "path string, length bigint, _millis bigint")
    return rows.select("path", "length", F.timestamp_millis("_millis").alias("modification_time"))


class TableStore:
    """A set of named Parquet tables under ``root``.

    A table exists once a write to it has committed (Spark writes ``_SUCCESS`` last), so a job
    stopped midway never leaves a half-written table that looks complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """A new, empty store under the shared folder, for one run."""
        return cls(spark, f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def create_empty(self, schema: StructType, name: str) -> None:
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(name))


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it in several branches.

    The rows are written to the shared checkpoint folder (a reliable checkpoint, which survives
    the loss of any executor) and every branch reads them back, instead of each branch
    recomputing the whole lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
