"""Shared-storage helpers: work folders, small marker files and versioned tables.

All paths go through Hadoop's FileSystem API, so the same code works on a
local disk in tests and on HDFS or an object store on a cluster. Jobs that
write get a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); they never fall back to a machine-local temporary
folder unless the session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and lineage cuts.

    The folder is the cluster's ``spark.checkpoint.dir``. Only a local-mode
    session without one gets a fresh temporary folder, set as its checkpoint
    folder so later calls agree.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cardlake jobs")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path for one job run."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and bool(_fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically: write a hidden file, then rename it into place.

    Returns False when ``path`` already exists. Where the store's rename
    overwrites files, only one writer may commit to a table at a time.
    """
    fs = _fs(spark, path)
    target = _path(spark, path)
    staging = _path(spark, f"{target.getParent().toString()}/._{target.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(staging, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(staging, target):
        fs.delete(staging, False)
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    target = _path(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs = _fs(spark, path)
    target = _path(spark, path)
    if not fs.exists(target):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(target))


class VersionedTable:
    """A table whose versions are listed in an append-only log of small files.

    Each commit writes a complete new data folder, then creates the next
    numbered log entry (``_versions/00000007.json``) naming that folder.
    Creating a file under a new name is atomic, so readers always see a
    whole version, a failed or stopped job leaves the last version current,
    and nothing is ever overwritten or deleted. A version may point at any
    existing path (for instance a stored serving table), so nothing is
    copied up front. Each entry also carries a small ``state`` mapping
    committed together with the data (for example the last applied day).
    """

    LOG = "_versions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/{self.LOG}") if n.endswith(".json")]

    def _pointer(self) -> dict | None:
        entries = self._entries()
        if not entries:
            return None
        return json.loads(read_text(self.spark, f"{self.root}/{self.LOG}/{entries[-1]}"))

    def history(self) -> list[dict]:
        """All versions, the oldest first, each with its path, version and state."""
        return [json.loads(read_text(self.spark, f"{self.root}/{self.LOG}/{name}")) for name in self._entries()]

    def initialized(self) -> bool:
        return bool(self._entries())

    def initialize(self, data_path: str, state: dict | None = None) -> None:
        if not self.initialized():
            self._publish(data_path, 0, state or {})

    def current_path(self) -> str:
        pointer = self._pointer()
        if pointer is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return pointer["path"]

    def state(self) -> dict:
        pointer = self._pointer()
        return dict(pointer["state"]) if pointer else {}

    def read(self, schema=None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
        reader = self.spark.read.options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(fmt).load(self.current_path())

    def point_to(self, data_path: str, state: dict | None = None) -> None:
        """Make an already written folder the next version."""
        pointer = self._pointer()
        version = (pointer["version"] + 1) if pointer else 0
        merged = dict(pointer["state"]) if pointer else {}
        merged.update(state or {})
        self._publish(data_path, version, merged)

    def stage(self, df: DataFrame, partition_by=None, fmt: str = "parquet", options: dict | None = None) -> str:
        """Write ``df`` into a new data folder of this table without making it current."""
        data_path = f"{self.root}/data-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(data_path)
        return data_path

    def commit(self, df: DataFrame, state: dict | None = None, partition_by=None,
               fmt: str = "parquet", options: dict | None = None) -> str:
        """Write ``df`` as the next version and make it current."""
        data_path = self.stage(df, partition_by, fmt, options)
        self.point_to(data_path, state)
        return data_path

    def _publish(self, data_path: str, version: int, state: dict) -> None:
        mkdirs(self.spark, f"{self.root}/{self.LOG}")
        entry = json.dumps({"path": data_path, "version": version, "state": state})
        if not write_text(self.spark, f"{self.root}/{self.LOG}/{version:08d}.json", entry):
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor recomputes nothing before this point)
    and computes the input a single time, unlike an RDD checkpoint of an
    unpersisted plan.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
