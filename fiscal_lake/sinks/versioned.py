"""A table replaced one key at a time, by writing a new version and moving a pointer.

Rows live in folders per ``(key, version, part)``; a small pointer table holds the live version
of each key. A version may be written in several parts (a large file arriving in pieces); each
part is its own folder, so a replayed part is rewritten rather than added twice. Replacing a key writes its new version next to the old one, then points the key at
it, so readers never see a half-replaced key, a replayed write lands in the same folder, and a
key whose new version has no rows simply reads as empty. Readers keep only live versions with a
semi-join on the pointer table, which has one row per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fiscal_lake.sinks.parquet import balanced

VERSION = "version"
PART = "part"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Scan a Parquet table, or ``None`` when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class KeyedVersions:
    def __init__(self, spark: SparkSession, path: str, key: str, key_type: str = "int"):
        self.spark = spark
        self.key = key
        self.key_type = key_type
        self.rows_path = f"{path}/rows"
        self.pointer_path = f"{path}/current"

    def current(self) -> DataFrame:
        """``key, version`` of every key that has a live version."""
        pointers = read_if_exists(self.spark, self.pointer_path)
        if pointers is None:
            return self.spark.createDataFrame([], f"{self.key} {self.key_type}, {VERSION} string")
        return pointers.select(F.col(self.key).cast(self.key_type).alias(self.key), VERSION)

    def current_versions(self) -> dict:
        """The pointer table on the driver: one entry per key."""
        return {r[self.key]: r[VERSION] for r in self.current().collect()}

    def write_rows(self, rows: DataFrame, part: str = "0") -> None:
        """Write rows carrying ``key`` and ``version`` as ``part``; each part folder is replaced whole."""
        keyed = rows.withColumn(PART, F.lit(part))
        (
            balanced(keyed, [self.key, VERSION, PART])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.key, VERSION, PART)
            .parquet(self.rows_path)
        )

    def point(self, versions: dict) -> None:
        """Make ``versions`` (key to version) live; other keys keep their versions."""
        if not versions:
            return
        frame = self.spark.createDataFrame(
            [(k, v) for k, v in versions.items()], f"{self.key} {self.key_type}, {VERSION} string"
        )
        (
            frame.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.key)
            .parquet(self.pointer_path)
        )

    def read(self, schema: str | None = None) -> DataFrame:
        """Rows of the live versions, with ``key`` and ``version`` columns."""
        rows = read_if_exists(self.spark, self.rows_path)
        if rows is None:
            if schema is None:
                raise FileNotFoundError(f"nothing written at {self.rows_path}")
            return self.spark.createDataFrame([], f"{schema}, {self.key} {self.key_type}, {VERSION} string")
        rows = (
            rows.withColumn(self.key, F.col(self.key).cast(self.key_type))
            .withColumn(VERSION, F.col(VERSION).cast("string"))
            .drop(PART)
        )
        live = self.current().withColumnRenamed(self.key, "_k").withColumnRenamed(VERSION, "_v")
        cond = rows[self.key].eqNullSafe(live["_k"]) & (rows[VERSION] == live["_v"])
        return rows.join(live, cond, "left_semi")


def new_version() -> str:
    """A version name that no other build has."""
    return uuid.uuid4().hex


class PublishedTable:
    """A whole table published as immutable versions, the newest of which readers see.

    ``publish`` writes the new version into its own folder and only then adds a pointer to it. Pointers
    are numbered folders, never changed once written; the one with the greatest number that was written
    to its end counts. So a stop at any point, within a pointer too, leaves readers on the version
    before. Publishing the same version again rewrites the same folder with the same rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.pointers_path = f"{path}/_pointers"

    def version_path(self, version: str) -> str:
        return f"{self.path}/{VERSION}={version}"

    def publish(self, df: DataFrame, version: str, partition_by: tuple[str, ...] = ()) -> str:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        self.point(version)
        return self.version_path(version)

    def point(self, version: str) -> None:
        """Make ``version``, already written at ``version_path(version)``, the one readers see.

        Two publications that end at the same time can't take the same number: the second one fails.
        """
        number = max((number for number, _ in self._pointers()), default=0) + 1
        self._write_pointer(version, f"{self.pointers_path}/{number:012d}")

    def _write_pointer(self, version: str, path: str) -> None:
        self.spark.createDataFrame([(version,)], f"{VERSION} string").coalesce(1).write.mode("error").parquet(path)

    def _pointers(self) -> list[tuple[int, bool]]:
        """Numbers of all pointers, each with whether it was written to its end."""
        if not path_exists(self.spark, self.pointers_path):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.pointers_path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return [(int(name), path_exists(self.spark, f"{self.pointers_path}/{name}/_SUCCESS")) for name in names if name.isdigit()]

    def current_version(self) -> str | None:
        complete = [number for number, done in self._pointers() if done]
        if not complete:
            return None
        return self.spark.read.schema(f"{VERSION} string").parquet(f"{self.pointers_path}/{max(complete):012d}").first()[VERSION]

    def current_path(self) -> str:
        """Folder of the version that readers see."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"nothing published at {self.path}")
        return self.version_path(version)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())
