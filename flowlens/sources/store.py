"""Output table store: versioned Parquet folders published through a commit log.

Each write lands in a fresh folder ``<root>/<name>/v=<version>``; only after it
has fully succeeded is the version recorded in ``<root>/_commits``, in a folder
of its own so that jobs may commit at once, and the name (re)registered in the
session catalog, in a database that belongs to the root.  Readers take the latest committed
version, so a build that stops part way never exposes rows of a partial run,
and nothing written by an earlier run is ever deleted or overwritten.

Day-partitioned tables that are filled incrementally (backfill, merge upsert)
use ``write_partitions`` / ``commit_partitions``: every attempt writes its own
folder, and a per-partition log records which attempt holds the finished data
of each partition value.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import new_run_id, prepare, warehouse_root

_COMMITS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

_PARTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("covers", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _now():
    return _dt.datetime.now(_dt.timezone.utc)


def new_version() -> str:
    return _now().strftime("%Y%m%dT%H%M%S%f") + "_" + new_run_id()


class TableStore:
    """Named, versioned output tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = prepare(spark)
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.database = "flowlens_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The default store of jobs over one input folder.

        Outputs of different inputs live under different roots (named by a hash
        of the input path), so incremental state - finished backfill days,
        applied merge batches - never mixes inputs.
        """
        key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_root(spark)}/input={key}")

    # -- whole-table replacement -------------------------------------------------
    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def replace(self, name: str, df: DataFrame, partition_by=None, register: bool = True) -> DataFrame:
        """Write ``df`` as the new content of table ``name`` and return it read back."""
        version = new_version()
        path = self.path(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        writer.parquet(path)
        self._commit(name, version, "parquet")
        if register:
            self._register(name, path, bool(partition_by))
        return self.spark.read.parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Export a bounded table as the one CSV file ``<root>/<name>.csv`` and return its path.

        Header, ISO dates, empty fields for NULL.  The file is written aside and
        then takes the place of the one before, so a stop leaves a whole file.
        """
        staged, path = f"{self.root}/_staged/{name}-{new_version()}", f"{self.root}/{name}.csv"
        (df.coalesce(1).write.mode("errorifexists")
           .option("header", True).option("dateFormat", "yyyy-MM-dd")
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
           .option("nullValue", "").option("emptyValue", "")
           .csv(staged))
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(staged)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        part, = files.globStatus(hadoop.Path(f"{staged}/part-*"))
        rename = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(files.getUri(), files.getConf()).rename(part.getPath(), files.makeQualified(hadoop.Path(path)), rename)
        files.delete(folder, True)      # made above; it only holds the writer's success mark by now
        return path

    def catalog_name(self, name: str) -> str:
        """The name of a registered table or view of this store in the session catalog."""
        return f"{self.database}.{name}"

    def latest_path(self, name: str) -> str | None:
        log = self._log("_commits", _COMMITS)
        if log is None:
            return None
        row = (log.where(F.col("name") == name)
               .orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect())
        return self.path(name, row[0]["version"]) if row else None

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """Create or replace a catalog view over registered tables."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {select_sql}")
        return self.spark.table(self.catalog_name(name))

    # -- partition-by-partition tables -------------------------------------------
    def write_partitions(self, name: str, df: DataFrame, part_col: str, attempt: str) -> None:
        """Write ``df`` partitioned by ``part_col`` into a folder of its own attempt."""
        (df.write.mode("errorifexists").partitionBy(part_col)
           .parquet(f"{self.root}/{name}/attempt={attempt}"))

    def commit_partitions(self, name: str, parts, attempt: str, covers: dict | None = None) -> None:
        """Record that ``attempt`` holds the finished data of each value in ``parts``.

        ``covers`` may say of each value what input its data were made from.
        """
        now = _now()
        rows = [(name, str(p), attempt, (covers or {}).get(p), now) for p in parts]
        if rows:
            self._record("_partitions", rows, _PARTS)

    def committed_partitions(self, name: str) -> DataFrame:
        """(part, attempt, covers) of the latest finished attempt of each partition value."""
        log = self._log("_partitions", _PARTS)
        if log is None:
            return self.spark.createDataFrame([], "part string, attempt string, covers string")
        latest = (log.where(F.col("name") == name).groupBy("part")
                  .agg(F.max(F.struct("committed_at", "attempt", "covers")).alias("m")))
        return latest.select("part", "m.attempt", "m.covers")

    def read_partitions(self, name: str, part_col: str, schema: T.StructType) -> DataFrame:
        """Current rows: for each partition value, those of its latest finished attempt.

        Attempts that stopped before committing are ignored.  The committed
        (part, attempt) list has one row per partition value, so it is broadcast
        and prunes the scan to the committed folders.
        """
        committed = self.committed_partitions(name).select("part", "attempt")
        attempts = sorted(r["attempt"] for r in committed.select("attempt").distinct().collect())
        paths = [p for p in (f"{self.root}/{name}/attempt={a}" for a in attempts) if self._has_files(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        data = (self.spark.read.schema(T.StructType(
                    [f for f in schema.fields if f.name != part_col]
                    + [T.StructField("attempt", T.StringType()), T.StructField(part_col, T.StringType())]))
                .option("basePath", f"{self.root}/{name}")
                .parquet(*paths))
        picked = data.join(F.broadcast(committed.withColumnRenamed("part", part_col)), [part_col, "attempt"], "left_semi")
        cast = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        return picked.select(*cast)

    # -- internals ---------------------------------------------------------------
    def _record(self, log: str, rows: list, schema: T.StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.root}/{log}/{new_version()}")

    def _has_files(self, path: str) -> bool:
        """Whether an attempt wrote any partition; one without rows leaves an empty folder."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return files.exists(folder) and any(s.isDirectory() for s in files.listStatus(folder))

    def _log(self, log: str, schema: T.StructType):
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{log}/*")
        except Exception as exc:  # no log written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _commit(self, name: str, version: str, fmt: str) -> None:
        self._record("_commits", [(name, version, fmt, _now())], _COMMITS)

    def _register(self, name: str, path: str, partitioned: bool) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        name = self.catalog_name(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
        self.spark.catalog.createTable(name, path=path, source="parquet")
        if partitioned:
            self.spark.catalog.recoverPartitions(name)
