"""Files from outside: CSV tables and folders of raw answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import nan_to_null
from flowlens.sources.tables import require_columns

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; with ``schema`` the types are declared, otherwise inferred.

    Empty fields read as NULL, matching what ``TableStore.write_csv`` writes.
    """
    reader = spark.read.option("header", True).option("nullValue", "").option("emptyValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _number(text: Column, kind: T.DataType) -> Column:
    """A number; NULL if it is empty, NaN or unreadable.  Whole numbers may be written as 12.0."""
    value = nan_to_null(F.trim(text).try_cast("double"))
    if isinstance(kind, T.DoubleType):
        return value
    return F.coalesce(F.trim(text).try_cast(kind), value.try_cast(kind))


def read_daily_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """A CSV file or folder with one row per day -> (rows, rows whose day cannot be read).

    Columns are found by their names in the header, in any order; others are
    ignored, and a missing one is an error, as is a folder whose files differ in
    their headers.  ``day`` is an ISO date, with or without a time behind it.  Of
    several rows of a day, that with the smallest values counts.
    """
    def reader():
        return spark.read.option("header", True).option("multiLine", True).option("escape", '"')

    names = reader().csv(path).columns
    texts = T.StructType([T.StructField(name, T.StringType()) for name in names])
    rows = require_columns(reader().schema(texts).option("enforceSchema", False).csv(path), schema.fieldNames(), path)
    day = F.when(F.trim("day").rlike(r"^\d{4}-\d{2}-\d{2}([T ]|$)"), F.try_to_date(F.substring(F.trim("day"), 1, 10), "yyyy-MM-dd"))
    values = [f for f in schema.fields if f.name != "day"]
    daily = (rows.select(day.alias("day"), *[_number(F.col(f.name), f.dataType).alias(f.name) for f in values]).where("day is not null")
             .groupBy("day").agg(F.min(F.struct(*[f.name for f in values])).alias("row")).select("day", "row.*"))
    return daily, rows.where(day.isNull())


def _unescaped(text: Column) -> Column:
    """Text with its %XX decoded; a plus stays a plus."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _folder_value(path: Column, name: str) -> Column:
    """What stands in the folder ``name=value`` nearest to the file."""
    text = F.regexp_extract(path, f"(?s).*/{name}=([^/]+)/", 1)
    return (F.when(text == "", F.raise_error(F.concat(F.lit(f"no folder {name}=... in the path "), path)))
            .when(text != "__HIVE_DEFAULT_PARTITION__", _unescaped(text)))


def read_answer_files(spark: SparkSession, folder: str, columns: T.StructType) -> DataFrame:
    """A folder of raw answers -> one row per file: ``body`` is its whole text, ``file_path`` where it lies.

    ``columns`` are read from the file's path, from folders named ``column=value``.
    This happens in the scan: Spark's own search for such folders takes time that
    grows with the square of their number.
    """
    # By default Spark lists each folder in a task of its own, which takes longer to start than to run.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        rows = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    rows = rows.select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path"))
    path = _unescaped(F.col("file_path"))      # it is a URI
    return rows.select(*[_folder_value(path, f.name).cast(f.dataType).alias(f.name) for f in columns.fields], "body", "file_path")
