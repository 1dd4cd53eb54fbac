"""File readers and writers: delimited text, JSON (plain or gzip), Parquet, and folder listings.

Readers take an explicit schema wherever the layout is known, so no extra pass over the data
is spent inferring types, and values that do not fit the schema become NULL instead of
failing the job. Globs (``raw/report_*.json.gz``) select files by name; gzip files cannot be
split, so parallelism comes from having many of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.util import as_col

# Flight delay records as laid out in the comma-separated files.
FLIGHT_SCHEMA = "date STRING, delay INT, distance INT, origin STRING, destination STRING"


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Read delimited text.

    Without a schema every column is a string (named ``_c0``.. or from the header); with one,
    fields bind by position whatever the header says, and a value that does not fit its type
    reads as NULL. Empty fields read as NULL and surrounding spaces are kept.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path if isinstance(path, str) else list(path))


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", header: bool = True
) -> None:
    """Write delimited text, by default with a header in every file, keeping surrounding spaces and writing NULL as an empty field."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_json(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON Lines (or whole-file JSON with ``multi_line``); ``.gz`` files are decompressed.

    With a schema only the declared fields are read; without one the names and types are
    inferred with an extra pass over the files.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def write_json(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else list(path)))


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet. With ``partition_by`` the rows of one partition value are first brought
    together, so the output holds few files. A large value is split over several tasks of about
    the advisory partition size, so no value is written by one task alone."""
    if partition_by:
        df = df.hint("rebalance", *[as_col(c) for c in partition_by])
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def with_file_name(df: DataFrame, name: str = "file_name") -> DataFrame:
    """Add the name of the file each row was read from (file scans only)."""
    return df.withColumn(name, F.col("_metadata.file_name"))


def list_files(spark: SparkSession, folder: str, glob: str = "*", recursive: bool = False) -> DataFrame:
    """List files under ``folder`` as ``path, size_bytes, modified_at`` without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", recursive)
        .load(folder)
    )
    return listing.select(
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


# A landed file name: <type>_<sensor>_<start ddMMyyyy>_<end ddMMyyyy>.json[.gz]
FILE_NAME_PATTERN = r"^(report_daily|report|quality)_([0-9]+)_([0-9]{8})_([0-9]{8})\.json(\.gz)?$"


def parse_file_names(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Describe each listed file: folder, type, sensor id, date range and compression.

    The name is the text after the last ``/``. Names that do not follow the landed-file pattern
    (case-sensitive) get NULL in all five parsed fields; a date that is not a real calendar
    day is NULL on its own.
    """
    path = as_col(path_col)
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    matched = name.rlike(FILE_NAME_PATTERN)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(name, FILE_NAME_PATTERN, i))

    return listing.select(
        path.alias("path"),
        folder.alias("folder"),
        part(1).alias("file_type"),
        part(2).try_cast("bigint").alias("sensor_id"),
        F.try_to_date(part(3), "ddMMyyyy").alias("start_date"),
        F.try_to_date(part(4), "ddMMyyyy").alias("end_date"),
        F.when(matched, part(5) == ".gz").alias("compressed"),
        *[c for c in listing.columns if c != path_col],
    )
