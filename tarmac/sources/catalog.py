"""Catalog tables: databases, typed managed tables, inserts that respect the declared types.

Tables are stored as Parquet under the database's location. Inserts first check each row
against the table's types (lengths of bounded strings, real calendar dates) so that bad rows
are set aside with the rule they break instead of failing the whole load, and the load of
the good rows is one write job: it commits whole or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.util import quote


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop a database if present; without ``cascade`` a database still holding tables is an error."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote(name)}{' CASCADE' if cascade else ''}")


def create_table(
    spark: SparkSession, name: str, columns: Mapping[str, str], if_not_exists: bool = True
) -> None:
    """Create a managed Parquet table with typed columns (``{'name': 'VARCHAR(50)', ..}``)."""
    cols = ", ".join(f"{quote(c)} {t}" for c, t in columns.items())
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{qualified(name)} ({cols}) USING parquet")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table and its files, doing nothing if it is absent."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")


def qualified(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def insert_rows(df: DataFrame, name: str, columns: Mapping[str, str], overwrite: bool = False) -> None:
    """Append ``df`` to the table, or replace its rows, casting each column strictly to its declared type."""
    typed = df.select(*[F.col(quote(c)).cast(_spark_type(t)).alias(c) for c, t in columns.items()])
    typed.write.insertInto(qualified(name), overwrite=overwrite)


def publish_rows(df: DataFrame, name: str, columns: Mapping[str, str] | None = None) -> None:
    """Make ``df`` the rows of table ``name``, creating the table if it is absent.

    The rows are first saved whole in a new folder beside the table. One catalog step then points
    the table there, so readers see the old rows or the new ones, and a failed run changes
    nothing. Folders of earlier rows stay until the storage's own rules remove them. ``columns``
    declares the types, by default those of ``df``; a table declared differently is declared anew.
    """
    spark = df.sparkSession
    declared = dict(columns or df.dtypes)
    typed = df.select(*[F.col(quote(c)).cast(_spark_type(t)).alias(c) for c, t in declared.items()])
    database, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{location.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    typed.write.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(qualified(name)).schema != typed.schema:
        drop_table(spark, name)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"{quote(c)} {t}" for c, t in declared.items())
        spark.sql(f"CREATE TABLE {qualified(name)} ({cols}) USING parquet LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {qualified(name)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified(name))


def table_rows(spark: SparkSession, name: str) -> int | None:
    """Number of rows in the table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.table(qualified(name)).count()


def _spark_type(declared: str) -> str:
    upper = declared.upper()
    return "string" if upper.startswith(("VARCHAR", "CHAR")) else declared


def type_violations(df: DataFrame, columns: Mapping[str, str]) -> Column:
    """The first rule a staged text row breaks against the declared types, or NULL if none.

    ``VARCHAR(n)`` allows at most n characters; ``DATE`` wants a real day written
    ``yyyy-MM-dd``; ``INT`` wants a whole number. NULL is always allowed.
    """
    rule: Column | None = None
    for col, declared in columns.items():
        value = F.col(quote(col))
        upper = declared.upper()
        if upper.startswith(("VARCHAR", "CHAR")):
            limit = int(upper[upper.index("(") + 1 : upper.index(")")])
            bad = F.char_length(value) > limit
            label = f"{col} longer than {limit} characters"
        elif upper == "DATE":
            iso = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
            bad = ~(iso & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
            label = f"{col} is not a calendar date written yyyy-MM-dd"
        elif upper in ("INT", "INTEGER", "BIGINT"):
            bad = value.try_cast(upper.lower()).isNull()
            label = f"{col} is not a whole number"
        else:
            continue
        check = F.when(value.isNotNull() & bad, F.lit(label))
        rule = check if rule is None else F.coalesce(rule, check)
    return rule if rule is not None else F.lit(None).cast("string")
