"""Register databases and tables in Spark's catalog so they can be queried with SQL."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tonearm.sources.folders import Folder


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create a database at ``path`` if it doesn't exist."""
    location = _quote_literal(Folder(spark, path))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    file_format: str,
    options: Mapping[str, object] | None = None,
) -> None:
    """Register an external table at ``path``, or refresh it if it is already registered there."""
    folder = Folder(spark, path)
    if spark.catalog.tableExists(name):
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        if str(Folder(spark, metadata["location"])) != str(folder):
            raise ValueError(
                f"The table {name} already lies at {metadata['location']}."
            )
        spark.catalog.refreshTable(name)
        return
    options_sql = ", ".join(
        f"{key} {_quote_literal(value)}" for key, value in (options or {}).items()
    )
    options_clause = f"OPTIONS ({options_sql})" if options_sql else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) "
        f"USING {file_format} {options_clause} LOCATION {_quote_literal(folder)}"
    )
