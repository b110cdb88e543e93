"""Read and write Parquet tables: the service's input tables and job outputs."""

import secrets
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm import schemas
from tonearm.sources.file_streams import create_file_stream_reader
from tonearm.sources.folders import SUCCESS_MARKER_OPTIONS, Folder


class Catalog(NamedTuple):
    """The four normalised tables, in foreign key dependency order."""

    genres: DataFrame
    artists: DataFrame
    tracks: DataFrame
    track_artists: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the four catalog tables from ``data_dir``."""
    return Catalog(*read_tables(spark, data_dir, *Catalog._fields))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, processing each new file once."""
    reader = create_file_stream_reader(spark).schema(schemas.TABLES[name])
    # A literal path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it doesn't exist."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path, **options).select(*schema.names)


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder.

    Each write uses a random application attempt ID. With the default ID, it would also commit task
    output left behind by an earlier killed write, producing duplicate rows.
    """
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    )
    writer.parquet(path, mode="append")


def store_table(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Overwrite the output table ``<out>/<name>`` and read it back."""
    path = f"{out}/{name}"
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *partition: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.hint("rebalance", *partition).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition).parquet(path, mode="overwrite")


def write_batch(rows: DataFrame, path: str, batch_name: str) -> None:
    """Write rows to ``<path>/<batch_name>``, unless that batch is already complete."""
    if not Folder(rows.sparkSession, f"{path}/{batch_name}").is_complete():
        store_table(rows, path, batch_name)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batches written by `write_batch`, or return an empty DataFrame if there are none."""
    return read_if_exists(spark, path, schema, recursiveFileLookup=True)


def export_json(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Overwrite ``<out>/<name>`` with JSON records and read it back."""
    path = f"{out}/{name}"
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")
