"""The warehouse: headerless TSV copies of catalog tables, registered as external tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tonearm import schemas
from tonearm.sources.metastore import (
    create_database,
    register_external_table,
    table_name,
)
from tonearm.sources.whole_files import decode_uri

# Columns are read by position. Consumers of the tracks folder expect alphabetical column order.
TABLE_SCHEMAS = {
    "tracks": schemas.select_fields(schemas.TRACKS, sorted(schemas.TRACKS.names)),
    "artists": schemas.ARTISTS,
    "genres": schemas.GENRES,
    "track_artists": schemas.TRACK_ARTISTS,
}

# Strings with tabs, newlines or quotes are quoted. Null is an empty field; an empty string is "".
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads any field equal to nullValue as null, even if quoted. This sentinel is never written;
# it only prevents "", the word null and \N from being parsed as null.
_TSV_READ_OPTIONS = {
    **_TSV_OPTIONS,
    "multiLine": True,
    "nullValue": "\uffffno value\uffff",
}

# Multiline records make files unsplittable, so each file must stay small.
_ROWS_PER_FILE = 1_000_000


def write_tsv(df: DataFrame, output_dir: str, name: str, columns: list[str]) -> None:
    """Overwrite ``<output_dir>/<name>`` with the given columns as lossless TSV."""
    writer = df.select(*columns).write.options(
        **_TSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(f"{output_dir}/{name}", mode="overwrite")


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by `write_tsv` without registering a table."""
    return spark.read.schema(schema).options(**_TSV_READ_OPTIONS).csv(path)


@dataclass(frozen=True)
class Warehouse:
    """A Spark SQL ``database`` with one folder per table under ``location``."""

    spark: SparkSession
    database: str
    location: str

    def create(self) -> None:
        """Create the database if it doesn't exist."""
        create_database(self.spark, self.database, self.location)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's data, registering the table on the first write."""
        schema = TABLE_SCHEMAS[name]
        write_tsv(df, self.location, name, schema.names)
        full_name = table_name(self.database, name)
        register_external_table(
            self.spark,
            full_name,
            schema,
            f"{self.location}/{name}",
            "csv",
            _TSV_READ_OPTIONS,
        )

    def table(self, name: str) -> DataFrame:
        """Read an external table."""
        return self.spark.table(table_name(self.database, name))

    def attach_lines(self, name: str, path: str) -> DataFrame:
        """Register external text files as a table and return ``file_name`` and the raw ``line``."""
        schema = StructType().add("line", StringType())
        options = {"lineSep": "\n", "recursiveFileLookup": True}
        register_external_table(
            self.spark, table_name(self.database, name), schema, path, "text", options
        )
        source_file = decode_uri(F.col("_metadata.file_name"))
        return self.table(name).select(source_file.alias("file_name"), "line")
