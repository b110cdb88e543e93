"""Catalog storage: a database of four typed, append-only Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tonearm import schemas
from tonearm.sources.folders import Folder
from tonearm.sources.metastore import (
    create_database,
    register_external_table,
    table_name,
)
from tonearm.sources.tables import Catalog, append_rows


@dataclass(frozen=True)
class CatalogStore:
    """A single-writer catalog at ``location``, registered in Spark SQL as ``database``.

    Tables are stored at ``<location>/<table>.parquet``, so the location is also a data directory
    that every catalog and artist query can read.
    """

    spark: SparkSession
    database: str
    location: str

    def create(self) -> None:
        """Create the database and any missing tables."""
        create_database(self.spark, self.database, self.location)
        for name in Catalog._fields:
            Folder(self.spark, self._path(name)).create()
            qualified_name = table_name(self.database, name)
            register_external_table(
                self.spark,
                qualified_name,
                schemas.TABLES[name],
                self._path(name),
                "parquet",
            )

    def table(self, name: str) -> DataFrame:
        """Read a table's current rows. With no files, ``limit(0)`` lets Spark prune joins to it."""
        df = self.spark.table(table_name(self.database, name))
        return df if Folder(self.spark, self._path(name)).entry_count() else df.limit(0)

    def read(self) -> Catalog:
        """Read the current rows of all four tables."""
        return Catalog(*map(self.table, Catalog._fields))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. ``df`` may be derived from that same table."""
        append_rows(df.to(schemas.TABLES[name]), self._path(name))
        self.spark.catalog.refreshTable(table_name(self.database, name))

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"
