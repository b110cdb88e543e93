"""Temporary sinks for running a job without modifying stored data."""

from functools import partial

from pyspark.sql import SparkSession

from tonearm.session import run_in_parallel
from tonearm.sources.catalog_store import CatalogStore
from tonearm.sources.database import Database
from tonearm.sources.folders import Folder
from tonearm.sources.tables import read_table
from tonearm.sources.topics import FolderTopic
from tonearm.sources.warehouse import Warehouse
from tonearm.workspace import new_temp_database_location, new_temp_path

DATABASE_URL_SETTING = "spark.tonearm.database.url"


def create_temp_store(spark: SparkSession) -> CatalogStore:
    """Return a temporary catalog store whose database and tables are not yet created."""
    return CatalogStore(spark, *new_temp_database_location(spark, "catalog"))


def copy_to_temp_store(
    spark: SparkSession, data_dir: str, *tables: str
) -> CatalogStore:
    """Create a temporary catalog store with a copy of the named tables from ``data_dir``."""
    store = create_temp_store(spark)
    store.create()
    copy_jobs = (
        partial(store.append, name, read_table(spark, data_dir, name))
        for name in tables
    )
    run_in_parallel(spark, *copy_jobs)
    return store


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Return a temporary warehouse whose database and tables are not yet created."""
    return Warehouse(spark, *new_temp_database_location(spark, "warehouse"))


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    """Return an empty temporary topic."""
    return FolderTopic(new_temp_path(spark, "topic"))


def get_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.tonearm.database.url``.

    If that is unset, a local session falls back to a new embedded Derby database. An embedded
    database is only visible to the driver process, so it cannot be used on a cluster.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return Database.configured(spark, url)
    folder = Folder(spark, new_temp_path(spark, "database"))
    is_single_process = spark.sparkContext.master.partition("[")[0] == "local"
    if not is_single_process or not str(folder).startswith("file:"):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors reach."
        )
    folder.create()
    path = str(folder).removeprefix("file:")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
    return Database.configured(spark, f"jdbc:derby:{path}/catalog;create=true")
