"""Read and write the catalog tables in a relational database over JDBC."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tonearm import schemas
from tonearm.operators.ranking import rank_large_groups
from tonearm.sources.tables import Catalog, create_empty_df
from tonearm.workspace import materialize

INSERT_BATCH_ROWS = 5_000
CONNECTIONS_SETTING = "spark.tonearm.database.connections"
TRANSACTION_ROWS_SETTING = "spark.tonearm.database.transactionRows"
UNIQUE_NAMES_SETTING = "spark.tonearm.database.uniqueNames"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "float": "FLOAT(23)",
}


@dataclass(frozen=True)
class Database:
    """A JDBC client that reads and writes with at most ``connections`` connections per table.

    ``properties`` holds connection settings such as ``user`` and ``password``. The vendor's JDBC
    jar must be on the driver and executor classpaths. With ``unique_names``, new tables get a
    unique constraint on genre and artist names, which follows the database's collation.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    transaction_rows: int = INSERT_BATCH_ROWS
    unique_names: bool = False

    @classmethod
    def configured(cls, spark: SparkSession, url: str, **properties: str) -> "Database":
        """Create an instance from the session's ``spark.tonearm.database`` settings."""
        return cls(
            spark,
            url,
            properties,
            int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
            int(spark.conf.get(TRANSACTION_ROWS_SETTING, str(cls.transaction_rows))),
            spark.conf.get(UNIQUE_NAMES_SETTING, "false").lower() == "true",
        )

    def create_tables(self) -> None:
        """Create any missing catalog tables, with their primary and foreign keys."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            namespace = (connection.getCatalog(), connection.getSchema())
            for table in Catalog._fields:
                stored_name = (
                    table.upper() if metadata.storesUpperCaseIdentifiers() else table
                )
                with closing(
                    metadata.getTables(*namespace, stored_name, None)
                ) as result_set:
                    if result_set.next():
                        continue
                with closing(connection.createStatement()) as statement:
                    statement.execute(
                        self.definition(table, metadata.getIdentifierQuoteString())
                    )

    def definition(self, table: str, quote: str = '"') -> str:
        """Return the ``CREATE TABLE`` statement for a table."""

        def quote_columns(names: list[str]) -> str:
            return ", ".join(f"{quote}{name}{quote}" for name in names)

        required = schemas.REQUIRED_COLUMNS[table]
        clauses = [
            f"{quote_columns([column.name])} {self._column_type(column, column.name in required)}"
            for column in schemas.TABLES[table]
        ]
        clauses.append(f"PRIMARY KEY ({quote_columns(schemas.PRIMARY_KEYS[table])})")
        if self.unique_names:
            clauses += [
                f"UNIQUE ({quote_columns([name])})"
                for name in required
                if name.endswith("_name")
            ]
        for column, parent in schemas.FOREIGN_KEYS[table].items():
            target = f"{parent} ({quote_columns(schemas.PRIMARY_KEYS[parent])})"
            clauses.append(
                f"FOREIGN KEY ({quote_columns([column])}) REFERENCES {target}"
            )
        return f"CREATE TABLE {table} ({', '.join(clauses)})"

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows in primary key order, with at most ``transaction_rows`` per transaction.

        Spark commits once per task, so rows are written in chunks with one task per connection.
        """
        ranked_df = materialize(
            rank_large_groups(df, schemas.PRIMARY_KEYS[table]), table
        )
        max_chunk_size = self.connections * self.transaction_rows
        for offset in range(0, row_count := ranked_df.count(), max_chunk_size):
            chunk_size = min(max_chunk_size, row_count - offset)
            chunk_df = ranked_df.filter(
                F.col("rank").between(offset + 1, offset + chunk_size)
            )
            partition_id = F.expr(
                f"int((rank - {offset + 1}) * {self.connections} div {chunk_size})"
            )
            partitioned_df = chunk_df.repartitionById(
                self.connections, partition_id
            ).sortWithinPartitions("rank")
            writer = partitioned_df.drop("rank").write.option(
                "batchsize", INSERT_BATCH_ROWS
            )
            writer.jdbc(
                self.url, table, mode="append", properties=dict(self.properties)
            )

    def table(self, table: str) -> DataFrame:
        """Read a table, partitioned on its first primary key column, one range per connection."""
        partition_column = schemas.PRIMARY_KEYS[table][0]
        lower_bound, upper_bound = self._bounds(table, partition_column)
        if lower_bound is None:
            return create_empty_df(self.spark, schemas.TABLES[table])
        df = self.spark.read.jdbc(
            self.url,
            table,
            partition_column,
            lower_bound,
            upper_bound,
            self.connections,
            None,
            dict(self.properties),
        )
        return df.to(schemas.TABLES[table])

    def read(self) -> Catalog:
        """Read all four catalog tables."""
        return Catalog(*map(self.table, Catalog._fields))

    def _column_type(self, column: StructField, required: bool) -> str:
        constraint = " NOT NULL" if required else ""
        if (
            column.name not in schemas.MAX_TEXT_LENGTHS
            or column.dataType != StringType()
        ):
            return _SQL_TYPES[column.dataType.simpleString()] + constraint
        length = schemas.MAX_TEXT_LENGTHS[column.name]
        if not self.url.startswith("jdbc:derby:"):
            return f"VARCHAR({length}){constraint}"
        # Derby counts UTF-16 code units, and accepts Spark's null strings only in CLOB columns.
        return (
            f"VARCHAR({2 * length}){constraint}" if required else f"CLOB({2 * length})"
        )

    def _bounds(self, table: str, key: str) -> tuple[int | None, int | None]:
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            column = f"{quote}{key}{quote}"
            with closing(connection.createStatement()) as statement:
                result_set = statement.executeQuery(
                    f"SELECT MIN({column}), MAX({column}) FROM {table}"
                )
                result_set.next()
                return result_set.getObject(1), result_set.getObject(2)

    def _connect(self):
        """Open a direct JDBC connection, since Spark's JDBC writer can't declare keys."""
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        jdbc_properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, jdbc_properties)
