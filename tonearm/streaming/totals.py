"""Running totals maintained incrementally in a plain, partitioned Parquet table.

The jobs accept arbitrarily late rows. A watermark would drop them, and without one Spark's state
store could never evict a key. The result table is therefore the only state: a batch reads and
overwrites just the affected partitions, and old partitions cost nothing until a late row arrives.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.sources.folders import Folder
from tonearm.sources.staging import stage_batch
from tonearm.sources.tables import read_if_exists, replace_partitions, store_table
from tonearm.streaming.batches import cached


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table at ``<out>/<name>`` that sums ``measures`` grouped by ``keys``.

    Both are DDL column lists. The first key is the partition column, so it must have low
    cardinality, such as a date. If a ``weight`` measure is set, negative deltas can retract a row:
    it is deleted when its weight reaches zero.
    """

    name: str
    keys: str
    measures: str
    weight: str | None = None

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """Read the current totals."""
        return read_if_exists(spark, f"{out}/{self.name}", self._schema())

    def add(self, deltas: DataFrame, out: str, batch_name: str) -> DataFrame:
        """Apply a batch's deltas exactly once and return all rows in the affected partitions.

        The new partitions are fully staged before the table is modified. A replay republishes the
        staged partitions instead of reapplying deltas that the table may already include.
        """
        spark = deltas.sparkSession
        path = f"{out}/{self.name}"
        schema = self._schema()
        partition_col = schema.names[0]
        write_merged = partial(self._write_merged, deltas.to(schema), out)
        staged = read_if_exists(
            spark, stage_batch(spark, path, batch_name, write_merged), schema
        )
        live_rows = staged.filter(self._is_live())
        replace_partitions(live_rows, path, partition_col)
        if self.weight:
            partition_status = staged.groupBy(partition_col).agg(
                F.bool_or(self._is_live()).alias("used")
            )
            for value, _ in partition_status.filter("NOT used").collect():
                store_table(
                    staged.drop(partition_col).limit(0),
                    path,
                    f"{partition_col}={value}",
                )
        return live_rows

    def _write_merged(self, deltas: DataFrame, out: str, target: str) -> None:
        keys, measures = (
            StructType.fromDDL(ddl).names for ddl in (self.keys, self.measures)
        )

        def write_totals(df: DataFrame) -> None:
            totals = df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in measures)
            )
            totals.write.parquet(target, mode="overwrite")

        if not Folder(deltas.sparkSession, f"{out}/{self.name}").subfolders():
            write_totals(deltas)
            return
        with cached(deltas):
            affected_partitions = [
                row[0] for row in deltas.select(keys[0]).distinct().collect()
            ]
            stored_totals = self.read(deltas.sparkSession, out).filter(
                F.col(keys[0]).isin(affected_partitions)
            )
            write_totals(stored_totals.unionByName(deltas))

    def _is_live(self) -> Column:
        return F.col(self.weight) != 0 if self.weight else F.lit(True)

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.keys}, {self.measures}")
