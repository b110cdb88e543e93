"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonearm import schemas
from tonearm.operators.skew import HOT_ROWS_CONFIG_KEY
from tonearm.sources.tables import Catalog

# Force large-data code paths on small tables: shuffle joins, multiple tasks and hot-key splitting.
LARGE_DATA_CONF = {
    HOT_ROWS_CONFIG_KEY: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark: SparkSession, schema: str | StructType, values) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in values
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_catalog(spark: SparkSession, **tables) -> Catalog:
    return Catalog(
        *(
            create_df(spark, schemas.TABLES[name], tables.get(name, []))
            for name in Catalog._fields
        )
    )


def _sort_key(row: tuple) -> list:
    return [
        (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*column_values), key=_sort_key)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, allowing for floating-point rounding."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession):
    """Capture the final physical plan of every action in the block, including on scratch tables."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()
    yield plans
    for execution_id in range(
        baseline_id + 1, list_executions().last().executionId() + 1
    ):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        plans.append(plan.split("== Initial Plan ==")[0])


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in rows(
            input_df.select("place", function(input_df.value).alias("found"))
        )
    ]


@contextmanager
def stopping_after(owner, step: str):
    """Inject a failure right after ``step`` runs on ``owner``, and expect the block to raise it."""
    original = getattr(owner, step)

    def run_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("cut off by the test")

    with mock.patch.object(owner, step, run_then_fail), pytest.raises(
        Exception, match="cut off by"
    ):
        yield
