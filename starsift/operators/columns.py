"""Schema validation and column utilities. None of these functions scans the data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import BRONZE_COLUMNS, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when required columns are missing; `columns` lists all of them."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Required columns are absent: {', '.join(columns)}")
        self.columns = list(columns)


def absent_columns(
    df: DataFrame, expected: Sequence[str] = BRONZE_COLUMNS
) -> list[str]:
    """Return the expected columns missing from `df`. Case-sensitive; extra columns are ignored."""
    return [name for name in expected if name not in df.columns]


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` if a required column is missing."""
    if missing := absent_columns(df, required):
        raise MissingColumnsError(missing)
    return df


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the `columns` that exist in `df`, in the order given."""
    return df.select([name for name in columns if name in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name."""
    return df.toDF(*[name.lower() for name in df.columns])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning aggregates and regrouping combines them without a join and also matches null keys.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    # Arrow embeds the rows in the query plan; passing a list would start Python workers.
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def build_column_report(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report, per table and bronze column, its presence, required flag and the table's validity."""
    report_rows = []
    for table_name, df in tables.items():
        missing = absent_columns(df)
        try:
            require_columns(df)
            passed = True
        except MissingColumnsError:
            passed = False
        report_rows += [
            (table_name, name, name not in missing, name in REQUIRED_COLUMNS, passed)
            for name in BRONZE_COLUMNS
        ]
    return _create_small_dataframe(
        spark,
        report_rows,
        "table_name string, column_name string, is_present boolean, is_required boolean,"
        " gate_passed boolean",
    )


def describe_schemas(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per layer and column, with the column's position and data type."""
    schema_rows = [
        (layer, ordinal, field.name, field.dataType.simpleString())
        for layer, schema in schemas.items()
        for ordinal, field in enumerate(schema, 1)
    ]
    return _create_small_dataframe(
        spark,
        schema_rows,
        "layer string, ordinal int, column_name string, data_type string",
    )
