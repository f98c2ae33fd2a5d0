"""Readers and parsers for comma-delimited files: transaction history, member exports and postcodes.

CSV quoting is not supported. Lines are split on every comma, whitespace is not trimmed, and extra fields are
ignored. A field that is missing, empty or invalid for its declared type is parsed as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, split, when

from tillwatch import schemas
from tillwatch.functions.numbers import parse_as
from tillwatch.functions.times import parse_timestamp
from tillwatch.sources.text import read_lines

MEMBER_TABLES = ("card_member", "member_score")


def parse_delimited_fields(
    lines_df: DataFrame, schema: str, null_values: tuple[str, ...] = ("",)
) -> DataFrame:
    """Parse `line_text` by position into the typed columns of `schema`, and add `field_count`."""
    columns = {"field_count": size("_fields")}
    for position, (name, sql_type) in enumerate(schemas.parse_fields(schema).items()):
        value = parse_as(f"get(_fields, {position})", sql_type)
        columns[name] = (
            when(~value.isin(*null_values), value) if sql_type == "STRING" else value
        )
    return (
        lines_df.withColumn("_fields", split("line_text", ","))
        .withColumns(columns)
        .drop("_fields")
    )


def parse_history(lines_df: DataFrame) -> DataFrame:
    """Parse history lines into typed transactions with `txn_ts`, skipping file headers and empty lines."""
    parsed_df = parse_delimited_fields(
        lines_df.filter("line_no > 1 AND line_text != ''"), schemas.TRANSACTION
    )
    return parsed_df.withColumn("txn_ts", parse_timestamp("transaction_dt"))


def parse_member_export(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the lines of the export's headerless `<table>/part*` files into typed rows of `table`."""
    table_df = lines_df.filter(col("file_name").startswith(f"{table}/part")).filter(
        "line_text != ''"
    )
    return parse_delimited_fields(table_df, schemas.TABLES[table], ("", "null")).drop(
        "line_text", "field_count"
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read transactions from the history files under `path`."""
    return parse_history(read_lines(spark, path))


def read_dimension_csvs(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read `card_member` and `member_score` from the export directory `path`, keyed by table name."""
    lines_df = read_lines(spark, path, f"^({'|'.join(MEMBER_TABLES)})/part")
    return {table: parse_member_export(lines_df, table) for table in MEMBER_TABLES}


def read_postcode_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the six fields of the headerless postcode file, with line numbers.

    All distance calculations depend on this file, so missing fields or non-numeric coordinates fail the job. NaN
    and Infinity pass this validation; `build_postcode_dimension` filters those rows out.
    """
    column_names = list(schemas.parse_fields(schemas.POSTCODE_LINE))
    string_schema = ", ".join(f"{name} STRING" for name in column_names)
    df = parse_delimited_fields(
        read_lines(spark, path).filter("line_text != ''"), string_schema
    )
    df = df.withColumns(
        {name: col(name).try_cast("double") for name in ("latitude", "longitude")}
    )
    is_valid = expr(
        f"field_count >= {len(column_names)} AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    bad_row = df.filter(~is_valid).orderBy("file_name", "line_no").first()
    if bad_row is not None:
        raise ValueError(
            f"line {bad_row.line_no} of {bad_row.file_name} needs six fields and numeric coordinates: {bad_row.line_text}"
        )
    return df.select("file_name", "line_no", *column_names)
