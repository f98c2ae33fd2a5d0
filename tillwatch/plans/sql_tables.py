"""Publish the ledger, member, staging and lookup data as catalog tables for analysts to query with SQL."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.operators import profiles
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.session import checkpoint_to_parquet, run_concurrently
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import stage_columnar

# Schema and file format of each table. The staging tables use ORC.
SQL_TABLES = {
    "card_transactions": (schemas.LEDGER, "parquet"),
    "card_member": (schemas.CARD_MEMBER, "parquet"),
    "member_score": (schemas.MEMBER_SCORE, "parquet"),
    "card_score": ("card_id BIGINT, score INT", "orc"),
    "card_last_ten_transactions": (
        "card_id BIGINT, amount DOUBLE, postcode INT, transaction_dt STRING, status STRING",
        "orc",
    ),
    "card_ucl": ("card_id BIGINT, ucl DOUBLE", "orc"),
    "card_zipcode": ("card_id BIGINT, postcode INT, transaction_dt STRING", "orc"),
    "card_transactions_lookup": (schemas.LOOKUP, "parquet"),
}


def publish_tables(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    database: str,
    warehouse_dir: str,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Overwrite and register the `SQL_TABLES` under `warehouse_dir`, which must not contain the inputs."""
    spark = ledger.sparkSession
    recent_txns = checkpoint_to_parquet(
        profiles.last_n_genuine(ledger.drop("member_id", "pos_id"), rules.history_size)
    )
    card_scores = profiles.get_min_card_scores(cards, scores)
    lookup = profiles.compute_ucl_and_location(recent_txns, rules.sigmas).join(
        card_scores, "card_id"
    )
    table_dfs = {
        "card_transactions": ledger,
        "card_member": cards,
        "member_score": scores,
        "card_score": profiles.card_score(cards, scores),
        "card_last_ten_transactions": recent_txns,
        "card_ucl": profiles.card_ucl(recent_txns, rules.sigmas),
        "card_zipcode": profiles.last_location(recent_txns),
        "card_transactions_lookup": lookup,
    }
    write_tasks = [
        partial(
            stage_columnar,
            table_dfs[name].select(*schemas.parse_fields(schema)),
            f"{warehouse_dir}/{name}",
            file_format,
        )
        for name, (schema, file_format) in SQL_TABLES.items()
    ]
    run_concurrently(spark, *write_tasks)
    attach_tables(spark, database, warehouse_dir)


def attach_tables(spark: SparkSession, database: str, warehouse_dir: str) -> None:
    """Register the tables under `warehouse_dir` in the session catalog as `<database>.<table>`, without reading rows.

    The tables are external, so dropping one keeps its files. Raises ValueError if another table has the same name.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database name may hold only letters, digits and '_', got {database!r}"
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
        folder=f"{warehouse_dir}/_managed",
    )
    for name, (schema, file_format) in SQL_TABLES.items():
        table = f"`{database}`.{name}"
        location = Folder(spark, f"{warehouse_dir}/{name}").absolute()
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(
                table,
                location,
                file_format,
                StructType.fromDDL(schema),
                description=location,
            )
        elif spark.catalog.getTable(table).description == location:
            spark.catalog.refreshTable(table)
        else:
            raise ValueError(
                f"{table} already exists and is not the table stored at {location}"
            )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the type, row count, null count and distinct count (null for DOUBLE) of each `SQL_TABLES` column."""

    def compute_column_stats(name: str) -> DataFrame:
        table = spark.table(f"`{database}`.{name}")
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                lit(sql_type.upper()).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                expr(
                    "bigint(NULL)"
                    if sql_type == "double"
                    else f"count(DISTINCT {column})"
                ).alias("distinct_count"),
            )
            for column, sql_type in table.dtypes
        ]
        table_stats = table.agg(array(*column_stats).alias("columns"))
        return table_stats.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(DataFrame.union, map(compute_column_stats, SQL_TABLES))
