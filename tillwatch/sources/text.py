"""Parallel reader that assigns line numbers to text files of any size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from tillwatch.operators.shaping import broadcast_if_small
from tillwatch.session import checkpoint_to_parquet
from tillwatch.storage.folders import Folder

# At about 200 bytes each, this many file blocks (60 TB of text) produce a 100 MB broadcast.
MAX_BROADCAST_BLOCKS = 500_000


def read_lines(
    spark: SparkSession, path: str, name_pattern: str | None = None
) -> DataFrame:
    """Read every line of the files under `path` as `file_name`, `line_no` (1-based) and `line_text`.

    Lines end in LF or CRLF. `file_name` is relative to `path`. A logical file may also consist of part files in a
    `file_name=<name>` partition directory; its lines are numbered consecutively across the parts in path order.
    If the regular expression `name_pattern` is given, files with non-matching names are never opened.

    Spark splits large files into blocks. A cumulative sum of per-block line counts gives each block its line number
    offset, so no task has to read a whole file. Split boundaries depend on the number of live executors, so the
    files are read only once and materialized as compressed Parquet.
    """
    lines_df = spark.read.schema("value STRING").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    root_depth = Folder(spark, path).depth()
    if name_pattern is not None:
        lines_df = lines_df.filter(
            _file_name("_metadata.file_path", root_depth).rlike(name_pattern)
        )
    lines_df = lines_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )
    lines_df = checkpoint_to_parquet(lines_df)
    block_keys = ["file_path", "file_block_start"]
    blocks_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    blocks_df = blocks_df.withColumn("file_name", _file_name("file_path", root_depth))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(*block_keys)
    )
    offsets_df = blocks_df.select(
        *block_keys,
        "file_name",
        (cumulative_lines - col("last_position")).alias("shift"),
    )
    joined_df = lines_df.join(
        broadcast_if_small(offsets_df, MAX_BROADCAST_BLOCKS), block_keys
    )
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "line_text")


def _file_name(uri_col: str, root_depth: int) -> Column:
    encoded_path = regexp_extract(
        uri_col, rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{root_depth}}}/(.+)", 1
    )
    relative_path = _percent_decode(encoded_path)
    partition_value = regexp_extract(relative_path, "^file_name=([^/]+)/", 1)
    return when(partition_value == "", relative_path).otherwise(
        _percent_decode(partition_value)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
