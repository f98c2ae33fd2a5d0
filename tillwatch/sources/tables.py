"""Readers for the issuer's Parquet tables, each a file or directory named `<table>.parquet` in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillwatch import schemas
from tillwatch.operators.postcodes import build_postcode_dimension
from tillwatch.operators.screening import normalize_lookup
from tillwatch.session import checkpoint, create_scratch_dir
from tillwatch.sources.delimited import read_postcode_csv
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import MergedSnapshot
from tillwatch.storage.warehouse import Warehouse

MAX_BROADCAST_POSTCODE_BYTES = 16 * 2**20


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read table `name` with its declared schema, from Parquet or a snapshot maintained by incremental imports."""
    schema = schemas.TABLES[name]
    snapshot = MergedSnapshot.found_in(Folder(spark, path), schema)
    return (
        snapshot.read()
        if snapshot
        else spark.read.schema(schema)
        .parquet(path)
        .select(*schemas.parse_fields(schema))
    )


def read_postcodes(spark: SparkSession, path: str) -> DataFrame:
    """Build the postcode dimension from the postcode CSV, or from Parquet if `path` ends in `.parquet`.

    The result has a broadcast hint if the source is small enough. Otherwise, joins with it require a shuffle.
    """
    if path.rstrip("/").endswith(".parquet"):
        postcodes_df = build_postcode_dimension(read_table(spark, "zip_codes", path))
    else:
        postcodes_df = checkpoint(
            build_postcode_dimension(read_postcode_csv(spark, path))
        )
    return (
        broadcast(postcodes_df)
        if Folder(spark, path).size() <= MAX_BROADCAST_POSTCODE_BYTES
        else postcodes_df
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at or under `path`.

    If `files_per_batch` is set, the oldest files are read first. Otherwise, a micro-batch reads all pending files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. Convert it to a glob so it can also match a single file.
    return reader.parquet(re.sub(r"\w$", r"[\g<0>]", path))


class TableReader:
    """Reads the tables in a data directory with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of table `name`."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table `name`."""
        return read_table(self.spark, name, self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read table `name` as a stream. Its files are unordered, so all existing files form one micro-batch."""
        return read_parquet_stream(self.spark, self.path(name), schemas.TABLES[name])

    def scratch_warehouse(self) -> Warehouse:
        """Create a scratch warehouse initialized from this directory's ledger and lookup."""
        warehouse = Warehouse(self.spark, create_scratch_dir(self.spark, "warehouse"))
        return warehouse.open_from(self.path("card_transactions"), self.lookup)

    @property
    def ledger(self) -> DataFrame:
        """Historical transactions with their recorded verdicts."""
        return self.read("card_transactions")

    @property
    def messages(self) -> DataFrame:
        """Raw POS terminal messages."""
        return self.read("pos_messages")

    @property
    def outcomes(self) -> DataFrame:
        """Chargebacks and other outcomes reported later for the messages."""
        return self.read("message_outcomes")

    @property
    def cards(self) -> DataFrame:
        """Cards and the members who hold them."""
        return self.read("card_member")

    @property
    def scores(self) -> DataFrame:
        """Members' credit scores."""
        return self.read("member_score")

    @property
    def lookup(self) -> DataFrame:
        """The scorer's persisted card state, normalized for scoring."""
        return normalize_lookup(self.read("card_lookup"))

    @property
    def postcodes(self) -> DataFrame:
        """The postcode dimension, with coordinates and place names."""
        return read_postcodes(self.spark, self.path("zip_codes"))
