"""Build training sequences from raw documents: quality and toxicity filtering, deduplication, mixing and packing.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose labelled documents
are used to train the filters. All stages except the last return rows of their input, unchanged and with all columns.
Null texts are treated as empty, and empty input yields empty output. See the operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import queries
from tillwatch.llm.mixing import assign_cyclic_weights, mix_sources
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.quality import drop_low_quality
from tillwatch.llm.toxicity import drop_toxic
from tillwatch.session import checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality model. Duplicate rows are preserved."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Duplicate rows are preserved."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row in each cluster of exact and near duplicates. Texts with no words never match."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their weights. Each document keeps its ID and appears at most twice."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIX_SHARE,
        queries.MAX_REPEATS,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token IDs. `occurrence` distinguishes copies of a document."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
