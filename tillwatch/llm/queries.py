"""Corpus operators configured with production settings, each run on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tillwatch.llm import extraction, mixing, packing, quality, segment_search, toxicity
from tillwatch.llm.additive import AdditiveModel
from tillwatch.llm.collision_search import approximate_neighbours
from tillwatch.llm.near_duplicates import cluster_near_duplicates
from tillwatch.llm.sharding import write_shards
from tillwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.session import create_scratch_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
SHARDS = range(64)
# (modulus, remainder) per label. A document is held out of training if crc32(doc_id as string) % modulus == remainder.
HOLDOUT_SPLITS = {"quality": (3, 1), "toxic": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents in `data_dir`, excluding the holdout set."""
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    return toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def pack_with_checksums(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece with its `ids` and `ids_crc32` checksum."""
    pieces_df = packing.pack_documents(
        docs_df,
        packing.resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *placement_cols, "occurrence", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "occurrence", "ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict. Unmatched pages are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% five-word shingle similarity and mark which ones to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    return _score_documents(
        spark,
        data_dir,
        "quality",
        quality.quality_score(train_quality_model(spark, data_dir)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is in the holdout set."""
    return _score_documents(
        spark,
        data_dir,
        "toxic",
        toxicity.toxicity_score(train_toxicity_model(spark, data_dir)),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20
    )


def top_quantized_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the exact top 5 neighbours for each id divisible by 50."""
    vectors_df = segment_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return segment_search.exact_top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the number of words sampled from it."""
    sizes_df = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    rates_df = mixing.compute_sampling_rates(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_REPEATS,
    )
    plan_df = mixing.with_copy_counts(sizes_df, rates_df)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards and read them back with their slot and shard."""
    docs_df = read_table(spark, data_dir, "documents")
    return write_shards(
        docs_df, f"{create_scratch_dir(spark, 'shards')}/documents", SHARDS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length, using a model trained on pseudo-labels from the same pages."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = extraction.fit_extractor(extraction.pseudo_label_pages(pages_df))
    texts_df = extraction.extract_main_text(
        repartition_for_parallelism(pages_df), model
    )
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _is_held_out(label_col: str) -> Column:
    modulus, remainder = HOLDOUT_SPLITS[label_col]
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label_col))
        .select("doc_id", col(label_col).alias("label"))
    )


def _score_documents(
    spark: SparkSession, data_dir: str, label_col: str, score: Column
) -> DataFrame:
    docs_df = repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored_df = docs_df.select(
        "doc_id", _is_held_out(label_col).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
