"""Near-duplicate clustering using MinHash LSH, a sequential Bayesian test, and exact verification.

Documents that share an LSH bucket are candidates. A cluster only needs enough edges to be connected, so the full set
of pairs is never materialized, and a large duplicate cluster costs about as much as the same number of other documents:

1. Documents with identical shingle sets are deduplicated by digest, leaving one representative each.
2. An oversized bucket keeps only the documents that could meet the threshold on frequent shingles alone. Documents
   that share a rare shingle are compared in a small bucket instead.
3. Each candidate is compared, in a block of bounded size, with its hub (the most central nearby document) and with
   the rest of that block. This finds nearly all edges.
4. Candidate pairs that have been neither compared nor connected are filtered on their signatures, and the remaining
   pairs are verified on their full texts. No bucket is truncated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import limit_arrow_batches
from tillwatch.llm.comparisons import (
    link_tiles,
    screen_tiles,
    build_shingle_postings,
    compute_signatures,
)
from tillwatch.llm.minhash import MinHash
from tillwatch.network.components import connected_components
from tillwatch.operators.shaping import (
    broadcast_if_small,
    skew_join,
    repartition_for_parallelism,
)
from tillwatch.session import checkpoint_to_parquet

BLOCK_SIZE = 256
_SHINGLES_PER_BLOCK = 2**20
_MAX_BROADCAST_KEYS = 1_000_000
_SHINGLE_SET_KEY = ["digest", "second_digest", "n_shingles"]


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Each document is represented by the distinct shingles of its full `text`, with A-Z lowercased and words split on
    ASCII whitespace. A text shorter than a shingle counts as one shingle. Two documents share an edge if their full
    sets of 64-bit shingle hashes meet the `minhash` threshold. `component_id` is the smallest id in the connected
    component, and that document is marked `kept`. `block_size` bounds the number of documents compared at once and
    affects only the execution plan.

    Null texts and texts with no words get no edges. Neither do rows with a null id, which have a null `component_id`
    and are kept. Rows that share an id are treated as one document with the edges of all their texts. Other columns
    are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = checkpoint_to_parquet(
        compute_signatures(repartition_for_parallelism(texts), minhash)
    )
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_docs = eligible.groupBy(*_SHINGLE_SET_KEY).agg(
        F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch")
    )
    unique_docs = checkpoint_to_parquet(unique_docs)
    exact_matches = skew_join(
        eligible,
        unique_docs.select(*_SHINGLE_SET_KEY, col("doc_id").alias("original")),
        _SHINGLE_SET_KEY,
    )
    exact_edges = exact_matches.filter("doc_id != original").select(
        "doc_id", "original"
    )
    components = connected_components(
        exact_edges.union(
            _find_similarity_edges(unique_docs, texts, minhash, block_size)
        )
    )
    return skew_join(
        signatures, components.toDF("doc_id", "component"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, returning the unmodified rows that `cluster_near_duplicates` marks as kept.

    If several rows share a kept id, one whose text sorts last is retained. All rows with a null id are retained.
    """
    id_counts = (
        cluster_near_duplicates(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = checkpoint_to_parquet(id_counts.filter("NOT kept OR count > 1"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = _filter_by_ids(rows, affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        max_text_row = max_by("row", struct("row.text")).alias("row")
        deduped = deduped.union(
            _filter_by_ids(rows, repeated_ids, "left_semi")
            .groupBy("doc_id")
            .agg(max_text_row)
        )
    return deduped.select("row.*")


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `df` to `ids` on `doc_id`. `df` is shuffled only if there are too many ids to broadcast."""
    return skew_join(
        df,
        broadcast_if_small(ids.select("doc_id").distinct(), _MAX_BROADCAST_KEYS),
        "doc_id",
        how,
    )


def _find_similarity_edges(
    unique_docs: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return enough edges (id pairs) to connect all similar documents in `unique_docs`."""
    members = _assign_lsh_buckets(unique_docs, minhash)
    texts = checkpoint_to_parquet(
        _filter_by_ids(texts, members, "left_semi").distinct()
    )
    members = _prune_oversized_buckets(members, unique_docs, texts, minhash, block_size)

    blocks = checkpoint_to_parquet(
        _split_groups(_assign_hubs(members), ["hub"], "block", block_size)
    )
    hub_tiles = blocks.select(
        col("block").alias("tile"),
        "hub",
        explode(array("doc_id", "hub")).alias("doc_id"),
    )
    tile_texts = skew_join(hub_tiles.distinct(), texts, "doc_id").withColumnRenamed(
        "doc_id", "label"
    )
    block_edges = checkpoint_to_parquet(
        link_tiles(tile_texts, minhash, expr("label != hub"))
    )

    roots = block_edges.selectExpr("tile AS block", "label AS doc_id", "root")
    labelled = blocks.join(roots, ["block", "doc_id"], "left").withColumn(
        "label", coalesce("root", "doc_id")
    )
    # Co-locate unmatched documents from oversized buckets, so the many that matched the hub fan out to few tiles.
    group_flags = {
        "joined": expr("label = hub"),
        "crowded": col("fullest") > block_size,
    }
    subgroups = _split_groups(
        labelled.withColumns(group_flags), ["hub", *group_flags], "parcel", block_size
    )
    members = members.drop("size").join(
        subgroups.select("doc_id", "label", "block", "parcel"), "doc_id"
    )
    unresolved_tiles = _tile_unresolved_buckets(
        checkpoint_to_parquet(members), block_size
    )
    tile_signatures = skew_join(
        unresolved_tiles, unique_docs.select("doc_id", "sketch"), "doc_id"
    )
    remaining_edges = link_tiles(
        skew_join(screen_tiles(tile_signatures, minhash), texts, "doc_id"), minhash
    )
    return block_edges.union(checkpoint_to_parquet(remaining_edges)).select(
        "label", "root"
    )


def _assign_lsh_buckets(unique_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each non-singleton `bucket`, with its `size` and minimum shingle count (`fewest`)."""
    bands = unique_docs.select(
        "doc_id", "n_shingles", explode(minhash.buckets("sketch")).alias("bucket")
    )
    buckets = bands.groupBy("bucket").agg(
        count("*").alias("size"), F.min("n_shingles").alias("fewest")
    )
    return checkpoint_to_parquet(
        skew_join(
            bands,
            broadcast_if_small(buckets.filter("size > 1"), _MAX_BROADCAST_KEYS),
            "bucket",
        )
    )


def _prune_oversized_buckets(
    members: DataFrame,
    unique_docs: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    max_size: int,
) -> DataFrame:
    """Prune buckets with more than `max_size` documents without losing any similar pair, and add a `reach` column.

    Oversized buckets come from a passage or template shared by many documents. A shingle is rare if it occurs in at
    most `max_size` of their documents, and those documents get an extra bucket. An oversized bucket then only has to
    cover pairs with no rare shingle in common. Their intersection size is bounded by `reach`, a document's number of
    frequent shingles. A document is removed from the bucket if that bound is too low to meet the threshold, even
    against the bucket's shortest document.
    """
    columns = ("bucket", "size", "doc_id", "n_shingles")
    is_oversized = col("size") > max_size
    full_overlap = col("n_shingles").alias("reach")
    small = members.filter(~is_oversized).select(*columns, full_overlap)
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return small
    postings = checkpoint_to_parquet(
        build_shingle_postings(
            _filter_by_ids(texts, oversized, "left_semi"), minhash, max_size
        )
    )
    doc_freqs = postings.groupBy("shingle").agg(
        F.sum("uses").alias("size"), bit_xor("mark").alias("bucket")
    )
    rare_postings = skew_join(
        postings, doc_freqs.filter(~is_oversized), "shingle"
    ).select("bucket", "size", inline("holders"))
    rare_buckets = checkpoint_to_parquet(
        rare_postings.groupBy(*columns, "digest").count()
    )
    rare_counts = rare_buckets.groupBy("doc_id", "digest").agg(
        F.sum("count").alias("rare")
    )
    overlap_bounds = unique_docs.join(
        rare_counts, ["doc_id", "digest"], "left"
    ).groupBy("doc_id")
    overlap_bounds = overlap_bounds.agg(
        expr("max(n_shingles - coalesce(rare, 0)) AS reach")
    )
    can_match = minhash.suffices(
        col("reach"), col("n_shingles"), greatest("fewest", "reach")
    )
    retained = (
        oversized.join(overlap_bounds, "doc_id")
        .filter(can_match)
        .select(*columns, "reach")
    )
    return checkpoint_to_parquet(
        small.union(retained).union(
            rare_buckets.filter("size > 1").select(*columns, full_overlap)
        )
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign each document a `hub` by taking two hops, each to the most central document that shares a bucket.

    Centrality is the total size of a document's buckets. A hop may lead to the document itself.
    """
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    ranked = members.select(
        "bucket", struct((-centrality).alias("rank"), "doc_id").alias("centre")
    )
    centres = ranked.groupBy("bucket").agg(F.min("centre").alias("centre"))
    by_doc = skew_join(members, centres, "bucket").groupBy("doc_id")
    size_aggs = F.max("n_shingles").alias("n_shingles"), F.max("size").alias("fullest")
    hops = checkpoint_to_parquet(
        by_doc.agg(F.min("centre")["doc_id"].alias("mate"), *size_aggs)
    )
    return skew_join(
        hops, hops.selectExpr("doc_id AS mate", "mate AS hub"), "mate"
    ).drop("mate")


def _split_groups(
    docs: DataFrame, group_cols: list[str], output_col: str, block_size: int
) -> DataFrame:
    """Hash-partition each group to limit documents and shingles per partition, and add the id as `output_col`."""
    num_partitions = ceil(
        greatest(count("*") / block_size, F.sum("n_shingles") / _SHINGLES_PER_BLOCK)
    )
    with_counts = skew_join(
        docs, docs.groupBy(*group_cols).agg(num_partitions.alias("parts")), group_cols
    )
    return with_counts.withColumn(
        output_col, xxhash64(*group_cols, _hash_partition_id("parts"))
    ).drop("parts")


def _tile_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Assign the members of each unresolved bucket to tiles so that any two with different labels share a tile.

    A small bucket is a single tile. A large one is split into slices, with one tile per pair of slices. Members with
    the bucket's most frequent label get dedicated slices, which do not need to be compared with each other.
    """
    label_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        F.min("block").alias("lowest"),
        F.max("block").alias("highest"),
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(struct("size", "label")).alias("core"),
        expr("count(*) > 1 AND min(lowest) != max(highest)").alias("unsettled"),
    )
    core_size = f"if(size > {block_size}, core.size, 0)"
    slice_counts = bucket_stats.filter("unsettled").selectExpr(
        "bucket",
        "core.label AS core",
        f"ceil({core_size} / {block_size}) AS core_slices",
        f"ceil((size - {core_size}) / {block_size}) AS slices",
    )
    in_core = expr("label = core AND core_slices > 0")
    slices = col("slices")
    slice_id = when(in_core, slices + _hash_partition_id("core_slices")).otherwise(
        _hash_partition_id("slices")
    )
    last_paired_slice = when(in_core, slices).otherwise(slices + col("core_slices")) - 1
    replicated = skew_join(members, slice_counts, "bucket").withColumn(
        "other", explode(sequence(lit(0), last_paired_slice))
    )
    tile = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    return replicated.select(
        tile.alias("tile"), "doc_id", "n_shingles", "reach", "label", "block", "parcel"
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_partitions_col)
