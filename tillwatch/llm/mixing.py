"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Only per-source aggregates are shuffled. Each source's sampling rate is then joined back to its documents. A document
is emitted `floor(rate)` times, plus once more with probability equal to the fractional part of the rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.operators.shaping import broadcast_if_small, skew_join
from tillwatch.session import checkpoint_to_parquet

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_BROADCAST_SOURCES = 200_000


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` (the word count of its full text, or 0 for null text)."""
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    return checkpoint_to_parquet(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, ordering sources by code point with nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit([float(weight) for weight in weights])[index])
    )


def compute_sampling_rates(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute `source_size`, `target` word count, `rate` (target / size) and `seed` for each `source` in `sizes`.

    A budget of `share` times the total word count is allocated according to `weights`, a table of `source` and
    `weight`. Each target is capped at `max_repeats` times the source size, and the excess is redistributed to the
    other sources by weight. Null is treated as a regular source. A source without a positive, finite weight gets a
    target of zero, and a source with multiple weights uses the largest.

    Sampling variance from a few long documents can push a small source far from its target, so each source uses the
    seed in `seeds` whose sample comes closest.
    """
    weights = weights.filter("weight > 0 AND weight < double('inf')").select(
        "source", col("weight").cast("double")
    )
    sources = checkpoint_to_parquet(
        sizes.unionByName(weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            coalesce(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    cap = col("source_size") * float(max_repeats)
    target = least(col("weight") * _words_per_weight(sources, share, cap), cap)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    def evaluate_seed(seed: int) -> Column:
        seed = lit(seed).cast("bigint")
        return struct(
            F.abs(F.sum(col("size") * _copy_count(seed)) - col("target")).alias("gap"),
            seed.alias("seed"),
        )

    best_seed = array_min(array(*map(evaluate_seed, seeds)))["seed"]
    return (
        _join_on_source(sizes, rates)
        .groupBy(*rates.columns)
        .agg(best_seed.alias("seed"))
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join `rates` to `docs` on `source` and add `copies`, the number of times to emit each row.

    Sampling hashes the seed and `doc_id`, so it is deterministic across reruns, and rows with the same id (including
    null) get the same random value for a given seed. Existing columns with the same names are overwritten.
    """
    return _join_on_source(docs, rates).withColumn("copies", _copy_count(col("seed")))


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 2.0
) -> DataFrame:
    """Resample `docs` using `compute_sampling_rates` and `with_copy_counts`, leaving row contents unchanged.

    Duplicate rows are all counted. Empty documents are sampled at their source's rate, and a source with no words
    is dropped.
    """
    rates = compute_sampling_rates(
        compute_document_sizes(docs), weights, share, max_repeats
    )
    with_counts = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), rates
    )
    return with_counts.select(
        "row", explode(array_repeat(lit(True), col("copies")))
    ).select("row.*")


def _words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Compute words per unit of weight by water-filling, iterating until no additional source reaches its cap."""
    unit_words, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * unit_words >= cap
        capped_count, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return unit_words
        unit_words = max(unit_words, remaining_words / uncapped_weight)
        prev_capped_count = capped_count


def _copy_count(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed, "doc_id"), 11) / 2.0**53
    return (floor("rate") + (uniform < col("rate") - floor("rate")).cast("int")).cast(
        "int"
    )


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    """Join on `source`, wrapping the join key in an array to make the join null-safe."""
    join_key = array("source").alias("key")
    value_cols = [name for name in source_lookup.columns if name != "source"]
    keyed_lookup = broadcast_if_small(
        source_lookup.select(join_key, *value_cols), _MAX_BROADCAST_SOURCES
    )
    return skew_join(
        df.drop(*value_cols).select(join_key, struct("*").alias("row")),
        keyed_lookup,
        "key",
    ).select("row.*", *value_cols)
