"""URL filtering with host and path allowlists and blocklists, without joining the pages to the lists."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from tillwatch.llm.bloom import BloomCascade
from tillwatch.operators.shaping import with_expensive_column
from tillwatch.session import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the longest matching `rule` and its `verdict`.

    `rules_df` has `host`, `path` and `verdict` (allow or block) columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. Length ties are broken by the longer host, then in favour of block.
    If no rule matches, `rule` is null and the verdict is `default`. Host matching ignores ASCII case, while path
    matching is case-sensitive.

    A first pass over the URLs enumerates every possible host and path lookup key. One Bloom filter cascade per
    verdict is then exact on those keys, so the rules are evaluated map-side without shuffling the pages.

    A URL that is null or lacks `://` has an empty host and path. All rows are preserved, including duplicates, and
    existing columns with the same names as the four output columns are replaced. A null rule path is treated as
    empty. Rules without a host or a valid verdict are ignored, as are rules that can never match: those with a slash
    in the host, or a non-empty path without a leading slash.
    """
    rules_df = _prepare_rules(rules_df)
    label_counts, path_lengths = rules_df.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages_df.withColumns({"host": _lower_ascii(host), "path": path})
    keys = _lookup_keys(sorted(label_counts), sorted(path_lengths))
    all_keys_df = checkpoint_to_parquet(
        parsed_df.select(explode(keys).alias("key")).distinct()
    )

    def match_rules(verdict: str) -> Column:
        cascade = BloomCascade.build(
            rules_df.filter(col("verdict") == verdict).select("key"), all_keys_df
        )
        return transform(
            cascade.members("rule"), lambda key: _precedence_key(key, verdict)
        )

    best_match = array_max(concat(match_rules(ALLOW), match_rules(BLOCK)))
    result_cols = {
        "rule": col("rule.key"),
        "verdict": coalesce("rule.verdict", lit(default)),
    }
    return (
        with_expensive_column(parsed_df, "rule", keys)
        .withColumn("rule", best_match)
        .withColumns(result_cols)
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _prepare_rules(rules_df: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    keyed_df = rules_df.filter(is_valid).select(
        concat(_lower_ascii("host"), path).alias("key"),
        "verdict",
        size(split("host", r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return checkpoint_to_parquet(keyed_df.distinct())


def _lookup_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build every combination of host suffix and path prefix, limited to the lengths that occur in the rules."""
    hosts = transform(lit(label_counts).cast("array<int>"), _host_suffix)
    paths = array_distinct(
        transform(
            lit(path_lengths).cast("array<int>"), lambda length: left("path", length)
        )
    )
    return flatten(
        transform(
            array_distinct(hosts),
            lambda host: transform(paths, lambda path: concat(host, path)),
        )
    )


def _host_suffix(count: Column) -> Column:
    return call_function("substring_index", col("host"), lit("."), -count)


def _precedence_key(key: Column, verdict: str) -> Column:
    return struct(
        F.length(key).alias("length"),
        F.length(substring_index(key, "/", 1)).alias("host_length"),
        key.alias("key"),
        lit(verdict).alias("verdict"),
    )
