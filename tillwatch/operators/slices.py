"""Ordered per-key processing of skewed data.

A window partitioned by card puts all of a card's rows in one task. `KeySlices` range-partitions the rows of hot
keys into contiguous slices of roughly equal size, so the window can be partitioned by key and slice instead. The
few preceding rows that each slice needs are copied into it. Other keys are not split, and without hot keys the
plan is a plain window. Slice boundaries (`cuts`) are chosen by sampling, but results never depend on the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from tillwatch.operators.ranking import top_per_group
from tillwatch.session import checkpoint, get_shuffle_partitions

MIN_ROWS_SETTING = "spark.tillwatch.slices.minRows"
PER_PARTITION_SETTING = "spark.tillwatch.slices.perPartition"
_SAMPLES_PER_SLICE = 16
# A key is hot, and worth splitting, if its rows fill more than this many slices (1.5 partitions by default).
_BUSY_SLICES = 6


@dataclass(frozen=True)
class KeySlices:
    """Slice boundaries for the rows of each hot `key`, sorted by the `order` columns.

    `cuts` has one row per hot key, or is None if there are no hot keys. The number of boundaries is at most a
    small multiple of the shuffle partition count regardless of data size, so `cuts` is safe to broadcast.
    """

    key: str
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls,
        source: DataFrame,
        key: str,
        order: Sequence[str],
        preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> KeySlices:
        """Choose slice boundaries for `preprocess(source)`. `preprocess` only runs on a sample, so it can be expensive."""
        spark = source.sparkSession
        target_slices = get_shuffle_partitions(spark) * int(
            spark.conf.get(PER_PARTITION_SETTING, "4")
        )
        row_count = source.count()
        rows_per_slice = max(
            int(spark.conf.get(MIN_ROWS_SETTING, "20000")), row_count // target_slices
        )
        if row_count <= 2 * _BUSY_SLICES * rows_per_slice:
            return cls(key, tuple(order))

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = preprocess(source.sample(stride / rows_per_slice, seed=0))
        key_window = Window.partitionBy(key)
        ranked_sample = sample.select(
            key,
            struct(*order).alias("point"),
            row_number().over(key_window.orderBy(*order)).alias("place"),
            count("*").over(key_window).alias("sampled"),
        )
        boundaries = ranked_sample.filter(
            f"sampled > {_BUSY_SLICES * stride} AND pmod(place, {stride}) = 0"
        )
        cuts = boundaries.groupBy(col(key).alias("busy_key")).agg(
            sort_array(collect_set("point")).alias("cuts")
        )
        cuts = checkpoint(cuts)
        max_cuts_per_key = cuts.agg(F.max(size("cuts"))).first()[0]
        return (
            cls(key, tuple(order), cuts, max_cuts_per_key)
            if max_cuts_per_key
            else cls(key, tuple(order))
        )

    @property
    def group(self) -> list[str]:
        """The columns to partition by."""
        return [self.key] if self.cuts is None else [self.key, "slice"]

    def window(self, *extra_keys: Column | str) -> WindowSpec:
        """Return an ordered window over each slice, further partitioned by any `extra_keys`."""
        return Window.partitionBy(*self.group, *extra_keys).orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `slice`, the zero-based slice index within each key."""
        if self.cuts is None:
            return df.withColumn("slice", lit(0))
        return self._with_slice(self._join_cuts(df, "left")).drop("cuts")

    def busy(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows of hot keys. Requires at least one hot key."""
        return self._join_cuts(df, "left_semi")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every slice of its key, so it can be joined on `group` without skew."""
        if self.cuts is None:
            return df
        slice_index = explode(expr("sequence(0, coalesce(array_size(cuts), 0))"))
        return self._join_cuts(df, "left").withColumn("slice", slice_index).drop("cuts")

    def with_lead_in(
        self,
        df: DataFrame,
        condition: Column,
        num_rows: int,
        extra_keys: Sequence[Column] = (),
    ) -> DataFrame:
        """Assign slices and copy into each one the preceding rows it needs, flagged by the `lead_in` column.

        Each row's slice then contains the last `num_rows` preceding rows that match `condition`, and also the
        last `num_rows` that are strictly earlier in the first `order` column. With `extra_keys`, this holds
        separately for each value of those expressions.
        """
        assigned = self.assign(df).withColumn("lead_in", lit(False))
        if self.cuts is None:
            return assigned

        time_col = self.order[0]
        candidates = self._with_slice(self._join_cuts(df.filter(condition), "inner"))
        candidates = candidates.withColumn(
            "_at_cut", expr(f"{time_col} = get(cuts, slice).{time_col}")
        ).drop("cuts")
        newest_first = [desc(name) for name in self.order]
        tail_rows = top_per_group(
            candidates,
            [*self.group, "_at_cut", *extra_keys],
            newest_first,
            num_rows,
            "_place",
        )

        # A row is needed up to the `num_rows`-th row after it (`_heir`), and by all rows sharing that row's timestamp.
        key_window = Window.partitionBy(self.key, *extra_keys).orderBy(*self.order)
        tail_rows = tail_rows.withColumn(
            "_heir", lead(struct(time_col, "slice"), num_rows).over(key_window)
        )
        still_needed = f"""_heir IS NULL OR {{index}} < _heir.slice
                           OR (_heir.{time_col} > {time_col} AND get(cuts, {{index}}).{time_col} <= _heir.{time_col})"""
        tail_rows = self._count_cuts(
            self._join_cuts(tail_rows, "inner"), "_last_slice", still_needed
        )
        later_slices = expr(
            "if(slice < _last_slice, sequence(slice + 1, _last_slice), NULL)"
        )
        lead_in_rows = tail_rows.select(
            *df.columns,
            explode(later_slices).alias("slice"),
            lit(True).alias("lead_in"),
        )
        return assigned.unionByName(lead_in_rows)

    def _join_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.cuts), expr(f"{self.key} <=> busy_key"), how
        ).drop("busy_key")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        return self._count_cuts(
            df, "slice", f"get(cuts, {{index}}) <= struct({', '.join(self.order)})"
        )

    def _count_cuts(self, df: DataFrame, output_col: str, condition: str) -> DataFrame:
        """Add `output_col`, the number of leading `cuts` that satisfy `condition`, where `{index}` is the array index.

        This is a binary search, unrolled into one projection per step so that codegen fuses it with the join.
        """
        df = df.withColumn(output_col, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            index = f"{output_col} + {2**bit - 1}"
            predicate = (
                f"{index} < array_size(cuts) AND ({condition.format(index=index)})"
            )
            df = df.withColumn(
                output_col, expr(f"{output_col} + if({predicate}, {2**bit}, 0)")
            )
        return df
