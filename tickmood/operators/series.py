"""Skew-resistant ordered windows over series that are too large for one task.

``Window.partitionBy(asset)`` sends all rows of an asset to one task, and adaptive query execution
does not split window partitions. :class:`Series` range-partitions long series into segments of
roughly equal row count. Boundaries are positions in the full sort order, so even rows that share a
timestamp can be split.

* Bounded row frames stay exact because rows near a boundary are replicated to the adjacent
  segment, and these overlap rows are dropped afterwards.
* Running aggregates stay exact because each segment merges in the total of the preceding ones.

In both cases the rows are shuffled once. Boundary placement affects only load balancing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from tickmood.functions.columns import ColumnOrName, evaluate_once
from tickmood.operators.totals import MergeableAggregate, count_of
from tickmood.schemas import ASSET, SEQ, TIME
from tickmood.settings import min_split_rows, shuffle_partitions

MAX_SEGMENTS = 32_768

# Caps the data collected and broadcast for any sample. Any subset of the boundaries is still exact.
_MAX_CUTS = 2 * MAX_SEGMENTS

_SEGMENTS_PER_PARTITION = 4
_MIN_SAMPLES_PER_SEGMENT = 64
_ROWS_PER_COPIED_ROW = 8
_STORED_BYTES_PER_ROW = 32

_SEGMENT = "_segment"
_IS_OWN_ROW = "_own"


@dataclass(frozen=True)
class _SegmentBoundaries:
    """Segment boundaries, stored as constant arrays of sort positions.

    ``levels`` holds the first position of each segment, as the levels of a binary search tree.
    Rows from ``lead_ins[i]`` up to ``run_outs[i]`` are needed on both sides of boundary ``i``.
    """

    levels: list[Column]
    lead_ins: Column
    run_outs: Column


@dataclass(frozen=True)
class Series:
    """A segmentation plan for rows partitioned by ``keys`` and sorted by ``order``.

    Nulls in the first order column sort last. A plain ``Series()`` never splits, which suits data
    known to have few rows per key.
    """

    keys: Sequence[str] = (ASSET,)
    order: Sequence[str] = (TIME, SEQ)
    cuts: _SegmentBoundaries | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (ASSET,),
        order: Sequence[str] = (TIME, SEQ),
        *,
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Choose boundaries for frames of ``before`` preceding and ``after`` following rows.

        Eagerly scans the key and order columns once, unless the input is too small to split.
        """
        unsplit = cls(keys, order)
        return replace(unsplit, cuts=unsplit._choose_cuts(df, before, after))

    def window(self, *, reverse: bool = False) -> WindowSpec:
        """Return an ordered window spec partitioned by key and segment."""
        first, *rest = map(F.col, self.order)
        if reverse:
            ordering = [first.desc_nulls_first(), *[col.desc() for col in rest]]
        else:
            ordering = [first.asc_nulls_last(), *rest]
        return Window.partitionBy(*self._segment_keys).orderBy(*ordering)

    def grouped(self, df: DataFrame, *extra_keys: ColumnOrName) -> GroupedData:
        """Group segmented rows by segment and any ``extra_keys``, excluding overlap rows."""
        return self.originals(df).groupBy(*self._segment_keys, *extra_keys)

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to a segment and replicate it to adjacent ones whose frames need it."""
        if self.cuts is None:
            return df
        segment = F.col("_home")
        position = F.col("_position")
        first = segment - _one_if(position < get(self.cuts.run_outs, segment - 1))
        last = segment + _one_if(position >= get(self.cuts.lead_ins, segment))
        assigned = self._locate(df, self._position(), "_home")
        segment_ranges = assigned.select(
            *df.columns, segment, first.alias("_first"), last.alias("_last")
        )
        return (
            _explode_segments(segment_ranges)
            .withColumn(_IS_OWN_ROW, F.col(_SEGMENT) == segment)
            .drop("_home")
        )

    def cover(self, df: DataFrame, end_col: str) -> DataFrame:
        """Replicate each row to every segment between its sort position and ``end_col``."""
        if self.cuts is None:
            return df
        assigned = self._locate(df, self._position(), "_first")
        assigned = self._locate(assigned, self._position(end_col), "_last").drop(
            "_position"
        )
        return _explode_segments(assigned).withColumn(_IS_OWN_ROW, lit(False))

    def originals(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows, keeping the segment assignment of the rest."""
        return df if self.cuts is None else df.where(_IS_OWN_ROW)

    def rejoin(self, df: DataFrame) -> DataFrame:
        """Undo :meth:`split` by dropping the overlap rows and segment columns."""
        return self.originals(df).drop(_SEGMENT, _IS_OWN_ROW)

    def running(
        self,
        df: DataFrame,
        aggregates: Mapping[str, MergeableAggregate],
        *,
        inclusive: bool = True,
        summary: DataFrame | None = None,
    ) -> DataFrame:
        """Add running aggregates to segmented rows, including the current row if ``inclusive``.

        Carrying totals across boundaries takes a second pass over ``df``, unless ``summary``
        provides a pre-aggregation from :meth:`grouped` that yields the same totals.
        """
        df = self.originals(df)
        frame_bounds = (
            Window.unboundedPreceding,
            Window.currentRow if inclusive else -1,
        )

        def aggregate_in_segment(agg: MergeableAggregate) -> Column:
            window = self.window(reverse=agg.reverse)
            return agg.aggregate(agg.value).over(window.rowsBetween(*frame_bounds))

        local_totals = df.withColumns(
            {name: aggregate_in_segment(agg) for name, agg in aggregates.items()}
        )
        if self.cuts is None:
            return local_totals
        join_key = struct(*self.keys, _SEGMENT).alias("_key")
        carryover = self._carried_totals(summary or df, aggregates).select(
            join_key, "_carried"
        )
        merged_cols = {
            name: agg.merge(F.col("_carried")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        joined = local_totals.select("*", join_key).join(
            broadcast(carryover), "_key", "left"
        )
        return joined.withColumns(merged_cols).drop("_key", "_carried")

    @property
    def _segment_keys(self) -> list[str]:
        return list(self.keys) if self.cuts is None else [*self.keys, _SEGMENT]

    def _carried_totals(
        self, df: DataFrame, aggregates: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Compute the totals carried into each segment. Returns at most two rows per boundary."""
        segment_totals = df.groupBy(*self.keys, _SEGMENT).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        key_window = Window.partitionBy(*self.keys)

        def build_carryover(name: str, agg: MergeableAggregate) -> Column:
            ordered_window = key_window.orderBy(
                desc(_SEGMENT) if agg.reverse else _SEGMENT
            )
            preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            return agg.aggregate(F.col(name)).over(preceding_window).alias(name)

        return (
            segment_totals.withColumn(
                "_carried",
                struct(*map(build_carryover, aggregates, aggregates.values())),
            )
            .withColumn("_segments", count("*").over(key_window))
            .where("_segments > 1")
        )

    def _position(self, leading_col: str | None = None) -> Column:
        """Build a sort key struct, with ``leading_col`` as the first order column if given."""
        first = F.col(leading_col or self.order[0])
        parts = [
            *map(F.col, self.keys),
            first.isNull(),
            first,
            *map(F.col, self.order[1:]),
        ]
        return struct(*[part.alias(f"part{index}") for index, part in enumerate(parts)])

    def _choose_cuts(
        self, df: DataFrame, before: int, after: int
    ) -> _SegmentBoundaries | None:
        """Sample the input and choose evenly spaced boundaries for keys with many rows.

        Sampled positions are actual rows, so a range starting ``before`` samples before a boundary
        is guaranteed to contain the ``before`` rows that precede it.
        """
        spark = df.sparkSession
        overlap = before + after
        estimated_rows = _estimate_row_count(df)
        if estimated_rows <= min_split_rows(spark):
            return None
        num_segments = min(
            MAX_SEGMENTS, _SEGMENTS_PER_PARTITION * shuffle_partitions(spark)
        )
        rows_per_segment = estimated_rows // num_segments
        target_rows = max(
            1, rows_per_segment, min_split_rows(spark) // _SEGMENTS_PER_PARTITION
        )
        target_samples = max(_MIN_SAMPLES_PER_SEGMENT, _ROWS_PER_COPIED_ROW * overlap)
        stride = max(min(target_samples, target_rows), overlap + 1)
        fraction = min(1.0, stride / target_rows)
        key_window = Window.partitionBy(*self.keys)
        ordered_window = key_window.orderBy("start")
        boundary_index = (F.col("rank") / stride).cast("long")
        boundaries = (
            df.select(*self.keys, self._position().alias("start"))
            .sample(fraction=fraction, seed=0)
            .distinct()
            .select(
                "start",
                lag("start", before).over(ordered_window).alias("lead_in"),
                lead("start", after).over(ordered_window).alias("run_out"),
                row_number().over(ordered_window).alias("rank"),
                count("*").over(key_window).alias("sampled"),
            )
            .where(
                F.col("sampled")
                > fraction * max(rows_per_segment, min_split_rows(spark))
            )
            .where((pmod("rank", lit(stride)) == 0) & F.col("run_out").isNotNull())
            # If over the limit, drop every second boundary of a series first, and so on.
            .orderBy(boundary_index.bitwiseAND(-boundary_index).desc(), "start")
            .limit(_MAX_CUTS)
            .orderBy("start")
        )
        boundary_table = boundaries.toArrow()
        if not boundary_table.num_rows:
            return None
        schema = boundaries.select(F.array("lead_in").alias("positions")).schema

        def to_scalar_subquery(positions: pa.ChunkedArray) -> Column:
            array = pa.ListArray.from_arrays(
                [0, len(positions)], positions.combine_chunks()
            )
            one_row = pa.table([array], schema.names)
            return spark.createDataFrame(one_row, schema).scalar()

        steps = [
            2**level for level in reversed(range(boundary_table.num_rows.bit_length()))
        ]
        return _SegmentBoundaries(
            levels=[
                to_scalar_subquery(boundary_table["start"][step - 1 :: 2 * step])
                for step in steps
            ],
            lead_ins=to_scalar_subquery(boundary_table["lead_in"]),
            run_outs=to_scalar_subquery(boundary_table["run_out"]),
        )

    def _locate(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        """Add the number of boundaries at or before ``position``, found by binary search."""
        node = F.col("_node")
        df = df.withColumns({"_position": position, "_node": lit(0)})
        for level in self.cuts.levels:
            goes_right = get(level, node) <= F.col("_position")
            df = df.withColumn("_node", node * 2 + _one_if(goes_right))
        return evaluate_once(df, **{output_col: node}).drop("_node")


def with_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int,
    after: int = 0,
    series: Series | None = None,
) -> DataFrame:
    """Add per-asset window columns that look at most ``before`` rows back and ``after`` ahead."""
    series = series or Series.plan(df, before=before, after=after)
    return series.rejoin(
        series.split(df).withColumns(dict(build_columns(series.window())))
    )


def with_running_totals(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    keys: Sequence[str] = (ASSET,),
    order: Sequence[str] = (TIME, SEQ),
) -> DataFrame:
    """Add running aggregates over each key's whole series."""
    series = Series.plan(df, keys, order)
    return series.rejoin(series.running(series.split(df), aggregates))


def with_row_number(
    df: DataFrame, keys: Sequence[str] = (ASSET,), order: Sequence[str] = (TIME, SEQ)
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    return with_running_totals(df, {"position": count_of()}, keys, order)


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate how many rows a plan reads from its source sizes, falling back to ``count()``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    )
    return (
        size_bytes // _STORED_BYTES_PER_ROW if size_bytes < sys.maxsize else df.count()
    )


def _explode_segments(df: DataFrame) -> DataFrame:
    segments = explode(sequence("_first", "_last")).alias(_SEGMENT)
    return df.select("*", segments).drop("_first", "_last")


def _one_if(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
