"""Skew-tolerant running sums and previous/next non-null values over ordered rows.

A window sorts all rows of a key in one task. When sampling detects a hot key, the rows are range
partitioned by key and sort order into evenly sized slices. Windows then run within each slice, and
the contribution of the key's other slices is carried over from one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join, get_shuffle_partitions
from sidewatch.storage.scratch import materialize

LONG_SEQUENCE_ROWS = 100_000

_SLICE = "_slice"
_AT_SLICE_BOUNDARY = "_at_a_cut"
_SAMPLES_PER_LONG_SEQUENCE = 100


class Scan(NamedTuple):
    """A window computation over a sequence. Create it with one of the three factory functions below."""

    value: Column
    adds_up: bool = False
    backwards: bool = False


def running_sum(value: Column) -> Scan:
    """Create a scan for the sum up to and including the current row, treating nulls as 0."""
    return Scan(F.coalesce(value, F.lit(0)), adds_up=True)


def previous_non_null(value: Column) -> Scan:
    """Create a scan for the last non-null value before the current row."""
    return Scan(value)


def next_non_null(value: Column) -> Scan:
    """Create a scan for the first non-null value after the current row."""
    return Scan(value, backwards=True)


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per key. The sort order must have no ties within a key."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        skew_threshold: int = LONG_SEQUENCE_ROWS,
    ) -> "Sequences":
        """Create sequences, sliced if a key's row count exceeds ``skew_threshold`` and the mean per partition.

        The input is sampled first, so materialize it if it is expensive to compute.
        """
        num_partitions = get_shuffle_partitions(df)
        fraction = min(_SAMPLES_PER_LONG_SEQUENCE / skew_threshold, 1.0)
        sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        max_count, total_count = sample_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        if not total_count or max_count <= max(
            skew_threshold * fraction, total_count / num_partitions
        ):
            return cls(df, keys, order_by, sliced=False)
        partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
        # Range bounds come from a sample, so slice ids are only stable once materialized.
        slices = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        # A key that spans slices is the first key of some slice, so one candidate per slice is enough.
        first_keys = slices.groupBy(_SLICE).agg(F.min(F.struct(*keys)).alias("first"))
        boundary_keys = materialize(
            first_keys.select(
                "first.*", F.lit(True).alias(_AT_SLICE_BOUNDARY)
            ).distinct()
        )
        return cls(
            null_safe_join(slices, F.broadcast(boundary_keys), keys, "left"),
            keys,
            order_by,
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all scan results so far, without the internal slice columns."""
        return self._rows.drop(_SLICE, _AT_SLICE_BOUNDARY)

    def derive(self, **columns: Column) -> "Sequences":
        """Add derived columns between scans."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: Scan) -> "Sequences":
        """Add a column for each scan."""
        partition_keys = (
            [_SLICE, _AT_SLICE_BOUNDARY, *self.keys] if self.sliced else self.keys
        )
        columns = {
            name: _accumulate(
                scan,
                _build_window(partition_keys, self.order, scan),
                include_row=scan.adds_up,
            )
            for name, scan in scans.items()
        }
        df = self._rows.withColumns(columns)
        if self.sliced:
            df = null_safe_join(
                df,
                F.broadcast(self._carried_over(partition_keys, scans)),
                partition_keys,
                "left",
            )
            for name, scan in scans.items():
                partial = F.col(name)
                carry = F.col("_carried")[name]
                combined = (
                    partial + F.zeroifnull(carry)
                    if scan.adds_up
                    else F.coalesce(partial, carry)
                )
                df = df.withColumn(name, combined)
        return replace(self, _rows=df.drop("_carried"))

    def _carried_over(
        self, partition_keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """Compute each slice's carry-over from a key's other slices, in at most two rows per slice."""
        summary_exprs = [
            self._summary(scan).alias(name) for name, scan in scans.items()
        ]
        carry_exprs = []
        for name, scan in scans.items():
            cross_slice_window = _build_window(self.keys, [_SLICE], scan)
            carry_exprs.append(
                _accumulate(scan._replace(value=F.col(name)), cross_slice_window).alias(
                    name
                )
            )
        summaries = (
            self._rows.filter(_AT_SLICE_BOUNDARY)
            .groupBy(*partition_keys)
            .agg(*summary_exprs)
        )
        return summaries.select(
            *partition_keys, F.struct(*carry_exprs).alias("_carried")
        )

    def _summary(self, scan: Scan) -> Column:
        if scan.adds_up:
            return F.sum(scan.value)
        agg_fn = F.min_by if scan.backwards else F.max_by
        return agg_fn(scan.value, F.when(scan.value.isNotNull(), F.struct(*self.order)))


def _build_window(
    partition_keys: Sequence[str], order_by: Sequence[str], scan: Scan
) -> WindowSpec:
    """Build a scan's window. Lookahead sorts descending, as unbounded following frames take quadratic time."""
    return Window.partitionBy(*partition_keys).orderBy(
        *map(F.desc if scan.backwards else F.asc, order_by)
    )


def _accumulate(scan: Scan, window: WindowSpec, include_row: bool = False) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
    return (
        F.sum(scan.value) if scan.adds_up else F.last(scan.value, ignorenulls=True)
    ).over(frame)
