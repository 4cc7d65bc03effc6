"""Running totals and lead values for groups of any size.

A window partitioned by key sorts each group in a single task. Instead, rows are range-partitioned
by the key and order columns into slices of roughly equal size, so a large group spans many slices.
Windows are evaluated per slice and then adjusted using one summary row per group and slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunemill.runtime import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique per group."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition and materialize ``df``, since recomputing could change the boundaries."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(partitioned_df), tuple(keys), tuple(order))

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, excluding the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def with_next(self, name: str, value: Column) -> Self:
        """Add column ``name`` with the next row's ``value``, or null for a group's last row."""
        first_values_df = self.sliced.groupBy(*self._part()).agg(
            F.min_by(value, F.struct(*self.order)).alias("_first")
        )
        next_slice_value = (
            F.lead("_first").over(self._across_slices()).alias("_handover")
        )
        is_last = F.lead(F.lit(False), default=True).over(self._within_slice())
        next_value = F.lead(value).over(self._within_slice())
        sliced_df = (
            self.sliced.join(
                first_values_df.select(*self._part(), next_slice_value), self._part()
            )
            .withColumn(name, F.when(is_last, F.col("_handover")).otherwise(next_value))
            .drop("_handover")
        )
        return replace(self, sliced=sliced_df)

    def running_total(
        self, weight: Column, slice_filter: Column | None = None
    ) -> DataFrame:
        """Add each group's exclusive running sum of ``weight`` (``before``) and its ``total``.

        If only a few positions are needed, use ``slice_filter`` to prune slices before sorting. It
        can reference the cumulative weight at a slice's start (``before``) and end (``through``),
        and the group ``total``.
        """
        weights_df = self.sliced.groupBy(*self._part()).agg(
            F.sum(weight).alias("_weight")
        )
        offsets_df = weights_df.withColumns(
            {
                "through": F.sum("_weight").over(self._across_slices()),
                "total": F.sum("_weight").over(Window.partitionBy(*self.keys)),
            }
        ).withColumn("before", F.expr("through - _weight"))
        if slice_filter is not None:
            offsets_df = offsets_df.filter(slice_filter)

        preceding_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_sum = F.col("before") + F.zeroifnull(
            F.sum(weight).over(preceding_window)
        )
        return (
            self.sliced.join(offsets_df.drop("_weight", "through"), self._part())
            .withColumn("before", preceding_sum)
            .drop(_SLICE)
        )

    def _part(self) -> list[str]:
        return [*self.keys, _SLICE]

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._part()).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
