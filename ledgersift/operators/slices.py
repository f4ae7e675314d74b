"""Ordered window operations per key that split skewed keys across tasks.

A window partitioned by account sends all rows of the largest account to a single task. Here a skewed
key is range-partitioned, at sampled quantiles of its sort order, into consecutive *slices* of about equal
size. Windows run per slice and are then combined with aggregates from the other slices. The boundaries only
balance the load: results are exact wherever they fall. A key of ordinary size is a single slice, and if no
key is skewed, the plan is just a plain window.

Rows with a null key belong to no group. They are distributed evenly and get null for every group aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.config import Tuning
from ledgersift.functions.columns import derive, named, union_all
from ledgersift.session import estimated_bytes, parallelism
from ledgersift.sources.scratch import materialise

SLICE_COLUMN = "_slice"
# The value of the first order column where a row's slice and the next one begin; null at either end of the key.
SLICE_START = "_slice_start"
NEXT_SLICE_START = "_next_slice_start"

# Slices grow beyond their target size rather than exceed this count. That bounds every table that is
# broadcast here, as each has one row per slice or per skewed key.
MAX_SLICES = 250_000
SLICES_PER_CORE = 8
SAMPLES_PER_SLICE = 128
# Every slice except a key's last holds at least this many rows, regardless of configuration.
MIN_SLICE_ROWS = 8
# Distinct rows rarely compress below this size, so a table with a small enough byte size need not be counted.
MIN_BYTES_PER_ROW = 8

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(partition_by: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"


@dataclass(frozen=True)
class SliceBoundaries:
    """The boundaries at which skewed keys are split into slices. Falsy if no key is split.

    ``order`` must uniquely identify a row within its key. ``points`` has one row per skewed key, with the sorted
    array ``_cuts`` of the positions at which its second, third, ... slice begins; ``most`` is the
    length of the longest such array.
    """

    keys: Sequence[str]
    order: Sequence[str]
    points: DataFrame | None = None
    most: int = 0

    def __bool__(self) -> bool:
        return self.most > 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
    ) -> SliceBoundaries:
        """Estimate slice boundaries by sampling. ``df`` is scanned up to twice and may contain duplicate rows.

        Unless the ``size`` of a slice is given, it is chosen to keep all cores busy.
        """
        spark = df.sparkSession
        no_boundaries = cls(keys, order_by)
        max_rows = size or Tuning.MAX_SLICE_ROWS.of(spark)
        min_rows = max(
            size or min(Tuning.MIN_SLICE_ROWS.of(spark), max_rows), MIN_SLICE_ROWS
        )
        if estimated_bytes(df) <= min_rows * MIN_BYTES_PER_ROW:
            return no_boundaries

        fraction = min(SAMPLES_PER_SLICE / min_rows, 1.0)
        key_counts = (
            df.selectExpr(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(*named(n=f"count(*) / {fraction}"))
        )
        total_rows, max_key_rows = (
            int(n or 0)
            for n in key_counts.selectExpr(
                "sum(n)", f"max(IF({no_boundaries.has_key}, n, 0))"
            ).first()
        )
        balanced_rows = total_rows // (SLICES_PER_CORE * parallelism(spark))
        slice_rows = max(
            min(balanced_rows, max_rows), min_rows, total_rows // MAX_SLICES
        )
        if max_key_rows <= slice_rows:
            return no_boundaries

        stride = max(slice_rows // SAMPLES_PER_SLICE, 1)
        boundaries_df = (
            df.where(
                f"{no_boundaries.has_key} AND pmod(xxhash64({', '.join(order_by)}), {stride}) = 0"
            )
            .selectExpr(*keys, *order_by)
            .distinct()
            .withColumn("_place", F.expr(f"row_number() {over(keys, order_by)} - 1"))
            .where(f"_place > 0 AND _place % {slice_rows // stride} = 0")
            .groupBy(*keys)
            .agg(
                *named(_cuts=f"sort_array(collect_list(struct({', '.join(order_by)})))")
            )
        )
        boundaries_table = boundaries_df.toArrow()
        if boundaries_table.num_rows == 0:
            return no_boundaries
        return cls(
            keys,
            order_by,
            spark.createDataFrame(boundaries_table, boundaries_df.schema),
            max(map(len, boundaries_table["_cuts"])),
        )

    @property
    def has_key(self) -> str:
        return " AND ".join(f"{key} IS NOT NULL" for key in self.keys)

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice."""
        return [SLICE_COLUMN, *self.keys]

    def assign(
        self,
        df: DataFrame,
        position: Mapping[str, str] | None = None,
        name: str = SLICE_COLUMN,
    ) -> DataFrame:
        """Add each row's slice id, using any expressions in ``position`` in place of the order columns."""
        if not self:
            return derive(df, **{name: self._row_slice("0")})
        return derive(
            self._search(df, position or {}), **{name: self._row_slice("_number")}
        ).drop("_number", "_cuts")

    def assign_with_edges(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but also add the start of the row's slice and of the next. Requires non-empty boundaries."""
        first_column = self.order[0]
        bounds = {
            SLICE_START: f"get(_cuts, _number - 1).{first_column}",
            NEXT_SLICE_START: f"get(_cuts, _number).{first_column}",
        }
        return derive(
            self._search(df, {}), **{SLICE_COLUMN: self._row_slice("_number")}, **bounds
        ).drop("_number", "_cuts")

    def to_every_slice(self, df: DataFrame, name: str = SLICE_COLUMN) -> DataFrame:
        """Replicate each row to every slice of its key."""
        value_columns = [
            f"`{column}`" for column in df.columns if column not in self.keys
        ]
        df, last_index = (
            (self._with_points(df), "coalesce(array_size(_cuts), 0)")
            if self
            else (df, "0")
        )
        # The keys pass through the generator, so a join cannot push null checks on them down into ``df``. That
        # would prevent Spark from reusing any shuffle that ``df`` shares with the other side.
        replicas = f"transform(sequence(0, {last_index}), _n -> struct({', '.join(self.keys)}, {self._slice('_n')} AS {name}))"
        return df.selectExpr(*value_columns, f"inline({replicas})")

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of skewed keys and all other rows."""
        skewed_keys = F.broadcast(self.points.drop("_cuts"))
        return df.join(skewed_keys, list(self.keys), "left_semi"), df.join(
            skewed_keys, list(self.keys), "left_anti"
        )

    def _with_points(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.points), list(self.keys), "left")

    def _search(self, df: DataFrame, position: Mapping[str, str]) -> DataFrame:
        """Count the boundaries at or before each row by binary search, unrolled to stay in whole-stage codegen."""
        fields = ", ".join(
            f"{position.get(column, column)} AS {column}" for column in self.order
        )
        df = derive(self._with_points(df), _at=f"struct({fields})", _number="0")
        for bit in reversed(range(self.most.bit_length())):
            probe = f"_number + {1 << bit}"
            df = derive(
                df, _number=f"IF(get(_cuts, {probe} - 1) <= _at, {probe}, _number)"
            )
        # The generator blocks predicate pushdown. A pushed filter would inline the steps and triple in size with each.
        return derive(df.drop("_at"), _number="explode(array(_number))")

    def _slice(self, slice_index: str) -> str:
        """Build a slice id, consecutive within a key. The key's hash is the prefix, so sorts rarely compare strings."""
        return f"shiftleft(BIGINT(hash({', '.join(self.keys)})), 31) + {slice_index}"

    def _row_slice(self, slice_index: str) -> str:
        return f"IF({self.has_key}, {self._slice(slice_index)}, xxhash64({', '.join(self.order)}))"


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with slice ids assigned. Each method adds columns to ``rows``; all share one shuffle by slice.

    ``base`` holds the rows before any window is applied, and ``cut_rows`` the subset with skewed keys.
    Cross-slice aggregates are computed from that subset, so expressions may only use the columns of ``base``.
    """

    cuts: SliceBoundaries
    base: DataFrame
    cut_rows: DataFrame | None
    rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, boundaries: SliceBoundaries, store_cut_rows: bool = False
    ) -> SlicedFrame:
        """Slice ``df``. Materialising the rows of skewed keys pays off if several cross-slice aggregates follow."""
        if not boundaries:
            base = boundaries.assign(df)
            return cls(boundaries, base, None, base)
        skewed_df, regular_df = boundaries.separate(df)
        base = boundaries.assign_with_edges(df)
        sliced_skewed_df = boundaries.assign_with_edges(skewed_df)
        if store_cut_rows:
            sliced_skewed_df = materialise(sliced_skewed_df, "large-keys")
            base = union_all(
                SliceBoundaries(boundaries.keys, boundaries.order).assign(regular_df),
                sliced_skewed_df,
            )
        return cls(boundaries, base, sliced_skewed_df, base)

    def derive(self, **expressions: str) -> SlicedFrame:
        return replace(self, rows=derive(self.rows, **expressions))

    def attach(self, lookup_df: DataFrame) -> SlicedFrame:
        """Left-join a table that has one row per key, salting the join with the slice id."""
        return replace(
            self,
            rows=self.rows.join(
                self.cuts.to_every_slice(lookup_df), self.cuts.partition, "left"
            ),
        )

    def with_totals(self, **aggregates: str) -> SlicedFrame:
        """Add aggregates over all rows of the key. Each must have a fixed-size aggregation buffer, like ``avg``."""
        boundaries = self.cuts
        window = over(boundaries.partition, boundaries.order, UNBOUNDED_FRAME)
        per_slice = self.derive(
            **{
                name: f"IF({boundaries.has_key}, {sql} {window}, NULL)"
                for name, sql in aggregates.items()
            }
        )
        if not boundaries:
            return per_slice
        cross_slice_exprs = {f"_all{name}": sql for name, sql in aggregates.items()}
        totals = F.broadcast(
            self.cut_rows.groupBy(*boundaries.keys).agg(*named(**cross_slice_exprs))
        )
        merged_exprs = {name: f"coalesce(_all{name}, {name})" for name in aggregates}
        return replace(
            self,
            rows=derive(
                per_slice.rows.join(totals, list(boundaries.keys), "left"),
                **merged_exprs,
            ).drop(*cross_slice_exprs),
        )

    def with_running_sums(
        self, within: Sequence[str] = (), **values: str
    ) -> SlicedFrame:
        """Add ``<name>_before``, the sum over the key's preceding rows, and ``<name>_total``, over all its rows.

        With ``within``, the sums are further partitioned by those columns.
        """
        boundaries = self.cuts
        partition_keys = [*boundaries.partition, *within]
        in_group = " AND ".join(
            [boundaries.has_key, *(f"{column} IS NOT NULL" for column in within)]
        )
        frames = {"before": PRECEDING_FRAME, "total": UNBOUNDED_FRAME}
        per_slice_exprs = {
            f"{name}_{suffix}": f"IF({in_group}, coalesce(sum({value}) {over(partition_keys, boundaries.order, frame)}, 0), NULL)"
            for name, value in values.items()
            for suffix, frame in frames.items()
        }
        df = derive(self.rows, **per_slice_exprs)
        if not boundaries:
            return replace(self, rows=df)

        cross_slice_exprs = {
            f"_{name}_{suffix}": f"sum(sum({value})) {over([*boundaries.keys, *within], [SLICE_COLUMN], frame)}"
            for name, value in values.items()
            for suffix, frame in frames.items()
        }
        cross_slice_sums = self.cut_rows.groupBy(partition_keys).agg(
            *named(**cross_slice_exprs)
        )
        merged_df = derive(
            df.join(
                cross_slice_sums if within else F.broadcast(cross_slice_sums),
                partition_keys,
                "left",
            ),
            **{
                f"{name}_before": f"{name}_before + coalesce(_{name}_before, 0)"
                for name in values
            },
            **{
                f"{name}_total": f"coalesce(_{name}_total, {name}_total)"
                for name in values
            },
        )
        return replace(self, rows=merged_df.drop(*cross_slice_exprs))

    def result(self) -> DataFrame:
        """Return the rows without temporary columns, whose names begin with an underscore."""
        return self.rows.drop(
            *(column for column in self.rows.columns if column.startswith("_"))
        )


def slice_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedFrame:
    """Estimate boundaries and assign slices for ``df``, which should be cheap to scan."""
    return SlicedFrame.of(df, SliceBoundaries.measure(df, keys, order_by))
