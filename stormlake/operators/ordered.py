"""Skew-resistant window operations, such as the previous value or a running total.

A plain window sends all rows of a key through one task. Here each key is split into blocks along
its sort order. A window over one summary row per block computes the state carried over from earlier
blocks, and the blocks themselves are then processed in parallel.

Each operation shuffles all input columns, so callers should select only those they need first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormlake.functions import named_columns

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def weighted_quantile(value: str, quantile: float) -> str:
    """Return a weighted quantile aggregate for the output of ``OrderedSeries.with_cumulative_weight``."""
    return f"min({value}) FILTER (WHERE weight_so_far / total_weight >= {quantile}D)"


@dataclass(frozen=True)
class OrderedSeries:
    """A series partitioned by non-null ``keys`` and sorted by ``order``, which must have no ties.

    ``block`` is a SQL expression that is non-decreasing in that order, such as the month of a
    timestamp. It bounds the work per task and does not affect the results.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str

    def with_previous(self, df: DataFrame, **values: str) -> DataFrame:
        """Add, for each ``name="SQL"``, its last non-null value among the preceding rows."""
        sort_key = f"({', '.join(self.order)})"
        summary_exprs = {}
        carry_exprs = {}
        output_exprs = {}
        for name, value in values.items():
            summary_exprs[name] = (
                f"max_by({value}, {sort_key}) FILTER (WHERE {value} IS NOT NULL)"
            )
            carry_exprs[f"_{name}"] = (
                f"last({name}, true) OVER {self._over_blocks(_PRECEDING_FRAME)}"
            )
            previous_in_block = (
                f"last({value}, true) OVER {self._over_rows(_PRECEDING_FRAME)}"
            )
            output_exprs[name] = f"coalesce({previous_in_block}, _{name})"
        df = self._blocked(df)
        return self._scan(
            df, self._summarise(df, summary_exprs), carry_exprs, output_exprs
        )

    def with_running_total(self, df: DataFrame, **amounts: str) -> DataFrame:
        """Add, for each ``name="SQL"``, its cumulative sum up to and including the current row."""
        summary_exprs = {}
        carry_exprs = {}
        output_exprs = {}
        for name, amount in amounts.items():
            summary_exprs[name] = f"sum({amount})"
            carry_exprs[f"_{name}"] = (
                f"coalesce(sum({name}) OVER {self._over_blocks(_PRECEDING_FRAME)}, 0)"
            )
            output_exprs[name] = (
                f"_{name} + sum({amount}) OVER {self._over_rows(_CUMULATIVE_FRAME)}"
            )
        df = self._blocked(df)
        return self._scan(
            df, self._summarise(df, summary_exprs), carry_exprs, output_exprs
        )

    def with_cumulative_weight(self, df: DataFrame, weight: str) -> DataFrame:
        """Add ``weight_so_far``, a running total, and ``total_weight``, the sum over the key."""
        carry_exprs = {
            "_before": f"coalesce(sum(weight) OVER {self._over_blocks(_PRECEDING_FRAME)}, 0)",
            "_total": f"sum(weight) OVER {self._over_blocks(_UNBOUNDED_FRAME)}",
        }
        output_exprs = {
            "weight_so_far": f"_before + sum({weight}) OVER {self._over_rows(_CUMULATIVE_FRAME)}",
            "total_weight": "_total",
        }
        df = self._blocked(df)
        summary = self._summarise(df, {"weight": f"sum({weight})"})
        return self._scan(df, summary, carry_exprs, output_exprs)

    def with_trailing(
        self, df: DataFrame, value: str, size: int, name: str
    ) -> DataFrame:
        """Add an array of ``value``, which must be non-null, over up to ``size`` preceding rows, oldest first."""
        trailing_frame = f"ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING"
        descending_order = ", ".join(f"{column} DESC" for column in self.order)
        recency_rank = f"row_number() OVER (PARTITION BY {self._block_key} ORDER BY {descending_order})"
        df = self._blocked(df)
        ranked = df.selectExpr(
            *self.keys, "_block", f"{value} AS value", f"{recency_rank} AS age"
        )
        summary_exprs = {
            "tail": "sort_array(collect_list(struct(age, value)), false).value"
        }
        carry_exprs = {
            "_before": f"flatten(collect_list(tail) OVER {self._over_blocks(trailing_frame)})"
        }
        preceding_values = f"concat(_before, collect_list({value}) OVER {self._over_rows(trailing_frame)})"
        output_exprs = {name: f"reverse(slice(reverse({preceding_values}), 1, {size}))"}
        summary = self._summarise(ranked.filter(f"age <= {size}"), summary_exprs)
        return self._scan(df, summary, carry_exprs, output_exprs)

    def _blocked(self, df: DataFrame) -> DataFrame:
        """Repartition by key and block, so that the summary and the scan share one shuffle.

        Spark reuses an exchange only if its plan is identical for all consumers. The ``inline``
        generator ensures this by blocking filter pushdown and column pruning. The block column must
        be non-nullable for the same reason.
        """
        non_key_columns = ", ".join(
            column for column in df.columns if column not in self.keys
        )
        blocked = df.selectExpr("*", f"coalesce({self.block}, 0) AS _block")
        return blocked.repartition(*self.keys, "_block").selectExpr(
            *self.keys, "_block", f"inline(array(struct({non_key_columns})))"
        )

    def _summarise(self, df: DataFrame, summary_exprs: dict[str, str]) -> DataFrame:
        return df.groupBy(*self.keys, "_block").agg(*named_columns(**summary_exprs))

    def _scan(
        self,
        df: DataFrame,
        summary: DataFrame,
        carry_exprs: dict[str, str],
        output_exprs: dict[str, str],
    ) -> DataFrame:
        carry_over = summary.select(*self.keys, "_block", *named_columns(**carry_exprs))
        result = df.join(carry_over, [*self.keys, "_block"]).select(
            "*", *named_columns(**output_exprs)
        )
        return result.drop("_block", *carry_exprs)

    @property
    def _block_key(self) -> str:
        return ", ".join((*self.keys, "_block"))

    def _over_rows(self, frame: str) -> str:
        return (
            f"(PARTITION BY {self._block_key} ORDER BY {', '.join(self.order)} {frame})"
        )

    def _over_blocks(self, frame: str) -> str:
        return f"(PARTITION BY {', '.join(self.keys)} ORDER BY _block {frame})"
