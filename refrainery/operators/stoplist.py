"""Removal of stop words and stop phrases."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, get_shuffle_partitions
from refrainery.functions.text import empty_string_array

MAX_INLINE_TERMS = 20_000


@dataclass(frozen=True)
class StopList:
    """Lowercased, untrimmed terms to filter out of lowercased text.

    A typical list is inlined in the query plan as a hash set, so filtering needs no shuffle.
    A larger list is kept as a DataFrame in ``table`` and applied with a join.
    """

    terms: frozenset[str] = frozenset()
    table: DataFrame | None = None

    @classmethod
    def of(cls, terms: Iterable[str]) -> StopList:
        return cls(frozenset(term.lower() for term in terms))

    @classmethod
    def from_table(
        cls, stopwords: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
    ) -> StopList:
        """Build a stop list from a table's ``term`` column, collecting at most ``max_inline_terms`` + 1 rows."""
        table = stopwords.select(F.lower("term").alias("_term")).dropna().distinct()
        rows = table.take(max_inline_terms + 1)
        return (
            cls(frozenset(term for (term,) in rows))
            if len(rows) <= max_inline_terms
            else cls(table=table)
        )

    def mark(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, indicating whether ``column`` exactly matches a stop term."""
        if self.table is None:
            return df.withColumn(
                output_col, F.expr(_build_in_predicate(f"`{column}`", self.terms))
            )
        joined = df.join(self.table, F.col(column) == F.col("_term"), "left")
        return joined.withColumn(output_col, F.col("_term").isNotNull()).drop("_term")

    def drop_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Remove the rows whose ``column`` exactly matches a stop term."""
        return (
            self.mark(df, column, "_listed").filter(~F.col("_listed")).drop("_listed")
        )

    def drop_items(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stop terms from the array ``column``, preserving order and duplicates among the remaining items."""
        if self.table is None:
            return df.withColumn(
                column,
                F.expr(
                    f"filter(`{column}`, item -> NOT {_build_in_predicate('item', self.terms)})"
                ),
            )
        indexed = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        items = indexed.select("_row", F.posexplode(column).alias("_position", "_term"))
        non_stop_items = items.join(self.table, "_term", "left_anti")
        if (num_partitions := indexed.rdd.getNumPartitions()) > get_shuffle_partitions(
            df.sparkSession
        ):
            # With the session's fixed shuffle partition count, task size here and downstream would grow with the table.
            indexed = indexed.repartition(num_partitions, "_row")
            non_stop_items = non_stop_items.repartition(num_partitions, "_row")
        ordered_terms = F.sort_array(F.collect_list(F.struct("_position", "_term")))[
            "_term"
        ]
        filtered_arrays = non_stop_items.groupBy("_row").agg(
            ordered_terms.alias("_kept")
        )
        filtered = indexed.join(filtered_arrays, "_row", "left").withColumn(
            column, F.coalesce("_kept", empty_string_array())
        )
        return filtered.select(*df.columns)


def _build_in_predicate(value_expr: str, terms: frozenset[str]) -> str:
    """Build a single SQL ``IN`` predicate for all terms. Terms are encoded as hex literals to avoid escaping."""
    literals = ", ".join(
        f"CAST(X'{term.encode().hex()}' AS STRING)" for term in sorted(terms)
    )
    return f"({value_expr} IN ({literals}))" if terms else "false"
