"""Lossless prefix filtering, to cluster similar sets without an all-pairs join (after Xiao, Wang, Lin and Yu, 2008).

Texts based on one template share many terms, even if no pair reaches the threshold. Here each set's terms are
ordered by ascending frequency. The overlap of two sets is bounded by the shorter suffix starting at their first
shared term, so a text with enough unique terms generates no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrainery.execution import materialize

# Candidate pairs are enumerated for terms that occur in at most this many prefixes.
RARE_TERM_THRESHOLD = 16
SIZE_FILTER = "size <= other_room AND other_size <= room"

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index of prefix terms, materialized as ``entries`` (node, term, size, room, holders).

    ``room`` is the maximum size of a match whose first shared term is ``term``; ``holders`` counts the term's entries.
    """

    entries: DataFrame
    store: Store

    @classmethod
    def of(
        cls, sets: DataFrame, threshold_pct: int, store: Store = materialize
    ) -> PrefixIndex:
        """Build an index from ``sets`` (node, terms) for a Jaccard threshold of ``threshold_pct`` percent."""
        sets = sets.toDF("node", "terms")
        node_terms = sets.select(
            "node",
            F.size("terms").alias("size"),
            F.explode_outer("terms").alias("term"),
        )
        # Terms unique to one set sort first and cannot match, so they can be dropped.
        shared_terms = node_terms.join(
            store(node_terms.groupBy("term").count().filter("count > 1")), "term"
        )
        suffix_length = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("count"), "term"))
            .cast("bigint")
        )
        prefix = shared_terms.withColumn("left", suffix_length).filter(
            f"100 * left >= {threshold_pct}L * size"
        )
        max_match_size = (
            f"({100 + threshold_pct} * left) div {threshold_pct} - size AS room"
        )
        prefix = store(prefix.selectExpr("node", "term", "size", max_match_size))
        term_stats = prefix.groupBy("term").agg(
            F.count("*").alias("holders"), *_size_bound_aggregates()
        )
        filtered = prefix.join(
            term_stats.filter("holders > 1").hint("rebalance"), "term"
        ).filter(SIZE_FILTER)
        return cls(store(filtered.drop("other_size", "other_room")), store)

    def likeliest_partners(self) -> DataFrame:
        """Return pairs (a, b) linking each set with a frequent term to the candidate with the least unique content.

        That is the base template or the original of many copies, which matches any set that can match via the term.
        """
        frequent = self.entries.filter(F.col("holders") > RARE_TERM_THRESHOLD)
        best = F.max(
            F.expr(
                "struct(room - size AS play, node AS b, size AS other_size, room AS other_room)"
            )
        )
        candidates = frequent.join(
            frequent.groupBy("term").agg(best.alias("best")).hint("rebalance"), "term"
        )
        candidates = candidates.select("node", "size", "room", "best.*").filter(
            f"node != b AND {SIZE_FILTER}"
        )
        return candidates.groupBy(F.col("node").alias("a")).agg(
            F.max(F.struct("play", "b"))["b"].alias("b")
        )

    def rare_pairs(self, components: DataFrame) -> DataFrame:
        """Return size-compatible pairs (a, b) that share a rare term across ``components`` (node, component)."""
        rare = self.entries.filter(F.col("holders") <= RARE_TERM_THRESHOLD).join(
            components, "node"
        )
        postings = rare.groupBy("term").agg(
            F.collect_list(F.struct("node", "component", "size", "room")).alias("all")
        )
        cross_component = postings.filter(
            "array_min(all.component) != array_max(all.component)"
        )
        pairs = cross_component.select("all", F.inline("all")).selectExpr(
            "*", "inline(all) AS (b, other, other_size, other_room)"
        )
        return (
            pairs.filter(f"component < other AND {SIZE_FILTER}")
            .selectExpr("node AS a", "b")
            .distinct()
        )

    def undecided(self, components: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return two ``node`` tables whose cross product covers all remaining edges that could merge ``components``.

        The first holds nodes outside a frequent term's largest component; the second holds all their candidate matches.
        """
        frequent = self.store(
            self.entries.filter(F.col("holders") > RARE_TERM_THRESHOLD).join(
                components, "node"
            )
        )
        counts = frequent.groupBy("term", "component").count()
        largest = counts.groupBy("term").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        unresolved = self.store(
            frequent.join(largest.hint("rebalance"), ["term", "component"], "left_anti")
        )
        candidates = frequent.join(
            unresolved.groupBy("term").agg(*_size_bound_aggregates()).hint("rebalance"),
            "term",
        ).filter(SIZE_FILTER)
        return (
            unresolved.select("node").distinct(),
            candidates.select("node").distinct(),
        )


def _size_bound_aggregates() -> list[Column]:
    """Return aggregates for the most permissive size-filter bounds in a group of entries."""
    return [F.min("size").alias("other_size"), F.max("room").alias("other_room")]
