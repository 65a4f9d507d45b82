"""Deduplicate the catalogue entries of songs that were listed twice or as a remix.

Entries are blocked by canonical title and composer (``family``), but a generic name can make a block large.
Identical lyrics are deduplicated, and an exact prefix filter selects candidates from the rest, so no match is missed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    materialize,
    estimate_table_bytes,
)
from refrainery.functions.text import canonical_title, has_words, empty_string_array
from refrainery.operators.graph.model import Graph
from refrainery.operators.graph.traversal import connected_components
from refrainery.operators.near_copies import (
    pairs_above,
    pairs_within_families,
    with_terms,
)
from refrainery.operators.prefix_filter import PrefixIndex
from refrainery.operators.records import CREDIT_COLUMNS
from refrainery.operators.relational import symmetrize_pairs, filter_not_null, top_k

THRESHOLD = 0.8


def resolve_canonical_ids(songs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Map each ``song_id`` to its canonical id (``kept_id``), the smallest in its cluster of transitive matches.

    Two entries match if they have the same non-empty canonical title and the same non-null composer, and their lyrics
    have a Jaccard similarity of at least ``threshold`` over unigrams and bigrams. Entries without words never match.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("the threshold must be from 0.01 to 1")
    eligible_songs = (
        filter_not_null(songs, "artist")
        .withColumn("title", canonical_title("name"))
        .filter("title != ''")
    )
    blocking_key = F.sha2(F.to_json(F.struct("title", "artist")), 256).alias("family")
    # Most blocks are singletons, which can be pruned by key without reading any lyrics.
    candidates = eligible_songs.select("song_id", blocking_key, "lyric").withColumn(
        "key", F.xxhash64("family")
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        candidates.groupBy("key").count().filter("count > 1"),
        size=estimate_table_bytes(),
    )
    candidates = candidates.join(
        broadcast_if_small(duplicate_keys, metrics["size"]), "key", "left_semi"
    ).drop("key")
    entries = with_terms(materialize(candidates.filter(has_words("lyric"))))
    # Hash each term with its blocking key so that terms are not shared across blocks.
    entries = entries.withColumn(
        "terms", F.transform("terms", lambda term: F.xxhash64("family", term))
    )
    entries = materialize(
        entries.withColumn(
            "lyric", F.struct("family", F.xxhash64("terms").alias("digest"))
        )
    )
    distinct_lyrics = materialize(
        top_k(entries, ["song_id"], 1, by=["lyric"]).drop("place")
    )
    candidate_blocks = distinct_lyrics.groupBy("family").count().filter("count > 1")
    clusters = _cluster_matching_lyrics(
        materialize(
            distinct_lyrics.join(
                candidate_blocks.hint("rebalance"), "family", "left_semi"
            )
        ),
        threshold,
    )
    canonical_ids = distinct_lyrics.join(
        clusters.toDF("song_id", "kept_id"), "song_id", "left"
    )
    canonical_ids = canonical_ids.select(
        "lyric", F.coalesce("kept_id", "song_id").alias("kept_id")
    )
    resolved = songs.join(
        entries.join(canonical_ids, "lyric").select("song_id", "kept_id"),
        "song_id",
        "left",
    )
    return resolved.select("song_id", F.coalesce("kept_id", "song_id").alias("kept_id"))


def _cluster_matching_lyrics(lyrics: DataFrame, threshold: float) -> DataFrame:
    """Cluster the distinct ``lyrics`` and return (node, component) rows.

    The most likely pairs are compared first, which connects large groups of near-duplicates early.
    """

    def find_components(pairs: DataFrame) -> DataFrame:
        edges = symmetrize_pairs(
            pairs.selectExpr("song_id AS src", "other_id AS dst"), ("src", "dst")
        )
        graph = Graph.from_edges(
            lyrics.selectExpr("song_id AS id", "'' AS label"), edges
        )
        return materialize(
            connected_components(graph).selectExpr("id AS node", "component")
        )

    prefix_index = PrefixIndex.of(
        lyrics.select("song_id", "terms"), math.floor(100 * threshold)
    )
    matches = materialize(
        pairs_above(prefix_index.likeliest_partners(), lyrics, threshold)
    )
    initial_components = (
        lyrics.selectExpr("song_id AS node", "song_id AS component")
        if matches.isEmpty()
        else find_components(matches)
    )
    left_candidates, right_candidates = (
        lyrics.join(side.toDF("song_id"), "song_id", "left_semi")
        for side in prefix_index.undecided(initial_components)
    )
    matches = matches.union(
        pairs_above(prefix_index.rare_pairs(initial_components), lyrics, threshold)
    )
    return find_components(
        matches.union(
            pairs_within_families(
                materialize(left_candidates), materialize(right_candidates), threshold
            )
        )
    )


def build_merged_tables(
    id_mapping: DataFrame, songs: DataFrame, performers: DataFrame, genres: DataFrame
) -> dict[str, DataFrame]:
    """Build the deduplicated catalogue: each canonical song with the distinct non-null credits of all its entries."""
    tables = {
        "songs": songs.join(
            id_mapping.filter("song_id = kept_id"), "song_id", "left_semi"
        )
    }
    for credits, (table_name, value_column) in zip(
        (performers, genres), CREDIT_COLUMNS.items()
    ):
        tables[table_name] = (
            filter_not_null(credits)
            .join(id_mapping, "song_id")
            .selectExpr("kept_id AS song_id", value_column)
            .distinct()
        )
    return tables


def build_merged_entries(
    id_mapping: DataFrame, songs: DataFrame, performers: DataFrame, genres: DataFrame
) -> DataFrame:
    """Add sorted ``member_ids``, ``performers`` and ``genres`` arrays to the songs from ``build_merged_tables``."""
    members = (
        id_mapping.groupBy("kept_id")
        .agg(F.sort_array(F.collect_list("song_id")))
        .toDF("song_id", "member_ids")
    )
    songs = songs.join(members, "song_id")
    for credits, (array_column, value_column) in zip(
        (performers, genres), CREDIT_COLUMNS.items()
    ):
        credit_arrays = credits.groupBy("song_id").agg(
            F.sort_array(F.collect_list(value_column)).alias(array_column)
        )
        songs = songs.join(credit_arrays, "song_id", "left").withColumn(
            array_column, F.coalesce(array_column, empty_string_array())
        )
    return songs
