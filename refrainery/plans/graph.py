"""Jobs that analyze the graph of songs, composers and performers."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, run_concurrently, new_shared_path
from refrainery.operators import credits, similarity
from refrainery.operators.graph import pagerank, traversal
from refrainery.operators.graph.communities import detect_communities
from refrainery.operators.graph.model import (
    Graph,
    build_catalog_edges,
    build_catalog_graph,
    build_catalog_vertices,
)
from refrainery.operators.graph.pagerank import (
    GLOBAL_TOLERANCE,
    PERSONALIZED_TOLERANCE,
    RESET_PROBABILITY,
    SourceNotFoundError,
)
from refrainery.operators.graph.simrank import simrank
from refrainery.operators.relational import exclude_seeds, top_k, anti_join
from refrainery.plans.catalog import delivery
from refrainery.plans.similarity import catalog_signer
from refrainery.sources.folders import output_path, publish, publish_table
from refrainery.sources.reports import write_ranking
from refrainery.sources.store import TableSpec, TableStore
from refrainery.sources.tables import Tables

log = logging.getLogger(__name__)

VERTEX_COLUMNS = ("id", "kind", "label")
RANKS = TableSpec("kind string, label string, rank double", ["kind", "label"])
STORED_RANKS = {
    "ranks": RANKS,
    "earlier_ranks": RANKS,
    "delivery": TableSpec("files bigint, digest bigint", ["digest"]),
}

write_vertex_ranking = partial(
    write_ranking, columns=["id", "rank", "label"], score="rank", key="id"
)


def _build_graph(tables: Tables, link_by: str = "name") -> Graph:
    return build_catalog_graph(tables["songs"], tables["performers"], link_by=link_by)


def _publish_ranking(ranking_df: DataFrame, path: str) -> DataFrame:
    ranking_df = checkpoint(ranking_df)
    publish(ranking_df.sparkSession, path, partial(write_vertex_ranking, ranking_df))
    return ranking_df


def _get_top_composers(
    ranks_df: DataFrame, rank: str, size: int, *by: str
) -> DataFrame:
    """Return the top ``size`` composers per ``by`` group.

    Ranks are compared to 12 decimal places so that floating-point summation order cannot break a tie.
    """
    top_composers_df = top_k(
        ranks_df.filter("kind = 'composer'"), [F.round(rank, 12).desc(), "id"], size, by
    )
    return top_composers_df.select(*by, "place", "id", "label", rank)


def composer_influence(graph: Graph, tolerance: float = GLOBAL_TOLERANCE) -> DataFrame:
    """Return the composer vertices with their global PageRank in ``rank``."""
    return pagerank.pagerank(graph, tolerance).filter("kind = 'composer'")


def closeness(
    graph: Graph,
    kind: str,
    labels: DataFrame,
    tolerance: float = PERSONALIZED_TOLERANCE,
) -> DataFrame:
    """Rank vertices of ``kind`` by personalized PageRank from the first one that matches ``labels``.

    Logs a warning and returns an empty DataFrame if no vertex matches.
    """
    try:
        source = pagerank.find_first_source(graph, kind, labels)
    except SourceNotFoundError as error:
        log.warning("%s, so the ranking is empty", error)
        return graph.vertices.withColumn("rank", F.lit(0.0)).limit(0)
    return pagerank.personalized_pagerank(graph, source, tolerance).filter(
        F.col("kind") == kind
    )


def graph_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign vertex ids to all songs, composers and performers and write the ``vertices`` table."""
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "vertices")
    return publish_table(
        build_catalog_vertices(tables["songs"], tables["performers"]), path
    )


def graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bidirectional edges between each song and the people credited on its title to the ``edges`` table."""
    path = output_path(spark, output_dir, "edges")
    return publish_table(
        build_catalog_edges(_build_graph(Tables(spark, data_dir))), path
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of every song, composer and performer."""
    return (
        _build_graph(Tables(spark, data_dir))
        .degrees()
        .select(*VERTEX_COLUMNS, "out_degree")
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the id range, isolated vertices and edges per vertex kind, to help size a ranking run."""
    return _build_graph(Tables(spark, data_dir)).summary()


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random-walk transition probability of every edge."""
    return build_catalog_edges(
        _build_graph(Tables(spark, data_dir)), probabilities=True
    )


def neighbor_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the incoming transition weights of each vertex. For people, this is their fractional song credit."""
    return (
        _build_graph(Tables(spark, data_dir))
        .neighbor_sums()
        .select(*VERTEX_COLUMNS, "msg_sum")
    )


def rank_composers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = GLOBAL_TOLERANCE,
    link_by: str = "name",
) -> DataFrame:
    """Rank composers by influence (global PageRank) and write a text report to ``rank_composers``."""
    path = output_path(spark, output_dir, "rank_composers")
    ranking_df = composer_influence(
        _build_graph(Tables(spark, data_dir), link_by), tolerance
    )
    return _publish_ranking(ranking_df.select("id", "label", "rank"), path)


def related_composers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = PERSONALIZED_TOLERANCE,
    link_by: str = "name",
) -> DataFrame:
    """Rank composers by personalized PageRank from the first anchor composer.

    Writes a text report to ``related_composers``.
    """
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "related_composers")
    ranking_df = closeness(
        _build_graph(tables, link_by),
        "composer",
        tables.anchor_labels("composer"),
        tolerance,
    )
    return _publish_ranking(ranking_df.select("id", "label", "rank"), path)


def related_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = PERSONALIZED_TOLERANCE,
    link_by: str = "name",
) -> DataFrame:
    """Rank songs by personalized PageRank from the first song with an anchor title.

    Writes a text report to ``related_songs``.
    """
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "related_songs")
    ranking_df = closeness(
        _build_graph(tables, link_by), "song", tables.anchor_labels("song"), tolerance
    )
    return _publish_ranking(ranking_df.select("id", "song_id", "label", "rank"), path)


def power_pagerank(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.0001,
    reset: float = RESET_PROBABILITY,
    max_steps: int | None = None,
) -> DataFrame:
    """Compute PageRank for all songs, composers and performers using standard power iteration."""
    return pagerank.power_pagerank(
        _build_graph(Tables(spark, data_dir)), tolerance, reset, max_steps
    ).select(*VERTEX_COLUMNS, "rank")


def seed_set_pagerank(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001, size: int = 10
) -> DataFrame:
    """Return the top composers by personalized PageRank, using all anchor composers as a single seed set."""
    tables = Tables(spark, data_dir)
    graph = _build_graph(tables)
    sources_df = graph.labelled("composer", tables.anchor_labels("composer"))
    return _get_top_composers(
        pagerank.power_pagerank(graph, tolerance, sources=sources_df), "rank", size
    )


def parallel_personalized_pagerank(
    spark: SparkSession, data_dir: str, steps: int = 5, size: int = 10
) -> DataFrame:
    """Return the top composers by mean personalized PageRank, running ``steps`` iterations per anchor composer."""
    tables = Tables(spark, data_dir)
    graph = _build_graph(tables)
    sources_df = graph.labelled("composer", tables.anchor_labels("composer"))
    return _get_top_composers(
        pagerank.mean_personalized_pagerank(graph, sources_df, steps), "mean_rank", size
    )


def genre_graph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on a graph that includes genres as a fourth vertex kind."""
    graph = build_catalog_graph(**Tables(spark, data_dir).catalog())
    return pagerank.pagerank(Graph(graph.degrees(), graph.network)).select(
        *VERTEX_COLUMNS, "out_degree", "rank"
    )


def credit_graph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on a graph linked by song id, so songs with the same title do not share credits."""
    tables = Tables(spark, data_dir)
    graph = build_catalog_graph(
        tables["songs"], tables["performers"], link_by="song_id"
    )
    return pagerank.pagerank(graph).select("kind", "song_id", "label", "rank")


def rank_composers_by_genre(
    spark: SparkSession, data_dir: str, steps: int = 20, size: int = 50
) -> DataFrame:
    """Rank composers within each of the largest genres by personalized PageRank seeded with the genre's songs."""
    tables = Tables(spark, data_dir)
    graph = _build_graph(tables)
    song_genres_df = (
        tables["genres"]
        .join(F.broadcast(credits.get_top_genres(tables["genres"])), "genre")
        .distinct()
    )
    sources_df = (
        graph.of_kind("song")
        .join(song_genres_df, "song_id")
        .selectExpr("genre AS walk", "node")
    )
    ranks_df = pagerank.batch_personalized_pagerank(
        graph, sources_df, steps
    ).withColumnRenamed("walk", "genre")
    return _get_top_composers(
        graph.vertices.join(ranks_df, "node"), "rank", size, "genre"
    )


def related_composers_for_all(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the top related composers for each composer by personalized PageRank, excluding self-matches."""
    related_df = pagerank.find_top_related_by_kind(
        _build_graph(Tables(spark, data_dir)), "composer", size
    )
    return related_df.withColumnRenamed("label", "artist")


def pagerank_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored ranks for an incoming batch and return each composer's old and new rank.

    Ranks are keyed by kind and label because vertex ids change between batches. PageRank is warm-started from
    the stored ranks, which are replaced only after it finishes. The same commit saves the previous ranks
    and a digest of the batch, so a rerun with that batch is idempotent and returns the same rows.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir or new_shared_path(spark), STORED_RANKS)
    file_hashes_df = (
        tables["record_files"].select(F.xxhash64("*").alias("hash")).distinct()
    )
    batch_digest_df = checkpoint(
        file_hashes_df.agg(
            F.count("*").alias("files"), F.bit_xor("hash").alias("digest")
        )
    )

    def load_or_compute_ranks() -> DataFrame:
        if not store.has("ranks"):
            store.replace(
                {
                    "ranks": pagerank.warm_start_pagerank(_build_graph(tables)).filter(
                        "id = node"
                    )
                }
            )
        return store.read("ranks")

    def build_merged_graph() -> Graph:
        incoming_tables = delivery(tables)
        unchanged_tables = {
            name: anti_join(tables[name], incoming_tables["songs"], ["song_id"])
            for name in ("songs", "performers")
        }
        return build_catalog_graph(
            **{
                name: df.union(incoming_tables[name])
                for name, df in unchanged_tables.items()
            }
        )

    if store.read("delivery").first() != batch_digest_df.first():
        old_ranks_df, graph = run_concurrently(
            spark, load_or_compute_ranks, build_merged_graph
        )
        new_ranks_df = pagerank.warm_start_pagerank(graph, old_ranks_df).filter(
            "id = node"
        )
        store.replace(
            {
                "ranks": new_ranks_df,
                "earlier_ranks": old_ranks_df,
                "delivery": batch_digest_df,
            }
        )
    before_df, after_df = (
        ranks_df.filter("kind = 'composer' AND label IS NOT NULL").selectExpr(
            "label AS artist", f"rank AS {name}"
        )
        for ranks_df, name in (
            (store.read("earlier_ranks"), "old_rank"),
            (store.read("ranks"), "new_rank"),
        )
    )
    return before_df.join(after_df, "artist", "full")


def simrank_composers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score composers by SimRank similarity to the first anchor composer.

    Two composers are similar if similar people are credited on their songs.
    """
    tables = Tables(spark, data_dir)
    graph = _build_graph(tables)
    try:
        scores_df = simrank(
            graph,
            pagerank.find_first_source(
                graph, "composer", tables.anchor_labels("composer")
            ),
        )
    except SourceNotFoundError as error:
        log.warning("%s, so there are no scores", error)
        scores_df = graph.vertices.withColumn("score", F.lit(0.0)).limit(0)
    return scores_df.filter("kind = 'composer'").select("id", "label", "score")


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph."""
    components_df = traversal.connected_components(
        _build_graph(Tables(spark, data_dir))
    )
    return components_df.select(*VERTEX_COLUMNS, "component", "component_size")


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected songs and people."""
    return detect_communities(_build_graph(Tables(spark, data_dir))).select(
        *VERTEX_COLUMNS, "community", "community_size"
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance in hops from each song or person to the nearest anchor composer."""
    tables = Tables(spark, data_dir)
    graph = _build_graph(tables)
    sources_df = graph.labelled("composer", tables.anchor_labels("composer"))
    return traversal.compute_shortest_distances(graph, sources_df).select(
        *VERTEX_COLUMNS, "hops", "source_id"
    )


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for untagged songs by propagating known genres through shared composers and performers."""
    tables = Tables(spark, data_dir)
    return traversal.propagate_genres(_build_graph(tables), tables["genres"])


def hybrid_song_recommendations(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Recommend songs for the anchor titles by blending lyric similarity with personalized PageRank."""
    tables = Tables(spark, data_dir)
    songs_df = tables["songs"]
    titles_df = tables.anchor_labels("song")

    def compute_lyric_scores() -> DataFrame:
        scores_df = similarity.similar_songs(
            songs_df, titles_df, catalog_signer(tables)
        )
        return checkpoint(scores_df.selectExpr("song_id", "jaccard AS lyric_score"))

    def compute_graph_scores() -> DataFrame:
        return closeness(_build_graph(tables), "song", titles_df).selectExpr(
            "song_id", "rank AS graph_score"
        )

    candidates_df = exclude_seeds(songs_df.select("song_id", "name"), "name", titles_df)
    return similarity.blend_scores(
        candidates_df,
        run_concurrently(spark, compute_lyric_scores, compute_graph_scores),
        size,
    )
