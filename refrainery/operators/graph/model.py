"""Graph model of the catalogue, with bidirectional edges from songs to composers, performers and optionally genres."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import checkpoint, repartition_full_width
from refrainery.operators.graph.network import Network
from refrainery.operators.relational import (
    symmetrize_pairs,
    add_dense_index,
    select_seeds,
)

# Vertex kinds, in the order in which ids are assigned.
VERTEX_KINDS = ("song", "composer", "performer", "genre")
MISSING_LABEL = "Missing Node"
SONGS_PER_SHARD = 1024


@dataclass(frozen=True)
class Graph:
    """A graph whose ``vertices`` (id, kind, label, song_id) also hold their ``node`` and ``size`` in ``network``."""

    vertices: DataFrame
    network: Network

    @classmethod
    def from_edges(
        cls, vertices: DataFrame, edges: DataFrame, missing_label: str = MISSING_LABEL
    ) -> Graph:
        """Build a directed graph from vertices (id, label, ...) and edges (src, dst).

        Edge endpoints that are not in ``vertices`` are added with the label ``missing_label``.
        """
        arcs = checkpoint(edges.selectExpr("src AS node", "dst", "1L AS weight"))
        endpoints = arcs.select(
            F.explode(F.array("node", "dst")).alias("id")
        ).distinct()
        missing_vertices = endpoints.join(vertices, "id", "left_anti").withColumn(
            "label", F.lit(missing_label)
        )
        all_vertices = checkpoint(
            _assign_singleton_nodes(
                vertices.unionByName(missing_vertices, allowMissingColumns=True)
            )
        )
        return cls(all_vertices, Network.of(arcs, all_vertices))

    def of_kind(self, kind: str) -> DataFrame:
        return self.vertices.filter(F.col("kind") == kind)

    def labelled(self, kind: str, labels: DataFrame) -> DataFrame:
        """Return the vertices of the given kind whose label is in ``labels``."""
        return select_seeds(self.of_kind(kind), "label", labels)

    def degrees(self) -> DataFrame:
        """Return the vertices with their ``out_degree``, which is 0 for isolated vertices."""
        return self.vertices.join(
            self.network.nodes.selectExpr("node", "volume div size AS out_degree"),
            "node",
        )

    def summary(self) -> DataFrame:
        """Return the vertex count, id range, isolated vertex count, out-edge count and maximum degree per kind."""
        return (
            self.degrees()
            .groupBy("kind")
            .agg(
                F.count("*").alias("vertices"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.count_if(F.col("out_degree") == 0).alias("isolated"),
                F.sum("out_degree").alias("edges"),
                F.max("out_degree").alias("max_degree"),
            )
        )

    def neighbor_sums(self, values: DataFrame | None = None) -> DataFrame:
        """Split each vertex's value across its out-edges and sum the incoming messages per vertex (``msg_sum``).

        Vertices without in-edges are omitted. ``values`` has the columns ``id`` and ``value``; by default,
        every vertex has the value 1.
        """
        node_values = self.network.nodes.withColumn("value", F.col("size"))
        if values is not None:
            totals = (
                self.vertices.join(values, "id")
                .groupBy("node")
                .agg(F.sum("value").alias("value"))
            )
            node_values = checkpoint(self.network.nodes.join(totals, "node"))
        message_sums = (
            self.network.arcs.join(node_values, "node")
            .groupBy("dst")
            .agg(F.expr("sum(value / volume * weight)"))
        )
        dst_vertices = self.vertices.join(
            checkpoint(message_sums.toDF("node", "msg_sum")), "node"
        )
        return dst_vertices.withColumn("msg_sum", F.col("msg_sum") / F.col("size"))


def build_catalog_vertices(
    songs: DataFrame, performers: DataFrame, genres: DataFrame | None = None
) -> DataFrame:
    """Build vertices with consecutive ids from 1: songs ordered by ``song_id``, then each other kind by name.

    Null is treated as a regular name, and someone who is both a composer and a performer gets two vertices.
    """
    people = (
        _union_credits(songs, performers, genres).select("kind", "label").distinct()
    )
    song_vertices = songs.selectExpr("'song' AS kind", "name AS label", "song_id")
    sort_keys = [
        F.array_position(F.lit(list(VERTEX_KINDS)), F.col("kind")),
        "song_id",
        "label",
    ]
    indexed = add_dense_index(
        song_vertices.unionByName(people, allowMissingColumns=True),
        sort_keys,
        "id",
        start=1,
    )
    return indexed.select("id", "kind", "label", "song_id")


def build_catalog_graph(
    songs: DataFrame,
    performers: DataFrame,
    genres: DataFrame | None = None,
    link_by: str = "name",
    add_placeholders: bool = True,
) -> Graph:
    """Build the catalogue graph. A null name gets a vertex but no edges.

    With ``link_by='name'``, songs with the same title share all their credits. With ``'song_id'``, they stay
    separate, and credited songs missing from the catalogue get vertices if ``add_placeholders`` is set.
    """
    if link_by not in ("name", "song_id"):
        raise ValueError(f"link_by must be 'name' or 'song_id', not {link_by!r}")
    songs = songs.select("song_id", "name", "artist")
    credits = _union_credits(songs, performers, genres)
    vertices = build_catalog_vertices(songs, performers, genres)
    if link_by == "name":
        catalog_songs = vertices.filter("kind = 'song'")
        songs_by_title = catalog_songs.groupBy(F.col("label").alias("name"))
        nodes = checkpoint(
            songs_by_title.agg(F.min("id").alias("node"), F.count("*").alias("size"))
        )
        song_vertices = catalog_songs.join(
            nodes, F.col("label").eqNullSafe(F.col("name"))
        ).drop("name")
        credits = credits.join(songs.select("song_id", "name"), "song_id")
    else:
        vertices = (
            _with_placeholders(vertices, credits) if add_placeholders else vertices
        )
        nodes = song_vertices = _assign_singleton_nodes(
            vertices.filter("kind = 'song'")
        )
    people = _assign_singleton_nodes(vertices.filter("kind != 'song'"))
    arcs = (
        credits.join(nodes.select(link_by, "node", "size"), link_by)
        .join(people.selectExpr("kind", "label", "id AS dst"), ["kind", "label"])
        .selectExpr("node", "dst", "size AS weight")
        .distinct()
    )
    node_sizes = nodes.select("node", "size").union(people.select("node", "size"))
    # A literal kind lets the optimizer prune the song join when a query selects only people.
    all_vertices = song_vertices.withColumn("kind", F.lit("song")).unionByName(people)
    return Graph(
        all_vertices,
        Network.of(symmetrize_pairs(checkpoint(arcs), ("node", "dst")), node_sizes),
    )


def build_catalog_edges(graph: Graph, probabilities: bool = False) -> DataFrame:
    """Expand a catalogue graph into directed edges (src, dst, weight).

    The weight is 1, or the random walk transition probability from ``src`` if ``probabilities`` is set.
    Titles shared by many songs are sharded to spread their song-person cross product across tasks.
    """
    degrees = graph.network.nodes.selectExpr(
        "node", "size", "volume div size AS degree"
    )
    arcs = graph.network.arcs.join(degrees, "node")
    weights = ["1D AS weight", "1D AS weight_back"]
    if probabilities:
        arcs = arcs.join(
            degrees.selectExpr("node AS dst", "degree AS dst_degree"), "dst"
        )
        weights = ["1D / degree AS weight", "1D / dst_degree AS weight_back"]
    num_shards = F.ceil(F.col("size") / SONGS_PER_SHARD)
    arcs = repartition_full_width(
        arcs.withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1))),
        "node",
        "shard",
    )
    songs = graph.of_kind("song").select(
        "node", F.pmod(F.xxhash64("id"), num_shards).alias("shard"), "id"
    )
    edges = arcs.join(songs, ["node", "shard"]).selectExpr("id AS src", "dst", *weights)
    return symmetrize_pairs(edges, ("src", "dst"), ("weight", "weight_back")).drop(
        "weight_back"
    )


def _union_credits(
    songs: DataFrame, performers: DataFrame, genres: DataFrame | None
) -> DataFrame:
    """Union the composer, performer and optional genre credits as (song_id, kind, label) rows."""
    sources = [
        (songs, "composer", "artist"),
        (performers, "performer", "performer"),
        (genres, "genre", "genre"),
    ]
    credit_dfs = (
        df.select("song_id", F.lit(kind), column)
        for df, kind, column in sources
        if df is not None
    )
    return reduce(DataFrame.union, credit_dfs).toDF("song_id", "kind", "label")


def _with_placeholders(vertices: DataFrame, credits: DataFrame) -> DataFrame:
    """Add placeholder vertices for credited songs that have none, with ids continuing after the current maximum."""
    missing_songs = (
        credits.select("song_id").distinct().join(vertices, "song_id", "left_anti")
    )
    indexed = add_dense_index(
        missing_songs, ["song_id"], "id", start=vertices.count() + 1
    )
    return vertices.union(
        indexed.select("id", F.lit("song"), F.lit(MISSING_LABEL), "song_id")
    )


def _assign_singleton_nodes(vertices: DataFrame) -> DataFrame:
    """Assign each vertex to its own node of size 1."""
    return vertices.selectExpr("*", "id AS node", "1L AS size")
