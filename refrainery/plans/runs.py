"""Resumable end-to-end pipelines. Rerunning with the same output directory executes only the incomplete steps.

A run converts each CSV table to Parquet once, splitting even a single file across tasks. Set ``one_line_rows`` only
if no field contains a line break; it skips the scan for row boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrainery.execution import (
    run_concurrently,
    empty_table,
    new_shared_path,
    repartition_if_small,
)
from refrainery.functions.minhash import HashFamily
from refrainery.operators import features, records, similarity
from refrainery.operators.crawl import Sites
from refrainery.operators.graph.model import Graph, build_catalog_graph
from refrainery.operators.graph.network import Network
from refrainery.operators.graph.pagerank import GLOBAL_TOLERANCE, PERSONALIZED_TOLERANCE
from refrainery.operators.ngrams import REPORT_SIZE
from refrainery.plans.crawl import stored_records
from refrainery.plans.graph import closeness, composer_influence, write_vertex_ranking
from refrainery.plans.reports import REPORTS
from refrainery.plans.similarity import write_composer_ranking, write_song_ranking
from refrainery.sources.folders import RunFolder
from refrainery.sources.tables import (
    CATALOG_TABLES,
    SCHEMAS,
    Tables,
    create_label_table,
    write_tables,
)
from refrainery.sources.text_files import (
    STOP_LIST_FILE,
    catalog_csv_path,
    import_catalog_csv,
    read_stop_terms,
)

Labels = Sequence[str] | DataFrame


def frequency_reports_run(
    spark: SparkSession,
    catalog_dir: str,
    output_dir: str,
    size: int = REPORT_SIZE,
    reports: Sequence[str] = tuple(REPORTS),
    gzip: bool = False,
    drop_empty: bool = False,
    drop_null: bool = False,
    one_line_rows: bool = False,
) -> DataFrame:
    """Write the frequency reports for a CSV catalog. ``catalog_dir`` must also contain ``stopwords.txt``."""
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(f"choose reports among {', '.join(REPORTS)}")
    stopwords_path = f"{catalog_dir}/{STOP_LIST_FILE}"
    input_paths = [
        stopwords_path,
        *(catalog_csv_path(spark, catalog_dir, name) for name in CATALOG_TABLES),
    ]
    options = {"size": size, "drop_empty": drop_empty, "drop_null": drop_null}
    run = RunFolder(spark, output_dir, input_paths, options | {"gzip": gzip})
    required_tables = {name for report in reports for name in REPORTS[report].inputs}
    tables = _import_tables(
        run, catalog_dir, sorted(required_tables - {"stopwords"}), one_line_rows
    )
    if "stopwords" in required_tables:
        tables["stopwords"] = read_stop_terms(spark, stopwords_path)
    return _write_reports(run, tables, list(dict.fromkeys(reports)), gzip, **options)


def _import_tables(
    run: RunFolder, catalog_dir: str, names: Sequence[str], one_line_rows: bool
) -> dict[str, DataFrame]:
    import_jobs = (
        partial(import_catalog_csv, run, catalog_dir, name, one_line_rows)
        for name in names
    )
    return dict(zip(names, run_concurrently(run.spark, *import_jobs)))


def pages_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = REPORT_SIZE,
    gzip: bool = False,
    sites: Sites = Sites(),
) -> DataFrame:
    """Extract records from a stored crawl, build the catalog tables and write all frequency reports."""
    tables = Tables(spark, data_dir)
    input_paths = [tables.path("fetched_pages"), tables.path("stopwords")]
    run = RunFolder(
        spark,
        output_dir or new_shared_path(spark),
        input_paths,
        {"size": size, "gzip": gzip} | asdict(sites),
    )
    raw_records_df = stored_records(run, tables["fetched_pages"], sites).select(
        "song_id", "body"
    )
    parsed_tables = records.build_catalog_tables(
        records.parse_records(repartition_if_small(raw_records_df))
    )
    catalog = Tables(
        spark, run.once("catalog", partial(write_tables, parsed_tables))
    ).catalog()
    return _write_reports(
        run,
        catalog | {"stopwords": tables["stopwords"]},
        list(REPORTS),
        gzip,
        size=size,
    )


def _write_reports(
    run: RunFolder,
    tables: Mapping[str, DataFrame],
    report_names: Sequence[str],
    gzip: bool,
    **options,
) -> DataFrame:
    """Write each report as a table and as CSV files, and return the union of all reports."""

    def write_report(name: str) -> DataFrame:
        report = REPORTS[name]
        report_df = run.table(
            f"tables/{name}", partial(report.build, tables, **options)
        )
        run.once(report.folder, partial(report.write, report_df, gzip=gzip))
        return report_df.withColumn("report", F.lit(name)).withColumnRenamed(
            report.item, "item"
        )

    schema = "report string, genre string, n int, place int, item string, count bigint"
    return _run_and_union(
        run.spark, schema, [partial(write_report, name) for name in report_names]
    ).fillna(0, "n")


def similarity_run(
    spark: SparkSession,
    catalog_dir: str,
    output_dir: str,
    titles: Labels = (),
    composers: Labels = (),
    hash_family: str | None = None,
    estimator: str = "set",
    signature_length: int = 1000,
    seed: int = 42,
    ngram_sizes: Sequence[int] = features.FEATURE_SIZES,
    one_line_rows: bool = False,
) -> DataFrame:
    """Rank a CSV catalog's songs by lyric similarity to ``titles``, and its composers by similarity to ``composers``.

    MinHash signatures are computed once for both rankings. ``hash_family`` is the path to stored hash coefficients;
    if omitted, ``signature_length`` hash functions are generated from ``seed``.
    """
    titles = _to_label_table(spark, titles)
    composers = _to_label_table(spark, composers)
    input_paths = filter(
        None, [catalog_csv_path(spark, catalog_dir, "songs"), hash_family]
    )
    settings = {
        "estimator": estimator,
        "signature": [signature_length, seed],
        "ngram_sizes": list(ngram_sizes),
    }
    run = RunFolder(
        spark,
        output_dir,
        input_paths,
        settings | {"seeds": _hash_label_tables(titles, composers)},
    )

    def compute_signatures() -> DataFrame:
        songs_df = import_catalog_csv(run, catalog_dir, "songs", one_line_rows)
        vocabulary_df = run.table(
            "vocabulary", partial(features.fit_vocabulary, songs_df, sizes=ngram_sizes)
        )
        if hash_family:
            family = HashFamily.from_table(
                spark.read.schema(SCHEMAS["hash_family"]).parquet(hash_family)
            )
        else:
            family = HashFamily.random(signature_length, seed)
        return features.sign_songs(
            songs_df, features.Vocabulary.of(vocabulary_df), family
        ).drop("indices")

    signatures_df = run.table("signatures", compute_signatures)

    def run_ranking(
        name: str,
        compute: Callable[..., DataFrame],
        seeds_df: DataFrame,
        write: Callable[..., None],
    ) -> DataFrame:
        ranking_df = run.table(
            f"tables/similar_{name}",
            partial(compute, signatures_df, seeds_df, estimator=estimator),
        )
        run.once(f"similar_{name}", partial(write, ranking_df))
        return ranking_df.withColumnRenamed(ranking_df.columns[-1], "score").withColumn(
            "ranking", F.lit(name)
        )

    ranking_jobs = [
        partial(
            run_ranking, "songs", similarity.similar_songs, titles, write_song_ranking
        ),
        partial(
            run_ranking,
            "composers",
            similarity.similar_composers,
            composers,
            write_composer_ranking,
        ),
    ]
    return _run_and_union(
        spark,
        "ranking string, song_id bigint, name string, artist string, score double",
        ranking_jobs,
    )


def graph_ranking_run(
    spark: SparkSession,
    catalog_dir: str,
    output_dir: str,
    composers: Labels = (),
    titles: Labels = (),
    tolerance: float = GLOBAL_TOLERANCE,
    personalized_tolerance: float = PERSONALIZED_TOLERANCE,
    link_by: str = "name",
    one_line_rows: bool = False,
) -> DataFrame:
    """Build the graph of a CSV catalog once, and write the global and both personalized PageRank rankings.

    The graph is stored under ``graph``. Edges reference nodes rather than vertices, and each vertex maps to a node.
    """
    composers = _to_label_table(spark, composers)
    titles = _to_label_table(spark, titles)
    tolerances = [tolerance, personalized_tolerance]
    settings = {
        "seeds": _hash_label_tables(composers, titles),
        "tolerances": tolerances,
        "link_by": link_by,
    }
    table_names = ("songs", "performers")
    run = RunFolder(
        spark,
        output_dir,
        [catalog_csv_path(spark, catalog_dir, name) for name in table_names],
        settings,
    )

    def write_graph(graph_dir: str) -> None:
        catalog_graph = build_catalog_graph(
            **_import_tables(run, catalog_dir, table_names, one_line_rows),
            link_by=link_by,
        )
        write_tables(
            {"vertices": catalog_graph.vertices, "edges": catalog_graph.network.arcs},
            graph_dir,
        )

    graph_tables = Tables(spark, run.once("graph", write_graph))
    vertices_df, edges_df = (
        spark.read.parquet(graph_tables.path(name)) for name in ("vertices", "edges")
    )
    graph = Graph(vertices_df, Network.of(edges_df, vertices_df))

    def run_ranking(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        ranking_df = run.table(
            f"tables/{name}", lambda: compute().select("id", "label", "rank")
        )
        run.once(name, partial(write_vertex_ranking, ranking_df))
        return ranking_df.withColumn("ranking", F.lit(name))

    ranking_jobs = [
        partial(
            run_ranking, "rank_composers", partial(composer_influence, graph, tolerance)
        ),
        partial(
            run_ranking,
            "related_composers",
            partial(closeness, graph, "composer", composers, personalized_tolerance),
        ),
        partial(
            run_ranking,
            "related_songs",
            partial(closeness, graph, "song", titles, personalized_tolerance),
        ),
    ]
    with graph.network.laid_out():
        return _run_and_union(
            spark, "ranking string, id bigint, label string, rank double", ranking_jobs
        )


def _run_and_union(
    spark: SparkSession, schema: str, parts: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Run independent jobs concurrently and union their results by column name under a common schema."""
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, run_concurrently(spark, *parts), empty_table(spark, schema)
    )


def _to_label_table(spark: SparkSession, labels: Labels) -> DataFrame:
    if isinstance(labels, DataFrame):
        return labels.toDF("label")
    return create_label_table(spark, [labels] if isinstance(labels, str) else labels)


def _hash_label_tables(*label_dfs: DataFrame) -> int | None:
    """Return a fingerprint for detecting changes to any of the label sets."""
    hash_dfs = (
        df.select(F.xxhash64(F.lit(i), "label").alias("hash"))
        for i, df in enumerate(label_dfs)
    )
    return (
        reduce(DataFrame.union, hash_dfs).distinct().agg(F.bit_xor("hash")).first()[0]
    )
