"""Reports on performer, composer and genre credits. Names and genres are compared by exact string match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_full_width,
)
from refrainery.operators.ngrams import REPORT_SIZE
from refrainery.operators.relational import add_dense_index, filter_not_null, top_k

NUM_REPORTED_GENRES = 10
PERFORMER_SKEW_THRESHOLD = 128


def count_genres(genres: DataFrame) -> DataFrame:
    """Count rows per genre, including null."""
    return genres.groupBy("genre").count()


def get_top_genres(genres: DataFrame, k: int = NUM_REPORTED_GENRES) -> DataFrame:
    """Return the top ``k`` genres by row count. Null is included in the ranking and dropped afterwards."""
    return (
        top_k(count_genres(genres), [F.desc("count"), "genre"], k)
        .select("genre")
        .dropna()
    )


def rank_genres(
    genres: DataFrame, num_reported: int = NUM_REPORTED_GENRES
) -> DataFrame:
    """Rank all genres by row count, flagging those that ``get_top_genres`` returns."""
    ranked = add_dense_index(
        count_genres(genres), [F.desc("count"), "genre"], "place", start=1
    )
    is_reported = (F.col("place") <= num_reported) & F.col("genre").isNotNull()
    return ranked.select(
        F.col("place").cast("int"), "genre", "count", is_reported.alias("reported")
    )


def get_top_performers(
    performers: DataFrame, k: int = REPORT_SIZE, drop_null: bool = False
) -> DataFrame:
    """Return the top ``k`` performers by credit count. Null counts as one performer unless ``drop_null`` is set."""
    counts = (
        (filter_not_null(performers, "performer") if drop_null else performers)
        .groupBy("performer")
        .count()
    )
    return top_k(counts, [F.desc("count"), "performer"], k).select(
        "place", "performer", "count"
    )


def count_genre_performer_pairs(performers: DataFrame, genres: DataFrame) -> DataFrame:
    """Count the (tag, credit) pairs that share a song, per genre and performer.

    Both sides are pre-aggregated so that a song with many duplicate rows does not cause join fan-out.
    """
    tag_counts = checkpoint(
        genres.groupBy("song_id", "genre").agg(F.count("*").alias("copies"))
    )
    credit_counts = performers.groupBy("song_id", "performer").count()
    return (
        credit_counts.join(tag_counts, "song_id")
        .groupBy("genre", "performer")
        .agg(F.expr("sum(copies * count) AS count"))
    )


def get_top_performers_by_genre(
    performers: DataFrame,
    genres: DataFrame,
    k: int = REPORT_SIZE,
    num_genres: int = NUM_REPORTED_GENRES,
    drop_null: bool = False,
) -> DataFrame:
    """Return the ``k`` most credited performers in each top genre, including null unless ``drop_null`` is set."""
    performers = filter_not_null(performers, "performer") if drop_null else performers
    top_genre_tags = genres.join(
        F.broadcast(get_top_genres(genres, num_genres)), "genre", "left_semi"
    )
    ranked = top_k(
        count_genre_performer_pairs(performers, top_genre_tags),
        [F.desc("count"), "performer"],
        k,
        by=["genre"],
    )
    return ranked.select("genre", "place", "performer", "count")


def get_distinct_credits(performers: DataFrame) -> DataFrame:
    """Return the distinct non-null (song_id, performer) pairs."""
    return filter_not_null(performers.select("song_id", "performer")).distinct()


def get_distinct_tags(genres: DataFrame) -> DataFrame:
    """Return the distinct non-null (song_id, genre) pairs."""
    return filter_not_null(genres.select("song_id", "genre")).distinct()


def count_composer_performer_pairs(
    songs: DataFrame, performers: DataFrame
) -> DataFrame:
    """Count the songs per composer and performer pair, with the count's share of each one's total."""
    credits = get_distinct_credits(performers).join(
        songs.select("song_id", "artist"), "song_id"
    )
    pair_counts = checkpoint(
        credits.groupBy("artist", "performer").agg(F.count("*").alias("songs"))
    )
    composer_totals = checkpoint(
        songs.groupBy("artist").agg(F.count("*").alias("composed"))
    )
    performer_totals = checkpoint(
        pair_counts.groupBy("performer").agg(F.sum("songs").alias("performed"))
    )
    return (
        pair_counts.join(composer_totals, "artist")
        .join(performer_totals, "performer")
        .select(
            "artist",
            "performer",
            "songs",
            (F.col("songs") / F.col("composed")).alias("composer_share"),
            (F.col("songs") / F.col("performed")).alias("performer_share"),
        )
    )


def get_top_collaborators(
    performers: DataFrame, k: int = 10, skew_threshold: int = PERFORMER_SKEW_THRESHOLD
) -> DataFrame:
    """Return each performer's top ``k`` collaborators by shared song count. The result is exact.

    Only songs with at most ``skew_threshold`` performers are self-joined; ``_add_skewed_song_counts`` handles the rest.
    """
    credits = checkpoint(get_distinct_credits(performers))
    over_threshold = (
        credits.groupBy("song_id")
        .count()
        .filter(F.col("count") > skew_threshold)
        .select("song_id")
    )
    skewed_songs, metrics = checkpoint_with_metrics(over_threshold, songs=F.count("*"))
    unskewed_credits = (
        credits.join(skewed_songs, "song_id", "left_anti")
        if metrics["songs"]
        else credits
    )
    pairs = unskewed_credits.join(
        unskewed_credits.withColumnRenamed("performer", "partner"), "song_id"
    )
    pair_counts = pairs.groupBy("performer", "partner").agg(
        F.count("*").alias("shared_songs")
    )
    if metrics["songs"]:
        pair_counts = _add_skewed_song_counts(
            pair_counts,
            credits.join(skewed_songs, "song_id", "left_semi"),
            k,
            skew_threshold,
        )
    collaborators = pair_counts.filter(F.col("performer") != F.col("partner"))
    top_collaborators = top_k(
        collaborators, [F.desc("shared_songs"), "partner"], k, by=["performer"]
    )
    song_counts = checkpoint(credits.groupBy("performer").count())
    union_size = F.col("own_songs") + F.col("partner_songs") - F.col("shared_songs")
    return (
        top_collaborators.join(song_counts.toDF("performer", "own_songs"), "performer")
        .join(song_counts.toDF("partner", "partner_songs"), "partner")
        .select(
            "performer",
            "place",
            "partner",
            "shared_songs",
            (F.col("shared_songs") / union_size).alias("jaccard"),
        )
    )


def _add_skewed_song_counts(
    pair_counts: DataFrame, skewed_credits: DataFrame, k: int, shard_size: int
) -> DataFrame:
    """Add the counts from skewed songs to ``pair_counts`` without self-joining their performers.

    Performers with the same set of skewed songs form a group (``troupe``), and overlaps are counted between groups.
    A partner who shares no other song can only reach a performer's top ``k`` by being among the top
    ``k + 1`` performers by overlap with that performer's group, so those are the only new candidates.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "song_id")) for seed in range(2))
    )
    performer_groups = checkpoint(
        skewed_credits.groupBy("performer").agg(fingerprint.alias("troupe"))
    )
    partner_groups = performer_groups.toDF("partner", "partner_troupe")
    overlaps = _count_group_overlaps(
        skewed_credits.join(performer_groups, "performer")
        .select("song_id", "troupe")
        .distinct(),
        shard_size,
    )
    first_members = checkpoint(
        top_k(partner_groups, ["partner"], k + 1, by=["partner_troupe"])
    )
    top_partners = top_k(
        overlaps.join(first_members, "partner_troupe"),
        [F.desc("overlap"), "partner"],
        k + 1,
        by=["troupe"],
    )
    new_candidates = performer_groups.join(checkpoint(top_partners), "troupe").select(
        "performer", "partner", F.lit(0)
    )
    candidates = (
        pair_counts.union(new_candidates)
        .groupBy("performer", "partner")
        .agg(F.sum("shared_songs").alias("small"))
    )
    return (
        candidates.join(performer_groups, "performer", "left")
        .join(partner_groups, "partner", "left")
        .join(overlaps, ["troupe", "partner_troupe"], "left")
        .select(
            "performer",
            "partner",
            (F.col("small") + F.coalesce("overlap", F.lit(0))).alias("shared_songs"),
        )
    )


def _count_group_overlaps(song_groups: DataFrame, shard_size: int) -> DataFrame:
    """Count shared songs per pair of groups. The join is salted to spread songs with many groups across tasks."""
    song_groups = checkpoint(song_groups)
    shard_counts = checkpoint(
        song_groups.groupBy("song_id").agg(
            F.ceil(F.count("*") / shard_size).alias("shards")
        )
    )
    with_shard_counts = song_groups.join(shard_counts, "song_id")
    replicated = with_shard_counts.select(
        "song_id",
        "troupe",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )
    salted = with_shard_counts.select(
        "song_id", F.pmod(F.xxhash64("troupe"), "shards"), "troupe"
    )
    group_pairs = repartition_full_width(replicated, "song_id", "shard").join(
        salted.toDF("song_id", "shard", "partner_troupe"), ["song_id", "shard"]
    )
    return checkpoint(
        group_pairs.groupBy("troupe", "partner_troupe").agg(
            F.count("*").alias("overlap")
        )
    )
