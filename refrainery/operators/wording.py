"""Lexical statistics: distinctive words, collocations and keywords.

Unlike the n-gram reports, these count only non-empty words and deduplicate genre tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import (
    BROADCAST_BYTES,
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    repartition_if_small,
    repartition_by_text_size,
    estimate_table_bytes,
)
from refrainery.functions.text import has_words, ngrams, words
from refrainery.operators.credits import get_distinct_tags
from refrainery.operators.ngrams import (
    REPORT_SIZE,
    tokenize_and_filter,
    compute_term_frequencies,
)
from refrainery.operators.relational import add_dense_index, top_k
from refrainery.operators.stoplist import StopList


def explode_lyrics_by_genre(
    songs: DataFrame, genres: DataFrame, overall: bool = False
) -> DataFrame:
    """Return one row per lyric and distinct ``genre``. ``overall`` adds a null-genre row per song, tagged or not."""
    tags = get_distinct_tags(genres)
    if overall:
        tags = tags.unionByName(songs.select("song_id"), allowMissingColumns=True)
    return repartition_if_small(songs.select("song_id", "lyric"), "song_id").join(
        tags, "song_id"
    )


def find_distinctive_words(
    songs: DataFrame,
    genres: DataFrame,
    stop: StopList,
    k: int = REPORT_SIZE,
    min_songs: int = 5,
) -> DataFrame:
    """Return the top ``k`` words per genre by ``lift``, the ratio of in-genre to overall relative frequency."""
    tokenized = tokenize_and_filter(
        explode_lyrics_by_genre(songs, genres, overall=True),
        stop,
        ["genre"],
        drop_empty=True,
    )
    counts, totals = checkpoint_with_metrics(
        compute_term_frequencies(tokenized, "tokens", ["genre"]).withColumnRenamed(
            "term", "word"
        ),
        words=F.sum(F.when(F.col("genre").isNull(), F.col("count"))),
    )
    corpus_counts = counts.filter("genre IS NULL").selectExpr(
        "word", "count AS everywhere"
    )
    candidates = counts.filter(
        F.col("genre").isNotNull() & (F.col("songs") >= min_songs)
    ).join(corpus_counts, "word")
    order = [
        *(digits.desc() for digits in _fraction_digits("count", "everywhere")),
        F.desc("count"),
        "word",
    ]
    lift = (
        F.col("count")
        / F.col("everywhere")
        * (F.lit(totals["words"] or 0) / F.col("genre_words"))
    )
    return (
        top_k(candidates, order, k, by=["genre"])
        .join(counts.groupBy("genre").agg(F.sum("count").alias("genre_words")), "genre")
        .select("genre", "place", "word", "count", lift.alias("lift"))
    )


def _fraction_digits(numerator: str, denominator: str) -> list[Column]:
    """Encode a ratio <= 1 to 36 decimal places as two integers. Doubles can't separate close ratios of large counts."""
    scaled = f"CAST({numerator} AS DECIMAL(18, 0)) * 1000000000000000000BD"
    scaled_remainder = (
        f"CAST({scaled} % {denominator} AS DECIMAL(18, 0)) * 1000000000000000000BD"
    )
    return [F.expr(f"{part} div {denominator}") for part in (scaled, scaled_remainder)]


def find_collocations(
    songs: DataFrame, min_songs: int = 5, min_pmi: float = 3.0
) -> DataFrame:
    """Return bigrams in at least ``min_songs`` songs with pointwise mutual information (``pmi``) >= ``min_pmi``."""
    tokenized = repartition_if_small(songs.select("lyric")).select(
        words("lyric").alias("tokens")
    )
    is_bigram = F.col("term").contains(" ")
    counts, totals = checkpoint_with_metrics(
        compute_term_frequencies(tokenized, F.concat("tokens", ngrams("tokens", 2))),
        pairs=F.sum(F.when(is_bigram, F.col("count"))),
        words=F.sum(F.when(~is_bigram, F.col("count"))),
    )
    frequent_terms = counts.filter(F.col("songs") >= min_songs)
    unigram_probs = frequent_terms.filter(~is_bigram).select(
        "term", F.col("count") / (totals["words"] or 1)
    )
    pmi = F.log(
        F.col("count")
        / (totals["pairs"] or 1)
        / (F.col("first_share") * F.col("second_share"))
    )
    return (
        frequent_terms.filter(is_bigram)
        .selectExpr(
            "*",
            "split_part(term, ' ', 1) AS first_word",
            "split_part(term, ' ', 2) AS second_word",
        )
        .join(unigram_probs.toDF("first_word", "first_share"), "first_word")
        .join(unigram_probs.toDF("second_word", "second_share"), "second_word")
        .select("first_word", "second_word", "count", "songs", pmi.alias("pmi"))
        .filter(F.col("pmi") >= min_pmi)
    )


def compute_document_frequencies(tokenized: DataFrame) -> tuple[DataFrame, int, int]:
    """Return a (``word``, ``songs``) frequency table, the non-empty song count and the table's estimated byte size."""
    distinct_words = tokenized.select(
        F.posexplode(F.array_distinct("tokens")).alias("position", "word")
    )
    # Each non-empty song has exactly one word at position 0, so counting those gives the song count in the same pass.
    counts = distinct_words.groupBy("word").agg(
        F.count("*").alias("songs"), F.expr("count_if(position = 0) AS opens")
    )
    doc_freqs, totals = checkpoint_with_metrics(
        counts, songs=F.sum("opens"), size=estimate_table_bytes("word")
    )
    return doc_freqs.drop("opens"), totals["songs"] or 0, totals["size"] or 0


def extract_song_keywords(
    songs: DataFrame, stop: StopList, k: int = 5, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the top ``k`` words per song by TF-IDF ``score``.

    The most frequent words that fit in ``broadcast_bytes`` are scored with a broadcast join. Only each song's
    top ``k`` of those and its rarer words are shuffled.
    """
    lyrics = repartition_by_text_size(
        songs.select("song_id", "lyric"), "lyric", "song_id"
    )
    tokenized = tokenize_and_filter(lyrics, stop, ["song_id"], drop_empty=True)
    doc_freqs, song_count, size_bytes = compute_document_frequencies(tokenized)
    score = F.col("count") * F.log((song_count + 1) / (F.col("songs") + 1))

    def select_top_words(df: DataFrame, *by: str) -> DataFrame:
        scored = df.withColumns({"score": score, "rounded": F.floor(score * 1e9 + 0.5)})
        return top_k(scored, [F.desc("rounded"), "word"], k, by=["song_id", *by])

    counts = (
        tokenized.select("song_id", F.explode_outer("tokens").alias("word"))
        .groupBy("song_id", "word")
        .count()
    )
    if size_bytes <= broadcast_bytes:
        return select_top_words(counts.join(F.broadcast(doc_freqs), "word")).select(
            "song_id", "place", "word", "score"
        )
    is_frequent = F.col("songs") > _find_broadcast_cutoff(doc_freqs, broadcast_bytes)
    joined = counts.filter("word IS NOT NULL").join(
        F.broadcast(doc_freqs.filter(is_frequent)), "word", "left"
    )
    candidates = select_top_words(
        joined.withColumn("rare", F.when(F.col("songs").isNull(), F.col("word"))),
        "rare",
    )
    rare_freqs = (
        doc_freqs.filter(~is_frequent)
        .selectExpr("word", "songs AS few_songs")
        .hint("merge")
    )
    with_freqs = candidates.select("song_id", "word", "count", "songs").join(
        rare_freqs, "word", "left"
    )
    return select_top_words(
        with_freqs.withColumn("songs", F.coalesce("songs", "few_songs"))
    ).select("song_id", "place", "word", "score")


def _find_broadcast_cutoff(doc_freqs: DataFrame, budget_bytes: int) -> int:
    """Return the document frequency above which all words fit in ``budget_bytes``. Only a histogram is collected."""
    for doc_freq, size_bytes in sorted(
        doc_freqs.groupBy("songs").agg(estimate_table_bytes("word")).collect(),
        reverse=True,
    ):
        if (budget_bytes := budget_bytes - size_bytes) < 0:
            return doc_freq
    return 0


def stopword_candidates(
    songs: DataFrame, stop: StopList, min_share: float = 0.2
) -> DataFrame:
    """Return words found in at least ``min_share`` of non-empty songs, flagging existing stop words as ``listed``."""
    doc_freqs, song_count, _ = compute_document_frequencies(
        repartition_if_small(songs.select("lyric")).select(
            words("lyric").alias("tokens")
        )
    )
    relative_freqs = doc_freqs.withColumn("share", F.col("songs") / max(song_count, 1))
    return stop.mark(
        relative_freqs.filter(F.col("share") >= min_share), "word", "listed"
    )


def build_genre_profiles(songs: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute lyric length, vocabulary size and trigram repetition rate per genre.

    The exact median is computed from a histogram of lengths, to avoid collecting all of a genre's songs in one task.
    """
    tokenized = explode_lyrics_by_genre(
        songs.filter(has_words("lyric")), genres
    ).select("genre", words("lyric").alias("tokens"))
    length = F.size("tokens")
    repetition = F.when(
        length >= 3, 1 - F.size(F.array_distinct(ngrams("tokens", 3))) / (length - 2)
    )
    song_stats = tokenized.select(
        "genre", length.alias("length"), repetition.alias("repetition")
    )
    histogram = song_stats.groupBy("genre", "length").agg(
        F.count("*").alias("songs"), F.sum("repetition").alias("total")
    )
    genre_stats = histogram.groupBy("genre").agg(
        F.sum("songs").alias("songs"),
        F.expr("sum(songs * length) AS words"),
        F.percentile("length", 0.5, F.col("songs")).alias("median_words"),
        F.expr("sum(total) / sum(if(length >= 3, songs, NULL)) AS mean_repetition"),
    )
    genre_words = tokenized.select("genre", F.explode_outer("tokens").alias("word"))
    vocab_sizes = genre_words.groupBy("genre").agg(
        F.count_distinct("word").alias("distinct_words")
    )
    columns = [
        "genre",
        "songs",
        "words",
        "distinct_words",
        "median_words",
        "mean_repetition",
    ]
    return genre_stats.join(vocab_sizes, "genre").select(*columns)


def compute_genre_similarity(
    songs: DataFrame, genres: DataFrame, stop: StopList
) -> DataFrame:
    """Compute ``shared_songs`` and the ``cosine`` similarity of word counts for each pair of genres with words."""
    tokenized = tokenize_and_filter(
        explode_lyrics_by_genre(songs, genres), stop, ["genre"], drop_empty=True
    )
    genre_words = tokenized.select(
        "genre", F.explode_outer("tokens").alias("word")
    ).dropna()
    counts = checkpoint(
        genre_words.groupBy("word", "genre").agg(
            F.count("*").cast("double").alias("count")
        )
    )
    norms = counts.groupBy("genre").agg(F.expr("sqrt(sum(count * count)) AS norm"))
    indexed = add_dense_index(norms, ["genre"], "number")
    preceding_indices = indexed.filter("number > 0").selectExpr(
        "genre", "norm", "explode(sequence(0, number - 1))"
    )
    pairs = preceding_indices.toDF("genre_b", "norm_b", "number").join(
        indexed.toDF("genre_a", "norm_a", "number"), "number"
    )

    def compute_dot_products(vectors: DataFrame, output_col: str) -> DataFrame:
        joined = vectors.toDF("key", "genre_a", "a").join(
            vectors.toDF("key", "genre_b", "b"), "key"
        )
        return (
            joined.filter("genre_a < genre_b")
            .groupBy("genre_a", "genre_b")
            .agg(F.expr(f"sum(a * b) AS {output_col}"))
        )

    tags = (
        get_distinct_tags(genres)
        .join(songs, "song_id", "left_semi")
        .selectExpr("song_id", "genre", "1L")
    )
    return (
        pairs.join(
            compute_dot_products(counts, "product"), ["genre_a", "genre_b"], "left"
        )
        .join(
            compute_dot_products(tags, "shared_songs"), ["genre_a", "genre_b"], "left"
        )
        .fillna(0)
        .selectExpr(
            "genre_a",
            "genre_b",
            "shared_songs",
            "least(product / (norm_a * norm_b), 1D) AS cosine",
        )
    )
