"""Count unigrams, bigrams and trigrams.

Stop words are removed before n-grams are built, so an n-gram can span a removed word. Stop phrases are then removed
only where they match an entire n-gram. N-grams never cross text boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from refrainery.execution import (
    estimate_plan_bytes,
    materialize,
    repartition_if_small,
    repartition_by_text_size,
)
from refrainery.functions.text import (
    ngram_size,
    ngrams,
    drop_first,
    strip_punctuation,
    tokenize,
    words,
)
from refrainery.operators.leading_runs import RUN, leading_runs
from refrainery.operators.relational import filter_not_null, top_k
from refrainery.operators.stoplist import StopList

NGRAM_SIZES = (1, 2, 3)
REPORT_SIZE = 50
# For tables up to this size, counting every n-gram directly is the fastest way to build a report.
SMALL_CORPUS_BYTES = 8 * 1024 * 1024


def tokenize_and_filter(
    texts: DataFrame,
    stop: StopList,
    keep_cols: Sequence[str] = (),
    text: Column | str = "lyric",
    drop_empty: bool = False,
) -> DataFrame:
    """Return ``keep_cols`` and each text's ``tokens``, removing stop words and optionally empty tokens."""
    tokens = words(text) if drop_empty else tokenize(text)
    return stop.drop_items(texts.select(*keep_cols, tokens.alias("tokens")), "tokens")


def explode_ngrams(
    tokenized: DataFrame, sizes: Sequence[int] = NGRAM_SIZES
) -> DataFrame:
    """Explode ``tokens`` into one row per n-gram, with its size ``n`` and its ``words``.

    Tokens are zipped with their successors, so all sizes are produced in one pass of generated code.
    """
    keep_cols = [name for name in tokenized.columns if name != "tokens"]
    token_cols = [f"_token{offset}" for offset in range(max(sizes))]
    windows = F.arrays_zip(
        *(
            drop_first("tokens", offset).alias(token_col)
            for offset, token_col in enumerate(token_cols)
        )
    )
    ngram_exprs = [F.col(token_cols[0])]
    for token_col in token_cols[1:]:
        ngram_exprs.append(F.concat(ngram_exprs[-1], F.lit(" "), token_col))
    stack_args = [value for n in sizes for value in (F.lit(n), ngram_exprs[n - 1])]
    return (
        tokenized.select(*keep_cols, F.inline(windows))
        .select(*keep_cols, F.stack(F.lit(len(sizes)), *stack_args).alias("n", "words"))
        .filter(F.col("words").isNotNull())
    )


def count_ngrams(
    tokenized: DataFrame,
    stop: StopList,
    by: Sequence[str] = (),
    weight: str | None = None,
    sizes: Sequence[int] = NGRAM_SIZES,
) -> DataFrame:
    """Count occurrences (``count``) per group, ``n`` and ``words``, optionally weighting each text by ``weight``."""
    total = F.sum(weight) if weight else F.count("*")
    return stop.drop_rows(
        explode_ngrams(tokenized, sizes)
        .groupBy(*by, "n", "words")
        .agg(total.alias("count")),
        "words",
    )


def get_top_ngrams(
    counts: DataFrame, k: int = REPORT_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent n-grams per group and ``n``, breaking ties in code point order."""
    return top_k(counts, [F.desc("count"), "words"], k, by=[*by, "n"]).select(
        *by, "n", "place", "words", "count"
    )


def top_ngrams(
    texts: DataFrame,
    stop: StopList,
    k: int = REPORT_SIZE,
    *,
    text: str = "lyric",
    by: Sequence[str] = (),
    sizes: Sequence[int] = NGRAM_SIZES,
    clean: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """Return the most frequent n-grams in a corpus, overall or for each non-null group of ``by``.

    Set ``clean`` for raw text to strip leading and trailing punctuation first, as is done when lyrics are loaded.
    """
    if _should_count_in_blocks(texts, stop):
        group = F.struct(
            F.lit(0), *(F.col(name).alias(f"by_{i}") for i, name in enumerate(by))
        )
        # Salt the hash with any integer id columns so that duplicate texts do not skew one block.
        id_cols = (
            texts[i]
            for i, field in enumerate(texts.schema)
            if isinstance(field.dataType, IntegralType)
        )
        keyed = filter_not_null(texts, *by, text).select(
            group, text, F.lit(1), F.xxhash64(text, *id_cols)
        )
        return _get_top_ngrams_in_blocks(keyed, stop, k, by, sizes, clean, drop_empty)
    valid_texts = repartition_if_small(filter_not_null(texts.select(*by, text)))
    tokenized = tokenize_and_filter(
        valid_texts, stop, by, strip_punctuation(text) if clean else text, drop_empty
    )
    return get_top_ngrams(count_ngrams(tokenized, stop, by, sizes=sizes), k, by)


def _should_count_in_blocks(texts: DataFrame, stop: StopList) -> bool:
    """Return whether the corpus is large enough to count in blocks and the stop list fits in each task's memory."""
    return stop.table is None and estimate_plan_bytes(texts) > SMALL_CORPUS_BYTES


def _get_top_ngrams_in_blocks(
    texts: DataFrame,
    stop: StopList,
    k: int,
    by: Sequence[str],
    sizes: Sequence[int],
    clean: bool,
    drop_empty: bool,
) -> DataFrame:
    """Return the same rows as ``get_top_ngrams``, counting ``texts`` (group, text, copies, key) in blocks.

    The group struct has a field for each column in ``by``.
    """
    text = strip_punctuation("text") if clean else F.col("text")
    excluded_terms = stop.terms | {""} if drop_empty else stop.terms

    def count_candidates(
        df: DataFrame, candidates: DataFrame, recount_sizes: Sequence[int]
    ) -> DataFrame:
        tokenized = tokenize_and_filter(df, stop, ["group", "copies"], text, drop_empty)
        matches = explode_ngrams(tokenized, recount_sizes).join(
            candidates, candidates.columns, "left_semi"
        )
        return stop.drop_rows(
            matches.groupBy(*RUN).agg(F.sum("copies").alias("count")), "words"
        )

    ranked = leading_runs(
        texts.toDF("group", "text", "copies", "key"),
        text,
        count_candidates,
        excluded_terms,
        k,
        sizes,
    )
    group_cols = (F.col("group")[f"by_{i}"].alias(name) for i, name in enumerate(by))
    return ranked.select(*group_cols, "n", "place", "words", "count")


def attach_genre_tags(songs: DataFrame, genres: DataFrame) -> DataFrame:
    """Join songs to their non-null ``tags`` (genre, copies). Duplicate tags become one entry weighted by ``copies``."""
    tag_counts = (
        filter_not_null(genres, "genre")
        .groupBy("song_id", "genre")
        .agg(F.count("*").alias("copies"))
    )
    tags = tag_counts.groupBy("song_id").agg(
        F.collect_list(F.struct("genre", "copies")).alias("tags")
    )
    return songs.select("song_id", "lyric").join(tags, "song_id")


def top_ngrams_by_genre(
    songs: DataFrame,
    genres: DataFrame,
    stop: StopList,
    k: int = REPORT_SIZE,
    drop_empty: bool = False,
) -> DataFrame:
    """Return the most frequent n-grams per genre. A small catalog takes one pass that tokenizes each lyric once."""
    if _should_count_in_blocks(songs, stop):
        # The tag join sorts each partition's lyrics, so bound the partition size and materialize it to run only once.
        lyrics = repartition_by_text_size(
            filter_not_null(songs.select("song_id", "lyric")), "lyric", "song_id"
        )
        tagged = materialize(attach_genre_tags(lyrics, genres)).select(
            "song_id", "lyric", F.inline("tags")
        )
        keyed = tagged.select(
            F.struct(F.col("genre").alias("by_0")), "lyric", "copies", "song_id"
        )
        return _get_top_ngrams_in_blocks(
            keyed, stop, k, ["genre"], NGRAM_SIZES, False, drop_empty
        )
    lyrics = repartition_if_small(songs.select("song_id", "lyric"), "song_id")
    tokenized = tokenize_and_filter(
        attach_genre_tags(lyrics, genres), stop, ["tags"], drop_empty=drop_empty
    )
    per_genre = tokenized.select("tokens", F.inline("tags"))
    return get_top_ngrams(
        count_ngrams(per_genre, stop, ["genre"], weight="copies"), k, ["genre"]
    )


def token_table(songs: DataFrame, stop: StopList) -> DataFrame:
    """Return each song's ``tokens`` and its stop-filtered ``unigrams``, ``bigrams`` and ``trigrams``."""
    table = repartition_if_small(songs.select("song_id", "lyric")).select(
        "song_id", tokenize("lyric").alias("tokens")
    )
    table = stop.drop_items(table.withColumn("unigrams", F.col("tokens")), "unigrams")
    table = stop.drop_items(
        table.withColumn("bigrams", ngrams("unigrams", 2)), "bigrams"
    )
    return stop.drop_items(
        table.withColumn("trigrams", ngrams("unigrams", 3)), "trigrams"
    )


def compute_term_frequencies(
    texts: DataFrame, terms: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the total occurrences (``count``) and document frequency (``songs``) per group and ``term``.

    Sorting a text's terms makes duplicates adjacent, so both counts come from one aggregation and
    no (text, term) pairs are shuffled.
    """
    sorted_terms = texts.select(*by, F.sort_array(terms).alias("term"))
    exploded = sorted_terms.select(
        *by, F.inline(F.arrays_zip("term", drop_first("term", 1).alias("next_term")))
    )
    is_last_occurrence = ~F.col("term").eqNullSafe(F.col("next_term"))
    return exploded.groupBy(*by, "term").agg(
        F.count("*").alias("count"), F.count_if(is_last_occurrence).alias("songs")
    )


def build_ngram_table(songs: DataFrame, stop: StopList) -> DataFrame:
    """Return every n-gram with its ``count`` and the number of ``songs`` that contain it."""
    tokenized = tokenize_and_filter(repartition_if_small(songs.select("lyric")), stop)
    counts = compute_term_frequencies(
        tokenized, F.concat(*(ngrams("tokens", n) for n in NGRAM_SIZES))
    )
    filtered = stop.drop_rows(counts, "term")
    return filtered.select(
        ngram_size("term").alias("n"), F.col("term").alias("words"), "count", "songs"
    )


def count_corpus_ngrams(songs: DataFrame, stop: StopList) -> DataFrame:
    """Return every n-gram with its ``count`` across all lyrics."""
    return count_ngrams(
        tokenize_and_filter(repartition_if_small(songs.select("lyric")), stop), stop
    )


def compute_count_deltas(
    removed: DataFrame, added: DataFrame, stop: StopList
) -> DataFrame:
    """Return each non-zero ``change`` in n-gram counts caused by the ``removed`` and ``added`` lyrics."""
    signed = removed.select("lyric", F.lit(-1).alias("sign")).union(
        added.select("lyric", F.lit(1))
    )
    changes = count_ngrams(
        tokenize_and_filter(repartition_if_small(signed), stop, ["sign"]),
        stop,
        weight="sign",
    )
    return changes.withColumnRenamed("count", "change").filter(F.col("change") != 0)
