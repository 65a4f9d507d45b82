"""Streaming jobs over record files. Results do not depend on arrival order or batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from refrainery.execution import checkpoint, repartition_if_small
from refrainery.operators import ngrams, records
from refrainery.operators.near_copies import with_terms
from refrainery.operators.relational import anti_join
from refrainery.operators.similarity import Seeds, matches_above
from refrainery.operators.stoplist import StopList
from refrainery.sources.store import ChangeSet, TableSpec, TableStore
from refrainery.sources.tables import SCHEMAS
from refrainery.streaming.sink import create_store_writer
from refrainery.streaming.state import LatestVersionAggregator, deduplicate_stream

SONG_KEY = ["song_id"]
SECONDS_PER_DAY = 86_400

CATALOG_TABLES = {
    "songs": TableSpec(
        f"{SCHEMAS['songs']}, file_id bigint, written_at timestamp", SONG_KEY
    ),
    "performers": TableSpec(SCHEMAS["performers"], SONG_KEY),
    "genres": TableSpec(SCHEMAS["genres"], SONG_KEY),
    "quarantine": TableSpec(f"{SCHEMAS['record_files']}, verdict string", ["file_id"]),
}
DAILY_REPORT_TABLES = {
    "counts": TableSpec(
        "day date, n int, words string, count bigint",
        ["day", "n", "words"],
        counters=True,
        partition_by=["day"],
    ),
    "reports": TableSpec(
        "day date, n int, place int, words string, count bigint", ["day", "n"]
    ),
}
PERFORMER_COUNT_TABLES = {
    "counts": TableSpec(
        "performer string, count bigint, songs bigint", ["performer"], counters=True
    ),
    "casts": TableSpec(
        "song_id bigint, performers array<string>", SONG_KEY, slotted=True
    ),
}
ALERT_TABLES = {
    "alerts": TableSpec(
        "file_id bigint, song_id bigint, seed_id bigint, jaccard double",
        ["file_id"],
        slotted=True,
    )
}
LATEST_RECORDS = LatestVersionAggregator(SONG_KEY, records.VERSION_COLUMNS)


def ingest_records(files: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each song's latest valid record into ``CATALOG_TABLES`` and quarantine invalid files.

    Song versions are tracked in streaming state, so a batch only writes to the tables and never reads them.
    """

    def build_changes(batch_df: DataFrame) -> dict[str, ChangeSet]:
        latest_df = checkpoint(
            records.parse_records(
                repartition_if_small(LATEST_RECORDS.winners(batch_df))
            )
        )
        rejected_df = records.get_rejected_records(batch_df.filter("fault IS NOT NULL"))
        tables = records.build_catalog_tables(latest_df) | {
            "songs": latest_df,
            "quarantine": rejected_df,
        }
        return {name: ChangeSet(df) for name, df in tables.items()}

    tracked_df = LATEST_RECORDS.track(records.get_valid_records(files))
    invalid_df = records.with_faults(files).filter("fault IS NOT NULL")
    return create_store_writer(
        tracked_df.unionByName(invalid_df, allowMissingColumns=True),
        store,
        build_changes,
    )


def count_performers(files: DataFrame, store: TableStore) -> DataStreamWriter:
    """Incrementally update ``PERFORMER_COUNT_TABLES``, retracting the credits of superseded records.

    Each batch applies only deltas to the counts and looks up stored performers only for the songs it updates.
    """

    def count_credits(df: DataFrame, sign: int) -> DataFrame:
        grouped = df.select(
            "song_id", F.explode("performers").alias("performer")
        ).groupBy("performer")
        return grouped.agg(
            (F.count("*") * sign).alias("count"),
            (F.count_distinct("song_id") * sign).alias("songs"),
        )

    def build_changes(batch_df: DataFrame) -> dict[str, ChangeSet]:
        latest_df = LATEST_RECORDS.winners(batch_df)
        previous_df = store.look_up(
            "casts", LATEST_RECORDS.seen_before(batch_df, latest_df).select("song_id")
        )
        return {
            "counts": ChangeSet(
                count_credits(latest_df, 1).union(count_credits(previous_df, -1))
            ),
            "casts": ChangeSet(latest_df),
        }

    performers_df = records.parse_records(records.get_valid_records(files)).select(
        "song_id", "file_id", "written_at", "performers"
    )
    return create_store_writer(
        LATEST_RECORDS.track(performers_df), store, build_changes
    )


def report_daily_ngrams(
    files: DataFrame, store: TableStore, stop: StopList, k: int = ngrams.REPORT_SIZE
) -> DataStreamWriter:
    """Update ``DAILY_REPORT_TABLES`` with the ``k`` most frequent n-grams for each UTC day.

    Counts are stored in a table partitioned by day, and each batch reads only the partitions it affects.
    Streaming state holds only file IDs.
    """

    def build_changes(batch_df: DataFrame) -> dict[str, ChangeSet]:
        tokenized_df = ngrams.tokenize_and_filter(
            records.parse_records(repartition_if_small(batch_df)), stop, ["day"]
        )
        delta_df = checkpoint(ngrams.count_ngrams(tokenized_df, stop, ["day"]))
        counts_df = delta_df.union(store.look_up("counts", batch_df.select("day")))
        totals_df = counts_df.groupBy("day", "n", "words").agg(
            F.sum("count").alias("count")
        )
        return {
            "counts": ChangeSet(delta_df),
            "reports": ChangeSet(ngrams.get_top_ngrams(totals_df, k, ["day"])),
        }

    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / SECONDS_PER_DAY))
    dated_df = records.get_valid_records(files).select(
        "file_id", day.alias("day"), "body"
    )
    return create_store_writer(
        deduplicate_stream(dated_df, ["file_id"]), store, build_changes
    )


def alert_on_resemblance(
    files: DataFrame, store: TableStore, watched: DataFrame, threshold: float = 0.3
) -> DataStreamWriter:
    """Write an alert to ``ALERT_TABLES`` when a lyric's similarity to a ``watched`` song is at least ``threshold``.

    Redelivered records are deduplicated against the stored alerts, so the stream is stateless.
    """
    seeds = Seeds(with_terms(watched.select("song_id", "lyric")))

    def build_changes(batch_df: DataFrame) -> dict[str, ChangeSet]:
        existing_alerts_df = store.look_up("alerts", batch_df.select("file_id"))
        candidates_df = anti_join(batch_df.distinct(), existing_alerts_df, ["file_id"])
        lyrics_df = records.parse_records(repartition_if_small(candidates_df)).select(
            "file_id", "song_id", "lyric"
        )
        return {
            "alerts": ChangeSet(matches_above(with_terms(lyrics_df), seeds, threshold))
        }

    return create_store_writer(records.get_valid_records(files), store, build_changes)
