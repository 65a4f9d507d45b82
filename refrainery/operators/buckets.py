"""Find MinHash bucket collisions between lyrics.

In a large catalog, each lyric has hundreds of buckets and nearly all are singletons. Entries are therefore packed
into arrays by bucket shard for the shuffle, and only colliding entries are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrainery.execution import repartition_full_width
from refrainery.functions.sets import iter_list_slices, owners, group_by_shard, unpack

ENTRIES_PER_SHARD = 2_000_000


def find_bucket_collisions(
    banded: DataFrame, two_sided: bool, entry_count: int
) -> DataFrame:
    """Return (bucket, song_id, side, size, first_id) for the members of every bucket with at least two lyrics.

    If ``two_sided``, a bucket must contain lyrics from both sides. ``banded`` has columns (song_id, side, buckets),
    and ``entry_count`` is an approximate upper bound on its total number of bucket entries.
    """
    num_shards = max(
        entry_count // ENTRIES_PER_SHARD + 1,
        banded.sparkSession.sparkContext.defaultParallelism,
    )
    id_type = dict(banded.dtypes)["song_id"]

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lyrics in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_list_slices(batch["buckets"])
        ):
            keys, lengths = unpack(lyrics["buckets"])
            entries = (
                lyrics.drop_columns("buckets")
                .take(owners(lengths))
                .append_column("bucket", pa.array(keys))
            )
            yield group_by_shard(entries, (keys >> 32) % num_shards)

    def find_shard_collisions(shard: pa.Table) -> pa.Table:
        entries = pa.table(
            {
                name: pc.list_flatten(shard[name])
                for name in ("bucket", "song_id", "side")
            }
        )
        keys = np.sort(entries["bucket"].to_numpy())
        duplicate_keys = pa.array(np.unique(keys[1:][keys[1:] == keys[:-1]]))
        members = entries.filter(pc.is_in(entries["bucket"], duplicate_keys))
        members = members.sort_by([("bucket", "ascending"), ("song_id", "ascending")])
        _, starts, sizes = np.unique(
            members["bucket"].to_numpy(), return_index=True, return_counts=True
        )
        bucket_indices = owners(sizes)
        side1_counts = np.bincount(bucket_indices, members["side"].to_numpy())
        members = members.append_column("size", pa.array(sizes[bucket_indices]))
        members = members.append_column(
            "first_id", members["song_id"].take(starts[bucket_indices])
        )
        return (
            members.filter(
                ((side1_counts > 0) & (side1_counts < sizes))[bucket_indices]
            )
            if two_sided
            else members
        )

    packed = banded.select(
        "song_id", F.col("side").cast("tinyint"), "buckets"
    ).mapInArrow(
        pack_by_shard,
        f"shard bigint, song_id array<{id_type}>, side array<tinyint>, bucket array<bigint>",
    )
    by_shard = repartition_full_width(packed, "shard", at_least=num_shards).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        find_shard_collisions,
        f"bucket bigint, song_id {id_type}, side tinyint, size bigint, first_id {id_type}",
    )
