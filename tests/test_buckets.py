"""Tests for finding bucket collisions without exploding entries into rows, using tasks of bounded size."""

from collections import defaultdict

import numpy as np
import pytest

from refrainery.operators import buckets
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("two_sided", [False, True])
def test_finds_all_bucket_collisions_across_shards(spark, monkeypatch, two_sided):
    monkeypatch.setattr(buckets, "ENTRIES_PER_SHARD", 100)
    rng = np.random.default_rng(1)
    members_by_bucket = defaultdict(list)
    keys = rng.integers(-(2**63), 2**63, 900)
    rows = [
        (2**40 - i, i % 2, rng.choice(keys, i % 7, replace=False).tolist())
        for i in range(300)
    ]
    for song_id, side, bucket_keys in rows:
        for key in bucket_keys:
            members_by_bucket[key].append((song_id, side))
    collisions = {
        key: members
        for key, members in members_by_bucket.items()
        if len({side if two_sided else song for song, side in members}) > 1
    }
    banded_df = create_df(
        spark, "song_id bigint, side int, buckets array<bigint>", rows
    )
    expected = [
        (key, *member, len(members), min(members)[0])
        for key, members in collisions.items()
        for member in members
    ]
    assert_rows(buckets.find_bucket_collisions(banded_df, two_sided, 900), expected)
