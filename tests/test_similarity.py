import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from refrainery.functions.sets import SetIndex, unpack
from refrainery.sources.tables import Tables

SIGNATURE_SCHEMA = "song_id bigint, name string, artist string, hashes array<int>"
SETS_STRATEGY = st.lists(st.frozensets(st.integers(-20, 20)), min_size=1, max_size=12)


@settings(deadline=None, database=None, derandomize=True)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_set_index_counts_exact_overlaps(left, right):
    rows, columns = (
        unpack(pa.array(map(list, sets), pa.list_(pa.int64())))
        for sets in (left, right)
    )
    np.testing.assert_array_equal(
        SetIndex(*columns).overlaps(*rows), [[len(a & b) for b in right] for a in left]
    )
