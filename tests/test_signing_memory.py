"""Encoding and computing signatures for a full Arrow batch must use no more memory than for a partial batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from refrainery.functions.sets import SetIndex, pack


@pytest.fixture
def in_process(monkeypatch):
    """Patch ``F.arrow_udf`` so that UDFs return their underlying Python function, which can be called in process."""

    def fake_decorator(func):
        def fake_udf(_):
            return func

        fake_udf.asNondeterministic = lambda: fake_udf
        return fake_udf

    monkeypatch.setattr(F, "arrow_udf", lambda _: fake_decorator)


def measure_peak_bytes(func, batch):
    tracemalloc.start()
    try:
        assert sum(map(len, func(iter([batch])))) == len(batch)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scoring_peak_memory_stays_bounded_as_seed_count_grows():
    def make_signatures(count):
        return (
            np.arange(count)[:, None] % 40 * 1000 + np.arange(1000)
        ).ravel(), np.full(count, 1000)

    def measure_scoring_peak(num_seeds):
        index = SetIndex(*make_signatures(num_seeds))
        song_signatures = make_signatures(256)
        expected = 1000 * (np.arange(256)[:, None] % 40 == np.arange(num_seeds) % 40)
        np.testing.assert_array_equal(index.overlaps(*song_signatures), expected)
        return measure_peak_bytes(
            lambda _: [index.overlaps(*song_signatures)], range(256)
        )

    assert measure_scoring_peak(1600) <= 1.5 * measure_scoring_peak(200)
