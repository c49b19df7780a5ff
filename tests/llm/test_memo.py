"""Test that the batch cache returns the wrapped function's results regardless of cache state."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftwise.llm.memo import BoundedBytesCache


def query_memo(cache, numbers, n_hashes=1 << 32):
    keys = pa.array([b"%d" % number for number in numbers], type=pa.large_binary())
    return cache(keys, np.array(numbers, dtype=np.uint64) * 7919 % n_hashes).to_pylist()


@pytest.mark.parametrize("n_hashes", [1, 7, 1 << 32])
@pytest.mark.parametrize("max_bytes", [0, 1_000, 1 << 20])
def test_cache_is_correct_and_bounded_despite_hash_collisions(max_bytes, n_hashes):
    cache = BoundedBytesCache(lambda key: key[1:] * 2, max_bytes)
    rng = random.Random(0)
    for batch_size in [0, 1, 30, 0, 100, *[20] * 20]:
        numbers = rng.choices(range(150), k=batch_size)
        assert query_memo(cache, numbers, n_hashes) == [
            (b"%d" % number)[1:] * 2 for number in numbers
        ]
        assert cache.nbytes <= max_bytes


def test_hot_key_is_computed_once_despite_evictions():
    computed_keys = []
    cache = BoundedBytesCache(lambda key: computed_keys.append(key) or key, 1_000)
    for start in range(1, 500, 5):
        query_memo(cache, [0, *range(start, start + 5)])
    assert computed_keys.count(b"0") == 1
