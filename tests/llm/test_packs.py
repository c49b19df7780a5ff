"""Test span hashing and the packed shuffle."""

from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from shiftwise.llm import arrays, packs


@pytest.fixture
def entries():
    return lambda batches: (
        packs.make_table(*(column.to_numpy() for column in batch.columns))
        for batch in batches
    )


def test_span_hashes_depend_only_on_content():
    data = np.frombuffer(
        b"\0\0" + b"abcdefgh" * 4 + b"\0" * 20 + b"bacdefghabcdefgh", dtype=np.uint8
    )
    starts, ends = np.triu_indices(len(data) + 1)
    contents = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    hashes = arrays.hash_spans(data, starts, ends - starts).tolist()
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))


def test_sharded_table_is_compressed_and_round_trips():
    table = packs.make_table(
        np.sort(arrays.mix64(np.arange(50_000, dtype=np.uint64))),
        np.arange(50_000) % 3 - 1,
    )
    shards, packed = packs.deal(table, 7)
    assert (
        shards.tolist() == list(range(7)) and sum(map(len, packed)) < table.nbytes / 2
    )
    assert_array_equal(packs.concat_packs(packed)[0], table)


@pytest.mark.parametrize("fan_out", [2, 3, packs.FAN_OUT])
def test_finds_shared_key_entries_with_hot_key_and_duplicates(
    spark, monkeypatch, entries, fan_out
):
    monkeypatch.setattr(packs, "FAN_OUT", fan_out)
    df = spark.range(3000, numPartitions=5)
    df = df.selectExpr(
        "if(id % 3 = 0, 7, xxhash64(id % 2200)) AS key", "id % 2500 AS own"
    )
    df = df.union(df.where("own % 2 = 0"))

    distinct_entries = set(df.collect())
    key_counts = Counter(key for key, _ in distinct_entries)
    actual = packs.find_shared_key_entries(df, entries, ["key", "own"], 6).collect()
    assert set(actual) == {
        entry for entry in distinct_entries if key_counts[entry.key] > 1
    }


def test_two_stage_shuffle_avoids_small_packs_with_many_shards(
    spark, monkeypatch, entries
):
    df = spark.range(8000, numPartitions=16).selectExpr("xxhash64(id) AS key", "id")
    n_single_stage_packs = packs._shuffle_to_shards(df, entries, 400).count()
    monkeypatch.setattr(packs, "FAN_OUT", 20)
    assert (
        packs._shuffle_to_shards(df, entries, 400).count()
        == 400
        < n_single_stage_packs / 10
    )
