"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Each distinct shingle set emits its sketch blocks for every size band that could contain a match, and the blocks
   are used as join keys. By the pigeonhole principle, a set with too few shared blocks has no match.
2. The minimum set id for a block is the block's *hub*. All sets that share any block with a hub form its
   *neighbourhood*, so every similar pair falls in some neighbourhood without the pairs being materialized.
3. Neighbourhoods are partitioned into tiles of bounded size. Within a tile, pairs are filtered by sketch Hamming
   distance and then verified on their shingles. Only edges that merge two components are kept.
4. Tiles are compared with each other only for sets that are still disconnected, so a large cluster of
   near-duplicates takes linear work.

The result is exact up to collisions in the 64-bit shingle and set hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.llm import packs
from shiftwise.llm.batches import (
    Batches,
    flatten_list,
    list_array,
    map_batches,
    map_small_groups,
    slice_batches,
)
from shiftwise.llm.columns import (
    KEY_COLUMNS,
    key_columns,
    keyed_rows,
    aggregate_by_key,
    text_or_empty,
)
from shiftwise.llm.components import connected_components
from shiftwise.llm.parity_sketch import ShingleSets

# Target number of shingles per tile. Each set adds a fixed overhead, which also bounds the number of small sets.
TILE_SHINGLES = 400_000
_SET_OVERHEAD = 256
_BYTES_PER_SHINGLE = 6


def _assign_set_ids(texts: DataFrame, ngram: int) -> DataFrame:
    def compute_set_ids(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], ngram)
            yield [*batch.drop_columns("text").columns, sets.sizes, sets.ids]

    return map_batches(
        texts,
        compute_set_ids,
        "doc_id long, doc_key long, text_key int, n_shingles long, set_id long",
    )


def _find_candidate_neighbourhoods(
    texts: DataFrame, ngram: int, threshold: Fraction, n_shards: int
) -> DataFrame:
    """Return each ``set_id`` that may have a match, with the ``hubs`` of its neighbourhoods."""

    def emit_block_keys(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            yield ShingleSets.of_texts(batch["text"], ngram).block_keys(threshold)

    shared = packs.find_shared_key_entries(
        texts, emit_block_keys, ["block", "set_id", "band", "needed"], n_shards
    )
    by_set = shared.groupBy("set_id", "band", "needed").agg(
        F.collect_set("block").alias("blocks")
    )
    candidates = runtime.checkpoint_and_release(
        by_set.where(F.size("blocks") >= F.col("needed"))
    )
    blocks = candidates.select("set_id", F.explode("blocks").alias("block"))
    hubs = aggregate_by_key(
        blocks, ["block"], F.min("set_id").alias("hub"), F.count("*").alias("n_sets")
    )
    return (
        blocks.join(hubs.where("n_sets > 1"), "block")
        .groupBy("set_id")
        .agg(F.collect_set("hub").alias("hubs"))
    )


def _with_shingles(
    candidates: DataFrame, sets: DataFrame, texts: DataFrame, ngram: int
) -> DataFrame:
    """Add ``shingles`` to each candidate set, computed from one representative document."""

    def compute_shingles(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            batch_sets = ShingleSets.of_texts(batch["text"], ngram)
            yield [
                batch["set_id"],
                batch["hubs"],
                list_array(batch_sets.shingles.view(np.int64), batch_sets.offsets),
            ]

    doc_keys = (
        sets.groupBy("set_id")
        .agg(F.min(F.struct(*KEY_COLUMNS)).alias("key"))
        .select("set_id", "key.*")
    )
    representatives = (
        candidates.join(doc_keys, "set_id")
        .join(texts, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("set_id", "hubs", "text")
    )
    return map_batches(
        representatives,
        compute_shingles,
        "set_id long, hubs array<long>, shingles array<long>",
    )


def _sets_by_tile(
    batch: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[slice, ShingleSets]]:
    values, offsets = flatten_list(batch["shingles"])
    shingles = values.to_numpy().view(np.uint64)
    for start, stop in pairwise(tile_offsets.tolist()):
        set_offsets = offsets[start : stop + 1]
        yield slice(start, stop), ShingleSets(
            shingles[set_offsets[0] : set_offsets[-1]], set_offsets - set_offsets[0]
        )


def _find_links_in_tiles(
    tiled: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges connecting the similar sets in each ``tile``, skipping pairs that already share a ``root``."""

    def find_links(batch: pa.RecordBatch, tile_offsets: np.ndarray) -> Iterator[list]:
        ids, roots, pairs = batch["set_id"].to_numpy(), batch["root"].to_numpy(), []
        for tile, sets in _sets_by_tile(batch, tile_offsets):
            pairs += [
                (tile.start + a, tile.start + b)
                for a, b in sets.spanning_links(roots[tile], threshold)
            ]
        yield [
            ids[indices] for indices in np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        ]

    tiled_sets = tiled.select("tile", "set_id", "root").join(
        candidates.select("set_id", "shingles"), "set_id"
    )
    return map_small_groups(tiled_sets, "tile", find_links, "first long, second long")


def _set_weight() -> Column:
    return (F.size("shingles") + _SET_OVERHEAD).alias("weight")


def _random_tile(n_tiles_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("hub", "set_id", F.lit(seed)), F.col(n_tiles_col))


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to up to two random tiles per neighbourhood, so that components can span tiles."""
    tiles = F.array_distinct(
        F.array(
            *(F.xxhash64("hub", _random_tile("n_tiles", seed)) for seed in range(2))
        )
    )
    return members.select(
        "set_id", F.col("set_id").alias("root"), F.explode(tiles).alias("tile")
    )


def _remaining_tile_pairs(
    members: DataFrame, roots: DataFrame, tile_shingles: int
) -> DataFrame:
    """Pair tiles so that each set outside its neighbourhood's largest component is compared with every other member."""
    members = _with_roots(members, roots)
    components = members.groupBy("hub", "root").agg(F.sum("weight").alias("weight"))
    tile_counts = aggregate_by_key(
        components,
        ["hub"],
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil(F.max("weight") / tile_shingles).alias("n_settled"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_open"),
    )
    in_largest = F.col("root") == F.col("largest")
    n_open = F.col("n_open")
    tile_idx = F.when(in_largest, n_open + _random_tile("n_settled", 0)).otherwise(
        _random_tile("n_open", 0)
    )
    paired_tiles = F.sequence(
        F.lit(0), n_open - 1 + F.when(in_largest, 0).otherwise(F.col("n_settled"))
    )
    tiles = F.transform(
        paired_tiles,
        lambda idx: F.xxhash64(
            "hub", F.least(tile_idx, idx), F.greatest(tile_idx, idx)
        ),
    )
    return members.join(tile_counts.where(n_open > 0), "hub").withColumn(
        "tile", F.explode(tiles)
    )


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


def _cluster_candidates(
    candidates: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return the connected components of the candidate sets, using verified similar pairs as edges."""
    members = candidates.select("set_id", "hubs", _set_weight()).select(
        "set_id", "weight", F.explode("hubs").alias("hub")
    )
    tile_counts = aggregate_by_key(
        members, ["hub"], F.ceil(F.sum("weight") / tile_shingles).alias("n_tiles")
    )
    members = runtime.checkpoint(members.join(tile_counts, "hub"))
    roots = connected_components(
        _find_links_in_tiles(_assign_overlapping_tiles(members), candidates, threshold)
    )

    multi_tile_members = members.where("n_tiles > 1")
    if multi_tile_members.count() == 0:
        return roots
    links = _find_links_in_tiles(
        _remaining_tile_pairs(multi_tile_members, roots, tile_shingles),
        candidates,
        threshold,
    )
    return connected_components(links.union(roots))


def _count_similar_documents(
    members: DataFrame, candidates: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return partial ``n_links`` counts that sum, per ``set_id``, to the ``n_copies`` of similar sets in its ``hub``.

    Each pair of sets in a hub is compared in exactly one tile pair. Tasks return per-set counts, never the pairs.
    """

    def count_matches(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[list]:
        copies = batch["n_copies"].to_numpy()
        sides = batch["side"].to_numpy()
        counts = [
            sets.partner_weights(copies[rows], sides[rows], threshold)
            for rows, sets in _sets_by_tile(batch, tile_offsets)
        ]
        yield [batch["set_id"], np.concatenate(counts)]

    members = members.join(candidates.select("set_id", _set_weight()), "set_id")
    tile_counts = aggregate_by_key(
        members, ["hub"], F.ceil(F.sum("weight") / tile_shingles).alias("n_tiles")
    )
    member_sets = members.join(tile_counts, "hub").join(
        candidates.select("set_id", "shingles"), "set_id"
    )
    member_sets = member_sets.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    tile_idx = _random_tile("n_tiles", 0)
    other_idx = F.col("other")
    tile = F.xxhash64(
        "hub", F.least(tile_idx, other_idx), F.greatest(tile_idx, other_idx)
    ).alias("tile")
    side = (
        F.when(tile_idx == other_idx, F.col("set_id")).otherwise(tile_idx).alias("side")
    )
    tiled = member_sets.select(tile, side, "set_id", "n_copies", "shingles")
    return map_small_groups(tiled, "tile", count_matches, "set_id long, n_links long")


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _assign_components(
    docs: DataFrame, ngram: int, threshold: float, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row assignments (ids, ``n_shingles``, component's ``first`` key, ``component_id``) and candidates."""
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "ngram must be at least 1, and threshold lie above 0 and at most at 1"
        )
    exact_threshold = _as_fraction(threshold)
    texts = docs.select("doc_id", *key_columns(docs), text_or_empty())
    sets = runtime.checkpoint(_assign_set_ids(texts, ngram))
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = packs.shard_count(docs.sparkSession, n_shingles * _BYTES_PER_SHINGLE)

    candidates = _with_shingles(
        _find_candidate_neighbourhoods(texts, ngram, exact_threshold, n_shards),
        sets,
        texts,
        ngram,
    )
    candidates = runtime.checkpoint_and_release(candidates)
    clustered = _with_roots(
        sets, _cluster_candidates(candidates, exact_threshold, tile_shingles)
    )
    first_keys = aggregate_by_key(
        clustered,
        ["root"],
        F.min(F.struct(*KEY_COLUMNS)).alias("first"),
        F.min("doc_id").alias("least_id"),
    )
    has_shingles = F.col("n_shingles") > 0
    component_cols = {
        "first": F.when(has_shingles, F.col("first")).otherwise(F.struct(*KEY_COLUMNS)),
        "component_id": F.when(has_shingles, F.col("least_id")).otherwise(
            F.col("doc_id")
        ),
    }
    return clustered.join(first_keys, "root").withColumns(component_cols), candidates


def similarity_classes(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document's shingle set holds its distinct sequences of ``ngram`` words, with ASCII letters lowercased. A shorter
    document yields a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.

    Null texts and texts with no words have an empty set and no links. Rows with duplicate ids are reported
    separately. Rows with a null id are linked normally, but ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns an empty result.
    """
    assignments, _ = _assign_components(docs, ngram, threshold, tile_shingles)
    return assignments.select("doc_id", "n_shingles", "component_id")


def count_links(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the ``similarity_classes`` output plus ``n_links``, the exact number of other rows linked to each row.

    Exact duplicates, including repeated rows, count as links but are not compared. Null texts and texts with no
    words have no links. Unlike clustering, counting is quadratic in the number of *distinct* sets in a component;
    that work is distributed across tasks of bounded size.
    """
    assignments, candidates = _assign_components(docs, ngram, threshold, tile_shingles)
    non_empty = assignments.where("n_shingles > 0")
    copy_counts = aggregate_by_key(
        non_empty,
        ["set_id"],
        F.min("root").alias("hub"),
        F.count("*").alias("n_copies"),
    )
    copy_counts = runtime.checkpoint(copy_counts)
    match_counts = _count_similar_documents(
        copy_counts, candidates, _as_fraction(threshold), tile_shingles
    )
    link_counts = match_counts.union(
        copy_counts.select("set_id", F.col("n_copies") - 1)
    )
    result = assignments.join(
        aggregate_by_key(link_counts, ["set_id"], F.sum("n_links").alias("n_links")),
        "set_id",
        "left",
    )
    return result.select(
        "doc_id", "n_shingles", "component_id", F.zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep one row per ``similarity_classes`` component, choosing the lowest id and preserving all columns."""
    assignments, _ = _assign_components(docs, ngram, threshold, tile_shingles)
    first_keys = assignments.where(F.col("first") == F.struct(*KEY_COLUMNS)).select(
        *KEY_COLUMNS
    )
    return (
        keyed_rows(docs)
        .join(first_keys, KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )
