"""Remove exact and near-duplicate lines across a corpus, using only DataFrame functions.

Two lines within ``k`` edits of each other become equal when at most ``k`` characters are deleted from each (Bocek,
Hunt and Stiller 2007). Candidate pairs are therefore found by joining on hashes of each line's deletion variants,
then verified by edit distance.

A line has about as many variants as characters, so two lossless pruning steps run first. Lines within ``k`` edits
share one of ``k + 1`` segments, so a line with no shared segment needs no variants. Among lines that share a segment,
the common prefix and suffix do not affect edit distance, so variants are generated only for the *core* between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.llm.columns import (
    KEY_COLUMNS,
    WORD_PATTERN,
    key_columns,
    keyed_rows,
    let,
    aggregate_by_key,
)

# Length bucket width, in characters per allowed edit. Lines in the same bucket are segmented the same way.
_CLASS_WIDTH = 8
# Maximum number of 64-bit words in the broadcast bitmap of shared segments.
_BITMAP_WORDS = 1 << 20
# Variant generation is quadratic in core length, so cores longer than this are segmented again first.
_LONG_CORE = 2_000


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a position struct (``place``) that sorts in corpus order."""
    exploded = docs.select(*key_columns(docs), F.split("text", "\n").alias("lines"))
    exploded = exploded.select(
        *KEY_COLUMNS, F.posexplode_outer("lines").alias("line_no", "line")
    )
    return exploded.where(F.col("line").rlike(WORD_PATTERN)).select(
        F.struct(*KEY_COLUMNS, "line_no").alias("place"), "line"
    )


def _pieces(text: Column, seed: Column, max_edits: int) -> Column:
    """Return segment hashes such that any two texts within ``max_edits`` edits share at least one.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after it (Li et al. 2011).
    Segments are therefore anchored to the nearer end and shifted by up to the number of edits allowed on that side.
    """
    length = F.length(text)
    width = _CLASS_WIDTH * max_edits

    def hash_segments(bucket: Column) -> Column:
        size = F.floor(bucket * width / (max_edits + 1)).cast("int")
        hashes = []
        for index in range(max_edits + 1):
            n_after = max_edits - index
            start = index * size if index <= n_after else length - (n_after + 1) * size
            shifts = range(-min(index, n_after), min(index, n_after) + 1)
            hashes += [
                F.xxhash64(
                    seed, bucket, F.lit(index), text.substr(start + shift + 1, size)
                )
                for shift in shifts
            ]
        return F.array(*hashes)

    buckets = F.sequence(
        F.floor(F.greatest(length - max_edits, F.lit(0)) / width),
        F.floor(length / width),
    )
    return F.array_distinct(F.flatten(F.transform(buckets, hash_segments)))


def _line_pieces(max_edits: int, min_chars: int) -> Column:
    line = F.col("line")
    if max_edits == 0:
        return F.lit(None).cast("array<long>")
    return F.when(F.length(line) >= min_chars, _pieces(line, F.lit(0), max_edits))


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return the positions of lines that exactly duplicate an earlier line."""
    hash_cols = ["digest", "check"]
    first_seen = aggregate_by_key(
        fingerprints,
        hash_cols,
        F.min("place").alias("first"),
        F.count("*").alias("n_places"),
    )
    return (
        fingerprints.join(first_seen.where("n_places > 1"), hash_cols)
        .where("place > first")
        .select("place")
    )


def _find_candidate_groups(
    lines: DataFrame, fingerprints: DataFrame, segments: Column
) -> DataFrame:
    """Return each distinct line (as ``core``) and its earliest ``place`` per ``group`` of lines sharing a segment.

    A fixed-size bitmap filters the scan to avoid shuffling the text of non-candidate lines. False positives end up
    in singleton groups.
    """
    group = F.col("group")
    word_idx = F.pmod(F.shiftright(group, 6), F.lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, cast(`group` & 63 as int))")
    digests = fingerprints.select("digest", F.explode("pieces").alias("group")).groupBy(
        "group"
    )
    shared_segments = digests.agg(
        (F.min("digest") < F.max("digest")).alias("shared")
    ).where("shared")
    bitmap = shared_segments.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )

    exploded = lines.select(
        "place", F.col("line").alias("core"), F.explode(segments).alias("group")
    )
    candidates = exploded.join(
        F.broadcast(bitmap),
        (word_idx == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0),
        "semi",
    )
    return candidates.groupBy("group", "core").agg(F.min("place").alias("place"))


def _common_prefix_length(first: Column, second: Column, limit: Column) -> Column:
    """Return the common prefix length of two strings, capped at ``limit``, using binary search."""

    def extend_prefix(acc: Column, step: Column) -> Column:
        length = acc + step
        return F.when(
            (length <= limit) & (F.left(first, length) == F.left(second, length)),
            length,
        ).otherwise(acc)

    return F.aggregate(
        F.lit([1 << bit for bit in range(30, -1, -1)]), F.lit(0), extend_prefix
    )


def _trim_common_affixes(members: DataFrame) -> DataFrame:
    """Drop singleton groups and strip the prefix and suffix common to all cores in each group."""
    core = F.col("core")
    bounds = aggregate_by_key(
        members,
        ["group"],
        F.min(core).alias("least"),
        F.max(core).alias("greatest"),
        F.min(F.reverse(core)).alias("least_reversed"),
        F.max(F.reverse(core)).alias("greatest_reversed"),
        F.min(F.length(core)).alias("shortest"),
    )
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    min_len = F.col("shortest")
    affix_lengths = (
        bounds.where(F.col("least") < F.col("greatest"))
        .withColumn(
            "head", _common_prefix_length(F.col("least"), F.col("greatest"), min_len)
        )
        .withColumn(
            "tail",
            _common_prefix_length(
                F.col("least_reversed"),
                F.col("greatest_reversed"),
                min_len - prefix_len,
            ),
        )
    )
    trimmed = core.substr(
        prefix_len + 1, F.length(core) - prefix_len - suffix_len
    ).alias("core")
    return members.join(
        affix_lengths.select("group", prefix_len, suffix_len), "group"
    ).select("group", "place", trimmed)


def _shorten_cores(members: DataFrame, max_edits: int) -> DataFrame:
    """Trim common affixes, then re-segment groups with long cores while the longest core keeps shrinking."""
    cores = runtime.checkpoint(_trim_common_affixes(members))
    prev_max_len = float("inf")
    while (
        _LONG_CORE
        < (max_len := cores.agg(F.max(F.length("core"))).first()[0] or 0)
        < 0.9 * prev_max_len
    ):
        long_groups = (
            cores.where(F.length("core") > _LONG_CORE).select("group").distinct()
        )
        segments = F.explode(_pieces(F.col("core"), F.col("group"), max_edits)).alias(
            "group"
        )
        regrouped = cores.join(long_groups, "group", "semi").select(
            segments, "place", "core"
        )
        cores = runtime.checkpoint(
            cores.join(long_groups, "group", "anti").unionByName(
                _trim_common_affixes(regrouped)
            )
        )
        prev_max_len = max_len
    return cores


def _generate_deletion_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Hash each core's ``variant`` and deleted positions (``gaps``) for every deletion of up to ``max_edits`` chars."""
    remaining, pos = F.col("rest"), F.col("at")
    variants = cores.select(
        "group",
        "place",
        F.col("core").alias("rest"),
        F.lit(0).alias("from"),
        F.lit(0).alias("gaps"),
    )
    for _ in range(max_edits):
        # The position past the last character is a sentinel for no further deletions.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("from", F.length(remaining)))
        ).withColumns(
            {
                "rest": F.overlay(remaining, F.lit(""), pos + 1, F.lit(1)),
                "from": pos,
                "gaps": F.hash(
                    "gaps", F.when(pos < F.length(remaining), pos).otherwise(-1)
                ),
            }
        )
    return variants.select(
        "group", "place", "gaps", F.xxhash64("group", remaining).alias("variant")
    )


def _find_near_duplicates(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of cores within ``max_edits`` edits of an earlier core in the same group.

    If a core matches another through some variant and gaps, it also matches the earliest core with that variant and
    gaps. Joining only to that core (``leader``) avoids a quadratic join when many lines share a variant.
    """
    variants = _generate_deletion_variants(cores, max_edits)
    first_seen = (
        variants.groupBy("variant", "gaps")
        .agg(F.min("place").alias("leader"))
        .drop("gaps")
    )
    pairs = (
        variants.join(first_seen, "variant")
        .where("leader < place")
        .select("group", "place", "leader")
        .distinct()
    )
    earlier_cores = cores.select(
        "group", F.col("place").alias("leader"), F.col("core").alias("earlier")
    )
    core_pairs = pairs.join(cores, ["group", "place"]).join(
        earlier_cores, ["group", "leader"]
    )
    return core_pairs.where(F.levenshtein("core", "earlier", max_edits) >= 0).select(
        "place"
    )


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each original ``row`` with its ``removed_lines`` and deduplicated ``text``."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = _explode_lines(docs)
    segments = _line_pieces(max_edits, min_chars)
    hashes = (
        F.xxhash64("line").alias("digest"),
        F.hash("line").alias("check"),
        segments.alias("pieces"),
    )
    fingerprints = runtime.checkpoint(lines.select("place", *hashes))
    duplicates = _find_exact_duplicates(fingerprints)
    if max_edits:
        members = runtime.checkpoint(
            _find_candidate_groups(lines, fingerprints, segments)
        )
        duplicates = duplicates.union(
            _find_near_duplicates(_shorten_cores(members, max_edits), max_edits)
        )
    removals = (
        duplicates.select("place.*")
        .groupBy(KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(retained_line_nos, lambda line_no: all_lines[line_no])
        )

    text = F.col("row.text")
    deduped_text = F.when(F.col("removed").isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (
        keyed_rows(docs)
        .join(removals, KEY_COLUMNS, "left")
        .select("row", removed.alias("removed_lines"), deduped_text.alias("text"))
    )


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Return each row's ``doc_id``, ``removed_lines`` (zero-based line numbers) and deduplicated ``text``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if it matches any
    earlier line, even one that was itself removed. Lines match if they are equal, or if both have at least
    ``min_chars`` characters and their Levenshtein distance is at most ``max_edits``.

    Blank lines are always kept, so null and empty texts are unchanged. Null ids sort last, and rows that share an id
    are ordered by text hash. Rows with the same id and text are treated as one document and each get the same result.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _remove_duplicate_lines(docs, max_edits, min_chars).select(
        "row.doc_id", "removed_lines", "text"
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Apply ``dedup_lines`` to ``docs``, preserving all columns and dropping rows that lose all their words."""
    deduped = _remove_duplicate_lines(docs, max_edits, min_chars)
    retained = deduped.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
