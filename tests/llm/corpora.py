"""Synthetic text data and reference implementations shared across tests."""

import random
import re

# Column names the operators also use internally, included to check that input columns do not collide with them.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "text_key",
    "score",
    "block",
    "line",
    "kept",
    "removed",
    "set_id",
    "host",
    "first",
)

# Nulls, blank text, a duplicate row, a duplicate ID, extreme IDs, and characters of every UTF-8 byte length.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "One"),
    (9005, "the same row, listed twice"),
    (9005, "the same row, listed twice"),
    (9006, "one id with a first text"),
    (9006, "and then that id with a second text"),
    (None, "a text that has no id"),
    (None, None),
    (-(2**63), "\x00\x1c\x85 Éa ÉA   漢字 かな 🙂🙂 İſ\n\nend\n"),
]


def table(spark, rows, partitions=3):
    """Create a checkpointed DataFrame from (doc_id, text) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return (
        spark.createDataFrame(padded_rows, schema).repartition(partitions).checkpoint()
    )


def random_words(seed, n_words, vocab_size=400):
    """Generate random words, with frequencies skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def random_chars(seed, size, alphabet="abcdefgh"):
    """Generate a random string of ``size`` characters from ``alphabet``."""
    return "".join(random.Random(seed).choices(alphabet, k=size))


def apply_random_edits(seed, items, n_edits, new_values):
    """Return a copy of ``items`` with random insertions, deletions and substitutions, sampling from ``new_values``."""
    rng, items = random.Random(seed), list(items)
    for _ in range(n_edits):
        index = rng.randrange(len(items))
        edit_type = rng.randrange(3)
        items[index : index + (edit_type > 0)] = [rng.choice(new_values)] * (
            edit_type < 2
        )
    return items


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return [word.encode().lower() for word in words(text)]


def edit_distances(pattern, text, anywhere=False):
    """Return the last row of the edit-distance matrix; ``anywhere`` lets a match start at any position in ``text``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def sort_rows(rows):
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
