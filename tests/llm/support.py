"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.support import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}

SYLLABLES = {
    "en": ["th", "er", "ing", "ou", "wh", "and", "ly", "st"],
    "de": ["sch", "ung", "ä", "keit", "zu", "pf", "ein", "ß"],
    "ru": ["ко", "ли", "ств", "ны", "ра", "же", "по", "ть"],
}

# Column names the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "score",
    "document",
    "copies",
    "set_id",
    "found",
    "row",
    "words",
    "blocks",
    "label",
    "a.b",
)


def words(count, seed, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count, seed, lang="en"):
    return " ".join(words(count, seed, lang))


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def corpus(spark, rows):
    """Build a three-partition DataFrame from texts or ``(doc_id, text[, lang])`` tuples, adding conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = DOCUMENT_SCHEMA | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    records = [
        dict(zip(DOCUMENT_SCHEMA, row))
        | dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS))
        for row in rows
    ]
    return create_df(spark, schema, records).repartition(3)


def make_edge_case_rows(long_text):
    """Return rows covering nulls, empty text, a duplicate row, an id with two texts, and a very long text."""
    return [
        (None, None, None),
        (None, "no id here", "en"),
        (9001, None, "en"),
        (9002, "", None),
        (9003, "?! 42", "en"),
        (9004, "twice the same", "en"),
        (9004, "twice the same", "en"),
        (9005, "one id", "en"),
        (9005, long_text, "en"),
    ]
