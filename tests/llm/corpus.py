"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "row",
    "size",
    "score",
    "spans",
    "label",
    "fingerprint",
    "group",
    "copies",
    "result",
    "place",
)

SYLLABLES = {
    "north": "sk tr vo rn ulf bj ork hel gr und".split(),
    "south": "la mi ña ci ón be lo ta que so".split(),
    "east": "жи ко ва ле ни ст ро да му пе".split(),
}


def prose(seed, n_words, language="north"):
    """Generate random words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def documents(spark, rows, partitions=2):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, prose("long", 30_000)),
        (9005, prose("twice", 80)),
        (9005, prose("twice", 80)),
        (9006, prose("one of two", 80)),
        (9006, prose("other of two", 80)),
        (None, prose("nameless", 80)),
        (None, None),
    ]


def sort_null_safe(rows):
    """Return the rows as tuples in a deterministic order, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)
