"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from tests.tables import create_df

_SYLLABLES = (
    "an be cö do el fi gü ha in jo ké lu mi no or pa qu ré st ti un 語 ση".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "no\u00a0break \u2003em \x1cseparator \x85next \x00nul",
    "it's we'll THEY'RE 12345 3.14 #*$%&|<> <|endoftext|>",
    "trailing spaces  \n\n  and lines\r\n\r\n ",
    "🙂 👩\u200d👩\u200d👧 e\u0301 ÀÉ àé 漢字かな",
    "a b c a b c\na b c\na b c\n \n \n",
]


def generate_text(seed, num_words):
    """Generate `num_words` synthetic words with random punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    )


def mutate_text(text, seed, num_edits):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[f"new{rng.randrange(99)}"], [words[i]] * 2, [""]]
        )
    return " ".join(words)


def make_edge_case_rows():
    """Build (ID, text) rows with nulls, ties, duplicate rows, a duplicate ID and a very long text."""
    first = generate_text("first", 80)
    second = generate_text("second", 80)
    id_edge_cases = [
        (None, first),
        (None, second),
        (None, second),
        (-3, first),
        (2**62, first + " more"),
    ]
    duplicates = [
        (50, second[:200]),
        (50, second[:200]),
        (50, generate_text("third", 60)),
        (51, None),
        (52, ""),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *id_edge_cases,
        *duplicates,
        (60, generate_text("long", 30_000)),
    ]


def make_documents_df(spark, rows):
    """Create a DataFrame with multiple partitions from (ID, text) rows."""
    return create_df(spark, "doc_id long, text string", *rows).repartition(3)


def with_conflicting_columns(df, *column_names):
    """Add the named columns, a column with a dot in its name, and a map column."""
    extra_exprs = [f"'mine' AS `{name}`" for name in (*column_names, "with.dot")]
    return df.selectExpr("*", *extra_exprs, "map('k', 1) AS attributes")
