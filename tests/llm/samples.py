"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()
VOCABULARY = [a + b for a in _SYLLABLES for b in _SYLLABLES]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "score words span marks node class bucket count row rate copy digest removed".split()

# Nulls in every column, empty and blank texts, a duplicate row, and an ID with two texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n "),
    (-4, "One"),
    (None, "a row without an id"),
    (-5, "a row that was delivered twice, ÄÖ 😀 \0 and all"),
    (-5, "a row that was delivered twice, ÄÖ 😀 \0 and all"),
    (-6, "a first version"),
    (-6, "the second version"),
]


def generate_text(seed, num_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def replace_random_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, **column_types):
    """Create a DataFrame from tuples, in up to three partitions, with the conflicting columns added."""
    columns = {
        name: pa.array([row[i] for row in rows], data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def create_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def apply_document_rules(rows):
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
