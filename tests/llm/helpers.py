"""Helpers for building small synthetic corpora and inspecting results."""

import random

from keyfold.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own intermediate columns.
CLASHING_NAMES = (
    "id doc row size shard slot block key tile cell root label terms hits n_words pieces kind value new before "
    "position weight target content copy order fingerprint _salt _range _weight _identity"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "é😀 \x00 Ｚ", "a " * 3000]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate synthetic sentences deterministically from a seed."""
    rng = random.Random(seed)
    syllables = (
        "an bé cho del er fin gu hal is jo ken lü mar no ot pra qui ros su tha".split()
    )

    def generate_word():
        word_id = int(vocab_size ** rng.random())
        return "".join(
            syllables[word_id // 20**place % 20]
            for place in range(3)
            if word_id >= 20**place
        )

    return " ".join(
        generate_word() + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(num_words)
    )


def make_documents_df(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame with multiple partitions."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (n, text, "en", source, text and len(text) or None)
        for n, text, source in zip(ids, texts, sources)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CLASHING_NAMES),
        "map(1, 2) AS `odd.name`",
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, column, id_col="doc_id"):
    return {row[id_col]: row[column] for row in collect_dicts(df)}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
