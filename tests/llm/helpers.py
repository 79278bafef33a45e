"""Small document tables for the corpus tests."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Rows with nulls, empty and blank texts, repeated rows and ids, and a very long text.
ODD = [
    (1, None, "en", "a", None), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 4), (4, "one", "en", None, 3),
    (5, "one two three four five six", "en", "a", 27), (5, "one two three four five six", "en", "a", 27),
    (5, "the same id holds another text here", None, "b", 35), (None, "no id at all but some words", "fr", "b", 27),
    (6, "long tail of words " * 20_000, "en", "b", 380_000), (7, "é" * 300 + " 漢字 \U0001f600", "fr", "b", 305),
]


def documents(spark, rows, **more):
    df = spark.createDataFrame([(*r, None, None, None)[:5] if len(r) == 2 else r for r in rows], SCHEMA)
    for name, value in more.items():
        df = df.selectExpr("*", f"{value} as {name}")
    return df


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)
