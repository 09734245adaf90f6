import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, doc long, size long, node long, of string, places int"


def made_up_documents():
    """Invented texts: near and exact copies, shared passages and lines,
    repeated words, nulls, odd white space and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(600)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = text(60), "A line that  many hold."
    texts = [None, "", " \t\n", "one", "One", "two words", "é ü x  日本 　end", "a " * 300, text(30_000)]
    for i in range(60):
        base = text(rng.randint(30, 300)).split(" ")
        texts.append(" ".join(base))
        for _ in range(i % 4):
            near = [w if rng.random() > 0.04 else rng.choice(words) for w in base]
            texts.append(" ".join(near).upper() if i % 7 == 0 else " ".join(near))
        if i % 5 == 0:
            texts += [" ".join(base), text(20) + "\n" + passage + "\n " + line.lower() + "\r\n" + text(9), line + "\n\n" + line + "\n" + text(50)]
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def texts():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a documents table with further columns of awkward names."""
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], 0, "r", 7, 8, 9, "of", 1) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="session")
def repeated(spark, texts):
    """Rows with null ids and rows that repeat."""
    rows = [(None, t, "en", "a", 0, "r", 7, 8, 9, "of", 1) for _, t in texts[:12]] + [(1, texts[20][1], "en", None, 0, "r", 7, 8, 9, "of", 1)] * 3
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
