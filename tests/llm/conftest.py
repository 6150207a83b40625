import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, blank, repeated, accented and very long ones."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    return [
        None, "", " \t\n", "One line", "one line  ", "É\nÉ", "é\né", long, long, long + " more", "a\n\nb\n\n", "12345", "x" * 50_000,
        "Ünï cödé ß   no-break", "One line", "tab\tand\x0bvertical",
    ]


@pytest.fixture
def documents(spark, odd_texts):
    """The odd texts with null and repeated ids, a repeated row, and columns whose names operators use themselves."""
    ids = [*range(len(odd_texts) - 3), None, 5, 5]
    rows = [(i, t, None if n % 5 == 0 else f"s{n % 3}", "en", n, "x", 0, 1) for n, (i, t) in enumerate(zip(ids, odd_texts, strict=True))]
    rows.append(rows[3])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, id string, twin int, size int")


@pytest.fixture
def nothing(documents):
    return documents.filter("false")
