import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, fold=False):
    text = text or ""
    return WORD.findall(text.translate(FOLD) if fold else text)


# Texts made up for the tests: nulls, blanks, ties, copies, near copies, and one long text.
_BASE = " ".join(f"w{i * i % 97}x{i % 13}" for i in range(120))
TEXTS = [
    None, "", " \n\t ", "one", "One two\nthree", _BASE, _BASE, _BASE.replace("w4x2", "changed"), _BASE.upper(),
    "  A shared line of some length \nown words\n\nA shared line of some length",
    "a shared line of some length\nÉ é", "A SHARED LINE OF SOME LENGTH\t\nlast", "é ü ß ñ " * 30,
    "start " + _BASE[:400] + "\n" + _BASE[:400], "x" * 5000 + " " + "long " * 3000,
]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(TEXTS, 1))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Extra columns carry names that operators use for their results."""
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", -1, "clash") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, kept string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("doc_id < 0")
