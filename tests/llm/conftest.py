import os

import pytest

#: Texts made up for the tests: nulls, empty and blank texts, repeats, special strings, several scripts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "One line that  many share.\nSecond line.",
    "one line that  many share.  \n\tSecond line.",
    "One line that  many share.\nSecond line.",
    "<|endoftext|> and <|ENDOFTEXT|> </s> <s>",
    "It's ÉÀ don't I'LL, a,b.. c; 12345 ½ ΣΑΣ İ",
    "日本語のテキスト。 é  x​y \x1c\x85",
    "▁a ▁ b▁▁c ▁  trailing  ",
    "word " * 9000,
    "x" * 5000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i * 7 % 13, text, "en", f"src{i}", len(text or ""), "mine") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_tokens int, kept string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
