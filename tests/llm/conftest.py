import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


#: Texts made up for the tests: odd white space, scripts, marks and special strings.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "Hello, World's idea", "two  spaces   three \n line\n\n end ", "tab\t and\x1c odd\xa0space ",
    "<|endoftext|> inside <|endoftext|>word <|startoftext|>x", "Çevre élève ÑANDÚ ß ſ K", "é ́x", "日本語 テキスト 한국어 😀👍🏽",
    "x" * 3000, "the cat sat " * 2000, "1234 56,7 a_b c-d 'll 's I'll we've", "ΟΔΟΣ Σ",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, None, "src0", 3) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, lang string, source string, n_chars bigint")
