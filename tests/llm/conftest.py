import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the tokenizer files, from TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


# Made-up documents: nulls, an empty and a blank text, repeated rows, ties and clashing column names.
ODD = [
    (1, "one two three four five six seven", "a", "x"),
    (1, "one two three four five six seven", "a", "x"),
    (2, None, "b", None),
    (3, "", None, "y"),
    (None, "   \n\n ", "b", "y"),
    (4, "word " * 30000, "c", "z"),
    (5, "one two three four five six seven", "b", "x"),
    (6, "🙂▁ é\t<|endoftext|>  don't 12²", "c", "x"),
]
ODD_SCHEMA = "doc_id long, text string, source string, label string"


@pytest.fixture(scope="session")
def odd(spark):
    extra = ", line string, score string, doc string, fp string, gone string, found string, new string"
    return spark.createDataFrame([(*r, *"abcdefg") for r in ODD], ODD_SCHEMA + extra)
