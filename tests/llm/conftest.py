import os
import random

import pytest
from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for columns of their own.
CLASHING = ["rank", "bits", "ids", "runs", "first", "past", "gram", "tokens", "copies", "kept", "line", "component_id", "signatures"]


@pytest.fixture(scope="session", autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this checkout, wherever the tests are started."""
    paths = [ROOT, os.environ.get("PYTHONPATH", "")]
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in paths if p)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, and without any space."""
    rng = random.Random(3)
    words = ["the", "of", "a", "der", "casa", "Étude", "word", "ΣΑΣ", "x1", "don't", "漢字", "🙂"]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    texts = [None, "", " ", "\n\n", "a", "A\n a", "x" * 5000, "ab" * 400, long, long, "\x00 \x1c \x85 tail "]
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(40)] * 2


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(3 * i - 7, t, (None, "en", "de")[i % 3], (None, "web")[i % 2], None) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({name: F.lit("other") for name in CLASHING})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
