import pytest
from pyspark.sql import functions as F

# Made-up words for test texts.
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl quail ridge slate thorn".split()


def made_up_text(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7919 + i * i * 31 + i * seed) % len(WORDS)] + str((seed * 13 + i * 7) % 97) for i in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, a repeated row, and missing, empty and very long texts."""
    long_text, base = made_up_text(5, 30_000), made_up_text(1, 80)
    rows = [(i, made_up_text(i, 60 + i), "en", f"s{i % 3}") for i in range(10, 30)]
    rows += [(1, base, "en", "s0"), (2, base, "en", "s1"), (3, base + " tail", "en", None), (1, base, "en", "s0")]
    rows += [(4, None, None, None), (5, "", "en", "s0"), (6, " \n\t", "en", "s0"), (7, "one Word", "en", "s0")]
    rows += [(8, long_text, "fr", "s1"), (9, long_text[1000:], "fr", "s2"), (None, "no id here", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    # A column that results also use, to be replaced or kept apart.
    return docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("score", F.lit("own"))
