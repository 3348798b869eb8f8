"""Small document tables made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = ("river stone the of and light paper window garden über été market house slow quick letter "
         "bridge morning seven cloud").split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    return spark.createDataFrame([(first_id + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")


def odd_documents(spark: SparkSession) -> DataFrame:
    """NULLs, an empty, a one-letter and a very long text, repeated rows, and columns named like results."""
    rows = [(1, sentence(1, 80)), (2, sentence(2, 80)), (2, sentence(2, 80)), (3, None), (None, None), (None, sentence(3, 50)),
            (4, ""), (5, "a"), (6, sentence(6, 60_000)), (7, " \n\t "), (8, sentence(1, 80) + " end")]
    return (spark.createDataFrame(rows, "doc_id bigint, text string")
            .withColumns({name: F.lit("own") for name in ("pii", "n_words", "key", "fingerprint", "score", "start", "updated")}))
