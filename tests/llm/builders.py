"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Beside the columns of documents there are some with names that results or steps use too.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, n int, key string, score double, shard int, kept boolean, bits long, row int")


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, t, None, "s", None if t is None else len(t), "x", 1, None, 0.5, 3, None, 7, 0) for i, t in rows], SCHEMA)


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n))


# Nulls, empty and blank texts, a long one, ties, and a row that is there twice.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "One\ntwo"), (7, words(1, 30_000)),
       (8, words(2, 40)), (9, words(2, 40)), (9, words(2, 40)), (None, "no id"), (11, "Größe ñandú 漢字 😀"), (12, "a")]
