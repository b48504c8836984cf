"""Matches names as people typed them to master names, misspelt ones included.

A similarity join by shared deletions: if one name turns into another by a few changed
characters, deleting as many characters from each leaves a string that both have in
common. So every name is listed under what remains of it, equal remains meet in a
shuffle, and only those pairs are compared by edit distance. Only the start of a
name is varied, which keeps the list short for names of any length and misses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters at the start of a name that deletions are tried on.
_VARIED = 20


def folded(name: Column) -> Column:
    """The name in lower case, without outer white space and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def remains(name: Column, deletions: int) -> Column:
    """Hashes of all strings left after deleting up to ``deletions`` characters from the name's start."""
    left = F.array(F.substring(name, 1, _VARIED))
    for _ in range(deletions):
        # The last position lies behind the string, where nothing is deleted.
        left = F.array_distinct(F.flatten(F.transform(left, lambda s: F.transform(
            F.sequence(F.lit(1), F.length(s) + 1),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))))
    return F.transform(left, lambda s: F.xxhash64(s))


def match_names(typed: DataFrame, master: DataFrame, max_distance: int = 2) -> DataFrame:
    """The master name nearest to each typed name of the same kind.

    ``typed`` has the columns ``kind`` and ``typed``, one row per occurrence; ``master`` has
    ``kind`` and ``name``. Returns one row per kind and distinct typed name with ``rows`` (its
    occurrences), ``distance`` (characters to insert, delete or replace), ``candidates`` (master
    names at that distance) and ``master_name`` (if there is only one). Beyond
    ``max_distance`` the distance is null and there are no candidates.

    Names are compared as ``folded`` gives them, accents included. Null names are left out. An
    empty name is compared like any other. Copies of a master name count once.
    """
    counted = (typed.where("typed IS NOT NULL").groupBy("kind", "typed").agg(F.count("*").alias("rows"))
                    .withColumn("_text", folded(F.col("typed"))))
    names = master.where("name IS NOT NULL").distinct().withColumn("_name", folded(F.col("name")))
    texts = counted.select("kind", "_text").distinct()

    same = texts.join(names.select("kind", F.col("_name").alias("_text"), "name"), ["kind", "_text"])
    same = same.withColumn("distance", F.lit(0))
    other = texts.join(names.select("kind", F.col("_name").alias("_text")), ["kind", "_text"], "left_anti")
    near = (other.withColumn("_key", F.explode(remains(F.col("_text"), max_distance)))
                 # Spark doesn't count what explode adds, and would take either side for small enough to broadcast.
                 .hint("merge")
                 .join(names.withColumn("_key", F.explode(remains(F.col("_name"), max_distance))), ["kind", "_key"])
                 .withColumn("distance", F.levenshtein("_text", "_name", max_distance)).where("distance >= 0")
                 .select("kind", "_text", "name", "distance").distinct())
    best = (same.unionByName(near).groupBy("kind", "_text", "distance")
                .agg(F.count("*").alias("candidates"), F.min("name").alias("name"))
                .groupBy("kind", "_text").agg(F.min(F.struct("distance", "candidates", "name")).alias("best")))
    return counted.join(best, ["kind", "_text"], "left").select(
        "kind", "typed", "rows", "best.distance", F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.name")).alias("master_name"))
