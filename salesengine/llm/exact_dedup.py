"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are compared after deleting white space. Each round only keeps the rows
that still share their key with another row, and only those have their whole
text hashed. All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.filters import filter_parts, mark_hits
from salesengine.session import materialize
from salesengine.sources.tables import read_table

WHITE_SPACE = " \n\t\r\x0b\x0c"


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, filter_bits: int = 1 << 23,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Each row's duplicate group: id, ``keep_id``, ``group_size``, ``kept``.

    Of equal texts the row with the most characters in the original text stays,
    then the one with the smallest id. ``extra`` names further columns to
    compute in the same scan from the rows of ``docs`` and ``__norm``, the text
    without white space.

    The first scan stores the length and prefix hash of each text, a few bytes a
    row. Pairs of both that occur once are unique texts. The others go into a
    filter of ``filter_bits`` bits; the second scan hashes only texts that it
    lets through. Texts never move between machines, only their hashes do.

    Null texts equal empty ones and texts of white space only. A null id comes
    after every other id. Rows that repeat an id belong to one group if their
    texts are equal, and share their fate. An empty table gives an empty result.
    """
    # A column of its own, so that each scan deletes the white space of a text once.
    docs = docs.withColumn("__norm", squeezed(F.col(text_col)))
    size, prefix = F.octet_length("__norm"), F.xxhash64(F.substring("__norm", 1, prefix_chars))
    keys = materialize(docs.select(size.alias("size"), prefix.alias("prefix")), "text-keys")
    pairs = keys.groupBy("size", "prefix").agg(F.count("*").alias("n"))
    shared_sizes = pairs.groupBy("size").agg(F.sum("n").alias("rows")).where("rows > 1").select("size")
    shared = (pairs.join(shared_sizes, "size", "left_semi").where("n > 1")
                   .select(F.xxhash64("size", "prefix").alias("key")))
    survivors = filter_parts(shared, "key", filter_bits)

    order = F.struct((-F.length(F.coalesce(text_col, F.lit("")))).alias("chars"),
                     F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    marked = mark_hits(docs, F.xxhash64(size, prefix), survivors, filter_bits, "__shared")
    # The group is null for a text that left the rounds early.
    rows = materialize(marked.select(
        F.col(id_col).alias("id"), order.alias("order"), F.when(F.col("__shared"), F.sha2("__norm", 256)).alias("group"),
        *[value.alias(f"extra_{name}") for name, value in (extra or {}).items()]), "text-hashes")
    groups = (rows.where("group IS NOT NULL").groupBy("group")
                  .agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # A group with over a thousandth of all rows is looked up without moving them; there are
    # fewer than a thousand such groups, so they can be sent to every task.
    common = F.col("n") > rows.count() / 1000
    large = F.broadcast(groups.where(common))
    alone = rows.where("group IS NULL").withColumns({"first": F.lit(None).cast(groups.schema["first"].dataType),
                                                     "n": F.lit(None).cast("long")})
    rest = rows.where("group IS NOT NULL").join(large.select("group"), "group", "left_anti")
    joined = (rows.join(large, "group").unionByName(rest.join(groups.where(~common), "group", "left")).unionByName(alone))
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first.id"))
    return joined.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                         F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                         keep.eqNullSafe(F.col("id")).alias("kept"),
                         *[F.col(f"extra_{name}").alias(name) for name in (extra or {})])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its text's digest."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), extra={"text_sha256": F.sha2("__norm", 256)})
