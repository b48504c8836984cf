"""A table layout in which a filter on any of several dimensions reads a small part of the files.

Files are cells of a grid over all dimensions. The cells double in number by cutting one dimension
after another in half, so that each takes its share of the cuts whatever the others do. The
values of a dimension that share a file are neighbours in order, which the smallest and
largest value in the file's footer show to every reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The order in which dimensions are cut, over and over: those filtered most come twice.
CUTS = ("region", "drug_name", "rep_name", "region", "drug_name", "rep_name", "year", "quarter", "channel", "drug_class")


def _position(df: DataFrame, name: str) -> Column:
    """A number that orders values as they are ordered, text by its first six bytes."""
    if dict(df.dtypes)[name] != "string":
        return F.col(name).cast("double")
    start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def layout_by_dimensions(df: DataFrame, path: str, cuts: Sequence[str] = CUTS, rows_per_file: int = 1_000_000,
                         least_cuts: int = 6) -> None:
    """Write all rows of ``df`` to ``path``, laid out for filters on any dimension named in ``cuts``.

    There are ``least_cuts`` cuts at least, which make 64 cells, and more as the table grows. Cuts lie
    at quantiles, so cells hold about as many rows each; a cell with more than
    ``rows_per_file``, as a value with very many rows makes it, is written by several tasks. Nulls
    lie before all other values. An empty table is written as one empty file.
    """
    rows = df.count()
    total = max(least_cuts, (rows // rows_per_file).bit_length())
    turns = [cuts[i % len(cuts)] for i in range(total)]
    halvings = {name: turns.count(name) for name in dict.fromkeys(turns)}
    position = {name: _position(df, name) for name in halvings}
    bounds = df.agg(*[F.percentile_approx(position[name], [i / 2 ** n for i in range(1, 2 ** n)], 10_000).alias(name)
                      for name, n in halvings.items()]).first()

    cell = F.lit(0).cast("long")
    for name, n in halvings.items():
        above = sum((F.coalesce(position[name] > bound, F.lit(False)).cast("long") for bound in sorted(set(bounds[name] or []))),
                    F.lit(0).cast("long"))
        cell = cell * 2 ** n + above
    placed = df.withColumn("_cell", cell)

    # One row per cell, so its running sum is a small task.
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy("_cell").agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
                   .withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0))))
    files = sizes.agg(F.sum("_files")).first()[0] or 1
    spread = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    (placed.join(sizes, "_cell").repartitionById(files, (F.col("_first") + spread).cast("int"))
           .sortWithinPartitions("_cell", *halvings).select(*df.columns)
           .write.mode("overwrite").parquet(path))
