"""Cleaning of sale rows: typing, imputation, rounding, capping and validation.

The cleaning sequence and its order follow the rules of the clean fact table:

1. keep one row per distinct combination of the 15 business columns;
2. fill missing units with the median of the drug class and missing prices
   with the median of the drug, medians taken over the deduplicated rows
   with outliers still in;
3. round units to whole and prices to 2 places (half to even) and recompute
   revenue;
4. clip units to their 1.5 IQR fences;
5. recompute revenue from the clipped units without rounding them again.

Group medians are joined back by key; the median tables have one row per
group, and adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.functions import parsing
from salesengine.functions.money import as_double, money_sum
from salesengine.functions.rounding import round_half_even
from salesengine.operators.profiling import COPIES, count_copies, count_outside
from salesengine.operators.joins import lookup_join
from salesengine.operators.quantiles import exact_quantiles, fences_row, iqr_fences
from salesengine.schema import BUSINESS_COLUMNS, MEASURE_COLUMNS
from salesengine.session import materialize

TEXT_COLUMNS = ["sale_id", "quarter", "drug_name", "drug_class", "region", "channel",
                "rep_name", "manager"]


def type_feed(feed: DataFrame) -> DataFrame:
    """Type the 15 business columns of the text export; keeps other columns.

    Dates must be ISO days after trimming, year and month whole numbers, and
    measures plain decimal numbers; anything else becomes null. Text columns
    are kept as they are.
    """
    typed = {
        "date": parsing.parse_iso_date("date"),
        "year": parsing.parse_int("year"),
        "month": parsing.parse_int("month"),
    }
    for m in MEASURE_COLUMNS:
        typed[m] = parsing.parse_decimal(m)
    extra = [c for c in feed.columns if c not in BUSINESS_COLUMNS]
    return feed.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in BUSINESS_COLUMNS],
                       *extra)


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows with a valid date, and the original rows whose date does not parse."""
    valid = parsing.parse_iso_date("date").isNotNull()
    accepted = type_feed(feed.where(valid)).select(*BUSINESS_COLUMNS)
    rejected = feed.where(~valid)
    return accepted, rejected


def impute_group_median(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls of ``column`` with the exact median of its ``by`` group.

    A null key is a group of its own; a group without values leaves nulls.
    """
    medians = exact_quantiles(df, column, [0.5], by=[by], names=["_median"]).drop("n")
    joined = lookup_join(df, medians, [by], "left")
    return joined.withColumn(column, F.coalesce(F.col(column), F.col("_median"))).drop("_median")


def impute_medians(df: DataFrame, fills: Sequence[tuple[str, str]] = (("units_sold", "drug_class"),
                                                                     ("unit_price", "drug_name"))) -> DataFrame:
    """Fill each (column, group) pair's nulls from the group median; by default
    units from the drug class median and prices from the drug median.

    All medians come from one pass over the rows unpivoted into
    (column, group, value), so the table is read and ranked once.
    """
    fills = list(fills)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(g).cast("string").alias("group"),
                      F.col(c).cast("double").alias("value")) for c, g in fills]
    long = df.select(F.inline(F.array(*pairs)))
    medians = exact_quantiles(long, "value", [0.5], by=["column_name", "group"], names=["median"])
    out = df
    for i, (c, g) in enumerate(fills):
        table = (medians.where(F.col("column_name") == c)
                 .select(F.col("group").alias(g), F.col("median").alias(f"_m{i}")))
        out = lookup_join(out, table, [g], "left")
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_m{i}"))).drop(f"_m{i}")
    return out


def recompute_revenue(df: DataFrame, units: str = "units_sold", price: str = "unit_price",
                      out: str = "revenue", round_inputs: bool = True) -> DataFrame:
    """Revenue = units x price to 2 places, half to even; optionally round the inputs first.

    Inputs are rounded to whole units and 2-place prices. Null when either
    input is null.
    """
    if round_inputs:
        df = df.withColumns({units: round_half_even(units, 0), price: round_half_even(price, 2)})
    return df.withColumn(out, round_half_even(F.col(units) * F.col(price), 2))


def clip(col, lower, upper):
    """Clamp to two bounds; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < lower, lower).when(c > upper, upper).otherwise(c)


def winsorize_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                  measured: DataFrame | None = None) -> DataFrame:
    """Cap each column at its table-wide k x IQR fences, keeping every row.

    The fences of all columns form a single row, which is broadcast to every
    task. ``measured`` holds the same values of the columns, if they are stored apart.
    """
    columns = list(columns)
    bounds = fences_row(iqr_fences(measured or df, columns, k), columns)
    capped = df.crossJoin(F.broadcast(bounds))
    return capped.select(
        *[clip(c, F.col(f"{c}_lower"), F.col(f"{c}_upper")).alias(c) if c in columns else F.col(c)
          for c in df.columns])


def clean_distinct(distinct: DataFrame) -> DataFrame:
    """Steps 2 to 5 of the cleaning on rows that are already distinct and typed."""
    rounded = recompute_revenue(impute_medians(distinct))
    # Finding the fences reads the units several times, and nothing else.
    units = materialize(rounded.select("units_sold"), "rounded_units")
    capped = winsorize_iqr(rounded, ["units_sold"], measured=units)
    return recompute_revenue(capped, round_inputs=False).select(*BUSINESS_COLUMNS)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean fact table from typed raw sale rows (the sequence in the module doc).

    Copies are dropped on the typed values; nulls compare equal and text is
    compared as stored. The distinct rows feed the medians, the join back and
    the fences, so they are written to the shared work folder once.
    """
    return clean_distinct(distinct_rows(raw).drop(COPIES))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """The distinct sale rows with the number of their copies, stored: whole rows are grouped once for all later steps."""
    return materialize(count_copies(raw), "distinct_sales")


def clean_feed_rows(feed: DataFrame) -> DataFrame:
    """The clean fact table from the text export.

    Copies are dropped on the text as delivered, before any parsing; rows whose
    date is not an ISO day are left out.
    """
    distinct = feed.select(*BUSINESS_COLUMNS).dropDuplicates()
    accepted, _ = split_feed(distinct)
    return clean_distinct(materialize(accepted, "distinct_feed"))


def validate_clean(clean: DataFrame) -> DataFrame:
    """Nulls left, rows, revenue total and mean, unit range and date range."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in BUSINESS_COLUMNS), F.lit(0))
    out = clean.agg(
        nulls.cast("long").alias("nulls_left"),
        F.count(F.lit(1)).alias("rows"),
        money_sum("revenue").alias("_revenue"),
        F.count("revenue").alias("_priced"),
        F.min("units_sold").alias("min_units"),
        F.max("units_sold").alias("max_units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return out.select(
        "nulls_left", "rows", as_double("_revenue").alias("total_revenue"),
        (as_double("_revenue") / F.col("_priced").cast("double")).alias("mean_revenue"),
        "min_units", "max_units", "first_date", "last_date")


def validate_breakdown(clean: DataFrame) -> DataFrame:
    """Clean rows and revenue per year (by year) and per region (by revenue, descending)."""
    # The rows are read once; both dimensions are summed from their combinations.
    sums = clean.groupBy("year", "region").agg(F.count(F.lit(1)).alias("_rows"), money_sum("revenue").alias("_sum"))
    both = sums.groupingSets([["year"], ["region"]], "year", "region").agg(
        F.grouping("year").alias("_by_region"), F.sum("_rows").alias("rows"), F.sum("_sum").alias("_revenue"))
    by_year = F.col("_by_region") == 0
    return (both.select(F.when(by_year, "year").otherwise("region").alias("dimension"),
                        F.when(by_year, F.col("year").cast("string")).otherwise(F.col("region")).alias("value"),
                        "rows", as_double("_revenue").alias("revenue"), "_by_region", "year")
            .orderBy("_by_region", F.asc_nulls_first("year"), F.desc_nulls_last("revenue"),
                     F.asc_nulls_first("value"))
            .drop("_by_region", "year"))


AUDIT_METRICS = ["rows", "missing_cells", "duplicate_rows", "unit_outliers"]


def missing_cells(df: DataFrame) -> DataFrame:
    """Rows and null cells over the 15 business columns, as one row."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in BUSINESS_COLUMNS), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("missing_cells"))


def audit_counts(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Rows, missing cells, surplus copies and unit outliers of a table, as one row.

    ``counted`` are its distinct rows with the number of copies, if they are already known.
    """
    # Copies and missing cells come from one pass over the distinct rows.
    nulls = sum((F.col(c).isNull().cast("long") for c in BUSINESS_COLUMNS), F.lit(0))
    basic = (counted or count_copies(df)).agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col(COPIES) * nulls), F.lit(0)).alias("missing_cells"),
        F.count(F.lit(1)).alias("_distinct"))
    fences = iqr_fences(df, ["units_sold"])
    outliers = count_outside(df, fences, ["units_sold"]).agg(
        F.coalesce(F.sum("outliers"), F.lit(0)).cast("long").alias("unit_outliers"))
    return (basic.crossJoin(outliers)
            .select("rows", "missing_cells",
                    (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
                    "unit_outliers"))


def audit_from_profiles(raw: DataFrame, duplicates: DataFrame, outliers: DataFrame) -> DataFrame:
    """The before counts of the audit from profiles already computed for the input.

    ``duplicates`` is a duplicate profile over the business columns and
    ``outliers`` an outlier profile that includes ``units_sold``; only the
    null cells are counted again.
    """
    units = outliers.where(F.col("column_name") == "units_sold").select(
        F.col("outliers").alias("unit_outliers"))
    return (missing_cells(raw).select("missing_cells")
            .crossJoin(duplicates.select(F.col("total_rows").alias("rows"), "duplicate_rows"))
            .crossJoin(units)
            .select(*AUDIT_METRICS))


def audit_table(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per metric with its before and after count."""
    pairs = before.select(*[F.col(m).alias(f"b_{m}") for m in AUDIT_METRICS]).crossJoin(
        after.select(*[F.col(m).alias(f"a_{m}") for m in AUDIT_METRICS]))
    rows = [F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").cast("long").alias("before"),
                     F.col(f"a_{m}").cast("long").alias("after")) for m in AUDIT_METRICS]
    return pairs.select(F.inline(F.array(*rows)))


def cleaning_audit(raw: DataFrame, clean: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Before and after counts of the cleaning: rows, missing cells, copies, unit outliers.

    ``counted`` are the distinct rows of ``raw`` with the number of copies, if they are already known.
    """
    return audit_table(audit_counts(raw.select(*BUSINESS_COLUMNS), counted), audit_counts(clean))
