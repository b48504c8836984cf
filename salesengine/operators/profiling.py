"""Profiles of the raw sale table and of the text export.

Each profile is one or two aggregations over the table followed by an unpivot
of the aggregated row, so a profile reads the table once (twice where fences
must be known before values can be compared with them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesengine.functions import parsing
from salesengine.functions.calendar import quarter_label
from salesengine.functions.money import as_double, divide_rounded, money_sum
from salesengine.operators.joins import lookup_join, null_safe_join
from salesengine.operators.quantiles import iqr_fences, long_values
from salesengine.schema import BUSINESS_COLUMNS, DIMENSION_COLUMNS, MEASURE_COLUMNS
from salesengine.session import materialize

COPIES = "_copies"
OUTLIER_COLUMNS = ["units_sold", "unit_price", "revenue"]

# Up to so many hashes of 8 bytes go to every task, so that rows need not be moved to them.
SENT_HASHES = 2_000_000


def _is_missing(df: DataFrame, name: str):
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark type, row and column counts."""
    fields = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                       F.lit(f.dataType.simpleString()).alias("data_type"))
              for i, f in enumerate(df.schema.fields)]
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(F.array(*fields)), "row_count",
                    F.lit(len(df.columns)).alias("column_count"))
            .orderBy("position"))


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing count and percent (2 places, half to even) of columns that have any.

    A value is missing when null, or NaN in a floating column.
    """
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(i + 1).alias("_pos"), F.lit(c).alias("column_name"),
                      F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(columns)]
    long = counts.select("_rows", F.inline(F.array(*pairs)))
    pct = divide_rounded(F.col("missing_count") * F.lit(10000), F.col("_rows"), "half_even")
    return (long.where(F.col("missing_count") > 0)
            .select("column_name", "missing_count",
                    (pct.cast("double") / F.lit(100.0)).alias("missing_pct"), "_pos")
            .orderBy("_pos").drop("_pos"))


def count_copies(df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS, copies: str | None = None) -> DataFrame:
    """The distinct rows over ``columns`` with the number of their copies in ``COPIES``.

    ``copies`` names a column with the number of times that each row counts, by default once.
    Rows are first counted by a hash. Only those that share theirs are compared whole, so the
    others are neither moved nor held in memory. Only with more than ``SENT_HASHES`` shared
    hashes may Spark move all rows once to tell them apart.
    """
    rows = df.select(F.xxhash64(*columns).alias("_hash"), *columns,
                     (F.lit(1) if copies is None else F.col(copies)).cast("long").alias(COPIES))
    shared = materialize(rows.groupBy("_hash").agg(F.sum(COPIES).alias("_rows")).where("_rows > 1").select("_hash"),
                         "shared_hashes")
    if shared.count() <= SENT_HASHES:
        shared = F.broadcast(shared)
    alike = rows.join(shared, "_hash", "left_semi").groupBy("_hash", *columns).agg(F.sum(COPIES).alias(COPIES))
    return rows.join(shared, "_hash", "left_anti").unionByName(alike).drop("_hash")


def profile_duplicates(df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS,
                       key: str = "sale_id") -> DataFrame:
    """Rows, distinct rows over ``columns`` (nulls equal), surplus copies, repeated keys."""
    return _duplicates(count_copies(df, columns), count_copies(df, [key]))


def duplicates_of_counted(counted: DataFrame, key: str = "sale_id") -> DataFrame:
    """The same profile from rows that ``count_copies`` returned."""
    return _duplicates(counted, count_copies(counted, [key], COPIES))


def _duplicates(counted: DataFrame, keys: DataFrame) -> DataFrame:
    distinct = counted.agg(F.sum(COPIES).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    repeated = keys.agg(F.count_if(F.col(COPIES) > 1).alias("repeated_sale_ids"))
    return (distinct.crossJoin(F.broadcast(repeated))
            .select(F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                    "distinct_rows",
                    (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long")
                    .alias("duplicate_rows"),
                    "repeated_sale_ids"))


def count_outside(df: DataFrame, fences: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the number of values strictly outside its fences."""
    values = long_values(df, columns)
    joined = values.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")),
                         "column_name")
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return joined.groupBy("column_name").agg(F.count_if(outside).alias("outliers"))


def profile_outliers(df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS,
                     k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, k x IQR fences and the count of values strictly outside them.

    The fences table has one row per column, a size fixed by the call, so it is
    broadcast for the counting pass.
    """
    columns = list(columns)
    fences = iqr_fences(df, columns, k)
    counts = count_outside(df, fences, columns)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (fences.join(counts, "column_name", "left")
            .select("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
            .orderBy(order))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, date range, distinct dimensions, missing measures and priced revenue.

    The distinct counts run as their own aggregate: mixed with the plain
    aggregates and the class list they would force a sort-based plan over an
    expanded copy of every row. Both aggregates return one row.
    """
    priced = F.col("units_sold").isNotNull() & F.col("unit_price").isNotNull()
    plain = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("drug_class")).alias("drug_classes"),
        F.count_if(F.col("units_sold").isNull()).alias("null_units"),
        F.count_if(F.col("unit_price").isNull()).alias("null_prices"),
        money_sum(F.when(priced, F.col("revenue"))).alias("_revenue"),
        F.count(F.when(priced, F.col("revenue"))).alias("_priced"),
    )
    distinct = df.agg(
        F.countDistinct("drug_name").alias("drugs"),
        F.countDistinct("region").alias("regions"),
        F.countDistinct("rep_name").alias("reps"),
    )
    return plain.crossJoin(F.broadcast(distinct)).select(
        "total_rows", "first_date", "last_date", "drugs", "regions", "reps", "drug_classes",
        "null_units", "null_prices",
        as_double("_revenue").alias("total_revenue"),
        (as_double("_revenue") / F.col("_priced").cast("double")).alias("mean_revenue"))


def calendar_consistency(df: DataFrame) -> DataFrame:
    """Rows whose stored year, month or quarter disagree with the sale date."""
    def fails(stored, derived):
        return F.count_if(~F.col(stored).eqNullSafe(derived) | F.col(stored).isNull())
    counts = df.agg(
        fails("year", F.year("date")).alias("year"),
        fails("month", F.month("date")).alias("month"),
        fails("quarter", quarter_label("date")).alias("quarter"),
    )
    checks = [F.struct(F.lit(c).alias("check"), F.col(c).alias("rows"))
              for c in ("year", "month", "quarter")]
    return counts.select(F.inline(F.array(*checks)))


def dimension_values(df: DataFrame, dimensions: Sequence[str] = DIMENSION_COLUMNS) -> DataFrame:
    """Per dimension: number of distinct non-null values and their sorted list.

    Values are made distinct per dimension before they are gathered, so the
    gathered list holds each value once.
    """
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
             for d in dimensions]
    distinct = df.select(F.inline(F.array(*pairs))).distinct()
    order = F.array_position(F.array(*[F.lit(d) for d in dimensions]), F.col("dimension"))
    return (distinct.groupBy("dimension")
            .agg(F.count("value").alias("distinct_values"),
                 F.sort_array(F.collect_list("value")).alias("value_list"))
            .orderBy(order))


def channel_mix(df: DataFrame, column: str = "channel") -> DataFrame:
    """Sales and unrounded percent per value, most frequent first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("sales"))
    total = F.sum("sales").over(Window.partitionBy())
    return (counts.select(column, "sales",
                          ((F.col("sales") * 100).cast("double") / total.cast("double")).alias("pct"))
            .orderBy(F.desc("sales"), F.asc_nulls_first(column)))


def feed_quality_profile(feed: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Per text column: nulls, blanks, padded values and values that do not parse.

    Dates must be ISO days, year and month whole numbers, measures plain
    decimals; other text columns have no parse check (null invalid count).
    """
    checks = {"date": parsing.parse_iso_date, "year": parsing.parse_int, "month": parsing.parse_int}
    checks.update({m: parsing.parse_decimal for m in MEASURE_COLUMNS})
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"_n{i}"),
            F.count_if(parsing.is_blank(col)).alias(f"_b{i}"),
            F.count_if(parsing.is_padded(col)).alias(f"_p{i}"),
        ]
        if c in checks:
            present = col.isNotNull() & ~parsing.is_blank(col)
            aggs.append(F.count_if(present & checks[c](col).isNull()).alias(f"_i{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"_i{i}"))
    counts = feed.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                     F.col(f"_b{i}").alias("blank_count"), F.col(f"_p{i}").alias("padded_count"),
                     F.col(f"_i{i}").alias("invalid_count"))
            for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*rows)))


def master_data_conformance(df: DataFrame, drugs: DataFrame, territories: DataFrame,
                            roster: DataFrame) -> DataFrame:
    """Rows whose drug, class, region, manager or rep disagree with the lookup tables.

    The sale rows are first reduced to distinct (drug, class, region, manager,
    rep) combinations with their row counts, so the lookups join small inputs;
    each lookup is broadcast after its size is checked.
    """
    keys = ["drug_name", "drug_class", "region", "manager", "rep_name"]
    combos = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    catalog = drugs.select(F.col("drug_name"), F.col("drug_name").alias("_drug"),
                           F.col("drug_class").alias("_class"))
    regions = territories.select(F.col("region"), F.col("region").alias("_region"),
                                 F.col("manager").alias("_manager"))
    reps = roster.select(F.col("rep_name"), F.col("rep_name").alias("_rep")).distinct()
    looked = lookup_join(lookup_join(lookup_join(combos, catalog, ["drug_name"]),
                                     regions, ["region"]), reps, ["rep_name"])
    issues = F.array(
        F.when(F.col("_drug").isNull(), F.struct(F.lit("unknown_drug").alias("issue"),
                                                 F.col("drug_name").alias("value"))),
        F.when(F.col("_drug").isNotNull() & ~F.col("drug_class").eqNullSafe(F.col("_class")),
               F.struct(F.lit("class_mismatch").alias("issue"), F.col("drug_name").alias("value"))),
        F.when(F.col("_region").isNull(), F.struct(F.lit("unknown_region").alias("issue"),
                                                   F.col("region").alias("value"))),
        F.when(F.col("_region").isNotNull() & ~F.col("manager").eqNullSafe(F.col("_manager")),
               F.struct(F.lit("manager_mismatch").alias("issue"), F.col("region").alias("value"))),
        F.when(F.col("_rep").isNull(), F.struct(F.lit("unknown_rep").alias("issue"),
                                                F.col("rep_name").alias("value"))),
    )
    found = looked.select(F.explode(F.array_compact(issues)).alias("_i"), "_rows")
    return (found.groupBy(F.col("_i.issue").alias("issue"), F.col("_i.value").alias("value"))
            .agg(F.sum("_rows").alias("rows"))
            .orderBy("issue", F.asc_nulls_first("value")))


__all__ = [
    "profile_schema", "profile_missing", "profile_duplicates", "profile_outliers",
    "dataset_summary", "calendar_consistency", "dimension_values", "channel_mix",
    "feed_quality_profile", "master_data_conformance", "count_outside",
    "price_range_conformance", "late_load_profile", "replayed_sales", "load_batch_health",
]


def price_range_conformance(df: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per catalogue drug: priced rows and rows priced below or above its list range.

    Every catalogue drug is listed, also one without priced rows. Drugs missing from
    the catalogue are reported by the master-data check.
    """
    catalog = drugs.select("drug_name", "price_min", "price_max")
    price = F.col("unit_price")
    priced = df.where(price.isNotNull() & ~F.isnan(price)).select("drug_name", "unit_price")
    found = priced.join(catalog, "drug_name").groupBy(*catalog.columns).agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.count_if(F.col("unit_price") < F.col("price_min")).alias("below_range"),
        F.count_if(F.col("unit_price") > F.col("price_max")).alias("above_range"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    counts = ["priced_rows", "below_range", "above_range"]
    return (null_safe_join(catalog.distinct(), found, catalog.columns, "left")
            .select("drug_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    "min_price", "max_price", "price_min", "price_max")
            .orderBy("drug_name"))


DELAY_BANDS = ["before_sale", "same_day", "1_to_29_days", "30_to_400_days", "over_400_days"]


def late_load_profile(df: DataFrame) -> DataFrame:
    """Rows per delay band between the sale day and the load day (UTC), with percent.

    Bands: loaded before the sale day, the same day, 1 to 29 days later, 30 to
    400 days later and more than 400 days later. Every band is listed.
    """
    # The UTC day of the load, whatever the session's time zone.
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    delay = F.datediff(load_day, F.col("date"))
    band = (F.when(delay < 0, "before_sale").when(delay == 0, "same_day")
            .when(delay < 30, "1_to_29_days").when(delay <= 400, "30_to_400_days")
            .when(delay > 400, "over_400_days"))
    counts = df.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(band == F.lit(b)).alias(f"_b{i}") for i, b in enumerate(DELAY_BANDS)],
        *[F.max(F.when(band == F.lit(b), delay)).alias(f"_m{i}") for i, b in enumerate(DELAY_BANDS)],
    )
    rows = [F.struct(F.lit(i + 1).alias("_pos"), F.lit(b).alias("band"), F.col(f"_b{i}").alias("rows"),
                     F.col(f"_m{i}").alias("max_delay_days")) for i, b in enumerate(DELAY_BANDS)]
    return (counts.select("_all", F.inline(F.array(*rows)))
            .select("band", "rows",
                    ((F.col("rows") * 100).cast("double") / F.col("_all").cast("double")).alias("pct"),
                    "max_delay_days", "_pos")
            .orderBy("_pos").drop("_pos"))


def replayed_sales(df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Sales whose identical business columns were loaded in more than one batch.

    A replay repeats a sale in a later load; exact copies inside one batch are
    not replays. Distinct batches are counted in two aggregation steps, so a
    sale loaded very many times is spread over tasks.
    """
    per_batch = df.groupBy(*columns, "batch_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"))
    per_sale = per_batch.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("_rows").alias("rows"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    return (per_sale.where(F.col("batches") > 1)
            .select("sale_id", "batches", "rows", "first_batch", "last_batch",
                    "first_loaded_at", "last_loaded_at")
            .orderBy(F.asc_nulls_first("sale_id"), "first_batch"))


LATE_AFTER_DAYS = 30


def load_batch_health(df: DataFrame, feed: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS,
                      late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per load batch: stored rows, late rows, replayed rows, export rows and rejects.

    A row is late when it loads more than ``late_after_days`` after its sale
    (UTC days). A row is a replay when the same business columns were stored
    by an earlier batch; replays are found on (sale, batch) pairs aggregated
    first, so copies of one sale collapse before the join. Export rows are
    rejected when their date is not an ISO day. Batches present in either
    table are listed.
    """
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    late = F.datediff(load_day, F.col("date")) > late_after_days
    stored = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored_rows"),
                                        F.count_if(late).alias("late_rows"))
    per_batch = df.groupBy(*columns, "batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    first = per_batch.groupBy(*columns).agg(F.min("batch_id").alias("_first"))
    replays = (null_safe_join(per_batch, first, columns)
               .where(F.col("batch_id") > F.col("_first"))
               .groupBy("batch_id").agg(F.sum("_rows").alias("replayed_rows")))
    exported = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.count_if(parsing.parse_iso_date("date").isNull()).alias("rejected_export_rows"))
    batches = (stored.join(replays, "batch_id", "left").join(exported, "batch_id", "full"))
    zero = F.lit(0).cast("long")
    return (batches.select(
        "batch_id",
        F.coalesce("stored_rows", zero).alias("stored_rows"),
        F.coalesce("late_rows", zero).alias("late_rows"),
        F.coalesce("replayed_rows", zero).cast("long").alias("replayed_rows"),
        F.coalesce("export_rows", zero).alias("export_rows"),
        F.coalesce("rejected_export_rows", zero).alias("rejected_export_rows"))
        .orderBy(F.asc_nulls_first("batch_id")))
