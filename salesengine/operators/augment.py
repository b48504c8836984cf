"""Augmentation of existing sale tables: tiers, demand factors, targets, seeded
noise, category draws and known faults.

Random draws are hashes of the sale id and a seed (see
``salesengine.functions.hashing``), so every result is the same under any
partitioning and row order, and retried tasks reproduce their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.functions.hashing import (
    normal_draw, uniform_between, uniform_draw, whole_between,
)
from salesengine.functions.rounding import round_half_even
from salesengine.operators.joins import lookup_join, null_safe_join
from salesengine.session import work_dir

FIRST_TIER, LAST_TIER, MIDDLE_TIER = 1.5, 0.7, 1.0


def assign_tiers(roster: DataFrame, group: str = "region", order_by: Sequence[str] = ("position", "rep_id"),
                 key: str = "rep_id") -> DataFrame:
    """Tier by position in the group: first 1.5, last 0.7, others 1.0; a lone member is first.

    The first and last member of each group come from a min/max aggregation
    over (position, rep_id), so no window has to hold a whole region.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    ends = roster.groupBy(group).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    placed = null_safe_join(roster, ends, [group], "left")
    tier = (F.when(order == F.col("_first"), FIRST_TIER)
            .when(order == F.col("_last"), LAST_TIER)
            .otherwise(MIDDLE_TIER))
    return placed.select(key, group, *[c for c in order_by if c != key],
                         tier.cast("double").alias("tier"))


def tier_by_name(roster: DataFrame) -> DataFrame:
    """One tier per rep name: a name held by several reps takes the lowest rep_id's tier."""
    tiers = assign_tiers(roster).join(roster.select("rep_id", "rep_name"), "rep_id")
    return tiers.groupBy("rep_name").agg(F.min_by("tier", "rep_id").alias("tier"))


def target_multiplier(tier):
    """Target multiplier of a tier: 0.95 for the first, 1.15 for the last, else 1.05."""
    t = F.col(tier) if isinstance(tier, str) else tier
    return F.when(t == FIRST_TIER, 0.95).when(t == LAST_TIER, 1.15).otherwise(1.05)


def derive_targets(sales: DataFrame, roster: DataFrame, seed: int = 42,
                   low: float = 0.92, high: float = 1.08) -> DataFrame:
    """New target = revenue x tier multiplier x seeded noise in [low, high), half to even.

    The rep names of the roster are reduced to one row each before the join;
    a name not on the roster has tier 1.0. The name table is broadcast when its
    counted size allows, otherwise the join shuffles and skewed reps are split.
    """
    names = tier_by_name(roster)
    joined = lookup_join(sales, names, ["rep_name"], "left")
    tier = F.coalesce(F.col("tier"), F.lit(MIDDLE_TIER))
    noise = uniform_between("sale_id", seed, low, high, "target")
    return joined.select(
        "sale_id", "loaded_at", "revenue", tier.alias("tier"),
        round_half_even(F.col("revenue") * target_multiplier(tier) * noise, 2).alias("new_target"))


def add_noise(sales: DataFrame, column: str = "revenue", low: float = 0.92, high: float = 1.08,
              seed: int = 42, dist: str = "uniform", out: str | None = None) -> DataFrame:
    """A seeded multiplier per sale and the column times it, half to even to 2 places.

    ``dist`` is ``uniform`` on [low, high) or ``normal`` with mean ``low`` and
    standard deviation ``high``.
    """
    if dist == "uniform":
        noise = uniform_between("sale_id", seed, low, high, "noise")
    elif dist == "normal":
        noise = normal_draw("sale_id", seed, low, high, "noise")
    else:
        raise ValueError(f"unknown distribution {dist!r}")
    return sales.select(
        "sale_id", "loaded_at", column, noise.alias("noise"),
        round_half_even(F.col(column) * noise, 2).alias(out or f"noisy_{column}"))


def assign_category(sales: DataFrame, choices: Sequence[str], weights: Sequence[float] | None = None,
                    seed: int = 42, out: str = "assigned_channel") -> DataFrame:
    """Pick one of ``choices`` per sale by a seeded draw against cumulative weights."""
    choices = list(choices)
    weights = list(weights) if weights else [1.0] * len(choices)
    total = float(sum(weights))
    u = uniform_draw("sale_id", seed, "category")
    pick = None
    bound = 0.0
    for choice, w in zip(choices[:-1], weights[:-1]):
        bound += w / total
        pick = (F.when(u < bound, choice) if pick is None else pick.when(u < bound, choice))
    pick = F.lit(choices[-1]) if pick is None else pick.otherwise(choices[-1])
    return sales.select("sale_id", "loaded_at", pick.alias(out))


def assign_within(df: DataFrame, parent: str, choices: DataFrame, seed: int = 42,
                  key: str = "sale_id", out: str = "assigned") -> DataFrame:
    """Pick a choice per row among the choices of its parent group, by weight.

    ``choices`` has columns (parent, choice, weight). Within each parent the
    choices, ordered by name, split [0, 1) into intervals sized by weight; the
    seeded draw of the row key falls into exactly one of them: each interval starts
    where the one before it ends, and the last ends at 1. To find it with an
    equi-join, [0, 1) is cut into as many equal buckets as the parent has choices, and
    every interval is listed under each bucket it touches. A parent thus lists at most
    two rows per choice; each row joins on (parent, bucket of its draw) and keeps the
    interval that holds the draw. Rows whose parent has no choices get null.
    """
    return place_draws(df.withColumn("_u", uniform_draw(key, seed, "within")), parent, choices, out)


def place_draws(df: DataFrame, parent: str, choices: DataFrame, out: str) -> DataFrame:
    """The choice whose interval holds the draw ``_u`` of each row; see ``assign_within``."""
    order = Window.partitionBy(parent).orderBy("choice")
    whole = Window.partitionBy(parent)
    running = F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = choices.where("weight > 0").select(
        parent, "choice", F.count("*").over(whole).alias("_n"), F.lead("choice").over(order).alias("_next"),
        (running / F.sum("weight").over(whole)).alias("_share"))
    ends = ends.withColumn("_hi", F.when(F.col("_next").isNull(), 1.0).otherwise(F.col("_share")))
    intervals = ends.withColumn("_lo", F.coalesce(F.lag("_hi").over(order), F.lit(0.0)))
    first = F.floor(F.col("_lo") * F.col("_n"))
    last = F.greatest(first, F.least(F.ceil(F.col("_hi") * F.col("_n")), F.col("_n")) - 1)
    listed = intervals.select(parent, "choice", "_lo", "_hi", F.explode(F.sequence(first, last)).alias("_bucket"))
    sizes = ends.groupBy(parent).agg(F.max("_n").alias("_n"))
    keyed = lookup_join(df, sizes, [parent]).withColumn("_bucket", F.floor(F.col("_u") * F.col("_n")))
    joined = lookup_join(keyed, listed, [parent, "_bucket"], "left")
    inside = (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    kept = joined.where(inside | F.col("_lo").isNull())
    return kept.withColumnRenamed("choice", out).drop("_u", "_n", "_bucket", "_lo", "_hi")


def shift_dates(df: DataFrame, column: str = "date", low_days: int = 0, high_days: int = 30,
                seed: int = 42, key: str = "sale_id", out: str | None = None) -> DataFrame:
    """Move each date by a seeded whole number of days in [low_days, high_days)."""
    offset = whole_between(key, seed, low_days, high_days, "days").cast("int")
    return df.withColumn(out or column, F.date_add(F.col(column), offset))


def apply_factors(sales: DataFrame, seasons: DataFrame, regions: DataFrame, years: DataFrame,
                  column: str = "units_sold", minimum: float = 5,
                  out: str = "adjusted_units", reps: DataFrame | None = None) -> DataFrame:
    """units x season x region factor x year factor, truncated toward zero, at least ``minimum``.

    ``reps`` (``rep_name``, ``factor``) optionally adds a factor per rep, such as
    a tier; a rep that it does not list has factor 1. Null when units or any
    other factor is missing.
    """
    season = (seasons.dropDuplicates(["drug_class", "month"])
              .select("drug_class", "month", F.col("factor").alias("_season")))
    region = regions.select("region", F.col("factor").alias("_region"))
    year = years.select("year", F.col("factor").alias("_year"))
    joined = lookup_join(lookup_join(lookup_join(sales, season, ["drug_class", "month"]),
                                     region, ["region"]), year, ["year"])
    scaled = F.col(column) * F.col("_season") * F.col("_region") * F.col("_year")
    if reps is not None:
        joined = lookup_join(joined, reps.select("rep_name", F.col("factor").alias("_rep")), ["rep_name"])
        scaled = scaled * F.coalesce("_rep", F.lit(1.0))
    whole = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled)).cast("double")
    adjusted = F.when(scaled.isNotNull(), F.greatest(F.lit(float(minimum)), whole))
    return joined.select("sale_id", "loaded_at", column, adjusted.alias(out))


RAW_ORDER = ["sale_id", "date", "year", "month", "quarter", "drug_name", "drug_class", "region",
             "channel", "rep_name", "manager", "units_sold", "unit_price", "revenue",
             "target_revenue", "loaded_at", "batch_id"]


def inject_faults_rates(sales: DataFrame, seed: int = 99, null_units: float = 0.004,
                        null_prices: float = 0.003, outliers: float = 0.001,
                        duplicates: float = 0.002, outlier_range: tuple[int, int] = (6000, 9000)) -> DataFrame:
    """Known faults at fixed rates on disjoint sales; revenue is left stale.

    Each sale id gets one draw u. The first ``null_units`` of the unit range
    lose their units, the next ``null_prices`` their price, the next
    ``outliers`` get units in ``outlier_range``, and the next ``duplicates``
    appear twice. All other rows pass unchanged.
    """
    u = uniform_draw("sale_id", seed, "fault")
    b1 = null_units
    b2 = b1 + null_prices
    b3 = b2 + outliers
    b4 = b3 + duplicates
    outlier = whole_between("sale_id", seed, outlier_range[0], outlier_range[1], "outlier")
    marked = sales.withColumn("_u", u)
    faulted = marked.withColumns({
        "units_sold": F.when(F.col("_u") < b1, F.lit(None).cast("double"))
        .when((F.col("_u") >= b2) & (F.col("_u") < b3), outlier)
        .otherwise(F.col("units_sold")),
        "unit_price": F.when((F.col("_u") >= b1) & (F.col("_u") < b2), F.lit(None).cast("double"))
        .otherwise(F.col("unit_price")),
    })
    copies = faulted.where((F.col("_u") >= b3) & (F.col("_u") < b4))
    return faulted.unionByName(copies).select(*RAW_ORDER)


def inject_faults_counts(sales: DataFrame, seed: int = 99, null_units: int = 20,
                         null_prices: int = 15, outliers: int = 5, duplicates: int = 10,
                         outlier_range: tuple[int, int] = (6000, 9000)) -> DataFrame:
    """Exact numbers of faults on disjoint rows; revenue is left stale.

    Rows are ordered by a seeded hash of sale_id, then sale_id and loaded_at
    (then the remaining columns, so only identical rows tie); the first rows
    lose units, the next lose prices, the next get outlier units and the next
    are appended once more.

    The chosen rows are a top-k of at most the sum of the counts. Identical
    copies cannot be told apart by content, so the rows equal to a chosen row
    are checkpointed with a row number, and the copies to fault are the lowest
    numbers of each such row, found with a per-group limit that never holds a
    whole group of copies in one task. Every other row passes through by an
    anti-join against the chosen rows.
    """
    total = null_units + null_prices + outliers + duplicates
    columns = sales.columns
    keyed = sales.withColumn("_h", uniform_draw("sale_id", seed, "order"))
    rest_cols = [c for c in columns if c not in ("sale_id", "loaded_at")]
    order = ([F.col("_h"), F.asc_nulls_first("sale_id"), F.asc_nulls_first("loaded_at")]
             + [F.asc_nulls_first(c) for c in rest_cols])
    chosen = (keyed.orderBy(*order).limit(total)
              .withColumn("_pos", F.row_number().over(Window.orderBy(*order))))
    positions = (chosen.groupBy(*columns)
                 .agg(F.sort_array(F.collect_list("_pos")).alias("_positions")))

    work_dir(sales.sparkSession)
    candidates = (null_safe_join(keyed, positions, columns, broadcast=True)
                  .withColumn("_row", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    copy_order = Window.partitionBy(*columns).orderBy("_row")
    numbered = (candidates.withColumn("_copy", F.row_number().over(copy_order))
                .where(F.col("_copy") <= total)
                .where(F.col("_copy") <= F.size("_positions")))
    marked = numbered.select(*columns, F.element_at("_positions", F.col("_copy")).alias("_pos"), "_row")
    unmarked = (candidates.join(F.broadcast(marked.select("_row")), "_row", "left_anti")
                .select(*columns, F.lit(None).cast("int").alias("_pos")))
    untouched = (null_safe_join(keyed, positions.select(*columns), columns, "left_anti", broadcast=True)
                 .select(*columns, F.lit(None).cast("int").alias("_pos")))
    placed = untouched.unionByName(unmarked).unionByName(marked.drop("_row"))

    pos = F.col("_pos")
    b1, b2, b3 = null_units, null_units + null_prices, null_units + null_prices + outliers
    outlier = whole_between("sale_id", seed, outlier_range[0], outlier_range[1], "outlier")
    faulted = placed.withColumns({
        "units_sold": F.when(pos <= b1, F.lit(None).cast("double"))
        .when((pos > b2) & (pos <= b3), outlier).otherwise(F.col("units_sold")),
        "unit_price": F.when((pos > b1) & (pos <= b2), F.lit(None).cast("double"))
        .otherwise(F.col("unit_price")),
    })
    copies = faulted.where(pos > b3)
    return faulted.unionByName(copies).select(*columns)
