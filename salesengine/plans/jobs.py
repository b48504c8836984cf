"""One job per query: each takes a session and the folder holding the tables.

The jobs are thin: they read the input tables lazily and hand them to the
operators, so the whole plan reaches Catalyst at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.operators import (analytics, approx, augment, cleaning, demand, frequent, matching, planning,
                                   prescriptions, profiling, reports, simulate)
from salesengine.plans import analysis, batch_watch, pipelines, rep_turnover as turnover, sales_totals
from salesengine.schema import BUSINESS_COLUMNS
from salesengine.session import materialize, run_dir
from salesengine.sources import io, layout
from salesengine.sources.tables import feed, read_table, sales, table_path


def region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: sales, units, revenue, mean sale and share of revenue."""
    return analytics.region_sales(sales(spark, data_dir))


def region_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: sales, units, revenue, mean sale and share of revenue."""
    return analytics.channel_sales(sales(spark, data_dir))


def top_drugs_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three drugs of each region by rounded revenue, ties kept."""
    return analytics.top_drugs_per_group(sales(spark, data_dir), "region", 3)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with month-over-month growth."""
    return analytics.monthly_growth(sales(spark, data_dir))


def monthly_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth within each region."""
    return analytics.monthly_growth(sales(spark, data_dir), ["region"])


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: actual against target, attainment, rank in region and status."""
    return analytics.rep_performance(sales(spark, data_dir))


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: revenue, sales, reps, mean sale, year to date and share of year."""
    return analytics.quarterly_summary(sales(spark, data_dir))


def region_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and weakest region by revenue."""
    return reports.region_extremes(analytics.region_sales(sales(spark, data_dir)))


def leading_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional number-one drug with the highest summed revenue."""
    return reports.leading_drug(analytics.top_drugs_per_group(sales(spark, data_dir), "region", 3))


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 18 months of monthly growth."""
    return reports.recent_months(analytics.monthly_growth(sales(spark, data_dir)), 18)


def growth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean growth and the best and worst month."""
    return reports.growth_stats(analytics.monthly_growth(sales(spark, data_dir)))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps per performance status."""
    return reports.status_distribution(analytics.rep_performance(sales(spark, data_dir)))


def rep_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest attainment with its rep."""
    return reports.rep_extremes(analytics.rep_performance(sales(spark, data_dir)))


def yoy_from_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue from the rounded quarters, with growth."""
    return reports.yoy_from_quarters(analytics.quarterly_summary(sales(spark, data_dir)))


def region_revenue_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region revenue in millions against the mean of the regions."""
    return reports.region_revenue_vs_mean(sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with labels for a trend chart."""
    return reports.monthly_trend(sales(spark, data_dir))


def top_drugs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue drugs overall."""
    return reports.top_drugs_overall(sales(spark, data_dir), 10)


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share per drug class."""
    return reports.class_share(sales(spark, data_dir))


def rep_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep and region: attainment with a colour band."""
    return reports.rep_achievement(sales(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue with year-over-year growth."""
    return reports.yoy_growth(sales(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw sale table with their types and the table size."""
    return profiling.profile_schema(sales(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw sale table."""
    return profiling.profile_missing(sales(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of sale rows and repeated sale ids."""
    return profiling.profile_duplicates(sales(spark, data_dir))


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts of the measures."""
    return profiling.profile_outliers(sales(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the raw sale table."""
    return profiling.dataset_summary(sales(spark, data_dir))


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored calendar parts disagree with the date."""
    return profiling.calendar_consistency(sales(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each dimension column."""
    return profiling.dimension_values(sales(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and percent per channel."""
    return profiling.channel_mix(sales(spark, data_dir))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, padding and unparsable values per column of the text export."""
    return profiling.feed_quality_profile(feed(spark, data_dir))


def master_data_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows that disagree with the drug, territory and rep lookups."""
    return profiling.master_data_conformance(
        sales(spark, data_dir), read_table(spark, data_dir, "drug_catalog"),
        read_table(spark, data_dir, "territories"), read_table(spark, data_dir, "rep_roster"))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing units from the class median, missing prices from the drug median."""
    df = sales(spark, data_dir).select("sale_id", "loaded_at", "drug_name", "drug_class",
                                       "units_sold", "unit_price")
    return cleaning.impute_medians(df)


def recompute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded units and prices with revenue recomputed from them."""
    df = sales(spark, data_dir).select("sale_id", "loaded_at", "units_sold", "unit_price")
    return cleaning.recompute_revenue(df).select("sale_id", "loaded_at", "units_sold",
                                                 "unit_price", "revenue")


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue capped at their 1.5 IQR fences."""
    df = sales(spark, data_dir).select("sale_id", "loaded_at", "units_sold", "revenue")
    return cleaning.winsorize_iqr(df, ["units_sold", "revenue"])


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation totals of the clean fact table."""
    return cleaning.validate_clean(cleaning.clean_sales(sales(spark, data_dir)))


def validate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and revenue per year and per region."""
    return cleaning.validate_breakdown(cleaning.clean_sales(sales(spark, data_dir)))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after counts of the cleaning."""
    raw = sales(spark, data_dir)
    counted = cleaning.distinct_rows(raw)
    clean = cleaning.clean_distinct(counted.drop(profiling.COPIES))
    return cleaning.cleaning_audit(raw, materialize(clean, "clean_sales"), counted)


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier of each rep by position within the region."""
    return augment.assign_tiers(read_table(spark, data_dir, "rep_roster"))


def apply_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units scaled by season, region and year factors."""
    return augment.apply_factors(
        sales(spark, data_dir), read_table(spark, data_dir, "season_factors"),
        read_table(spark, data_dir, "territories"), read_table(spark, data_dir, "year_factors"))


def derive_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets recomputed from revenue, roster tier and seeded noise."""
    return augment.derive_targets(sales(spark, data_dir), read_table(spark, data_dir, "rep_roster"), 42)


def add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue times a seeded uniform multiplier in [0.92, 1.08)."""
    return augment.add_noise(sales(spark, data_dir), "revenue", 0.92, 1.08, 42)


def assign_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """A channel drawn per sale: Hospital 40%, Pharmacy 60%."""
    return augment.assign_category(sales(spark, data_dir), ["Hospital", "Pharmacy"], [0.4, 0.6], 42)


def inject_faults_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with faults added at fixed rates."""
    return augment.inject_faults_rates(sales(spark, data_dir), 99)


def inject_faults_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with exact numbers of faults added."""
    return augment.inject_faults_counts(sales(spark, data_dir), 99)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and fences of the measures with exact outlier counts."""
    return approx.approx_outlier_fences(sales(spark, data_dir))


def approx_median_price_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median unit price per drug."""
    return approx.approx_median_by_group(sales(spark, data_dir), "unit_price", "drug_name")


def approx_active_reps_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct active reps per quarter."""
    return approx.approx_distinct_by_group(sales(spark, data_dir), "rep_name", ["year", "quarter"])


def row_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw sale table per year."""
    return io.row_count_by_year(sales(spark, data_dir))


def clean_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored sale rows into a new clean table under the work folder."""
    return pipelines.clean_store_table(spark, sales(spark, data_dir),
                                       run_dir(spark, "clean_store_table"))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text export into a new clean table under the work folder."""
    return pipelines.clean_feed(spark, table_path(data_dir, "rx_feed"), run_dir(spark, "clean_feed"))


def load_feed_to_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text export into a new typed raw table under the work folder."""
    return pipelines.load_feed_to_raw_table(spark, table_path(data_dir, "rx_feed"),
                                            run_dir(spark, "load_feed_to_raw_table"))


def layout_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sale table rewritten by year under the work folder, read back."""
    return pipelines.layout_by_year(spark, sales(spark, data_dir), run_dir(spark, "layout_by_year"))


def price_range_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced outside each drug's catalogue price range."""
    return profiling.price_range_conformance(sales(spark, data_dir),
                                             read_table(spark, data_dir, "drug_catalog"))


def late_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per band of delay between sale and load."""
    return profiling.late_load_profile(sales(spark, data_dir))


def replayed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales loaded again in a later batch with identical business columns."""
    return profiling.replayed_sales(sales(spark, data_dir))


def rep_monthly_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attainment per rep and month with year-to-date attainment."""
    return analytics.rep_monthly_attainment(sales(spark, data_dir))


def assign_rep_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded draw of a roster rep within each sale's region, equal weights."""
    roster = read_table(spark, data_dir, "rep_roster")
    choices = roster.select("region", F.col("rep_id").alias("choice"), F.lit(1.0).alias("weight"))
    rows = sales(spark, data_dir).select("sale_id", "loaded_at", "region")
    return augment.assign_within(rows, "region", choices, 42, out="assigned_rep_id")


def load_batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: stored, late and replayed rows, export rows and rejects."""
    return profiling.load_batch_health(sales(spark, data_dir), feed(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sale rows that have revenue, stored for the views built from them."""
    return materialize(cleaning.clean_sales(sales(spark, data_dir)).where("revenue IS NOT NULL"), "clean_sales")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's revenue per region and drug from the trend of past years."""
    return planning.revenue_forecast(clean_sales(spark, data_dir))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drug's yearly revenue change by volume and by price."""
    return planning.growth_drivers(clean_sales(spark, data_dir))


def market_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each drug within its class and region, and that of a year earlier."""
    return planning.market_share_trend(clean_sales(spark, data_dir))


def territory_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per rep in each territory and the headcount that would follow revenue."""
    return planning.territory_headcount(clean_sales(spark, data_dir), read_table(spark, data_dir, "rep_roster"),
                                        read_table(spark, data_dir, "territories"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by year, region and drug class with every subtotal."""
    return planning.dashboard_cube(clean_sales(spark, data_dir))


def target_by_tier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reps per tier who meet their target."""
    return planning.target_by_tier(analytics.rep_performance(sales(spark, data_dir)),
                                   read_table(spark, data_dir, "rep_roster"))


def merge_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales brought up to date with the text export, in a new table under the work folder."""
    return pipelines.merge_feed_into_store(spark, sales(spark, data_dir), table_path(data_dir, "rx_feed"),
                                           run_dir(spark, "merge_feed_into_store"))


def refresh_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per region, drug and month of the current sales, brought up to date batch by batch."""
    return sales_totals.refresh(spark, sales(spark, data_dir), run_dir(spark, "sales_totals"))


def publish_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the analysis reports and chart tables, built and published from one cleaning."""
    return analysis.publish_sales_reports(spark, sales(spark, data_dir), run_dir(spark, "sales_reports"))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that a thousandth of the text export's rows or more share, per business column."""
    return frequent.frequent_values(feed(spark, data_dir), BUSINESS_COLUMNS)


def match_typed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug and rep name typed in the export or on prescriptions, with the master name it stands for."""
    exported, fills = feed(spark, data_dir), read_table(spark, data_dir, "rx_fills")

    def column(kind: str, rows: DataFrame, source: str, name: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(source).alias(name))

    typed = (column("drug", exported, "drug_name", "typed").unionByName(column("drug", fills, "drug_text", "typed"))
             .unionByName(column("rep", exported, "rep_name", "typed"))
             .unionByName(column("rep", fills, "rep_text", "typed")))
    master = (column("drug", read_table(spark, data_dir, "drug_catalog"), "drug_name", "name")
              .unionByName(column("rep", read_table(spark, data_dir, "rep_roster"), "rep_name", "name")))
    return matching.match_names(typed, master)


def known_prescriptions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Prescriptions whose drug can be told. The others are stored in ``out_dir``/rejects."""
    matched = prescriptions.with_drug(read_table(spark, data_dir, "rx_fills"), read_table(spark, data_dir, "drug_catalog"))
    io.table_overwrite(matched, f"{out_dir}/prescriptions")
    stored = io.table_scan(spark, f"{out_dir}/prescriptions")
    io.table_overwrite(stored.where("drug_name IS NULL"), f"{out_dir}/rejects")
    return stored.where("drug_name IS NOT NULL")


def prescription_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total, new and refill prescriptions per drug and region, with the share of the drug's class."""
    return prescriptions.prescription_trend(known_prescriptions(spark, data_dir, run_dir(spark, "prescriptions")))


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients who start a drug still fill it in later quarters."""
    return prescriptions.patient_retention(known_prescriptions(spark, data_dir, run_dir(spark, "prescriptions")))


def rep_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, new and lost reps between any two quarters, from stored summaries."""
    store = run_dir(spark, "rep_turnover")
    turnover.take_in(sales(spark, data_dir), store)
    return turnover.between_quarters(spark, store)


def batch_outlier_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load batch judged by the outlier fences of everything loaded up to then."""
    store = run_dir(spark, "batch_outlier_watch")
    batch_watch.take_in(sales(spark, data_dir), store)
    return batch_watch.judged(spark, store)


def layout_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sale table rewritten for filters on any dimension under the work folder, read back."""
    path = run_dir(spark, "layout_by_dimensions")
    layout.layout_by_dimensions(read_table(spark, data_dir, "rx_txn"), path)
    return io.table_scan(spark, path)


def simulate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic sale table from the master data, written as a table and as CSV under the work folder."""
    made = simulate.simulate_sales(*[read_table(spark, data_dir, name) for name in (
        "rep_roster", "drug_catalog", "territories", "season_factors", "year_factors")])
    return pipelines.store_simulated_sales(made, run_dir(spark, "simulate_sales"))


def demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units beside those that season, region and year lead one to expect; the factors are stored as tables."""
    fitted = demand.fit_demand(cleaning.clean_sales(sales(spark, data_dir)))
    folder = run_dir(spark, "demand_factors")
    for name in demand.FACTORS:
        io.table_overwrite(demand.factor_table(fitted, name), f"{folder}/{name}")
    return demand.demand_baseline(fitted)
