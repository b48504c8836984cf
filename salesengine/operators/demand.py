"""Expected units from season, region and year factors that the sales themselves imply.

The factors are fitted by proportional scaling: the expected units of every season are scaled to
the actual ones, then those of every region, then those of every year, over and over
until nothing moves. The sales are grouped once, and only the groups are scaled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesengine.session import store_small

FACTORS = {"season_factor": ["drug_class", "month"], "region_factor": ["region"], "year_factor": ["year"]}


def _expected() -> Column:
    return F.col("transactions") * F.col("season_factor") * F.col("region_factor") * F.col("year_factor")


def fit_demand(clean: DataFrame, tolerance: float = 1e-6, rounds: int = 500) -> DataFrame:
    """Per class, month, region and year: sales, units and the three factors.

    Rows without units above 0 are left out. Fails if the factors still move by more than
    ``tolerance`` after so many rounds.
    """
    cells = (clean.where("units_sold > 0").groupBy("drug_class", "month", "region", "year")
                  .agg(F.count("*").alias("transactions"), F.sum("units_sold").alias("units"))
                  .withColumns({name: F.lit(1.0) for name in FACTORS}))
    for _ in range(rounds):
        moved = F.lit(0.0)
        for name, keys in FACTORS.items():
            group = Window.partitionBy(*keys)
            cells = cells.withColumn("_scale", F.sum("units").over(group) / F.sum(_expected()).over(group))
            cells = cells.withColumns({name: F.col(name) * F.col("_scale"), f"_{name}": F.abs(F.col("_scale") - 1)})
            moved = F.greatest(moved, F.col(f"_{name}"))
        cells = store_small(cells.withColumn("_moved", moved))
        largest = cells.agg(F.max("_moved")).first()[0]
        cells = cells.select("drug_class", "month", "region", "year", "transactions", "units", *FACTORS)
        if largest is None or largest <= tolerance:
            return cells
    raise ValueError(f"demand factors still move by {largest} after {rounds} rounds")


def factor_table(fitted: DataFrame, name: str) -> DataFrame:
    """One of the fitted factors per value of its keys."""
    return fitted.groupBy(*FACTORS[name]).agg(F.first(name).alias("factor"))


def demand_baseline(fitted: DataFrame) -> DataFrame:
    """Actual beside expected units, and their ratio."""
    return fitted.select("drug_class", "month", "region", "year", "transactions", "units",
                         _expected().alias("expected_units"), (F.col("units") / _expected()).alias("ratio"))
