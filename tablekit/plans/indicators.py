"""Indicator dashboard: yearly columns melted to rows, indicators joined by area and year, and areas ranked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.reshape import melt
from tablekit.sources.tables import read_table

INDICATORS = {"rural_population": "rural population", "forest_area": "forest area"}
AREA = ["area_id", "area"]


def panel(wide: DataFrame, indicators: dict[str, str]) -> DataFrame:
    """One row per area and year with a column for each indicator, and the area's rank within the year.

    An area that lacks an indicator, or a year of it, has null there.  The first indicator ranks: highest first,
    missing ones last, ties by name and id.
    """
    years = [c for c in wide.columns if c[1:].isdigit()]
    tables = [
        melt(wide.where(F.col("indicator") == name), AREA, years, "year", column).withColumn("year", F.substring("year", 2, 4).cast("int"))
        for column, name in indicators.items()]
    joined = reduce(lambda left, right: left.join(right, [*AREA, "year"], "full"), tables)
    # A year holds one row per area, so a window partition is no larger than the list of areas.
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last(next(iter(indicators))), "area", "area_id")
    return joined.select(*AREA, "year", *indicators, F.row_number().over(order).cast("int").alias("rank"))


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rural population and forest area by area and year, ranked by rural population."""
    return panel(read_table(spark, data_dir, "yearly_indicators"), INDICATORS)


INDICATOR_PANEL_SQL = """
WITH long AS (FROM (SELECT * EXCLUDE row_id FROM yearly_indicators) UNPIVOT INCLUDE NULLS (v FOR y IN (COLUMNS('^y[0-9]+$')))),
p AS (SELECT area_id, area, CAST(y[2:] AS INT) AS year, max(v) FILTER (indicator = 'rural population') AS rural_population,
             max(v) FILTER (indicator = 'forest area') AS forest_area FROM long GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY rural_population DESC NULLS LAST, area, area_id) AS INT) AS rank FROM p
"""
