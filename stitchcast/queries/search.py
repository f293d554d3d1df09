"""Queries for web search interest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators import search
from stitchcast.queries.inputs import Inputs
from stitchcast.settings import AS_OF


def interest_over_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily search interest for each shop's tracked keywords."""
    inputs = Inputs(spark, data_dir)
    return search.get_interest_by_shop(
        inputs["shops"], inputs["search_interest"], as_of.date()
    )


def interest_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize search interest per keyword and country over the last 1, 3 and 12 months."""
    return search.summarize_interest(
        Inputs(spark, data_dir)["search_interest"], as_of.date()
    )


def top_related_searches(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the highest-scoring related searches per keyword and country."""
    return search.get_top_related_searches(
        Inputs(spark, data_dir)["related_searches"], top
    )
