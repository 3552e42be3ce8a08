"""Route feed: landed route records → the rapid-transit route dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.text import render_string_list
from railpulse.operators.keyed import first_per_key
from railpulse.settings import RAPID_TRANSIT_ROUTES, SOURCE_ROUTES
from railpulse.sources.landing import only_pulls

STAGE_ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("long_name", T.StringType()),
        T.StructField("route_type", T.LongType()),
        T.StructField("color", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("direction_destinations", T.StringType()),
        T.StructField("ingestion_source", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
STAGE_ROUTE_COLUMNS = tuple(f.name for f in STAGE_ROUTES_SCHEMA.fields)


def routes_by_pull(
    records: DataFrame, pulls: DataFrame, routes: Sequence[str] = RAPID_TRANSIT_ROUTES, small_pulls: bool = False
) -> DataFrame:
    """Stage route rows of every given pull, plus ``pull_id``: first record per id in feed order."""
    kept = only_pulls(records, pulls, small_pulls).filter(F.col("id").isin(*routes))
    slim = kept.select(
        "pull_id", F.col("id").alias("route_id"), "page_no", "pos", "pulled_at",
        F.col("attributes.long_name").alias("long_name"),
        F.col("attributes.type").alias("route_type"),
        F.col("attributes.color").alias("color"),
        F.col("attributes.description").alias("description"),
        F.col("attributes.direction_destinations").alias("destinations"),
    )
    first = first_per_key(slim, ["pull_id", "route_id"], ["page_no", "pos"])
    return first.select(
        "pull_id",
        "route_id",
        "long_name",
        F.col("route_type").cast("bigint").alias("route_type"),
        "color",
        "description",
        render_string_list("destinations").alias("direction_destinations"),
        F.lit(SOURCE_ROUTES).alias("ingestion_source"),
        F.col("pulled_at").alias("ingestion_timestamp"),
    )


def stage_rows(by_pull: DataFrame) -> DataFrame:
    return by_pull.select(*STAGE_ROUTE_COLUMNS).to(STAGE_ROUTES_SCHEMA)
