"""Gate-entry feed: JSON feature attributes → daily gated entries per line.

``attributes`` is JSON text. It is parsed once into a variant so that the JSON
type of ``service_date`` (epoch-millisecond number or ISO text) is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.numbers import variant_kind, variant_number_or_decimal_text
from railpulse.settings import RIDERSHIP_LINES, SOURCE_RIDERSHIP
from railpulse.sources.landing import only_pulls

STAGE_RIDERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("route_or_line", T.StringType()),
        T.StructField("total_gated_entries", T.DoubleType()),
        T.StructField("ingestion_source", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
STAGE_RIDERSHIP_COLUMNS = tuple(f.name for f in STAGE_RIDERSHIP_SCHEMA.fields)
RIDERSHIP_KEYS = ("service_date", "route_or_line")

_MS_PER_DAY = 86_400_000
# Epoch milliseconds of 0001-01-01 and 10000-01-01 (UTC): the representable calendar.
_MIN_MS = -62_135_596_800_000
_END_MS = 253_402_300_800_000


def service_date_from_variant(v) -> "F.Column":
    """Epoch-millisecond number → UTC date (NULL outside years 1–9999); ``YYYY-MM-DD`` text → date; else NULL."""
    kind = variant_kind(v)
    ms = F.try_variant_get(v, "$", "double")
    day_number = F.floor(ms / _MS_PER_DAY).cast("int")
    text = F.try_variant_get(v, "$", "string")
    from_number = F.when((ms >= _MIN_MS) & (ms < _END_MS), F.date_from_unix_date(day_number))
    from_text = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.when(kind == "number", from_number).when(kind == "string", from_text)


# Only the keys the pipeline reads. Each is a variant, so a value of an
# unexpected JSON type can never null the rest of the record, and the JSON type
# of service_date (number or text) survives parsing.
FEATURE_FIELDS = "ObjectId variant, service_date variant, route_or_line variant, gated_entries variant"


def parse_gate_entries(entries: DataFrame, texts: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Typed gate-entry features: pull, position, object id, service date, line and entries.

    ``texts`` names further JSON keys to read as text (NULL if missing or no
    string), ``keep`` landed columns to pass on unchanged.
    """
    fields = ", ".join([FEATURE_FIELDS, *[f"{name} variant" for name in texts]])
    # Exploding one record a row keeps later filters from parsing the text again for each of their terms.
    record = F.explode(F.array(F.from_json("attributes", fields)))
    parsed = entries.select("pull_id", "pulled_at", "page_no", "pos", *keep, record.alias("f"))
    sd = F.col("f.service_date")
    further = [
        F.when(variant_kind(F.col(f"f.{t}")) == "string", F.try_variant_get(F.col(f"f.{t}"), "$", "string")).alias(t) for t in texts
    ]
    return parsed.select(
        *keep,
        *further,
        "pull_id",
        "pulled_at",
        "page_no",
        "pos",
        F.try_variant_get(F.col("f.ObjectId"), "$", "bigint").alias("object_id"),
        service_date_from_variant(sd).alias("service_date"),
        variant_kind(sd).alias("raw_kind"),
        F.when(variant_kind(F.col("f.route_or_line")) == "string", F.try_variant_get(F.col("f.route_or_line"), "$", "string")).alias(
            "route_or_line"
        ),
        variant_number_or_decimal_text(F.col("f.gated_entries")).alias("gated_entries"),
    )


def normalize_service_dates(entries: DataFrame) -> DataFrame:
    """Calendar service date and JSON kind of every landed gate-entry feature."""
    return parse_gate_entries(entries).select("pull_id", "page_no", "pos", "object_id", "service_date", "raw_kind")


def daily_ridership_by_pull(
    entries: DataFrame, pulls: DataFrame, lines: Sequence[str] = RIDERSHIP_LINES, small_pulls: bool = False
) -> DataFrame:
    """Daily gated-entry totals each given pull would stage, keyed by pull, date and line.

    Missing entry values are skipped; a group with none sums to 0.0. The sum is
    combined map-side, so a busy station or day never lands in one task whole.
    """
    typed = parse_gate_entries(only_pulls(entries, pulls, small_pulls))
    kept = typed.filter(F.col("route_or_line").isin(*lines) & F.col("service_date").isNotNull())
    daily = kept.groupBy("pull_id", "service_date", "route_or_line").agg(
        F.coalesce(F.sum("gated_entries"), F.lit(0.0)).alias("total_gated_entries"),
        F.max("pulled_at").alias("ingestion_timestamp"),
    )
    return daily.select(
        "pull_id", "service_date", "route_or_line", "total_gated_entries",
        F.lit(SOURCE_RIDERSHIP).alias("ingestion_source"), "ingestion_timestamp",
    )


def stage_rows(by_pull: DataFrame) -> DataFrame:
    return by_pull.select(*STAGE_RIDERSHIP_COLUMNS).to(STAGE_RIDERSHIP_SCHEMA)
