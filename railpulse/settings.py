"""Network defaults: which routes, lines, effects and station the pipeline uses.

Every operator takes these as parameters; the values here are only defaults.
"""

from __future__ import annotations

# Rapid-transit route ids kept from the alert and route feeds.
RAPID_TRANSIT_ROUTES = ("Red", "Blue", "Orange", "Green-B", "Green-C", "Green-D", "Green-E")

# Alert effects that concern facilities rather than train service; such alerts are dropped.
EXCLUDED_EFFECTS = (
    "STATION_ISSUE",
    "ESCALATOR_CLOSURE",
    "ELEVATOR_CLOSURE",
    "PARKING_CLOSURE",
    "PARKING_ISSUE",
    "BIKE_ISSUE",
    "DOCK_CLOSURE",
    "DOCK_ISSUE",
    "EXTRA_SERVICE",
)

# Ridership line names kept from the gate-entry feed, compared exactly.
RIDERSHIP_LINES = ("Red Line", "Orange Line", "Blue Line", "Green Line")

# Which routes make up each line; the four Green branches form one line.
LINE_ROUTES = {
    "Red Line": ("Red",),
    "Orange Line": ("Orange",),
    "Blue Line": ("Blue",),
    "Green Line": ("Green-B", "Green-C", "Green-D", "Green-E"),
}

# Weather station whose daily rows are joined to line facts.
HOME_STATION = "WXHM"

# Local zone of the network: alert dates and report labels are New York dates.
LOCAL_ZONE = "America/New_York"

# A start or end on this local date is the feed's placeholder for "no value".
SENTINEL_LOCAL_DATE = "1969-12-31"

# An alert that vanished from the feed is taken to have ended this long after it was last seen.
GRACE_MINUTES = 30

# Labels written into ingestion_source for each feed.
SOURCE_ALERTS = "ingest-alerts"
SOURCE_ROUTES = "ingest-routes"
SOURCE_RIDERSHIP = "ingest-ridership"
SOURCE_WEATHER = "ingest-weather"

# Feed names as recorded in the pull log.
FEED_ALERTS = "alerts"
FEED_ROUTES = "routes"
FEED_GATE_ENTRIES = "gate_entries"
FEED_OBSERVATIONS = "observations"

# Route type codes with a readable label; other codes are shown as their number.
ROUTE_TYPE_LABELS = {0: "Light Rail", 1: "Heavy Rail"}

# Upper bound on rows of a table we broadcast by hand (pull log, route dimension, one-row fits).
BROADCAST_ROW_LIMIT = 2_000_000


def routes_for_lines(lines) -> list[str]:
    """Route ids of the given line names, in line order; unknown names add nothing."""
    out: list[str] = []
    for line in lines:
        for route in LINE_ROUTES.get(line, ()):
            if route not in out:
                out.append(route)
    return out
