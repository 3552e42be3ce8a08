"""Reference SQL (DuckDB dialect) stating what queries return.

Each constant is a plain statement of one query's result over the landed
tables, registered as views under their own names. They are written the
simple way (BETWEEN joins, COUNT DISTINCT, ROW_NUMBER), independent of the
Spark plans, and the tests compare the two. Instants are handled as naive UTC
timestamps, so the statements do not depend on the DuckDB session zone.
"""

from __future__ import annotations

# --------------------------------------------------------------------- expressions

# Rapid-transit routes, excluded effects and ridership lines, as SQL lists.
_ROUTES = "('Red', 'Blue', 'Orange', 'Green-B', 'Green-C', 'Green-D', 'Green-E')"
_EXCLUDED = (
    "('STATION_ISSUE', 'ESCALATOR_CLOSURE', 'ELEVATOR_CLOSURE', 'PARKING_CLOSURE', 'PARKING_ISSUE', "
    "'BIKE_ISSUE', 'DOCK_CLOSURE', 'DOCK_ISSUE', 'EXTRA_SERVICE')"
)
_LINES = "('Red Line', 'Orange Line', 'Blue Line', 'Green Line')"


def _iso(s: str, require_offset: bool = False) -> str:
    """ISO 8601 text → naive UTC timestamp, NULL when malformed."""
    offset = "(Z|[+-]\\d{2}:\\d{2})" + ("" if require_offset else "?")
    pattern = "\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?" + offset
    with_seconds = f"regexp_replace({s}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}})(Z|[+-]|$)', '\\1:00\\2')"
    zoned = f"CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {with_seconds} ELSE {with_seconds} || '+00:00' END"
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END)"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def _local_date(ts: str) -> str:
    return f"CAST(timezone('America/New_York', timezone('UTC', {ts})) AS DATE)"


def _local_midnight(d: str) -> str:
    return f"timezone('UTC', timezone('America/New_York', CAST({d} AS TIMESTAMP)))"


def _initcap(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(string_split(replace({c}, '_', ' '), ' '), "
        f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END)"
    )


def _minutes(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 60000000.0) AS BIGINT)"


def _round2(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


def _dec(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def _exact_mean(x: str) -> str:
    """Mean of doubles taken exactly: decimal sum, integer division to 1e-22, parsed as a double."""
    total = f"CAST(sum({_dec(x)}) AS VARCHAR)"
    units = f"CAST(split_part({total}, '.', 1) || rpad(split_part({total}, '.', 2), 18, '0') AS HUGEINT)"
    q = f"(({units} * 10000) // count({x}))"
    raw = f"CAST(abs({q}) AS VARCHAR)"
    # lpad truncates longer text, so pad only short values.
    digits = f"(CASE WHEN length({raw}) < 23 THEN lpad({raw}, 23, '0') ELSE {raw} END)"
    text = (
        f"(CASE WHEN {q} < 0 THEN '-' ELSE '' END) || left({digits}, length({digits}) - 22) || '.' || right({digits}, 22)"
    )
    return f"(CASE WHEN count({x}) > 0 THEN CAST({text} AS DOUBLE) END)"


def _label(m: str) -> str:
    return (
        f"(CASE WHEN {m} IS NULL OR {m} < 0 THEN 'N/A' "
        f"WHEN {m} < 60 THEN CAST(CAST(floor({m}) AS BIGINT) AS VARCHAR) || ' min' "
        f"WHEN {m} < 1440 THEN printf('%.1f', {m} / 60.0) || ' hrs' "
        f"ELSE printf('%.1f', {m} / 1440.0) || ' days' END)"
    )


def _ok(feed: str) -> str:
    return (
        f"SELECT pull_id, {_utc('pulled_at')} AS pulled_at FROM feed_pulls "
        f"WHERE feed = '{feed}' AND http_status = 200 AND error IS NULL"
    )


# --------------------------------------------------------------------- alert chain

_ALERT_FLAT = f"""
alert_ok AS ({_ok('alerts')}),
alert_as_of AS (SELECT max(pulled_at) AS t FROM alert_ok),
alert_entities AS (
  SELECT s.pull_id, s.page_no, s.pos, s.id AS alert_id, s.attributes AS a, o.pulled_at,
         generate_subscripts(s.attributes.informed_entity, 1) AS epos
  FROM alert_snapshots s JOIN alert_ok o USING (pull_id)
),
alert_ranked AS (
  SELECT *, a.informed_entity[epos].route AS route,
         row_number() OVER (PARTITION BY pull_id, alert_id, a.informed_entity[epos].route ORDER BY page_no, pos, epos) AS rn
  FROM alert_entities
  WHERE a.informed_entity[epos].route IN {_ROUTES} AND (a.effect IS NULL OR a.effect NOT IN {_EXCLUDED})
),
alert_flat AS (
  SELECT pull_id, alert_id, route,
         {_iso('a.active_period[1].start')} AS active_period_start,
         {_iso('a.active_period[1]."end"')} AS active_period_end,
         a.duration_certainty AS duration_certainty, a.header AS header, a.description AS description,
         a.cause AS cause, a.effect AS effect, CAST(a.severity AS BIGINT) AS severity,
         {_iso('a.created_at')} AS created_at, {_iso('a.updated_at')} AS updated_at,
         'ingest-alerts' AS ingestion_source, pulled_at AS ingestion_timestamp
  FROM alert_ranked WHERE rn = 1
),
alert_stage_pull AS (
  SELECT arg_max(pull_id, pulled_at) AS pull_id FROM alert_ok WHERE pulled_at <= (SELECT t FROM alert_as_of)
),
alert_stage AS (
  SELECT * EXCLUDE (pull_id) FROM alert_flat WHERE pull_id = (SELECT pull_id FROM alert_stage_pull)
),
alert_bronze AS (
  SELECT * EXCLUDE (pull_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id, route ORDER BY ingestion_timestamp DESC, pull_id DESC) AS rn
    FROM alert_flat WHERE ingestion_timestamp <= (SELECT t FROM alert_as_of)
  ) WHERE rn = 1
),
alert_marked AS (
  SELECT b.*, (s.alert_id IS NOT NULL) AS live,
         CASE WHEN b.active_period_start IS NULL OR {_local_date('b.active_period_start')} = DATE '1969-12-31'
              THEN {_local_midnight(_local_date('b.created_at'))} ELSE b.active_period_start END AS start_ts,
         CASE WHEN b.active_period_end IS NOT NULL AND {_local_date('b.active_period_end')} <> DATE '1969-12-31'
              THEN b.active_period_end
              WHEN s.alert_id IS NOT NULL THEN NULL
              ELSE b.ingestion_timestamp + INTERVAL 30 MINUTE END AS end_ts
  FROM alert_bronze b LEFT JOIN alert_stage s USING (alert_id, route)
),
alert_silver AS (
  SELECT alert_id, route AS route_id,
         {_local_date('start_ts')} AS alert_start_date, {_local_date('end_ts')} AS alert_end_date,
         start_ts AS alert_start_ts, end_ts AS alert_end_ts,
         header AS alert_header, description AS alert_description,
         {_initcap('cause')} AS alert_cause, {_initcap('effect')} AS alert_effect,
         severity AS alert_severity, {_initcap('duration_certainty')} AS alert_duration_certainty,
         {_local_date('created_at')} AS alert_created_at, {_local_date('updated_at')} AS alert_updated_at,
         {_minutes('start_ts', 'coalesce(end_ts, (SELECT t FROM alert_as_of))')} AS alert_duration_minutes,
         ingestion_timestamp, ingestion_source
  FROM alert_marked
)"""

# --------------------------------------------------------------------- route chain

_ROUTE_CHAIN = f"""
route_ok AS ({_ok('routes')}),
route_ranked AS (
  SELECT r.pull_id, r.id AS route_id, r.attributes AS a, o.pulled_at,
         row_number() OVER (PARTITION BY r.pull_id, r.id ORDER BY r.page_no, r.pos) AS rn
  FROM route_records r JOIN route_ok o USING (pull_id) WHERE r.id IN {_ROUTES}
),
route_by_pull AS (
  SELECT pull_id, route_id, a.long_name AS long_name, CAST(a."type" AS BIGINT) AS route_type, a.color AS color,
         a.description AS description,
         CASE WHEN len(a.direction_destinations) > 0 THEN
           '[' || array_to_string(list_transform(a.direction_destinations, lambda x:
             CASE WHEN x IS NULL THEN 'None' WHEN contains(x, '''') THEN '"' || x || '"' ELSE '''' || x || '''' END), ', ') || ']'
         END AS direction_destinations,
         'ingest-routes' AS ingestion_source, pulled_at AS ingestion_timestamp
  FROM route_ranked WHERE rn = 1
),
route_bronze AS (
  SELECT * EXCLUDE (pull_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY ingestion_timestamp DESC, pull_id DESC) AS rn
    FROM route_by_pull WHERE ingestion_timestamp <= (SELECT t FROM alert_as_of)
  ) WHERE rn = 1
),
route_silver AS (
  SELECT route_id, long_name AS route_name, description AS route_description,
         CASE WHEN route_type = 0 THEN 'Light Rail' WHEN route_type = 1 THEN 'Heavy Rail' ELSE CAST(route_type AS VARCHAR) END AS route_type,
         color AS route_color, direction_destinations AS route_destinations, ingestion_timestamp, ingestion_source
  FROM route_bronze
),
gold_alerts AS (
  SELECT a.alert_id, a.route_id, a.alert_start_date, a.alert_end_date, a.alert_start_ts, a.alert_end_ts,
         a.alert_header, a.alert_description, a.alert_cause, a.alert_effect, a.alert_severity,
         a.alert_duration_certainty, a.alert_created_at, a.alert_updated_at, a.alert_duration_minutes,
         r.route_name, r.route_description, r.route_type, r.route_color, r.route_destinations,
         a.ingestion_timestamp, a.ingestion_source
  FROM alert_silver a LEFT JOIN route_silver r USING (route_id)
)"""

# --------------------------------------------------------------------- ridership chain

_SD = "json_extract(attributes, '$.service_date')"
_SD_KIND = f"""(CASE WHEN json_type(attributes, '$.service_date') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'UINTEGER', 'INTEGER', 'HUGEINT')
  THEN 'number' WHEN json_type(attributes, '$.service_date') = 'VARCHAR' THEN 'string' ELSE 'other' END)"""
_SD_DATE = f"""(CASE {_SD_KIND}
  WHEN 'number' THEN CASE WHEN CAST({_SD} AS DOUBLE) >= -62135596800000 AND CAST({_SD} AS DOUBLE) < 253402300800000
       THEN DATE '1970-01-01' + CAST(floor(CAST({_SD} AS DOUBLE) / 86400000) AS INTEGER) END
  WHEN 'string' THEN CASE WHEN regexp_full_match(json_extract_string(attributes, '$.service_date'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN TRY_CAST(json_extract_string(attributes, '$.service_date') AS DATE) END
  END)"""
_GE = "json_extract(attributes, '$.gated_entries')"
_GE_VALUE = f"""(CASE WHEN json_type(attributes, '$.gated_entries') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'UINTEGER', 'INTEGER', 'HUGEINT')
    THEN CAST({_GE} AS DOUBLE)
  WHEN json_type(attributes, '$.gated_entries') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(attributes, '$.gated_entries'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
    THEN CAST(json_extract_string(attributes, '$.gated_entries') AS DOUBLE) END)"""

_RIDERSHIP_CHAIN = f"""
gate_ok AS ({_ok('gate_entries')}),
gate_typed AS (
  SELECT g.pull_id, o.pulled_at, {_SD_DATE} AS service_date,
         json_extract_string(attributes, '$.route_or_line') AS route_or_line, {_GE_VALUE} AS gated_entries
  FROM gate_entries g JOIN gate_ok o USING (pull_id)
),
ridership_by_pull AS (
  SELECT pull_id, service_date, route_or_line, coalesce(sum(gated_entries), 0.0) AS total_gated_entries,
         'ingest-ridership' AS ingestion_source, max(pulled_at) AS ingestion_timestamp
  FROM gate_typed WHERE route_or_line IN {_LINES} AND service_date IS NOT NULL
  GROUP BY pull_id, service_date, route_or_line
),
ridership_bronze AS (
  SELECT * EXCLUDE (pull_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, route_or_line ORDER BY ingestion_timestamp DESC, pull_id DESC) AS rn
    FROM ridership_by_pull WHERE ingestion_timestamp <= (SELECT t FROM alert_as_of)
  ) WHERE rn = 1
),
ridership_silver AS (
  SELECT service_date, route_or_line AS route_name, total_gated_entries AS ridership, ingestion_timestamp, ingestion_source
  FROM ridership_bronze
)"""

# --------------------------------------------------------------------- weather chain

_P = "w.properties"
_WEATHER_CHAIN = f"""
obs_ok AS ({_ok('observations')}),
obs_usable AS (
  SELECT w.pull_id, o.pulled_at, w.station_id, w.page_no, w.pos,
         {_iso(_P + '.timestamp', require_offset=True)} AS observed_at,
         {_P}.temperature.value * 9 / 5 + 32 AS temperature_f,
         {_P}.windSpeed.value * 0.621371 AS wind_speed_mph,
         {_P}.precipitationLastHour.value AS precipitation_mm,
         {_P}.relativeHumidity.value AS humidity_percent,
         {_P}.visibility.value * 0.000621371 AS visibility_miles
  FROM weather_observations w JOIN obs_ok o USING (pull_id)
),
obs_day AS (
  SELECT *, date_trunc('hour', observed_at) AS hour_start FROM obs_usable
  WHERE observed_at IS NOT NULL AND CAST(observed_at AS DATE) = CAST(pulled_at AS DATE) - 1
),
obs_hourly AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pull_id, station_id, hour_start ORDER BY observed_at, page_no, pos) AS rn
    FROM obs_day
  ) WHERE rn = 1
),
weather_by_pull AS (
  SELECT pull_id, CAST(max(pulled_at) AS DATE) - 1 AS observation_date, station_id,
         {_round2(_exact_mean('temperature_f'))} AS avg_temperature_f,
         {_round2('max(temperature_f)')} AS max_temperature_f,
         {_round2("coalesce(CAST(CAST(sum(" + _dec('precipitation_mm') + ") AS VARCHAR) AS DOUBLE), 0.0)")} AS total_precipitation_mm,
         {_round2(_exact_mean('wind_speed_mph'))} AS avg_wind_speed_mph,
         {_round2(_exact_mean('humidity_percent'))} AS avg_humidity_percent,
         {_round2('min(visibility_miles)')} AS min_visibility_miles,
         'ingest-weather' AS ingestion_source, max(pulled_at) AS ingestion_timestamp
  FROM obs_hourly GROUP BY pull_id, station_id
),
weather_bronze_all AS (
  SELECT * EXCLUDE (pull_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY observation_date, station_id ORDER BY ingestion_timestamp DESC, pull_id DESC) AS rn
    FROM weather_by_pull
  ) WHERE rn = 1
),
weather_bronze AS (
  SELECT * EXCLUDE (pull_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY observation_date, station_id ORDER BY ingestion_timestamp DESC, pull_id DESC) AS rn
    FROM weather_by_pull WHERE ingestion_timestamp <= (SELECT t FROM alert_as_of)
  ) WHERE rn = 1
),
weather_silver_all AS (
  SELECT observation_date, station_id, avg_temperature_f, max_temperature_f, total_precipitation_mm,
         avg_wind_speed_mph, avg_humidity_percent, min_visibility_miles, ingestion_timestamp, ingestion_source
  FROM weather_bronze_all
),
weather_silver AS (
  SELECT observation_date, station_id, avg_temperature_f, max_temperature_f, total_precipitation_mm,
         avg_wind_speed_mph, avg_humidity_percent, min_visibility_miles, ingestion_timestamp, ingestion_source
  FROM weather_bronze
)"""

_FACTS_CHAIN = f"""
alert_lines AS (
  SELECT alert_id, route_id, alert_start_date, coalesce(alert_end_date, CAST((SELECT t FROM alert_as_of) AS DATE)) AS end_date,
         CASE WHEN route_id = 'Red' THEN 'Red Line' WHEN route_id = 'Orange' THEN 'Orange Line'
              WHEN route_id = 'Blue' THEN 'Blue Line' WHEN starts_with(route_id, 'Green') THEN 'Green Line' END AS line
  FROM alert_silver WHERE alert_start_date IS NOT NULL
),
facts AS (
  SELECT r.service_date, r.route_name, r.ridership,
         (SELECT count(DISTINCT a.alert_id) FROM alert_lines a
           WHERE a.line = r.route_name AND r.service_date BETWEEN a.alert_start_date AND a.end_date) AS line_alert_count,
         w.avg_temperature_f, w.max_temperature_f, w.total_precipitation_mm, w.avg_wind_speed_mph,
         w.avg_humidity_percent, w.min_visibility_miles,
         r.ingestion_timestamp AS ridership_ingestion_timestamp, w.ingestion_timestamp AS weather_ingestion_timestamp
  FROM ridership_silver r LEFT JOIN weather_silver w ON w.observation_date = r.service_date AND w.station_id = 'WXHM'
)"""

_ALL = "WITH " + ",".join([_ALERT_FLAT, _ROUTE_CHAIN, _RIDERSHIP_CHAIN, _WEATHER_CHAIN, _FACTS_CHAIN])


def _q(body: str) -> str:
    return f"{_ALL}\n{body}"


_TRAILING = (
    "SELECT * FROM gold_alerts WHERE route_id IN " + _ROUTES
    + " AND alert_start_date >= CAST(CAST((SELECT t FROM alert_as_of) AS DATE) - INTERVAL 12 MONTH AS DATE)"
)
_TRAILING_FACTS = (
    "SELECT * FROM facts WHERE route_name IN " + _LINES
    + " AND service_date >= CAST((SELECT max(service_date) FROM facts) - INTERVAL 12 MONTH AS DATE)"
)
_ACTIVE = (
    "SELECT * FROM gold_alerts WHERE route_id IN " + _ROUTES
    + " AND alert_start_ts <= (SELECT t FROM alert_as_of)"
    + " AND (alert_end_ts IS NULL OR alert_end_ts >= (SELECT t FROM alert_as_of))"
)
_UPCOMING = "SELECT * FROM gold_alerts WHERE route_id IN " + _ROUTES + " AND alert_start_ts > (SELECT t FROM alert_as_of)"
_LISTING = (
    "SELECT alert_id, route_id AS route, alert_effect AS effect, alert_cause AS cause, alert_start_date AS start_date, "
    "coalesce(strftime(alert_end_date, '%Y-%m-%d'), 'Ongoing') AS end_label, "
    + _label("alert_duration_minutes")
    + " AS duration_label, alert_header AS header, alert_description AS description FROM ({src})"
)


def _share_by_route(cat: str) -> str:
    return _q(
        f"SELECT route_id, {cat}, count(*) AS alert_count, "
        f"round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY route_id), 1) AS pct "
        f"FROM ({_TRAILING}) WHERE {cat} IS NOT NULL GROUP BY route_id, {cat}"
    )


def _avg_by(cat: str) -> str:
    return _q(
        f"SELECT {cat}, avg(alert_duration_minutes) AS avg_minutes, {_label('avg(alert_duration_minutes)')} AS avg_label "
        f"FROM ({_TRAILING}) WHERE alert_duration_minutes IS NOT NULL AND {cat} IS NOT NULL GROUP BY {cat}"
    )


def _trend(x: str) -> str:
    return _q(
        f"SELECT CASE WHEN var_pop({x}) > 0 THEN regr_slope(ridership, {x}) END AS slope, "
        f"CASE WHEN var_pop({x}) > 0 THEN regr_intercept(ridership, {x}) END AS intercept, "
        f"CASE WHEN var_pop({x}) > 0 AND var_pop(ridership) > 0 THEN regr_r2(ridership, {x}) END AS r2, "
        f"count(*) AS n FROM ({_TRAILING_FACTS}) WHERE {x} IS NOT NULL AND ridership IS NOT NULL"
    )


FLATTEN_ALERTS_SQL = _q("SELECT * FROM alert_flat")
STAGE_ALERTS_SQL = _q("SELECT * FROM alert_stage")
BRONZE_ALERTS_SQL = _q("SELECT * FROM alert_bronze")
SILVER_ALERTS_SQL = _q("SELECT * FROM alert_silver")
MARK_LIVE_SQL = _q("SELECT alert_id, route, live, ingestion_timestamp AS last_seen FROM alert_marked")
STAGE_ROUTES_SQL = _q(
    "SELECT * EXCLUDE (pull_id) FROM route_by_pull WHERE pull_id = "
    "(SELECT arg_max(pull_id, pulled_at) FROM route_ok)"
)
BRONZE_ROUTES_SQL = _q("SELECT * FROM route_bronze")
SILVER_ROUTES_SQL = _q("SELECT * FROM route_silver")
GOLD_RAIL_ALERTS_SQL = _q("SELECT * FROM gold_alerts")
DAILY_RIDERSHIP_BY_PULL_SQL = _q("SELECT * FROM ridership_by_pull")
BRONZE_RIDERSHIP_SQL = _q("SELECT * FROM ridership_bronze")
SILVER_RIDERSHIP_SQL = _q("SELECT * FROM ridership_silver")
STAGE_RIDERSHIP_SQL = _q(
    "SELECT * EXCLUDE (pull_id) FROM ridership_by_pull WHERE pull_id = (SELECT arg_max(o.pull_id, o.pulled_at) "
    "FROM gate_ok o WHERE o.pull_id IN (SELECT pull_id FROM gate_entries))"
)
DAILY_WEATHER_BY_PULL_SQL = _q("SELECT * FROM weather_by_pull")
STAGE_WEATHER_SQL = _q(
    "SELECT * EXCLUDE (pull_id) FROM weather_by_pull WHERE pull_id = "
    "(SELECT arg_max(pull_id, ingestion_timestamp) FROM weather_by_pull)"
)
SILVER_WEATHER_SQL = _q("SELECT * FROM weather_silver_all")
BRONZE_WEATHER_SQL = _q("SELECT * FROM weather_bronze_all")
LINE_DAY_FACTS_SQL = _q("SELECT * FROM facts")
LINE_ALERT_COUNTS_SQL = _q("SELECT service_date, route_name, line_alert_count FROM facts")
JOIN_ACTIVE_INTERVALS_SQL = _q(
    "SELECT r.service_date, r.route_name, a.alert_id, a.route_id FROM ridership_silver r "
    "LEFT JOIN alert_lines a ON a.line = r.route_name AND r.service_date BETWEEN a.alert_start_date AND a.end_date"
)
FILTER_BY_LINES_SQL = _q("SELECT * FROM gold_alerts WHERE route_id IN " + _ROUTES)
TRAILING_ALERTS_SQL = _q(_TRAILING)
ACTIVE_ALERTS_SQL = _q(_ACTIVE)
UPCOMING_ALERTS_SQL = _q(_UPCOMING)
ACTIVE_ALERT_LISTING_SQL = _q(_LISTING.format(src=_ACTIVE))
UPCOMING_ALERT_LISTING_SQL = _q(_LISTING.format(src=_UPCOMING))
ALERT_KPIS_SQL = _q(
    f"SELECT (SELECT count(*) FROM ({_ACTIVE})) AS active_alerts, (SELECT count(*) FROM ({_UPCOMING})) AS upcoming_alerts, "
    f"(SELECT count(DISTINCT route_id) FROM ({_ACTIVE})) AS impacted_routes"
)
MEDIAN_ALERT_DURATION_SQL = _q(
    f"SELECT median(CAST(alert_duration_minutes AS DOUBLE)) AS median_minutes, "
    f"{_label('median(CAST(alert_duration_minutes AS DOUBLE))')} AS median_label FROM gold_alerts"
)
ALERTS_BY_ROUTE_SQL = _q(f"SELECT route_id, count(*) AS alert_count FROM ({_TRAILING}) GROUP BY route_id")
ALERTS_BY_MONTH_SQL = _q(
    f"SELECT CAST(date_trunc('month', alert_start_date) AS DATE) AS month, count(*) AS alert_count FROM ({_TRAILING}) GROUP BY 1"
)
AVG_DURATION_BY_CAUSE_SQL = _avg_by("alert_cause")
AVG_DURATION_BY_EFFECT_SQL = _avg_by("alert_effect")
CAUSE_EFFECT_COUNTS_SQL = _q(
    f"SELECT alert_cause, alert_effect, count(*) AS alert_count FROM ({_TRAILING}) "
    "WHERE alert_cause IS NOT NULL AND alert_effect IS NOT NULL GROUP BY 1, 2"
)
CATEGORY_DOMAINS_SQL = _q(
    "SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE \"binary\") AS INTEGER) AS rank FROM ("
    "SELECT DISTINCT 'cause' AS kind, alert_cause AS value FROM gold_alerts WHERE route_id IN " + _ROUTES
    + " AND alert_cause IS NOT NULL UNION SELECT DISTINCT 'effect', alert_effect FROM gold_alerts WHERE route_id IN "
    + _ROUTES + " AND alert_effect IS NOT NULL)"
)
CAUSE_SHARE_BY_ROUTE_SQL = _share_by_route("alert_cause")
EFFECT_SHARE_BY_ROUTE_SQL = _share_by_route("alert_effect")
TRAILING_RIDERSHIP_SQL = _q(_TRAILING_FACTS)
MONTHLY_RIDERSHIP_VS_ALERTS_SQL = _q(
    f"SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, route_name, sum(ridership) AS ridership, "
    f"avg(line_alert_count) AS line_alert_count FROM ({_TRAILING_FACTS}) GROUP BY 1, 2"
)
RIDERSHIP_BY_WEEKDAY_SQL = _q(
    f"SELECT dayname(service_date) AS day_of_week, CAST(isodow(service_date) AS INTEGER) AS weekday_number, route_name, "
    f"avg(ridership) AS avg_ridership FROM ({_TRAILING_FACTS}) GROUP BY 1, 2, 3"
)
ALERT_RELIABILITY_BY_LINE_SQL = _q(
    f"SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, route_name, count(*) AS service_days, "
    f"count(*) FILTER (WHERE line_alert_count > 0) AS disrupted_days, "
    f"count(*) FILTER (WHERE line_alert_count > 0) / count(*) AS disrupted_share, avg(line_alert_count) AS mean_alerts "
    f"FROM ({_TRAILING_FACTS}) GROUP BY 1, 2"
)
TEMPERATURE_TREND_SQL = _trend("avg_temperature_f")
PRECIPITATION_TREND_SQL = _trend("total_precipitation_mm")
REJECTED_FEED_PULLS_SQL = """
WITH landed AS (
  SELECT pull_id FROM alert_snapshots UNION ALL SELECT pull_id FROM route_records
  UNION ALL SELECT pull_id FROM gate_entries UNION ALL SELECT pull_id FROM weather_observations
)
SELECT p.pull_id, p.feed, timezone('UTC', p.pulled_at) AS pulled_at, p.http_status,
       CASE WHEN p.http_status <> 200 THEN 'http_status' ELSE 'error_page' END AS reason,
       (SELECT count(*) FROM landed l WHERE l.pull_id = p.pull_id) AS landed_rows
FROM feed_pulls p WHERE p.http_status <> 200 OR p.error IS NOT NULL
"""
NORMALIZE_SERVICE_DATES_SQL = f"""
SELECT pull_id, page_no, pos, CAST(json_extract(attributes, '$.ObjectId') AS BIGINT) AS object_id,
       {_SD_DATE} AS service_date, {_SD_KIND} AS raw_kind
FROM gate_entries
"""
PARSE_FEED_TIMESTAMPS_SQL = f"""
SELECT DISTINCT pull_id, page_no, pos, id AS alert_id,
       {_iso('attributes.created_at')} AS created_at, {_iso('attributes.updated_at')} AS updated_at,
       {_iso('attributes.active_period[1].start')} AS period_start, {_iso('attributes.active_period[1]."end"')} AS period_end
FROM alert_snapshots
"""
FIRST_OBSERVATION_PER_HOUR_SQL = (
    "WITH " + _WEATHER_CHAIN.split("obs_day AS")[0].rstrip().rstrip(",") + """
SELECT station_id, hour_start, observed_at, temperature_f, wind_speed_mph, precipitation_mm, humidity_percent, visibility_miles
FROM (
  SELECT *, date_trunc('hour', observed_at) AS hour_start,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', observed_at) ORDER BY observed_at, pulled_at, page_no, pos) AS rn
  FROM obs_usable WHERE observed_at IS NOT NULL
) WHERE rn = 1
"""
)
LATE_DATA_LOOKBACK_SQL = _q("""
SELECT o.pull_id, o.pulled_at,
       (SELECT max(b.service_date) FROM ridership_by_pull b JOIN gate_ok q USING (pull_id) WHERE q.pulled_at < o.pulled_at) AS max_stored_date,
       coalesce(CAST(date_trunc('month', (SELECT max(b.service_date) FROM ridership_by_pull b JOIN gate_ok q USING (pull_id)
                     WHERE q.pulled_at < o.pulled_at) - INTERVAL 2 MONTH) AS DATE),
                make_date(year(o.pulled_at), 1, 1)) AS since_date
FROM gate_ok o
""")


def reference_sql_texts() -> dict[str, str]:
    """Reference statements keyed by the query they state."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
