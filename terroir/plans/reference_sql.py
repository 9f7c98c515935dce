"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is one query over the input tables registered as views by
their names (``soil_readings``, ``sensor_messages``, ``weather_responses``,
``lookup_requests``). They are written independently of the Spark code and
serve as its test: the results must agree. They are plain statements of the
semantics, not tuned for speed.
"""

from __future__ import annotations

# Shared expressions -----------------------------------------------------

# A decimal number: optional sign, digits, optional fraction and exponent.
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _value(col: str) -> str:
    t = _trimmed(col)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND NOT isnan({d}) AND NOT isinf({d}) THEN {d} END)"


def _decimal(col: str) -> str:
    t = _trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(38,12)) END)"


def _calendar_date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


_LT = (
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def _lt_part(col: str, i: int) -> str:
    return f"regexp_extract({col}, '^{_LT}$', {i})"


def _split(col: str) -> str:
    """Columns date, time and event_time of an ISO local time (DuckDB)."""
    y, mo, d, h, mi, s, frac = (_lt_part(col, i) for i in (1, 2, 3, 4, 5, 6, 8))
    day = f"TRY_CAST({y} || '-' || {mo} || '-' || {d} AS DATE)"
    ok = (
        f"(regexp_full_match({col}, '{_LT}') AND {day} IS NOT NULL AND TRY_CAST({h} AS INT) < 24 "
        f"AND TRY_CAST({mi} AS INT) < 60 AND TRY_CAST({s} AS INT) < 60)"
    )
    frac6 = f"CAST(CASE WHEN {frac} = '' THEN '0' ELSE rpad({frac}, 6, '0') END AS BIGINT)"
    micros = f"((TRY_CAST({h} AS BIGINT) * 3600 + TRY_CAST({mi} AS BIGINT) * 60 + TRY_CAST({s} AS BIGINT)) * 1000000 + {frac6})"
    time_text = (
        f"{h} || ':' || {mi} || ':' || {s} || "
        f"CASE WHEN regexp_matches({frac}, '[1-9]') THEN '.' || rpad({frac}, 6, '0') ELSE '' END"
    )
    return (
        f"CASE WHEN {ok} THEN strftime({day}, '%Y-%m-%d') END AS date, "
        f"CASE WHEN {ok} THEN {time_text} END AS time, "
        f"CASE WHEN {ok} THEN CAST({day} AS TIMESTAMP) + to_microseconds({micros}) END AS event_time"
    )


def _j(path: str) -> str:
    return f"json_extract_string(value, '{path}')"


def _jnum(path: str, typ: str) -> str:
    return f"TRY_CAST(json_extract(value, '{path}') AS {typ})"


_DAILY4 = ("time", "temperature_2m_mean", "precipitation_sum", "et0_fao_evapotranspiration")

# Messages that are JSON objects, flattened (daily values unwrapped).
_FLAT_SCALARS = (
    "SELECT "
    + ", ".join(
        f"{_j('$.sensor_data.' + c)} AS {c}"
        for c in ("site_id", "local_time", "site_name", "id", "probe_id", "probe_measure", "soil_value",
                  "unit", "json_featuretype", "date", "time")
    )
    + ", "
    + ", ".join(
        [
            f"{_jnum('$.weather_data.latitude', 'DOUBLE')} AS latitude",
            f"{_jnum('$.weather_data.longitude', 'DOUBLE')} AS longitude",
            f"{_jnum('$.weather_data.generationtime_ms', 'DOUBLE')} AS generationtime_ms",
            f"{_jnum('$.weather_data.utc_offset_seconds', 'INTEGER')} AS utc_offset_seconds",
            f"{_j('$.weather_data.timezone')} AS timezone",
            f"{_j('$.weather_data.timezone_abbreviation')} AS timezone_abbreviation",
            f"{_jnum('$.weather_data.elevation', 'DOUBLE')} AS elevation",
        ]
        + [f"{_j('$.weather_data.daily_units.' + n)} AS daily_units_{n}" for n in _DAILY4]
        + [
            "CASE WHEN json_type(value, '$.weather_data.daily.time') = 'ARRAY' "
            "THEN CAST(json_extract(value, '$.weather_data.daily.time') AS VARCHAR) END AS daily_time"
        ]
        + [
            f"TRY_CAST({_j('$.weather_data.daily.' + n + '[0]')} AS DOUBLE) AS daily_{n}"
            for n in _DAILY4[1:]
        ]
    )
    + " FROM sensor_messages WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'"
)

_ORDER = "local_time ASC NULLS FIRST, id ASC NULLS FIRST, soil_value ASC NULLS FIRST"
_MICRO = "µ"
_MU = "μ"



def _build(flat_sql: str) -> str:
    """The 35-column sensor rows of a flattened envelope relation."""
    return f"""
WITH flat AS ({flat_sql}),
r AS (
  SELECT *, {_value('soil_value')} AS v, {_decimal('soil_value')} AS dec FROM flat
),
w AS (
  SELECT *,
    v - lag(v, 1, 0.0) OVER (PARTITION BY site_id ORDER BY {_ORDER}) AS soil_moisture_depletion_rate,
    CASE WHEN site_id IS NOT NULL AND local_time IS NOT NULL THEN
      CASE WHEN count(dec) OVER g = count(v) OVER g
           THEN CAST(sum(dec) OVER g AS DOUBLE) / count(dec) OVER g
           ELSE avg(v) OVER g END END AS average_soil_moisture_content,
    CASE WHEN site_id IS NOT NULL AND local_time IS NOT NULL THEN
      CAST(sum(CAST(daily_et0_fao_evapotranspiration AS DECIMAL(38,9))) OVER g AS DOUBLE) END
      AS cumulative_evapotranspiration,
    CASE WHEN site_id IS NOT NULL AND local_time IS NOT NULL THEN
      CAST(sum(CAST(daily_precipitation_sum AS DECIMAL(38,9))) OVER g AS DOUBLE) END AS cumulative_rainfall
  FROM r
  WINDOW g AS (PARTITION BY site_id, local_time)
)
SELECT site_id, local_time, site_name, id, probe_id, probe_measure, soil_value, unit, json_featuretype,
  {_calendar_date('date')} AS date, time, latitude, longitude, generationtime_ms, utc_offset_seconds,
  timezone, timezone_abbreviation, elevation, daily_units_time, daily_units_temperature_2m_mean,
  daily_units_precipitation_sum, daily_units_et0_fao_evapotranspiration, daily_time,
  daily_temperature_2m_mean, daily_precipitation_sum, daily_et0_fao_evapotranspiration,
  CASE WHEN unit = '%VWC' THEN v END AS soil_moisture_content,
  CASE WHEN replace(unit, '{_MU}', '{_MICRO}') = '{_MICRO}S/cm' THEN v END AS soil_salinity,
  100.0 - v AS soil_moisture_deficit,
  daily_temperature_2m_mean - 12.0 AS GDD,
  v / 100.0 AS water_stress_index,
  soil_moisture_depletion_rate, average_soil_moisture_content, cumulative_evapotranspiration, cumulative_rainfall
FROM w
"""


# The 35-column sensor rows of every message that is a JSON object.
BUILD_SENSOR_DATA = _build(_FLAT_SCALARS)

READ_READINGS = "SELECT * FROM soil_readings"

SPLIT_LOCAL_TIME = f"SELECT id, local_time, {_split('local_time')} FROM soil_readings"

NUMERIC_VALUE = f"SELECT id, soil_value, v FROM (SELECT *, {_value('soil_value')} AS v FROM ({_FLAT_SCALARS}))"

PARSE_DATE = f"SELECT id, date, {_calendar_date('date')} AS date_value FROM ({_FLAT_SCALARS})"

DAILY_SCALARS = (
    "SELECT id, date, daily_time, daily_temperature_2m_mean, daily_precipitation_sum, "
    f"daily_et0_fao_evapotranspiration FROM ({_FLAT_SCALARS})"
)

_ROWS = f"(SELECT * FROM ({BUILD_SENSOR_DATA}))"


def _row_metric(name: str) -> str:
    return f"SELECT id, site_id, local_time, unit, soil_value, {name} FROM {_ROWS}"


SOIL_MOISTURE_CONTENT = _row_metric("soil_moisture_content")
SOIL_SALINITY = _row_metric("soil_salinity")
SOIL_MOISTURE_DEFICIT = _row_metric("soil_moisture_deficit")
WATER_STRESS_INDEX = _row_metric("water_stress_index")
GDD = f"SELECT id, CAST(date AS VARCHAR) AS date, daily_temperature_2m_mean, GDD FROM {_ROWS}"
SOIL_MOISTURE_DEPLETION_RATE = (
    f"SELECT id, site_id, local_time, soil_value, soil_moisture_depletion_rate FROM {_ROWS}"
)
PROBE_DEPLETION_RATE = f"""
SELECT id, site_id, probe_id, local_time, soil_value,
  v - lag(v, 1, 0.0) OVER (PARTITION BY site_id, probe_id ORDER BY {_ORDER}) AS soil_moisture_depletion_rate
FROM (SELECT *, {_value('soil_value')} AS v FROM ({_FLAT_SCALARS}))
"""

_INSTANTS = (
    "SELECT DISTINCT site_id, local_time, average_soil_moisture_content, cumulative_evapotranspiration, "
    f"cumulative_rainfall FROM {_ROWS} WHERE site_id IS NOT NULL AND local_time IS NOT NULL"
)
AVERAGE_SOIL_MOISTURE_CONTENT = f"SELECT site_id, local_time, average_soil_moisture_content FROM ({_INSTANTS})"
CUMULATIVE_EVAPOTRANSPIRATION = f"SELECT site_id, local_time, cumulative_evapotranspiration FROM ({_INSTANTS})"
CUMULATIVE_RAINFALL = f"SELECT site_id, local_time, cumulative_rainfall FROM ({_INSTANTS})"
ATTACH_SITE_AGGREGATES = (
    "SELECT id, site_id, local_time, average_soil_moisture_content, cumulative_evapotranspiration, "
    f"cumulative_rainfall FROM {_ROWS}"
)

VALID_UNITS = (
    f"SELECT * FROM {_ROWS} WHERE replace(unit, '{_MU}', '{_MICRO}') IN ('%VWC', '°C', '{_MICRO}S/cm')"
)

_STATUS = (
    "CASE WHEN {m} > 37.5 THEN 'adequate' WHEN {m} < 12.5 THEN 'irrigate_now' "
    "WHEN {m} IS NOT NULL THEN 'monitor' END"
)

IRRIGATION_STATUS = (
    "SELECT id, site_id, probe_id, local_time, soil_moisture_content, "
    f"{_STATUS.format(m='soil_moisture_content')} AS irrigation_status FROM {_ROWS}"
)

WATER_STRESS_FLAG = (
    "SELECT id, site_id, local_time, water_stress_index, "
    "CASE WHEN soil_moisture_content IS NOT NULL THEN coalesce(water_stress_index > 0.4, false) END "
    f"AS water_stress FROM {_ROWS}"
)

ALERTS = f"""
SELECT id, site_id, probe_id, local_time, date, 'irrigate_now' AS rule, soil_moisture_content
FROM {_ROWS} WHERE soil_moisture_content < 12.5
UNION ALL
SELECT id, site_id, probe_id, local_time, date, 'water_stress' AS rule, soil_moisture_content
FROM {_ROWS} WHERE soil_moisture_content IS NOT NULL AND water_stress_index > 0.4
"""

SITE_DAILY_ALERTS = f"""
SELECT site_id, date, rule, count(*) AS n_alerts, count(DISTINCT probe_id) AS n_probes
FROM ({ALERTS}) WHERE site_id IS NOT NULL AND date IS NOT NULL GROUP BY site_id, date, rule
"""

_MEAN_MOISTURE = (
    "CAST(sum(CASE WHEN soil_moisture_content IS NOT NULL THEN "
    f"{_decimal('soil_value')} END) AS DOUBLE) / count(soil_moisture_content)"
)

SITE_DAILY = f"""
SELECT site_id, date, count(*) AS n_readings, {_MEAN_MOISTURE} AS mean_moisture,
  max(daily_temperature_2m_mean) AS temperature, max(daily_precipitation_sum) AS precipitation,
  max(daily_et0_fao_evapotranspiration) AS et0
FROM {_ROWS} WHERE site_id IS NOT NULL AND date IS NOT NULL GROUP BY site_id, date
"""

_RUN = "OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_ETC = (
    f"SELECT site_id, date, et0, CAST(sum(CAST(et0 * 1.0 AS DECIMAL(38,9))) {_RUN} AS DOUBLE) AS running_etc "
    f"FROM ({SITE_DAILY})"
)
RUNNING_RAINFALL = (
    f"SELECT site_id, date, precipitation, CAST(sum(CAST(precipitation AS DECIMAL(38,9))) {_RUN} AS DOUBLE) "
    f"AS running_rainfall FROM ({SITE_DAILY})"
)

MOISTURE_VARIABILITY = f"""
SELECT site_id, date, count(soil_moisture_content) AS n_values, stddev_samp(soil_moisture_content) AS moisture_stddev
FROM {_ROWS} WHERE site_id IS NOT NULL AND date IS NOT NULL GROUP BY site_id, date
"""

SITE_DAILY_WATER_BALANCE = f"""
SELECT d.site_id, d.date, n_readings, mean_moisture, temperature, precipitation, d.et0,
  CAST(sum(CAST(d.et0 * 1.0 AS DECIMAL(38,9))) OVER (PARTITION BY d.site_id ORDER BY d.date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_etc,
  CAST(sum(CAST(precipitation AS DECIMAL(38,9))) OVER (PARTITION BY d.site_id ORDER BY d.date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_rainfall,
  v.moisture_stddev, {_STATUS.format(m='mean_moisture')} AS status
FROM ({SITE_DAILY}) d JOIN ({MOISTURE_VARIABILITY}) v ON d.site_id = v.site_id AND d.date = v.date
"""

_ROUTE_NEEDS = {
    "site_id": ("site", "site_probe", "site_date", "site_range", "site_probe_date", "site_probe_range",
                "site_probe_date_unit", "site_probe_unit_range"),
    "probe_id": ("site_probe", "site_probe_date", "site_probe_range", "site_probe_date_unit", "site_probe_unit_range"),
    "date": ("site_date", "site_probe_date", "site_probe_date_unit"),
    "start_date": ("site_range", "site_probe_range", "site_probe_unit_range"),
    "end_date": ("site_range", "site_probe_range", "site_probe_unit_range"),
    "unit": ("site_probe_date_unit", "site_probe_unit_range"),
}


def _in(routes: tuple[str, ...]) -> str:
    return "route IN (" + ", ".join(f"'{r}'" for r in routes) + ")"


REJECT_LOOKUP_REQUESTS = f"""
SELECT request_id, route, reason FROM (
  SELECT request_id, route, CASE
    WHEN NOT {_in(_ROUTE_NEEDS['site_id'])} THEN 'unknown_route'
    WHEN {' OR '.join(f'({_in(r)} AND {a} IS NULL)' for a, r in _ROUTE_NEEDS.items())} THEN 'missing_argument'
    WHEN {' OR '.join(f'({_in(_ROUTE_NEEDS[a])} AND {_calendar_date(a)} IS NULL)' for a in ('date', 'start_date', 'end_date'))}
      THEN 'invalid_date'
    WHEN {_in(_ROUTE_NEEDS['unit'])} AND replace(unit, '{_MU}', '{_MICRO}') NOT IN ('%VWC', '°C', '{_MICRO}S/cm')
      THEN 'invalid_unit'
  END AS reason FROM lookup_requests
) WHERE reason IS NOT NULL
"""

TUMBLING_WINDOWS = f"""
WITH s AS (
  SELECT site_id, unit, {_value('soil_value')} AS v, {_decimal('soil_value')} AS dec, event_time
  FROM (SELECT *, {_split('local_time')} FROM soil_readings)
  WHERE event_time IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS window_start,
  time_bucket(INTERVAL 1 SECOND, event_time) + INTERVAL 1 SECOND AS window_end,
  site_id, unit, count(*) AS n_readings,
  CASE WHEN count(dec) = count(v) THEN CAST(sum(dec) AS DOUBLE) / count(dec) ELSE avg(v) END AS mean_value
FROM s GROUP BY ALL
"""

# Weather: the latest successful call per date --------------------------

_SUCCESS = (
    "status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' "
    "AND list_contains(json_keys(body), 'daily')"
)

_W_META = (
    ("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("generationtime_ms", "DOUBLE"),
    ("utc_offset_seconds", "INTEGER"), ("timezone", None), ("timezone_abbreviation", None), ("elevation", "DOUBLE"),
)
_W_DAILY = (("weather_code", "INTEGER"), ("temperature_2m_mean", "DOUBLE"), ("precipitation_sum", "DOUBLE"),
            ("wind_speed_10m_max", "DOUBLE"), ("et0_fao_evapotranspiration", "DOUBLE"))


def _meta_cols() -> str:
    out = []
    for n, t in _W_META:
        if t is None:
            out.append(f"json_extract_string(body, '$.{n}') AS {n}")
        else:
            out.append(f"TRY_CAST(json_extract(body, '$.{n}') AS {t}) AS {n}")
    return ", ".join(out)


BUILD_WEATHER_DIMENSION = f"""
WITH ok AS (
  SELECT * FROM weather_responses WHERE {_SUCCESS} AND {_calendar_date('date')} IS NOT NULL
), best AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY date ORDER BY requested_at DESC, fetch_id DESC) = 1
)
SELECT date, {_meta_cols()},
  {', '.join(f"TRY_CAST(json_extract_string(body, '$.daily.{n}[0]') AS {t}) AS {n}" for n, t in _W_DAILY)},
  fetch_id, requested_at AS fetched_at
FROM best
"""

MISSING_WEATHER_KEYS = f"""
SELECT DISTINCT date FROM (SELECT {_split('local_time')} FROM soil_readings)
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM ({BUILD_WEATHER_DIMENSION}))
"""

ENRICH_WITH_WEATHER = f"""
SELECT r.id, r.site_id, r.local_time, r.date, d.temperature_2m_mean, d.precipitation_sum,
  d.et0_fao_evapotranspiration
FROM (SELECT id, site_id, local_time, {_split('local_time')} FROM soil_readings) r
LEFT JOIN ({BUILD_WEATHER_DIMENSION}) d ON r.date = d.date
"""

# Lookups -----------------------------------------------------------------

_NEWEST = (
    "date DESC NULLS LAST, local_time DESC NULLS LAST, id DESC NULLS LAST, soil_value DESC NULLS LAST, "
    "soil_moisture_depletion_rate DESC NULLS LAST"
)

# The example request the single lookups answer: the demonstration farm's
# first probe, mid-March 2024, volumetric water content.
_SITE, _PROBE, _DAY, _START, _END, _UNIT = "10001", "3000000", "2024-03-15", "2024-03-01", "2024-03-31", "%VWC"


def _lookup(where: str) -> str:
    return f"SELECT * FROM {_ROWS} WHERE {where} ORDER BY {_NEWEST} LIMIT 30"


_UNIT_MATCH = f"replace(unit, '{_MU}', '{_MICRO}') = replace('{_UNIT}', '{_MU}', '{_MICRO}')"

LATEST_ROWS = f"SELECT * FROM {_ROWS} ORDER BY {_NEWEST} LIMIT 30"
BY_SITE = _lookup(f"site_id = '{_SITE}'")
BY_SITE_PROBE = _lookup(f"site_id = '{_SITE}' AND probe_id = '{_PROBE}'")
BY_SITE_DATE = _lookup(f"site_id = '{_SITE}' AND date = DATE '{_DAY}'")
BY_SITE_RANGE = _lookup(f"site_id = '{_SITE}' AND date BETWEEN DATE '{_START}' AND DATE '{_END}'")
BY_SITE_PROBE_DATE = _lookup(f"site_id = '{_SITE}' AND probe_id = '{_PROBE}' AND date = DATE '{_DAY}'")
BY_SITE_PROBE_RANGE = _lookup(
    f"site_id = '{_SITE}' AND probe_id = '{_PROBE}' AND date BETWEEN DATE '{_START}' AND DATE '{_END}'"
)
BY_SITE_PROBE_DATE_UNIT = _lookup(
    f"site_id = '{_SITE}' AND probe_id = '{_PROBE}' AND date = DATE '{_DAY}' AND {_UNIT_MATCH}"
)
BY_SITE_PROBE_UNIT_RANGE = _lookup(
    f"site_id = '{_SITE}' AND probe_id = '{_PROBE}' AND {_UNIT_MATCH} "
    f"AND date BETWEEN DATE '{_START}' AND DATE '{_END}'"
)

LATEST_ROWS_PER_SITE = f"""
SELECT * EXCLUDE (rk), CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY {_NEWEST}) AS rk FROM {_ROWS} WHERE site_id IS NOT NULL
) WHERE rk <= 30
"""

ANSWER_LOOKUP_REQUESTS = f"""
WITH ok AS (
  SELECT q.* FROM lookup_requests q ANTI JOIN ({REJECT_LOOKUP_REQUESTS}) r ON q.request_id = r.request_id
), m AS (
  SELECT q.request_id, s.* FROM ok q JOIN {_ROWS} s ON s.site_id = q.site_id
  WHERE (q.route NOT LIKE 'site_probe%' OR s.probe_id = q.probe_id)
    AND (q.route NOT IN ('site_date', 'site_probe_date', 'site_probe_date_unit') OR s.date = TRY_CAST(q.date AS DATE))
    AND (q.route NOT IN ('site_range', 'site_probe_range', 'site_probe_unit_range')
         OR s.date BETWEEN TRY_CAST(q.start_date AS DATE) AND TRY_CAST(q.end_date AS DATE))
    AND (q.route NOT IN ('site_probe_date_unit', 'site_probe_unit_range')
         OR replace(s.unit, '{_MU}', '{_MICRO}') = replace(q.unit, '{_MU}', '{_MICRO}'))
)
SELECT request_id, CAST(rk AS INTEGER) AS rank, id, site_id, probe_id, date, local_time, unit, soil_value,
  soil_moisture_content
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_NEWEST}) AS rk FROM m) WHERE rk <= 30
"""

# Envelopes ----------------------------------------------------------------

_OBJECT = "(value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')"
_SENSOR11 = ("local_time", "site_name", "site_id", "id", "probe_id", "probe_measure", "soil_value", "unit",
             "json_featuretype", "date", "time")


def _weather_members(prefix: str, src: str, daily: tuple[str, ...]) -> list[str]:
    types = dict(_W_DAILY)
    types["time"] = "VARCHAR"
    out = []
    for n, t in _W_META:
        if t is None:
            out.append(f"json_extract_string({src}, '{prefix}.{n}') AS {n}")
        else:
            out.append(f"TRY_CAST(json_extract({src}, '{prefix}.{n}') AS {t}) AS {n}")
    out += [f"json_extract_string({src}, '{prefix}.daily_units.{n}') AS daily_units_{n}" for n in daily]
    out += [
        f"CASE WHEN json_type({src}, '{prefix}.daily.{n}') = 'ARRAY' "
        f"THEN TRY_CAST(json_extract({src}, '{prefix}.daily.{n}') AS {types[n]}[]) END AS daily_{n}"
        for n in daily
    ]
    return out


PARSE_ENVELOPE = (
    "WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rn, * FROM sensor_messages), "
    "o AS (SELECT rn, "
    + ", ".join(f"json_extract_string(value, '$.sensor_data.{c}') AS {c}" for c in _SENSOR11)
    + ", "
    + ", ".join(_weather_members("$.weather_data", "value", _DAILY4))
    + f" FROM m WHERE {_OBJECT}) "
    "SELECT m.received_at, "
    + ", ".join(f"o.{c}" for c in _SENSOR11)
    + ", "
    + ", ".join(f"o.{e.rsplit(' AS ', 1)[1]}" for e in _weather_members("$.weather_data", "value", _DAILY4))
    + f", CASE WHEN m.value IS NOT NULL AND o.rn IS NULL THEN m.value END AS _corrupt_record "
    "FROM m LEFT JOIN o ON m.rn = o.rn"
)

FLATTEN_ENVELOPE = (
    "SELECT "
    + ", ".join(
        f"json_extract_string(value, '$.sensor_data.{c}') AS {c}"
        for c in ("site_id", "local_time", "site_name", "id", "probe_id", "probe_measure", "soil_value", "unit",
                  "json_featuretype", "date", "time")
    )
    + ", "
    + ", ".join(_weather_members("$.weather_data", "value", _DAILY4))
    + f" FROM sensor_messages WHERE {_OBJECT}"
)

_ALL_DAILY = ("time", "weather_code", "temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max",
              "et0_fao_evapotranspiration")

_BEST_CALL = f"""
SELECT date, body FROM weather_responses WHERE {_SUCCESS}
QUALIFY row_number() OVER (PARTITION BY date ORDER BY requested_at DESC, fetch_id DESC) = 1
"""

FETCH_WEATHER = f"""
WITH keys AS (
  SELECT DISTINCT date FROM (SELECT {_split('local_time')} FROM soil_readings) WHERE date IS NOT NULL
)
SELECT k.date, {', '.join(_weather_members('$', 'b.body', _ALL_DAILY))}
FROM keys k LEFT JOIN ({_BEST_CALL}) b ON k.date = b.date
"""

# Every reading with its wall-clock date and time and its day's full weather.
INGEST_READINGS = f"""
WITH r AS (SELECT *, {_split('local_time')} FROM soil_readings)
SELECT r.local_time, r.site_name, r.site_id, r.id, r.probe_id, r.probe_measure, r.soil_value, r.unit,
  r.json_featuretype, r.date, r.time, {', '.join(_weather_members('$', 'b.body', _ALL_DAILY))}
FROM r LEFT JOIN ({_BEST_CALL}) b ON r.date = b.date
"""

READ_MESSAGE_STREAM = "SELECT received_at, topic, value FROM sensor_messages"


# The transform applied to the ingest's envelopes instead of the messages.
READINGS_TO_SENSOR_DATA = _build(
    "SELECT site_id, local_time, site_name, id, probe_id, probe_measure, soil_value, unit, json_featuretype, "
    "date, time, latitude, longitude, generationtime_ms, utc_offset_seconds, timezone, timezone_abbreviation, "
    "elevation, daily_units_time, daily_units_temperature_2m_mean, daily_units_precipitation_sum, "
    "daily_units_et0_fao_evapotranspiration, CAST(to_json(daily_time) AS VARCHAR) AS daily_time, "
    "daily_temperature_2m_mean[1] AS daily_temperature_2m_mean, daily_precipitation_sum[1] AS daily_precipitation_sum, "
    f"daily_et0_fao_evapotranspiration[1] AS daily_et0_fao_evapotranspiration FROM ({INGEST_READINGS})"
)

QUARANTINE_CORRUPT_MESSAGES = (
    "WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rn, * FROM sensor_messages), "
    f"o AS (SELECT rn FROM m WHERE {_OBJECT}) "
    "SELECT received_at, topic, value FROM m WHERE value IS NOT NULL AND rn NOT IN (SELECT rn FROM o)"
)

# Forecasts: additive Holt-Winters per site as a recursive query ----------

ETS_FIT = f"""
WITH RECURSIVE
known AS (SELECT site_id, date, mean_moisture FROM ({SITE_DAILY}) WHERE mean_moisture IS NOT NULL),
spans AS (SELECT site_id, min(date) AS f, max(date) AS l FROM known GROUP BY site_id),
days AS (
  SELECT site_id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
    AS date FROM spans
),
filled AS (
  SELECT d.site_id, d.date, last_value(k.mean_moisture IGNORE NULLS) OVER (
    PARTITION BY d.site_id ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
  FROM days d LEFT JOIN known k ON d.site_id = k.site_id AND d.date = k.date
),
series AS (
  SELECT site_id, list(y ORDER BY date) AS y, max(date) AS last_date FROM filled GROUP BY site_id
  HAVING count(*) >= 14
),
grid AS (
  SELECT CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b, CAST(g AS DOUBLE) AS g
  FROM (VALUES (0.1), (0.3), (0.5), (0.7)) x(a), (VALUES (0.01), (0.05), (0.1)) z(b),
       (VALUES (0.05), (0.1), (0.2)) w(g)
),
start AS (
  SELECT site_id, y, len(y) AS n, last_date, a, b, g,
    (y[1] + y[2] + y[3] + y[4] + y[5] + y[6] + y[7]) / 7.0 AS l0,
    (y[8] + y[9] + y[10] + y[11] + y[12] + y[13] + y[14]) / 7.0 AS m2
  FROM series, grid
),
fit AS (
  SELECT site_id, y, n, last_date, a, b, g, 8 AS t, l0 AS l, (m2 - l0) / 7.0 AS tr,
    list_transform(y[1:7], lambda x: x - l0) AS s, CAST(0.0 AS DOUBLE) AS sse
  FROM start
  UNION ALL
  SELECT site_id, y, n, last_date, a, b, g, t + 1,
    l + tr + a * (y[t] - (l + tr + s[1])),
    tr + b * (y[t] - (l + tr + s[1])),
    list_append(s[2:7], s[1] + g * (y[t] - (l + tr + s[1]))),
    sse + (y[t] - (l + tr + s[1])) * (y[t] - (l + tr + s[1]))
  FROM fit WHERE t <= n
)
SELECT site_id, a AS alpha, b AS beta, g AS gamma, sse, l AS level, tr AS trend, s AS season,
  CAST(n AS INTEGER) AS n_points, last_date
FROM fit WHERE t = n + 1
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY sse, a, b, g) = 1
"""

ETS_FORECAST = f"""
SELECT site_id, CAST(h AS INTEGER) AS h, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS date,
  level + h * trend + season[1 + (h - 1) % 7] AS forecast
FROM ({ETS_FIT}), range(1, 8) r(h)
"""

# Data quality ------------------------------------------------------------

_ALLOWED = f"('%VWC', '°C', '{_MICRO}S/cm')"

READING_QUALITY = f"""
WITH r AS (
  SELECT site_id, date, id, coalesce(replace(unit, '{_MU}', '{_MICRO}') IN {_ALLOWED}, false) AS unit_ok,
    {_value('soil_value')} AS v
  FROM (SELECT *, {_split('local_time')} FROM soil_readings)
)
SELECT site_id, date, count(*) AS n_readings, count(*) - count(DISTINCT id) AS n_repeated,
  count(*) FILTER (WHERE v IS NULL) AS n_not_numeric,
  count(*) FILTER (WHERE v = -9999) AS n_fault_code,
  count(*) FILTER (WHERE NOT unit_ok) AS n_unit_not_allowed,
  count(*) FILTER (WHERE date IS NOT NULL AND v IS NOT NULL AND v <> -9999 AND unit_ok) AS n_usable
FROM r GROUP BY site_id, date
"""

_OFFSET = "regexp_extract(local_time, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1)"
_OFFSET_MINUTES = (
    f"CASE WHEN {_OFFSET} = 'Z' THEN 0 WHEN {_OFFSET} <> '' THEN "
    f"(CASE WHEN substr({_OFFSET}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
    f"(TRY_CAST(substr({_OFFSET}, 2, 2) AS INT) * 60 + TRY_CAST(substr({_OFFSET}, 5, 2) AS INT)) END"
)

LATE_MESSAGES = f"""
WITH f AS (
  SELECT site_id, local_time, received_at FROM ({_FLAT_SCALARS.replace('SELECT ', 'SELECT received_at, ', 1)})
), s AS (
  SELECT site_id, received_at, {_OFFSET_MINUTES} AS off, {_split('local_time')} FROM f
), d AS (
  SELECT site_id, date,
    (epoch_us(received_at) - (epoch_us(event_time) - CAST(off AS BIGINT) * 60000000)) / 3600000000.0 AS delay_h
  FROM s WHERE date IS NOT NULL
)
SELECT site_id, date, count(*) AS n_messages, count(*) FILTER (WHERE delay_h IS NULL) AS n_without_offset,
  count(*) FILTER (WHERE delay_h > 1.0) AS n_late, count(*) FILTER (WHERE delay_h > 24.0) AS n_beyond_watermark,
  max(delay_h) AS max_delay_hours
FROM d GROUP BY site_id, date
"""

_MEASURED = f"""
SELECT DISTINCT id, site_id, probe_id, unit, event_time,
  CASE WHEN v <> -9999 THEN v END AS v, CASE WHEN v <> -9999 THEN dec END AS dec
FROM (SELECT *, {_value('soil_value')} AS v, {_decimal('soil_value')} AS dec, {_split('local_time')} FROM soil_readings)
WHERE event_time IS NOT NULL
"""

MOISTURE_WITH_TEMPERATURE = f"""
WITH m AS ({_MEASURED}), t AS (
  SELECT site_id, event_time, CAST(sum(dec) AS DOUBLE) / count(*) AS temperature FROM m
  WHERE unit = '°C' AND v IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
)
SELECT m.id, m.site_id, m.probe_id, m.event_time, m.v AS moisture, t.temperature, t.event_time AS temperature_time
FROM (FROM m WHERE unit = '%VWC') m ASOF LEFT JOIN t ON m.site_id = t.site_id AND m.event_time >= t.event_time
"""

# Each instant of a probe with its rules; an episode is a run of instants with equal counts of quiet ones before.
_EPISODES = f"""
WITH r AS (
  SELECT site_id, probe_id, event_time AS instant, soil_moisture_content AS m, water_stress_index AS w
  FROM (SELECT * EXCLUDE (date, time), {_split('local_time')} FROM {_ROWS})
), i AS (
  SELECT site_id, probe_id, rule, instant,
    bool_or(CASE rule WHEN 'irrigate_now' THEN m < 12.5 ELSE w > 0.4 END) AS fires
  FROM r, (VALUES ('irrigate_now'), ('water_stress')) AS rules(rule)
  WHERE site_id IS NOT NULL AND probe_id IS NOT NULL AND instant IS NOT NULL AND m IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, count(*) FILTER (WHERE NOT fires) OVER (PARTITION BY site_id, probe_id, rule ORDER BY instant) AS spell FROM i
)
SELECT site_id, probe_id, rule, min(instant) AS started_at, max(instant) AS last_at FROM n WHERE fires
GROUP BY site_id, probe_id, rule, spell
"""

ALERT_DRY_SPELLS = f"""
WITH e AS ({_EPISODES}), d AS (
  SELECT CAST(date AS DATE) AS day FROM ({BUILD_WEATHER_DIMENSION}) WHERE precipitation_sum = 0
), s AS (
  SELECT min(day) AS spell_start, max(day) AS spell_end
  FROM (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run FROM d) GROUP BY run
)
SELECT e.*, spell_start, spell_end, CASE WHEN spell_start IS NULL THEN 0 ELSE date_diff('day',
  greatest(spell_start, CAST(started_at AS DATE)), least(spell_end, CAST(last_at AS DATE))) + 1 END AS n_shared_days
FROM e LEFT JOIN s ON spell_start <= CAST(last_at AS DATE) AND spell_end >= CAST(started_at AS DATE)
"""

SITE_NAME_HISTORY = f"""
WITH i AS (
  SELECT site_id, event_time, max(site_name) AS site_name
  FROM (SELECT site_id, site_name, {_split('local_time')} FROM soil_readings)
  WHERE site_id IS NOT NULL AND site_name IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), n AS (SELECT *, lag(site_name) OVER (PARTITION BY site_id ORDER BY event_time) AS before FROM i)
SELECT site_id, site_name, event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY site_id ORDER BY event_time) AS valid_to
FROM n WHERE before IS DISTINCT FROM site_name
"""

READINGS_DRILLDOWN = f"""
WITH m AS (
  SELECT replace(unit, '{_MU}', '{_MICRO}') AS unit, site_id, probe_id, v, dec, CAST(event_time AS DATE) AS day,
    CAST(date_trunc('month', event_time) AS DATE) AS month
  FROM ({_MEASURED}) WHERE v IS NOT NULL AND site_id IS NOT NULL AND probe_id IS NOT NULL
), p AS (
  SELECT *, unnest(['all', 'site', 'probe']) AS place FROM m WHERE unit IN {_ALLOWED}
), q AS (SELECT *, unnest(['all', 'month', 'day']) AS period FROM p)
SELECT unit, place, period, CASE WHEN place <> 'all' THEN site_id END AS site_id,
  CASE WHEN place = 'probe' THEN probe_id END AS probe_id,
  CASE period WHEN 'month' THEN month WHEN 'day' THEN day END AS period_start,
  count(*) AS n_readings, CAST(sum(dec) AS DOUBLE) / count(*) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM q GROUP BY ALL
"""
