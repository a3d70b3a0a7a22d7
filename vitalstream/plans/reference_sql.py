"""Reference SQL (DuckDB dialect) for the named queries whose result SQL can state.

Each constant computes one query over the tables registered as views under
their names.  The SQL is written independently of the Spark code (JSON type
tests, lateral value lists and correlated subqueries instead of parses,
unpivots and broadcast joins), so that agreement between the two is evidence.
Detection and ingest times equal ``plans.common.DETECTION_TIME`` and
``INGEST_TIME``.
"""

from __future__ import annotations

_T = "TIMESTAMPTZ '2024-03-11 00:00:00+00'"

# Device messages decoded: JSON value types decide which fields survive.
_DECODED = """
valid AS (
  SELECT msg_partition, msg_offset, broker_ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS txt
  FROM device_messages
),
src AS (
  SELECT msg_partition, msg_offset, broker_ts, value,
         CASE WHEN json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM valid
),
dec AS (
  SELECT msg_partition, msg_offset, broker_ts, value, j,
    CASE WHEN json_type(j, '$."Patient ID"') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$."Patient ID"') AS BIGINT) END AS patient_id,
    CASE WHEN json_type(j, '$."Heart Rate"') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$."Heart Rate"') AS INTEGER) END AS heart_rate,
    CASE WHEN json_type(j, '$."Systolic BP"') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$."Systolic BP"') AS INTEGER) END AS systolic_bp,
    CASE WHEN json_type(j, '$."Diastolic BP"') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$."Diastolic BP"') AS INTEGER) END AS diastolic_bp,
    CASE WHEN json_type(j, '$."Temperature"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$."Temperature"') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j, '$."Respiration Rate"') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$."Respiration Rate"') AS INTEGER) END AS respiration_rate,
    CASE WHEN json_type(j, '$."SpO2"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$."SpO2"') AS DOUBLE) END AS spo2,
    CASE WHEN json_type(j, '$."Datetime"') = 'VARCHAR'
         THEN json_extract_string(j, '$."Datetime"') END AS device_text
  FROM src
),
decoded AS (
  SELECT *, coalesce(try_strptime(device_text || ' -05:00', '%Y-%m-%d %H:%M:%S %z'),
                     try_strptime(device_text, '%Y-%m-%dT%H:%M:%S%z')) AS date_time
  FROM dec
)"""

_DEVICE_RULES = """
device_rules AS (
  SELECT * FROM thresholds
  WHERE rule_set = 'device'
    AND metric IN ('Heart Rate', 'Systolic BP', 'Diastolic BP', 'Temperature', 'Respiration Rate', 'SpO2')
    AND normal_low_val IS NOT NULL AND normal_high_val IS NOT NULL AND normal_low_val <= normal_high_val
)"""

_ALERTS = f"""
alerts AS (
  SELECT d.msg_partition, d.msg_offset, d.broker_ts, d.patient_id, d.date_time, r.rule_id, r.label AS alert_metric, v.val AS value,
         '(' || regexp_replace(CAST(r.normal_low_val AS VARCHAR), '\\.0$', '') || '-'
             || regexp_replace(CAST(r.normal_high_val AS VARCHAR), '\\.0$', '') || ')' AS threshold_range,
         r.normal_low_val, r.normal_high_val,
         {_T} AS alert_timestamp
  FROM decoded d,
       LATERAL (VALUES ('Heart Rate', CAST(d.heart_rate AS DOUBLE)), ('Systolic BP', CAST(d.systolic_bp AS DOUBLE)),
                       ('Diastolic BP', CAST(d.diastolic_bp AS DOUBLE)), ('Temperature', d.temperature),
                       ('Respiration Rate', CAST(d.respiration_rate AS DOUBLE)), ('SpO2', d.spo2)) AS v(metric, val)
       JOIN device_rules r ON r.metric = v.metric
  WHERE v.val < r.normal_low_val OR v.val > r.normal_high_val
)"""


def _flag(column: str, metric: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM device_rules r WHERE r.metric = '{metric}' AND "
        f"(CAST(d.{column} AS DOUBLE) < r.normal_low_val OR CAST(d.{column} AS DOUBLE) > r.normal_high_val)) "
        f"THEN 1 ELSE 0 END AS {column}_alert"
    )


_FLAGS = ",\n       ".join(
    _flag(c, m)
    for c, m in (
        ("heart_rate", "Heart Rate"), ("systolic_bp", "Systolic BP"), ("diastolic_bp", "Diastolic BP"),
        ("temperature", "Temperature"), ("respiration_rate", "Respiration Rate"), ("spo2", "SpO2"),
    )
)

DECODE_DEVICE_MESSAGES = f"""
WITH {_DECODED}
SELECT msg_partition, msg_offset, patient_id, heart_rate, systolic_bp, diastolic_bp, temperature,
       respiration_rate, spo2, date_time
FROM decoded
"""


def _mistyped(key: str, column: str) -> str:
    return f"(json_type(j, '$.\"{key}\"') IS NOT NULL AND json_type(j, '$.\"{key}\"') <> 'NULL' AND {column} IS NULL)"


_ANY_MISTYPED = " OR ".join(
    [_mistyped(k, c) for k, c in (
        ("Heart Rate", "heart_rate"), ("Systolic BP", "systolic_bp"), ("Diastolic BP", "diastolic_bp"),
        ("Temperature", "temperature"), ("Respiration Rate", "respiration_rate"), ("SpO2", "spo2"),
        ("Datetime", "device_text"),
    )]
)

DEVICE_MESSAGE_REJECTS = f"""
WITH {_DECODED}
SELECT msg_partition, msg_offset,
       CASE WHEN j IS NULL THEN 'corrupt' WHEN patient_id IS NULL THEN 'no_id' ELSE 'type' END AS reason,
       value
FROM decoded
WHERE j IS NULL OR patient_id IS NULL OR {_ANY_MISTYPED}
"""

FLAG_BREACHES = f"""
WITH {_DECODED}, {_DEVICE_RULES}
SELECT d.msg_partition, d.msg_offset, d.patient_id, d.heart_rate, d.systolic_bp, d.diastolic_bp, d.temperature,
       d.respiration_rate, d.spo2, d.date_time,
       {_FLAGS}
FROM decoded d
"""

BREACHING_READINGS = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}
SELECT msg_partition, msg_offset, any_value(patient_id) AS patient_id, CAST(count(DISTINCT alert_metric) AS INTEGER) AS breaches
FROM alerts
GROUP BY msg_partition, msg_offset
"""

METRIC_ALERT_RECORDS = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}
SELECT msg_partition, msg_offset, patient_id, alert_metric, value, threshold_range, alert_timestamp
FROM alerts
"""

RANGE_LABELS = """
SELECT rule_id,
       '(' || regexp_replace(CAST(normal_low_val AS VARCHAR), '\\.0$', '') || '-'
           || regexp_replace(CAST(normal_high_val AS VARCHAR), '\\.0$', '') || ')' AS threshold_range
FROM thresholds
"""

LOAD_THRESHOLD_RULES = """
WITH ok AS (
  SELECT * FROM thresholds
  WHERE ((rule_set = 'ward' AND metric IN ('heartBeat', 'systolicBP', 'diastolicBP', 'temperature', 'respirationRate', 'spO2'))
      OR (rule_set = 'device' AND metric IN ('Heart Rate', 'Systolic BP', 'Diastolic BP', 'Temperature', 'Respiration Rate', 'SpO2')))
    AND normal_low_val IS NOT NULL AND normal_high_val IS NOT NULL AND normal_low_val <= normal_high_val
)
SELECT rule_id, rule_set, metric, label, normal_low_val, normal_high_val,
       CAST(rank() OVER (PARTITION BY rule_set ORDER BY rule_id) AS INTEGER) AS ordinal
FROM ok
"""

DEVICE_TIME_TO_UTC = f"""
WITH {_DECODED}
SELECT msg_partition, msg_offset, device_text, date_time,
       strftime(CAST(date_time AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS device_text_out
FROM decoded
"""

PATIENT_LATEST_VITALS = f"""
WITH {_DECODED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY date_time DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM decoded WHERE patient_id IS NOT NULL AND date_time IS NOT NULL
)
SELECT patient_id, date_time, msg_partition, msg_offset, heart_rate, systolic_bp, diastolic_bp, temperature,
       respiration_rate, spo2
FROM ranked WHERE rn = 1
"""

LATE_MESSAGE_REPORT = f"""
WITH {_DECODED},
lagged AS (
  SELECT *, CAST(trunc((epoch_us(broker_ts) - epoch_us(date_time)) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM decoded WHERE date_time IS NOT NULL
)
SELECT msg_partition, msg_offset, patient_id, date_time, broker_ts, lag_seconds
FROM lagged WHERE lag_seconds > 60 OR lag_seconds < 0
"""

DEDUPE_DEVICE_MESSAGES = """
WITH g AS (
  SELECT msg_partition, msg_offset, broker_ts,
         CASE WHEN value IS NULL THEN 1
              ELSE row_number() OVER (PARTITION BY value ORDER BY broker_ts, msg_partition, msg_offset) END AS rn,
         CASE WHEN value IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY value) END AS copies
  FROM device_messages
)
SELECT msg_partition, msg_offset, broker_ts, CAST(copies AS BIGINT) AS copies FROM g WHERE rn = 1
"""

DEVICE_FEED_QUALITY = f"""
WITH {_DECODED},
flags AS (
  SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         (j IS NULL OR patient_id IS NULL OR {_ANY_MISTYPED}) AS rejected,
         (date_time IS NOT NULL AND (CAST(trunc((epoch_us(broker_ts) - epoch_us(date_time)) / 1000000.0) AS BIGINT) > 60
                                     OR CAST(trunc((epoch_us(broker_ts) - epoch_us(date_time)) / 1000000.0) AS BIGINT) < 0)) AS late,
         (value IS NOT NULL AND row_number() OVER (PARTITION BY value ORDER BY broker_ts, msg_partition, msg_offset) > 1) AS retry
  FROM decoded
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE retry) AS retries, count(*) FILTER (WHERE late) AS late
FROM flags GROUP BY day
"""

TOP_ALERTING_PATIENTS = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()},
counts AS (SELECT patient_id, count(*) AS alerts FROM alerts WHERE patient_id IS NOT NULL GROUP BY patient_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY alerts DESC, patient_id ASC) AS rk FROM counts)
SELECT CAST(rk AS INTEGER) AS rank, patient_id, alerts,
       (SELECT min(p.patient_name) FROM patients p WHERE p.patient_id = ranked.patient_id) AS patient_name
FROM ranked WHERE rk <= 10
"""

# Ward CSV lines: fields are runs between commas, a quoted run kept whole.
_WARD = """
lines AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS clean
  FROM ward_csv_lines
  WHERE file_name <> 'patient_info.csv'
),
split AS (
  SELECT *, regexp_extract_all(clean, '(?:^|,)("[^"]*"|[^,]*)', 1) AS f
  FROM lines WHERE line_no <> 1 AND trim(clean) <> ''
),
fields AS (
  SELECT file_name, line_no, line,
         list_transform(f, lambda x: trim(regexp_replace(trim(x), '^"|"$', '', 'g'))) AS g
  FROM split
),
typed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(coalesce(g[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS patient_id,
         CASE WHEN regexp_full_match(coalesce(g[2], ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g[2] AS DOUBLE) END AS heart_rate,
         CASE WHEN regexp_full_match(coalesce(g[3], ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g[3] AS DOUBLE) END AS systolic_bp,
         CASE WHEN regexp_full_match(coalesce(g[4], ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g[4] AS DOUBLE) END AS diastolic_bp,
         CASE WHEN regexp_full_match(coalesce(g[5], ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g[5] AS DOUBLE) END AS temperature,
         CASE WHEN regexp_full_match(coalesce(g[6], ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g[6] AS DOUBLE) END AS respiration_rate,
         CASE WHEN regexp_full_match(coalesce(g[7], ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g[7] AS DOUBLE) END AS spo2
  FROM fields
),
readings AS (SELECT * FROM typed WHERE patient_id IS NOT NULL)"""

_WARD_PAIRS = """
ward_rules AS (
  SELECT * FROM thresholds
  WHERE rule_set = 'ward'
    AND metric IN ('heartBeat', 'systolicBP', 'diastolicBP', 'temperature', 'respirationRate', 'spO2')
    AND normal_low_val IS NOT NULL AND normal_high_val IS NOT NULL AND normal_low_val <= normal_high_val
),
pairs AS (
  SELECT r.*, w.rule_id,
         CASE w.metric WHEN 'heartBeat' THEN r.heart_rate WHEN 'systolicBP' THEN r.systolic_bp
                       WHEN 'diastolicBP' THEN r.diastolic_bp WHEN 'temperature' THEN r.temperature
                       WHEN 'respirationRate' THEN r.respiration_rate ELSE r.spo2 END AS v,
         w.normal_low_val AS lo, w.normal_high_val AS hi, w.label
  FROM readings r CROSS JOIN ward_rules w
),
classified AS (
  SELECT *, CASE WHEN v < lo THEN 'Low ' || label || ' than Normal'
                 WHEN v > hi THEN 'High ' || label || ' than Normal'
                 ELSE 'No Alert' END AS alert_message
  FROM pairs
)"""

READ_WARD_CSV = f"""
WITH {_WARD}
SELECT file_name, line_no, patient_id, heart_rate, systolic_bp, diastolic_bp, temperature, respiration_rate, spo2
FROM readings
"""

WARD_CSV_REJECTS = f"""
WITH {_WARD}
SELECT file_name, line_no, line FROM typed WHERE patient_id IS NULL
"""

CLASSIFY_DIRECTION = f"""
WITH {_WARD}, {_WARD_PAIRS}
SELECT file_name, line_no, rule_id, alert_message FROM classified
"""

DIRECTIONAL_ALERTS = f"""
WITH {_WARD}, {_WARD_PAIRS}
SELECT file_name, line_no, rule_id, patient_id, heart_rate, systolic_bp, diastolic_bp, temperature,
       respiration_rate, spo2, alert_message
FROM classified WHERE alert_message <> 'No Alert'
"""

ENRICH_ALERTS_LEFT = f"""
WITH {_WARD}, {_WARD_PAIRS}
SELECT c.file_name, c.line_no, c.rule_id, c.patient_id, c.alert_message,
       p.patient_name, p.phone_number, p.age, p.admitted_ward, p.address
FROM classified c LEFT JOIN patients p ON p.patient_id = c.patient_id
WHERE c.alert_message <> 'No Alert'
"""


_METRICS_LONG = """
long AS (
  SELECT patient_id, date_time, metric, value FROM (
    SELECT patient_id, date_time, CAST(heart_rate AS DOUBLE) AS heart_rate, CAST(systolic_bp AS DOUBLE) AS systolic_bp,
           CAST(diastolic_bp AS DOUBLE) AS diastolic_bp, temperature, CAST(respiration_rate AS DOUBLE) AS respiration_rate, spo2
    FROM night_readings
  ) UNPIVOT (value FOR metric IN (heart_rate, systolic_bp, diastolic_bp, temperature, respiration_rate, spo2))
  WHERE value IS NOT NULL AND NOT isnan(value)
)"""

DESCRIBE_VITALS = f"""
WITH {_METRICS_LONG}
SELECT metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY metric
"""

NON_NULL_COUNTS = """
SELECT 'patient_id' AS column_name, count(patient_id) AS non_null FROM patients
UNION ALL SELECT 'patient_name', count(patient_name) FROM patients
UNION ALL SELECT 'phone_number', count(phone_number) FROM patients
UNION ALL SELECT 'age', count(age) FROM patients
UNION ALL SELECT 'admitted_ward', count(admitted_ward) FROM patients
UNION ALL SELECT 'address', count(address) FROM patients
"""

PATIENT_METRIC_TRENDS = f"""
WITH {_METRICS_LONG}
SELECT patient_id, metric, date_trunc('hour', date_time) AS bucket_start, count(*) AS n, min(value) AS min_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM long WHERE patient_id IS NOT NULL
GROUP BY ALL
"""

_CANON = """
  CASE lower(trim(alert_metric))
    WHEN 'heart rate' THEN 'Heart Rate' WHEN 'systolic bp' THEN 'Systolic BP' WHEN 'diastolic bp' THEN 'Diastolic BP'
    WHEN 'temperature' THEN 'Temperature' WHEN 'respiration rate' THEN 'Respiration Rate' WHEN 'spo2' THEN 'SpO2'
    ELSE trim(alert_metric) END"""

ALERT_SUMMARY_BY_WARD_DAY = f"""
WITH wards AS (SELECT patient_id, min(admitted_ward) AS admitted_ward FROM patients GROUP BY patient_id)
SELECT w.admitted_ward, {_CANON} AS alert_metric, CAST(a.alert_timestamp AS DATE) AS day,
       count(*) AS alerts, count(DISTINCT a.patient_id) AS patients
FROM alert_history a LEFT JOIN wards w ON w.patient_id = a.patient_id
GROUP BY ALL
"""

HEAVY_HITTER_ALERT_PATIENTS = """
WITH c AS (SELECT patient_id, count(*) AS est_alerts FROM alert_history WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT patient_id, est_alerts FROM c
WHERE est_alerts > 0.01 * (SELECT count(*) FROM alert_history WHERE patient_id IS NOT NULL)
"""

CLEAN_ALERT_HISTORY = f"""
SELECT patient_id, {_CANON} AS alert_metric, value, threshold_range, alert_timestamp, count(*) AS copies
FROM alert_history GROUP BY ALL
"""

PATIENT_KEY_CHECK = """
SELECT patient_id, count(*) AS copies FROM patients GROUP BY patient_id HAVING count(*) > 1
"""

_NIGHT_PAIRS = """
night_pairs AS (
  SELECT n.patient_id, n.date_time, r.rule_id, r.label, r.normal_low_val, r.normal_high_val,
         CASE r.metric WHEN 'Heart Rate' THEN CAST(n.heart_rate AS DOUBLE) WHEN 'Systolic BP' THEN CAST(n.systolic_bp AS DOUBLE)
                       WHEN 'Diastolic BP' THEN CAST(n.diastolic_bp AS DOUBLE) WHEN 'Temperature' THEN n.temperature
                       WHEN 'Respiration Rate' THEN CAST(n.respiration_rate AS DOUBLE) ELSE n.spo2 END AS value
  FROM night_readings n CROSS JOIN device_rules r
)"""

PAIR_READINGS_RULES = f"""
WITH {_DEVICE_RULES}, {_NIGHT_PAIRS}
SELECT patient_id, date_time, rule_id, value, normal_low_val, normal_high_val FROM night_pairs
"""

BREACH_RATE_BY_METRIC_HOUR = f"""
WITH {_DEVICE_RULES}, {_NIGHT_PAIRS}
SELECT label AS metric, CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE value < normal_low_val) AS low, count(*) FILTER (WHERE value > normal_high_val) AS high,
       (count(*) FILTER (WHERE value < normal_low_val) + count(*) FILTER (WHERE value > normal_high_val)) / count(*) AS rate
FROM night_pairs WHERE value IS NOT NULL
GROUP BY ALL
"""

# A reading that was loaded twice counts once.
_DISTINCT_NIGHT_PAIRS = _NIGHT_PAIRS.replace("FROM night_readings n", "FROM (SELECT DISTINCT * FROM night_readings) n")

BREACH_EPISODES = f"""
WITH {_DEVICE_RULES}, {_DISTINCT_NIGHT_PAIRS},
b AS (
  SELECT patient_id, label AS metric, date_time, value,
         CASE WHEN value < normal_low_val THEN normal_low_val - value ELSE value - normal_high_val END AS distance
  FROM night_pairs
  WHERE patient_id IS NOT NULL AND (value < normal_low_val OR value > normal_high_val)
),
marked AS (
  SELECT *, CASE WHEN lag(date_time) OVER w IS NULL OR date_time - lag(date_time) OVER w > INTERVAL 120 SECOND
                 THEN 1 ELSE 0 END AS is_start
  FROM b WINDOW w AS (PARTITION BY patient_id, metric ORDER BY date_time)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY patient_id, metric ORDER BY date_time, is_start DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM marked
)
SELECT patient_id, metric, min(date_time) AS episode_start, max(date_time) AS episode_end, count(*) AS readings,
       max(distance) AS peak
FROM numbered GROUP BY patient_id, metric, episode
"""

READING_GAPS = """
WITH r AS (SELECT DISTINCT patient_id, date_time FROM night_readings WHERE patient_id IS NOT NULL),
p AS (SELECT patient_id, lag(date_time) OVER (PARTITION BY patient_id ORDER BY date_time) AS gap_start,
             date_time AS gap_end FROM r)
SELECT patient_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM p
WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 300 AND epoch(gap_end) - epoch(gap_start) < 21600
"""

PREVIEW_READINGS = """
SELECT patient_id, heart_rate, systolic_bp, diastolic_bp, temperature, respiration_rate, spo2, date_time
FROM night_readings
ORDER BY date_time, patient_id NULLS LAST, heart_rate NULLS LAST, systolic_bp NULLS LAST, diastolic_bp NULLS LAST,
         temperature NULLS LAST, respiration_rate NULLS LAST, spo2 NULLS LAST
LIMIT 5
"""

FILTER_NIGHT_HOURS = """
SELECT patient_id, date_time, heart_rate FROM night_readings WHERE hour(date_time) >= 18 AND hour(date_time) < 20
"""

READING_SCHEDULE = """
WITH ticks AS (
  SELECT TIMESTAMP '2024-02-19 18:00:00' + k * INTERVAL 30 SECOND AS slot
  FROM range(0, 14 * 2880) t(k)
)
SELECT p.patient_id, t.slot
FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL) p, ticks t
WHERE hour(t.slot) >= 18 AND hour(t.slot) < 20
"""

MISSED_READINGS = f"""
WITH s AS ({READING_SCHEDULE})
SELECT s.patient_id, s.slot FROM s
WHERE NOT EXISTS (SELECT 1 FROM night_readings n WHERE n.patient_id = s.patient_id AND n.date_time = s.slot)
"""

NORMALIZE_READINGS = """
SELECT patient_id, date_time,
       CAST(trunc(round_even(heart_rate * 100.0, 0) / 100.0) AS INTEGER) AS heart_rate,
       CAST(trunc(round_even(systolic_bp * 100.0, 0) / 100.0) AS INTEGER) AS systolic_bp,
       CAST(trunc(round_even(diastolic_bp * 100.0, 0) / 100.0) AS INTEGER) AS diastolic_bp,
       round_even(temperature * 100.0, 0) / 100.0 AS temperature,
       CAST(trunc(round_even(respiration_rate * 100.0, 0) / 100.0) AS INTEGER) AS respiration_rate,
       CASE WHEN round_even(spo2 * 100.0, 0) / 100.0 > 100 THEN 100.0 ELSE round_even(spo2 * 100.0, 0) / 100.0 END AS spo2
FROM night_readings
"""

UNION_ALERT_HISTORY = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}
SELECT patient_id, alert_metric, value, threshold_range, alert_timestamp,
       CAST(NULL AS INTEGER) AS msg_partition, CAST(NULL AS BIGINT) AS msg_offset
FROM alert_history
UNION ALL
SELECT patient_id, alert_metric, value, threshold_range, TIMESTAMP '2024-03-11 00:00:00', msg_partition, msg_offset
FROM alerts
"""

PATIENT_DEVIATION_SCORES = f"""
WITH {_METRICS_LONG},
v AS (SELECT * FROM long WHERE patient_id IS NOT NULL),
s AS (SELECT patient_id, metric, avg(value) AS m, stddev_samp(value) AS sd FROM v GROUP BY ALL)
SELECT v.patient_id, v.metric, v.date_time, v.value, (v.value - s.m) / s.sd AS z
FROM v JOIN s USING (patient_id, metric)
WHERE s.sd IS NOT NULL AND s.sd <> 0 AND abs((v.value - s.m) / s.sd) >= 3
"""


DEVICE_MONITOR_JOB = METRIC_ALERT_RECORDS
DEVICE_MONITOR_RESTART = METRIC_ALERT_RECORDS
CONTINUOUS_DEVICE_ALERTS = METRIC_ALERT_RECORDS

APPEND_ALERT_LOG = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}
SELECT patient_id, alert_metric, value, threshold_range, alert_timestamp FROM alert_history
UNION ALL
SELECT patient_id, alert_metric, value, threshold_range, TIMESTAMP '2024-03-11 00:00:00' FROM alerts
"""

WAREHOUSE_INSERT_STREAM = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}
SELECT patient_id, alert_metric, value, threshold_range, TIMESTAMP '2024-03-11 00:00:00' AS alert_timestamp FROM alerts
"""

LIVE_WAREHOUSE_JOB = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()},
vitals AS (
  SELECT patient_id, heart_rate, systolic_bp, diastolic_bp, temperature, respiration_rate, spo2, date_time FROM night_readings
  UNION ALL
  SELECT patient_id, heart_rate, systolic_bp, diastolic_bp, temperature, respiration_rate, spo2,
         (date_time AT TIME ZONE 'UTC') - INTERVAL 5 HOURS FROM decoded
),
measured AS (
  SELECT patient_id, CAST(date_time AS DATE) AS day, r.label AS metric, v.val
  FROM vitals d,
       LATERAL (VALUES ('Heart Rate', CAST(d.heart_rate AS DOUBLE)), ('Systolic BP', CAST(d.systolic_bp AS DOUBLE)),
                       ('Diastolic BP', CAST(d.diastolic_bp AS DOUBLE)), ('Temperature', d.temperature),
                       ('Respiration Rate', CAST(d.respiration_rate AS DOUBLE)), ('SpO2', d.spo2)) AS v(metric, val)
       JOIN device_rules r ON r.metric = v.metric
  WHERE patient_id IS NOT NULL AND date_time IS NOT NULL AND v.val IS NOT NULL AND NOT isnan(v.val)
),
logged AS (
  SELECT patient_id, alert_metric, alert_timestamp AS logged_at FROM alert_history
  UNION ALL
  SELECT patient_id, alert_metric, (broker_ts AT TIME ZONE 'UTC') - INTERVAL 5 HOURS FROM alerts
),
named AS (
  SELECT patient_id, CAST(logged_at AS DATE) AS day,
         coalesce((SELECT min(label) FROM device_rules r WHERE lower(r.label) = lower(trim(l.alert_metric))), trim(alert_metric)) AS metric
  FROM logged l WHERE patient_id IS NOT NULL
)
SELECT patient_id, metric, day, count(val) AS readings, avg(val) AS mean_value, count(alert) AS alerts
FROM (SELECT patient_id, metric, day, val, NULL AS alert FROM measured
      UNION ALL SELECT patient_id, metric, day, NULL, 1 FROM named)
GROUP BY ALL
"""

THRESHOLD_CHANGE_REPLAY = f"""
WITH RECURSIVE {_DEVICE_RULES},
pairs(ward, device) AS (VALUES ('heartBeat', 'Heart Rate'), ('systolicBP', 'Systolic BP'), ('diastolicBP', 'Diastolic BP'),
                               ('temperature', 'Temperature'), ('respirationRate', 'Respiration Rate'), ('spO2', 'SpO2')),
rules AS (
  SELECT 'old' AS kind, metric, label, normal_low_val AS low, normal_high_val AS high FROM device_rules
  UNION ALL
  SELECT 'new', d.metric, d.label,
         CASE WHEN p.ward = 'temperature' THEN round(w.normal_low_val * 9 / 5 + 32, 2) ELSE w.normal_low_val END,
         CASE WHEN p.ward = 'temperature' THEN round(w.normal_high_val * 9 / 5 + 32, 2) ELSE w.normal_high_val END
  FROM thresholds w JOIN pairs p ON p.ward = w.metric JOIN device_rules d ON d.metric = p.device
  WHERE w.rule_set = 'ward' AND w.normal_low_val <= w.normal_high_val
),
events AS (
  SELECT DISTINCT r.kind, n.patient_id, r.label AS metric, n.date_time
  FROM night_readings n,
       LATERAL (VALUES ('Heart Rate', CAST(n.heart_rate AS DOUBLE)), ('Systolic BP', CAST(n.systolic_bp AS DOUBLE)),
                       ('Diastolic BP', CAST(n.diastolic_bp AS DOUBLE)), ('Temperature', n.temperature),
                       ('Respiration Rate', CAST(n.respiration_rate AS DOUBLE)), ('SpO2', n.spo2)) AS v(metric, val)
       JOIN rules r ON r.metric = v.metric
  WHERE n.patient_id IS NOT NULL AND (v.val < r.low OR v.val > r.high)
),
linked AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.kind, e.patient_id, e.metric ORDER BY e.date_time) AS n, later.date_time AS following
  FROM events e ASOF LEFT JOIN events later
    ON later.kind = e.kind AND later.patient_id = e.patient_id AND later.metric = e.metric AND e.date_time + INTERVAL 15 MINUTES <= later.date_time
),
sent AS (
  SELECT * FROM linked WHERE n = 1
  UNION ALL
  SELECT l.* FROM sent s JOIN linked l ON l.kind = s.kind AND l.patient_id = s.patient_id AND l.metric = s.metric AND l.date_time = s.following
),
daily AS (
  SELECT metric, CAST(date_time AS DATE) AS day, patient_id, count(*) FILTER (kind = 'old') AS old, count(*) FILTER (kind = 'new') AS new
  FROM sent GROUP BY ALL
)
SELECT metric, day, sum(old) AS current_notifications, sum(new) AS proposed_notifications,
       count(*) FILTER (old = 0) AS patients_gained, count(*) FILTER (new = 0) AS patients_lost
FROM daily GROUP BY ALL
"""

RUNNING_ALERT_COUNTS = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}
SELECT patient_id, alert_metric, count(*) AS alerts, max(date_time) AS last_value_time
FROM alerts WHERE patient_id IS NOT NULL GROUP BY ALL
"""

WINDOWED_VITALS_STREAM = f"""
WITH {_DECODED}
SELECT patient_id, time_bucket(INTERVAL 5 MINUTE, date_time) AS window_start, count(*) AS n,
       avg(heart_rate) AS mean_heart_rate, avg(spo2) AS mean_spo2
FROM decoded WHERE patient_id IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
"""

STREAM_DEDUP_MESSAGES = """
WITH o AS (
  SELECT msg_partition, msg_offset, broker_ts, value,
         lag(broker_ts) OVER (PARTITION BY value ORDER BY broker_ts, msg_partition, msg_offset) AS prev_ts
  FROM device_messages
)
SELECT msg_partition, msg_offset, broker_ts FROM o
WHERE value IS NULL OR prev_ts IS NULL OR prev_ts < broker_ts - INTERVAL 10 MINUTE
"""

DAILY_VITALS_REVISIONS = f"""
WITH {_DECODED},
kept AS (
  SELECT *, CAST((date_time AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS DATE) AS day,
         CAST((broker_ts AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS DATE) AS published_on
  FROM decoded WHERE patient_id IS NOT NULL AND date_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY broker_ts, msg_partition, msg_offset) = 1
),
published AS (SELECT DISTINCT patient_id, day, published_on FROM kept)
SELECT p.patient_id, p.day, p.published_on, count(DISTINCT r.published_on)::INT AS revision, count(*) AS readings,
       avg(r.heart_rate) FILTER (WHERE NOT isnan(r.heart_rate::DOUBLE)) AS mean_heart_rate,
       avg(r.systolic_bp) FILTER (WHERE NOT isnan(r.systolic_bp::DOUBLE)) AS mean_systolic_bp,
       avg(r.diastolic_bp) FILTER (WHERE NOT isnan(r.diastolic_bp::DOUBLE)) AS mean_diastolic_bp,
       avg(r.temperature) FILTER (WHERE NOT isnan(r.temperature::DOUBLE)) AS mean_temperature,
       avg(r.respiration_rate) FILTER (WHERE NOT isnan(r.respiration_rate::DOUBLE)) AS mean_respiration_rate,
       avg(r.spo2) FILTER (WHERE NOT isnan(r.spo2::DOUBLE)) AS mean_spo2
FROM published p JOIN kept r ON r.patient_id = p.patient_id AND r.day = p.day AND r.published_on <= p.published_on
GROUP BY p.patient_id, p.day, p.published_on
"""

_FEATURES = """
feat AS (
  SELECT line_no, j FROM (
    SELECT line_no, CASE WHEN json_valid(line) THEN line END::JSON AS j FROM address_lines
  ) WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)"""

PARSE_ADDRESS_FEATURES = f"""
WITH {_FEATURES}
SELECT line_no, json_extract_string(j, '$.properties.number') AS number,
       json_extract_string(j, '$.properties.street') AS street,
       json_extract_string(j, '$.properties.postcode') AS postcode
FROM feat
"""

CONSOLIDATE_ADDRESSES = f"""
WITH {_FEATURES}
SELECT line_no, coalesce(json_extract_string(j, '$.properties.number'), '') || ' '
                || coalesce(json_extract_string(j, '$.properties.street'), '') || ', '
                || coalesce(json_extract_string(j, '$.properties.postcode'), '') AS address
FROM feat
"""

EXPORT_PATIENT_CSV = """
SELECT patient_id, patient_name, phone_number, age, admitted_ward, address FROM patients
"""
READ_PATIENT_CSV = EXPORT_PATIENT_CSV

BULK_LOAD_NIGHT_READINGS = """
SELECT patient_id, heart_rate, systolic_bp, diastolic_bp, temperature, respiration_rate, spo2, date_time
FROM night_readings
"""
WAREHOUSE_LOAD_JOB = BULK_LOAD_NIGHT_READINGS
DASHBOARD_REFRESH = ALERT_SUMMARY_BY_WARD_DAY


THRESHOLD_RULE_REJECTS = """
SELECT rule_id, rule_set, metric,
       CASE WHEN rule_set IS NULL OR rule_set NOT IN ('ward', 'device') THEN 'unknown_rule_set'
            WHEN NOT ((rule_set = 'ward' AND metric IN ('heartBeat', 'systolicBP', 'diastolicBP', 'temperature',
                                                          'respirationRate', 'spO2'))
                   OR (rule_set = 'device' AND metric IN ('Heart Rate', 'Systolic BP', 'Diastolic BP', 'Temperature',
                                                            'Respiration Rate', 'SpO2')))
                 OR metric IS NULL THEN 'unknown_metric'
            WHEN normal_low_val IS NULL OR normal_high_val IS NULL THEN 'missing_bound'
            ELSE 'low_above_high' END AS reason
FROM thresholds
WHERE NOT (((rule_set = 'ward' AND metric IN ('heartBeat', 'systolicBP', 'diastolicBP', 'temperature', 'respirationRate', 'spO2'))
         OR (rule_set = 'device' AND metric IN ('Heart Rate', 'Systolic BP', 'Diastolic BP', 'Temperature', 'Respiration Rate', 'SpO2')))
        AND normal_low_val IS NOT NULL AND normal_high_val IS NOT NULL AND normal_low_val <= normal_high_val)
   OR rule_set IS NULL OR metric IS NULL
"""


# One patient row per id: the least (name, address), nulls first, as the first-match enrichment picks.
_FIRST_MATCH = """
first_match AS (
  SELECT patient_id, patient_name, address FROM (
    SELECT patient_id, patient_name, address,
           row_number() OVER (PARTITION BY patient_id ORDER BY patient_name NULLS FIRST, address NULLS FIRST) AS rn
    FROM patients WHERE patient_id IS NOT NULL
  ) WHERE rn = 1
)"""

ENRICH_ALERTS_FIRST_MATCH = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}, {_FIRST_MATCH.strip()}
SELECT a.msg_partition, a.msg_offset, a.alert_metric, a.patient_id, f.patient_name, f.address
FROM alerts a LEFT JOIN first_match f ON f.patient_id = a.patient_id
"""

_NOTIFICATION = """
'Alert:' || chr(10) || 'Patient: ' || coalesce(f.patient_name, '') || ',' || chr(10)
|| 'Address: ' || coalesce(f.address, '') || ',' || chr(10)
|| a.alert_metric || ' is abnormal.' || chr(10)
|| 'Current value: ' || CASE WHEN isnan(a.value) THEN 'NaN' ELSE printf('%.2f', round(a.value, 2)) END || chr(10)
|| 'Must be in: (' || regexp_replace(CAST(a.normal_low_val AS VARCHAR), '\\.0$', '') || ', '
|| regexp_replace(CAST(a.normal_high_val AS VARCHAR), '\\.0$', '') || ')'"""

ALERT_COOLDOWN_JOB = f"""
WITH RECURSIVE {_DECODED}, {_DEVICE_RULES}, {_ALERTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, alert_metric ORDER BY broker_ts, msg_partition, msg_offset) AS n
  FROM alerts WHERE patient_id IS NOT NULL
),
linked AS (
  SELECT r.*, (SELECT min(later.n) FROM ranked later
               WHERE later.patient_id = r.patient_id AND later.alert_metric = r.alert_metric
                 AND later.broker_ts >= r.broker_ts + INTERVAL 15 MINUTES) AS following
  FROM ranked r
),
sent AS (
  SELECT *, 0 AS held_back FROM linked WHERE n = 1
  UNION ALL
  SELECT l.*, l.n - s.n - 1 FROM sent s
  JOIN linked l ON l.patient_id = s.patient_id AND l.alert_metric = s.alert_metric AND l.n = s.following
)
SELECT msg_partition, msg_offset, alert_metric, patient_id, value, broker_ts, held_back FROM sent
UNION ALL
SELECT msg_partition, msg_offset, alert_metric, patient_id, value, broker_ts, 0 FROM alerts WHERE patient_id IS NULL
"""

DEVICE_NOTIFICATION_TEXT = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}, {_FIRST_MATCH.strip()}
SELECT a.msg_partition, a.msg_offset, a.alert_metric, {_NOTIFICATION} AS message
FROM alerts a LEFT JOIN first_match f ON f.patient_id = a.patient_id
"""

ALERT_OUTBOX_DELIVERY = f"""
WITH {_DECODED}, {_DEVICE_RULES}, {_ALERTS.strip()}, {_FIRST_MATCH.strip()}
SELECT CAST(a.msg_partition AS VARCHAR) || '-' || CAST(a.msg_offset AS VARCHAR) || '-' || CAST(a.rule_id AS VARCHAR) AS alert_id,
       a.patient_id, {_NOTIFICATION} AS message
FROM alerts a LEFT JOIN first_match f ON f.patient_id = a.patient_id
"""


UNPARSABLE_ADDRESS_LINES = """
SELECT line_no, line FROM address_lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(CASE WHEN json_valid(line) THEN line END::JSON) = 'OBJECT' END, false)
"""


ENCODE_VITALS_JSON = f"""
WITH {_WARD}
SELECT file_name, line_no,
       '{{' || concat_ws(',', CASE WHEN patient_id IS NOT NULL THEN '"patientId":' || CAST(patient_id AS VARCHAR) END,
                      CASE WHEN heart_rate IS NOT NULL THEN '"heartBeat":' || CAST(heart_rate AS VARCHAR) END,
                      CASE WHEN systolic_bp IS NOT NULL THEN '"systolicBP":' || CAST(systolic_bp AS VARCHAR) END,
                      CASE WHEN diastolic_bp IS NOT NULL THEN '"diastolicBP":' || CAST(diastolic_bp AS VARCHAR) END,
                      CASE WHEN temperature IS NOT NULL THEN '"temperature":' || CAST(temperature AS VARCHAR) END,
                      CASE WHEN respiration_rate IS NOT NULL THEN '"respirationRate":' || CAST(respiration_rate AS VARCHAR) END,
                      CASE WHEN spo2 IS NOT NULL THEN '"spO2":' || CAST(spo2 AS VARCHAR) END,
                      '"timestamp":"2024-03-11T00:00:00.000Z"') || '}}' AS value
FROM readings
"""


_AGREEMENT = f"""
WITH {_DECODED}, {_WARD.strip()},
arrivals AS (SELECT DISTINCT file_name, line_no, file_mtime FROM ward_csv_lines),
matched AS (
  SELECT r.*, a.file_mtime,
         (SELECT max(struct_pack(t := d.date_time, p := d.msg_partition, o := d.msg_offset)) FROM decoded d
          WHERE d.patient_id = r.patient_id AND d.date_time <= a.file_mtime
            AND d.date_time >= a.file_mtime - INTERVAL 60 MINUTE) AS latest
  FROM readings r JOIN arrivals a USING (file_name, line_no)
),
agreement AS (
SELECT w.file_name, w.line_no, w.patient_id, d.msg_partition, d.msg_offset,
       round(d.heart_rate - w.heart_rate, 3) AS heart_rate_diff,
       round(d.systolic_bp - w.systolic_bp, 3) AS systolic_bp_diff,
       round(d.diastolic_bp - w.diastolic_bp, 3) AS diastolic_bp_diff,
       round(CASE WHEN NOT isnan(d.temperature) THEN d.temperature END - (w.temperature * 1.8 + 32), 3) AS temperature_diff,
       round(d.respiration_rate - w.respiration_rate, 3) AS respiration_rate_diff,
       round(CASE WHEN NOT isnan(d.spo2) THEN d.spo2 END - w.spo2, 3) AS spo2_diff
FROM matched w JOIN decoded d ON d.msg_partition = w.latest.p AND d.msg_offset = w.latest.o
)"""

DEVICE_WARD_AGREEMENT = f"{_AGREEMENT} SELECT * FROM agreement"

DEVICE_WARD_BIAS = f"""{_AGREEMENT}
SELECT metric, count(difference) AS pairs, avg(difference) AS mean_difference, stddev_samp(difference) AS stddev
FROM (SELECT 'heart_rate' AS metric, heart_rate_diff AS difference FROM agreement
  UNION ALL SELECT 'systolic_bp' AS metric, systolic_bp_diff AS difference FROM agreement
  UNION ALL SELECT 'diastolic_bp' AS metric, diastolic_bp_diff AS difference FROM agreement
  UNION ALL SELECT 'temperature' AS metric, temperature_diff AS difference FROM agreement
  UNION ALL SELECT 'respiration_rate' AS metric, respiration_rate_diff AS difference FROM agreement
  UNION ALL SELECT 'spo2' AS metric, spo2_diff AS difference FROM agreement)
GROUP BY metric
"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        name.lower(): text
        for name, text in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(text, str)
    }
