"""The same results written as plain DuckDB SQL, used to cross-check the jobs.

Each constant is one self-contained query over views named like the raw
tables. They follow the definitions directly (whole-series windows, ``ASOF``
joins, exact ``quantile_cont``) with no concern for scale, which makes them
an independent statement of what each Spark job must return.
"""

from __future__ import annotations

# -- shared building blocks ---------------------------------------------------

_ACCEPTED_SAMPLES = """
parsed_samples AS (
  SELECT sample_id, session_id,
    CASE WHEN regexp_matches(trim(time_text), '(Z|[+-][0-9]{2}:?[0-9]{2})$')
         THEN try_cast(trim(time_text) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
         ELSE try_cast(trim(time_text) AS TIMESTAMP) END AS datetime_utc,
    try_cast(trim(temp_text) AS DOUBLE) AS temp_c,
    try_cast(trim(flag_text) AS DOUBLE) AS qv
  FROM reference_samples
),
checked_samples AS (
  SELECT *,
    CASE WHEN datetime_utc IS NULL THEN 'bad_time'
         WHEN temp_c IS NULL OR NOT isfinite(temp_c) THEN 'bad_value'
         WHEN qv IS NULL OR qv NOT IN (1, 2) THEN 'bad_flag' END AS reason
  FROM parsed_samples
),
accepted AS (
  SELECT sample_id, session_id, datetime_utc, temp_c, CAST(qv AS INTEGER) AS qv
  FROM checked_samples WHERE reason IS NULL
),
minute_means AS (
  SELECT session_id, date_trunc('minute', datetime_utc) AS minute_utc,
         avg(temp_c) AS ref_c, count(*) AS n_samples
  FROM accepted GROUP BY ALL
)"""

_PAIRS = (
    _ACCEPTED_SAMPLES
    + """,
tank AS (
  SELECT t.cal_run_id, r.session_id, t.row_no,
         t.local_time + to_hours(r.utc_offset_hours) AS datetime_utc, t.temp_c AS logger_c
  FROM (SELECT *, row_number() OVER (PARTITION BY cal_run_id, row_no ORDER BY tank_reading_id) AS rn
        FROM tank_readings
        WHERE local_time IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c)) t
  JOIN calibration_runs r USING (cal_run_id)
  WHERE t.rn = 1
),
matched AS (
  SELECT t.cal_run_id, t.row_no, t.datetime_utc, t.logger_c, m.ref_c, m.ref_c - t.logger_c AS diff_c
  FROM tank t JOIN minute_means m
    ON m.session_id = t.session_id AND m.minute_utc = t.datetime_utc
),
numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY cal_run_id ORDER BY datetime_utc, row_no) AS pair_no,
    count(*) OVER (PARTITION BY cal_run_id) AS n_pairs,
    (epoch_us(datetime_utc) - epoch_us(min(datetime_utc) OVER (PARTITION BY cal_run_id))) / 60e6 AS elapsed_min,
    avg(ref_c) OVER (PARTITION BY cal_run_id ORDER BY datetime_utc, row_no
                     ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smooth
  FROM matched
),
pairs AS (
  SELECT cal_run_id, pair_no, datetime_utc, logger_c, ref_c, diff_c, elapsed_min,
    CASE WHEN smooth - lag(smooth) OVER (PARTITION BY cal_run_id ORDER BY pair_no) >= 0
         THEN 'heating' ELSE 'cooling' END AS phase,
    n_pairs
  FROM numbered
),
equilibrated AS (
  SELECT * FROM pairs WHERE pair_no > 60 AND pair_no < n_pairs
),
offsets AS (
  SELECT r.cal_run_id,
    coalesce(p.n_pairs, 0) AS n_pairs,
    coalesce(e.n_eq, 0) AS n_equilibrated,
    e.mean_c AS offset_mean_c, e.median_c AS offset_median_c, e.std_c AS offset_std_c,
    round_even(e.median_c * 1000, 0) / 1000 AS applied_offset_c,
    sqrt(e.std_c * e.std_c + 0.005 * 0.005) AS uncertainty_c
  FROM calibration_runs r
  LEFT JOIN (SELECT cal_run_id, count(*) AS n_pairs FROM pairs GROUP BY ALL) p USING (cal_run_id)
  LEFT JOIN (SELECT cal_run_id, count(*) AS n_eq, avg(diff_c) AS mean_c,
                    quantile_cont(diff_c, 0.5) AS median_c, stddev_samp(diff_c) AS std_c
             FROM equilibrated GROUP BY ALL) e USING (cal_run_id)
)"""
)

_READINGS = """
readings AS (
  SELECT l.deployment_id, l.row_no, l.reading_id,
         l.local_time + to_hours(d.utc_offset_hours) AS datetime_utc, l.temp_c AS temp_c_raw,
         d.platform_id, d.cal_run_id, d.sampling_interval_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY deployment_id, row_no ORDER BY reading_id) AS rn
        FROM logger_readings
        WHERE local_time IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c)) l
  JOIN deployments d USING (deployment_id)
  WHERE l.rn = 1
),
smoothed AS (
  SELECT *, avg(temp_c_raw) OVER (PARTITION BY deployment_id ORDER BY row_no
                                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed_c
  FROM readings
),
sloped AS (
  SELECT *, smoothed_c - lag(smoothed_c) OVER (PARTITION BY deployment_id ORDER BY row_no) AS slope_c
  FROM smoothed
),
flags AS (
  SELECT *, temp_c_raw > 17.0 AS too_warm, coalesce(slope_c < -0.05, false) AS cooling_fast,
         temp_c_raw > 17.0 OR coalesce(slope_c < -0.05, false) AS is_pre
  FROM sloped
),
states AS (
  SELECT f.*,
    CASE WHEN l.latch IS NOT NULL AND f.row_no >= l.latch THEN 'in_water' ELSE 'pre_water' END
      AS deployment_state
  FROM flags f
  LEFT JOIN (SELECT deployment_id, min(row_no) FILTER (WHERE NOT is_pre) AS latch
             FROM flags GROUP BY ALL) l USING (deployment_id)
)"""

_FIXES = """
fixes AS (
  SELECT DISTINCT ON (message_id) message_id, platform_id,
    coalesce(try_strptime(trim(timestamp_text), '%d/%m/%Y %H:%M:%S'),
             try_strptime(trim(timestamp_text), '%d/%m/%Y %H:%M')) AS datetime_utc,
    lat_deg AS latitude_deg, lon_deg AS longitude_deg,
    received_utc AT TIME ZONE 'UTC' AS received_utc
  FROM position_fixes
  WHERE coalesce(try_strptime(trim(timestamp_text), '%d/%m/%Y %H:%M:%S'),
                 try_strptime(trim(timestamp_text), '%d/%m/%Y %H:%M')) IS NOT NULL
    AND coalesce(lat_deg <> 0, true) AND coalesce(lon_deg <> 0, true)
  ORDER BY message_id
)"""

_PROCESSED = (
    _PAIRS
    + ","
    + _READINGS
    + ","
    + _FIXES
    + """,
fix_keys AS (
  SELECT platform_id, datetime_utc, message_id, latitude_deg, longitude_deg FROM fixes
),
before_fix AS (
  SELECT s.deployment_id, s.row_no, f.datetime_utc AS t0, f.latitude_deg AS lat0, f.longitude_deg AS lon0
  FROM states s ASOF JOIN
    (SELECT *, epoch_us(datetime_utc) * 1000 + row_number() OVER (PARTITION BY platform_id, datetime_utc ORDER BY message_id) AS skey
     FROM fix_keys) f
    ON s.platform_id = f.platform_id AND epoch_us(s.datetime_utc) * 1000 + 999 >= f.skey
),
after_fix AS (
  SELECT s.deployment_id, s.row_no, f.datetime_utc AS t1, f.latitude_deg AS lat1, f.longitude_deg AS lon1
  FROM states s ASOF JOIN
    (SELECT *, epoch_us(datetime_utc) * 1000 - row_number() OVER (PARTITION BY platform_id, datetime_utc ORDER BY message_id DESC) AS skey
     FROM fix_keys) f
    ON s.platform_id = f.platform_id AND epoch_us(s.datetime_utc) * 1000 - 999 <= f.skey
),
positioned AS (
  SELECT s.*,
    CASE WHEN b.t0 IS NULL OR a.t1 IS NULL THEN NULL
         WHEN b.t0 = s.datetime_utc THEN b.lat0
         ELSE b.lat0 + (a.lat1 - b.lat0) / (epoch_us(a.t1) - epoch_us(b.t0))
                       * (epoch_us(s.datetime_utc) - epoch_us(b.t0)) END AS lat_i,
    CASE WHEN b.t0 IS NULL OR a.t1 IS NULL THEN NULL
         WHEN b.t0 = s.datetime_utc THEN b.lon0
         ELSE b.lon0 + (a.lon1 - b.lon0) / (epoch_us(a.t1) - epoch_us(b.t0))
                       * (epoch_us(s.datetime_utc) - epoch_us(b.t0)) END AS lon_i
  FROM states s
  LEFT JOIN before_fix b USING (deployment_id, row_no)
  LEFT JOIN after_fix a USING (deployment_id, row_no)
),
processed AS (
  SELECT p.deployment_id, p.row_no, p.datetime_utc,
    CASE WHEN p.deployment_state = 'in_water' THEN round_even(p.lat_i * 1e6, 0) / 1e6 END AS latitude_deg,
    CASE WHEN p.deployment_state = 'in_water' THEN round_even(p.lon_i * 1e6, 0) / 1e6 END AS longitude_deg,
    p.temp_c_raw, p.temp_c_raw + o.applied_offset_c AS temp_c_calibrated,
    p.deployment_state, CAST(1 AS INTEGER) AS qc_flag,
    round_even(p.lat_i * 1e6, 0) / 1e6 AS lat_unmasked, round_even(p.lon_i * 1e6, 0) / 1e6 AS lon_unmasked,
    p.platform_id, o.applied_offset_c
  FROM positioned p LEFT JOIN offsets o USING (cal_run_id)
)"""
)

_VISIT_STEPS = """
ordered_fixes AS (
  SELECT *, row_number() OVER (PARTITION BY platform_id ORDER BY datetime_utc, message_id) AS pos,
         lead(datetime_utc) OVER (PARTITION BY platform_id ORDER BY datetime_utc, message_id) AS next_t
  FROM fixes
),
hits AS (
  SELECT f.message_id, f.platform_id, s.site_code, f.datetime_utc, f.pos, f.next_t,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(s.lat_deg - f.latitude_deg) / 2), 2)
      + cos(radians(f.latitude_deg)) * cos(radians(s.lat_deg))
        * pow(sin(radians(s.lon_deg - f.longitude_deg) / 2), 2)))) AS distance_km,
    s.radius_km
  FROM ordered_fixes f, sites s
  WHERE f.latitude_deg IS NOT NULL AND f.longitude_deg IS NOT NULL
),
on_site AS (SELECT * FROM hits WHERE distance_km <= radius_km),
islands AS (
  SELECT *, pos - row_number() OVER (PARTITION BY platform_id, site_code ORDER BY pos) AS island
  FROM on_site
),
runs_all AS (
  SELECT platform_id, site_code, min(datetime_utc) AS t_start,
         arg_max(coalesce(next_t, datetime_utc), pos) AS t_end, count(*) AS n_fixes
  FROM islands GROUP BY platform_id, site_code, island
),
runs AS (SELECT * FROM runs_all WHERE t_end > t_start),
run_flags AS (
  SELECT *, CASE WHEN t_start <= max(t_end) OVER (PARTITION BY platform_id, site_code
             ORDER BY t_start, t_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_visit
  FROM runs
),
run_groups AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY platform_id, site_code ORDER BY t_start, t_end
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM run_flags
),
visits AS (
  SELECT platform_id, site_code, min(t_start) AS t_start, max(t_end) AS t_end,
         (epoch_us(max(t_end)) - epoch_us(min(t_start))) / 3600e6 AS hours
  FROM run_groups GROUP BY platform_id, site_code, visit
)"""
_VISITS = _FIXES + "," + _VISIT_STEPS


def _query(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


LOGGER_CALIBRATION_SQL = _query(_PAIRS, "SELECT * FROM offsets")
INGEST_REFERENCE_SAMPLES_SQL = _query(_ACCEPTED_SAMPLES, "SELECT * FROM accepted")
REFERENCE_MINUTE_MEANS_SQL = _query(_ACCEPTED_SAMPLES, "SELECT * FROM minute_means")
CALIBRATION_PAIRS_SQL = _query(
    _PAIRS,
    "SELECT cal_run_id, pair_no, datetime_utc, logger_c, ref_c, diff_c, elapsed_min, phase FROM pairs",
)
EQUILIBRATED_PAIRS_SQL = _query(
    _PAIRS,
    "SELECT cal_run_id, pair_no, datetime_utc, logger_c, ref_c, diff_c, elapsed_min, phase"
    " FROM equilibrated",
)
CALIBRATION_RESIDUALS_SQL = _query(
    _PAIRS,
    """SELECT e.cal_run_id, e.pair_no, e.ref_c, e.logger_c - e.ref_c AS res_raw_c,
       e.logger_c - e.ref_c + o.applied_offset_c AS res_cal_c, e.phase
FROM equilibrated e JOIN offsets o USING (cal_run_id)""",
)
OFFSET_ENVELOPE_SQL = _query(
    _PAIRS,
    """SELECT q.cal_run_id, q.q005, q.q995, q.q005 - 0.015 AS y_low, q.q995 + 0.015 AS y_high,
       o.applied_offset_c - o.offset_std_c AS band_low, o.applied_offset_c + o.offset_std_c AS band_high,
       s.diff_c AS spike_c
FROM (SELECT cal_run_id, quantile_cont(diff_c, 0.005) AS q005, quantile_cont(diff_c, 0.995) AS q995
      FROM equilibrated GROUP BY ALL) q
JOIN offsets o USING (cal_run_id)
LEFT JOIN (SELECT cal_run_id, diff_c FROM pairs WHERE pair_no = 1) s USING (cal_run_id)""",
)
RESIDUAL_TREND_SQL = _query(
    _PAIRS,
    """, res AS (
  SELECT e.cal_run_id, e.ref_c, e.logger_c - e.ref_c + o.applied_offset_c AS res_cal_c
  FROM equilibrated e JOIN offsets o USING (cal_run_id)
), fit AS (
  SELECT cal_run_id, regr_slope(res_cal_c, ref_c) AS slope, regr_intercept(res_cal_c, ref_c) AS intercept,
         min(ref_c) AS lo, max(ref_c) AS hi
  FROM res GROUP BY ALL HAVING min(ref_c) < max(ref_c)
)
SELECT cal_run_id, CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 199.0 AS x,
       intercept + slope * (lo + i * (hi - lo) / 199.0) AS y, slope, intercept
FROM fit, range(0, 200) t(i)""",
)
REFERENCE_QC_REPORT_SQL = _query(
    _ACCEPTED_SAMPLES,
    """SELECT session_id, count(*) AS n_rows,
       count(*) FILTER (WHERE reason = 'bad_time') AS n_bad_time,
       count(*) FILTER (WHERE reason = 'bad_value') AS n_bad_value,
       count(*) FILTER (WHERE reason = 'bad_flag') AS n_bad_flag,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted
FROM checked_samples GROUP BY ALL""",
)
FLEET_CALIBRATION_REPORT_SQL = _query(
    _PAIRS,
    """SELECT r.session_id, count(*) AS n_runs, count(o.applied_offset_c) AS n_calibrated,
       min(o.applied_offset_c) AS offset_min_c, max(o.applied_offset_c) AS offset_max_c,
       avg(o.applied_offset_c) AS offset_mean_c, count(*) FILTER (WHERE o.n_pairs = 0) AS n_no_pairs
FROM calibration_runs r JOIN offsets o USING (cal_run_id) GROUP BY ALL""",
)

INGEST_LOGGER_READINGS_SQL = _query(
    _READINGS, "SELECT deployment_id, row_no, reading_id, datetime_utc, temp_c_raw FROM readings"
)
ROLLING_MEAN_TEMPERATURE_SQL = _query(
    _READINGS, "SELECT deployment_id, row_no, datetime_utc, temp_c_raw, smoothed_c FROM smoothed"
)
SMOOTHED_SLOPE_SQL = _query(
    _READINGS, "SELECT deployment_id, row_no, smoothed_c, slope_c FROM sloped"
)
IMMERSION_FLAGS_SQL = _query(
    _READINGS, "SELECT deployment_id, row_no, too_warm, cooling_fast, is_pre FROM flags"
)
DEPLOYMENT_STATE_SQL = _query(
    _READINGS, "SELECT deployment_id, row_no, datetime_utc, deployment_state FROM states"
)
STATE_SUMMARY_SQL = _query(
    _READINGS,
    """SELECT deployment_id, count(*) AS n_rows,
       count(*) FILTER (WHERE deployment_state = 'pre_water') AS pre_water_rows,
       arg_min(datetime_utc, row_no) FILTER (WHERE deployment_state = 'in_water') AS in_water_start_utc
FROM states GROUP BY ALL""",
)
SERIES_EXTENT_SQL = _query(
    _READINGS,
    """SELECT deployment_id, count(*) AS n_records, arg_min(datetime_utc, row_no) AS start_utc,
       arg_max(datetime_utc, row_no) AS end_utc,
       (epoch_us(arg_max(datetime_utc, row_no)) - epoch_us(arg_min(datetime_utc, row_no))) / 86400e6 AS duration_days
FROM readings GROUP BY ALL""",
)
READING_GAPS_SQL = _query(
    _READINGS,
    """SELECT deployment_id, row_no, gap_start_utc, gap_end_utc, gap_s, missing_rows FROM (
  SELECT deployment_id, row_no, datetime_utc AS gap_start_utc,
         lead(datetime_utc) OVER w AS gap_end_utc,
         (epoch_us(lead(datetime_utc) OVER w) - epoch_us(datetime_utc)) / 1e6 AS gap_s,
         lead(row_no) OVER w - row_no - 1 AS missing_rows, sampling_interval_ms
  FROM readings WINDOW w AS (PARTITION BY deployment_id ORDER BY row_no))
WHERE gap_s * 1000 > 2 * sampling_interval_ms""",
)
REEXPORT_DUPLICATES_SQL = """
SELECT deployment_id, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeated,
       count(*) FILTER (WHERE conflict) AS n_conflicts
FROM (SELECT deployment_id, row_no, count(*) AS n,
             count(DISTINCT (coalesce(CAST(local_time AS VARCHAR), '<null>') || '|' ||
                             coalesce(CAST(temp_c AS VARCHAR), '<null>'))) > 1 AS conflict
      FROM logger_readings GROUP BY ALL)
GROUP BY ALL
"""
CALIBRATED_READINGS_SQL = _query(
    _PAIRS + "," + _READINGS,
    """SELECT r.deployment_id, r.row_no, r.datetime_utc, r.temp_c_raw, o.applied_offset_c,
       r.temp_c_raw + o.applied_offset_c AS temp_c_calibrated
FROM readings r LEFT JOIN offsets o USING (cal_run_id)""",
)
PROCESS_DEPLOYMENTS_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, row_no, datetime_utc, latitude_deg, longitude_deg, temp_c_raw,
       temp_c_calibrated, deployment_state, qc_flag FROM processed""",
)
INTERPOLATED_POSITIONS_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, row_no, datetime_utc, lat_unmasked AS latitude_deg,
       lon_unmasked AS longitude_deg FROM processed""",
)
TEMPERATURE_EXTREMES_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, round_even(min(temp_c_raw) * 1e4, 0) / 1e4 AS raw_min,
       round_even(max(temp_c_raw) * 1e4, 0) / 1e4 AS raw_max,
       round_even(min(temp_c_calibrated) * 1e4, 0) / 1e4 AS cal_min,
       round_even(max(temp_c_calibrated) * 1e4, 0) / 1e4 AS cal_max
FROM processed GROUP BY ALL""",
)
POSITION_COVERAGE_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, count(latitude_deg) AS n_with_position,
       count(*) - count(latitude_deg) AS n_without_position,
       100.0 * count(latitude_deg) / count(*) AS pct_with_position
FROM processed GROUP BY ALL""",
)
IN_WATER_POSITIONED_READINGS_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, row_no, datetime_utc, latitude_deg, longitude_deg, temp_c_calibrated
FROM processed
WHERE deployment_state = 'in_water' AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL""",
)
TRACK_TEMPERATURE_SQL = _query(
    _PROCESSED,
    """, pts AS (
  SELECT * FROM processed
  WHERE deployment_state = 'in_water' AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
    AND temp_c_calibrated IS NOT NULL
)
SELECT p.deployment_id, p.row_no, p.latitude_deg, p.longitude_deg, p.temp_c_calibrated, q.q02, q.q98
FROM pts p JOIN (SELECT deployment_id, quantile_cont(temp_c_calibrated, 0.02) AS q02,
                        quantile_cont(temp_c_calibrated, 0.98) AS q98 FROM pts GROUP BY ALL) q
USING (deployment_id)""",
)
HOURLY_MEAN_TEMPERATURE_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, date_trunc('hour', datetime_utc) AS hour_utc, count(*) AS n_readings,
       avg(temp_c_raw) AS mean_raw_c, avg(temp_c_calibrated) AS mean_cal_c
FROM processed WHERE deployment_state = 'in_water' GROUP BY ALL""",
)
DAILY_SST_SUMMARY_SQL = _query(
    _PROCESSED,
    """SELECT deployment_id, CAST(datetime_utc AS DATE) AS day, count(*) AS n_readings,
       min(temp_c_raw) AS min_raw_c, avg(temp_c_raw) AS mean_raw_c, max(temp_c_raw) AS max_raw_c,
       avg(temp_c_calibrated) AS mean_cal_c, count(latitude_deg) AS n_positioned,
       avg(latitude_deg) AS mean_lat, avg(longitude_deg) AS mean_lon
FROM processed WHERE deployment_state = 'in_water' GROUP BY ALL""",
)

INGEST_POSITION_FIXES_SQL = _query(_FIXES, "SELECT * FROM fixes")
SITE_VISITS_SQL = _query(_VISITS, "SELECT * FROM visits")
ON_SITE_RUNS_SQL = _query(
    _VISITS, "SELECT platform_id, site_code, t_start, t_end, n_fixes FROM runs"
)
GEOFENCE_HITS_SQL = _query(
    _VISITS, "SELECT message_id, platform_id, site_code, datetime_utc, distance_km FROM on_site"
)
VISIT_TIMELINE_SQL = _query(
    _VISITS,
    """SELECT platform_id,
       CAST(row_number() OVER (PARTITION BY platform_id ORDER BY t_start, site_code) AS INTEGER) AS visit_no,
       site_code, t_start, t_end, hours,
       make_timestamp(epoch_us(t_start) + (epoch_us(t_end) - epoch_us(t_start)) // 2) AS midpoint_utc,
       t_start = min(t_start) OVER (PARTITION BY platform_id, site_code) AS first_at_site
FROM visits""",
)
NEAREST_SITE_PER_FIX_SQL = _query(
    _VISITS,
    """SELECT message_id, platform_id, arg_min(site_code, (distance_km, site_code)) AS nearest_site,
       min(distance_km) AS distance_km,
       arg_min(distance_km <= radius_km, (distance_km, site_code)) AS on_site
FROM hits GROUP BY ALL""",
)
PLATFORM_DAILY_DISTANCE_SQL = _query(
    _FIXES,
    """, steps AS (
  SELECT platform_id, datetime_utc,
    lag(latitude_deg) OVER w AS lat0, lag(longitude_deg) OVER w AS lon0, latitude_deg AS lat1,
    longitude_deg AS lon1
  FROM fixes WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
  WINDOW w AS (PARTITION BY platform_id ORDER BY datetime_utc, message_id)
)
SELECT platform_id, CAST(datetime_utc AS DATE) AS day,
  sum(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(lat1 - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(lat1)) * pow(sin(radians(lon1 - lon0) / 2), 2))))) AS km,
  count(*) AS n_steps
FROM steps WHERE lat0 IS NOT NULL GROUP BY ALL""",
)
FIX_LATENCY_REPORT_SQL = _query(
    _FIXES,
    """SELECT platform_id, CAST(datetime_utc AS DATE) AS day, count(*) AS n_fixes,
       max((epoch_us(received_utc) - epoch_us(datetime_utc)) / 1e6) AS max_latency_s,
       count(*) FILTER (WHERE (epoch_us(received_utc) - epoch_us(datetime_utc)) / 1e6 > 3600) AS n_late
FROM fixes GROUP BY ALL""",
)
TELEMETRY_GAPS_SQL = _query(
    _FIXES,
    """SELECT * FROM (
  SELECT platform_id, datetime_utc AS gap_start_utc, lead(datetime_utc) OVER w AS gap_end_utc,
         (epoch_us(lead(datetime_utc) OVER w) - epoch_us(datetime_utc)) / 60e6 AS gap_min
  FROM fixes WINDOW w AS (PARTITION BY platform_id ORDER BY datetime_utc, message_id))
WHERE gap_min > 30""",
)
TELEMETRY_QC_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT ON (message_id) platform_id, message_id, lat_deg, lon_deg,
    coalesce(try_strptime(trim(timestamp_text), '%d/%m/%Y %H:%M:%S'),
             try_strptime(trim(timestamp_text), '%d/%m/%Y %H:%M')) AS t
  FROM position_fixes ORDER BY message_id
), n AS (SELECT platform_id, count(*) AS n_rows FROM position_fixes GROUP BY ALL)
SELECT n.platform_id, n.n_rows, n.n_rows - count(*) AS n_repeats,
  count(*) FILTER (WHERE t IS NULL) AS n_bad_time,
  count(*) FILTER (WHERE t IS NOT NULL AND (lat_deg = 0 OR lon_deg = 0)) AS n_zero,
  count(*) FILTER (WHERE t IS NOT NULL AND (lat_deg IS NULL OR lon_deg IS NULL)
                   AND coalesce(lat_deg <> 0, true) AND coalesce(lon_deg <> 0, true)) AS n_null_position,
  count(*) FILTER (WHERE t IS NOT NULL AND coalesce(lat_deg <> 0, true) AND coalesce(lon_deg <> 0, true)) AS n_kept
FROM d JOIN n USING (platform_id) GROUP BY n.platform_id, n.n_rows
"""

THERMAL_TIME_CONSTANT_SQL = _query(
    _PAIRS,
    """, scored AS (
  SELECT a.cal_run_id, l.lag, corr(a.logger_c, b.ref_c) AS r, count(*) AS n
  FROM equilibrated a
  CROSS JOIN (SELECT unnest(range(0, 31)) AS lag) l
  JOIN equilibrated b
    ON b.cal_run_id = a.cal_run_id AND b.datetime_utc = a.datetime_utc - to_minutes(l.lag)
  GROUP BY ALL
)
SELECT cal_run_id, CAST(arg_max(lag, (r, -lag)) AS INTEGER) AS lag_min, max(r) AS best_r
FROM scored WHERE n >= 10 AND r IS NOT NULL AND NOT isnan(r) GROUP BY ALL""",
)
FIRST_LAST_READING_SQL = _query(
    _PROCESSED,
    """, ends AS (
  SELECT deployment_id, min(row_no) AS f, max(row_no) AS l,
         min(row_no) FILTER (WHERE deployment_state = 'in_water') AS fi,
         max(row_no) FILTER (WHERE deployment_state = 'in_water') AS li
  FROM processed GROUP BY ALL
), picks AS (
  SELECT deployment_id, 'first' AS which, f AS rn FROM ends
  UNION ALL SELECT deployment_id, 'last', l FROM ends
  UNION ALL SELECT deployment_id, 'first_in_water', fi FROM ends
  UNION ALL SELECT deployment_id, 'last_in_water', li FROM ends
)
SELECT p.deployment_id, k.which, p.row_no, p.datetime_utc, p.temp_c_raw
FROM picks k JOIN processed p ON p.deployment_id = k.deployment_id AND p.row_no = k.rn""",
)
LOGGER_HISTORY_SQL = _query(
    _PAIRS + "," + _READINGS,
    """, ext AS (
  SELECT deployment_id, arg_min(datetime_utc, row_no) AS start_utc,
         arg_max(datetime_utc, row_no) AS end_utc
  FROM readings GROUP BY ALL
)
SELECT d.logger_serial,
  CAST(row_number() OVER (PARTITION BY d.logger_serial
                          ORDER BY e.start_utc NULLS LAST, d.deployment_id) AS INTEGER) AS deployment_no,
  d.deployment_id, d.platform_id, e.start_utc, e.end_utc, d.cal_run_id, o.applied_offset_c
FROM deployments d LEFT JOIN ext e USING (deployment_id) LEFT JOIN offsets o USING (cal_run_id)""",
)
PHASE_BANDS_SQL = _query(
    _PAIRS,
    """, flagged AS (
  SELECT *, CASE WHEN lag(phase) OVER (PARTITION BY cal_run_id ORDER BY pair_no) = phase
                 THEN 0 ELSE 1 END AS starts_band
  FROM pairs
), grouped AS (
  SELECT *, sum(starts_band) OVER (PARTITION BY cal_run_id ORDER BY pair_no) AS band FROM flagged
), bands AS (
  SELECT cal_run_id, min(phase) AS phase, min(elapsed_min) AS start_min, max(elapsed_min) AS end_min,
         count(*) AS n_pairs, 1 AS warm_last, min(pair_no) AS first_pair
  FROM grouped GROUP BY cal_run_id, band
  UNION ALL
  SELECT cal_run_id, 'warmup', 0.0, 60.0, count(*) FILTER (WHERE elapsed_min <= 60), 0, 0
  FROM pairs GROUP BY cal_run_id
)
SELECT cal_run_id,
  CAST(row_number() OVER (PARTITION BY cal_run_id ORDER BY warm_last, start_min, first_pair) AS INTEGER) AS band_no,
  phase, start_min, end_min, n_pairs
FROM bands""",
)
_READINGS_WITH_VISITS = (
    _PROCESSED
    + ","
    + _VISIT_STEPS
    + """,
labelled AS (
  SELECT p.deployment_id, p.row_no, p.datetime_utc, p.temp_c_calibrated, v.site_code,
         v.t_start AS visit_start_utc, p.platform_id, p.deployment_state
  FROM processed p LEFT JOIN visits v
    ON v.platform_id = p.platform_id AND p.datetime_utc BETWEEN v.t_start AND v.t_end
)"""
)
READINGS_WITH_VISITS_SQL = _query(
    _READINGS_WITH_VISITS,
    """SELECT deployment_id, row_no, datetime_utc, temp_c_calibrated, site_code, visit_start_utc
FROM labelled""",
)
SITE_TEMPERATURE_SUMMARY_SQL = _query(
    _READINGS_WITH_VISITS,
    """SELECT site_code, platform_id, visit_start_utc, deployment_id, count(*) AS n_readings,
       avg(temp_c_calibrated) AS mean_c, min(temp_c_calibrated) AS min_c, max(temp_c_calibrated) AS max_c
FROM labelled
WHERE site_code IS NOT NULL AND deployment_state = 'in_water' AND temp_c_calibrated IS NOT NULL
GROUP BY ALL""",
)
