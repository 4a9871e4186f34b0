"""Reference SQL (DuckDB dialect) stating what the raw-gaze jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names.  Tests run them in DuckDB and compare with the Spark jobs.
"""

from affectlake.functions.parsing import NUMERIC_PATTERN
from affectlake.operators.heatmap import gaussian_taps


def _num(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({text}), '{NUMERIC_PATTERN}') "
            f"THEN TRY_CAST(trim({text}) AS DOUBLE) END)")


def _point(col: str, field: int) -> str:
    t = f"regexp_replace(regexp_replace(trim({col}), '^\\(', ''), '\\)$', '')"
    parts = f"string_split({t}, ',')"
    p1, p2 = f"trim({parts}[1])", f"trim({parts}[2])"
    pick = p1 if field == 1 else p2
    return (f"(CASE WHEN len({parts}) = 2 AND regexp_full_match({p1}, '{NUMERIC_PATTERN}') "
            f"AND regexp_full_match({p2}, '{NUMERIC_PATTERN}') THEN TRY_CAST({pick} AS DOUBLE) END)")


_PARSED = f"""parsed AS (
  SELECT *,
    {_point('left_gaze_point_on_display_area', 1)} AS lx, {_point('left_gaze_point_on_display_area', 2)} AS ly,
    {_point('right_gaze_point_on_display_area', 1)} AS rx, {_point('right_gaze_point_on_display_area', 2)} AS ry,
    {_num('left_pupil_diameter')} AS lp, {_num('right_pupil_diameter')} AS rp
  FROM gaze_raw)"""

_VALID = _PARSED + """,
valid AS (
  SELECT DISTINCT ON (participant_id, sample_id) participant_id, sample_id, stimulus_id,
    system_time_stamp AS t_us, (lx + rx) / 2 AS x, (ly + ry) / 2 AS y, (lp + rp) / 2 AS pupil
  FROM parsed
  WHERE lx BETWEEN 0 AND 1 AND ly BETWEEN 0 AND 1 AND rx BETWEEN 0 AND 1 AND ry BETWEEN 0 AND 1
    AND lp IS NOT NULL AND rp IS NOT NULL),
framed AS (
  SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY sample_id) AS frame FROM valid),
steps AS (
  SELECT *, t_us - lag(t_us) OVER w AS dt_us,
    sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS distance
  FROM framed WINDOW w AS (PARTITION BY participant_id ORDER BY frame))"""

GAZE_STEP_SPEEDS_SQL = "WITH " + _VALID + """
SELECT participant_id, sample_id, dt_us, distance,
  CASE WHEN dt_us > 0 THEN distance / (dt_us / 1e6) END AS speed
FROM steps WHERE dt_us IS NOT NULL"""

GAZE_ROLLING_FEATURES_SQL = "WITH " + _VALID + """,
sp AS (SELECT *, CASE WHEN dt_us > 0 THEN distance / (dt_us / 1e6) END AS speed FROM steps)
SELECT * FROM (
  SELECT participant_id, sample_id, frame,
    avg(x) OVER w30 AS avg_x, avg(y) OVER w30 AS avg_y,
    stddev_pop(x) OVER w30 AS std_x, stddev_pop(y) OVER w30 AS std_y,
    avg(pupil) OVER w30 AS avg_pupil, coalesce(avg(speed) OVER w29, 0) AS saccade_speed
  FROM sp
  WINDOW w30 AS (PARTITION BY participant_id ORDER BY frame ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w29 AS (PARTITION BY participant_id ORDER BY frame ROWS BETWEEN 28 PRECEDING AND CURRENT ROW))
WHERE frame >= 30"""

GAZE_SNAPSHOT_FRAMES_SQL = "WITH " + _VALID + """,
sl AS (SELECT *, t_us // 200000 AS slot FROM framed),
fl AS (SELECT *, lag(slot) OVER (PARTITION BY participant_id ORDER BY frame) AS prev_slot FROM sl)
SELECT participant_id, sample_id, frame, slot FROM fl
WHERE frame = 30 OR (frame > 30 AND slot IS DISTINCT FROM prev_slot)"""

GAZE_SCANPATHS_SQL = "WITH " + _VALID + """
SELECT * FROM (
  SELECT participant_id, sample_id, frame, list(x) OVER w AS path_x, list(y) OVER w AS path_y
  FROM framed
  WINDOW w AS (PARTITION BY participant_id ORDER BY frame ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
WHERE frame >= 30"""

GAZE_LATEST_PIXEL_SQL = "WITH " + _VALID + """
SELECT participant_id, max(sample_id) AS sample_id,
  CAST(trunc(800 * least(greatest(arg_max(x, sample_id), 0), 1)) AS INTEGER) AS px,
  CAST(trunc(600 * least(greatest(arg_max(y, sample_id), 0), 1)) AS INTEGER) AS py
FROM valid GROUP BY participant_id"""

GAZE_TRIAL_FEATURES_SQL = "WITH " + _VALID + """,
g AS (SELECT *, t_us - lag(t_us) OVER w AS dt, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS dist
      FROM valid WHERE stimulus_id IS NOT NULL
      WINDOW w AS (PARTITION BY participant_id, stimulus_id ORDER BY sample_id)),
f AS (SELECT participant_id, stimulus_id, count(*) AS n_samples, avg(x) AS avg_x, avg(y) AS avg_y,
        stddev_pop(x) AS std_x, stddev_pop(y) AS std_y, avg(pupil) AS avg_pupil,
        coalesce(avg(CASE WHEN dt > 0 THEN dist / (dt / 1e6) END), 0) AS saccade_speed
      FROM g GROUP BY participant_id, stimulus_id HAVING count(*) >= 5)
SELECT f.participant_id, f.stimulus_id, c.emotion_label AS "Emotion", n_samples, avg_x, avg_y, std_x, std_y,
  avg_pupil, saccade_speed
FROM f LEFT JOIN stimulus_catalog c USING (stimulus_id)"""

GAZE_DATA_QUALITY_SQL = "WITH " + _PARSED + """,
d AS (SELECT DISTINCT ON (participant_id, sample_id) * FROM parsed),
c AS (SELECT participant_id,
  CASE WHEN coalesce(trim(left_gaze_point_on_display_area), '') = ''
         OR coalesce(trim(right_gaze_point_on_display_area), '') = ''
         OR coalesce(trim(left_pupil_diameter), '') = '' OR coalesce(trim(right_pupil_diameter), '') = ''
         OR coalesce(trim(stimulus_id), '') = '' THEN 'missing'
       WHEN lx IS NULL OR ly IS NULL OR rx IS NULL OR ry IS NULL OR lp IS NULL OR rp IS NULL THEN 'unparsed'
       WHEN NOT (lx BETWEEN 0 AND 1 AND ly BETWEEN 0 AND 1 AND rx BETWEEN 0 AND 1 AND ry BETWEEN 0 AND 1)
         THEN 'off_screen'
       ELSE 'valid' END AS cat FROM d)
SELECT participant_id, count(*) AS n_samples,
  count(*) FILTER (WHERE cat = 'missing') AS n_missing, count(*) FILTER (WHERE cat = 'unparsed') AS n_unparsed,
  count(*) FILTER (WHERE cat = 'off_screen') AS n_off_screen, count(*) FILTER (WHERE cat = 'valid') AS n_valid,
  count(*) FILTER (WHERE cat = 'valid') / count(*) AS valid_share
FROM c GROUP BY participant_id"""

STIMULUS_RESPONSE_SUMMARY_SQL = "WITH " + _VALID + """,
a AS (SELECT stimulus_id, count(DISTINCT participant_id) AS n_participants, count(*) AS n_valid,
        avg(pupil) AS mean_pupil, avg(x) AS mean_x, avg(y) AS mean_y
      FROM valid WHERE stimulus_id IS NOT NULL GROUP BY stimulus_id)
SELECT c.stimulus_id, c.emotion_label, coalesce(a.n_participants, 0) AS n_participants,
  coalesce(a.n_valid, 0) AS n_valid, mean_pupil, mean_x, mean_y
FROM stimulus_catalog c LEFT JOIN a USING (stimulus_id)"""

PREPARE_GAZE_SAMPLES_SQL = "WITH " + _PARSED + """
SELECT sample_id, participant_id, stimulus_id, make_timestamp(system_time_stamp) AS system_time,
  lx AS left_gaze_x, ly AS left_gaze_y, rx AS right_gaze_x, ry AS right_gaze_y,
  lp AS left_pupil_diameter, rp AS right_pupil_diameter,
  (lx + rx) / 2 AS avg_gaze_x, (ly + ry) / 2 AS avg_gaze_y, (lp + rp) / 2 AS avg_pupil_diameter
FROM parsed
WHERE coalesce(trim(left_gaze_point_on_display_area), '') <> ''
  AND coalesce(trim(right_gaze_point_on_display_area), '') <> ''
  AND coalesce(trim(left_pupil_diameter), '') <> '' AND coalesce(trim(right_pupil_diameter), '') <> ''
  AND coalesce(trim(stimulus_id), '') <> ''"""

_TAPS = ", ".join(f"({i}, {w!r})" for i, w in gaussian_taps())

GAZE_HEATMAPS_SQL = "WITH " + _VALID + f""",
taps(i, w) AS (VALUES {_TAPS}),
cnt AS (SELECT participant_id, stimulus_id, CAST(trunc(800 * x) AS INTEGER) AS px,
          CAST(trunc(600 * y) AS INTEGER) AS py, count(*)::DOUBLE AS v
        FROM valid WHERE stimulus_id IS NOT NULL AND trunc(800 * x) < 800 AND trunc(600 * y) < 600
        GROUP BY ALL),
hx AS (SELECT participant_id, stimulus_id, t.px, py, sum(v * w) AS v FROM (
         SELECT participant_id, stimulus_id, py, v, w, unnest([px - i,
           CASE WHEN px > 0 THEN -px - i END, CASE WHEN px < 799 THEN 1598 - px - i END]) AS px
         FROM cnt, taps) t
       WHERE t.px BETWEEN 0 AND 799 GROUP BY ALL),
hy AS (SELECT participant_id, stimulus_id, px, t.py, sum(v * w) AS v FROM (
         SELECT participant_id, stimulus_id, px, v, w, unnest([py - i,
           CASE WHEN py > 0 THEN -py - i END, CASE WHEN py < 599 THEN 1198 - py - i END]) AS py
         FROM hx, taps) t
       WHERE t.py BETWEEN 0 AND 599 GROUP BY ALL)
SELECT participant_id, stimulus_id, px, py, v AS density,
  CAST(floor(255 * (v / max(v) OVER (PARTITION BY participant_id, stimulus_id))) AS INTEGER) AS intensity
FROM hy WHERE v > 0"""
