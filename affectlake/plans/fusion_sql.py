"""Reference SQL (DuckDB dialect) for the fusion jobs."""

from affectlake.plans.live_sql import SNAPSHOT_LOG_DEDUPE_SQL

_LABEL = "regexp_replace(lower(trim(eye_emotion)), '_emotion_rating$', '')"

_POSTERIOR = f"""pr AS (SELECT *, eeg_conf / 100.0 AS a, eye_conf / 100.0 AS b, {_LABEL} AS eye_label,
         CASE eeg_zone WHEN 'NEG-LOW' THEN [0.75, 0.08, 0.10, 0.04, 0.03]
                       WHEN 'NEG-HIGH' THEN [0.07, 0.40, 0.43, 0.06, 0.04]
                       ELSE [0.05, 0.25, 0.07, 0.35, 0.28] END AS prior
       FROM d),
u AS (SELECT *, list_transform([1, 2, 3, 4, 5], lambda i:
         (a * prior[i] + (1 - a) * 0.2)
         * CASE WHEN eye_label = ['sad', 'anger', 'fear', 'disgust', 'happy'][i] THEN 0.8 * b + 0.1
                ELSE (1 - 0.8 * b) / 4 END) AS u FROM pr),
p AS (SELECT *, list_transform(u, lambda v: v / list_sum(u)) AS p FROM u)"""

_FUSED = f"""d AS (SELECT DISTINCT ON (reading_id) * FROM fusion_readings
       WHERE eeg_zone IN ('NEG-LOW', 'NEG-HIGH', 'MIXED') AND eeg_conf IS NOT NULL AND eye_conf IS NOT NULL),
{_POSTERIOR},
f AS (SELECT reading_id, timestamp, eeg_zone, eye_label,
        ['sad', 'anger', 'fear', 'disgust', 'happy'][list_position(p, list_max(p))] AS fused_emotion,
        round_even(100 * list_max(p), 2) AS confidence,
        p[1] AS p_sad, p[2] AS p_anger, p[3] AS p_fear, p[4] AS p_disgust, p[5] AS p_happy
      FROM p)"""

FUSED_READINGS_SQL = "WITH " + _FUSED + " SELECT * FROM f"

FUSION_READING_ISSUES_SQL = f"""WITH r AS (
  SELECT reading_id,
    eeg_zone IS NULL OR eeg_zone NOT IN ('NEG-LOW', 'NEG-HIGH', 'MIXED') AS unknown_zone,
    eeg_conf IS NULL AS missing_eeg_conf, eye_conf IS NULL AS missing_eye_conf,
    coalesce(eeg_conf NOT BETWEEN 0 AND 100, false) AS eeg_conf_out_of_range,
    coalesce(eye_conf NOT BETWEEN 0 AND 100, false) AS eye_conf_out_of_range,
    coalesce({_LABEL} NOT IN ('sad', 'anger', 'fear', 'disgust', 'happy'), true) AS unknown_eye_label
  FROM fusion_readings),
g AS (SELECT reading_id, count(*) AS n_rows, bool_or(unknown_zone) AS unknown_zone,
        bool_or(missing_eeg_conf) AS missing_eeg_conf, bool_or(missing_eye_conf) AS missing_eye_conf,
        bool_or(eeg_conf_out_of_range) AS eeg_conf_out_of_range,
        bool_or(eye_conf_out_of_range) AS eye_conf_out_of_range, bool_or(unknown_eye_label) AS unknown_eye_label
      FROM r GROUP BY reading_id),
l AS (SELECT reading_id, n_rows, unknown_zone OR missing_eeg_conf OR missing_eye_conf AS quarantined,
        list_sort(list_filter([
          CASE WHEN unknown_zone THEN 'unknown_zone' END, CASE WHEN missing_eeg_conf THEN 'missing_eeg_conf' END,
          CASE WHEN missing_eye_conf THEN 'missing_eye_conf' END,
          CASE WHEN eeg_conf_out_of_range THEN 'eeg_conf_out_of_range' END,
          CASE WHEN eye_conf_out_of_range THEN 'eye_conf_out_of_range' END,
          CASE WHEN unknown_eye_label THEN 'unknown_eye_label' END,
          CASE WHEN n_rows > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
      FROM g)
SELECT reading_id, reasons, quarantined, n_rows FROM l WHERE len(reasons) > 0"""

FUSION_ZONE_AGREEMENT_SQL = "WITH " + _FUSED + """
SELECT eeg_zone, CASE WHEN eye_label IN ('sad', 'anger', 'fear', 'disgust', 'happy') THEN eye_label
                      ELSE 'unknown' END AS eye_label,
  count(*) AS n, count(*) FILTER (WHERE fused_emotion = eye_label) AS follows_eye,
  count(*) FILTER (WHERE fused_emotion = CASE eeg_zone WHEN 'NEG-LOW' THEN 'sad' WHEN 'NEG-HIGH' THEN 'fear'
                                                        ELSE 'disgust' END) AS follows_zone,
  avg(confidence) AS mean_confidence
FROM f GROUP BY ALL"""

FUSION_HOURLY_EMOTIONS_SQL = "WITH " + _FUSED + """,
h AS (SELECT to_timestamp(floor(timestamp / 3600) * 3600) AS hour, fused_emotion, count(*) AS n,
        avg(confidence) AS mean_confidence FROM f GROUP BY ALL)
SELECT hour, fused_emotion, n, n / sum(n) OVER (PARTITION BY hour) AS share, mean_confidence FROM h"""

FUSE_LIVE_SESSIONS_SQL = f"""WITH s AS (SELECT session_id, frame, timestamp, emotion AS eye_emotion, confidence AS eye_conf,
         epoch_us(timestamp) AS at FROM ({SNAPSHOT_LOG_DEDUPE_SQL})),
r AS (SELECT round(timestamp * 1000000)::BIGINT AS at, max(reading_id) AS reading_id FROM fusion_readings
      WHERE isfinite(timestamp) AND eeg_zone IN ('NEG-LOW', 'NEG-HIGH', 'MIXED') AND eeg_conf IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT reading_id, eeg_zone, eeg_conf FROM fusion_readings),
d AS (SELECT s.*, r.reading_id, eeg_zone, eeg_conf, (s.at - r.at) / 1000000 AS reading_age
      FROM s ASOF LEFT JOIN r ON s.at >= r.at LEFT JOIN c ON r.reading_id = c.reading_id),
{_POSTERIOR}
SELECT session_id, frame, timestamp, eye_emotion AS gaze_emotion, reading_id, eeg_zone, reading_age,
  CASE WHEN reading_id IS NOT NULL THEN ['sad', 'anger', 'fear', 'disgust', 'happy'][list_position(p, list_max(p))] END AS fused_emotion,
  CASE WHEN reading_id IS NOT NULL THEN round_even(100 * list_max(p), 2) END AS confidence,
  {", ".join(f"CASE WHEN reading_id IS NOT NULL THEN p[{k}] END AS p_{e}"
             for k, e in enumerate(["sad", "anger", "fear", "disgust", "happy"], 1))} FROM p"""
