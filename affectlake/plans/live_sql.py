"""Reference SQL (DuckDB dialect) for the live-log jobs."""

_SCORED = """s AS (
  SELECT DISTINCT ON (l.session_id, l.frame) l.session_id, l.frame, l.timestamp, l.confidence,
    lower(regexp_replace(c.emotion_label, '_EMOTION_RATING$', '')) AS actual, l.emotion AS predicted,
    coalesce(l.probs['anger'], 0.0) AS p_anger, coalesce(l.probs['disgust'], 0.0) AS p_disgust,
    coalesce(l.probs['fear'], 0.0) AS p_fear, coalesce(l.probs['happy'], 0.0) AS p_happy,
    coalesce(l.probs['sad'], 0.0) AS p_sad
  FROM snapshot_log l JOIN stimulus_catalog c USING (stimulus_id))"""

LIVE_ACCURACY_SQL = "WITH " + _SCORED + """
SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS n_correct,
  count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy FROM s"""

LIVE_ACCURACY_BY_SESSION_SQL = "WITH " + _SCORED + """
SELECT session_id, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS n_correct,
  count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy FROM s GROUP BY session_id"""

LIVE_BALANCED_ACCURACY_SQL = "WITH " + _SCORED + """,
r AS (SELECT actual, count(*) FILTER (WHERE actual = predicted) / count(*) AS recall FROM s GROUP BY actual)
SELECT count(*) AS n_classes, avg(recall) AS balanced_accuracy FROM r"""

_CLASSES = "['anger', 'disgust', 'fear', 'happy', 'sad']"

LIVE_CONFUSION_MATRIX_SQL = "WITH " + _SCORED + f""",
g AS (SELECT a.actual, p.predicted FROM (SELECT unnest({_CLASSES}) AS actual) a,
        (SELECT unnest({_CLASSES}) AS predicted) p)
SELECT g.actual, g.predicted, count(s.session_id) AS n
FROM g LEFT JOIN s ON s.actual = g.actual AND s.predicted = g.predicted GROUP BY ALL"""

LIVE_CLASSIFICATION_REPORT_SQL = "WITH " + _SCORED + f""",
cls AS (SELECT unnest({_CLASSES}) AS label),
per AS (SELECT label,
          (SELECT count(*) FROM s WHERE actual = label AND predicted = label) AS tp,
          (SELECT count(*) FROM s WHERE predicted = label) AS npred,
          (SELECT count(*) FROM s WHERE actual = label) AS support FROM cls),
m AS (SELECT label, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m),
t AS (SELECT sum(support) AS n, sum(tp) AS tp FROM f)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', tp / n, tp / n, tp / n, n FROM t
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM f"""

_LONG = f""",
lg AS (SELECT actual, unnest({_CLASSES}) AS class, unnest([p_anger, p_disgust, p_fear, p_happy, p_sad]) AS score
       FROM s),
pt AS (SELECT class, score, count(*) FILTER (WHERE actual = class) AS pos,
         count(*) FILTER (WHERE actual <> class) AS neg FROM lg GROUP BY ALL),
cu AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY class) AS P, sum(neg) OVER (PARTITION BY class) AS N
       FROM pt WINDOW w AS (PARTITION BY class ORDER BY score DESC ROWS UNBOUNDED PRECEDING))"""

LIVE_ROC_CURVES_SQL = "WITH " + _SCORED + _LONG + """
SELECT class, score AS threshold, cum_neg / N AS fpr, cum_pos / P AS tpr FROM cu WHERE P > 0 AND N > 0
UNION ALL SELECT DISTINCT class, 'inf'::DOUBLE, 0.0, 0.0 FROM cu WHERE P > 0 AND N > 0"""

LIVE_ROC_AUC_SQL = "WITH " + _SCORED + _LONG + f""",
a AS (SELECT class, CASE WHEN max(P) > 0 AND max(N) > 0
        THEN sum(pos * (N - cum_neg + 0.5 * neg)) / (max(P) * max(N)) END AS auc FROM cu GROUP BY class)
SELECT c.class, a.auc FROM (SELECT unnest({_CLASSES}) AS class) c LEFT JOIN a USING (class)"""

LIVE_MISCLASSIFIED_SQL = "WITH " + _SCORED + """
SELECT session_id, frame, actual, predicted, confidence FROM s WHERE actual <> predicted"""

LIVE_PREDICTION_TABLE_SQL = "WITH " + _SCORED + """
SELECT session_id, frame, actual AS "Actual", predicted AS "Predicted", p_anger AS "Prob_anger",
  p_disgust AS "Prob_disgust", p_fear AS "Prob_fear", p_happy AS "Prob_happy", p_sad AS "Prob_sad" FROM s"""

LIVE_PREDICTED_DISTRIBUTION_SQL = """WITH d AS (SELECT DISTINCT ON (session_id, frame) * FROM snapshot_log)
SELECT emotion, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM d GROUP BY emotion"""

SNAPSHOT_LOG_DEDUPE_SQL = """SELECT session_id, frame, timestamp, emotion, confidence, avg_x, avg_y, std_x, std_y,
  avg_pupil, saccade_speed, probs, stimulus_id FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, frame
    ORDER BY timestamp DESC NULLS LAST, confidence DESC NULLS LAST, emotion ASC NULLS LAST) AS rn
  FROM snapshot_log) WHERE rn = 1"""

LIVE_SESSION_SUMMARY_SQL = """WITH d AS (SELECT DISTINCT * FROM snapshot_log),
e AS (SELECT session_id, emotion, count(*) AS n FROM d GROUP BY ALL),
dom AS (SELECT session_id, arg_max(emotion, n * 10 - coalesce(list_position(
          ['anger', 'disgust', 'fear', 'happy', 'sad'], emotion), 6)) AS dominant FROM e GROUP BY session_id)
SELECT session_id, count(DISTINCT frame) AS n_frames, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
  any_value(dominant) AS dominant, avg(confidence) AS mean_confidence
FROM d JOIN dom USING (session_id) GROUP BY session_id"""

SESSION_REPORT_ROWS_SQL = """SELECT session_id, timestamp, frame, emotion, round_even(confidence, 1) AS confidence,
  round_even(avg_x, 5) AS avg_x, round_even(avg_y, 5) AS avg_y, round_even(std_x, 5) AS std_x,
  round_even(std_y, 5) AS std_y, round_even(avg_pupil, 3) AS avg_pupil,
  round_even(saccade_speed, 4) AS saccade_speed,
  coalesce(probs['anger'], 0.0) AS prob_anger, coalesce(probs['disgust'], 0.0) AS prob_disgust,
  coalesce(probs['fear'], 0.0) AS prob_fear, coalesce(probs['happy'], 0.0) AS prob_happy,
  coalesce(probs['sad'], 0.0) AS prob_sad
FROM snapshot_log"""

SESSION_REPORT_JSON_SQL = f"""WITH c AS (
  SELECT session_id, min("at") FILTER (WHERE action = 'start') AS session_start,
    min("at") FILTER (WHERE action = 'stop') AS session_end FROM session_controls GROUP BY session_id),
r AS ({SESSION_REPORT_ROWS_SQL})
SELECT r.*, session_start, session_end, count(*) OVER (PARTITION BY r.session_id) AS total_entries,
  ['anger', 'disgust', 'fear', 'happy', 'sad'] AS classes
FROM r LEFT JOIN c ON r.session_id = c.session_id"""

LIVE_EMOTION_EPISODES_SQL = f"""WITH d AS ({SNAPSHOT_LOG_DEDUPE_SQL}),
s AS (SELECT *, row_number() OVER w AS pos,
    emotion IS DISTINCT FROM lag(emotion) OVER w AS changed
  FROM d WINDOW w AS (PARTITION BY session_id ORDER BY frame)),
e AS (SELECT *, sum(CASE WHEN pos = 1 OR changed THEN 1 ELSE 0 END)
    OVER (PARTITION BY session_id ORDER BY frame) AS episode FROM s)
SELECT session_id, episode::BIGINT AS episode, any_value(emotion) AS emotion, min(frame) AS first_frame,
  max(frame) AS last_frame, arg_min(timestamp, frame) AS started_at, arg_max(timestamp, frame) AS ended_at,
  count(*) AS n_snapshots, avg(confidence) AS mean_confidence
FROM e GROUP BY session_id, episode"""

GAZE_FEATURE_DRIFT_SQL = f"""WITH d AS ({SNAPSHOT_LOG_DEDUPE_SQL}),
names AS (SELECT unnest(['avg_x', 'avg_y', 'std_x', 'std_y', 'avg_pupil', 'saccade_speed']) AS feature),
v AS (
  SELECT feature, v, 1 AS a, 0 AS b FROM (SELECT avg_x, avg_y, std_x, std_y, avg_pupil, saccade_speed
    FROM gaze_trials WHERE Emotion IS NOT NULL) UNPIVOT (v FOR feature IN (*)) WHERE NOT isnan(v)
  UNION ALL
  SELECT feature, v, 0, 1 FROM (SELECT avg_x, avg_y, std_x, std_y, avg_pupil, saccade_speed FROM d)
    UNPIVOT (v FOR feature IN (*)) WHERE NOT isnan(v)),
g AS (SELECT feature, sum(a) OVER w / nullif(sum(a) OVER (PARTITION BY feature), 0)
      - sum(b) OVER w / nullif(sum(b) OVER (PARTITION BY feature), 0) AS gap
  FROM v WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, n_train, n_live, mean_train, mean_live, drift FROM names
LEFT JOIN (SELECT feature, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_live, avg(v) FILTER (WHERE a = 1) AS mean_train,
  avg(v) FILTER (WHERE b = 1) AS mean_live FROM v GROUP BY feature) USING (feature)
LEFT JOIN (SELECT feature, max(abs(gap)) AS drift FROM g GROUP BY feature) USING (feature)"""

SESSION_LIFECYCLE_SQL = """WITH c AS (
  SELECT session_id, min("at") FILTER (WHERE action = 'start') AS started_at,
    min("at") FILTER (WHERE action = 'stop') AS stopped_at,
    arg_min(sample_id, "at") FILTER (WHERE action = 'stop') AS stop_sample
  FROM session_controls GROUP BY session_id),
s AS (SELECT DISTINCT session_id, sample_id FROM gaze_stream),
n AS (SELECT c.session_id,
        count(s.sample_id) FILTER (WHERE c.stop_sample IS NULL OR s.sample_id <= c.stop_sample) AS n_accepted,
        count(s.sample_id) FILTER (WHERE s.sample_id > c.stop_sample) AS n_after_stop
      FROM c LEFT JOIN s USING (session_id) GROUP BY c.session_id),
l AS (SELECT session_id, count(*) AS n_log_entries FROM snapshot_log GROUP BY session_id)
SELECT c.session_id, started_at, stopped_at, stop_sample, n_accepted, n_after_stop,
  coalesce(n_log_entries, 0) AS n_log_entries
FROM c JOIN n USING (session_id) LEFT JOIN l USING (session_id)"""

LIVE_STREAM_LATENESS_SQL = """WITH v AS (SELECT session_id, sample_id, min(received_at) AS r FROM gaze_stream GROUP BY ALL),
a AS (SELECT session_id, sample_id, min(r) OVER (PARTITION BY session_id ORDER BY sample_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM v),
j AS (SELECT g.session_id, g.sample_id, g.received_at, a.later FROM gaze_stream g JOIN a USING (session_id, sample_id))
SELECT session_id, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
  count(*) - count(DISTINCT sample_id) AS n_resent,
  count(*) FILTER (WHERE later < received_at) AS n_late,
  coalesce(max(epoch_us(received_at) - epoch_us(later)) FILTER (WHERE later < received_at) // 1000, 0) AS max_late_ms
FROM j GROUP BY session_id"""

LIVE_LATEST_STATE_SQL = """SELECT session_id, frame, timestamp, emotion, confidence, probs FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY frame DESC, timestamp DESC, confidence DESC) AS rn
  FROM snapshot_log) WHERE rn = 1"""
