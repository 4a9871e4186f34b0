"""Reference SQL (DuckDB dialect) for the gaze trial jobs."""

_F = ["avg_x", "avg_y", "std_x", "std_y", "avg_pupil", "saccade_speed"]

GAZE_CLASS_DISTRIBUTION_SQL = """SELECT "Emotion", count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM gaze_trials GROUP BY "Emotion" """

GAZE_CLASS_WEIGHTS_SQL = """WITH c AS (SELECT "Emotion", count(*) AS n FROM gaze_trials WHERE "Emotion" IS NOT NULL
  GROUP BY ALL)
SELECT "Emotion", n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c"""

GAZE_LABEL_VOCABULARY_SQL = """WITH c AS (SELECT "Emotion", count(*) AS n FROM gaze_trials
  WHERE "Emotion" IS NOT NULL GROUP BY ALL)
SELECT "Emotion", CAST(row_number() OVER (ORDER BY CAST("Emotion" AS BLOB)) - 1 AS INTEGER) AS class_index,
  lower(regexp_replace("Emotion", '_EMOTION_RATING$', '')) AS name, split_part("Emotion", '_', 1) AS token,
  upper(left(split_part("Emotion", '_', 1), 1)) || substr(split_part("Emotion", '_', 1), 2) AS title, n
FROM c"""

_BAD = " + ".join(f"(CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) = 'nan' THEN 1 ELSE 0 END)" for c in _F)

GAZE_TRIALS_VALIDATE_SQL = f"""SELECT row_id, CASE WHEN "Emotion" IS NULL THEN 'no_label' ELSE 'missing_feature' END
  AS reason, CASE WHEN "Emotion" IS NULL THEN 0 ELSE {_BAD} END AS n_missing
FROM gaze_trials WHERE "Emotion" IS NULL OR {_BAD} > 0"""

_STD = ", ".join(f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS z_{c}" for c in _F)

GAZE_TRIAL_STANDARDIZE_SQL = f"SELECT row_id, {_STD} FROM gaze_trials"

_MED = ", ".join(f"coalesce({c}, median({c}) OVER ()) AS {c}" for c in _F)

GAZE_TRIAL_IMPUTE_MEDIAN_SQL = f'SELECT row_id, "Emotion", {_MED} FROM gaze_trials'
