"""Reference SQL (DuckDB dialect) for the EEG preparation jobs.

The feature list is discovered from the table, so the SQL texts are built by
functions of the feature names; :func:`feature_sql` names the parts.
"""

from affectlake.functions.parsing import NUMERIC_PATTERN

_KEYS = """regexp_extract("SubjID", '[A-Z]{4}', 0) AS s0,
    TRY_CAST(regexp_extract("SubjID", 'D([0-9]+)', 1) AS BIGINT) AS d0"""

EEG_SUBJECT_DREAM_KEYS_SQL = f"""SELECT row_id, "SubjID", nullif(s0, '') AS "Subj", d0 AS "DreamID"
FROM (SELECT row_id, "SubjID", {_KEYS} FROM eeg_epochs)"""

EEG_LABEL_TABLE_SQL = """SELECT "Subj", CAST("SubjID" AS BIGINT) AS "DreamID", "Emotion" FROM eeg_labels"""


def _feature(name: str, is_text: bool) -> str:
    q = f'"{name}"'
    if not is_text:
        return f"CAST({q} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match(trim({q}), '{NUMERIC_PATTERN}') THEN TRY_CAST(trim({q}) AS DOUBLE) "
            f"WHEN regexp_full_match(trim({q}), '[+-]?(?i)(inf|infinity)') THEN "
            f"(CASE WHEN trim({q}) LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)")


def feature_sql(features: list[tuple[str, bool]]) -> dict:
    """SQL texts for the jobs that depend on the feature list ``[(name, is_text), ...]``."""
    cols = ", ".join(f'{_feature(n, t)} AS "{n}"' for n, t in features)
    bad = " + ".join(f"(CASE WHEN \"{n}\" IS NULL OR CAST(\"{n}\" AS VARCHAR) = 'nan' OR isinf(\"{n}\") THEN 1 ELSE 0 END)"
                     for n, _ in features)
    names = ", ".join(f'"{n}"' for n, _ in features)
    base = f"""e AS (SELECT row_id, "SubjID", nullif(s0, '') AS "Subj", d0 AS "DreamID", {cols}
       FROM (SELECT *, {_KEYS} FROM eeg_epochs)),
l AS (SELECT "Subj", CAST("SubjID" AS BIGINT) AS "DreamID", "Emotion" FROM eeg_labels),
m AS (SELECT e.*, l."Emotion", {bad} AS n_bad FROM e LEFT JOIN l
      ON e."Subj" IS NOT DISTINCT FROM l."Subj" AND e."DreamID" IS NOT DISTINCT FROM l."DreamID")"""
    return {
        "eeg_class_distribution": f"""WITH {base}
SELECT "Emotion", count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM m GROUP BY "Emotion" """,
        "eeg_stage_counts": f"""WITH {base},
c AS (SELECT "Emotion", count(*) AS n FROM m WHERE "Emotion" IS NOT NULL AND n_bad = 0 GROUP BY ALL)
SELECT 'loaded' AS stage, (SELECT count(*) FROM eeg_epochs) AS n_rows
UNION ALL SELECT 'merged', count(*) FROM m
UNION ALL SELECT 'labelled', count(*) FROM m WHERE "Emotion" IS NOT NULL
UNION ALL SELECT 'clean', count(*) FROM m WHERE "Emotion" IS NOT NULL AND n_bad = 0
UNION ALL SELECT 'balanced', coalesce(3 * max(n), 0) FROM c""",
        "eeg_quarantine": f"""WITH {base},
k AS (SELECT DISTINCT "Subj", "DreamID" FROM l),
q AS (SELECT row_id, "SubjID", NOT EXISTS (SELECT 1 FROM k WHERE k."Subj" IS NOT DISTINCT FROM e."Subj"
          AND k."DreamID" IS NOT DISTINCT FROM e."DreamID") AS no_label, {bad} AS n_bad FROM e)
SELECT row_id, "SubjID", CASE WHEN no_label THEN 'no_label' ELSE 'bad_feature' END AS reason,
  CASE WHEN no_label THEN 0 ELSE n_bad END AS n_bad
FROM q WHERE no_label OR n_bad > 0""",
        "eeg_labelled_epochs": f"""WITH {base}
SELECT row_id, {names}, CAST(list_position(['Confusion', 'Happiness', 'Sadness'], "Emotion") - 1 AS INTEGER)
  AS "Emotion" FROM m WHERE "Emotion" IS NOT NULL AND n_bad = 0""",
        "eeg_label_indicators": f"""WITH {base},
c AS (SELECT row_id, CAST(list_position(['Confusion', 'Happiness', 'Sadness'], "Emotion") - 1 AS INTEGER)
        AS "Emotion" FROM m WHERE "Emotion" IS NOT NULL AND n_bad = 0)
SELECT row_id, "Emotion", CAST("Emotion" = 0 AS INTEGER) AS is_confusion,
  CAST("Emotion" = 1 AS INTEGER) AS is_happiness, CAST("Emotion" = 2 AS INTEGER) AS is_sadness FROM c""",
    }
