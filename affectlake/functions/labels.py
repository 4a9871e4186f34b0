"""Label vocabularies and display forms of emotion labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gaze emotion classes, in sorted (class index) order.
GAZE_CLASSES = ["anger", "disgust", "fear", "happy", "sad"]
# Suffix the gaze trial table and the stimulus catalog append to class names.
RATING_SUFFIX = "_EMOTION_RATING"
# EEG emotion classes, in sorted (class index) order.
EEG_CLASSES = ["Confusion", "Happiness", "Sadness"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def emotion_name(c) -> Column:
    """``fear_EMOTION_RATING`` -> ``fear``: suffix removed, then lower-cased."""
    return F.lower(F.regexp_replace(_col(c), RATING_SUFFIX + "$", ""))


def normalized_eye_label(c) -> Column:
    """Trimmed, lower-cased, trailing ``_emotion_rating`` removed; NULL stays NULL."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), "_emotion_rating$", "")


def first_token(c) -> Column:
    """Part before the first underscore (whole value if none)."""
    return F.substring_index(_col(c), "_", 1)


def title_token(c) -> Column:
    """First token with only its first character upper-cased."""
    t = first_token(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
