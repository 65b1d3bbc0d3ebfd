"""Column expressions that derive the keys tying audio files to metadata and features.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location under which the audio listing's ``path`` values live; every relative path is taken
# after this prefix. Jobs accept another root as a parameter.
DEFAULT_CORPUS_ROOT = "file:/data/audio/corpus/"

# A stem names a track when it is 1 to 18 ASCII digits (18 digits always fit in a bigint).
NUMERIC_STEM = r"^[0-9]{1,18}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_path(path, root: str = DEFAULT_CORPUS_ROOT) -> Column:
    """The part of ``path`` after ``root``; a path outside the root is returned unchanged."""
    p = _col(path)
    return F.when(p.startswith(root), p.substr(F.lit(len(root) + 1), F.lit(1 << 30))).otherwise(p)


def basename(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def stem(name) -> Column:
    """A name without its last '.' and what follows, or the whole name when it has no '.'."""
    n = _col(name)
    return F.when(n.contains("."), F.regexp_extract(n, r"(?s)^(.*)\.[^.]*\z", 1)).otherwise(n)


def extension(name) -> Column:
    """Text after the last '.', or null when the name has none."""
    n = _col(name)
    return F.when(n.contains("."), F.substring_index(n, ".", -1))


def track_id_of_stem(stem_col) -> Column:
    """Integer value of a stem of 1 to 18 ASCII digits, else null ('000123 (copy)' gives null)."""
    s = _col(stem_col)
    return F.when(s.rlike(NUMERIC_STEM), s.cast("bigint"))


def track_id_of_name(name) -> Column:
    return track_id_of_stem(stem(name))


def padded_id(track_id) -> Column:
    """Decimal id with leading zeros to at least six digits; longer ids stay whole."""
    t = _col(track_id)
    return F.when(t.isNotNull(), F.format_string("%06d", t))


def lookup_name(stem_col) -> Column:
    """The name under which features of a file are stored: its stem plus '.mp3'."""
    return F.concat(_col(stem_col), F.lit(".mp3"))


def has_extension(path, extensions) -> Column:
    """True when the name ends in '.' followed by one of ``extensions`` (case-sensitive)."""
    p = _col(path)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | p.endswith("." + ext)
    return cond


def matched_extension(path, extensions) -> Column:
    """The first of ``extensions`` that ``path`` ends with, or null."""
    p = _col(path)
    out = F.lit(None).cast("string")
    for ext in reversed(list(extensions)):
        out = F.when(p.endswith("." + ext), F.lit(ext)).otherwise(out)
    return out
