"""Value tests shared by record assembly and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.config import NULL_PLACEHOLDERS, UNUSABLE_JSON, UNUSABLE_TEXT


def is_usable(v: Column, from_json: bool = False) -> Column:
    """True when a candidate value counts: not null and not one of the empty placeholders.

    Raw JSON may also be false, an empty object or an empty list, which don't count.
    """
    return v.isNotNull() & ~v.isin(*UNUSABLE_TEXT, *(UNUSABLE_JSON if from_json else ()))


def is_zero_number(v: Column) -> Column:
    """True when numeric text (quoted or not in the source JSON) has the value zero."""
    return F.coalesce((v).try_cast("double") == 0, F.lit(False))


def spread_nulls(key: Column, *by: str) -> Column:
    """A join key whose nulls are dealt over tasks by the columns ``by`` instead of meeting in one.

    Each null becomes a text that starts with a NUL character, which no id or link holds, so it still
    matches nothing.
    """
    return F.coalesce(key, F.concat(F.lit("\0"), F.xxhash64(*by).cast("string")))


def null_placeholders(v: Column) -> Column:
    """Whole-value placeholders written by loose loaders become null; everything else stays."""
    return F.when(v.isin(*NULL_PLACEHOLDERS), F.lit(None).cast("string")).otherwise(v)


def json_flag_text(v: Column) -> Column:
    """JSON booleans as Python-style text: true -> 'True', false -> 'False'."""
    return F.when(v == "true", F.lit("True")).when(v == "false", F.lit("False")).otherwise(v)


def slug(v: Column) -> Column:
    """Search-path slug: a space becomes '-', a slash '%2F'; nothing else is escaped."""
    return F.replace(F.replace(v, F.lit(" "), F.lit("-")), F.lit("/"), F.lit("%2F"))


def ascii_int(v: Column, trim_spaces: bool = True) -> Column:
    """Integer value of text made only of ASCII digits (after trimming spaces); else null."""
    t = F.regexp_replace(v, r"^ +| +$", "") if trim_spaces else v
    return F.when(t.rlike(r"^[0-9]+$"), (t).try_cast("int"))
