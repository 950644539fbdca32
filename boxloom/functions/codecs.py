"""Text codecs at the CSV boundary: base64 pixels, timestamps and box literals."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxloom import schemas

CREATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_base64(data: Column) -> Column:
    """Standard base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")


def from_base64(text: Column) -> Column:
    """Bytes of base64 text; malformed text gives null."""
    return F.try_to_binary(text, F.lit("base64"))


def format_created_at(ts: Column) -> Column:
    """Zone-less 'YYYY-MM-DD HH:MM:SS.ffffff' text."""
    return F.date_format(ts, CREATED_AT_FORMAT)


_CREATED_AT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"


def parse_created_at(text: Column) -> Column:
    """Local time without zone from saved text; text that does not parse gives null.

    The parts are assembled with ``try_make_timestamp_ntz`` so that no session
    time zone takes part and impossible dates give null instead of an error.
    """
    parts = [F.regexp_extract(text, _CREATED_AT_PATTERN, i) for i in range(1, 7)]
    ok = F.coalesce(text.rlike(_CREATED_AT_PATTERN), F.lit(False))
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            parts[0].cast("int"),
            parts[1].cast("int"),
            parts[2].cast("int"),
            parts[3].cast("int"),
            parts[4].cast("int"),
            parts[5].cast("decimal(16,6)"),
        ),
    )


@F.pandas_udf(T.StringType())
def _format_box_udf(x: pd.Series, y: pd.Series, w: pd.Series, h: pd.Series, present: pd.Series) -> pd.Series:
    out = []
    for xi, yi, wi, hi, ok in zip(x, y, w, h, present):
        if not ok:
            out.append(None)
            continue
        vals = []
        for v in (xi, yi, wi, hi):
            vals.append("None" if v is None or pd.isna(v) else repr(float(v)))
        out.append("{'x': %s, 'y': %s, 'width': %s, 'height': %s}" % tuple(vals))
    return pd.Series(out, dtype=object)


def format_box(box: Column) -> Column:
    """The saved dict-literal text of a box, such as {'x': 1.5, 'y': 2.0, ...}.

    Values are written as Python writes floats (shortest round-trip text,
    exponents below 1e-4 and from 1e16); a null field is ``None``.
    """
    from boxloom.session import ship_package

    ship_package()
    return _format_box_udf(box["x"], box["y"], box["width"], box["height"], box.isNotNull())


_NUMBER = r"\s*(None|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|[-+]?inf|nan)\s*"


def parse_box(text: Column) -> tuple[Column, Column]:
    """(box, malformed) from dict-literal or JSON text.

    Keys may come in any order and with single or double quotes.  Text that
    is not a mapping of exactly x, y, width and height to numbers or None
    gives a null box and ``malformed`` true.  Null text gives a null box.
    """
    key = r"""\s*['"](x|y|width|height)['"]\s*:""" + _NUMBER
    body = r"^\s*\{" + key + "," + key + "," + key + "," + key + r"\}\s*$"
    groups = {}
    matched = F.regexp_like(text, F.lit(body))
    for pos in range(4):
        k = F.regexp_extract(text, body, 2 * pos + 1)
        v = F.regexp_extract(text, body, 2 * pos + 2)
        groups[pos] = (k, v)
    fields = {}
    for name in schemas.BOX.fieldNames():
        value = None
        for pos in range(4):
            k, v = groups[pos]
            cand = F.when(k == name, v)
            value = cand if value is None else F.coalesce(value, cand)
        fields[name] = value
    keys_distinct = F.size(F.array_distinct(F.array(*[groups[p][0] for p in range(4)]))) == 4
    well_formed = F.coalesce(matched & keys_distinct, F.lit(False))

    def number(v: Column) -> Column:
        return F.when(v == "None", F.lit(None).cast("double")).otherwise(v.try_cast("double"))

    box = F.when(
        well_formed,
        F.struct(*[number(fields[n]).alias(n) for n in schemas.BOX.fieldNames()]),
    )
    malformed = text.isNotNull() & ~well_formed
    return box, malformed
