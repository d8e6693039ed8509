"""The day-first date rule against a plain Python statement of it, on
generated texts (valid and invalid days, months as numbers or names in any
case, two- to five-digit years, mixed separators)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrapulse.constants import MONTH_NAMES
from terrapulse.functions.dates import parse_day_first

NAMES = {name: n for full, short, n in MONTH_NAMES for name in (full, short)}


def plain_rule(text):
    if text is None:
        return None
    parts = [p for p in re.split(r"[ \-/.]+", text) if p]
    if len(parts) != 3:
        return None
    d, m, y = parts
    if not re.fullmatch(r"[0-9]{1,2}", d) or not re.fullmatch(r"[0-9]{4}", y):
        return None
    if re.fullmatch(r"[0-9]{1,2}", m):
        month = int(m)
    else:
        month = NAMES.get(m.lower())
    if month is None or not 1 <= month <= 12:
        return None
    try:
        return dt.date(int(y), month, int(d))
    except ValueError:
        return None


def _case(name, flips):
    return "".join(c.upper() if f else c for c, f in zip(name, flips))


month_text = st.one_of(
    st.integers(0, 13).map(str),
    st.integers(1, 12).map(lambda m: f"{m:02d}"),
    st.tuples(st.sampled_from(sorted(NAMES)), st.lists(st.booleans(), min_size=9, max_size=9)).map(
        lambda t: _case(*t)
    ),
    st.sampled_from(["Sept", "Junee", "x", ""]),
)
separator = st.sampled_from([" ", "-", "/", ".", "  ", " - ", ". ", "--"])
text = st.tuples(
    st.sampled_from(["", " ", "-"]),
    st.integers(0, 35).map(str),
    separator,
    month_text,
    separator,
    st.integers(0, 99999).map(str),
    st.sampled_from(["", " ", "."]),
).map(lambda t: "".join(t))


@settings(max_examples=5, deadline=None)
@given(st.lists(text, min_size=50, max_size=200))
def test_day_first_rule_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day_first(F.col("t")).alias("d")).collect()]
    assert got == [plain_rule(t) for t in texts]
