"""Exact round trip of the CSV tokenizer: any 21 field values, written with
standard quoting, parse back to the same (trimmed) values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from effectlab.schema import SALE_FIELDS
from effectlab.sources import feed

# Field texts made up for the test: printable text with commas, quotes and
# spaces, which exercise quoting.
FIELD = st.text(alphabet=st.sampled_from(list('ab Z9,"-.\'/#')), max_size=12)


def encode(value: str) -> str:
    """Quote a field when it holds a comma or a quote, doubling inner quotes."""
    if "," in value or '"' in value:
        return '"' + value.replace('"', '""') + '"'
    return value


def expected(value: str):
    trimmed = value.strip(" ")
    return trimmed or None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=21, max_size=21), min_size=1, max_size=6))
def test_encoded_lines_parse_back(spark, rows):
    lines = [("f.csv", i + 2, ",".join(encode(v) for v in row)) for i, row in enumerate(rows)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in feed.parse_feed_lines(df).collect()}
    assert len(parsed) == len(rows)
    for i, row in enumerate(rows):
        got = parsed[i + 2]
        assert [got[name] for name in SALE_FIELDS] == [expected(v) for v in row]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FIELD, min_size=1, max_size=30).filter(lambda r: len(r) != 21))
def test_other_field_counts_are_quarantined(spark, row):
    line = ",".join(encode(v) for v in row)
    df = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no long, line string")
    kinds = [r["kind"] for r in feed.classify_lines(df).collect()]
    assert kinds == ["quarantine"]
