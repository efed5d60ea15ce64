"""Property: any line built from fields (quoted when they hold '|') under any
header order parses back to the same named fields. Values are made up."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from ledgerlens.sources import extracts as X
from ledgerlens.tables import HEADER_TO_COLUMN, SOURCE_HEADER

FIELD = st.text(alphabet="abcXYZ019 .,-$|áé", min_size=0, max_size=8)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _render(value: str) -> str:
    return f'"{value}"' if "|" in value else value


@SETTINGS
@given(rows=st.lists(st.lists(FIELD, min_size=15, max_size=15), min_size=1, max_size=8),
       seed=st.integers(0, 1000))
def test_fields_round_trip(spark, rows, seed):
    order = list(SOURCE_HEADER)
    random.Random(seed).shuffle(order)
    lines = ["|".join(order)] + ["|".join(_render(v) for v in row) for row in rows]
    text = spark.createDataFrame([Row(file_id=1, line_number=i + 1, line=t) for i, t in enumerate(lines)])
    got = {r.line_number: r for r in X.scan_delimited(text).collect()}
    for i, row in enumerate(rows):
        # Even a line of 15 empty fields is 14 bars, not an empty line, so it is scanned.
        parsed = got[i + 2]
        assert parsed.field_count == 15
        for header, value in zip(order, row):
            assert parsed[HEADER_TO_COLUMN[header]] == (value if value != "" else None)
