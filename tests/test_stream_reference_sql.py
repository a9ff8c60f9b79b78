"""Each stream job's final table agrees with its reference SQL over the whole topic."""

from __future__ import annotations

import pytest

from farebox.jobs import streams
from farebox.streaming import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

ORDERED = {"longest_streaks"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_stream_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(streams, name)(spark, folder)
    expected = rows_of_sql(duck(folder), reference_sql.ALL[name], df.columns)
    assert_same_rows(rows_of_spark(df), expected, ordered=name in ORDERED)
