"""Monthly files side by side, on made-up lines and against a plain recount of the shared tables."""

from __future__ import annotations

import re
from farebox.plans.file_months import column_type_drift
from farebox.sources.tables import read_table
from tests.test_loading import GOOD


def written_type(values):
    """The narrowest type of all texts, as defined for the drift report."""
    values = [v.strip(" ") for v in values if v.strip(" ")]
    for name, pattern in [("empty", "(?!)"), ("integer", "-?[0-9]+"), ("decimal", r"-?[0-9]+(\.[0-9]+)?"),
                          ("timestamp", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")]:
        if all(re.fullmatch(pattern, v) for v in values):
            return name
    return "text"


def test_type_drift_skips_empty_months(spark):
    def line(count):
        return GOOD.replace(",1,2.5,", f",{count},2.5,")
    months = ["1", "", " 2.0 ", "3", "4.0"]
    rows = [(f"yellow_tripdata_2020-0{i}_000.csv", 2, line(count)) for i, count in enumerate(months, 1)]
    rows += [("yellow_tripdata_2020-04_001.csv", 2, line("5.0")), ("yellow_tripdata_2020-06_001.csv", 2, "torn")]
    drift = column_type_drift(spark.createDataFrame(rows, "file_name string, line_number bigint, line string"))
    found = drift.where("column_name = 'passenger_count'").orderBy("file_month").collect()
    assert [tuple(r)[3:] for r in found] == [
        ("integer", None, False), ("empty", "integer", False), ("decimal", "integer", True),
        ("decimal", "decimal", False), ("decimal", "decimal", False)]
