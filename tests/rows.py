"""Build small calls tables by hand: unspecified columns are NULL."""

from __future__ import annotations

from sirenworks.schema import CALL_FIELDS, CALLS_SCHEMA


def calls_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in CALL_FIELDS) for r in rows], CALLS_SCHEMA)


def edge_rows() -> list[dict]:
    """Nine rows covering thresholds, NULL keys, letter case, ISO week 1 in December and a month-first date."""
    spec = [
        ("r01", 1, "Medical", "2018-01-01", 94102, "North", 1, 5.0),
        ("r02", 1, "Medical", "2018-01-01", 94102, "North", 1, 5.25),
        ("r03", 2, "Medical", "2018-07-15", 94103, "South", 1, 12.5),
        ("r04", 3, "Alarm", "2018-12-31", 94103, "East", 2, 12.5),
        ("r05", 4, "Alarm", "2017-12-31", 94110, "West", 1, 30.0),
        ("r06", 5, None, "2018-07-09", 94102, None, 1, None),
        ("r07", 6, "Rescue", "2019-01-01", None, "North", 3, -0.5),
        ("r08", 7, "medical", None, 94110, "West", None, 0.0),
        ("r09", 8, "Rescue", "07/15/2018", 94104, "East", 1, 7.25),
    ]
    keys = ["row_id", "call_number", "call_type", "call_date", "zipcode", "neighborhood", "num_alarms", "delay"]
    out = []
    for values in spec:
        row = dict(zip(keys, values))
        row["unit_id"] = "E01"
        out.append(row)
    return out
