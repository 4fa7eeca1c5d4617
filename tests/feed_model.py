"""A plain-Python model of the CSV feed rules, used to check the Spark parser line by line."""

from __future__ import annotations

import csv
import math
import re

from sirenworks.schema import CALL_COLUMNS, SOURCE_NAMES

INT_RE = re.compile(r"^[-+]?[0-9]+$")
DEC_RE = re.compile(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def convert(text, kind):
    if text is None or text == "":
        return None
    if kind == "int":
        if not INT_RE.match(text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if kind == "float" and text.lower() == "nan":
        return math.nan  # one object, so equal to itself in a tuple
    if kind == "float":
        if not DEC_RE.match(text):
            return None
        v = float(text)
        return None if math.isinf(v) else v
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    return text


def kinds():
    return [t.simpleString() for _, _, t in CALL_COLUMNS]


def parse_files(rows):
    """rows: iterable of (file_name, line_no, line). Returns (records, quarantine, other_count)."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    wanted = [s.lower() for s in SOURCE_NAMES]
    records, quarantine, other = [], [], 0
    for f, lines in files.items():
        lines.sort()
        header = next(csv.reader([clean(lines[0][1])]))
        pos = [[h.lower() for h in header].index(w) for w in wanted]
        other += 1
        for n, raw in lines[1:]:
            text = clean(raw)
            if text == "":
                other += 1
                continue
            fields = next(csv.reader([text]))
            by_col = [fields[p] if p < len(fields) else None for p in pos]
            by_col = [None if v == "" else v for v in by_col]
            typed = tuple(convert(v, k) for v, k in zip(by_col, kinds()))
            records.append(typed)
            reason = None
            if len(fields) != len(SOURCE_NAMES):
                reason = "field_count"
            elif any(by_col[i] is None for i in (0, 1, 26)):
                reason = "missing_key"
            elif any(v is not None and k in ("int", "float") and convert(v, k) in (None, math.nan) for v, k in zip(by_col, kinds())):
                reason = "bad_number"
            elif by_col[17] is not None and convert(by_col[17], "boolean") is None:
                reason = "bad_boolean"
            if reason:
                quarantine.append((f, n, raw, reason))
    return records, quarantine, other
