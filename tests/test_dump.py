"""Dump records parsed in Spark equal a direct parse with Python's json module."""

from __future__ import annotations

import json
import re

import pytest

from scholarflow.plans import dump as D

NUMBER_INT = re.compile(r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|NumberInt\((-?[0-9]+)\)')


def _python_parse(body):
    text = NUMBER_INT.sub(lambda m: m.group(1) or m.group(2), body)
    try:
        obj = json.loads(text)
    except json.JSONDecodeError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dump_equals_python_parse(spark, which, request):
    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/dump_records.parquet").collect()
    got = {r["record_no"]: r for r in D.dump_publications(spark, folder).collect()}
    assert set(got) == {r["record_no"] for r in records}
    for r in records:
        want = _python_parse(r["body"])
        row = got[r["record_no"]]
        assert row["malformed"] == (want is None), r["record_no"]
        if want is not None:
            assert row["_id"] == want.get("_id")
            assert row["title"] == want.get("title")
            year = want.get("year")
            assert row["year"] == (None if year is None else str(year))
