"""Elements of JSON arrays in several layouts, cut at every kind of place, against Python's own parser."""

from __future__ import annotations

import json
import random

import pytest

from scholarflow.sources.json_arrays import after_backslashes, effect, elements, read_json_array

# Made-up records with brackets, quotes and backslashes inside strings.
RECORDS = [
    {"_id": "a", "title": 'says "hi", [then] {leaves}', "n": [1, [2, {"x": "]"}]]}, {}, {"path": "c:\\\\dir\\", "é": "ü,\n}"},
    {"nested": {"a": {"b": [[], {}, "\\\""]}}}, 7, "a, b", ["x", ["y"]], None, {"long": "word, " * 50},
]
LAYOUTS = {"one line": None, "indented": 2, "column 0": 0}


def cut_up(data: bytes, size: int) -> list:
    read = lambda start, end: data[start:end]
    cuts = [after_backslashes(read, at, len(data)) for at in range(0, len(data) + size, size)]
    inside, depth, found = False, 0, []
    for start, end in zip(cuts, cuts[1:]):
        found += [json.loads(e) for e in elements(read, len(data), start, end, inside, depth) if e.strip()]
        inside, change = effect(data[start:end], inside)
        depth += change
    return found


@pytest.mark.parametrize("layout", LAYOUTS)
def test_any_cut_gives_the_same_elements(layout):
    rng = random.Random(4)
    for _ in range(5):
        records = rng.choices(RECORDS, k=12)
        data = json.dumps(records, indent=LAYOUTS[layout], ensure_ascii=False).encode()
        for size in [1, 2, 3, 5, 7, 16, 61, 200, len(data)]:
            assert cut_up(data, size) == records


def test_files_of_every_layout_are_read_by_many_tasks(spark, scratch_dir):
    for name, indent in LAYOUTS.items():
        with open(f"{scratch_dir}/{name}.json", "w") as f:
            json.dump(RECORDS * 20, f, indent=indent)
    for name, text in {"empty": "", "no elements": " [ ] ", "cut off": '[{"a": 1}, {"b": "x'}.items():
        with open(f"{scratch_dir}/{name}.json", "w") as f:
            f.write(text)
    want = sorted([json.dumps(r) for r in RECORDS * 60] + [json.dumps({"a": 1})])
    for split_bytes in (1000, 10**8):
        bodies = [r.body for r in read_json_array(spark, f"{scratch_dir}/*.json", split_bytes).collect()]
        bodies.remove('{"b": "x')
        assert sorted(json.dumps(json.loads(b)) for b in bodies) == want
