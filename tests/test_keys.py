"""Keys and references found in the source tables, against brute force over their rows."""

import os
from collections import defaultdict
from itertools import combinations

import pytest

from tidemark.jobs import profiling
from tidemark.jobs.history import current_physicians


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    found = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in profiling.TABLES}
    current = {**found, "physician": current_physicians(found["physician"])}
    return folder, *({t: (f.dtypes, [r.asDict(recursive=True) for r in f.collect()]) for t, f in side.items()} for side in (found, current))


def keys_of(types, rows, largest=99):
    rows = list({repr(sorted(r.items())): r for r in rows}.values())
    columns = sorted(c for c, _ in types if c not in ("tenant", "metrics") and all(r[c] is not None for r in rows))
    found = []
    for size in range(1, min(len(columns), largest) + 1):
        for s in combinations(columns, size):
            if not any(set(k) <= set(s) for k in found) and len({(r["tenant"], *(r[c] for c in s)) for r in rows}) == len(rows):
                found.append(s)
    return found if rows else []


def test_merge_keys(spark, tables):
    folder, _, current = tables
    found = {(r.table_name, tuple(r.key_columns)) for r in profiling.find_merge_keys(spark, folder).collect()}
    assert found == {(t, k) for t, (types, rows) in current.items() for k in keys_of(types, rows)}


def test_join_keys(spark, tables):
    folder, every, current = tables
    may = lambda types: {c: t for c, t in types if t in ("string", "int", "bigint") and c != "tenant"}
    expected = set()
    for target, (types, rows) in current.items():
        for (key,) in keys_of(types, rows, largest=1):
            held = {(r["tenant"], r[key]) for r in rows}
            for name, (own, referring) in every.items():
                for c, kind in may(own).items():
                    values = [(r["tenant"], r[c]) for r in referring if r[c] is not None]
                    lost = sum(v not in held for v in values)
                    if name != target and values and may(types).get(key) == kind and lost <= 0.1 * len(values):
                        expected.add((name, c, target, key, len(values), lost))
    assert {tuple(r) for r in profiling.find_join_keys(spark, folder).collect()} == expected
    assert ("physician", "facility_id", "facility", "id") in {e[:4] for e in expected}
