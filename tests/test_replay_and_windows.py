"""Set-based replays and skew-safe windows against brute-force versions."""

import datetime as dt
import random

import pandas as pd

from tidemark.operators.replay import replay_extracted
from tidemark.operators.timeseries import previous_in_order, sessions

START, END = dt.date(2023, 1, 2), dt.date(2023, 1, 20)


def brute_rounds(rows):
    """Run every daily round literally; return the ids some round extracts."""
    taken = set()
    for tenant in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == tenant]
        c = None
        day = START
        while day <= END:
            d = dt.datetime.combine(day, dt.time())
            visible = [r for r in mine if r[3] < d]
            batch = [r for r in visible if c is None or (r[2] is not None and r[2] > c)]
            taken |= {r[0] for r in batch}
            cursors = [r[2] for r in batch if r[2] is not None]
            if cursors:
                c = max([c, *cursors]) if c is not None else max(cursors)
            day += dt.timedelta(days=1)
    return taken


def made_up_rows(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        created = dt.datetime(2022, 12, 30) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 24))
        late = dt.timedelta(minutes=rnd.choice([0, 5, 90, 60 * 30, 60 * 24 * 4]))
        cursor = None if rnd.random() < 0.05 else created
        if rnd.random() < 0.05:
            cursor = created.replace(hour=0, minute=0)  # cursors that tie other rows
        rows.append((i, rnd.choice(["a", "b"]), cursor, created + late))
    return rows


def test_replay_matches_literal_rounds(spark):
    for seed in range(3):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "id int, tenant string, created_at timestamp_ntz, received_at timestamp_ntz")
        flagged = replay_extracted(df, "created_at", df["received_at"], START, END)
        got = {r.id for r in flagged.where("_extracted").collect()}
        assert got == brute_rounds(rows)


def hot_patient_rows(seed=7):
    """One patient holds most rows, spread over several days, with equal times and gaps of exactly 30 minutes."""
    rnd = random.Random(seed)
    rows, t = [], dt.datetime(2024, 1, 1, 22, 0)
    for i in range(400):
        t += dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 60 * 5]))
        rows.append((i, "a", 1 if rnd.random() < 0.8 else rnd.choice([2, 3]), rnd.choice(["Q1", "q1"]), t))
    return rows


def test_sessions_match_brute_force(spark):
    rows = hot_patient_rows()
    df = spark.createDataFrame(rows, "id int, tenant string, patient_id int, measure_code string, created_at timestamp_ntz")
    got = sorted(tuple(r) for r in sessions(df, ["tenant", "patient_id"], "created_at", "id", 1800).collect())
    pdf = pd.DataFrame(rows, columns=["id", "tenant", "patient_id", "code", "ts"]).sort_values(["tenant", "patient_id", "ts", "id"])
    want = []
    for (tenant, patient), g in pdf.groupby(["tenant", "patient_id"]):
        start = prev = None
        n = 0
        for ts in g.ts:
            if prev is None or (ts - prev).total_seconds() > 1800:
                if start is not None:
                    want.append((tenant, patient, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = ts, 0
            n += 1
            prev = ts
        want.append((tenant, patient, start.to_pydatetime(), prev.to_pydatetime(), n))
    assert got == sorted(want)


def test_previous_in_order_matches_lag(spark):
    rows = hot_patient_rows(11)
    df = spark.createDataFrame(rows, "id int, tenant string, patient_id int, measure_code string, created_at timestamp_ntz")
    got = {r.id: (r._prev_ts, r._prev_id) for r in previous_in_order(df, ["tenant", "patient_id", "measure_code"], "created_at", "id").collect()}
    pdf = pd.DataFrame(rows, columns=["id", "tenant", "patient_id", "code", "ts"]).sort_values(["ts", "id"])
    g = pdf.groupby(["tenant", "patient_id", "code"])
    prev_ts, prev_id = g.ts.shift(), g.id.shift()
    for i, pts, pid in zip(pdf.id, prev_ts, prev_id):
        want = (None, None) if pd.isna(pid) else (pts.to_pydatetime(), int(pid))
        assert got[i] == want


def test_previous_in_order_counts_copies_once_and_sorts_rows_once(spark):
    rows = hot_patient_rows(11)
    schema = "id int, tenant string, patient_id int, measure_code string, created_at timestamp_ntz"
    before = lambda rows: previous_in_order(spark.createDataFrame(rows, schema), ["tenant", "patient_id", "measure_code"], "created_at", "id")
    assert sorted(map(str, before([*rows, *rows[::3], *rows[::9]]).collect())) == sorted(map(str, before(rows).collect()))
    assert "HashAggregate" not in before(rows)._jdf.queryExecution().executedPlan().toString()
