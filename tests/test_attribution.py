"""Attribution of slow batches, histories beside them, and lasting shifts, against plain recounts."""

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean, median, stdev

import pytest

from runlens.operators import attribution

ROWS = "calc_id long, eodDate date, phase string, secId string, num_calls long, cpu_time double"


def made_up_rows(seed, days=40):
    pick, rows = random.Random(seed), []
    for day in range(days):
        for phase in ("BASE", "UP"):
            if pick.random() < 0.1:
                continue
            for sec in ("a", "b", "c", None):
                for _ in range(pick.choice([0, 1, 1, 2])):
                    cpu = pick.choice([None, round(pick.uniform(0, 5) * (1 + 2 * (day > 22)), 3), round(pick.uniform(0, 5), 3)])
                    rows.append((len(rows), dt.date(2024, 3, 1) + dt.timedelta(days=day), phase, sec, pick.choice([0, 1, 2, 5, None]), cpu))
    return rows


def test_excess_adds_up_to_the_batch(spark):
    rows = made_up_rows(1)
    batches = sorted({(r[2], r[1]) for r in rows})
    slow = {b for k, b in enumerate(batches) if k % 5 == 4 or k == 0}
    cpu = defaultdict(float)
    for _, day, phase, sec, _, value in rows:
        cpu[phase, day, sec] += value or 0.0
    want = {}
    for phase, day in slow:
        earlier = [d for p, d in batches if p == phase and d < day][-6:]
        found = []
        for sec in {s for p, d, s in cpu if p == phase and (d == day or d in earlier)}:
            usual = sum(cpu.get((phase, d, sec), 0.0) for d in earlier) / len(earlier) if earlier else 0.0
            own = cpu.get((phase, day, sec), 0.0)
            found.append((-round(own - usual, 6), sec is None, sec or "", own, usual))
        for rank, (less, _, sec, own, usual) in enumerate(sorted(found), 1):
            want[day, phase, rank] = (sec or None, own, usual, -less)
    scored = spark.createDataFrame([(d, p, (p, d) in slow) for p, d in batches], "eodDate date, phase string, batch_anomaly boolean")
    got = {(r.eodDate, r.phase, r["rank"]): (r.secId, r.cpu, r.usual_cpu, r.excess)
           for r in attribution.slow_batch_attribution(spark.createDataFrame(rows, ROWS), scored).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][0] == row[0] and got[key][1:] == pytest.approx(row[1:], abs=1e-6), key


def test_overlapping_flagged_dates_both_get_their_history(spark):
    rows = [r for r in made_up_rows(2) if r[1] != dt.date(2024, 4, 5)]
    extract = [(dt.date(2024, 4, 5), "BASE", "b"), (dt.date(2024, 4, 5), "BASE", None), (dt.date(2024, 3, 20), "BASE", "elsewhere")]
    flagged = [(dt.date(2024, 4, 5), "BASE"), (dt.date(2024, 3, 20), "BASE"), (dt.date(2024, 3, 30), "UP"), (dt.date(2024, 3, 30), "UP")]
    want = {}
    for day, phase in set(flagged):
        own = {r[3] for r in rows if r[1] == day and r[2] == phase} or {s for d, p, s in extract if (d, p) == (day, phase)}
        for sec in own - {None}:
            series = sorted((r[1], r[0], r[5]) for r in rows if (r[2], r[3]) == (phase, sec))
            for k, (date, calc, value) in enumerate(series):
                if day - dt.timedelta(days=29) <= date <= day:
                    seen = [v for *_, v in series[max(0, k - 6):k + 1] if v is not None]
                    middle, spread = (median(seen), stdev(seen)) if len(seen) > 2 else (None, None)
                    z = (value - middle) / spread if value is not None and spread else None
                    want[day, calc] = (phase, sec, date, value, middle, spread, z, z is not None and round(z, 9) > 2)
    frame = spark.createDataFrame(rows, ROWS).where("secId is null or secId != 'unused'")
    result = attribution.flagged_instrument_history(
        frame, spark.createDataFrame(extract, "eodDate date, phase string, secId string"),
        spark.createDataFrame(flagged, "eodDate date, phase string"))
    assert "CartesianProduct" not in (plan := result._jdf.queryExecution().toString()) and "BroadcastNestedLoopJoin" not in plan
    got = {(r.flagged_date, r.calc_id): (r.phase, r.secId, r.eodDate, r.cpu_time, r.roll_med_cpu, r.roll_std_cpu, r.zscore_cpu, r.ts_anomaly)
           for r in result.collect()}
    assert got.keys() == want.keys() and result.count() == len(got)
    for key, row in want.items():
        for mine, theirs in zip(got[key], row, strict=True):
            assert mine == (pytest.approx(theirs, abs=1e-9) if isinstance(theirs, float) else theirs), key


def test_shifts_equal_trying_every_split(spark):
    rows = made_up_rows(3, days=60) + [(9000 + k, dt.date(2024, 3, 1) + dt.timedelta(days=k), "FLAT", "a", 2, 4.0) for k in range(20)]
    daily = defaultdict(lambda: [0.0, 0])
    for _, day, phase, sec, calls, cpu in rows:
        if sec and cpu is not None and calls:
            daily[phase, sec, day][0] += cpu
            daily[phase, sec, day][1] += calls
    want = {}
    for phase, sec in {k[:2] for k in daily}:
        series = sorted((d, round(c / n, 9)) for (p, s, d), (c, n) in daily.items() if (p, s) == (phase, sec))
        values = [v for _, v in series]
        spread = sum((v - fmean(values)) ** 2 for v in values)
        found = []
        for k in range(7, len(values) - 6):
            left = sum((v - fmean(part)) ** 2 for part in (values[:k], values[k:]) for v in part)
            if max(values) > min(values):
                found.append((-round(1 - left / spread, 6), series[k][0], len(values), fmean(values[:k]), fmean(values[k:])))
        if found:
            want[phase, sec] = min(found)
    got = {(r.phase, r.secId): (-r.explained, r.shift_date, r.dates, r.before, r.after)
           for r in attribution.cpu_level_shifts(spark.createDataFrame(rows, ROWS)).collect()}
    assert got.keys() == want.keys() and want and ("FLAT", "a") not in got
    for key, row in want.items():
        assert got[key][1:3] == row[1:3] and got[key][::3] == pytest.approx(row[::3], abs=2e-6) and got[key][4] == pytest.approx(row[4])
