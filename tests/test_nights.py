"""Nights, logs and queues: hand-worked rows, and plain recounts of small made-up ones."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from runlens.operators import logs, nights, queueing

RUNS = "job string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double, status string"
EXPORTS = "export_id long, file_name string, exported_at timestamp_ntz, body string"


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 5, day, hour, minute, second)


def run(job, start, seconds, status="SUCCESS", duration="as it took"):
    return (job, start, start + dt.timedelta(seconds=seconds), float(seconds) if duration == "as it took" else duration, status)


def test_gaps_follow_the_latest_parent_of_the_night(spark):
    runs = [
        run("p", at(1, 22), 60), run("p", at(2, 1), 600), run("q", at(1, 23, 59), 61), run("q2", at(2, 1, 5), 300),
        run("child", at(2, 1, 5), 5), run("child", at(2, 1, 5), 50), run("child", at(2, 2), 5),  # after midnight, same night
        run("child", at(2, 13), 7), run("alone", at(2, 11, 59, 59), 1),
    ]
    edges = [("child", "p"), ("child", "q"), ("child", "q2"), ("child", "child"), ("child", "never")]
    got = nights.job_run_gaps(spark.createDataFrame(edges, "job string, parent string"), spark.createDataFrame(runs, RUNS)).collect()
    rows = {(r.job, r.night.day): (r.start_time, r.run_seconds, r.last_parent, r.parents_end, r.wait_seconds) for r in got}
    assert len(got) == len(rows) == 6
    # p and q2 both end at 1:10
    assert rows["child", 1] == (at(2, 1, 5), 50.0, "p", at(2, 1, 10), -300.0)
    assert rows["child", 2] == (at(2, 13), 7.0, None, None, None)
    assert rows["alone", 1] == (at(2, 11, 59, 59), 1.0, None, None, None)


def test_a_slow_night_shows_its_flagged_batch_and_late_job(spark):
    runs = [*(run("load", at(d, 23), 100) for d in (1, 2, 3)), run("load", at(4, 22), 40, "FAILURE"), run("load", at(5, 3), 300, None),
            run("calc", at(5, 4), 10, "TERMINATED", None), run("mart", at(3, 23), 60), run("mart", at(4, 23), 60)]
    batches = [(dt.date(2024, 5, 4), "UP", True), (dt.date(2024, 5, 4), "BASE", True), (dt.date(2024, 5, 4), "DOWN", False), (dt.date(2024, 5, 9), "UP", False)]
    got = nights.slow_nights(spark.createDataFrame(batches, "eodDate date, phase string, batch_anomaly boolean"), spark.createDataFrame(runs, RUNS)).collect()
    rows = {r.night.day: tuple(r)[1:] for r in got}
    assert rows.keys() == {1, 2, 3, 4, 9}
    # the mean over 100, 100, 100, 40 and 300 is 128
    assert rows[4] == (["BASE", "UP"], 3, 2, 172.0, "load", 172.0)
    assert rows[3] == ([], 2, 0, 0.0, "load", 0.0) and rows[9] == ([], 0, 0, 0.0, None, None)


def block(start, end=None, status="SUCCESS"):
    return f"Start Time: {start}\n" + (f"End Time: {end}\nExit Status: {status}\n" if end else "")


def test_running_jobs_and_the_final_jobs_that_wait(spark):
    done = block("2024-05-01 01:00:00", "2024-05-01 01:00:10") + block("2024-05-02 01:00:00", "2024-05-02 01:00:30") * 2
    exports = [
        (1, "a_runs.txt", at(3, 2), done + block("2024-05-03 01:00:00")),
        (2, "b_runs.txt", at(3, 2), done + block("2024-05-03 01:00:00", "2024-13-03 01:00:00")),  # an impossible end is an end
        (3, "c_detailed.txt", at(3, 2), block("2024-05-03 01:59:00")), (4, "d_runs.txt", at(3, 2), done),
    ]
    edges = [("b", "a"), ("a", "b"), ("end1", "b"), ("end2", "end0"), ("end0", "a"), ("c", "x")]
    got = nights.running_jobs(spark.createDataFrame(exports, EXPORTS), spark.createDataFrame(edges, "job string, parent string")).collect()
    assert {tuple(r) for r in got} == {
        ("a", at(3, 1), at(3, 2), 3600.0, 20.0, 3580.0, 2), ("c", at(3, 1, 59), at(3, 2), 60.0, None, None, 0)}


LOG = """Traceback above the first time is nobody's
2024-05-01 01:00:00 INFO begin
2024-05-01 01:00:05 ERROR disk 12 of 31 full

Traceback (most recent call last):
  File "x.py", line 3
ValueError: bad 7
Traceback (most recent call last):
KeyError: 8
2024-05-01 02:00:00 ERROR disk 9 of 31 full
2024-05-01 02:00:00 ERROR disk 9 of 31 full
2024-13-01 02:00:00 ERROR no time of its own
2024-05-01 12:30:00 ERROR disk 1 of 1 full"""


def test_lines_belong_to_the_run_before_them(spark):
    """The log is made up, with a repeated line, two tracebacks and an impossible time."""
    exports = [
        (1, "a_runs.txt", at(2), block("2024-05-01 01:00:00", "2024-05-01 01:10:00", "FAILURE") + block("2024-05-01 12:00:00")),
        (2, "a_runs.txt", at(3), block("2024-05-01 01:30:00", "2024-05-01 02:10:00", "terminated") + block("2024-05-01 12:00:00", "2024-05-01 12:40:00", "success")),
        (3, "b_runs.txt", at(3), block("2024-05-01 01:30:00", "2024-05-01 02:10:00", "FAILURE")),
    ]
    files = [(1, "a_logs.txt", LOG), (2, "b_logs.txt.1", LOG), (3, "c_logs.txt", LOG.replace("\n", "\r\n")), (4, "d_logs.txt", "")]
    job_logs = spark.createDataFrame(files, "log_id long, file_name string, body string")
    got = {(r.job, r.start_time.minute): tuple(r)[3:] for r in logs.failed_run_logs(spark.createDataFrame(exports, EXPORTS), job_logs).collect()}
    assert got == {
        ("a", 0): ("FAILURE", 7, 1, True, "2024-05-01 01:00:05 ERROR disk 12 of 31 full"),
        ("a", 30): ("terminated", 3, 3, False, "2024-05-01 02:00:00 ERROR disk 9 of 31 full"),
        ("b", 30): ("FAILURE", 0, 0, False, None)}

    found = {(r.night.day, r.message): (r.jobs, r.errors, r.first_time, r.first_job) for r in logs.error_outbreaks(job_logs).collect()}
    assert found == {
        (30, "ERROR disk # of # full"): (2, 4, at(1, 1, 0, 5), "a"), (30, "ValueError: bad #"): (2, 2, at(1, 1, 0, 5), "a"),
        (30, "KeyError: #"): (2, 2, at(1, 1, 0, 5), "a"), (1, "ERROR disk # of # full"): (2, 2, at(1, 12, 30), "a")}


def made_up_scheduler_runs(seed):
    pick, rows = random.Random(seed), []
    for number in range(120):
        begin = at(1, 20) + dt.timedelta(minutes=pick.randint(0, 2000))
        queued = pick.choice([None, begin, begin - dt.timedelta(seconds=pick.randint(-50, 4000))])
        end = pick.choice([None, begin + dt.timedelta(seconds=pick.randint(-20, 6000)), begin + dt.timedelta(minutes=pick.randint(0, 60))])
        rows.append((number, pick.choice("abcdef"), pick.choice(["m1", "m1", "m2", None]), queued, pick.choice([begin] * 9 + [None]), end, None))
    return rows


SCHEDULER = "run_id long, job string, machine string, eligible_time timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz, status string"


@pytest.mark.parametrize("seed", range(2))
def test_blocked_time_equals_comparing_every_pair(spark, seed):
    rows = made_up_scheduler_runs(seed)
    now = max(t for r in rows for t in r[3:6] if t)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for _, job, machine, _, start, end, _ in rows:
        end = end or now
        if machine and start and end >= start:
            own = want[machine, job]
            own[0] += 1
            own[1] += (end - start).total_seconds()
            for _, _, other, queued, begin, _, _ in rows:
                if other == machine and queued and begin and queued < begin:
                    own[2] += max(0.0, (min(end, begin) - max(start, queued)).total_seconds())
    got = queueing.queue_blockers(spark.createDataFrame(rows, SCHEDULER)).collect()
    assert {(r.machine, r.job): [r.runs, r.run_seconds, r.blocked_seconds] for r in got} == dict(want)
    for machine in ("m1", "m2"):
        own = sorted((r for r in got if r.machine == machine), key=lambda r: r.rank)
        assert own == sorted(own, key=lambda r: (-r.blocked_seconds, r.job)) and [r.rank for r in own] == [*range(1, len(own) + 1)]


@pytest.mark.parametrize("seed", range(2))
def test_finish_chains_equal_following_them_one_by_one(spark, seed):
    rows = made_up_scheduler_runs(seed)
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("f", "e"), ("f", "missing")]
    runs = []
    for number, job, _, queued, start, end, _ in rows:
        if start and end and end >= start:
            runs.append(((start - dt.timedelta(hours=12)).date(), job, number, min(queued or start, start), start, end))
    want = {}
    for target in ("a", "f"):
        for night in {r[0] for r in runs if r[1] == target}:
            at_run = max((r for r in runs if r[:2] == (night, target)), key=lambda r: (r[5], r[4], r[2]))
            chain = []
            while at_run:
                chain.append(at_run)
                awaited = {at_run[1]} | {p for j, p in edges if j == at_run[1]}
                before = [r for r in runs if r[0] == night and r[1] in awaited and r[4] < at_run[4] and r[5] <= at_run[3]]
                at_run = max(before, key=lambda r: (r[5], r[4], r[2]), default=None)
            chain.reverse()
            for pos, r in enumerate(chain):
                wait = (r[3] - chain[pos - 1][5]).total_seconds() if pos else 0.0
                want[night, target, pos] = (r[2], r[1], wait, (r[4] - r[3]).total_seconds(), (r[5] - r[4]).total_seconds())
    got = queueing.finish_time_breakdown(spark.createDataFrame(rows, SCHEDULER), spark.createDataFrame(edges, "job string, parent string")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def plain_forecast(rows, edges):
    """Expected end, state and holder of every final job, by recursion from each one."""
    now = max(t for r in rows for t in r[3:6] if t)
    runs = defaultdict(list)
    for number, job, _, _, start, end, _ in rows:
        if start and (end is None or end >= start):
            runs[job].append((start, number, end))
    tonight = (now - dt.timedelta(hours=12)).date()

    def forecast(job, below=()):
        if job in below:
            raise RecursionError
        found = {p: forecast(p, (*below, job)) for j, p in edges if j == job}
        newest = max(runs[job], default=None)
        took = [(end - start).total_seconds() for start, _, end in sorted(runs[job], reverse=True) if end][:10]
        usual = dt.timedelta(seconds=int(sum(took) / len(took)) if took else 0)
        if newest and (newest[0] - dt.timedelta(hours=12)).date() == tonight:
            return (newest[2], "ended", None) if newest[2] else (max(now, newest[0] + usual), "running", job)
        waiting = [(-(end - now).total_seconds(), p, holder) for p, (end, state, holder) in found.items() if state != "ended"]
        return max([now, *(end for end, *_ in found.values())]) + usual, "pending", min(waiting)[2] if waiting else job

    for target in {j for j, _ in edges} - {p for _, p in edges}:
        try:
            yield (target, *forecast(target), False)
        except RecursionError:
            yield target, None, None, None, True


@pytest.mark.parametrize("seed", range(3))
def test_forecasts_equal_a_plain_recursion(spark, seed):
    rows = made_up_scheduler_runs(seed)
    cut = at(2, 3)
    # as read out at three in the morning: later runs are unknown and later ends open
    rows = [(*r[:3], r[3] if r[3] and r[3] <= cut else None, r[4], r[5] if r[5] and r[5] <= cut else None, None) for r in rows if r[4] is None or r[4] <= cut]
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("f", "e"), ("f", "missing"), ("g", "a"), ("g", "h"), ("i", "h"),
             ("x", "y"), ("y", "z"), ("z", "y"), ("k", "f"), ("k", "g"), ("self", "self"), ("n", "self")]
    got = queueing.finish_forecast(spark.createDataFrame(rows, SCHEDULER), spark.createDataFrame(edges, "job string, parent string"))
    assert {tuple(r) for r in got.collect()} == {*plain_forecast(rows, edges)}
