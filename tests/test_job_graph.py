"""Cycles, slack and nightly critical paths against plain searches on small made-up graphs."""

import datetime as dt
import random

import pytest

from runlens.operators import graph
from runlens.plans import history


def reachable(edges, start):
    """Jobs that come after ``start`` along (job, parent) edges, itself only if a cycle leads back."""
    found, todo = set(), [start]
    while todo:
        at = todo.pop()
        for job, parent in edges:
            if parent == at and job not in found:
                found.add(job)
                todo.append(job)
    return found


def plain_cycles(edges):
    edges = set(edges)
    nodes = {n for e in edges for n in e}
    after = {n: reachable(edges, n) for n in nodes}
    final = nodes - {p for _, p in edges}
    rows = set()
    for job, parent in edges:
        if parent in after[job] or job == parent:
            group = {job} | {n for n in after[job] if job in after[n]}
            rows.add((job, parent, min(group), len(group), len(after[job] & final)))
    return rows


NESTED = [("b", "a"), ("c", "b"), ("a", "c"), ("d", "c"), ("b", "d"), ("x", "c"), ("y", "x"), ("in", "far"), ("a", "in"),
          ("self", "self"), ("z", "self"), ("a", "a"), ("q", "p"), ("p", "q"), ("p", "y"), ("end", "q")]


@pytest.mark.parametrize("edges", [NESTED, [("b", "a"), ("c", "b")], [("s", "s")], [],
                                   *[[(pick.choice("abcdefghijkl"), pick.choice("abcdefghijkl")) for _ in range(14)]
                                     for pick in map(random.Random, range(4))]])
def test_circular_edges_equal_a_plain_search(spark, edges):
    got = graph.dependency_cycles(graph.graph_edges(spark.createDataFrame(edges * 2, "job string, parent string"))).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_cycles(edges)


def all_paths(edges, target):
    """Every path from a source to the target."""
    parents = {p for j, p in edges if j == target}
    return [path + [target] for p in parents for path in all_paths(edges, p)] if parents else [[target]]


@pytest.mark.parametrize("seed", range(3))
def test_slack_equals_listing_all_paths(spark, seed):
    pick = random.Random(seed)
    names = [f"j{k:02}" for k in range(12)]
    edges = {(names[b], names[a]) for a, b in (sorted(pick.sample(range(12), 2)) for _ in range(22))}
    weights = {n: float(pick.choice([0, 1, 2, 2, 5])) for n in names}
    looped = edges | {("loop", "loop"), ("t", "loop"), ("t", names[0])}
    frame = spark.createDataFrame(sorted(looped), "job string, parent string")
    weight = spark.createDataFrame([*weights.items(), ("loop", 1.0), ("t", 1.0)], "job string, weight double")
    got = {(r.target, r.job): (r.through, r.slack) for r in graph.job_slack(frame, weight, graph.final_jobs(frame)).collect()}
    want = {}
    for target in {j for j, _ in edges} - {p for _, p in edges}:
        paths = [(sum(weights[n] for n in path), path) for path in all_paths(edges, target)]
        for n in {n for _, path in paths for n in path}:
            through = max(total for total, path in paths if n in path)
            want[target, n] = (through, max(paths)[0] - through)
    assert got == want


def test_a_changed_definition_changes_the_path_of_later_nights(spark):
    def at(day, hour=22):
        return dt.datetime(2024, 6, day, hour)

    definitions = [
        (1, "end", at(1), "insert_job: end\ncondition: s(left) & s(right)"),
        (2, "end", at(3), "insert_job: end\ncondition: s(right)"),
        (3, "end", at(3, 23), "insert_job: end\ncondition: s(right) & s(right)"),
        (4, "left", at(2), "insert_job: left\ncondition: s(root)"),
        (5, "loop", at(3), "insert_job: loop\ncondition: s(loop)"),
        (6, "late", at(4), "condition: s(loop)"),
    ]

    def export(number, job, day, runs):
        lines = "\n".join(f"Start Time: 2024-06-0{d} 01:00:00\nEnd Time: 2024-06-0{d} 01:00:{s:02}\nExit Status: SUCCESS" for d, s in runs)
        return (number, f"{job}_runs.txt", at(day), lines)

    exports = [export(1, "left", 2, [(1, 30), (2, 5)]), export(2, "right", 2, [(2, 20)]), export(3, "root", 5, [(4, 9)])]
    rows = history.critical_path_history(
        spark.createDataFrame(definitions, "def_id long, job string, exported_at timestamp_ntz, body string"),
        spark.createDataFrame(exports, "export_id long, file_name string, exported_at timestamp_ntz, body string")).collect()
    end = {r.night.day: ("/".join(r.path), r.total, r.hops, r.changed) for r in rows if r.target == "end"}
    assert end == {1: ("root/left/end", 30.0, 2, None), 2: ("right/end", 20.0, 1, True), 3: ("right/end", 20.0, 1, False),
                   4: ("right/end", 20.0, 1, False), 5: ("right/end", 20.0, 1, False)}
    late = [(r.night.day, r.path, r.cyclic, r.changed) for r in rows if r.target == "late"]
    assert sorted(late) == [(day, None, True, None) for day in range(1, 6)]


def test_a_parent_that_comes_back_has_two_periods(spark):
    def at(day):
        return dt.datetime(2024, 6, day)

    definitions = [
        (1, "a", at(2), "insert_job: a\ncondition: s(x) & s(y) & s(x)"), (2, "a", at(4), "insert_job: a"),
        (3, "a", at(5), "ERROR: no such job"), (4, "a", at(6), "insert_job: a\ncondition: s(x)"), (5, "b", at(6), "insert_job: b"),
    ]
    snapshots = [(1, "a", at(1), '{"a": ["x"], "b": []}'), (2, "a", at(2), '{"a": ["z"]}'), (3, "a", at(3), '{"a": ["x"')]
    rows = history.dependency_history(
        spark.createDataFrame(snapshots, "snapshot_id long, root_job string, written_at timestamp_ntz, body string"),
        spark.createDataFrame(definitions, "def_id long, job string, exported_at timestamp_ntz, body string")).collect()
    got = {(r.job, r.parent, r.valid_from.day, r.valid_to and r.valid_to.day, r.seen) for r in rows}
    assert len(rows) == len(got) and got == {("a", "x", 1, 4, 2), ("a", "y", 2, 4, 1), ("a", "z", 2, 4, 1), ("a", "x", 6, None, 1)}
