"""The corpus jobs over small made-up tables, each against plain Python."""

import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from runlens.llm import jobs, minhash

WORDS = [f"word{k}" for k in range(400)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, size string, shard double"


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts are prose and bad ones shout the same few words; others are null, empty, equal, long or odd."""
    texts = {k: prose(k, 80) + "." if k % 2 else "BUY NOW!!! " * (10 + k % 7) for k in range(600)}
    labels = [(k, k % 2, 0) for k in texts]
    texts |= {600: None, 601: "", 602: texts[1], 603: texts[1], 604: prose(9, 20_000), 605: "é 漢 \x0b🙂", 606: " \n", 607: None}
    sources = ["a", "b", "B", None, "é"]
    rows = [(k, t, "en", sources[min(k % 11, 4)], "x", 1.5) for k, t in texts.items()]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r for r in rows}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, k % 2) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def jumped(key, shards):
    """Jump consistent hashing, one jump at a time."""
    at, ahead = 0, 0
    while ahead < shards:
        at = ahead
        drawn = xxhash.xxh64_intdigest(at.to_bytes(8, "little"), xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42))
        ahead = int((at + 1) * 2**31 / ((drawn >> 33) + 1))
    return at


def test_shards_equal_single_jumps(spark, tables):
    path, rows = tables
    found, slots = jobs.shard_documents(spark, path).collect(), defaultdict(list)
    assert sorted(r.doc_id for r in found) == sorted(rows)
    for r in found:
        data = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert (r.shard, r.grown_shard) == (jumped(r.doc_id, 16), jumped(r.doc_id, 17))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())


def test_exact_copies_equal_grouping_by_text(spark, tables):
    path, rows = tables
    groups = defaultdict(list)
    for k, row in rows.items():
        groups[row[1] or ""].append(k)
    wanted = {(k, max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids}
    found = jobs.mark_exact_copies(spark, path).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == wanted


def test_mix_targets_equal_repeated_sharing(spark, tables):
    path, rows = tables
    sizes, totals = {k: len(WORD.findall(r[1] or "")) for k, r in rows.items()}, defaultdict(int)
    for k, r in rows.items():
        totals[r[3]] += sizes[k]
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(totals.values()) - sum(3 * totals[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3.0 * totals[s] if s in full else left * w / free for s, w in weights.items()}
        if not (over := {s for s in targets if s not in full and targets[s] > 3 * totals[s]}):
            break
        full |= over
    found, taken = jobs.mix_sources(spark, path).collect(), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        source = rows[r.doc_id][3]
        assert (r.size, r.source_size) == (sizes[r.doc_id], totals[source]) and abs(r.target - targets[source]) < 1e-6
        assert r.taken <= 3 * r.size
        taken[source] += r.taken
    largest = {s: max(sizes[k] for k in rows if rows[k][3] == s) for s in totals}
    assert all(abs(taken[s] - targets[s]) <= max(largest[s], 0.03 * targets[s]) for s in totals)
    assert {*jobs.mix_sources(spark, path).collect()} == {*found}


def test_quality_is_right_on_texts_kept_out_of_the_fit(spark, tables):
    path, rows = tables
    found = {r.doc_id: r for r in jobs.rate_quality(spark, path).collect()}
    assert found.keys() == rows.keys()
    for k, r in found.items():
        assert r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    kept_out = [r for k, r in found.items() if r.held_out and k < 600]
    assert len(kept_out) > 80 and all(r.predicted == r.doc_id % 2 for r in kept_out)
    assert found[600].score == found[601].score == found[607].score


def test_tables_without_documents_give_no_rows(spark, no_rows):
    for job in (jobs.shard_documents, jobs.mark_exact_copies, jobs.mix_sources, jobs.rate_quality, jobs.group_near_copies):
        assert job(spark, no_rows).collect() == [], job


@pytest.mark.parametrize(("bases", "copies"), [(3, 50), (1, 260)])
def test_near_copies_equal_comparing_all_pairs(spark, bases, copies):
    """Copies of a few texts with some words changed, so that many pairs overlap by nearly 80 %."""
    pick, texts = random.Random(11), {}
    for base in range(bases):
        words = prose(base, 150 + 90 * base).split()
        for _ in range(copies):
            copy = list(words)
            for place in pick.sample(range(len(copy)), pick.randint(0, 8)):
                copy[place] = f"new{pick.randint(0, 5)}"
            texts[len(texts)] = " ".join(copy)
    texts |= {len(texts): None, len(texts) + 1: "one two", len(texts) + 2: "ONE\ttwo", len(texts) + 3: "two one"}
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[n:n + 4]) for n in range(max(1, len(words) - 3))} if words else set()
    smallest, near = {k: k for k in texts}, 0
    links = []
    for a, b in combinations(texts, 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        near += 76 * union <= 100 * shared < 84 * union
        if union and 100 * shared >= 80 * union:
            links.append((a, b))
    assert near > 300
    while any(smallest[a] != smallest[b] for a, b in links):
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = minhash.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(k, len(sets[k]), c, k == c) for k, c in smallest.items()}
