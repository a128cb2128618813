"""The corpus operators on small made-up rows, against plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import (
    bpe, components, exact_dedup, line_dedup, minhash, mixing, quality, sharding, top_k, toxicity, warc,
)

WORDS = [f"word{k}" for k in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Null, empty, long, equal and nearly equal texts, repeated rows, and columns named like results."""
    base = prose(1, 200)
    near = base.replace(" " + base.split()[100] + " ", " changed ", 1)
    texts = [None, "", base, base, near, prose(2, 200), "one two", prose(3, 30_000), "\n \n", prose(2, 200) + "\n" + base]
    rows = [(k, t, "en", f"s{k % 3}" if k else None, 0, "x", 1.5) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, lang string, source string, size int, ids string, kept double")


def test_shards_have_gapless_slots_and_move_only_into_a_new_shard(spark, documents):
    rows = sharding.shard_documents(documents.union(spark.range(3000).select(
        F.col("id") + 100, F.lit("x"), F.lit("en"), F.lit("s"), F.lit(0), F.lit("x"), F.lit(1.5))), 16).collect()
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert len(rows) == 3011 and all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert {r.doc_id: r.text_crc32 for r in rows}[6] == zlib.crc32(b"one two")
    assert sharding.shard_documents(documents.limit(0), 16).count() == 0


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.lit("same")])
def test_exact_copies_are_told_apart_even_if_all_hashes_collide(documents, content_hash):
    rows = exact_dedup.mark_copies(documents, keep="largest", content_hash=content_hash).collect()
    groups = {(r.text_sha256, r.keep_id, r.group_size) for r in rows}
    assert len(rows) == 11 and len(groups) == 8 == sum(r.kept for r in rows)
    assert (hashlib.sha256(b"").hexdigest(), 1, 2) in groups


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    docs = spark.createDataFrame(
        [(k, prose(k, 5 + k % 40), None if k % 10 == 9 else "ab"[k % 10 > 6]) for k in range(600)], "doc_id long, text string, source string")
    rows = mixing.copies_per_document(docs).collect()
    assert max(r.copies for r in rows) <= 3
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) < 0.03 * own[0].target
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, coder = tokenizers.Tokenizer.from_file(path), bpe.coder(open(path, encoding="utf-8").read())
    pick = random.Random(5)
    odd = ["".join(pick.choices([*"aabe  \n\t.,'s-=012é漢🙂\u00a0", "<|endoftext|>", "'re", " the"], k=pick.randint(0, 40))) for _ in range(3000)]
    odd += ["a" * 5000, "=" * 333, "ab" * 900, " " * 99]
    packed = coder.encode(odd)
    assert packed == [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(odd, add_special_tokens=False)]
    assert [*map(coder.decode, packed)] == odd
    at_once = bpe.encode_documents(documents, path, decoded_column="text").select("doc_id", "text").distinct()
    back = bpe.decode_documents(bpe.encode_documents(documents, path), path).select("doc_id", "text").distinct().collect()
    assert {*at_once.collect()} == {*back}
    assert {r.doc_id: r.text for r in back} == {r.doc_id: r.text or "" for r in documents.collect()}


def test_near_copies_equal_brute_force(documents):
    rows = minhash.near_duplicates(documents, words=4).collect()
    found = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert len(rows) == 11 and found[4] == found[3] == (2, False) and found[2] == (2, True)
    assert all(found[k] == (k, True) for k in (0, 1, 5, 6, 7, 8, 9))
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


def test_near_copies_without_ids_are_compared(spark):
    texts = [prose(k, 200) for k in (1, 2, 3)]
    rows = [(5, texts[0]), (None, texts[0] + " end"), (None, texts[1]), (None, texts[1] + " end"), (None, texts[2]), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id or 0, r.kept) for r in found) == [(0, False), (0, True), (0, True), (0, True), (5, False), (5, True)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_only_later_copies_of_long_runs_go(spark):
    long_run = "\n".join([prose(1, 30), "", prose(2, 25), "short end"])
    texts = {1: f"start\n{long_run}\nfirst", 2: f"other\n{long_run}\nsecond", 3: f"{prose(9, 20)}\nshort end", 4: f"{prose(9, 20)}\nx", 5: None, 6: long_run}
    rows = line_dedup.drop_repeated_runs(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == texts | {2: "other\nsecond", 6: ""}
    assert {r.doc_id: r.removed_lines for r in rows}[2] == 4


def test_repeated_runs_may_begin_and_end_inside_a_line(spark):
    run, half = prose(1, 54), prose(2, 30)
    texts = {1: f"{prose(3, 9)} {run} one", 2: f"  two {run.replace(' ', chr(10), 1)}  three four", 3: f"five\n{half}\n\n{half} {run}", 4: half}
    rows = line_dedup.drop_repeated_runs(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == texts | {2: "  two\nthree four", 3: f"five\n{half}\n\n{half}"}


def test_repeated_runs_go_as_far_as_any_earlier_copy(spark):
    run = prose(1, 60)
    texts = {1: f"{run}\nends here", 2: f"{run}\ngoes on like this", 3: f"{run}\ngoes on like this\nlast"}
    rows = line_dedup.drop_repeated_runs(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == texts | {2: "goes on like this", 3: "last"}


def test_repeated_runs_equal_brute_force(spark):
    pick, parts = random.Random(4), [prose(k, 9) for k in range(12)]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 12))).replace(" ", "\n", pick.randint(0, 3)) for _ in range(60)]
    seen, wanted = set(), {}
    for k, text in enumerate(texts):
        words, gone = text.split(), set()
        for start in range(len(words) - 19):
            run = tuple(words[start:start + 20])
            gone |= {*range(start, start + 20)} if run in seen else set()
            seen.add(run)
        wanted[k] = [w for n, w in enumerate(words) if n not in gone]
    rows = line_dedup.drop_repeated_runs(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), run_words=20).collect()
    assert {r.doc_id: r.text.split() for r in rows} == wanted


@pytest.mark.parametrize("shard_rows", [top_k.SHARD_ROWS, 60])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    data = np.random.default_rng(3).normal(size=(700, 8)).round(1)
    data[100:400] = data[100]
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    table = spark.createDataFrame([*rows, (1000, None), (1020, [1.0, None]), (1040, [float("nan")])], "vec_id long, embedding array<float>")
    whole = np.floor(64 * data.astype(np.float32).astype(float)).astype(int)
    wanted = set()
    for q in range(0, 700, 20):
        best = sorted((-int(whole[q] @ whole[k]), k) for k in range(700) if k != q)[:20]
        wanted |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in top_k.top_k(table, "id % 20 = 0").collect()} == wanted
    assert top_k.top_k(table.limit(0), "id % 20 = 0").count() == 0


def test_trees_learn_and_score_new_rows():
    rows = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 3] > 0)).astype(float)
    scores = quality.BoostedTrees().fit(rows[:3000], labels[:3000]).score(rows[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.95
    assert len(quality.text_statistics("")) == len(quality.text_statistics("A b\nc!")) == len(quality.STATISTICS)


def test_chain_marginals_equal_enumeration():
    evidence, starts = np.array([0.5, -1.0, 2.0, 0.3, -0.4]), np.array([True, False, False, True, False])
    first, moves = np.array([0.8, 0.2]), np.array([[0.9, 0.1], [0.3, 0.7]])
    total, toxic = 0.0, np.zeros(5)
    for k in range(32):
        states = [k >> n & 1 for n in range(5)]
        weight = np.exp(evidence @ states)
        for n, state in enumerate(states):
            weight *= first[state] if starts[n] else moves[states[n - 1], state]
        total, toxic = total + weight, toxic + weight * np.array(states)
    assert np.allclose(toxic_chance := toxicity.chain_marginals(evidence, starts, first, moves), toxic / total), toxic_chance


def test_toxic_documents_and_words_are_found(spark):
    """The insults are made up for the test."""
    insult = ["grobnik", "grobnar", "flurpo"]
    texts = [prose(k, 60) + (f" {insult[k % 3]} {insult[k % 2]} {prose(k + 5000, 1)}" if k % 4 == 0 else "") for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_field(docs, labels)).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id < 400 and r.doc_id % 4 == 0) for r in rows)
    row = next(r for r in rows if r.doc_id == 300)
    assert {row.text[s.start:s.end] for s in row.toxic_spans} == {insult[0]}


def test_archives_of_both_versions_convert_with_revisits(spark, tmp_path):
    folder = tmp_path / "arc"
    folder.mkdir()
    payload = "<p>" + "é" * 100 + "\n\n</p>"
    for version, more in ((1, ""), (2, "200 - - 0 a.arc ")):
        block = f"{version} 0 maker\nURL fields\n"
        data = f"filedesc://a.arc 0.0.0.0 20010101000000 text/plain {len(block)}\n{block}".encode()
        for k, body in enumerate((payload, "short", "")):
            content = f"HTTP/1.1 200 OK\r\nX-Name: {version}{k}\r\n\r\n{body}".encode()
            data += f"\nhttp://a b/{k} 10.0.0.1 200{version}0102030405 text/html {more}{len(content)}\n".encode() + content
        (folder / f"{version}.arc").write_bytes(data + b"\n")
    warc.write_warc(warc.to_warc(warc.read_arc(spark, str(folder))), str(tmp_path / "warc"))
    records = warc.read_warc(spark, str(tmp_path / "warc"))
    assert {r[0] for r in records.select(F.col("headers")["WARC-Date"]).collect()} == {"2001-01-02T03:04:05Z", "2002-01-02T03:04:05Z"}
    rows = {r.http_head[-2:]: r for r in warc.payload_index(records).collect()}
    assert len(rows) == 6 and {k for k, r in rows.items() if r.record_type == "revisit"} == {"20"}
    assert rows["20"].response_head.endswith("10") and rows["20"].payload_bytes == len(payload.encode())
    assert rows["20"].payload_digest == hashlib.sha256(payload.encode()).hexdigest()


def test_payload_digests_show_changed_payloads(spark):
    """The records are made up, and their payload was changed after its digest was noted."""
    noted = {"WARC-Payload-Digest": "sha256:" + hashlib.sha256(b"whole").hexdigest()}
    rows = [({"WARC-Record-ID": "a", "WARC-Type": "response"} | noted, "HTTP/1.1 200 OK", bytearray(b"who")),
            ({"WARC-Record-ID": "b", "WARC-Type": "revisit", "WARC-Refers-To": "a"} | noted, "HTTP/1.1 200 OK", bytearray())]
    found = warc.payload_index(spark.createDataFrame(rows, warc.RECORD)).collect()
    assert [r.payload_digest for r in found] == [hashlib.sha256(b"who").hexdigest()] * 2


def test_words_of_a_copied_toxic_text_do_not_seem_toxic():
    clean = [prose(k, 60) for k in range(100, 400)]
    # made-up insults stand in varied texts; one of these texts was copied many times
    copied = " ".join(f"plain{k}" for k in range(60)) + " zounderkite"
    toxic = [prose(k, 60) + " zounderkite gobermouch" for k in range(400, 460)] + [copied + f" {k}" for k in range(40)]
    labels = np.array([0.0] * len(clean) + [1.0] * len(toxic))
    order = np.random.default_rng(1).permutation(len(labels))
    texts = [*clean, *toxic]
    field = toxicity.ToxicField().fit([texts[k] for k in order], labels[order], np.ones(len(labels)))
    assert len(toxicity.first_copies(toxic)) == 61
    scores, _ = field.score([prose(900, 40) + " " + " ".join(f"plain{k}" for k in range(20)), prose(901, 60) + " zounderkite"])
    assert scores[0] < 0.5 < scores[1]
