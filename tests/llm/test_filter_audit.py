"""The filter audit against running every order of the filters document by document."""

import random
import re
from itertools import permutations

from runlens.llm import filter_audit


def fails(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy,
    }


def test_audit_equals_running_every_order(spark):
    pick = random.Random(3)
    words = [f"wörd{k}" for k in range(400)]
    texts = [None, "", "", "A B", "x | y"]
    for _ in range(60):
        some = pick.sample(words, 250) if pick.random() < 0.5 else pick.choices(words[:pick.choice([30, 300])], k=pick.choice([50, 199, 200, 300]))
        texts.append(" ".join(some) + pick.choice(["", " #", " " + "LOUD " * 40]))
    texts += pick.choices(texts, k=40)
    rows = [(k, t, pick.choice(["en", "de", None, ""]), k, "x") for k, t in enumerate(texts)]
    labels = [(k, pick.choice([0, 1, None]), pick.choice([0, 1])) for k in range(0, len(rows), 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int, part string").repartition(4)
    got = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    first = {}
    for k, t, *_ in rows:
        first.setdefault(t or "", k)
    known = {k: (q == 1, t == 1) for k, q, t in labels}
    want = {}
    for part in {lang or "" for _, _, lang, *_ in rows}:
        own = [(fails(t or "", first[t or ""] < k), *known.get(k, (False, False))) for k, t, lang, *_ in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                shapley[name] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(d[0][name] for d in own) - len(gone),
                    sum(d[0][name] and sum(d[0].values()) == 1 for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    assert len(got) == len(want) == 600 * len({p for p, *_ in want})
    assert {(r.part, r.filter_order, r.step): [*r[3:]] for r in got} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a", "en")] * 2 + [(None, "a", "en"), (None, "b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit_filters(documents, labels).collect()}
    assert (rows["EABCD", 1].removed, rows["EABCD", 1].kept, rows["ABCDE", 1].good_lost) == (1, 3, 2)
    assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(documents, labels.limit(0)).count() == 600
