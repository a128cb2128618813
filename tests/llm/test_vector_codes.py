"""Vector codes against a plain loop over all entries, on small made-up vectors."""

import random

import numpy as np
import pytest

from runlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error double"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of ``{id: integers}`` by trying every entry for every part."""
    ids = sorted(rows)
    width = len(rows[ids[0]]) // parts
    cut = {k: [rows[k][p * width:(p + 1) * width] for p in range(parts)] for k in ids}
    books = [[list(cut[k][p]) for k in ids[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for k in ids:
            for p in range(parts):
                members[p][nearest(cut[k][p], p)[1]].append(cut[k][p])
        for p in range(parts):
            for n, some in enumerate(members[p]):
                if some:
                    books[p][n] = [sum(x) // len(some) for x in zip(*some)]
    found = {k: [nearest(cut[k][p], p) for p in range(parts)] for k in ids}
    return {k: ([n for _, n in f], sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize(("count", "entries"), [(300, 8), (5, 8)])
def test_codes_equal_a_plain_search(spark, count, entries):
    pick = random.Random(count)
    rows = [(k * 3, [pick.choice([-0.5, 0.0, 0.25, pick.gauss(0, 1)]) for _ in range(12)], k % 3, "old", 0.5) for k in range(count)]
    rows[4] = (*rows[4][:1], rows[2][1], *rows[4][2:])  # equal vectors
    odd = [(1, None, 0, "", 0.0), (2, [None] * 12, 0, "", 0.0), (4, [float("nan")] * 12, 0, "", 0.0), (5, [float("-inf")] * 12, None, "", 0.0)]
    coded, books = vector_codes.compress_vectors(
        spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts=4, entries=entries, rounds=2)
    integers = {k: [int(np.floor(256 * float(np.float32(x)))) for x in v] for k, v, *_ in rows}
    want, want_books = plain_codes(integers, 4, entries, 2)
    got = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    assert got == want and books.entries.tolist() == want_books
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    back = books.decode(np.array([got[k][0] for k in sorted(got)]))
    assert [int(((b - integers[k]) ** 2).sum()) for k, b in zip(sorted(got), back)] == [got[k][1] for k in sorted(got)]


def test_repeated_ids_and_empty_tables(spark):
    rows = [(7, [1.0, 2.0], None, "", 0.0)] * 3 + [(None, [1.0, 2.5], 1, "", 0.0)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=64, rounds=1)
    assert coded.count() == 4 and {r.error for r in coded.collect()} == {0}
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books is None and coded.columns == ["vec_id", "label", "codes", "error"]


def test_vectors_that_cannot_be_coded_exactly_are_refused(spark):
    for vectors in ([[1.0, 2.0], [1.0]], [[1.0, 3e9]]):
        rows = [(k, v, 0, "", 0.0) for k, v in enumerate(vectors)]
        with pytest.raises(Exception, match="components|Components"):
            vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)[0].collect()
