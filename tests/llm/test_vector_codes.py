"""Vector codes against a plain version without blocks, boxes or short lists."""

import math

import numpy as np
import pytest

from noiselab.llm import vector_codes


def _plain_version(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    values = np.array([v for _, v in kept], np.int64)
    own = values.reshape(len(values), parts, -1)
    books = own[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((own.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2)

    for _ in range(rounds):
        chosen, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (chosen[p] == e).any():
                    members = own[chosen[p] == e, p]
                    books[p, e] = members.sum(0) // len(members)
    chosen, distances = nearest()
    return [(i, bytes(c.tolist()), int(d)) for (i, _), c, d in zip(kept, chosen.T, distances.sum(0))], books


@pytest.mark.parametrize("width, parts, entries", [(64, 16, 64), (12, 2, 5), (8, 8, 256), (140, 2, 3)])
def test_codes_equal_those_of_the_plain_version(spark, monkeypatch, width, parts, entries):
    monkeypatch.setattr(vector_codes, "GROUP_ROWS", 300)
    rnd = np.random.default_rng(width)
    vectors = rnd.standard_normal((900, width)).astype(np.float32) * rnd.choice([0.01, 1, 30], (900, 1))
    vectors[100:400] = vectors[100]
    vectors[500:510] = np.round(vectors[500:510])
    rows = [(i * 3, v.astype(np.float32).tolist(), ("a", None)[i % 2]) for i, v in enumerate(vectors)]
    rows += [(1, None, "a"), (2, [float("nan")] * width, "a"), (4, [None] * width, "a"), (5, [float("-inf")] * width, "a"), (6, rows[9][1], "b")]
    table = spark.createDataFrame([(*r, "c", [1]) for r in rows], "vec_id long, embedding array<float>, label string, code string, row array<int>")
    coded, books = vector_codes.compress(table.repartition(4), parts, entries)
    expected, expected_books = _plain_version(rows, parts, entries, 2)
    np.testing.assert_array_equal(books, expected_books)
    found = coded.collect()
    assert coded.columns == ["vec_id", "label", "row", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found) == sorted(expected)
    labels = {(i, label) for i, _, label in rows}
    assert all((r.vec_id, r.label) in labels and r.row == [1] for r in found)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(5, [1.5, -0.001], 1), (3, [0.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compress(table, parts=2)
    assert {(r.vec_id, bytes(r.code), r.error) for r in coded.collect()} == {(3, b"\x00\x00", 0), (5, b"\x01\x01", 0)}
    assert books.tolist() == [[[0], [384]], [[512], [-1]]]
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table, parts=3)


def test_hilbert_order_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(np.arange(256), np.arange(256)), -1).reshape(-1, 2)
    walk = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
