"""Whitening against numpy on small random vectors, and the eigensolver on hard spectra."""

import numpy as np
import pytest

from skyroutes.llm.eigen import eigenvalues_above, leading_eigenvectors
from skyroutes.llm.whitening import Centre, whiten

SPECTRA = {"flat": np.linspace(1, 1.2, 40), "wide": np.logspace(-9, 6, 40), "one large": np.r_[1e6, np.linspace(1, 2, 39)],
           "equal": np.ones(40), "equal groups": np.r_[np.full(25, 5.0), np.ones(15)], "low rank": np.r_[1.0, 2, 3, np.zeros(37)],
           "one": np.array([3.0])}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenvectors_of_hard_spectra(name):
    values = np.sort(SPECTRA[name])[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenvectors(matrix, 12)
    want = values[values > 0][:12]
    assert np.allclose(found, want, rtol=1e-9, atol=1e-13 * values[0])
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-12)
    assert np.linalg.norm(matrix @ axes - axes * found) < 1e-10 * values[0]
    assert eigenvalues_above(matrix, values[0] * 1.01) == 0 and eigenvalues_above(matrix, -1.0) == len(values)


def test_whitened_components_equal_numpy(spark):
    random = np.random.default_rng(2)
    values = random.integers(-300, 300, (500, 6)) @ random.integers(-2, 3, (6, 6)) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)] + [(7, values[7].tolist(), "clash")]
    table = spark.createDataFrame([*rows, (900, [1, 2], "clash"), (901, [], "clash")],
                                  "vec_id long, vector array<long>, whitened string").repartition(5)
    got = whiten(table, 4).toPandas()
    given = np.array([v for _, v, _ in rows])
    total = given.sum(0)
    spread = np.cov(given.T, bias=True)
    eigenvalues, axes = np.linalg.eigh(spread)
    assert len(got) == 4 * len(rows) and set(got.n) == {len(rows)} and got.identity_error.max() < 1e-9
    for k, part in got.groupby("component"):
        want = (given - given.mean(0)) @ axes[:, -k] / np.sqrt(eigenvalues[-k])
        part = part.drop_duplicates("vec_id").sort_values("vec_id")
        sign = np.sign(part.whitened.iloc[0] * want[0])
        assert np.allclose(part.whitened, sign * want[:-1], atol=1e-8)
        assert np.allclose(part.explained, eigenvalues[-k] / np.trace(spread), rtol=1e-9)
        exact = [sum((len(rows) * int(x) - int(s)) ** 2 for x, s in zip(v, total)) for v in given[:-1]]
        assert part.deviation.tolist() == exact


def test_equal_and_missing_vectors_give_no_components(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whiten(table, 3).count() == 0 and whiten(table.limit(0), 3).count() == 0


def test_deviations_beyond_64_bits_are_null():
    centre = Centre(3_000_000_000, (3_000_000_000 * 7 + 1, 0))
    near, far = np.array([[7, 0]]), np.array([[10, 0]])
    assert centre.deviations(np.vstack([near, far])) == [1, None]
