"""Axes equal those of a dense eigenvalue routine, and whitened vectors have unit covariance."""

import math

import numpy as np

from farebox.llm.whitening import eigenvalues_below, fit_whitening, leading_axes, whiten, whitened_embeddings, whole_number_vectors

SCHEMA = "vec_id long, embedding array<float>, x string, deviation int"


def test_counts_and_axes_of_given_spectra():
    rng = np.random.default_rng(5)
    spectra = [
        np.arange(1, 21.0), np.r_[np.zeros(10), 3, 3, 3, 8, 8 + 1e-9], np.r_[1e-20, 1e-9, 1.0], np.ones(6), np.zeros(4), [2.0],
        np.geomspace(1, 1e12, 64),
    ]
    for spectrum in spectra:
        turn, _ = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in (0.5, 2.5, 3.5, 7.0, 1e5):
            assert eigenvalues_below(matrix, shift) == np.sum(np.array(spectrum) < shift)
        values, axes = leading_axes(matrix)
        expected = [v for v in sorted(spectrum, reverse=True) if v > 1e-12 * sum(spectrum)][:8]
        assert np.allclose(values, expected, rtol=1e-12, atol=1e-14 * max(spectrum))
        assert np.abs(axes.T @ axes - np.eye(len(values))).max(initial=0) < 1e-12
        assert np.abs(matrix @ axes - axes * values).max(initial=0) <= 1e-12 * max(spectrum)
    assert eigenvalues_below(np.array([[0.0, 1], [1, 0]]), 0) == 1


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)], SCHEMA)


def test_every_usable_vector_is_whitened(spark, tmp_path):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((400, 12)) * np.arange(1, 13) / 5 + 3).astype(np.float32)
    odd = [None, [], [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11, [1.0] * 5]
    df = vectors(spark, [*good.tolist(), good[0].tolist(), *odd])
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(1024 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(rows) == 8 * n and {r.n for r in rows} == {n}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 9):
        own = sorted((r for r in rows if r.component == k), key=lambda r: r.vec_id)
        assert [r.deviation for r in own] == [int(((n * v - sums) ** 2).sum()) for v in x]
        expected = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        found = np.array([r.whitened for r in own])
        assert np.abs(found * np.sign(found @ expected) - expected).max() < 1e-9
        assert abs(own[0].explained - values[-k] / values.sum()) < 1e-12
    assert max(r.identity_error for r in rows) < 1e-9


def test_large_distances_are_exact_or_null(spark):
    df = whole_number_vectors(vectors(spark, [[1e6, 0.0], [-1e6, 1.0], [5.0, 2.0]]))
    fit = fit_whitening(df)
    assert [r.deviation for r in whiten(df, fit).sort("vec_id").collect()][2] == sum(
        (3 * x - s) ** 2 for x, s in zip((105_120, 102_048), (305_120, 303_072))
    )


def test_nothing_varies_or_no_vectors(spark, tmp_path):
    vectors(spark, [[1.0, 2.0]] * 3).write.parquet(f"{tmp_path}/a/embeddings.parquet")
    vectors(spark, []).write.parquet(f"{tmp_path}/b/embeddings.parquet")
    for name in "ab":
        found = whitened_embeddings(spark, f"{tmp_path}/{name}")
        assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]
