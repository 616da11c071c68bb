import numpy as np

from attriscope.llm.whitening import leading_eigenpairs, whiten_vectors


def test_eigenpairs_equal_a_full_decomposition():
    random = np.random.default_rng(1)
    for spectrum in (np.arange(20.0), [5, 5, 5, 1, 0, 0], [3, 3 - 1e-9, 2], [4], [1e-12, 1e6, 1e3]):
        turn = np.linalg.qr(random.standard_normal((len(spectrum), len(spectrum))))[0]
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_eigenpairs(matrix, 8)
        expected = [v for v in sorted(spectrum, reverse=True) if v > 1e-9 * max(spectrum)][:8]
        assert np.allclose(values, expected, rtol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spectrum))


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    x = random.standard_normal((500, 12)) * np.linspace(0.1, 1, 12)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    # Odd rows: none of them may count.
    rows += [(900, None, 1), (901, [], 1), (902, [None] * 12, 1), (903, [float("nan")] * 12, 1),
             (904, [float("inf")] * 12, 1), (905, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(5)
    found = whiten_vectors(frame).toPandas().sort_values(["component", "vec_id"])

    whole = np.floor(1024 * x).astype(np.int64) + 100_000
    gap = 500 * whole - whole.sum(0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert len(found) == 500 * 8 and set(found["n"]) == {500}
    assert found["identity_error"].max() < 1e-9
    for k in range(1, 9):
        part = found[found["component"] == k]
        expected = (whole - whole.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"], sign * expected, atol=1e-8)
        assert np.allclose(part["explained"], values[-k] / values.sum())
        assert part["deviation"].tolist() == (gap * gap).sum(1).tolist()


def test_vectors_without_variance_give_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whiten_vectors(spark.createDataFrame(rows, schema)).count() == 0
    line = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], schema)).toPandas()
    assert line["component"].tolist() == [1, 1] and sorted(line["whitened"].round(6)) == [-1, 1]
