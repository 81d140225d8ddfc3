"""Test contour integration and whitening against a dense eigensolver."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from meetmill.llm import feast
from meetmill.llm.queries import whitened_embeddings
from meetmill.llm.whitening import MAX_DIMENSIONS, fit_whitening, identity_error, whiten
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [float("nan")] * 3,
    [0.0, float("-inf")] * 20,
]
SPECTRA = {
    "evenly spaced": np.arange(1.0, 81),
    "falling fast": 0.5 ** np.arange(25),
    "all equal": np.full(40, 3.0),
    "ties and near ties": np.array([9, 5, 5, 5, 5 - 1e-9, 5 - 1e-6, 2, 2, 1]),
    "low rank": np.array([7e12, 3e12, *[0] * 20]),
    "one dimension": np.array([1e-20]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(3).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return basis * eigenvalues @ basis.T


@pytest.mark.parametrize("wanted", [4, 100])
@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_finds_all_leading_eigenpairs(spark, spectrum, wanted):
    matrix = make_matrix_with_spectrum(spectrum)
    eigenvalues, eigenvectors = feast.compute_leading_eigenpairs(spark, matrix, wanted)
    tolerance = 1e-12 * spectrum.max()
    assert eigenvalues == pytest.approx(
        np.sort(spectrum[spectrum > 0])[::-1][:wanted], rel=0, abs=tolerance
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < tolerance
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-6


def test_inertia_counts_match_dense_solver():
    for matrix in (
        make_matrix_with_spectrum(SPECTRA["evenly spaced"]),
        np.diag([4.0, 4, 0, 1]),
        np.ones((5, 5)),
    ):
        counter, eigenvalues = feast.EigenvalueCounter(matrix), np.linalg.eigvalsh(
            matrix
        )
        assert all(
            counter.above(shift) == (eigenvalues > shift).sum()
            for shift in np.arange(-0.5, 82)
        )


def test_interval_eigenpair_count_mismatch_raises():
    with pytest.raises(ArithmeticError):
        feast.compute_interval_eigenpairs(
            np.diag([0.9, 0.8, 0.7, 0.1]),
            feast.Interval(0.5, 1.0, pairs=3, block_width=2),
        )


def test_whitening_matches_dense_solver_with_large_mean(spark):
    rng = np.random.default_rng(4)
    points = 1e7 + rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6))
    points = np.vstack([points, points[:50]])
    df = table(
        spark, enumerate([*points.tolist(), *INVALID_VECTORS]), VECTOR_SCHEMA
    ).repartition(5)
    df = df.withColumns(dict.fromkeys(["whitened", "vector"], lit("mine")))
    model = fit_whitening(df, 3)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :2:-1
    ]
    actual = [row["whitened"] for row in whiten(df, model).orderBy("vec_id").collect()]
    assert actual[len(points) :] == [None] * len(INVALID_VECTORS)
    whitened = np.array(actual[: len(points)])
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-6
    )
    assert (
        model.explained == pytest.approx(eigenvalues[:2:-1] / eigenvalues.sum())
        and identity_error(df, model) < 1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        (INVALID_VECTORS, [None] * 4),
        ([[], []], [[], []]),
        ([[1.0, 2.0]] * 3, [[]] * 3),
        ([[0.0, 4.0], [0.0], [], [0.0, 4.0]], [[1.0], [-1.0], [-1.0], [1.0]]),
    ],
    ids=["no rows", "nothing usable", "no dimensions", "no variance", "short vectors"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    result = (
        whiten(df, fit_whitening(df, 4))
        .orderBy("vec_id")
        .selectExpr("transform(whitened, x -> round(x, 9))")
    )
    assert [row[0] for row in result.collect()] == expected


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(PythonException, match="dimensions"):
        fit_whitening(
            table(spark, [(1, [1.0] * (MAX_DIMENSIONS + 1))], VECTOR_SCHEMA), 1
        )


def test_whitened_embeddings_fits_on_distinct_quantized_vectors(
    spark, data_dir, tmp_path
):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    embeddings += [embeddings[0]] * 300 + [[-0.0] * 64, [0.0] * 64]
    table(spark, enumerate(embeddings + INVALID_VECTORS), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    quantized = np.floor(256 * np.array(embeddings)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]

    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(quantized), 4)
        for name in actual.column_names
    }
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-9)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_whitened_embeddings_handles_empty_table(spark, tmp_path):
    table(spark, [], VECTOR_SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
