"""Compare expression sketches, PCA, clustering and nearest neighbors with brute-force NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from genestrata.expression import clusters, neighbors, pca, queries, sql
from genestrata.operators.scratch import materialize
from tests.support import run_sql

ACCESSION = "experiment_accession"


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Generate four experiments: patterned genes, pure noise, identical genes and a tiny matrix."""
    rng = np.random.default_rng(11)
    patterns = rng.normal(size=(6, 9))
    matrices = {
        "patterned": patterns[rng.integers(6, size=700)]
        + 0.4 * rng.normal(size=(700, 9)),
        "noise": rng.normal(size=(400, 7)),
        "copies": np.tile(np.arange(6.0), (300, 1)),
        "tiny": rng.normal(size=(5, 8)),
    }
    rows = [
        (
            name,
            f"g{gene}",
            f"t{tissue}",
            value,
            (value - row.mean()) / row.std(ddof=1),
            True,
        )
        for name, matrix in matrices.items()
        for gene, row in enumerate(matrix + 10)
        for tissue, value in enumerate(row)
    ]
    rows += [
        ("noise", "incomplete", f"t{tissue}", 99.0, 1.0, False) for tissue in range(3)
    ]
    columns = [
        ACCESSION,
        "gene_id",
        "comparison_label",
        "log_value",
        "z_score",
        "is_complete",
    ]
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def score_table(spark, scores):
    return materialize(spark.createDataFrame(scores))


@pytest.fixture(scope="module")
def shared_scores(data_dir) -> pd.DataFrame:
    return run_sql(sql.EXPRESSION_ZSCORES, data_dir).to_pandas()


def build_expression_matrices(
    scores: pd.DataFrame, value_col: str, min_genes: int
) -> dict[str, pd.DataFrame]:
    """Return a gene-by-tissue matrix per experiment with at least ``min_genes`` complete genes."""
    pivoted = {
        name: rows.pivot(index="gene_id", columns="comparison_label", values=value_col)
        for name, rows in scores[scores["is_complete"]].groupby(ACCESSION)
    }
    return {
        name: matrix for name, matrix in pivoted.items() if len(matrix) >= min_genes
    }


def check_axes(result: pd.DataFrame, scores: pd.DataFrame) -> None:
    expected = build_expression_matrices(scores, "log_value", 10)
    assert set(result[ACCESSION]) == set(expected)
    for name, actual in result.groupby(ACCESSION):
        covariance = expected[name].cov().to_numpy()
        axes = actual.pivot(
            index="comparison_label", columns="component", values="loading"
        ).values
        variances = np.linalg.eigvalsh(covariance)[::-1][:3]
        assert np.allclose(
            actual.groupby("component")["variance"].first(), variances, atol=1e-9
        )
        assert np.allclose(covariance @ axes, axes * variances, atol=1e-9)
        assert np.allclose(axes.T @ axes, np.eye(3))
        variance_ratios = actual["variance"] / (covariance.trace() or np.nan)
        assert np.allclose(actual["variance_share"], variance_ratios, equal_nan=True)


def check_clusters(result: pd.DataFrame, scores: pd.DataFrame) -> None:
    expected = build_expression_matrices(scores, "z_score", 40)
    assert set(result[ACCESSION]) == set(expected)
    for name, actual in result.groupby(ACCESSION):
        profiles = expected[name]
        assert sorted(actual["gene_id"]) == sorted(profiles.index)
        assert actual["cluster_id"].nunique() <= 8
        for cluster_id, members in actual.groupby("cluster_id"):
            points = profiles.loc[members["gene_id"]]
            assert cluster_id == members["gene_id"].min()
            assert np.allclose(
                members["distance"], np.linalg.norm(points - points.mean(), axis=1)
            )
        total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        assert (actual["distance"] ** 2).sum() <= 0.7 * total_sum_of_squares + 1e-9


def check_neighbors(result: pd.DataFrame, scores: pd.DataFrame) -> None:
    expected = {
        name: m
        for name, m in build_expression_matrices(scores, "log_value", 6).items()
        if m.shape[1] >= 6
    }
    assert set(result[ACCESSION]) == set(expected)
    assert not result.duplicated([ACCESSION, "gene_id", "neighbor_gene_id"]).any()
    for name, actual in result.groupby(ACCESSION):
        ids, correlations = expected[name].index, np.corrcoef(expected[name])
        np.fill_diagonal(correlations, -np.inf)
        gene_idx, neighbor_idx = (
            ids.get_indexer(actual[col]) for col in ("gene_id", "neighbor_gene_id")
        )
        assert np.bincount(gene_idx).tolist() == [5] * len(ids)
        assert np.allclose(
            actual["correlation"], correlations[gene_idx, neighbor_idx], atol=1e-9
        )
        fifth_highest = np.sort(correlations, axis=1)[:, -5]
        assert (actual["correlation"] >= fifth_highest[gene_idx] - 1e-9).mean() >= 0.9


def test_pca_is_exact_when_experiments_exceed_block_size(score_table, scores):
    check_axes(
        pca.compute_principal_components(score_table, block_rows=40).toPandas(), scores
    )


def test_clusters_are_compact_and_deterministic_when_experiments_exceed_block_size(
    score_table, scores
):
    first, second = (
        clusters.cluster_genes(df, block_rows=256)
        .orderBy(ACCESSION, "gene_id")
        .toPandas()
        for df in (score_table, score_table.repartition(5, "comparison_label"))
    )
    check_clusters(first, scores)
    assert first["cluster_id"].equals(second["cluster_id"])


def test_finds_neighbors_when_experiments_exceed_block_size(score_table, scores):
    neighbors_df = neighbors.find_coexpression_neighbors(score_table, block_rows=128)
    check_neighbors(neighbors_df.toPandas(), scores)


def test_finds_neighbors_in_large_noisy_experiment(spark):
    rng = np.random.default_rng(3)
    levels = rng.normal(size=(40, 100))[rng.integers(40, size=4500)]
    levels += 3 * rng.normal(size=levels.shape)
    levels = pd.DataFrame(levels).rename(index=str, columns=str)
    z_scores = levels.sub(levels.mean(axis=1), axis=0).div(levels.std(axis=1), axis=0)
    noisy_scores = pd.DataFrame(
        {"log_value": levels.stack(), "z_score": z_scores.stack()}
    )
    noisy_scores = noisy_scores.rename_axis(
        ["gene_id", "comparison_label"]
    ).reset_index()
    noisy_scores = noisy_scores.assign(experiment_accession="noisy", is_complete=True)
    neighbors_df = neighbors.find_coexpression_neighbors(
        spark.createDataFrame(pa.table(noisy_scores))
    )
    check_neighbors(neighbors_df.toPandas(), noisy_scores)


def test_pca_on_shared_tables(spark, data_dir, shared_scores):
    check_axes(queries.expression_pca(spark, data_dir).toPandas(), shared_scores)


def test_clusters_on_shared_tables(spark, data_dir, shared_scores):
    check_clusters(
        queries.expression_gene_clusters(spark, data_dir).toPandas(), shared_scores
    )


def test_neighbors_on_shared_tables(spark, data_dir, shared_scores):
    neighbors_df = queries.approx_coexpression_neighbors(spark, data_dir)
    check_neighbors(neighbors_df.toPandas(), shared_scores)


@pytest.fixture(params=["example_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_have_rank_error_within_half_a_percent(spark, folder):
    cells = run_sql(sql.SILVER_EXPRESSION, folder).to_pandas()
    finite_values = cells.set_index(ACCESSION)["expression_value_numeric"].loc[
        np.isfinite
    ]
    groups = {"": finite_values, **dict(list(finite_values.groupby(ACCESSION)))}
    estimates = queries.approx_expression_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(groups)
    for accession, percentile, count, estimate in estimates:
        values = groups[accession].to_numpy()
        quantile = percentile / 100
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_approx_distinct_gene_counts_are_within_five_percent(spark, folder):
    cells = run_sql(sql.SILVER_EXPRESSION, folder).to_pandas()
    cells = cells.fillna({"experiment_type": "unknown"})
    groups = {("all", ""): cells}
    for level, column in (("experiment", ACCESSION), ("type", "experiment_type")):
        groups |= {(level, name): rows for name, rows in cells.groupby(column)}
    estimates = queries.approx_distinct_genes(spark, folder).collect()
    assert len(estimates) == len(groups)
    for level, name, count, estimate in estimates:
        assert count == len(groups[level, name])
        assert estimate == pytest.approx(
            groups[level, name]["gene_id"].nunique(), rel=0.05
        )
