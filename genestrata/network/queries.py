"""Predefined protein network queries. Each takes a SparkSession and a raw input directory."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from genestrata.expression.baseline import standardize_levels
from genestrata.expression.queries import load_expression
from genestrata.graph import diffusion
from genestrata.graph.betweenness import betweenness
from genestrata.graph.closeness import harmonic_closeness
from genestrata.graph.communities import detect_communities
from genestrata.graph.components import connected_components
from genestrata.graph.cores import core_numbers
from genestrata.graph.distances import find_nearest_seeds
from genestrata.graph.edges import clustering
from genestrata.graph.embedding import embed_nodes
from genestrata.graph.link_prediction import predict_links
from genestrata.graph.model import Graph
from genestrata.network import (
    coexpression,
    connectors,
    edges,
    jobs,
    links,
    measures,
    neighborhoods,
    reports,
    resolution,
    score_model,
)
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import materialize
from genestrata.plans.context import Run
from genestrata.plans.medallion import build_table
from genestrata.session import run_concurrently
from genestrata.settings import QUERY_SETTINGS, Settings
from genestrata.sources.csv_export import read_csv
from genestrata.sources.files import DataDir, read_raw
from genestrata.sources.lake import Lake
from genestrata.sources.schemas import PROTEIN_ID_HITS, PROTEIN_LINKS
from genestrata.studies.effects import EFFECT_COLUMNS, compute_gene_effects
from genestrata.studies.nodes import gene_nodes
from genestrata.studies.queries import load_studies, load_studies_and_panels
from genestrata.studies.silver import GENE_COLUMNS


def _look_up_study_genes(studies: DataFrame, data_dir: DataDir) -> DataFrame:
    hits = read_raw(studies.sparkSession, data_dir, PROTEIN_ID_HITS)
    return resolution.look_up_genes(resolution.unique_genes(studies), hits)


def _load_gene_lookups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return _look_up_study_genes(load_studies(spark, data_dir, GENE_COLUMNS), data_dir)


def _load_best_links(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> DataFrame:
    raw_links = read_raw(spark, data_dir, PROTEIN_LINKS)
    confident = links.confident_links(
        raw_links, settings.taxon, settings.required_score
    )
    return links.best_link_per_pair(confident)


def _load_edges(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> DataFrame:
    return neighborhoods.weighted_edges(
        protein_network_edges(spark, data_dir, settings)
    )


def _load_materialized_edges(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> DataFrame:
    return materialize(_load_edges(spark, data_dir, settings))


def load_graph(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> Graph:
    """Load the confident human protein network, materialized for the graph algorithms."""
    return Graph.from_edges(_load_edges(spark, data_dir, settings))


def _load_panel_proteins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    studies, panels = load_studies_and_panels(spark, data_dir, GENE_COLUMNS)
    genes = resolution.filter_resolved(_look_up_study_genes(studies, data_dir))
    return materialize(neighborhoods.panel_proteins(panels, genes))


def _load_active_proteins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    studies = materialize(load_studies(spark, data_dir, EFFECT_COLUMNS))
    genes = resolution.filter_resolved(_look_up_study_genes(studies, data_dir))
    return materialize(
        neighborhoods.active_proteins(compute_gene_effects(studies), genes)
    )


def _load_concurrently(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings,
    graph: Callable,
    proteins: Callable,
) -> list:
    loaders = partial(graph, spark, data_dir, settings), partial(
        proteins, spark, data_dir
    )
    return run_concurrently(spark, *loaders)


def unique_genes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per studied gene, with a canonical id and its first known symbol."""
    return resolution.unique_genes(load_studies(spark, data_dir, GENE_COLUMNS))


def best_protein_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the lookup table from a gene id or symbol to its best-matching protein."""
    return resolution.best_hits(read_raw(spark, data_dir, PROTEIN_ID_HITS))


def resolved_genes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each studied gene to a protein by id, falling back to its symbol."""
    return resolution.filter_resolved(_load_gene_lookups(spark, data_dir))


def unmapped_genes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the studied genes that match no protein by either id or symbol."""
    return resolution.unmapped(_load_gene_lookups(spark, data_dir))


def gene_resolution_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the genes mapped to proteins by id, mapped by symbol, and left unmapped."""
    return resolution.resolution_counts(_load_gene_lookups(spark, data_dir))


def protein_network_edges(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the confident human protein network, deduplicated to the best record per pair."""
    raw_links = read_raw(spark, data_dir, PROTEIN_LINKS)
    return links.protein_network(raw_links, settings.taxon, settings.required_score)


def studied_subnetwork(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the subgraph induced by the proteins of the studied genes."""
    genes = materialize(resolved_genes(spark, data_dir))
    return edges.filter_resolved_links(
        protein_network_edges(spark, data_dir, settings), genes
    )


def gold_interaction_edges(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Run the jobs up to the gold edge table and return it."""
    return build_table(Run.temporary(spark, data_dir, settings), jobs.EDGES)


def protein_answer_quarantine(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Quarantine corrupt raw responses and count the records in each response."""
    summary = jobs.validate_responses(Run.temporary(spark, data_dir, settings))
    seq_expr = "try_cast(substring_index(file_name, '.', 1) AS bigint) AS answer_seq"
    return summary.selectExpr("kind", seq_expr, "status", "records", "usable_records")


def interaction_edges_with_neighbors(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the gene edges, including those to proteins that no studied gene maps to."""
    genes = materialize(resolved_genes(spark, data_dir))
    return edges.gene_edges_with_neighbors(
        _load_best_links(spark, data_dir, settings), genes
    )


def interaction_edge_counts(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Count the interaction records remaining after each stage of the gold edge pipeline."""
    raw_links = read_raw(spark, data_dir, PROTEIN_LINKS)
    genes = resolved_genes(spark, data_dir)
    return reports.edge_counts(
        raw_links, genes, settings.taxon, settings.required_score
    )


def edge_threshold_sweep(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Report the network's size and evidence at score thresholds from 100 to 900."""
    return reports.threshold_sweep(
        read_raw(spark, data_dir, PROTEIN_LINKS), taxon=settings.taxon
    )


def gold_csv_export(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Export gold nodes and sorted edges as CSV, then read the edges back with row numbers."""
    studies, panels = load_studies_and_panels(spark, data_dir)
    studies = materialize(studies)
    genes = materialize(
        resolution.filter_resolved(_look_up_study_genes(studies, data_dir))
    )
    gene_edges = edges.gene_edges(_load_best_links(spark, data_dir, settings), genes)
    lake = Lake.temporary(spark)
    jobs.write_exports(lake, gene_nodes(studies, panels), gene_edges)
    return read_csv(
        spark, lake.path(jobs.EDGE_EXPORT), gene_edges.schema, row_number="row_no"
    )


def network_gene_table(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return one row of attributes per panel gene, for use in a network viewer."""
    studies, panels = load_studies_and_panels(spark, data_dir, EFFECT_COLUMNS)
    studies = materialize(studies)
    gene_lookups = materialize(_look_up_study_genes(studies, data_dir))
    network = protein_network_edges(spark, data_dir, settings)
    return reports.build_gene_summary(studies, panels, gene_lookups, network)


def edge_coexpression(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the baseline expression correlation between the two genes of each interaction."""
    return coexpression.edge_coexpression(
        protein_network_edges(spark, data_dir, settings),
        standardize_levels(load_expression(spark, data_dir)),
        read_raw(spark, data_dir, PROTEIN_ID_HITS),
    )


def edge_score_model(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Predict combined scores from evidence scores for a 20% holdout set of edges."""
    return score_model.evaluate(protein_network_edges(spark, data_dir, settings))


def unscored_link_estimates(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Impute a combined score for each valid record whose score cannot be parsed."""
    raw_links = read_raw(spark, data_dir, PROTEIN_LINKS)
    return score_model.estimate_missing_scores(raw_links, settings.taxon)


def panel_connectivity(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compare each panel's internal edge count with the count expected from protein degrees."""
    inputs = _load_concurrently(
        spark, data_dir, settings, _load_materialized_edges, _load_panel_proteins
    )
    return neighborhoods.panel_connectivity(*inputs)


def panel_neighbor_candidates(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return, per panel, the 20 non-member proteins that interact with the most members."""
    inputs = _load_concurrently(
        spark, data_dir, settings, _load_materialized_edges, _load_panel_proteins
    )
    return neighborhoods.neighbor_candidates(*inputs)


def study_active_modules(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Find each study's connected components of interacting proteins whose genes are regulated."""
    inputs = _load_concurrently(
        spark, data_dir, settings, _load_materialized_edges, _load_active_proteins
    )
    return neighborhoods.active_modules(*inputs)


def panel_network_propagation(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Score each protein by a random walk with restart, seeded with the panel proteins."""
    inputs = _load_concurrently(
        spark, data_dir, settings, load_graph, _load_panel_proteins
    )
    return diffusion.random_walk_with_restart(*inputs).toDF(
        "string_id", "in_panel", "heat"
    )


def panel_hop_distance(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the hop distance from each protein to its nearest panel protein."""
    inputs = _load_concurrently(
        spark, data_dir, settings, load_graph, _load_panel_proteins
    )
    return find_nearest_seeds(*inputs).toDF(
        "string_id", "hops", "nearest_panel_protein"
    )


def panel_connecting_subnetwork(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Connect the panel proteins with an approximate Steiner forest of confident interactions."""
    inputs = _load_concurrently(
        spark, data_dir, settings, protein_network_edges, _load_panel_proteins
    )
    return connectors.connecting_subnetwork(*inputs)


def protein_degree_clustering(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute each protein's degree, strength, triangle count and local clustering coefficient."""
    return clustering(_load_edges(spark, data_dir, settings)).withColumnRenamed(
        "name", "string_id"
    )


def network_components(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Label each protein with its connected component."""
    components = connected_components(load_graph(spark, data_dir, settings)).drop(
        "degree_sum"
    )
    return components.toDF("string_id", "component_id", "component_size")


def network_communities(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Assign each protein to a densely connected community, a candidate functional module."""
    communities = detect_communities(load_graph(spark, data_dir, settings)).drop(
        "degree_sum"
    )
    return communities.toDF("string_id", "community_id", "community_size")


def network_pagerank(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Each protein's importance in the score-weighted network."""
    graph = load_graph(spark, data_dir, settings)
    return diffusion.pagerank(graph).withColumnRenamed("name", "string_id")


def network_core_numbers(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute each protein's core number in the network's k-core decomposition."""
    graph = load_graph(spark, data_dir, settings)
    return core_numbers(graph).withColumnRenamed("name", "string_id")


def network_analysis_run(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = QUERY_SETTINGS,
    stricter_scores: Sequence[int] = (700, 900),
) -> DataFrame:
    """Write and return per-protein metrics at the required score and each stricter threshold."""
    base_run = Run.temporary(spark, data_dir)
    min_score = settings.required_score
    thresholds = {max(score, min_score) for score in (min_score, *stricter_scores)}
    runs = (
        replace(base_run, settings=replace(settings, required_score=score))
        for score in thresholds
    )
    return stack(
        run_concurrently(
            spark, *(partial(measures.analyze_network, run) for run in runs)
        )
    )


def approx_harmonic_closeness(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Estimate each protein's harmonic closeness centrality."""
    graph = load_graph(spark, data_dir, settings)
    return harmonic_closeness(graph).withColumnRenamed("name", "string_id")


def approx_betweenness(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Estimate betweenness centrality, the fraction of shortest paths through each protein."""
    graph = load_graph(spark, data_dir, settings)
    return betweenness(graph).withColumnRenamed("name", "string_id")


def interaction_link_prediction(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Predict each protein's ten most likely unrecorded interaction partners.

    Edges whose ``link_seq`` is divisible by 10 are held out, so the model can be evaluated by
    the fraction of them that appear in the predictions.
    """
    train_edges = protein_network_edges(spark, data_dir, settings).filter(
        "link_seq % 10 != 0"
    )
    predictions = predict_links(
        Graph.from_edges(neighborhoods.weighted_edges(train_edges))
    )
    return predictions.toDF("string_id", "candidate_rank", "candidate_id", "link_score")


def protein_embeddings(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Embed proteins as 64-dimensional unit vectors; nearby proteins have a high dot product."""
    graph = load_graph(spark, data_dir, settings)
    return embed_nodes(graph).withColumnRenamed("name", "string_id")
