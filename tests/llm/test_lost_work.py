"""Fault tolerance tests: results must not change when tasks are killed and shuffle output is lost."""

import pytest

import corpus_pipeline
from genestrata.llm import queries
from tests.faults import losing_work
from tests.support import data_folder

QUERIES = (
    queries.substring_dedup,
    queries.simhash_groups,
    queries.source_mix,
    queries.warc_round_trip,
    queries.suffix_array_dedup,
    queries.token_round_trip,
    queries.nearest_neighbors,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.language_id,
    queries.url_verdicts,
    queries.whitened_embeddings,
    queries.centroid_clusters,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_is_unchanged_by_task_failures_and_shuffle_loss(spark, query):
    folder = data_folder("sf0.01")
    expected = query(spark, folder).collect()
    with losing_work(spark) as failures:
        result = query(spark, folder).collect()
    assert failures["tasks"] and expected
    assert sorted(result, key=repr) == sorted(expected, key=repr)
