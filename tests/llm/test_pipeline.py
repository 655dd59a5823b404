"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from genestrata.llm.files import LISTING_DIR, read_listing
from genestrata.llm.token_files import (
    ORDER_SUBDIR,
    read_training_order,
    read_token_files,
)
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, random_text, read_table_rows
from tests.support import data_folder, create_df, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _run_and_capture_stage_inputs(
    spark, monkeypatch, folder: str, token_folder: str
) -> tuple[list[list], list]:
    """Run the pipeline and return each stage's input rows along with the final result."""
    inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir, **options):
            inputs.append([tuple(row) for row in docs.collect()])
            return stage(spark, docs, sf_dir, **options)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs, corpus_pipeline.run(spark, folder, token_folder).collect()


def test_each_stage_consumes_previous_stage_output(
    spark, monkeypatch, data_dir, tmp_path
):
    inputs, report = _run_and_capture_stage_inputs(
        spark, monkeypatch, data_dir, str(tmp_path)
    )
    raw, filtered, deduped, decontaminated, mixed = inputs
    assert set(raw) > set(filtered) > set(deduped) > set(decontaminated) > set(mixed)

    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    filtered_ids = {row[0] for row in filtered}
    assert sum(
        (doc_id in filtered_ids) == label for doc_id, label in labels
    ) > 0.97 * len(labels)
    components = brute_force.simhash_components([row[:2] for row in filtered])
    assert sorted(row[0] for row in deduped) == sorted(
        {component_id for *_, component_id in components}
    )
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    contamination = brute_force.compute_contamination(
        [row[:2] for row in deduped], items, 10
    )
    assert sorted(row[0] for row in decontaminated) == sorted(
        row[0] for row in contamination if not row[2]
    )
    copy_counts = Counter(row[0] for row in mixed)
    assert 1 < max(copy_counts.values()) <= 3
    assert Counter(row.doc_id for row in report) == copy_counts

    paths = [
        (str(path),)
        for path in tmp_path.iterdir()
        if path.name not in (LISTING_DIR, ORDER_SUBDIR)
    ]
    for files in (
        create_df(spark, paths, "path string"),
        read_listing(spark, str(tmp_path)),
    ):
        assert read_token_files(files).count() == len(mixed)
    order = collect_rows(read_training_order(spark, str(tmp_path)))
    assert [row[0] for row in order] == list(range(len(mixed)))
    assert sorted(row[1:] for row in order) == sorted(row[:3] for row in report)
    assert sum(a[1] == b[1] for a, b in zip(order, order[1:])) < len(order) / 50


def test_cli_checkpoints_every_stage_for_reuse_on_rerun(spark, tmp_path, capsys):
    folders = [data_folder("sf0.001"), str(tmp_path)]
    corpus_pipeline.main(folders)
    completed_stages = corpus_pipeline.run_resumable(spark, *folders)
    assert list(completed_stages) == [name for name, _ in corpus_pipeline.STAGES]
    assert all(stage.is_reused for stage in completed_stages.values())
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: done, {stage.rows.count()} rows in {stage.folder}"
        for name, stage in completed_stages.items()
    ]
    *_, mix_stage, write_stage = completed_stages.values()
    tokens = read_token_files(
        read_listing(spark, f"{write_stage.folder}/{corpus_pipeline.TOKENS}")
    )
    assert (
        collect_rows(tokens, "doc_id") == collect_rows(mix_stage.rows, "doc_id") != []
    )


def test_stages_handle_edge_cases_and_empty_input(spark):
    folder = data_folder("sf0.001")
    edge_case_rows = [
        (None, None, None, None, None),
        (1000, "", "en", "a", 0),
        (1001, random_text(1, 50), "en", "a", 1),
        (1001, random_text(1, 50), "en", "a", 1),
        (1002, random_text(2, 20_000), None, None, 1),
    ]
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for rows in (edge_case_rows, []):
        docs = create_corpus_df(spark, rows, SCHEMA)
        for _, stage in filter_stages:
            output_df = stage(spark, docs, folder)
            output_rows = {tuple(row[:5]) for row in output_df.collect()}
            assert output_df.columns == docs.columns
            assert output_rows <= set(rows) and bool(output_rows) == bool(rows)
        assert collect_rows(final_stage(spark, docs, folder), "doc_id") == collect_rows(
            docs, "doc_id"
        )
