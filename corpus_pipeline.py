"""Pipeline that converts raw documents into token files for training.

Each stage takes the session, the previous stage's output documents, and the data directory, which
also holds the ``labels`` and ``benchmark`` tables. All stages but the last return documents and
preserve every input column, whatever its name. Texts are never truncated, and empty input produces
empty output.

To run it as a job: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from genestrata import build_session, filesystem
from genestrata.llm import (
    decontamination,
    mixing,
    queries,
    simhash,
    stages,
    token_files,
)
from genestrata.llm.tables import read_table, table_path
from genestrata.llm.tasks import run_job
from genestrata.operators.scratch import scratch_folder

INPUT_TABLES = ("documents", "labels", "benchmark")
TOKENS = "tokens"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as an empty string. Rows with a null or duplicate id are scored
    independently, and the threshold is inclusive. If no document has a label, all are kept.
    """
    model = queries.load_quality_model(spark, docs, sf_dir)
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster.

    Null and blank texts form one cluster, as do exact duplicate rows. Null ids sort last, and ties
    are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a passage from the benchmark.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, queries.BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id.

    Null and blank texts contain no words, so they are dropped. A null source is treated like any
    other source, and rows with a null or duplicate id are counted individually.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    return mixing.resample_documents(docs, weights, queries.MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return a ``doc_id, start, n_tokens, ids_crc32`` report on them.

    Documents are stored in id order. The training order, which preserves the source weights over
    any contiguous range, is stored alongside them for ``token_files.read_training_order``.

    A null or empty text produces only the end-of-document token. Rows with duplicate ids are all
    written, ordered by a hash of their text, and null ids sort last.
    """
    folder = folder or scratch_folder(spark, TOKENS)
    report = run_job(spark, partial(queries.token_report, docs, folder))
    token_files.write_training_order(
        mixing.compute_training_order(docs, queries.MIX), report, folder
    )
    return report


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Without a ``token_folder``, the token files are temporary and last until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, write_stage = (stage for _, stage in STAGES)
    write_stage = partial(
        write_stage, folder=token_folder or scratch_folder(spark, TOKENS)
    )
    for stage in (*filter_stages, write_stage):
        docs = run_job(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, stages.StageResult]:
    """Like ``run``, but checkpoint each stage under ``folder`` and return results by stage name.

    A rerun skips completed stages unless an input table or a setting has changed. The token files
    are written to the ``tokens`` subdirectory of the last stage's directory.
    """

    def make_filter_step(
        stage: Callable[[SparkSession, DataFrame, str], DataFrame],
    ) -> stages.Step:
        return lambda docs, _: stage(spark, docs, sf_dir)

    def write_step(docs: DataFrame, stage_dir: str) -> DataFrame:
        return write_stage(
            spark, docs, sf_dir, folder=filesystem.join(stage_dir, TOKENS)
        )

    *filter_stages, (write_stage_name, write_stage) = STAGES
    steps = [
        *((name, make_filter_step(stage)) for name, stage in filter_stages),
        (write_stage_name, write_step),
    ]
    input_paths = [table_path(spark, sf_dir, name) for name in INPUT_TABLES]
    fingerprint = stages.fingerprint_inputs(spark, input_paths, queries.SETTINGS)
    return stages.run_stages(
        read_table(spark, sf_dir, "documents"), steps, folder, fingerprint
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token files for training."
    )
    parser.add_argument(
        "data_dir", help=f"the folder of the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output_dir", help="a folder that all executors share")
    args = parser.parse_args(argv)
    for name, result in run_resumable(
        build_session(), args.data_dir, args.output_dir
    ).items():
        status = "reused" if result.is_reused else "done"
        print(f"{name}: {status}, {result.rows.count()} rows in {result.folder}")


if __name__ == "__main__":
    main()
