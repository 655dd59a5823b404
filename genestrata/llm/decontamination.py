"""Detect benchmark contamination in training documents using a ``PhraseIndex``."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from genestrata.llm import rows, tasks
from genestrata.llm.phrase_index import PhraseIndex, word_count, tokenize
from genestrata.operators.scratch import materialize, scratch_folder


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id, words`` for each sliding window. A shorter item forms a single window."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = rows.project_with_row(benchmark, item_id="string", text="string")
    items = items.select("item_id", tokenize(col("text")).alias("all_words"))
    starts = sequence(lit(1), greatest(size("all_words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("all_words", start, window_words))
    non_empty_items = materialize(items).filter(size("all_words") > 0)
    return non_empty_items.select("item_id", explode(windows).alias("words"))


def _match_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: PhraseIndex | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the matches for the deduplicated windows and a ``phrase_id, item_id`` mapping."""
    windows = _extract_windows(benchmark, window_words)
    phrases = windows.select("words").distinct()
    phrases = materialize(
        phrases.withColumn("phrase_id", monotonically_increasing_id())
    )
    index = index or PhraseIndex.build(
        docs, scratch_folder(docs.sparkSession, "postings")
    )
    phrase_items = (
        windows.join(phrases, "words").select("phrase_id", "item_id").distinct()
    )
    return materialize(index.search(phrases, slop)), materialize(phrase_items)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Return distinct benchmark window matches as ``doc_id, item_id, start, stop`` (word offsets).

    See ``measure_contamination`` for the arguments.
    """

    def find_matches() -> DataFrame:
        matches, phrase_items = _match_windows(
            docs, benchmark, window_words, slop, index
        )
        item_matches = matches.join(phrase_items, "phrase_id")
        return item_matches.select("key.doc_id", "item_id", "start", "stop").distinct()

    return tasks.run_job(docs.sparkSession, find_matches)


def _aggregate_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: PhraseIndex | None,
) -> DataFrame:
    """Return ``key, n_hit, item_ids`` for each document with at least one match."""
    matches, phrase_items = _match_windows(docs, benchmark, window_words, slop, index)
    preceding = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding)), lit(0)
    )
    hit_counts = (
        matches.withColumn("added", newly_covered)
        .groupBy("key")
        .agg(F.sum("added").alias("n_hit"))
    )
    matched_items = (
        matches.select("key", "phrase_id")
        .join(phrase_items, "phrase_id")
        .select("key", "item_id")
        .distinct()
        .groupBy("key")
        .agg(sort_array(collect_list("item_id")).alias("item_ids"))
    )
    return hit_counts.join(matched_items, "key")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Measure each document's overlap with word windows from ``benchmark`` (``item_id, text``).

    An item shorter than ``window_words`` words forms a single window. A positive ``slop`` also
    matches windows whose words are displaced by up to that much. Pass a prebuilt ``index`` of
    ``docs`` to reuse it across benchmarks. Returns one row per input row: ``doc_id, n_words``,
    ``n_hit`` (words covered by matches) and the matching ``item_ids``, sorted as strings.

    Null and empty texts have no words in either input, and long texts are never truncated. Rows
    with a null or duplicate ``doc_id`` are each evaluated on their own text. An item with a null id
    counts towards ``n_hit`` but is omitted from ``item_ids``. Other columns are ignored. An empty
    benchmark matches nothing, and empty ``docs`` produces no rows.
    """
    compute_hits = partial(_aggregate_hits, docs, benchmark, window_words, slop, index)
    word_counts = rows.documents(docs).select(
        "key", word_count(col("text")).alias("n_words")
    )
    return word_counts.join(
        tasks.run_job(docs.sparkSession, compute_hits), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        rows.coalesce_to_empty_array("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Return the rows with no ``measure_contamination`` hits, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _match_windows(docs, benchmark, window_words, slop, index)[0]
            .select("key")
            .distinct()
        )

    contaminated_keys = tasks.run_job(docs.sparkSession, find_contaminated_keys)
    return rows.restore_columns(
        rows.documents(docs).join(contaminated_keys, "key", "left_anti"), docs
    )
