"""Document quality classifier using boosted trees over language-agnostic text statistics."""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from genestrata.llm import rows, tasks
from genestrata.llm.boosting import BoostingConfig, Forest
from genestrata.operators.scratch import materialize

MAX_EXAMPLES = 50_000

_PROSE_PUNCTUATION = ".,;:'\"()-!?"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;",
    "exclamations": b"!?",
    "symbols": bytes(
        set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION.encode())
    ),
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
_WORD_AND_LINE_STATISTICS = (
    "words",
    "word_length",
    "longest_word",
    "distinct_words",
    "vocabulary_growth",
    "top_word",
    "stutter",
    "words_per_line",
    "repeated_lines",
    "repeated_line_bytes",
    "closed_lines",
)
STATISTICS = (
    "bytes",
    "entropy",
    "top_byte",
    *_BYTE_CLASSES,
    *_WORD_AND_LINE_STATISTICS,
)


def _compute_word_and_line_statistics(body: bytes) -> tuple[float, ...]:
    words = body.split()
    if not words:
        return (0.0,) * len(_WORD_AND_LINE_STATISTICS)
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, body.splitlines()) if line]
    distinct_lines = set(lines)
    return (
        len(words),
        len(body) / len(words),
        max(map(len, word_counts)),
        len(word_counts) / len(words),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(words) / len(lines),
        1 - len(distinct_lines) / len(lines),
        1 - sum(map(len, distinct_lines)) / sum(map(len, lines)),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
    )


def statistics(bodies: list[bytes]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full text. Most features are byte or word ratios."""
    byte_counts = np.zeros((len(bodies), 256))
    for row, body in zip(byte_counts, bodies):
        row[:] = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
    sizes = byte_counts.sum(axis=1)
    byte_ratios = byte_counts / np.maximum(sizes, 1)[:, None]
    entropy = -(byte_ratios * np.log2(np.where(byte_ratios > 0, byte_ratios, 1))).sum(
        axis=1
    )
    class_ratios = [
        byte_ratios[:, sorted(members)].sum(axis=1)
        for members in _BYTE_CLASSES.values()
    ]
    word_line_stats = np.array(
        [_compute_word_and_line_statistics(body) for body in bodies]
    )
    word_line_stats = word_line_stats.reshape(
        len(bodies), len(_WORD_AND_LINE_STATISTICS)
    )
    return np.column_stack(
        [sizes, entropy, byte_ratios.max(axis=1), *class_ratios, word_line_stats]
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    features = pa.array(
        list(statistics(batch["body"].to_pylist())), pa.list_(pa.float64())
    )
    return batch.drop_columns("body").append_column("statistics", features)


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is labelled high quality, using only its text.

    Null text is scored as an empty string, and long texts are never truncated. Rows with a null
    or duplicate ``doc_id`` are scored like any other. Empty input produces empty output.
    """

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> "QualityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id, quality``).

        At most ``max_examples`` documents are sampled, by a hash of their id. Other label values
        and null ids are ignored, and multiple labels for one document are averaged. With no
        training examples, every text scores 0.5.
        """
        corpus = rows.documents(docs)
        sample_hash = xxhash64(lit(boosting.seed), "doc_id")
        sampled_labels = (
            rows.project_with_row(labels, doc_id="long", quality="double")
            .filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(corpus.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_hash, "doc_id")
            .limit(max_examples)
        )
        labelled_docs = corpus.join(broadcast(materialize(sampled_labels)), "doc_id")
        features_df = tasks.map_batches(
            labelled_docs.select("key.*", "label", "body"),
            _compute_batch_statistics,
            "doc_id long, text_hash long, label double, statistics array<double>",
        )
        examples = (
            features_df.orderBy(sample_hash, "text_hash").limit(max_examples).toArrow()
        )
        feature_matrix = (
            pc.list_flatten(examples["statistics"])
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(Forest.fit(feature_matrix, examples["label"].to_numpy(), boosting))

    def _score(self, corpus: DataFrame) -> Column:
        tasks.ship_library(corpus.sparkSession)

        @arrow_udf("double")
        def quality(bodies: pa.Array) -> pa.Array:
            return pa.array(self.forest.probabilities(statistics(bodies.to_pylist())))

        return quality("body")

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every row. Extra columns are ignored."""
        corpus = rows.documents(docs)
        return corpus.select("doc_id", self._score(corpus).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, keeping all columns. Does not shuffle."""
        corpus = rows.documents(docs)
        return rows.restore_columns(
            corpus.filter(self._score(corpus) >= threshold), docs
        )
