"""Language identification by cross-parsing.

A text is greedily parsed into the longest phrases found in a language's training sample. Each
phrase is encoded as an offset into the sample and a length, so the phrase count estimates the cross
entropy between text and language (Ziv and Merhav, 1993). The predicted language is the one with
the shortest code length.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from genestrata import filesystem
from genestrata.llm import rows, tasks
from genestrata.llm.files import PendingFile, memory_map_file
from genestrata.llm.suffix_automaton import CrossParser
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize, scratch_folder
from genestrata.operators.selection import top_per_group

UNDETERMINED = "und"

_LENGTH_BITS = 8
# This byte never occurs in valid UTF-8, so a phrase cannot span two training texts.
_TEXT_SEPARATOR = b"\xff"
# Languages with small samples share a file, up to either limit, and are parsed together.
_MAX_LANGUAGES_PER_FILE = 128
_MAX_TEXT_BYTES_PER_FILE = 2**18
_MAX_FILES_IN_MEMORY = 8
_MAX_CODE_LENGTHS_IN_MEMORY = 2**22
_ASCII_NON_LETTERS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings, which are the only limit on the size of the training data.

    Attributes:
        documents: The number of distinct texts sampled per language, by hash. Each text is used
            in full and adds about 40 bytes to the automaton per byte of text.
    """

    documents: int = 512
    seed: int = 0


def normalize_text(text: str) -> bytes:
    """Lowercase, trim and UTF-8 encode the text, collapsing runs of ASCII non-letters to a space."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def _sample_texts(labelled_df: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Sample training texts for each language and return ``lang, draw, body``."""
    examples_df = rows.project_with_row(
        labelled_df, text="string", lang="string"
    ).select("lang", xxhash64(lit(sampling.seed), "text").alias("lot"), "text")
    valid_df = examples_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashes_df = materialize(valid_df.select("lang", "lot").distinct())
    counts_df = materialize(hashes_df.groupBy("lang").count())
    # Downsample the hashes first, so that a task only has to rank a few rows per language.
    candidates_df = hashes_df.join(counts_df, "lang").filter(
        pmod("lot", "count") < 2 * sampling.documents
    )
    sampled_df = materialize(
        top_per_group(candidates_df, ["lang"], ["lot"], sampling.documents, "draw")
    )
    body = col("text").cast("binary").alias("body")
    return (
        examples_df.join(sampled_df, ["lang", "lot"])
        .select("lang", "draw", body)
        .distinct()
    )


def _group_samples_by_file(batches: tasks.Batches) -> Iterator[dict[str, bytes]]:
    """Yield one mapping from language to concatenated training text per model file."""
    records = (row for batch in batches for row in batch.to_pylist())
    samples = {}
    for language, language_rows in groupby(records, itemgetter("lang")):
        texts = (
            normalize_text(row["body"].decode(errors="replace"))
            for row in language_rows
        )
        samples[language] = _TEXT_SEPARATOR.join(texts)
        if (
            len(samples) == _MAX_LANGUAGES_PER_FILE
            or sum(map(len, samples.values())) >= _MAX_TEXT_BYTES_PER_FILE
        ):
            yield samples
            samples = {}
    if samples:
        yield samples


def _write_model_files(batches: tasks.Batches, folder: str) -> tasks.Batches:
    for samples in _group_samples_by_file(batches):
        file = PendingFile(folder)
        for array in CrossParser.of(list(samples.values())):
            np.save(file, array)
        paths = [file.publish("automata", ".npy")] * len(samples)
        sizes = list(map(len, samples.values()))
        yield pa.record_batch({"lang": list(samples), "size": sizes, "path": paths})


def _read_next_array(file: pa.NativeFile) -> np.ndarray:
    """Read the next array from the file, as a zero-copy alternative to ``np.load``."""
    np.lib.format.read_magic(file)
    shape, _, dtype = np.lib.format.read_array_header_1_0(file)
    values = np.frombuffer(file.read_buffer(math.prod(shape) * dtype.itemsize), dtype)
    return np.require(values, requirements="A").reshape(shape)


@lru_cache(_MAX_FILES_IN_MEMORY)
def _load_parser(path: str) -> CrossParser:
    with memory_map_file(path) as file:
        return CrossParser(*(_read_next_array(file) for _ in CrossParser._fields))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model holding the sorted languages and the cost in bits of a phrase in each.

    The automata are kept on shared storage, and ``files`` maps each path to its language indices.
    Tasks load the files one at a time, so the full model never has to fit in a broadcast variable
    or in a task's memory.
    """

    languages: tuple[str, ...]
    phrase_bits: tuple[float, ...]
    files: dict[str, list[int]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sampling: SamplingConfig = SamplingConfig(),
        folder: str | None = None,
    ) -> "LanguageModel":
        """Train on the ``text, lang`` rows that have a non-null language and at least one letter.

        Without a ``folder``, the model files are temporary and last until the application ends.
        """
        spark, files = labelled_df.sparkSession, {}
        train_partition = partial(
            _write_model_files,
            folder=filesystem.qualify(spark, folder or scratch_folder(spark)),
        )
        with tasks.job_scope(spark):
            sampled_df = _sample_texts(labelled_df, sampling).repartition(
                shuffle_partition_count(spark), "lang"
            )
            sorted_df = sampled_df.sortWithinPartitions("lang", "draw")
            manifest = tasks.map_partitions(
                sorted_df, train_partition, "lang string, size long, path string"
            )
            manifest = manifest.toArrow().sort_by("lang").to_pydict()
        for language_index, path in enumerate(manifest["path"]):
            files.setdefault(path, []).append(language_index)
        phrase_bits = (math.log2(size) + _LENGTH_BITS for size in manifest["size"])
        return cls(tuple(manifest["lang"]), tuple(phrase_bits), files)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column).

        The texts must already have been passed through ``normalize_text``.
        """
        phrase_counts = np.zeros((len(texts), len(self.languages)))
        for path, language_indices in self.files.items():
            phrase_counts[:, language_indices] = (
                _load_parser(path).phrase_counts(texts).T
            )
        return phrase_counts * self.phrase_bits

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text, returning ``doc_id, lang_pred, score, entropy``.

        ``entropy`` is the bits per byte in the predicted language, and ``score`` is its likelihood
        normalized over all languages. Ties go to the first language in code point order. Texts
        that are null or have no letters get ``und``, a score of 0 and a null entropy, as do all
        texts if the model has no languages. Texts are never truncated. Rows with a null or
        duplicate ``doc_id`` are processed normally. Other columns are ignored, and empty input
        produces empty output.
        """
        return tasks.map_partitions(
            rows.documents(docs).select("doc_id", "body"),
            partial(_predict_languages, model=self),
            "doc_id long, lang_pred string, score double, entropy double",
        )


def _predict_languages(batches: tasks.Batches, model: LanguageModel) -> tasks.Batches:
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in tasks.slice_batches(batches, "body", 2**23):
        texts = [body.decode(errors="replace") for body in batch["body"].to_pylist()]
        is_scorable = np.array([any(map(str.isalpha, text)) for text in texts]) & (
            len(labels) > 1
        )
        predictions = np.full(len(texts), len(labels) - 1)
        score, entropy = np.zeros((2, len(texts)))
        chunk_size = max(1, _MAX_CODE_LENGTHS_IN_MEMORY // len(labels))
        for row_indices in map(list, batched(np.flatnonzero(is_scorable), chunk_size)):
            normalized_texts = [normalize_text(texts[i]) for i in row_indices]
            bits = model.code_lengths(normalized_texts)
            min_bits = bits.min(axis=1)
            predictions[row_indices] = bits.argmin(axis=1)
            # Phrases are far from independent, so each phrase saved counts as one bit of evidence.
            log_likelihood_ratios = (min_bits[:, None] - bits) / np.mean(
                model.phrase_bits
            )
            score[row_indices] = 1 / np.exp2(log_likelihood_ratios).sum(axis=1)
            entropy[row_indices] = min_bits / [len(text) for text in normalized_texts]
        columns = [
            batch["doc_id"],
            labels.take(predictions),
            score,
            pa.array(entropy, mask=~is_scorable),
        ]
        yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "entropy"])
