"""Writing a corpus as Huffman-coded token ids, and reading it back.

Texts are sorted and tokenized once into uncompressed shards. Token counts from all shards are
aggregated into one corpus-wide Huffman code, and each shard is then encoded as a ``token_format``
file. After tokenization, only the shard listing passes through Spark, and the driver collects only
one count per token id.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, make_valid_utf8, shiftright

from genestrata import filesystem
from genestrata.llm import rows, tasks, token_format
from genestrata.llm.files import PendingFile, open_file, read_listing
from genestrata.llm.huffman import CanonicalCode, compute_code_lengths
from genestrata.llm.tokenizing import TextEncoder
from genestrata.operators import ordered
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize, scratch_folder

FILE_TEXT_BYTES = 24 * 2**20
ORDER_SUBDIR = "_order"

# A shard id is the partition id followed by this many bits for the index within the partition.
_SHARD_BITS = 32


def _write_shards(
    batches: tasks.Batches, encoder: Broadcast, folder: str, text_bytes: int
) -> tasks.Batches:
    partition_id = TaskContext.get().partitionId()
    for shard_index, batch in enumerate(
        tasks.slice_batches(batches, "text", text_bytes)
    ):
        shard = pa.table(
            {"doc_id": batch["doc_id"], "ids": encoder.value.encode(batch["text"])}
        )
        sink = pa.BufferOutputStream()
        file = PendingFile(folder)
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_table(shard)
        file.write(sink.getvalue())
        ids = pc.list_flatten(shard["ids"])
        distinct_ids, counts = pc.value_counts(ids).flatten()
        yield pa.record_batch(
            {
                "shard": [partition_id << _SHARD_BITS | shard_index],
                "path": [file.publish(f"{partition_id}-{shard_index}", ".arrow")],
                "n_tokens": [len(ids)],
                "ids": [distinct_ids.to_numpy().astype(np.int32)],
                "counts": [counts.to_numpy()],
            }
        )


def _count_token_ids(batches: tasks.Batches, id_count: int) -> tasks.Batches:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["ids"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _build_corpus_code(
    shards_df: DataFrame, id_count: int, max_code_bits: int
) -> CanonicalCode:
    count_ids = partial(_count_token_ids, id_count=id_count)
    partial_counts_df = tasks.map_partitions(
        shards_df.select("ids", "counts"), count_ids, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return CanonicalCode(compute_code_lengths(counts, max_code_bits))


def _shard_offsets(shards_df: DataFrame) -> DataFrame:
    """Return each shard's ``path`` and ``start``, the token count of all preceding shards."""
    spans_df = shards_df.withColumn(ordered.SPAN, shiftright("shard", _SHARD_BITS + 8))
    running_sums_df = ordered.with_running_sums(spans_df, [], "shard", ["n_tokens"])
    return running_sums_df.selectExpr("path", "n_tokens_so_far - n_tokens AS start")


def _encode_shards(
    batches: tasks.Batches, code: Broadcast, folder: str, block_ids: int
) -> tasks.Batches:
    for shard_info in (row for batch in batches for row in batch.to_pylist()):
        with open_file(shard_info["path"]) as source:
            shard = pa.ipc.open_stream(source).read_next_batch()
        doc_lengths = shard["ids"].value_lengths().to_numpy()
        ids = shard["ids"].flatten().to_numpy()
        doc_ids = shard["doc_id"]
        start = shard_info["start"]
        file = PendingFile(folder)
        for section in token_format.encode_file(
            doc_ids, doc_lengths, ids, start, code.value, block_ids
        ):
            file.write(section)
        path = file.publish(f"{start:020}", token_format.SUFFIX)
        stats = {
            "start": start,
            "n_docs": len(doc_lengths),
            "n_tokens": len(ids),
            "bytes": file.size,
        }
        yield pa.RecordBatch.from_pylist([{"path": path, **stats}])


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 1024,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Returns the persisted listing
    ``path, start, n_docs, n_tokens, bytes``, where ``start`` is the token count of all preceding
    files. Later applications can load it with ``files.read_listing``.

    A null or empty text is encoded as just ``end_id``. Texts are never truncated or split across
    files, and invalid UTF-8 bytes are replaced with U+FFFD. Rows with a duplicate ``doc_id`` are
    all written, ordered by text hash, and null ids sort last. Other columns are ignored. Empty
    input produces no token files.
    """
    spark = docs_df.sparkSession
    sc = docs_df.sparkSession.sparkContext
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    sort_keys = asc_nulls_last("doc_id"), "text_hash"

    def write_files() -> DataFrame:
        texts_df = (
            rows.documents(docs_df)
            .select("key.*", "text")
            .repartitionByRange(shuffle_partition_count(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", make_valid_utf8("text").alias("text"))
        )
        tokenize = partial(
            _write_shards,
            encoder=sc.broadcast(encoder),
            folder=scratch_folder(spark, "shards"),
            text_bytes=file_text_bytes,
        )
        schema = (
            "shard long, path string, n_tokens long, ids array<int>, counts array<long>"
        )
        shards_df = materialize(tasks.map_partitions(texts_df, tokenize, schema))
        encode = partial(
            _encode_shards,
            code=sc.broadcast(
                _build_corpus_code(shards_df, encoder.id_count, max_code_bits)
            ),
            folder=filesystem.qualify(spark, folder),
            block_ids=block_ids,
        )
        schema = "path string, start long, n_docs long, n_tokens long, bytes long"
        return tasks.map_partitions(
            _shard_offsets(shards_df).repartition(shuffle_partition_count(spark)),
            encode,
            schema,
        )

    return tasks.run_write_job(spark, folder, write_files)


def _read_documents(batches: tasks.Batches, packed: bool) -> tasks.Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as source:
            file = token_format.TokenFile(source)
            ids = file.read(0, file.token_count).astype("<u4", copy=False)
        if packed:
            ids_column = tasks.split_bytes(ids, ids.itemsize * file.bounds)
        else:
            ids_column = pa.ListArray.from_arrays(
                pa.array(file.bounds, pa.int32()), ids.view("<i4")
            )
        columns = [
            file.doc_ids,
            file.start + file.bounds[:-1],
            np.diff(file.bounds),
            ids_column,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(listing_df: DataFrame, packed: bool = False) -> DataFrame:
    """Read the files in the ``path`` column as documents: ``doc_id, start, n_tokens, ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    paths_df = listing_df.select("path").repartition(
        shuffle_partition_count(listing_df.sparkSession)
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return tasks.map_partitions(
        paths_df, partial(_read_documents, packed=packed), schema
    )


def write_training_order(
    order_df: DataFrame, written_docs_df: DataFrame, folder: str
) -> None:
    """Write the training order alongside the token files in ``folder``.

    ``order_df`` is the output of ``mixing.compute_training_order``, and ``written_docs_df`` holds
    the documents' stored ``doc_id, start, n_tokens``. The join key is each document's position in
    the files, because ``doc_id`` may not be unique.
    """

    def build_order() -> DataFrame:
        file_sort_keys = [asc_nulls_last("key.doc_id"), "key.text_hash", "turn"]
        positions_df = ordered.with_global_row_number(
            order_df, file_sort_keys, "place"
        ).select("place", "turn")
        joined_df = positions_df.join(
            ordered.with_global_row_number(written_docs_df, ["start"], "place"), "place"
        )
        return joined_df.select("turn", "doc_id", "start", "n_tokens").orderBy("turn")

    tasks.run_write_job(
        order_df.sparkSession, filesystem.join(folder, ORDER_SUBDIR), build_order
    )


def read_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training order of the files in ``folder`` as ``turn, doc_id, start, n_tokens``."""
    return read_listing(spark, filesystem.join(folder, ORDER_SUBDIR))
