"""Impute the fold changes that a study did not report using low-rank matrix factorization."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    pandas_udf,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from genestrata.functions.vectors import dot
from genestrata.operators.blocks import runs_on_executors
from genestrata.operators.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_measured,
)

BLOCK_EFFECTS = 2**20

# Minimum number of effects that justifies a separate task.
_LEAST_BLOCK_EFFECTS = 2**15

# Dtypes of a block's packed arrays. Study and gene are indices into the block's id lists.
_PACKED = {"study": np.int32, "gene": np.int32, "change": np.float64}


@runs_on_executors
def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's effects into a single row with dictionary-encoded ids."""
    if not (batches := list(batches)):
        return
    sort_keys = [("geneid", "ascending"), ("series_id", "ascending")]
    rows = pa.Table.from_batches(batches).sort_by(sort_keys)
    block = {"block": [rows["block"][0].as_py()]}
    for id_column, index_column in (("series_id", "study"), ("geneid", "gene")):
        encoded = rows[id_column].combine_chunks().dictionary_encode()
        block[id_column] = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        block[index_column] = [encoded.indices.to_numpy().tobytes()]
    yield pa.record_batch(
        block | {"change": [rows["log2foldchange"].to_numpy().tobytes()]}
    )


def _build_gene_blocks(effects: DataFrame) -> DataFrame:
    """Range-partition effects by gene and pack them into blocks of up to ~``BLOCK_EFFECTS``."""
    rows = effects.select("series_id", "geneid", col("log2foldchange").cast("double"))
    non_null, metrics = materialize_measured(rows.dropna(), rows=count("*"))
    cores = non_null.sparkSession.sparkContext.defaultParallelism
    dtypes = dict(non_null.dtypes)
    usable_cores = min(cores, metrics["rows"] // _LEAST_BLOCK_EFFECTS)
    num_blocks = max(1, usable_cores, math.ceil(metrics["rows"] / BLOCK_EFFECTS))
    partitioned = non_null.repartitionByRange(num_blocks, "geneid")
    schema = (
        f"block long, series_id array<{dtypes['series_id']}>, study binary, "
        f"geneid array<{dtypes['geneid']}>, gene binary, change binary"
    )
    with_block_id = partitioned.withColumn("block", spark_partition_id().cast("long"))
    return materialize(with_block_id.mapInArrow(_pack_partition, schema))


@dataclass(frozen=True)
class _RidgeSolver:
    """Weighted ridge regression that solves for gene factors given study factors, or vice versa.

    The *sums* of a study or gene are its sufficient statistics: the upper triangle of the Gram
    matrix, the factor-by-fold-change products, the squared fold changes and the effect count.
    """

    rank: int
    penalty: float
    outlier_scale: float

    def _sums(
        self, owner: np.ndarray, factors: np.ndarray, change: np.ndarray
    ) -> np.ndarray:
        with np.errstate(over="ignore"):
            weight = 1 / (1 + (change / self.outlier_scale) ** 2)
        pairs = [(factors[i], factors[j]) for i, j in zip(*np.triu_indices(self.rank))]
        pairs += [(change, other) for other in (*factors, change)]
        sums = [np.bincount(owner, weight * left * right) for left, right in pairs]
        return np.column_stack([*sums, np.bincount(owner)])

    def _solve(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the factors and weighted residual sum of squares for each row of ``sums``."""
        products, targets, squares, counts = np.hsplit(sums, [-self.rank - 2, -2, -1])
        upper = np.triu_indices(self.rank)
        gram = np.zeros((len(sums), self.rank, self.rank))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
        gram += self.penalty * counts[:, :, None] * np.eye(self.rank)
        factors = np.linalg.solve(gram, targets[:, :, None])[:, :, 0]
        explained = factors * (targets + self.penalty * counts * factors)
        return factors, np.maximum(squares[:, 0] - explained.sum(axis=1), 0)

    def _fit_block(
        self, block: pa.Table, studies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's gene factors and the resulting partial sums for its studies."""
        study, gene, change = (
            np.frombuffer(block[n][0].as_py(), _PACKED[n]) for n in _PACKED
        )
        study_factors = (
            studies.sort_by("place")["factors"].combine_chunks().flatten().to_numpy()
        )
        study_factors = study_factors.reshape(-1, self.rank).T
        gene_factors, _ = self._solve(
            self._sums(gene, study_factors.take(study, axis=1), change)
        )
        return gene_factors, self._sums(
            study, gene_factors.T.take(gene, axis=1), change
        )

    def _per_block(
        self, blocks: DataFrame, studies: DataFrame, key_column: str
    ) -> DataFrame:
        """Run ``_fit_block`` on each block, giving ``numbers`` per ``geneid`` or ``series_id``."""

        def fit_group(block: pa.Table, factors: pa.Table) -> pa.Table:
            values = dict(
                zip(("geneid", "series_id"), self._fit_block(block, factors))
            )[key_column]
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            list_array = pa.ListArray.from_arrays(offsets, values.ravel())
            return pa.table(
                {key_column: block[key_column][0].values, "numbers": list_array}
            )

        study_index = blocks.select(
            "block", posexplode("series_id").alias("place", "series_id")
        )
        factors = study_index.join(studies, "series_id").selectExpr(
            "block AS asker", "place", "factors"
        )
        key_type = blocks.schema[key_column].dataType.elementType.simpleString()
        cogrouped = blocks.groupBy("block").cogroup(factors.groupBy("asker"))
        return cogrouped.applyInArrow(
            fit_group, f"{key_column} {key_type}, numbers array<double>"
        )

    def genes(self, blocks: DataFrame, studies: DataFrame) -> DataFrame:
        """Solve for the ``factors`` of each ``geneid``, holding the study factors fixed."""
        return self._per_block(blocks, studies, "geneid").toDF("geneid", "factors")

    def next_studies(self, blocks: DataFrame, studies: DataFrame) -> DataFrame:
        """Run one ALS iteration, giving ``factors``, ``misses`` (RSS) and ``count`` per study."""

        @pandas_udf("factors array<double>, misses double")
        def solve(sums: pd.Series) -> pd.DataFrame:
            factors, squared_errors = self._solve(np.stack(sums.to_numpy()))
            return pd.DataFrame({"factors": list(factors), "misses": squared_errors})

        num_sums = math.comb(self.rank + 2, 2) + 1
        totals = array(*(F.sum(get("numbers", i)) for i in range(num_sums)))
        return (
            self._per_block(blocks, studies, "series_id")
            .groupBy("series_id")
            .agg(totals.alias("sums"))
            .withColumns({"solved": solve("sums"), "count": get("sums", num_sums - 1)})
            .select("series_id", "solved.*", "count")
        )


@dataclass(frozen=True)
class FoldChangeModel:
    """Latent ``factors`` per study and per gene, whose dot product is the predicted fold change."""

    studies: DataFrame
    genes: DataFrame

    @classmethod
    def fit(
        cls,
        effects: DataFrame,
        rank: int = 6,
        penalty: float = 0.1,
        tolerance: float = 0.01,
        outlier_scale: float = 32.0,
    ) -> "FoldChangeModel":
        """Fit on ``series_id``, ``geneid`` and ``log2foldchange`` by alternating least squares.

        Spark ML's ALS collects all rows of a study in one task. Here a study's normal equations
        are aggregated from per-block partial sums. A gene has only one effect per study, so it fits
        in one block and is solved locally: neither its equations nor its factors are shuffled.
        Iteration stops once the relative drop in mean squared error is below ``tolerance``.

        Values are not clipped or filtered. To keep a typo from dominating the loss, outliers are
        down-weighted: a value of size ``outlier_scale`` gets half weight, and larger ones less.
        """
        solver = _RidgeSolver(rank, penalty, outlier_scale)
        blocks = _build_gene_blocks(effects)
        initial_factors = array(
            *(xxhash64("series_id", lit(i)) / float(2**63) for i in range(rank))
        )
        study_ids = blocks.select(explode("series_id").alias("series_id")).distinct()
        studies = study_ids.withColumn("factors", initial_factors)
        error = math.inf
        # Gene factors derive from the previous iteration's study factors, so keep two checkpoints.
        for checkpointer in cycle((IterationCheckpointer(), IterationCheckpointer())):
            solved, metrics = checkpointer.save(
                solver.next_studies(blocks, studies),
                error=F.sum("misses") / F.sum("count"),
            )
            previous_error, error = error, metrics["error"]
            if not error or not error < previous_error * (1 - tolerance):
                break
            studies = solved
        return cls(
            solved.select("series_id", "factors"),
            materialize(solver.genes(blocks, studies)),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_log2foldchange``, dropping rows with an unseen study or gene."""
        predicted = dot("study_factors", "gene_factors")
        with_genes = pairs.join(self.genes.toDF("geneid", "gene_factors"), "geneid")
        with_factors = with_genes.join(
            self.studies.toDF("series_id", "study_factors"), "series_id"
        )
        return with_factors.select(
            *pairs.columns, predicted.alias("predicted_log2foldchange")
        )


def evaluate(effects: DataFrame) -> DataFrame:
    """Hold out effects whose line number is divisible by 10 and predict them from the rest."""
    effects = materialize(
        effects.select("series_id", "geneid", "log2foldchange", "line_no")
    )
    held_out = col("line_no") % 10 == 0
    model = FoldChangeModel.fit(effects.where(~held_out))
    return model.predict(effects.where(held_out).drop("line_no"))
