"""Pairwise study correlation and similarity, computed without a full cross join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    map_from_entries,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup, self_join_pairs
from genestrata.operators.scratch import materialize
from genestrata.studies.effects import is_regulated

PAIR_KEYS = ["series_a", "series_b"]
SIGNATURE_COLUMNS = ["geneid", "regulation"]

# Maximum probability of missing a pair at the Jaccard threshold; sets the number of LSH bands.
FALSE_NEGATIVE_RATE = 2e-4
MINHASHES_PER_BAND = 3


def _compute_moments(matches: DataFrame) -> DataFrame:
    """Compute partial aggregates over each study pair's matched genes for ``_merge_moments``."""
    gene_count = count("*")
    agreement = col("a.way") * col("b.way")
    pairs = matches.groupBy(
        *(col(f"{side}.series_id").alias(f"series_{side}") for side in "ab")
    )
    return pairs.agg(
        gene_count.alias("genes"),
        *(
            agg_func(f"{side}.change").alias(f"{name}_{side}")
            for side in "ab"
            for name, agg_func in {"mean": avg, "low": F.min, "high": F.max}.items()
        ),
        *(
            (covar_pop(f"{x}.change", f"{y}.change") * gene_count).alias(x + y)
            for x, y in ("aa", "ab", "bb")
        ),
        count_if(agreement > 0).alias("same_direction"),
        count_if(agreement < 0).alias("opposite_direction"),
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge each pair's one or two ``_compute_moments`` rows (Chan et al., 1979)."""
    gene_count = F.sum("genes")
    weight = first("genes") * (gene_count - first("genes")) / gene_count

    def comoment(x: str, y: str) -> Column:
        delta_x, delta_y = (
            first(f"mean_{side}") - last(f"mean_{side}") for side in (x, y)
        )
        return F.sum(x + y) + delta_x * delta_y * weight

    a_varies, b_varies = (F.min(f"low_{side}") < F.max(f"high_{side}") for side in "ab")
    denominator = sqrt(comoment("a", "a")) * sqrt(comoment("b", "b"))
    correlation = greatest(least(comoment("a", "b") / denominator, lit(1.0)), lit(-1.0))
    return moments.groupBy(*PAIR_KEYS).agg(
        gene_count.alias("shared_genes"),
        when(a_varies & b_varies & (denominator > 0), correlation).alias("correlation"),
        *(F.sum(name).alias(name) for name in ("same_direction", "opposite_direction")),
    )


def compute_pair_correlations(effects: DataFrame, least_shared: int = 30) -> DataFrame:
    """Correlate fold changes for all study pairs that share at least ``least_shared`` genes.

    A few genes occur in most studies, so joining on them would approach a cross join. The
    ``least_shared - 1`` most frequent genes cannot qualify a pair on their own, so candidate pairs
    are generated from the remaining genes only (prefix filtering). The frequent genes are then
    looked up for just the pairs that can still reach the threshold. The result is exact.
    """
    direction = when(is_regulated(), signum("log2foldchange")).otherwise(0.0)
    changes = materialize(
        effects.select(
            "geneid",
            "series_id",
            col("log2foldchange").alias("change"),
            direction.alias("way"),
        )
    )
    gene_counts = changes.groupBy("geneid").count().orderBy(desc("count"), "geneid")
    is_common = col("geneid").isin(
        [row.geneid for row in gene_counts.take(least_shared - 1)]
    )

    rare_matches = self_join_pairs(changes.filter(~is_common), ["geneid"], "series_id")
    candidates = rare_moments = materialize(_compute_moments(rare_matches))

    map_entry = struct("geneid", struct("series_id", "change", "way"))
    common_genes = changes.filter(is_common).groupBy("series_id")
    common_genes = common_genes.agg(map_from_entries(collect_list(map_entry)))
    for side in "ab":
        candidates = join_lookup(
            candidates,
            common_genes.toDF(f"series_{side}", f"common_{side}"),
            f"series_{side}",
        )
    max_shared = col("genes") + least(size("common_a"), size("common_b"))
    common_moments = _compute_moments(
        candidates.filter(max_shared >= least_shared)
        .select("common_b", explode("common_a").alias("geneid", "a"))
        .select("a", try_element_at("common_b", "geneid").alias("b"))
        .filter(isnotnull("b"))
    )
    merged = _merge_moments(stack([rare_moments, common_moments]))
    return merged.filter(col("shared_genes") >= least_shared)


def _with_canonical_study(signatures: DataFrame, min_genes: int) -> DataFrame:
    """Return each study's signature size and the lowest series ID with an identical signature."""
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), *SIGNATURE_COLUMNS)) for seed in range(2))
    )
    studies = materialize(
        signatures.groupBy("series_id")
        .agg(count("*").alias("members"), fingerprint.alias("fingerprint"))
        .filter(col("members") >= min_genes)
    )
    canonical_studies = studies.groupBy("fingerprint").agg(
        F.min("series_id").alias("original")
    )
    return join_lookup(studies, canonical_studies, "fingerprint").drop("fingerprint")


def _candidates(signatures: DataFrame, min_jaccard: float) -> DataFrame:
    """Find study pairs that share a MinHash LSH bucket, as ``small`` and ``large`` by size."""
    band_match_prob = min(min_jaccard**MINHASHES_PER_BAND, 0.5)
    num_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob))
    minhashes = (
        F.min(xxhash64("band", lit(n), *SIGNATURE_COLUMNS))
        for n in range(MINHASHES_PER_BAND)
    )
    buckets = materialize(
        signatures.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("series_id", "band")
        .agg(xxhash64(*minhashes).alias("bucket"), count("*").alias("members"))
        .select("bucket", "members", "series_id")
    )
    return (
        self_join_pairs(buckets, ["bucket"], "series_id")
        .select(least("a", "b").alias("small"), greatest("a", "b").alias("large"))
        .filter(col("small.members") / col("large.members") >= min_jaccard)
        .distinct()
    )


def _compute_overlaps(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Compute each pair's exact overlap by semi-joining the smaller signature to the larger."""
    union_size = col("small.members") + col("large.members") - col("count")
    return (
        candidates.withColumn("series_id", col("small.series_id"))
        .join(signatures, "series_id")
        .withColumn("series_id", col("large.series_id"))
        .join(signatures, ["series_id", *SIGNATURE_COLUMNS], "left_semi")
        .groupBy("small", "large")
        .count()
        .select(
            col("small.series_id").alias("small"),
            col("large.series_id").alias("large"),
            col("count").alias("shared_genes"),
            (col("count") / union_size).alias("jaccard"),
        )
    )


def find_similar_studies(
    effects: DataFrame, min_jaccard: float = 0.5, min_genes: int = 5
) -> DataFrame:
    """Find near-duplicate studies, such as resubmissions, by their up- and down-regulated genes.

    Studies with identical signatures are paired directly, and only one canonical study per group
    is compared with others. MinHash LSH generates candidate pairs, which are verified against the
    full signatures. A similar pair is occasionally missed, but all reported values are exact.
    """
    signatures = materialize(
        effects.filter(is_regulated()).select("series_id", *SIGNATURE_COLUMNS)
    )
    studies = materialize(_with_canonical_study(signatures, min_genes))
    duplicate_pairs = self_join_pairs(studies, ["original"], "series_id").select(
        "a.series_id", "b.series_id", "a.members", lit(1.0)
    )

    canonical_studies = studies.filter(col("series_id") == col("original"))
    candidates = _candidates(
        signatures.join(canonical_studies, "series_id", "left_semi"), min_jaccard
    )
    similar_pairs = _compute_overlaps(candidates, signatures).filter(
        col("jaccard") >= min_jaccard
    )
    canonical_mapping = studies.select("original", "series_id")
    for side in ("small", "large"):
        similar_pairs = similar_pairs.join(
            canonical_mapping.toDF(side, f"{side}_id"), side
        )
    return similar_pairs.select(
        least("small_id", "large_id").alias("series_a"),
        greatest("small_id", "large_id").alias("series_b"),
        "shared_genes",
        "jaccard",
    ).union(duplicate_pairs)
