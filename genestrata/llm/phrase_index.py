"""Positional inverted index and phrase search, implemented with built-in Spark functions only.

A search looks up term frequencies and intersects the posting lists of each phrase's rarest terms,
shifting each position by the term's offset in the phrase. The long posting lists of common words
are therefore never shuffled. Phrases whose search plans start with the same terms and gaps share
that work, so a position is not tested once per phrase. The remaining candidates are verified
against the text.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    lower,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from genestrata import filesystem
from genestrata.llm import rows
from genestrata.operators.scratch import materialize, materialize_measured
from genestrata.session import configured

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Separators are listed
# individually because Java regex tests a class of single characters in one step, but tests ranges
# one at a time, which is several times slower.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Term lookup tables hold only a few numbers per row, so this many rows take about 50 MB.
BROADCAST_ROWS = 1_000_000
INTERSECTED_TERMS = 3
# Number of leading bits of the term hash used to partition the postings on disk.
_PART_BITS = 4
_TABLES = {"postings": "document long, position int", "counts": "count long"}


def tokenize(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters only."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _to_term(word_col: str) -> Column:
    """Hash a word to a term. Lowercasing all letters is faster and only adds extra candidates."""
    return F.hash(lower(word_col)).alias("term")


def _part() -> Column:
    return shiftright("term", 32 - _PART_BITS)


def word_count(text: Column) -> Column:
    """Count the words that ``tokenize`` would return, without building the array."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def _materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize a numeric lookup table and add a broadcast hint if it is small enough."""
    lookup_df, metrics = materialize_measured(table, rows=count("*"))
    return broadcast(lookup_df) if metrics["rows"] <= BROADCAST_ROWS else lookup_df


def _write_partitioned(table: DataFrame, folder: str, name: str) -> None:
    sorted_df = table.withColumn("part", _part()).sortWithinPartitions("term")
    # Sorting by term also sorts by part. Spark cannot infer that and would otherwise sort again.
    skip_sort_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(2**_PART_BITS + 1)
    }
    with configured(table.sparkSession, skip_sort_conf):
        sorted_df.write.partitionBy("part").parquet(filesystem.join(folder, name))


def _read_partitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read.schema(f"term int, {_TABLES[name]}, part int")
    return reader.parquet(filesystem.join(folder, name))


def _filter_by_terms(index_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter an index table to the given ``terms``, pruning all other partitions."""
    terms, metrics = materialize_measured(
        terms.select("term").distinct(), rows=count("*"), parts=collect_set(_part())
    )
    terms = broadcast(terms) if metrics["rows"] <= BROADCAST_ROWS else terms
    return index_df.filter(col("part").isin(metrics["parts"])).join(
        terms, "term", "left_semi"
    )


def _phrase_matches_at(
    text_words: Column, phrase: Column, start: Column, slop: int
) -> Column:
    """Check that each word of ``phrase`` is within ``slop`` words of ``start`` plus its offset."""
    if slop == 0:
        return when(start >= 0, F.slice(text_words, start + 1, size(phrase)) == phrase)

    def is_within_slop(word: Column, offset: Column) -> Column:
        positions = sequence(start + offset - slop, start + offset + slop)
        return exists(positions, lambda pos: get(text_words, pos).eqNullSafe(word))

    return array_min(transform(phrase, is_within_slop))


def _find_matching_spans(text_words: Column, phrase: Column, slop: int) -> Column:
    """Return a span for each of a phrase's candidate ``starts`` where its ``words`` match."""
    return transform(
        F.filter(
            phrase.starts,
            lambda start: _phrase_matches_at(text_words, phrase.words, start, slop),
        ),
        lambda start: struct(
            phrase.phrase_id.alias("phrase_id"),
            greatest(start, lit(0)).alias("start"),
            least(start + size(phrase.words), size(text_words)).alias("stop"),
        ),
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index of ``docs``: ``postings`` (``term, document, position``) and term ``counts``.

    Terms and documents are stored as hashes; a collision only adds a candidate to verify. Each
    task writes the postings of its own documents, so even a word that makes up a third of the
    corpus causes no task skew.
    """

    docs: DataFrame
    postings: DataFrame
    counts: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PhraseIndex":
        """Build the index and write it to a new ``folder``, partitioned and sorted by term."""
        corpus = rows.documents(docs).select(xxhash64("key").alias("document"), "text")
        raw_words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
        # An outer generator stops Spark from tokenizing a second time to filter out empty arrays.
        exploded = posexplode_outer(raw_words).alias("position", "word")
        words = corpus.select("document", exploded).filter(col("position").isNotNull())
        _write_partitioned(
            words.select(_to_term("word"), "document", "position"), folder, "postings"
        )
        postings = _read_partitioned(docs.sparkSession, folder, "postings")
        _write_partitioned(postings.groupBy("term").count(), folder, "counts")
        return cls.open(docs, folder)

    @classmethod
    def open(cls, docs: DataFrame, folder: str) -> "PhraseIndex":
        """Load the index in ``folder``, which must have been built from the same ``docs``."""
        return cls(
            docs,
            *(_read_partitioned(docs.sparkSession, folder, name) for name in _TABLES),
        )

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's search plan: the ``offset`` of its rarest word and its ``steps``.

        Phrases with a word missing from the index are dropped. A step is a ``term`` and its
        ``gap`` from the rarest word. Terms of similar frequency are ordered nearest first, so
        that many phrases share the same steps.
        """
        terms = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase_id", "offset", _to_term("word"))
        term_counts = terms.join(
            _materialize_lookup(_filter_by_terms(self.counts, terms)), "term", "left"
        )
        sorted_terms = sort_array(
            collect_list(struct(zeroifnull("count"), "offset", "term"))
        )
        terms_by_rarity = sorted_terms.cast(
            "array<struct<count: long, offset: int, term: int>>"
        )

        def to_ranked_step(term: Column) -> Column:
            gap = term["offset"] - col("offset")
            frequency_bucket = floor(log2(term["count"] / col("count")))
            return struct(
                frequency_bucket,
                F.abs(gap),
                gap.alias("gap"),
                term["term"].alias("term"),
            )

        steps = F.slice(
            sort_array(transform("terms", to_ranked_step)), 1, INTERSECTED_TERMS
        )
        return (
            term_counts.groupBy("phrase_id")
            .agg(terms_by_rarity.alias("terms"))
            .selectExpr("*", "terms[0].count AS count", "terms[0].offset AS offset")
            .filter("count > 0")
            .select("phrase_id", "offset", steps.alias("steps"))
        )

    def _candidates(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Return ``document, phrase_id, start`` wherever a phrase's rarest terms all line up.

        Each candidate's ``path`` is a hash of the steps it has matched so far.
        """
        plans = materialize(self._rarest_terms(phrases))
        postings = _filter_by_terms(
            self.postings, plans.select(explode("steps.term").alias("term"))
        )
        postings = materialize(postings.select("term", "document", "position"))
        slop_positions = explode(
            sequence(col("position") - slop, col("position") + slop)
        )
        expanded_postings = (
            postings.withColumn("position", slop_positions).distinct()
            if slop
            else postings
        )
        candidates = postings.selectExpr(
            "document", "position AS origin", "xxhash64(term) AS path"
        )
        plans = plans.withColumn("path", expr("xxhash64(steps[0].term)"))
        next_path = xxhash64("path", "gap", "term")
        for step_index in range(1, INTERSECTED_TERMS):
            # A phrase with fewer than INTERSECTED_TERMS words repeats its first step.
            step = coalesce(get("steps", step_index), get("steps", 0))
            plans = plans.withColumns({"gap": step["gap"], "term": step["term"]})
            gaps = plans.select("path", "gap")
            plans = plans.withColumn("path", next_path)
            candidates = (
                candidates.join(_materialize_lookup(gaps.distinct()), "path")
                .withColumn("position", col("origin") + col("gap"))
                .join(expanded_postings, ["document", "position"])
                .select("document", "origin", next_path.alias("path"))
                .join(
                    _materialize_lookup(plans.select("path").distinct()),
                    "path",
                    "left_semi",
                )
            )
        matched = candidates.join(
            _materialize_lookup(plans.select("path", "phrase_id", "offset")), "path"
        )
        return matched.selectExpr("document", "phrase_id", "origin - offset AS start")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, a materialized table of ``phrase_id, words``.

        Returns ``key, phrase_id, start, stop``, with zero-based word positions. A ``slop`` of 0
        finds exact matches. Otherwise the phrase is anchored at each occurrence of its rarest
        word, and every other word may be up to ``slop`` words from its expected position; the
        span is then the anchored phrase's range, clipped to the text.
        """
        starts = self._candidates(phrases, slop).groupBy("document", "phrase_id")
        starts = starts.agg(collect_set("start").alias("starts"))
        candidate_phrases = collect_list(struct("phrase_id", "words", "starts")).alias(
            "sought"
        )
        candidate_docs = materialize(
            starts.join(phrases.select("phrase_id", "words"), "phrase_id")
            .groupBy("document")
            .agg(candidate_phrases)
        )

        def verify_candidates(text_words: Column) -> Column:
            return flatten(
                transform(
                    "sought",
                    lambda phrase: _find_matching_spans(text_words, phrase, slop),
                )
            )

        # Wrap the words in a one-element array so each text is tokenized once, not once per phrase.
        spans = flatten(transform(array(tokenize(col("text"))), verify_candidates))
        corpus = rows.documents(self.docs).withColumn("document", xxhash64("key"))
        matches = corpus.join(candidate_docs, "document").select(
            "key", inline_outer(spans)
        )
        return matches.filter(col("phrase_id").isNotNull()).distinct()
