"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is a postings table that is written once and can be queried for any number of benchmarks. Documents are
hash-partitioned into small segments, and each segment is sorted by term into posting lists. This keeps sorts small and
spreads frequent terms across all segments. Phrase search intersects the terms' posting lists, each shifted by the
term's offset in the phrase. The two rarest terms are intersected first, so longer lists are probed only for the few
remaining candidates. Only built-in Spark operations are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.llm.corpus import text_bytes, deduplicate_documents, exclude_documents
from tillroll.operators.joins import join_parent
from tillroll.runtime.scratch import materialize, releasing_shuffles, scratch_path

# A word is a run of ASCII letters, digits and non-ASCII characters. The ASCII characters are listed individually so
# that Java's regex engine uses a bitmap lookup instead of testing each range in turn.
_WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x{{80}}-\x{{10FFFF}}]++"

# Limited because a phrase's matched terms are tracked in a single integer bitmask.
MAX_WINDOW = 62

# Sorting one segment's postings takes about 60 MB. Above 4 TB of text, segments grow and sorts may spill.
SEGMENT_BYTES = 4 << 20
MAX_SEGMENTS = 1 << 20
SEGMENTS_PER_FILE = 16

# Broadcast threshold, measured on the rows serialized as JSON. Larger tables use a salted join.
BROADCAST_BYTES = 32 << 20


def build_index(docs: DataFrame, target: str | None = None) -> DataFrame:
    """Write the postings (`term`, `doc_id`, `position`) of all documents to a new table and return it.

    A `term` is the 64-bit hash of a word with its ASCII letters lowercased. A document with no words, such as one with
    null text, gets a single posting with a null term.
    """
    texts = deduplicate_documents(docs.select("doc_id", "text"))
    n_segments = min(text_bytes(texts) // SEGMENT_BYTES + 1, MAX_SEGMENTS)
    n_files = max(
        n_segments // SEGMENTS_PER_FILE,
        3 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    postings = (
        texts.repartition(n_segments, "doc_id")
        .select("doc_id", posexplode_outer(_words("text")).alias("position", "term"))
        .withColumn("term", _hash_term(col("term")))
        .sortWithinPartitions("term")
        .coalesce(n_files)
    )
    path = target or scratch_path(docs.sparkSession, "postings")
    with releasing_shuffles(docs.sparkSession):
        postings.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_matches(
    postings: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2
) -> DataFrame:
    """Find benchmark n-grams in the index, returning `doc_id`, `item_id`, `start`, `length` and `exact`.

    Each n-gram is `window` consecutive words of an item. Shorter items are searched whole, and items with no words are
    skipped. A proximity match allows each word to be up to `slop` positions from its expected position relative to the
    rarest word, which tolerates an inserted word or two swapped words. An `exact` match allows no displacement.
    """
    phrases = materialize(_extract_phrases(benchmark, window))
    matches = _skew_safe_join(
        _find_occurrences(postings, phrases, slop),
        phrases.select("phrase", "item_id"),
        "phrase",
    )
    return matches.select("doc_id", "item_id", "start", "length", "exact").distinct()


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 2,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, `near_item_ids` and `contaminated` for each document.

    A hit is a word covered by an exact match. A document is contaminated if it has at least one hit and hits make up
    at least `min_hit_percent` percent of its words. `item_ids` lists the items with an exact match and `near_item_ids`
    those with only proximity matches. Both are sorted.

    Null or empty text has no words and is never flagged. Text is not truncated. Documents are deduplicated by `doc_id`
    and rows with a null id are dropped. Duplicate items count once; items with a null id add hits but are not listed.
    An empty benchmark flags no documents, and an empty corpus returns no rows. Other columns are ignored.
    """
    postings = build_index(docs)
    is_exact = col("exact")
    span = struct("start", (col("start") + col("length")).alias("end"))
    hits = (
        find_matches(postings, benchmark, window, slop)
        .groupBy("doc_id")
        .agg(
            _span_union_length(sort_array(collect_set(when(is_exact, span)))).alias(
                "n_hit"
            ),
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
            sort_array(collect_set("item_id")).alias("all_item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        postings.groupBy("doc_id")
        .agg(count("position").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce(array_except("all_item_ids", "item_ids"), array()).alias(
                "near_item_ids"
            ),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `measure_contamination` with the given `options`, preserving all columns."""
    return exclude_documents(
        docs,
        lambda: measure_contamination(docs, benchmark, **options).where("contaminated"),
    )


def _words(text: str) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    """Hash a word with its ASCII letters lowercased. `translate` is slow, so only non-ASCII words use it."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(length(word) == octet_length(word), lower(word)).otherwise(
        translated
    )
    return when(word.isNotNull(), xxhash64(lowercased))


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams as `item_id`, `terms` and `phrase` (the hash of `terms`)."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    items = benchmark.select(
        "item_id", transform(_words("text"), _hash_term).alias("words")
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    terms = F.slice("words", col("start"), window).alias("terms")
    ngrams = items.withColumn("start", explode(starts)).select("item_id", terms)
    return ngrams.distinct().withColumn("phrase", xxhash64("terms"))


def _build_search_plans(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each distinct `phrase` with its `terms`, its `rarest` term at `offset`, and its `second` rarest term.

    `gap` is the offset of `second` from `rarest`. Phrases with a term not in the corpus cannot match and are dropped.
    """
    terms = (
        phrases.select("phrase", "terms")
        .distinct()
        .select("*", posexplode("terms").alias("offset", "term"))
    )
    term_postings = _prefilter_postings(
        postings, phrases.select(explode("terms").alias("term"))
    )
    frequencies = materialize(term_postings.groupBy("term").count())
    ranked = (
        _skew_safe_join(terms, frequencies, "term")
        .groupBy("phrase", "terms")
        .agg(
            sort_array(collect_list(struct("count", "offset", "term"))).alias(
                "by_rarity"
            )
        )
    )
    rarest = col("by_rarity")[0]
    second_rarest = coalesce(get("by_rarity", 1), rarest)
    return ranked.where(size("by_rarity") == size("terms")).select(
        "phrase",
        "terms",
        rarest["term"].alias("rarest"),
        rarest["offset"].alias("offset"),
        second_rarest["term"].alias("second"),
        (second_rarest["offset"] - rarest["offset"]).alias("gap"),
    )


def _find_candidates(postings: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Intersect the two rarest terms' postings, once per distinct pair since overlapping phrases usually share them."""
    term_pairs = plans.select("rarest", col("second").alias("term"), "gap").distinct()
    rarest_postings = _prefilter_postings(
        postings, plans.select(col("rarest").alias("term"))
    )
    anchors = rarest_postings.select(
        "doc_id", col("term").alias("rarest"), col("position").alias("anchor")
    )
    probes = _skew_safe_join(anchors, term_pairs, "rarest").withColumn(
        "expected", col("anchor") + col("gap")
    )
    matches = _proximity_join(
        probes, _prefilter_postings(postings, term_pairs.select("term")), slop
    )
    return matches.select(
        "doc_id", "anchor", "rarest", col("term").alias("second"), "gap"
    ).distinct()


def _find_occurrences(postings: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Find occurrences where every term of a phrase matches: `doc_id`, `phrase`, `start`, `length` and `exact`."""
    plans = materialize(_build_search_plans(postings, phrases))
    candidates = materialize(_find_candidates(postings, plans, slop))
    # Repartition explicitly: each candidate is a few bytes on disk but explodes into dozens of rows.
    n_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = _skew_safe_join(
        candidates.repartition(n_partitions, "doc_id", "anchor"),
        plans,
        "rarest",
        "second",
        "gap",
    ).select(
        "doc_id",
        "phrase",
        (col("anchor") - col("offset")).alias("start"),
        size("terms").alias("length"),
        posexplode("terms").alias("place", "term"),
    )
    term_postings = _prefilter_postings(
        postings, plans.select(explode("terms").alias("term"))
    )
    candidate_postings = _prefilter_postings(term_postings, candidates.select("doc_id"))
    matches = _proximity_join(
        probes.withColumn("expected", col("start") + col("place")),
        candidate_postings,
        slop,
    )

    def all_terms_match(condition: str) -> Column:
        return expr(
            f"bit_count(bit_or(if({condition}, shiftleft(1L, place), 0L))) = length"
        )

    return (
        matches.groupBy("doc_id", "phrase", "start", "length")
        .agg(
            all_terms_match("true").alias("complete"),
            all_terms_match("position = expected").alias("exact"),
        )
        .where("complete")
    )


def _proximity_join(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each probe (`doc_id`, `term`, `expected`) to the postings within `slop` positions of `expected`.

    Positions are binned to turn the range join into an equi-join that stays linear even for text of one repeated word.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")

    def to_bin(position: Column) -> Column:
        return floor(position / (8 * slop + 1))

    expected = col("expected")
    position = col("position")
    bins = explode(sequence(to_bin(expected - slop), to_bin(expected + slop)))
    binned_postings = postings.withColumn("cell", to_bin(position))
    joined = probes.withColumn("cell", bins).join(
        binned_postings, ["doc_id", "term", "cell"]
    )
    return joined.where(F.abs(position - expected) <= slop)


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of `spans`, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            end.alias("end"),
            (acc["n"] + end - greatest(acc["end"], span["start"])).alias("n"),
        )

    return aggregate(spans, expr("struct(0 AS end, 0L AS n)"), merge_span)["n"]


def _is_broadcastable(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def _prefilter_postings(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join postings to `keys` without shuffling them, or return all if the keys are too large to broadcast."""
    distinct_keys = keys.distinct()
    return (
        postings.join(broadcast(distinct_keys), distinct_keys.columns, "left_semi")
        if _is_broadcastable(distinct_keys)
        else postings
    )


def _skew_safe_join(df: DataFrame, table: DataFrame, *join_keys: str) -> DataFrame:
    """Inner join by broadcasting or salting, so that frequent terms and phrases do not cause partition skew."""
    if _is_broadcastable(table):
        return df.join(broadcast(table), list(join_keys))
    return join_parent(materialize(df), table, join_keys)
