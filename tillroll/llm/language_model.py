"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1999) for perplexity scoring.

Counts are neither pruned nor sampled. Each order is counted in one shuffle, pre-aggregated map-side and partitioned by
the hash of the full n-gram, so frequent words and contexts cause no skew. The task that reduces an n-gram writes it to
`HashArrays` and emits the inputs for the next lower order: a continuation count increment for its suffix, and its count
for its context. Probabilities are computed from these counts during scoring, which needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit

from tillroll.llm.arrays import (
    RaggedArray,
    apply_blockwise,
    stable_argsort,
    sizes_to_offsets,
    concat_ranges,
    row_hashes,
    run_starts,
)
from tillroll.llm.chunks import CHUNK_BYTES, count_chunks
from tillroll.llm.hash_arrays import HashArrays, distribute_for_mmap
from tillroll.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    get_group_address,
    empty_messages,
    decode_messages,
    serialize_columns,
)
from tillroll.llm.words import word_hashes
from tillroll.runtime.files import Folder
from tillroll.runtime.scratch import releasing_shuffles, scratch_path
from tillroll.runtime.shipping import ship_library

# Token ids. 0 is reserved for out-of-vocabulary words.
_BEGIN, _END, _FIRST_WORD = 1, 2, 3

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A persisted n-gram model. Texts are tokenized into ASCII-lowercased words followed by one end token."""

    folder: str
    order: int
    n_shards: int
    n_texts: int = 0
    n_tokens: int = 0
    n_distinct: int = 0
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()

    @classmethod
    def load(cls, spark: SparkSession, target: str) -> LanguageModel:
        """Load the model that `fit_language_model` wrote to `target`."""
        return cls(**Folder(spark, target).read_json("model.json"))

    @property
    def vocabulary(self) -> HashArrays:
        """The lookup table from word hash to token id and count."""
        return HashArrays(
            f"{self.folder}-words", "words", self.n_shards, 2, key_bits=64
        )

    def ngrams(self, length: int) -> HashArrays:
        """Return the count table for n-grams of the given length.

        The highest order stores raw counts. Lower orders store the continuation count (the number of distinct preceding
        tokens), then context statistics: the total count of the n-gram's extensions, and how many of them have a count
        of 1, 2 and 3+.
        """
        return HashArrays(
            f"{self.folder}-ngrams",
            f"order{length}",
            self.n_shards,
            1 if length == self.order else 5,
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a struct column of `n_tokens`, `n_known` (seen in training), two log10 probabilities and `perplexity`.

        `score` comes from this model and `base_score` from an add-one smoothed unigram baseline. A null or empty text
        is a single end token; texts are never truncated. Texts are scored independently, so duplicates score the same.
        """
        spark = SparkSession.active()
        ship_library(spark)
        for table in (self.vocabulary, self.ngrams(1)):
            distribute_for_mmap(spark, table.folder)

        @arrow_udf(_SCORES_SCHEMA)
        def language_scores(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._scores(chunk)
                    for chunk in RaggedArray.of_bytes(texts).slices(CHUNK_BYTES // 2)
                ]
            )

        return language_scores(text)

    def token_ids(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's token ids, left-padded with `order - 1` begin tokens, and each token's training count."""
        words = word_hashes(texts)
        sizes = words.sizes + self.order
        ids = RaggedArray.of_sizes(np.full(sizes.sum(), _BEGIN), sizes)
        counts = np.zeros(len(ids.values), np.int64)
        word_indices = concat_ranges(ids.offsets[:-1] + self.order - 1, words.sizes)
        end_indices = ids.offsets[1:] - 1
        ids.values[word_indices], counts[word_indices] = self.vocabulary.lookup(
            words.values
        )
        ids.values[end_indices], counts[end_indices] = _END, self.n_texts
        return ids, counts

    def _scores(self, texts: RaggedArray) -> pa.StructArray:
        ids, word_counts = self.token_ids(texts)
        tokens = _downcast_signed(ids.values)
        probs = np.full(len(ids.values), 1 / (self.n_distinct + 1))
        ctx_stats = np.array(self.empty_context)[:, None]
        ctx_indices = np.zeros(len(ids.values), np.int64)
        for length, discounts in enumerate(self.discounts, 1):
            counts, indices = self.ngrams(length).lookup_folded(
                _hashes(_ngram_columns(tokens, length))
            )
            discounted = counts[0] - np.array([0, *discounts])[np.minimum(counts[0], 3)]
            backoff_mass = sum(map(np.multiply, discounts, ctx_stats[1:]))
            probs = apply_blockwise(
                partial(
                    _interpolate_probabilities, discounted, ctx_stats[0], backoff_mass
                ),
                indices,
                ctx_indices,
                probs,
            )
            ctx_stats = counts[1:]
            ctx_indices = np.roll(indices, 1)

        is_token = ids.values != _BEGIN
        n_tokens = ids.count(is_token)
        base_score, score = (
            RaggedArray(np.log10(token_probs) * is_token, ids.offsets).reduce(np.add)
            for token_probs in (
                (word_counts + 1) / (self.n_tokens + self.n_distinct + 1),
                probs,
            )
        )
        return pa.StructArray.from_arrays(
            [
                n_tokens,
                ids.count(word_counts > 0),
                base_score,
                score,
                10 ** (-score / n_tokens),
            ],
            ["n_tokens", "n_known", "base_score", "score", "perplexity"],
        )


def fit_language_model(
    docs: DataFrame, order: int = 3, target: str | None = None
) -> LanguageModel:
    """Fit a model on the `text` column and save it to `target`, or to scratch storage until the application ends.

    Null texts are treated as empty, and rows are not deduplicated. No other column is read. A model fitted on empty
    input has an empty vocabulary and assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    ship_library(spark)
    model_dir = Folder(spark, target or scratch_path(spark, "model"))
    model_id = uuid4().hex
    if model_dir.has("model.json"):
        raise FileExistsError(f"{model_dir.uri} already holds a model")
    model = LanguageModel(
        f"{model_dir.uri}/{model_id}", order, count_chunks(texts), n_texts=texts.count()
    )
    for table in (model.vocabulary, model.ngrams(1)):
        Folder(spark, table.folder).make()

    with releasing_shuffles(spark):
        _count_words(texts, model.vocabulary).write.format("noop").mode("append").save()
        distribute_for_mmap(spark, model.vocabulary.folder)
        _count_ngrams(texts, model).write.format("noop").mode("append").save()
        distribute_for_mmap(spark, model.ngrams(1).folder)
    model = _with_global_stats(spark, model)
    model_dir.create_json("model.json", asdict(model))
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three Kneser-Ney discounts from the numbers of n-grams with counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _interpolate_probabilities(
    own: np.ndarray,
    totals: np.ndarray,
    spare: np.ndarray,
    ngrams: np.ndarray,
    contexts: np.ndarray,
    lower: np.ndarray,
) -> np.ndarray:
    """Interpolate each token's n-gram probability with its lower-order probability, `lower`.

    `ngrams` indexes the discounted counts in `own`. `contexts` indexes the context counts in `totals` and the
    unnormalized backoff mass in `spare`.
    """
    total = totals.take(contexts)
    return np.where(
        total > 0,
        (own.take(ngrams) + spare.take(contexts) * lower) / np.maximum(total, 1),
        lower,
    )


def _count_words(texts: DataFrame, vocabulary: HashArrays) -> DataFrame:
    route = ShuffleRoute.to(vocabulary.n_shards)

    def map_chunk(partition_id: int, chunk: RaggedArray) -> pa.Table:
        hashes, counts = np.unique(word_hashes(chunk).values, return_counts=True)
        return route.send(
            partition_id, vocabulary.shard_of(hashes), hashes.view(np.int64), counts
        )

    def write_shard(shard_id: int, keys: Columns, values: Columns) -> pa.Table:
        (hashes,), (counts,) = keys, values
        # Assign small ids to frequent words for better compression.
        by_count = np.argsort(-counts, kind="stable")
        ids = _FIRST_WORD + shard_id + vocabulary.n_shards * np.arange(len(hashes))
        vocabulary.write(shard_id, hashes[by_count], [ids, counts[by_count]])
        return empty_messages()

    return _reduce_by_shard(
        _map_to_messages(texts, map_chunk), route, 1, 1, write_shard
    )


def _count_ngrams(texts: DataFrame, model: LanguageModel) -> DataFrame:
    route = ShuffleRoute.to(model.n_shards)

    def emit_counts(sender_id: int, words: Columns, values: Columns) -> pa.Table:
        shard_of = model.ngrams(len(words)).shard_of
        message_shift = 64 - (model.n_shards // route.strides[0]).bit_length()
        word_shift = message_shift - int(words[0].max(initial=0)).bit_length()

        def sort_key(*ngrams: np.ndarray) -> np.ndarray:
            # Sort by message, then by first word, so the first-word column compresses well.
            hashes = row_hashes(*ngrams)
            message_index = shard_of(hashes) // route.strides[0]
            first_word = ngrams[0].astype(np.uint64)
            return (
                message_index << message_shift
                | first_word << word_shift
                | hashes & ((1 << word_shift) - 1)
            )

        words, values = _sum_adjacent_by_key(
            words, values, stable_argsort(apply_blockwise(sort_key, *words))
        )
        return route.send(
            sender_id, apply_blockwise(shard_of, _hashes(words)), *words, *values
        )

    def map_chunk(partition_id: int, chunk: RaggedArray) -> pa.Table:
        ids = _downcast_signed(model.token_ids(chunk)[0].values)
        words = [column[ids != _BEGIN] for column in _ngram_columns(ids, model.order)]
        return emit_counts(partition_id, words, [np.ones(len(words[0]), np.int8)])

    def reduce_order(messages: DataFrame, length: int) -> DataFrame:
        table = model.ngrams(length)

        def write_shard(shard_id: int, words: Columns, values: Columns) -> pa.Table:
            table.write(shard_id, _hashes(words), values)
            if length == 1:
                return empty_messages()
            observed = np.flatnonzero(values[0] > 0)
            *words, count = (column.take(observed) for column in (*words, values[0]))
            zeros = np.zeros(len(count), bool)
            return pa.concat_tables(
                [
                    emit_counts(
                        shard_id, words[1:], [~zeros, zeros, zeros, zeros, zeros]
                    ),
                    emit_counts(
                        shard_id,
                        words[:-1],
                        [zeros, count, count == 1, count == 2, count > 2],
                    ),
                ]
            )

        return _reduce_by_shard(messages, route, length, table.n_columns, write_shard)

    messages = _map_to_messages(texts, map_chunk)
    for length in range(model.order, 0, -1):
        messages = reduce_order(messages, length)
    return messages


def _ngram_columns(ids: np.ndarray, length: int) -> list[np.ndarray]:
    """Return the n-grams ending at each position, as `length` columns of token ids."""
    return [np.roll(ids, lag) for lag in reversed(range(length))]


def _hashes(columns: Columns) -> np.ndarray:
    return apply_blockwise(row_hashes, *columns)


def _downcast_signed(values: np.ndarray) -> np.ndarray:
    """Downcast ids or counts to the smallest signed dtype that fits. Mixing signed dtypes never promotes to float."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def _sum_adjacent_by_key(
    keys: Columns, values: Columns, order: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Reorder the rows by `order` and sum the values of adjacent rows with equal keys."""
    sorted_keys = [key.take(order) for key in keys]
    bounds = np.append(run_starts(*sorted_keys), len(order))

    def sum_runs(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(bounds) - 1, np.int8)
        return _downcast_signed(
            np.diff(sizes_to_offsets(column.take(order)).take(bounds))
        )

    return [key.take(bounds[:-1]) for key in sorted_keys], [
        sum_runs(column) for column in values
    ]


def _sum_by_key(keys: Columns, values: Columns) -> tuple[Columns, Columns]:
    """Return the distinct keys and their summed values."""
    return _sum_adjacent_by_key(keys, values, stable_argsort(_hashes(keys)))


def _map_to_messages(
    texts: DataFrame, mapper: Callable[[int, RaggedArray], pa.Table]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in RaggedArray.of_bytes(batch["text"]).slices(CHUNK_BYTES):
                yield from mapper(TaskContext.get().partitionId(), chunk).to_batches()

    return texts.mapInArrow(map_partition, MESSAGE_SCHEMA)


def _reduce_by_shard(
    messages: DataFrame,
    route: ShuffleRoute,
    n_keys: int,
    n_values: int,
    reducer: Callable[[int, Columns, Columns], pa.Table],
) -> DataFrame:
    """Apply `reducer(shard_id, distinct_keys, summed_values)` to every shard, including those with no messages."""

    def combine(
        addresses: np.ndarray, records: Columns, _: range
    ) -> tuple[np.ndarray, Columns]:
        (addresses, *keys), values = _sum_by_key(
            [addresses, *records[:n_keys]], records[n_keys:]
        )
        return addresses, [*keys, *values]

    def aggregate(group: pa.Table) -> tuple[Columns, Columns]:
        records = decode_messages(group)
        return _sum_by_key(records[:n_keys], records[n_keys:])

    empty_payload = lit(serialize_columns([np.empty(0, np.int8)] * (n_keys + n_values)))
    placeholders = messages.sparkSession.range(
        route.n_addresses, numPartitions=1
    ).select(col("id").cast("int"), empty_payload)
    shards = route.group(route.relay(messages, combine).union(placeholders))
    return shards.applyInArrow(
        lambda group: reducer(get_group_address(group), *aggregate(group)),
        MESSAGE_SCHEMA,
    )


def _with_global_stats(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Return a copy of the model with totals and discounts computed across all shards."""
    count_columns = [
        (model.vocabulary, 1),
        *((model.ngrams(length), 0) for length in range(1, model.order + 1)),
    ]

    def counts_of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for length, (table, column) in enumerate(count_columns):
                shard = table.read(shard_id)
                counts = shard.distinct_rows[:, column].astype(np.int64)
                lengths = np.full(len(counts), length)
                yield pa.record_batch(
                    {"length": lengths, "c": counts, "n": np.bincount(shard.codes)}
                )

    shard_counts = spark.range(model.n_shards).mapInArrow(
        counts_of_counts, "length bigint, c bigint, n bigint"
    )
    histogram = np.zeros((len(count_columns), 6), np.int64)
    totals = [0] * len(count_columns)
    by_count = shard_counts.groupBy("length", least("c", lit(5))).agg(
        F.sum("n"), F.sum(col("n") * col("c"))
    )
    for length, count, n_keys, total in by_count.collect():
        histogram[length, count] = n_keys
        totals[length] += total
    return replace(
        model,
        n_tokens=totals[0] + model.n_texts,
        n_distinct=int(histogram[0].sum()) + (model.n_texts > 0),
        discounts=[estimate_discounts(*row[1:5]) for row in histogram[1:].tolist()],
        empty_context=[
            totals[1],
            *histogram[1, 1:3].tolist(),
            int(histogram[1, 3:].sum()),
        ],
    )
