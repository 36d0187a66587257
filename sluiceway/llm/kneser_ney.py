"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring texts by perplexity.

    p(word | context) = discounted_prob(context, word) + backoff(context) * p(word | shorter context)

The highest order uses raw counts. Lower orders use continuation counts (the number of distinct words preceding an
n-gram), except at the start of a text. Unigrams are interpolated with a uniform distribution over the vocabulary plus
one unknown token. Spark counts all n-grams without pruning and shards them by context, so each shard is estimated
independently and written as a sorted hash array. Scoring memory-maps these files and needs no shuffle unless the model
is too large for one machine. In that case, the distinct n-grams in each block of texts are shuffled in packets to tasks
that each map a few shards.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from sluiceway.functions.sql import quote
from sluiceway.llm.arrays import (
    find_equal_runs,
    list_array,
    lengths_to_offsets,
    pack_matrix,
    ranges,
    split_by,
    unpack_matrix,
)
from sluiceway.llm.corpus import prepare, text_or_empty
from sluiceway.llm.hash_arrays import MAX_OPEN_FILES, HashArrayStore, write_hash_array
from sluiceway.llm.ngram_counts import (
    PACKET_SCHEMA,
    STAT_COLUMNS,
    buffer_counts,
    partition_by_shard,
    distinct,
    hash_ngrams,
    merge_packets,
    assign_shards,
    unpack_packets,
)
from sluiceway.llm.scratch import ScratchDir, checkpoint_table
from sluiceway.llm.text import WordIndex, split_batches, slices
from sluiceway.storage import Storage

_METADATA_FILE = "model.json"
_BATCH_BYTES = 3 << 20

# For shuffled lookups: the number of consecutive shards per group, and the maximum number of tasks serving each group.
_SHARDS_PER_GROUP = 64
_TASKS_PER_GROUP = 64

# Reserved token IDs, and the hash of the end-of-text token.
_UNKNOWN, _START, _FIRST_WORD = range(3)
_END_HASH = 0

# Each entry packs a 48-bit hash and a negative log10 probability quantized to 16 bits at the resolution below.
_VALUE_MASK = np.uint64(0xFFFF)
_STEPS_PER_DECADE = 4096
_CONTEXT_SALT, _GRAM_SALT = range(2)

_WORD_STATS_SCHEMA = "n_tokens long, n_known long, base_score double"
_SCORE_SCHEMA = f"{_WORD_STATS_SCHEMA}, score double"
_BLOCK_SCHEMA = f"ids binary, texts array<struct<digest binary, {_WORD_STATS_SCHEMA}>>"
_LOOKUP_SCHEMA = f"{PACKET_SCHEMA}, n long, block long"


@dataclass(frozen=True)
class ShardLayout:
    """Layout of a table sharded across ``count`` files. ``empty`` lists the IDs of shards with no entries."""

    name: str
    count: int
    empty: tuple[int, ...] = ()

    def file(self, shard: int) -> str:
        return f"{self.name}/{shard:06d}.keys"

    def split(self, hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Group hashes by shard and return ``(shard, indices)`` pairs, skipping empty shards."""
        return [
            group
            for group in split_by(assign_shards(hashes, self.count))
            if group[0] not in self.empty
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a model whose hash arrays are stored in ``folder``. ``orders`` starts with the unigrams."""

    folder: str
    n_tokens: int
    n_words: int
    vocabulary: ShardLayout
    orders: tuple[ShardLayout, ...] = ()
    uniform_weight: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that ``train_language_model`` wrote to ``folder``."""
        storage = Storage(spark, folder)
        metadata = json.loads(storage.read_text(f"{folder}/{_METADATA_FILE}"))
        tables = (metadata["vocabulary"], *metadata["orders"])
        vocabulary, *orders = (
            ShardLayout(table["name"], table["count"], tuple(table["empty"]))
            for table in tables
        )
        return cls(
            **metadata
            | {
                "folder": storage.qualified(folder),
                "vocabulary": vocabulary,
                "orders": tuple(orders),
            }
        )

    def score(
        self, documents: DataFrame, max_mapped_files: int = MAX_OPEN_FILES
    ) -> DataFrame:
        """Score each full ``text``, tokenized as ASCII-lowercased words followed by an end-of-text token.

        Adds ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10 probability, accurate to about 0.0004
        per token due to 16-bit quantization), ``perplexity`` and ``base_score`` (an add-one smoothed unigram baseline).
        A null or empty text is scored as just the end token. All rows and other columns are preserved, but existing
        columns with these names are overwritten. Models with more than ``max_mapped_files`` shards use shuffled
        lookups, which produce the same scores.
        """
        tables = (self.vocabulary, *self.orders)
        files = HashArrayStore(
            prepare(documents.sparkSession),
            self.folder,
            [layout.name for layout in tables],
        )

        @arrow_udf(_SCORE_SCHEMA)
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = _ModelReader(self, files)
            for texts in batches:
                for batch_slice in slices(texts, _BATCH_BYTES):
                    yield _with_scores(
                        self, *reader.tokens(texts[batch_slice]), reader.steps
                    ).to_struct_array()

        if sum(layout.count for layout in tables) <= max_mapped_files:
            scored = documents.withColumn("score", score_texts(text_or_empty()))
        else:
            scored = _score_by_shuffle(
                self, files, documents, max(1, min(max_mapped_files, _SHARDS_PER_GROUP))
            )
        scored = scored.withColumns(
            {name: col("score")[name] for name in scored.schema["score"].dataType.names}
        )
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def train_language_model(
    documents: DataFrame, folder: str, order: int = 3, shard_bytes: int = 8 << 20
) -> LanguageModel:
    """Train a model on all n-grams in each full ``text`` and write it to ``folder``.

    The folder must be new or empty, and accessible to tasks. Each order gets one shard per ``shard_bytes`` of text.
    All rows are counted, including duplicates, and a null or empty text contributes only the end token. Other columns
    are ignored. Empty input produces a model with an empty vocabulary that assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    spark = prepare(documents.sparkSession)
    storage = Storage(spark, folder)
    texts = documents.select(text_or_empty())
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = storage.qualified(folder)
    n_shards = (
        1 + (texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) // shard_bytes
    )
    # There are far fewer words than longer n-grams.
    n_word_shards = math.ceil(n_shards / 12)
    # Spark identifies distributed folders by base name only, so names must be unique across models.
    model_id = uuid.uuid4().hex[:8]

    with ScratchDir(spark, "word-counts") as scratch:
        word_counts = scratch.store(
            merge_packets(
                texts.mapInArrow(
                    partial(_build_word_packets, n_word_shards), PACKET_SCHEMA
                )
            )
        )
        totals = _aggregate_statistics(word_counts)
        vocabulary = _write_shards(
            word_counts,
            folder,
            ShardLayout(f"words-{model_id}", n_word_shards),
            _build_word_entries,
        )
    model = LanguageModel(folder, totals.total, totals.types, vocabulary)

    with ExitStack() as stack:
        counts_by_order, source = [], texts
        build_tables = partial(
            _extract_ngrams,
            model,
            HashArrayStore(spark, folder, [vocabulary.name]),
            order,
        )
        for n in range(order, 0, -1):
            layout = ShardLayout(
                f"order{n}-{model_id}", n_shards if n > 1 else n_word_shards
            )
            packets = source.mapInArrow(
                partial(_build_ngram_packets, build_tables, layout.count), PACKET_SCHEMA
            )
            scratch = stack.enter_context(ScratchDir(spark, "ngram-counts"))
            source, build_tables = (
                scratch.store(merge_packets(packets)),
                _continuation_counts,
            )
            counts_by_order.append((layout, source, scratch))
        for layout, counts, scratch in counts_by_order:
            totals = _aggregate_statistics(counts)
            written_layout = _write_shards(
                counts, folder, layout, partial(_build_ngram_entries, totals)
            )
            model = replace(
                model,
                orders=(written_layout, *model.orders),
                uniform_weight=_discounted_mass(totals),
            )
            scratch.close()
    storage.write_text(f"{folder}/{_METADATA_FILE}", json.dumps(asdict(model)))
    return model


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts D1, D2 and D3+ from the numbers of n-grams that occur exactly one to four times.

    Falls back to 0.5, 1.0 and 1.5 when a small or repetitive corpus leaves the estimates undefined or out of range.
    """
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        if min(estimates) > 0:
            return estimates
    return 0.5, 1.0, 1.5


def _aggregate_statistics(counts: DataFrame) -> Row:
    return counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in STAT_COLUMNS)
    ).first()


def _discounted_mass(totals: Row) -> float:
    """Return the fraction of the total count removed by discounting."""
    d1, d2, d3_plus = estimate_discounts(*totals[:4])
    total_discount = (
        d1 * totals.n1
        + d2 * totals.n2
        + d3_plus * (totals.types - totals.n1 - totals.n2)
    )
    return total_discount / totals.total if totals.total else 1.0


def _write_shards(
    counts: DataFrame, folder: str, layout: ShardLayout, build_entries: Callable
) -> ShardLayout:
    """Write each shard as a hash array, using ``build_entries`` to convert its count table to keys and values."""

    def write_partition(batches: Iterator[pa.RecordBatch]):
        for shard, table in unpack_packets(batches):
            write_hash_array(f"{folder}/{layout.file(shard)}", *build_entries(table))
            yield pa.record_batch({"shard": [shard]})

    written_shards = (
        counts.mapInArrow(write_partition, "shard long").toArrow()["shard"].to_pylist()
    )
    return replace(
        layout, empty=tuple(sorted(set(range(layout.count)).difference(written_shards)))
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text."""
    words = WordIndex.of(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def _build_word_packets(n_shards: int, batches: Iterator[pa.RecordBatch]):
    batch_counts = (
        np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        for batch in split_batches(batches)
    )
    for table in buffer_counts(
        np.stack([hashes, counts.view(np.uint64)]) for hashes, counts in batch_counts
    ):
        yield partition_by_shard(table, assign_shards(table[0], n_shards))


def _build_word_entries(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return table[0].astype(np.uint64), table[1]


def _extract_ngrams(
    model: LanguageModel,
    files: HashArrayStore,
    order: int,
    batches: Iterator[pa.RecordBatch],
):
    reader = _ModelReader(model, files)
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes, lengths = _hash_tokens(batch["text"])
        token_ids, _ = reader.words(hashes)
        yield np.stack([*_grams(token_ids, lengths, order), np.ones_like(token_ids)])


def _grams(token_ids: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array per n-gram position. Texts are left-padded with start tokens."""
    padded = np.insert(
        token_ids, np.repeat(lengths_to_offsets(lengths)[:-1], order - 1), _START
    )
    starts = ranges(lengths_to_offsets(lengths + order - 1)[:-1], lengths)
    return [padded[position:].take(starts) for position in range(order)]


def _continuation_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each distinct n-gram's (n-1)-gram suffix with a count of 1, or the full count if it begins with a start token."""
    for _, table in unpack_packets(batches):
        table[-1, table[1] != _START] = 1
        yield table[1:]


def _build_ngram_packets(
    tables: Callable, n_shards: int, batches: Iterator[pa.RecordBatch]
):
    for table in buffer_counts(tables(batches)):
        yield partition_by_shard(
            table, assign_shards(_hash_contexts(table[:-1]), n_shards)
        )


def _hash_contexts(ngrams: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Hash each n-gram's context to get its shard key. Unigrams all share one context, so they are sharded by word."""
    return hash_ngrams(ngrams[: max(len(ngrams) - 1, 1)], _CONTEXT_SALT)


def _build_ngram_entries(totals: Row, table: np.ndarray) -> tuple[np.ndarray]:
    """Build one shard's sorted entries: a discounted probability per n-gram and a backoff weight per context."""
    ngrams, counts = table[:-1], table[-1]
    discounts = np.array([0, *estimate_discounts(*totals[:4])])[np.minimum(counts, 3)]
    if len(ngrams) == 1:
        return (
            np.sort(
                _encode_entries(
                    hash_ngrams(ngrams, _GRAM_SALT), (counts - discounts) / totals.total
                )
            ),
        )
    starts, sizes = find_equal_runs(*ngrams[:-1])
    context_totals = np.add.reduceat(counts, starts, dtype=float)
    backoffs = _encode_entries(
        _hash_contexts(ngrams.take(starts, axis=1)),
        np.add.reduceat(discounts, starts) / context_totals,
    )
    entries = np.append(
        backoffs,
        _encode_entries(
            hash_ngrams(ngrams, _GRAM_SALT),
            (counts - discounts) / np.repeat(context_totals, sizes),
        ),
    )
    entries.sort()
    return (entries,)


def _encode_entries(hashes: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    quantized = np.rint(
        np.log10(probabilities, dtype=np.float32) * -_STEPS_PER_DECADE
    ).clip(0, _VALUE_MASK - 1)
    return hashes & ~_VALUE_MASK | quantized.astype(np.uint16)


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])


def _with_scores(
    model: LanguageModel,
    token_ids: np.ndarray,
    text_stats: pa.RecordBatch,
    look_up_ngrams: Callable,
) -> pa.RecordBatch:
    """Append each text's ``score``. ``look_up_ngrams`` returns quantized values in the format of ``_ModelReader.steps``."""
    # The maximum quantized value marks a missing entry, which decodes to probability 0 or backoff weight 1.
    decode_table = 10 ** (-np.arange(int(_VALUE_MASK)) / _STEPS_PER_DECADE)
    discounted_probs = np.append(decode_table, 0.0)
    backoffs = np.append(decode_table, 1.0)
    lengths = text_stats["n_tokens"].to_numpy()
    ngrams = _grams(token_ids, lengths, len(model.orders))
    probabilities = np.full(len(token_ids), model.uniform_weight / (model.n_words + 1))
    for n in range(1, len(ngrams) + 1):
        quantized_probs, quantized_backoffs = look_up_ngrams(ngrams[-n:])
        probabilities = (
            discounted_probs.take(quantized_probs)
            + backoffs.take(quantized_backoffs) * probabilities
        )
    return text_stats.append_column(
        "score", _sum_per_text(np.log10(probabilities), lengths)
    )


def _score_by_shuffle(
    model: LanguageModel,
    files: HashArrayStore,
    documents: DataFrame,
    shards_per_group: int,
) -> DataFrame:
    """Add the ``score`` struct column by shuffling n-gram lookups from blocks of texts to shard groups.

    Each block deduplicates its n-grams and sends one request packet per group. The response contains 16 bits for each
    n-gram and 16 for its context, in request order. Blocks are built from the existing input partitions, so duplicate
    texts do not cause skew by being shuffled to the same task.
    """

    def plan_lookups(
        ngrams: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, the first shard ID of each one's group, and each token's index into them."""
        unique_ngrams, inverse_indices = distinct(np.stack(ngrams))
        shards = assign_shards(
            _hash_contexts(unique_ngrams), model.orders[len(ngrams) - 1].count
        )
        return unique_ngrams, shards - shards % shards_per_group, inverse_indices

    def build_blocks(batches: Iterator[pa.RecordBatch]):
        reader = _ModelReader(model, files)
        for batch in split_batches(batches, _BATCH_BYTES):
            token_ids, text_stats = reader.tokens(batch["text"])
            text_stats = text_stats.add_column(
                0, "digest", batch["digest"]
            ).to_struct_array()
            yield pa.record_batch(
                {
                    "ids": [pack_matrix(token_ids[None])],
                    "texts": list_array(text_stats, np.array([len(text_stats)])),
                }
            )

    def unpack_block(
        blocks: pa.RecordBatch | pa.Table, row: int
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        return unpack_matrix(blocks["ids"][row].as_py())[
            0
        ], pa.RecordBatch.from_struct_array(blocks["texts"][row].values)

    def build_requests(batches: Iterator[pa.RecordBatch]):
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            token_ids, text_stats = unpack_block(batch, row)
            ngrams = _grams(
                token_ids, text_stats["n_tokens"].to_numpy(), len(model.orders)
            )
            for n in range(1, len(ngrams) + 1):
                unique_ngrams, groups, _ = plan_lookups(ngrams[-n:])
                packets = partition_by_shard(unique_ngrams, groups)
                block_ids = pa.repeat(batch["block"][row], len(packets))
                yield packets.append_column(
                    "n", pa.repeat(n, len(packets))
                ).append_column("block", block_ids)

    def serve_requests(batches: Iterator[pa.RecordBatch]):
        reader = _ModelReader(model, files)
        for batch in batches:
            responses = pa.array(
                [
                    pack_matrix(reader.steps(unpack_matrix(packet.as_py())))
                    for packet in batch["packet"]
                ],
                pa.binary(),
            )
            yield batch.set_column(
                batch.schema.get_field_index("packet"), "packet", responses
            )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        packets = {
            (response["n"], response["shard"]): response["packet"]
            for response in responses.to_pylist()
        }

        def look_up_ngrams(ngrams: list[np.ndarray]) -> np.ndarray:
            _, groups, inverse_indices = plan_lookups(ngrams)
            quantized = np.empty((2, len(groups)), np.uint16)
            for group, indices in split_by(groups):
                quantized[:, indices] = unpack_matrix(packets[len(ngrams), group])
            return quantized.take(inverse_indices, axis=1)

        return pa.table(_with_scores(model, *unpack_block(block, 0), look_up_ngrams))

    rows = documents.select(struct("*").alias("row"), text_or_empty())
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    with ScratchDir(documents.sparkSession, "text-blocks") as scratch:
        blocks = rows.select("digest", "text").mapInArrow(build_blocks, _BLOCK_SCHEMA)
        # Materialize the blocks so that their nondeterministic IDs stay stable.
        blocks = scratch.store(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        salt = pmod(xxhash64("block"), lit(_TASKS_PER_GROUP))
        requests = (
            blocks.mapInArrow(build_requests, _LOOKUP_SCHEMA)
            .repartition("n", "shard", salt)
            .sortWithinPartitions("n", "shard")
        )
        cogrouped = blocks.groupBy("block").cogroup(
            requests.mapInArrow(serve_requests, _LOOKUP_SCHEMA).groupBy("block")
        )
        scores = cogrouped.applyInArrow(
            score_block, f"digest binary, {_SCORE_SCHEMA}"
        ).dropDuplicates(["digest"])
        scores = checkpoint_table(
            scores.select("digest", struct(*scores.columns[1:]).alias("score")),
            "text-scores",
        )
    passthrough_cols = (
        f"row.{quote(name)}" for name in documents.columns if name.lower() != "score"
    )
    return rows.join(scores, "digest").select(*passthrough_cols, "score")


class _ModelReader:
    """Per-task reader for a model's vocabulary and n-gram files."""

    def __init__(self, model: LanguageModel, files: HashArrayStore):
        self._model = model
        self._files = files

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and training count of each token. An ID encodes the word's vocabulary shard and position."""
        encoded = pa.array(hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        layout = self._model.vocabulary
        token_ids = np.full(len(unique_hashes), _UNKNOWN)
        counts = np.zeros(len(unique_hashes), np.int64)
        for shard, indices in layout.split(unique_hashes):
            hash_array = self._files[layout.file(shard)]
            positions = hash_array.find(unique_hashes[indices])
            is_known = hash_array.keys[positions] == unique_hashes[indices]
            token_ids[indices[is_known]] = (
                positions[is_known] * layout.count + shard + _FIRST_WORD
            )
            counts[indices[is_known]] = hash_array.values[positions[is_known]]
        inverse_indices = encoded.indices.to_numpy()
        return token_ids.astype(np.min_scalar_type(token_ids.max())).take(
            inverse_indices
        ), counts.take(inverse_indices)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the flattened token IDs and the per-text statistics that depend only on the vocabulary."""
        hashes, lengths = _hash_tokens(texts)
        token_ids, counts = self.words(hashes)
        n_known = _sum_per_text((counts > 0).astype(np.int64), lengths)
        base_score = _sum_per_text(
            np.log10((counts + 1) / (self._model.n_tokens + self._model.n_words + 1)),
            lengths,
        )
        return token_ids, pa.record_batch(
            {"n_tokens": lengths, "n_known": n_known, "base_score": base_score}
        )

    def steps(self, ngrams: np.ndarray | list[np.ndarray]) -> np.ndarray:
        """Return two rows of quantized values for n-grams of one order: discounted probabilities and context backoff weights."""
        layout = self._model.orders[len(ngrams) - 1]
        context_hashes = _hash_contexts(ngrams)
        quantized_probs, quantized_backoffs = quantized = np.full(
            (2, len(context_hashes)), _VALUE_MASK, np.uint16
        )
        for shard, indices in layout.split(context_hashes):
            quantized_probs[indices] = self._look_up(
                layout.file(shard),
                hash_ngrams((row.take(indices) for row in ngrams), _GRAM_SALT),
            )
            if len(ngrams) > 1:
                quantized_backoffs[indices] = self._look_up(
                    layout.file(shard), context_hashes.take(indices)
                )
        return quantized

    def _look_up(self, file: str, hashes: np.ndarray) -> np.ndarray:
        """Return the quantized value for each hash, or ``_VALUE_MASK`` if it is not found."""
        hash_array = self._files[file]
        query_keys = hashes & ~_VALUE_MASK
        return np.minimum(
            hash_array.keys.take(hash_array.find(query_keys)) - query_keys, _VALUE_MASK
        )
