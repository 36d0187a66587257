"""Find duplicate substrings using a log-structured index of sparse suffix arrays.

Documents are indexed in batches. Each batch produces a sparse suffix array: sampled suffixes sorted by bytes,
truncated to the context needed for matching, and deduplicated by context. The new array is merged with the existing
levels and scanned for long matches. Levels with the same number of batches are merged using the logarithmic method
(Bentley and Saxe, "Decomposable Searching Problems", 1980), so ``n`` batches occupy at most ``log2(n) + 1`` levels and
each suffix is rewritten at most that many times. Levels are Parquet tables of sorted runs, merged by Spark.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from sluiceway.functions.sql import let, quote
from sluiceway.llm.corpus import Corpus, prepare
from sluiceway.llm.scratch import ScratchDir, checkpoint_table, write_table
from sluiceway.llm.skew import aggregate_for_skew_join
from sluiceway.llm.suffix_scan import SuffixSampler, scan
from sluiceway.operators.relations import broadcast_if_small
from sluiceway.session import empty_frame
from sluiceway.storage import Storage

_POSITION_SCHEMA = (
    "doc_id long, position long, back int, ahead int, seed long, context long"
)
_LEVEL_SCHEMA = "seed long, context long, copies long, lead binary, suffix binary"
_MATCH_SCHEMA = "seed long, context long, back int, ahead int"
_KEY_COLUMNS = ["seed", "context"]


class SuffixIndex:
    """Persistent index in ``folder`` of all ``window``-byte substrings, including batches added by earlier runs.

    Suffixes that share a seed are scanned by a single task. ``crowd`` is the skew threshold: seeds with more distinct
    contexts bypass the scan, and their windows are compared individually across all tasks, with the same result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: int = 400, crowd: int = 50_000
    ):
        self._spark = prepare(spark)
        self._folder = f"{folder}/window-{window}"
        self._storage = Storage(spark, folder)
        self._sampling = SuffixSampler(window)
        self._crowd = crowd
        self.n_batches = 0
        while self._path(f"matches-{self.n_batches}"):
            self.n_batches += 1

    @property
    def levels(self) -> list[range]:
        """The range of batch ids in each level, largest level first."""
        sizes = [
            1 << bit
            for bit in reversed(range(self.n_batches.bit_length()))
            if self.n_batches >> bit & 1
        ]
        return [
            range(sum(sizes[:level]), sum(sizes[: level + 1]))
            for level in range(len(sizes))
        ]

    def sample(self, corpus: Corpus) -> DataFrame:
        """Return the positions of the suffixes to index for ``corpus``."""
        return corpus.texts.mapInArrow(self._sampling.places, _POSITION_SCHEMA)

    def add(self, documents: DataFrame) -> None:
        """Index a batch of documents whose ids are not yet indexed. An interrupted batch can safely be retried."""
        corpus = Corpus.of(documents)
        self.add_sampled(corpus.texts, self.sample(corpus))

    def add_sampled(self, texts: DataFrame, positions: DataFrame) -> None:
        """Index the suffixes of ``texts`` at ``positions`` and record their matches in this and earlier batches."""
        batch_id = self.n_batches
        positions = self._write(f"places-{batch_id}", positions)
        new_level = self._write(
            _level_name(range(batch_id, batch_id + 1)),
            _sort_suffixes(_extract_suffixes(texts, positions)),
        )
        existing_levels = (
            self._level(batch_ids).withColumn("is_new", lit(False))
            for batch_ids in self.levels
        )
        merged_df = reduce(
            lambda acc, df: acc.union(df),
            existing_levels,
            new_level.withColumn("is_new", lit(True)),
        )
        self._write(f"matches-{batch_id}", self._matches(merged_df))
        self.n_batches += 1

    def repeated_spans(self) -> DataFrame:
        """Return byte spans (``doc_id``, ``start``, ``end``) covering all duplicate windows. Spans may overlap."""
        batch_ids = range(self.n_batches)
        matches = self._read(
            _MATCH_SCHEMA, *(f"matches-{batch_id}" for batch_id in batch_ids)
        )
        extents = aggregate_for_skew_join(
            matches, *_KEY_COLUMNS, back="max(back)", ahead="max(ahead)"
        )
        positions = self._read(
            _POSITION_SCHEMA, *(f"places-{batch_id}" for batch_id in batch_ids)
        ).drop("back", "ahead")
        return positions.join(extents, _KEY_COLUMNS).selectExpr(
            "doc_id", "position - back AS start", "position + ahead AS end"
        )

    def _level(self, batch_ids: range) -> DataFrame:
        """Load a level, building it by merging its two halves on first access."""
        name = _level_name(batch_ids)
        mid = len(batch_ids) // 2
        if not mid or self._path(name):
            return self._read(_LEVEL_SCHEMA, name)
        union_df = self._level(batch_ids[:mid]).union(self._level(batch_ids[mid:]))
        merged_df = union_df.groupBy(_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"),
            first("lead").alias("lead"),
            first("suffix").alias("suffix"),
        )
        return self._write(name, _sort_suffixes(merged_df))

    def _matches(self, merged_df: DataFrame) -> DataFrame:
        window = self._sampling.window

        def scan_suffixes(suffixes: DataFrame) -> DataFrame:
            # Repartition by a hash of the seed. After a join on the seed, Spark would optimise away a shuffle on the
            # column itself, and could then change the join strategy.
            return _sort_suffixes(suffixes.repartition(xxhash64("seed"))).mapInArrow(
                partial(scan, window), _MATCH_SCHEMA
            )

        skewed_seeds = aggregate_for_skew_join(merged_df, "seed", n="count(*)").filter(
            col("n") > self._crowd
        )
        if skewed_seeds.isEmpty():
            return scan_suffixes(merged_df)
        skewed_matches = _match_by_window_digest(
            merged_df.join(skewed_seeds, "seed", "semi"), window
        )
        return scan_suffixes(merged_df.join(skewed_seeds, "seed", "anti")).union(
            skewed_matches
        )

    def _path(self, name: str) -> str | None:
        """Return the path of a table's latest successful write, or None.

        Each write attempt has its own folder, so nothing is overwritten.
        """
        attempt_paths = (
            f"{self._folder}/{name}/{attempt}"
            for attempt in self._storage.names(f"{self._folder}/{name}")
        )
        return max(
            (
                path
                for path in attempt_paths
                if self._storage.exists(f"{path}/_SUCCESS")
            ),
            default=None,
        )

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        attempt = len(self._storage.names(f"{self._folder}/{name}"))
        return write_table(df, f"{self._folder}/{name}/{attempt:04d}")

    def _read(self, schema: str, *names: str) -> DataFrame:
        if not names:
            return empty_frame(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(self._path, names))


def remove_repeated_strings(
    documents: DataFrame, window: int = 400, n_batches: int = 3, crowd: int = 50_000
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed, including overlapping ones. The
    corpus is added to a ``SuffixIndex`` in ``n_batches`` id ranges. Since no further batches follow, suffixes whose
    seed is unique in the corpus can never match and are not stored.

    Returns one row per document with ``doc_id``, ``kept`` (binary, since a removal may split a multi-byte character),
    ``n_bytes`` (input size), ``n_removed`` and the merged ``removed`` spans. Null texts are treated as empty, short
    texts are unchanged, and long texts are searched in full. Row identity follows ``Corpus.of``. Other columns pass
    through unless their names collide with an output column.
    """
    corpus = Corpus.of(documents)
    with ScratchDir(corpus.spark, "suffix-index") as scratch:
        index = SuffixIndex(corpus.spark, scratch.folder, window, crowd)
        positions = scratch.store(index.sample(corpus))
        duplicate_seeds = aggregate_for_skew_join(
            positions, "seed", n="count(*)"
        ).filter("n > 1")
        positions = scratch.store(positions.join(duplicate_seeds, "seed", "semi"))
        starts = corpus.range_starts(n_batches)
        for start, stop in zip(starts, [*starts[1:], None]):
            batch_filter = (
                f"doc_id >= {start}"
                if stop is None
                else f"doc_id >= {start} AND doc_id < {stop}"
            )
            index.add_sampled(
                corpus.texts.filter(batch_filter), positions.filter(batch_filter)
            )
        spans = checkpoint_table(_merge_spans(index.repeated_spans()), "repeated-spans")
    return _remove_spans(corpus.rows, broadcast_if_small(spans))


def _level_name(batch_ids: range) -> str:
    return f"level-{batch_ids[0]}-{batch_ids[-1]}"


def _sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes within partitions, so each partition forms one sorted run of a level."""
    return suffixes.sortWithinPartitions("suffix")


def _extract_suffixes(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each distinct context with its occurrence count and the bytes extracted from one occurrence."""
    distinct_contexts = positions.groupBy(_KEY_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(struct("doc_id", "position", "back", "ahead")).alias("place"),
    )
    contexts_by_doc = distinct_contexts.groupBy("place.doc_id").agg(
        collect_list(struct(*_KEY_COLUMNS, "copies", "place.*")).alias("wanted")
    )

    def build_contexts_sql(content: str) -> str:
        return f"""transform(wanted, p -> struct(p.seed AS seed, p.context AS context, p.copies AS copies,
            substring({content}, int(p.position - p.back + 1), p.back) AS lead,
            substring({content}, int(p.position + 1), p.ahead) AS suffix))"""

    return texts.join(contexts_by_doc, "doc_id").selectExpr(
        f"inline({let('binary(text)', build_contexts_sql)})"
    )


def _match_by_window_digest(suffixes: DataFrame, window: int) -> DataFrame:
    """Find the same matches as ``scan`` by comparing 128-bit digests of every window around each suffix."""
    windows = suffixes.selectExpr(
        "*", f"explode(sequence({window} - length(suffix), length(lead))) AS back"
    )
    digest = expr(
        f"unhex(md5(substring(concat(lead, suffix), length(lead) - back + 1, {window})))"
    )
    windows = windows.select(*_KEY_COLUMNS, "copies", "back", digest.alias("digest"))
    duplicate_digests = aggregate_for_skew_join(
        windows, "digest", n="sum(copies)"
    ).filter("n > 1")
    return (
        windows.join(duplicate_digests, "digest", "semi")
        .groupBy(_KEY_COLUMNS)
        .agg(F.max("back").alias("back"), (window - F.min("back")).alias("ahead"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently. A new span begins wherever a start exceeds the previous end.
    """
    sorted_bounds = (
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    )
    merged_starts = "filter(starts, (s, i) -> i = 0 OR s > get(ends, i - 1))"
    merged_ends = "filter(ends, (e, i) -> i = size(ends) - 1 OR e < get(starts, i + 1))"
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (s, e) -> named_struct('start', s, 'end', e))"
    return (
        spans.groupBy("doc_id")
        .agg(*sorted_bounds)
        .selectExpr("doc_id", f"{merged_spans} AS removed")
    )


def _remove_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    reserved_columns = ("doc_id", "text", "kept", "n_bytes", "n_removed", "removed")
    passthrough_columns = [
        quote(name) for name in df.columns if name.lower() not in reserved_columns
    ]
    df = df.select(
        "doc_id", "text", struct("doc_id", *passthrough_columns).alias("others")
    ).join(spans, "doc_id", "left")

    def build_removal_sql(content: str) -> str:
        starts = "concat(array(0L), removed.end)"
        ends = f"concat(removed.start, array(bigint(length({content}))))"
        segments = f"zip_with({starts}, {ends}, (s, e) -> string(substring({content}, int(s + 1), int(e - s))))"
        return f"binary(array_join({segments}, ''))"

    return df.withColumn("removed", coalesce("removed", array())).selectExpr(
        "doc_id",
        f"{let('binary(text)', build_removal_sql)} AS kept",
        "bigint(octet_length(text)) AS n_bytes",
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "removed",
        *(f"others.{name}" for name in passthrough_columns),
    )
