"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A document overlaps a benchmark item if they share ``window`` consecutive words with at most
``substitutions`` mismatches. A *seed* is the hash of the words that a fixed mask selects at some
position. The masks are chosen so that, wherever the substitutions fall, some mask avoids them all.

Items and documents are joined on seed, and each match is verified against the context words stored
with the seed. Before the join, a Bloom filter of the benchmark seeds drops nearly all document
seeds map-side, so shuffle size scales with the number of overlaps rather than the corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerwake.llm.corpus import (
    DOCUMENT_KEY,
    identity,
    unpack,
    sanitized_text,
    join_document_results,
)
from ledgerwake.llm.expressions import bind, normalized_words
from ledgerwake.llm.workers import prepare_workers
from ledgerwake.operators.joins import lookup_join
from ledgerwake.session import materialize

# Cap the Bloom filter at 32 MB. A saturated filter lets more false positives through to the join.
_MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_SEED = 256
_PROBE_SHIFTS = (4, 20, 36)
_SEED_BATCH_SIZE = 50_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and spaced-seed masks. In a mask, "1" selects a word and "0" skips it."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        shifted_masks = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(selected.isdisjoint(mismatches) for selected in shifted_masks):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest

    @property
    def shortest(self) -> int:
        """Shortest mask length, which is the minimum word count of a detectable item."""
        return min(map(len, self.masks))

    @property
    def short_substitutions(self) -> int:
        """Number of substitutions allowed in an item shorter than the window."""
        return min(1, self.substitutions, self.shortest - 1)

    @property
    def all_masks(self) -> tuple[str, ...]:
        """The configured masks, plus one per substitution position in a short item's prefix."""
        short_masks = (
            "".join(
                "0" if offset in mismatches else "1" for offset in range(self.shortest)
            )
            for mismatches in combinations(
                range(self.shortest), self.short_substitutions
            )
        )
        return (*self.masks, *(mask for mask in short_masks if mask not in self.masks))


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching ``item_ids`` and an ``overlap_words`` count.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are lowercased alphanumeric runs, so
    punctuation and spacing are ignored. An item shorter than the window must match in full with at
    most one substitution, and an item shorter than every mask cannot be detected. A passage shared
    by several items is verified once, and all of those items are listed.

    Null and empty texts never match, and long texts are not truncated. An item with a null id
    still flags documents but is omitted from ``item_ids``. Duplicate rows and rows with null
    document ids each get the result for their own text.
    """
    passages = _build_passage_index(benchmark, overlap)
    matches = (
        _find_overlapping_words(docs, passages, overlap)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set("item_set").alias("sets"),
            size(collect_set("word")).alias("words"),
        )
        .select(*DOCUMENT_KEY, "words", explode("sets").alias("item_set"))
    )
    item_sets = passages.select("item_set", "items").distinct()
    doc_overlaps = (
        lookup_join(matches, item_sets, ["item_set"], "inner")
        .select(*DOCUMENT_KEY, "words", explode_outer("items").alias("item_id"))
        .groupBy(*DOCUMENT_KEY, "words")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )
    return unpack(
        join_document_results(docs, doc_overlaps),
        contaminated=col("words").isNotNull(),
        item_ids=coalesce("items", array().cast("array<bigint>")),
        overlap_words=coalesce(col("words").cast("bigint"), lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that ``mark_contamination`` would not flag, unchanged."""
    passages = _build_passage_index(benchmark, overlap)
    matches = (
        _find_overlapping_words(docs, passages, overlap).groupBy(*DOCUMENT_KEY).count()
    )
    return join_document_results(docs, matches).filter("count is null").select("doc.*")


def _build_passage_index(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Map each distinct ``seed`` and ``expected`` context to the ``items`` that contain them.

    Matches carry only ``item_set``, the hash of those ids, so each set is joined once per document.
    """
    prepare_workers(benchmark.sparkSession)
    keys = [col("item_id").cast("bigint")]
    is_short = size(normalized_words(sanitized_text())) < overlap.window
    long_seeds = _extract_seeds(
        benchmark.filter(~is_short), keys, overlap, overlap.masks
    )
    short_seeds = _extract_seeds(
        benchmark.filter(is_short), keys, overlap, overlap.all_masks
    )
    # A short item must match in full, so its seeds at position 0 are enough to find every copy.
    item_seeds = long_seeds.union(short_seeds.filter("position = 0"))
    match_length = least("length", lit(overlap.window)).alias("needed")
    grouped_seeds = item_seeds.groupBy(
        "seed", col("around").alias("expected"), match_length
    )
    passages = grouped_seeds.agg(sort_array(collect_set("item_id")).alias("items"))
    return materialize(
        passages.withColumn("item_set", xxhash64("items")), "benchmark-seeds"
    )


def _find_overlapping_words(
    docs: DataFrame, passages: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the position (``word``) of each document word in a verified passage match."""
    no_short_items = passages.filter(col("needed") < overlap.window).isEmpty()
    masks = overlap.masks if no_short_items else overlap.all_masks
    candidates = _extract_seeds(
        docs, identity(), overlap, masks, _build_bloom_filter(passages)
    )
    matches = lookup_join(candidates, passages.drop("items"), ["seed"], "inner")
    verified = matches.withColumn("place", explode(_verified_positions(overlap)))
    word_position = col("position") - overlap.lead + col("place") - 1
    return verified.select(*DOCUMENT_KEY, "item_set", word_position.alias("word"))


def _verified_positions(overlap: OverlapConfig) -> Column:
    """Return the 1-based context positions covered by a window within the substitution limit."""
    match_length = col("needed")
    is_short = match_length < overlap.window
    max_mismatches = when(is_short, overlap.short_substitutions).otherwise(
        overlap.substitutions
    )

    def score_mismatch(word: Column, expected: Column) -> Column:
        # Positions outside either text are null; the penalty rejects any window that includes one.
        return coalesce((word != expected).cast("int"), lit(overlap.window))

    def find_covered_positions(mismatches: Column) -> Column:
        def is_match(start: Column) -> Column:
            window = F.slice(mismatches, start, match_length)
            return aggregate(window, lit(0), lambda acc, x: acc + x) <= max_mismatches

        starts = F.filter(sequence(lit(1), lit(overlap.lead + 1)), is_match)
        positions = transform(
            starts, lambda start: sequence(start, start + match_length - 1)
        )
        return array_distinct(flatten(positions))

    return bind(zip_with("around", "expected", score_mismatch), find_covered_positions)


def _extract_seeds(
    texts: DataFrame,
    keys: list[Column],
    overlap: OverlapConfig,
    masks: Sequence[str],
    wanted: Broadcast | None = None,
) -> DataFrame:
    """Return one row per ``seed`` with keys, text ``length``, ``position`` and context ``around``.

    ``wanted`` is an optional broadcast Bloom filter used to prefilter the seeds.
    """
    word_hashes = transform(
        normalized_words(sanitized_text()), lambda word: xxhash64(word)
    )
    hashed_texts = texts.select(*keys, word_hashes.alias("words"))
    key_schema = hashed_texts.drop("words").schema.toDDL()
    schema = (
        f"{key_schema}, seed bigint, length int, position int, around array<bigint>"
    )
    hash_seeds = partial(_hash_seeds, overlap=overlap, masks=masks, wanted=wanted)
    return hashed_texts.mapInArrow(hash_seeds, schema)


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(expr("bit div 64").alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _hash_seeds(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapConfig,
    masks: Sequence[str],
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["words"].flatten().to_numpy().view(np.uint64)
        for mask_index, mask in enumerate(masks):
            seeds = np.full(max(len(words) - len(mask) + 1, 0), mask_index, np.uint64)
            for offset in _mask_offsets(mask):
                seeds = (seeds ^ words[offset : offset + len(seeds)]) * _HASH_MULTIPLIER
            starts = np.arange(len(seeds))
            for shift in _PROBE_SHIFTS if wanted else ():
                bit_index = (seeds >> shift).astype(np.int64) & (
                    8 * len(wanted.value) - 1
                )
                is_set = wanted.value[bit_index >> 3] >> (bit_index & 7) & 1 == 1
                seeds, starts = seeds[is_set], starts[is_set]
            for chunk_start in range(0, len(seeds), _SEED_BATCH_SIZE):
                chunk = slice(chunk_start, chunk_start + _SEED_BATCH_SIZE)
                yield _with_seed_context(
                    batch, seeds[chunk], starts[chunk], len(mask), overlap
                )


def _with_seed_context(
    batch: pa.RecordBatch,
    seeds: np.ndarray,
    starts: np.ndarray,
    span: int,
    overlap: OverlapConfig,
) -> pa.RecordBatch:
    """Build a batch of seeds with their context words, dropping any that cross a text boundary."""
    lengths = batch["words"].value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    rows = np.searchsorted(ends, starts, side="right")
    in_bounds = starts + span <= ends[rows]
    seeds = seeds[in_bounds]
    starts = starts[in_bounds]
    rows = rows[in_bounds]
    positions = starts - (ends - lengths)[rows]

    offsets = np.arange(-overlap.lead, overlap.window)
    out_of_bounds = (offsets < -positions[:, None]) | (
        offsets >= (ends[rows] - starts)[:, None]
    )
    indices = pa.array((starts[:, None] + offsets).ravel(), mask=out_of_bounds.ravel())
    bounds = np.arange(len(rows) + 1) * len(offsets)
    keys = batch.drop_columns("words").take(rows)
    return pa.record_batch(
        {
            **dict(zip(keys.column_names, keys.columns)),
            "seed": seeds.view(np.int64),
            "length": lengths[rows],
            "position": positions.astype(np.int32),
            "around": pa.ListArray.from_arrays(
                bounds, batch["words"].flatten().take(indices)
            ),
        }
    )
