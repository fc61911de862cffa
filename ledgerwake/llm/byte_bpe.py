"""Byte-level byte-pair encoding (BPE) and decoding as Spark higher-order functions.

Each text is split into words, and ``aggregate`` applies the ranked merges to the bytes of each
distinct word, looking up ranks in a literal map. Decoding concatenates the tokens' bytes.

Joining all distinct words back to their occurrences would shuffle several times the corpus size.
Instead, common words are encoded once per job, and other words once per block of consecutive
documents that contains them. No text is shuffled, and memory is bounded by the block size.
Python performs no merges: it deduplicates each block's words and looks up the common ones.

Every merge step scans the whole word, so long words are first split at *safe split points*: byte
pairs that occur in no token. No merge can cross these points, so the token ids are unchanged.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
)

from ledgerwake.llm.corpus import sanitized_text
from ledgerwake.llm.expressions import bind, large_literal
from ledgerwake.llm.vocabulary import SPLIT_PATTERN, get_matching_characters, read_ranks
from ledgerwake.llm.word_cache import common_words, index_words, share
from ledgerwake.llm.workers import coalesce_batches, prepare_workers

BLOCK_BYTES = 12 * 1024 * 1024
LONG_WORD_BYTES = 64

# During merging, a word is a byte array in which each token is one four-byte UTF-8 character.
# These symbols sort by rank, and a plain string replacement applies a merge across the word.
_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
# Spark map lookups are linear scans, so the rank map is hash-bucketed into many small maps.
_BUCKETS = 2**15
_BLOCK_SCHEMA = (
    "other_words array<string>, common_runs array<array<int>>, "
    "docs array<struct<doc_id: bigint, parts: array<int>>>"
)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without special tokens or other columns.

    Each match of ``pattern`` is encoded independently. Null or empty text yields no tokens, texts
    and words are never truncated, and duplicate rows and null ids are preserved.
    Letters and digits include those that tiktoken recognizes but an older JVM does not.
    """
    prepare_workers(docs.sparkSession)
    rank_map = _rank_map(ranks_path)
    encode_word = partial(
        _apply_bpe_merges, rank_map=col("rank_map"), alphabet=_alphabet(ranks_path)
    )
    words = regexp_extract_all(sanitized_text(), lit(_to_java_regex(pattern)), 0)
    frequent_words = common_words(docs, words).withColumn("rank_map", rank_map)
    common = share(frequent_words.select("word", encode_word(col("word")).alias("ids")))

    blocks = docs.select(col("doc_id").cast("bigint"), words.alias("words")).mapInArrow(
        partial(_build_blocks, common=common, seams=_safe_split_table(ranks_path)),
        _BLOCK_SCHEMA,
    )
    part_ids = concat(
        transform("other_words", lambda word: encode_word(word)), "common_runs"
    )
    documents = inline(bind(part_ids, _assemble_documents))
    assembled = blocks.withColumn("rank_map", rank_map).select(documents)
    return assembled.select("doc_id", flatten("part_ids").alias("token_ids"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` bytes, skipping null or unknown tokens."""
    by_rank = {rank: token for token, rank in read_ranks(ranks_path).items()}
    pieces = large_literal(
        pa.array([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)])
    )
    token_bytes = transform("token_ids", lambda token_id: get("pieces", token_id))
    # The casts only reinterpret bytes, so that concat_ws accepts tokens that end mid-character.
    decoded = (
        concat_ws("", token_bytes.cast("array<string>")).cast("binary").alias("decoded")
    )
    return encoded.withColumn("pieces", pieces).select("doc_id", "token_ids", decoded)


def _to_java_regex(pattern: str) -> str:
    """Adapt a pattern to Java's ASCII-only whitespace shorthand and older Unicode version."""
    for character_class in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(
            character_class, _extend_character_class(character_class)
        )
    return pattern.replace(r"\s", r"\p{IsWhite_Space}").replace(
        r"\S", r"\P{IsWhite_Space}"
    )


@lru_cache(maxsize=2)
def _extend_character_class(character_class: str) -> str:
    """Extend the class with code points that tiktoken matches but the JVM treats as unassigned."""
    unassigned = regexp_replace(
        lit(get_matching_characters(character_class)), r"\P{Cn}+", ""
    )
    [missing_chars] = (
        SparkSession.active().range(1, numPartitions=1).select(unassigned).first()
    )
    consecutive_groups = groupby(
        enumerate(missing_chars), lambda item: ord(item[1]) - item[0]
    )
    runs = [[character for _, character in run] for _, run in consecutive_groups]
    ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    # Java checks ranges sequentially; the intersection lets assigned characters skip that scan.
    return (
        rf"[{character_class}[\p{{Cn}}&&[{ranges}]]]"
        if missing_chars
        else character_class
    )


def _apply_bpe_merges(word: Column, rank_map: Column, alphabet: str) -> Column:
    """Encode a word as token ids by merging its lowest-ranked pair until no merge applies."""

    def make_state(symbols: Column, done: bool) -> Column:
        return struct(symbols.cast("binary").alias("symbols"), lit(done).alias("done"))

    def lookup_merge(pair: Column) -> Column:
        return get(rank_map, crc32(pair).bitwiseAND(_BUCKETS - 1).cast("int"))[pair]

    def apply_merge(symbols: Column, merge: Column) -> Column:
        token = substring(merge, 1, 1)
        pair = substring(merge, 2, 2)
        merged = replace(symbols.cast("string"), pair, token)
        return when(merge.isNull(), make_state(symbols, True)).otherwise(
            make_state(merged, False)
        )

    def merge_best_pair(acc: Column, _: Column) -> Column:
        symbols = acc["symbols"]
        pairs = _ngrams(symbols, 2)
        best_merge = array_min(transform(pairs, lookup_merge)).cast("string")
        return when(acc["done"], acc).otherwise(
            bind(best_merge, partial(apply_merge, symbols))
        )

    def to_token_ids(acc: Column) -> Column:
        symbols = _ngrams(acc["symbols"], 1)
        return transform(
            symbols, lambda symbol: F.ascii(symbol.cast("string")) - _FIRST_SYMBOL
        )

    byte_chars = bytes(range(256)).decode("latin-1")
    byte_symbols = translate(
        F.decode(word.cast("binary"), "ISO-8859-1"), byte_chars, alphabet
    )
    steps = array_repeat(lit(0), octet_length(word) - 1)
    return aggregate(
        steps, make_state(byte_symbols, False), merge_best_pair, to_token_ids
    )


def _ngrams(symbols: Column, n: int) -> Column:
    """Return all symbol n-grams, or the whole sequence as one item if it is shorter than ``n``."""
    width = n * _SYMBOL_BYTES
    last_start = greatest(length(symbols) - (width - 1), lit(1))
    starts = sequence(lit(1), last_start, lit(_SYMBOL_BYTES))
    return transform(starts, lambda start: substring(symbols, start, width))


def _rank_to_symbol(rank: int) -> str:
    return chr(_FIRST_SYMBOL + rank)


def _alphabet(ranks_path: str) -> str:
    """Return the symbols of the single-byte tokens, ordered by byte value."""
    ranks = read_ranks(ranks_path)
    return "".join(_rank_to_symbol(ranks[bytes([byte])]) for byte in range(256))


def _rank_map(ranks_path: str) -> Column:
    """Build a bucketed map from each mergeable pair to its merged symbol followed by the pair."""
    buckets = [[] for _ in range(_BUCKETS)]
    for left, right, rank in _derive_merges(ranks_path):
        pair = (_rank_to_symbol(left) + _rank_to_symbol(right)).encode()
        buckets[zlib.crc32(pair) % _BUCKETS].append(
            (pair, _rank_to_symbol(rank).encode() + pair)
        )
    return large_literal(pa.array(buckets, pa.map_(pa.binary(), pa.binary())))


@lru_cache(maxsize=4)
def _derive_merges(ranks_path: str) -> list[tuple[int, int, int]]:
    """Return the left, right and merged ranks for each multi-byte token.

    A rank file does not list merge pairs. However, a token's bytes merge in the same order in any
    context, so encoding the token using only lower ranks recovers its pair.
    """
    ranks, merges = read_ranks(ranks_path), []
    for token, rank in ranks.items():
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(a + b, rank), i) for i, (a, b) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"{token!r} in {ranks_path} is no merge of two earlier tokens"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges.append((ranks[parts[0]], ranks[parts[1]], rank))
    return merges


@lru_cache(maxsize=4)
def _safe_split_table(ranks_path: str) -> np.ndarray:
    """Build a mask of the byte pairs that are safe to split, excluding mid-character splits."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for token in read_ranks(ranks_path) for pair in pairwise(token)}:
        can_split[pair] = False
    return can_split


def _split_long_words(
    texts: pa.ListArray, seams: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split long words at safe split points, and return the flattened words and text offsets."""
    words = texts.flatten()
    text_offsets = np.append(0, np.cumsum(texts.value_lengths().to_numpy()))
    lengths = pc.binary_length(words).to_numpy()
    long_indices = np.flatnonzero(lengths > LONG_WORD_BYTES)
    chunks, offset_shifts, next_index = [], [0], 0
    for index in long_indices:
        word = words[index].as_buffer()
        word_bytes = np.frombuffer(word, np.uint8)
        offsets = np.flatnonzero(
            np.r_[True, seams[word_bytes[:-1], word_bytes[1:]], True]
        ).astype("i4")
        fragments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), word
        )
        chunks += [words[next_index:index], fragments.cast(words.type)]
        offset_shifts.append(offset_shifts[-1] + len(fragments) - 1)
        next_index = index + 1
    adjusted_offsets = (
        text_offsets + np.array(offset_shifts)[long_indices.searchsorted(text_offsets)]
    )
    return pa.concat_arrays([*chunks, words[next_index:]]), adjusted_offsets


def _build_blocks(
    batches: Iterator[pa.RecordBatch], common: Broadcast[pa.Table], seams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, representing each document as a list of indices in ``parts``.

    Each index refers either to one of the distinct ``other_words``, which still need encoding, or
    to a run of common words, whose token ids are cached.
    """
    for block in coalesce_batches(batches, BLOCK_BYTES):
        words, doc_starts = _split_long_words(block["words"], seams)
        word_indices, common_ids, uncached_words = index_words(words, common.value)
        is_uncached = word_indices >= len(common_ids)
        uncached_positions = np.flatnonzero(is_uncached)
        part_starts = np.unique(
            np.concatenate([doc_starts, uncached_positions, uncached_positions + 1])
        )[:-1]
        is_run = ~is_uncached[part_starts]

        cached_ids = common_ids.take(pa.array(word_indices, mask=is_uncached))
        run_offsets = cached_ids.offsets.to_numpy()[
            np.append(part_starts[is_run], len(word_indices))
        ]
        run_indices = len(uncached_words) + np.cumsum(is_run) - 1
        parts = np.where(
            is_run, run_indices, word_indices[part_starts] - len(common_ids)
        ).astype("i4")
        doc_parts = pa.ListArray.from_arrays(
            part_starts.searchsorted(doc_starts), parts
        )
        row = {
            "other_words": uncached_words,
            "common_runs": pa.ListArray.from_arrays(run_offsets, cached_ids.values),
            "docs": pa.StructArray.from_arrays(
                [block["doc_id"], doc_parts], ["doc_id", "parts"]
            ),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(items)], items)
                for name, items in row.items()
            }
        )


def _assemble_documents(part_ids: Column) -> Column:
    def with_tokens(doc: Column) -> Column:
        doc_part_ids = transform(doc["parts"], lambda part: get(part_ids, part))
        return struct(doc["doc_id"].alias("doc_id"), doc_part_ids.alias("part_ids"))

    return transform("docs", with_tokens)
