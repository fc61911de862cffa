"""Passage-level deduplication using a sliding window of sentences.

Each span of a few consecutive sentences is hashed, and the hashes are joined across the corpus.
Sentences covered by any occurrence of a span after the first are removed.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    make_valid_utf8,
    sort_array,
    when,
)
from xxhash import xxh3_64_digest

from ledgerwake.llm.corpus import (
    DOCUMENT_KEY,
    identity,
    unpack,
    sanitized_text,
    join_document_results,
)
from ledgerwake.llm.repeats import after_first, repeated
from ledgerwake.llm.workers import make_row_udf

# A newline, a CJK terminator, or a terminator before whitespace; includes trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[\n。！？.!?…](?:(?<=[\n。！？])\s*|["'”’»)\]]*\s+)"""
)
_SPANS_TYPE = "struct<span: array<bigint>, words: array<bigint>, start: array<int>, end: array<int>>"
_RANGES_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanThreshold:
    """Minimum length for a repeated span to count as a duplicate rather than a coincidence.

    A span needs ``sentences`` sentences and ``min_words`` words, so that "Yes. No. Thanks." is
    ignored. Fewer sentences qualify if they contain ``ample_words`` words, so that passages with
    long sentences are still detected.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.ample_words) < 1:
            raise ValueError("all lengths must be positive")

    def shortest_ends(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the shortest qualifying span starting at each sentence.

        The end exceeds the number of sentences if no span qualifies.
        """
        word_offsets = np.concatenate([[0], np.cumsum(word_counts)])
        ends_by_sentences = np.arange(len(word_counts)) + self.sentences
        default_ends = np.maximum(
            ends_by_sentences,
            word_offsets.searchsorted(word_offsets[:-1] + self.min_words),
        )
        return np.minimum(
            default_ends,
            word_offsets.searchsorted(word_offsets[:-1] + self.ample_words),
        )


def remove_repeated_passages(
    docs: DataFrame, length: SpanThreshold = SpanThreshold()
) -> DataFrame:
    """Remove sentence spans from ``text`` that meet the length threshold and occurred earlier.

    Adds ``removed_spans``, the removed code point ranges in the original text. Earlier means in a
    document with a smaller id, or at a lower offset in the same text. Sentences are compared by
    their words, ignoring spacing, and a span is keyed by its 64-bit hash and word count.

    Null and empty texts are unchanged, long texts are never truncated, and a text becomes empty if
    all its sentences are removed. Null ids sort last. Rows with the same id and text are treated as
    one document: they get the same result and don't count as duplicates of each other.
    """
    spark = docs.sparkSession
    span_key = ["span", "words"]
    hash_spans_udf = make_row_udf(
        spark, partial(_hash_spans, length=length), _SPANS_TYPE
    )
    spans = (
        docs.select(*identity(), hash_spans_udf(sanitized_text()).alias("spans"))
        .select(*DOCUMENT_KEY, "spans.*")
        .select(*DOCUMENT_KEY, inline(arrays_zip(*span_key, "start", "end")))
    )
    covered = sort_array(collect_set(array("start", "end"))).alias("covered")
    duplicate_ranges = (
        after_first(repeated(spans, span_key), span_key)
        .groupBy(*DOCUMENT_KEY)
        .agg(covered)
    )

    affected_text = when(col("covered").isNotNull(), make_valid_utf8("doc.text"))
    deduped = make_row_udf(
        spark, _remove_ranges, f"struct<text: string, cuts: {_RANGES_TYPE}>"
    )(affected_text, "covered")
    return unpack(
        join_document_results(docs, duplicate_ranges),
        text=coalesce(deduped["text"], "doc.text"),
        removed_spans=deduped["cuts"],
    )


def find_sentence_boundaries(text: str) -> list[int]:
    """Return the sentence start offsets and the final end offset. No sentence is blank."""
    indent = len(text) - len(text.lstrip())
    if indent == len(text):
        return [0]
    bounds = [
        0,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, indent)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _hash_spans(text: str, length: SpanThreshold) -> tuple[np.ndarray, ...]:
    """Hash the shortest qualifying span starting at each sentence, and the shortest ending there.

    Any longer passage is a union of these spans, so they fully cover every repeated passage.
    """
    bounds = find_sentence_boundaries(text)
    sentences = [text[start:end].split() for start, end in pairwise(bounds)]
    digests = b"".join(
        [xxh3_64_digest(" ".join(words).encode()) for words in sentences]
    )
    word_counts = np.fromiter(map(len, sentences), np.int64)
    num_sentences = len(sentences)

    indices = np.arange(num_sentences)
    starts = np.concatenate(
        [indices, num_sentences - length.shortest_ends(word_counts[::-1])]
    )
    ends = np.concatenate([length.shortest_ends(word_counts), num_sentences - indices])
    in_bounds = (starts >= 0) & (ends <= num_sentences)
    starts, ends = np.divmod(
        np.unique((starts * (num_sentences + 1) + ends)[in_bounds]), num_sentences + 1
    )

    digest_ranges = zip((8 * starts).tolist(), (8 * ends).tolist())
    hashes = np.frombuffer(
        b"".join([xxh3_64_digest(digests[a:b]) for a, b in digest_ranges]), "<i8"
    )
    word_offsets = np.concatenate([[0], np.cumsum(word_counts)])
    char_offsets = np.array(bounds, np.int32)
    return (
        hashes,
        word_offsets[ends] - word_offsets[starts],
        char_offsets[starts],
        char_offsets[ends],
    )


def _remove_ranges(
    text: str | None, covered: list[list[int]] | None
) -> tuple[str | None, list]:
    """Remove the sorted ``covered`` ranges and return the remaining text and the ranges removed."""
    if text is None:
        return None, []
    merged = covered[:1]
    for start, end in covered[1:]:
        if start > merged[-1][1]:
            merged.append([start, end])
        else:
            merged[-1][1] = max(merged[-1][1], end)
    removed_ranges = [
        (start, _adjust_end_for_line_break(text, start, end)) for start, end in merged
    ]
    gaps = pairwise([(0, 0), *removed_ranges, (len(text), len(text))])
    return "".join(text[start:end] for (_, start), (end, _) in gaps), removed_ranges


def _adjust_end_for_line_break(text: str, start: int, end: int) -> int:
    """Return a removal's end offset, preserving the trailing line break if it starts mid-line."""
    if start == 0 or text[start - 1] == "\n":
        return end
    line_break = text.find("\n", start + len(text[start:end].rstrip()), end)
    return end if line_break < 0 else line_break
