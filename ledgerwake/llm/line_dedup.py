"""Deduplication of repeated runs of lines by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window of
``min_lines`` lines as a fingerprint, so two copies of a run that long always share one. Only the
fingerprints, about ``2 / (min_lines + 1)`` of all lines, are joined across the corpus.

Each matched fingerprint is then expanded to every run of ``min_lines`` lines that contains it.
Identical runs are grouped rather than compared pairwise, which finds the first occurrence even if
the fingerprinted line appears earlier in a different context. Fingerprints are at most one window
apart, so their expansions overlap and cover a duplicate run of any length.

A line may be a whole paragraph, so a shorter run also qualifies if it has at least ``ample_words``
words or is the entire text. Such a run does not fill a window and is fingerprinted directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerwake.llm.corpus import (
    DOCUMENT_KEY,
    identity,
    unpack,
    sanitized_text,
    join_document_results,
)
from ledgerwake.llm.expressions import bind
from ledgerwake.llm.repeats import after_first, repeated

MIN_LINES = 3
SHORT_RUN_MIN_WORDS = 30


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, ample_words: int = SHORT_RUN_MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines or ``ample_words`` whitespace-separated
    words. A text below both thresholds is removed if an earlier text consists of the same lines.

    Adds ``removed_lines``, the 0-based numbers of the removed lines. Occurrences are ordered by
    document id, then by position in the text. A run may overlap its earlier copy, so a line
    repeated many times in a row is kept once. Lines are trimmed before comparison. Blank lines
    neither count towards nor break a run, and are removed along with a run that encloses them.

    Null and empty texts are unchanged, long texts are not truncated, and a text with every line
    removed becomes empty. Null ids sort last. Rows with the same id and text are treated as one
    document: they get the same result and are not deduplicated against each other.
    """
    if min(min_lines, ample_words) < 1:
        raise ValueError("min_lines and ample_words must be positive")
    fingerprint_col = bind(
        _hash_lines(sanitized_text(), ample_words),
        lambda lines: _compute_fingerprints(lines, min_lines, ample_words),
    )
    # Use two selects to avoid rehashing the whole text for each of its fingerprints.
    fingerprints = docs.select(*identity(), "text").select(
        *DOCUMENT_KEY, inline(fingerprint_col)
    )
    matches = repeated(fingerprints, ["fingerprint"])
    runs = matches.select(
        *DOCUMENT_KEY, inline(_candidate_runs(col("around"), min_lines))
    )
    removals = (
        after_first(runs, ["run"])
        .select(*DOCUMENT_KEY, explode(sequence("start", "last")).alias("line"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
    text = col("doc.text")
    removed = col("removed")
    return unpack(
        join_document_results(docs, removals),
        text=when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        removed_lines=coalesce(removed, array().cast("array<int>")),
    )


def _hash_lines(text: Column, ample_words: int) -> Column:
    """Return each non-blank line's ``number``, ``hash`` and ``words`` (up to ``ample_words``)."""

    def to_line_struct(line: Column, line_no: Column) -> Column:
        n_words = F.size(split(line, r"\s+", ample_words))
        fields = (
            line_no.alias("number"),
            xxhash64(line).alias("hash"),
            n_words.alias("words"),
        )
        return when(line != "", struct(*fields))

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r\f\v")))
    return array_compact(transform(trimmed, to_line_struct))


def _compute_fingerprints(lines: Column, window: int, ample_words: int) -> Column:
    """Return each ``fingerprint`` with the context lines (``around``) used to expand a match."""
    short_runs = [
        _fingerprint_short_runs(lines, size, ample_words) for size in range(1, window)
    ]
    return flatten(array_compact(array(_winnow(lines, window), *short_runs)))


def _window_starts(lines: Column, window: int | Column) -> Column:
    """Return the 1-based start position of every full window, or null if there are none."""
    n_windows = F.size(lines) - window + 1
    return when(n_windows > 0, sequence(lit(1), n_windows))


def _winnow(lines: Column, window: int) -> Column:
    """Return each window's minimum hash as a ``fingerprint``, with context lines in ``around``.

    A line selected by several windows is returned once.
    """

    def find_min_position(start: Column) -> Column:
        hashes = F.slice(lines, start, window)["hash"]
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def with_context(position: Column) -> Column:
        start = greatest(position - window + 1, lit(1))
        return struct(
            element_at(lines, position)["hash"].alias("fingerprint"),
            F.slice(lines, start, position + window - start).alias("around"),
        )

    positions = array_distinct(
        transform(_window_starts(lines, window), find_min_position)
    )
    return transform(positions, with_context)


def _fingerprint_short_runs(lines: Column, size: int, ample_words: int) -> Column:
    """Fingerprint each ``size``-line run that meets the word threshold or is the entire text."""

    def is_eligible(run: Column) -> Column:
        n_words = aggregate(run, lit(0), lambda acc, line: acc + line["words"])
        return (n_words >= ample_words) | (F.size(lines) == size)

    def to_fingerprint(run: Column) -> Column:
        return struct(xxhash64(run["hash"]).alias("fingerprint"), run.alias("around"))

    runs = transform(
        _window_starts(lines, size), lambda start: F.slice(lines, start, size)
    )
    return transform(F.filter(runs, is_eligible), to_fingerprint)


def _candidate_runs(context: Column, window: int) -> Column:
    """Return each hash ``run`` containing a fingerprint, with its ``start`` and ``last`` line."""
    size = least(F.size(context), lit(window))
    return transform(
        _window_starts(context, size),
        lambda start: struct(
            F.slice(context, start, size)["hash"].alias("run"),
            element_at(context, start)["number"].alias("start"),
            element_at(context, start + size - 1)["number"].alias("last"),
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return array_join(
            transform(remaining, lambda line_no: get(lines, line_no)), "\n"
        )

    return bind(split(text, "\n"), rebuild_text)
