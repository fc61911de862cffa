"""Secret detection using regex patterns and guessing-cost estimates for credential values.

Three patterns find the *base* spans: long values assigned to a credential name (``assign``, the
whole assignment), cloud access keys (``access``) and long hexadecimal strings (``hex``).

In addition, every value in a credential context is split into its minimum-cost sequence of words,
dates, repeats, keyboard walks and brute-force segments. A high-cost value is a ``strong`` secret.
A low-cost value is a ``weak`` password, unless it contains only plain words and filler, as in
"password: required" or "token=xxxxxxxx". The dictionary comes from the corpus, ranked by frequency.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    size,
    struct,
    try_element_at,
    when,
)

from ledgerwake.llm.corpus import sanitized_text
from ledgerwake.llm.guess_cost import (
    MAX_SEGMENT_LENGTH,
    SEPARATORS,
    Segment,
    find_min_cost_segmentation,
)
from ledgerwake.llm.workers import make_row_udf
from ledgerwake.session import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "strong", "weak")
DICTIONARY_WORDS = 30_000
STRONG_BITS = 40.0
MIN_SECRET_LENGTH = 6

# Common words in passwords and password placeholders, most likely first.
PASSWORD_WORDS = """
    password admin welcome letmein secret login master changeme default test guest root user pass
    dragon monkey football baseball sunshine princess shadow iloveyou summer winter spring autumn
    example sample dummy placeholder redacted hidden required none null true false your here token
    key api value string
""".split()

# Base kind -> (pattern, capture group to length-check, minimum length).
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
# A value following a credential name or CLI option, or a password embedded in a URL.
_CREDENTIAL_VALUE_PATTERN = re.compile(
    r"""
    (?: (?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret)[-_ ]?key)
        ["']? (?:[ ]*(?:=>|:=|[:=])[ ]*|[ ]is:?[ ]+)
      | --pass(?:word)?[ ]+ )
    (?: "([^"\n]+)" | '([^'\n]+)' | ([^\s"']*[^\s"'.,;:)]) )
    | ://[^\s:/@]+:([^\s/@]+)@
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# A reference to a secret stored elsewhere, such as ${NAME}, <name> or a function call.
_VARIABLE_REFERENCE_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|<.*>$|%\w+%$|[A-Za-z_.]+[(\[]"
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, guess_bits: double>>"


def get_frequent_words(docs: DataFrame, max_words: int = DICTIONARY_WORDS) -> list[str]:
    """Return the ``max_words`` most frequent repeated words of three or more letters.

    A histogram determines a frequency cutoff first, so that tasks don't each send their own top
    ``max_words`` words to be merged.
    """
    word_array = regexp_extract_all(lower(sanitized_text()), lit(r"\p{L}{3,}"), 0)
    words = docs.select(explode(word_array).alias("word")).filter(
        length("word") <= MAX_SEGMENT_LENGTH
    )
    counts = materialize(
        words.groupBy("word").count().filter("count > 1"), "word-counts"
    )
    bucket = floor(8 * log2("count"))
    min_bucket, total_words = 0, 0
    for min_bucket, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_words := total_words + bucket_size) >= max_words:
            break
    ranked = counts.filter(bucket >= min_bucket).orderBy(desc("count"), "word")
    return [row.word for row in ranked.limit(max_words).collect()]


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    strong_bits: float = STRONG_BITS,
) -> DataFrame:
    """Add a ``secrets`` column with each span's ``kind``, ``start``, ``end`` and ``guess_bits``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then in ``KINDS``
    order, and different kinds may overlap. Base spans have a null ``guess_bits``. ``words`` is the
    attacker's dictionary, most likely first, and defaults to ``get_frequent_words(docs)``.

    Null or empty text has no spans, and long texts and values are never truncated. Rows are
    processed independently, so duplicate rows and null ids need no special handling.
    """
    dictionary = dict.fromkeys(
        [*PASSWORD_WORDS, *(get_frequent_words(docs) if words is None else words)]
    )
    ranks = {word: rank for rank, word in enumerate(dictionary, 1)}
    scan = partial(find_secrets, word_ranks=ranks, strong_bits=strong_bits)
    return docs.withColumn(
        "secrets", make_row_udf(docs.sparkSession, scan, _SPANS_TYPE)(sanitized_text())
    )


def build_masking_edits(secrets: Column, mask: str = "[SECRET]") -> Column:
    """Build edits (``start``, ``end``, ``replacement``) that mask the spans, merging overlaps."""

    def build_edit(start: Column, end: Column) -> Column:
        fields = start.alias("start"), end.alias("end"), lit(mask).alias("replacement")
        return array(struct(*fields))

    def merge_span(edits: Column, span: Column) -> Column:
        last = try_element_at(edits, lit(-1))
        merged = build_edit(last["start"], greatest(last["end"], span["end"]))
        return when(
            span["start"] < last["end"],
            concat(F.slice(edits, 1, size(edits) - 1), merged),
        ).otherwise(concat(edits, build_edit(span["start"], span["end"])))

    empty_edits = array().cast(
        "array<struct<start: int, end: int, replacement: string>>"
    )
    return aggregate(secrets, empty_edits, merge_span)


def find_secrets(
    text: str, word_ranks: Mapping[str, int], strong_bits: float
) -> list[tuple]:
    """Return the secret spans in one text, in the format and order of ``scan_secrets``."""
    spans = [
        (kind, *match.span(), None)
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    for start, value in _find_credential_values(text):
        bits, segments = find_min_cost_segmentation(value, word_ranks)
        if bits >= strong_bits:
            spans.append(("strong", start, start + len(value), bits))
        elif not all(
            _is_filler(segment, value[segment.start : segment.end])
            for segment in segments
        ):
            spans.append(("weak", start, start + len(value), bits))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_credential_values(text: str) -> Iterator[tuple[int, str]]:
    for match in _CREDENTIAL_VALUE_PATTERN.finditer(text):
        value = match[match.lastindex]
        if len(value) >= MIN_SECRET_LENGTH and not _VARIABLE_REFERENCE_PATTERN.match(
            value
        ):
            yield match.start(match.lastindex), value


def _is_filler(segment: Segment, text: str) -> bool:
    if segment.pattern == "repeat":
        return len(set(text)) == 1
    return segment.pattern == "word" and text.isalpha() or not text.strip(SEPARATORS)
