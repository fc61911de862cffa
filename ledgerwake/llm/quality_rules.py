"""Quality filtering with a short-circuiting cascade of rules.

A document is kept if no rule rejects it, and evaluation stops at the first rejection. The cascade
is cheapest when rules are ordered by rejection rate per unit cost. Both are estimated on a sample,
on the executors that will run the filter. Rule order affects cost, never which documents are kept.

The default thresholds follow Rae et al., "Scaling Language Models" (2021), where that paper defines
the rule. No rule depends on a language-specific vocabulary.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from ledgerwake.llm.corpus import sample_documents, sanitized_text
from ledgerwake.llm.workers import make_row_udf

SAMPLE_DOCUMENTS = 2_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CONTROL_BYTES = bytes(set(range(0x20)) - set(_WHITE_SPACE))
_NON_ALPHA_WORD_PATTERN = re.compile(r"[ \t-\r](?:[^\w \t-\r]|[\d_])++(?![^ \t-\r])")


class Text:
    """Lazily computed metrics for a UTF-8 text.

    Words are separated by ASCII whitespace, and lines by line feeds.
    """

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def words(self) -> list[bytes]:
        return self.content.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.content) - self.count_bytes(_WHITE_SPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_bytes(_SYMBOLS)

    @cached_property
    def line_counts(self) -> Counter:
        """Occurrence count of each non-blank line."""
        return Counter(line for line in self.content.split(b"\n") if line.strip())

    @property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.line_counts.total() - len(self.line_counts)

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = np.fromiter(map(counts.get, trigrams), np.int64) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

    def count_bytes(self, wanted: bytes) -> int:
        return len(self.content) - len(self.content.translate(None, wanted))


Rule = Callable[[Text], bool]


def too_few_words(text: Text) -> bool:
    return text.n_words < 50


def repeated_phrases(text: Text) -> bool:
    return 100 * text.n_repeat_words > 50 * text.n_words


def odd_word_length(text: Text) -> bool:
    return not 3 * text.n_words <= text.word_chars <= 10 * text.n_words


def too_many_symbols(text: Text) -> bool:
    return text.n_symbols > 0 and 10 * text.n_symbols > text.n_words


def repeated_lines(text: Text) -> bool:
    duplicate_bytes = sum(
        len(line) * (count - 1) for line, count in text.line_counts.items()
    )
    return 5 * duplicate_bytes > len(text.content)


def too_few_letters(text: Text) -> bool:
    return (
        5 * len(_NON_ALPHA_WORD_PATTERN.findall(" " + text.content.decode()))
        > text.n_words
    )


def broken_characters(text: Text) -> bool:
    n_invalid = text.count_bytes(_CONTROL_BYTES) + text.content.count("\ufffd".encode())
    return 100 * n_invalid > len(text.content)


RULES = (
    too_few_words,
    repeated_phrases,
    odd_word_length,
    too_many_symbols,
    repeated_lines,
    too_few_letters,
    broken_characters,
)


@dataclass(frozen=True)
class Estimate:
    """A rule's cost in seconds per document and its rejection rate on documents that reach it."""

    rule: Rule
    seconds: float
    rejection: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_DOCUMENTS
) -> list[Estimate]:
    """Order rules by rejection rate per unit cost, profiled on about ``sample_size`` documents.

    Rules often reject the same documents, so each step greedily selects the best rule for the
    documents that passed all earlier rules. Ties go to the cheaper rule.
    """
    schema = "struct<rejected: array<boolean>, seconds: array<double>>"
    profile_udf = make_row_udf(
        docs.sparkSession, partial(_try_all, rules=rules), schema
    )
    profiles = sample_documents(docs, sample_size).select(
        profile_udf(sanitized_text().cast("binary")).alias("trial")
    )
    times = array(*(F.sum(col("trial.seconds")[i]) for i in range(len(rules))))
    groups = profiles.groupBy("trial.rejected").agg(
        F.count("*").alias("size"), times.alias("times")
    )
    remaining = groups.collect()

    n_sampled = max(sum(group.size for group in remaining), 1)
    costs = {
        i: sum(group.times[i] for group in remaining) / n_sampled
        for i in range(len(rules))
    }
    plan = []
    while costs:
        n_rejected = {
            i: sum(group.size for group in remaining if group.rejected[i])
            for i in costs
        }
        best = max(
            costs, key=lambda i: (n_rejected[i] / max(costs[i], 1e-9), -costs[i])
        )
        n_remaining = max(sum(group.size for group in remaining), 1)
        plan.append(
            Estimate(rules[best], costs.pop(best), n_rejected[best] / n_remaining)
        )
        remaining = [group for group in remaining if not group.rejected[best]]
    return plan


def apply_quality_rules(
    docs: DataFrame, plan: Sequence[Estimate] | None = None, counts: Sequence[str] = ()
) -> DataFrame:
    """Add a ``kept`` flag, the ``rejected_by`` rule name and any requested ``COUNTS`` metrics.

    ``plan`` defaults to ``plan_cascade(docs)``. If several rules would reject a text, the first one
    in the plan is reported. A null text is treated as empty, so it fails ``too_few_words``. Long
    texts are not truncated. Rows are processed independently, so duplicate rows and null ids need
    no special handling.
    """
    rules = [step.rule for step in (plan_cascade(docs) if plan is None else plan)]
    fields = ", ".join(["rejected_by: string", *(f"{name}: bigint" for name in counts)])
    cascade = partial(_run_cascade, rules=rules, counts=counts)
    result = make_row_udf(docs.sparkSession, cascade, f"struct<{fields}>")(
        sanitized_text().cast("binary")
    )
    columns = {name: result[name] for name in (*counts, "rejected_by")}
    return docs.withColumns({**columns, "kept": result["rejected_by"].isNull()})


def _try_all(content: bytes, rules: Sequence[Rule]) -> tuple[list[bool], list[float]]:
    rejected, seconds = [], []
    for rule in rules:
        start_time = time.thread_time()
        rejected.append(bool(rule(Text(content))))
        seconds.append(time.thread_time() - start_time)
    return rejected, seconds


def _run_cascade(content: bytes, rules: Sequence[Rule], counts: Sequence[str]) -> tuple:
    text = Text(content)
    rejected_by = next((rule.__name__ for rule in rules if rule(text)), None)
    return rejected_by, *(getattr(text, name) for name in counts)
