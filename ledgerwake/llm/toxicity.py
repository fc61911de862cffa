"""Toxicity scoring with a weighted finite-state clause grammar.

A lexicon maps each clause to a sequence of word classes, which the composed transducers from
``build_clause_grammar`` score: "you idiot" scores higher than "idiot", and "you are not an idiot"
much lower. A document's *evidence* is the sum over its matched clauses. The final score is a
logistic function of that total and its density in the text.

Training on labelled documents extends the lexicon with word stems in any language and fits the
logistic coefficients.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    posexplode,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerwake.llm.clause_grammar import TRIGGERS, Symbol, build_clause_grammar
from ledgerwake.llm.corpus import sanitized_text
from ledgerwake.llm.expressions import bind, normalized_words
from ledgerwake.llm.workers import make_row_udf
from ledgerwake.session import materialize

THRESHOLD = 0.7
MAX_LABELS = 50_000
MAX_STEMS = 20_000

# Built-in words for each class, available without training: English, German, French and Spanish.
SEED_WORDS = {
    Symbol.INSULT: """idiot idiots moron morons imbecile stupid scumbag bastard asshole
        dummkopf trottel arschloch crétin imbécile connard abruti idiota imbécil estúpido""",
    Symbol.RUDE: "dumb fool jerk ugly dumm blöd débile tonto",
    Symbol.VIOLENCE: """kill murder hurt stab shoot strangle beat punch töten umbringen erschießen
        tuer frapper égorger matar matarte golpear""",
    Symbol.INTENT: "will i'll we'll gonna going should werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yours yourself dich dir euch tu toi vous tú eres usted",
    Symbol.NEGATOR: """not no never nobody isn't aren't wasn't don't doesn't didn't won't wouldn't
        nicht kein keine nie pas jamais nunca""",
    Symbol.REPORT: """said says wrote writes called claimed reported quoted sagte schrieb nannte
        dit écrit traité dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
}

_CLAUSE_DELIMITERS = {".", "!", "?", ";", "\n", "but", "aber", "mais", "pero"}
_CLAUSE_END_CODE = 255
_TOKEN_CACHE_SIZE = 300_000
_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'(?:t|ll|re)\b)?|[.!?;\n"“”„«»]""")
# A stem that ends in this marker matches a whole word; any other is a prefix of a longer word.
_WORD_END = "$"
_STEM_LENGTHS = range(4, 9)
# Minimum fraction of toxic occurrences to classify a stem as rude or as an insult, respectively.
_RUDE_SHARE, _INSULT_SHARE = 0.75, 0.9
# Variance of the Gaussian prior on the coefficients, centred on their untrained values.
_PRIOR_VARIANCE = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems, seed words and logistic coefficients. The defaults work without training."""

    stems: Mapping[str, Symbol] = field(default_factory=dict)
    seed_words: Mapping[Symbol, str] = field(default_factory=SEED_WORDS.copy)
    # Logistic coefficients: intercept, total evidence weight and evidence density weight.
    curve: tuple[float, float, float] = (-4.0, 4.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on the text.

    Null or empty text scores the same as text with no matched clause, and long texts are never
    truncated. Rows are scored independently, so duplicates and null ids need no special handling.
    """
    return docs.withColumn("toxicity", _score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, without adding a score column."""
    return docs.filter(_score(docs.sparkSession, model) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    prior: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labels`` ids are sampled by hash. Label rows containing a null are ignored, an id
    with several labels is toxic if any of them is 1, and examples are deduplicated by text and
    label. Returns ``prior`` unless both classes have examples.
    """
    sampled_labels = (
        labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled.select("text", "toxic").distinct(), "toxicity-examples"
    )
    chars_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.length("text"))).collect()
    )
    if not (chars_by_label.get(True) and chars_by_label.get(False)):
        return prior
    stems = _learn_stems(examples, chars_by_label[True] / sum(chars_by_label.values()))
    return _calibrate(replace(prior, stems={**prior.stems, **stems}), examples)


def _learn_stems(examples: DataFrame, base_rate: float) -> dict[str, Symbol]:
    """Select stems significantly overrepresented in toxic texts, correcting for multiple testing."""
    stem_counts = materialize(_count_stem_occurrences(examples), "stem-uses")
    toxic_count = col("toxic")
    clean_count = col("clean")
    toxic_share = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * log(toxic_share / base_rate) + coalesce(
        clean_count * log((1 - toxic_share) / (1 - base_rate)), lit(0.0)
    )
    significant = stem_counts.filter(
        col("widespread")
        & (toxic_share >= _RUDE_SHARE)
        & (log_likelihood_ratio > np.log(10 * stem_counts.count() + 1))
    )
    top_stems = (
        significant.withColumn("share", toxic_share)
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(MAX_STEMS)
    )
    stems = {}
    for row in top_stems.collect():
        # Avoid overgeneralizing: extend the stem to the longest common prefix of its toxic words.
        first, last = row.first_word, row.last_word
        stem = first + _WORD_END if first == last else commonprefix([first[:-1], last])
        stems.setdefault(
            stem, Symbol.INSULT if row.share >= _INSULT_SHARE else Symbol.RUDE
        )
    return stems


def _count_stem_occurrences(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` occurrences of each stem found in a toxic text.

    The toxic count is the number of distinct left or right contexts, whichever is smaller. This
    keeps a toxic document's rare words from being learned as insults just because the document has
    many near-duplicates.
    """

    def with_neighbours(words: Column) -> Column:
        def build_context(word: Column, index: Column) -> Column:
            return struct(word, array(get(words, index - 1), get(words, index + 1)))

        return transform(words, build_context)

    words = normalized_words(col("text"))
    prefixes = [
        when(F.length("word") > n, substring("word", 1, n)) for n in _STEM_LENGTHS
    ]
    stem = explode(array_compact(array(concat("word", lit(_WORD_END)), *prefixes)))
    toxic_counts = (
        examples.filter("toxic")
        .withColumn("example", xxhash64("text"))
        .select(
            "example", inline(bind(words, with_neighbours)).alias("word", "neighbours")
        )
        .select("example", "word", posexplode("neighbours").alias("side", "neighbour"))
        .groupBy("word", "side", "neighbour")
        .agg(F.min("example").alias("example"))
        .withColumn("stem", stem)
        .groupBy("stem")
        .agg(
            expr("least(count_if(side = 0), count_if(side = 1))").alias("toxic"),
            (F.min("example") < F.max("example")).alias("widespread"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )
    clean_words = examples.filter("not toxic").select(explode(words).alias("word"))
    clean_by_stem = (
        clean_words.groupBy("word").count().withColumn("stem", stem).groupBy("stem")
    )
    return toxic_counts.join(
        clean_by_stem.agg(F.sum("count").alias("clean")), "stem", "left"
    ).fillna({"clean": 0})


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on binned evidence, regularized towards the model's coefficients."""
    binned = array(
        *(
            F.round(feature, 1)
            for feature in _calibration_features(examples.sparkSession, model)
        )
    )
    histogram = (
        examples.select(binned.alias("levels"), "toxic")
        .groupBy("levels", "toxic")
        .count()
    )
    features, labels, counts = (
        np.array(column, float) for column in zip(*sorted(histogram.collect()))
    )
    prior = np.array(model.curve)
    weights = np.zeros(len(model.curve))
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (counts * (probs - labels))
            + (weights - prior) / _PRIOR_VARIANCE
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + np.eye(len(weights)) / _PRIOR_VARIANCE, gradient
        )
    return replace(model, curve=tuple(weights.tolist()))


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.curve, _calibration_features(spark, model))
    )
    return 1 / (1 + exp(-log_odds))


def _calibration_features(spark: SparkSession, model: ToxicityModel) -> list[Column]:
    evidence = make_row_udf(spark, ClauseScorer(model).evidence, "array<double>")(
        sanitized_text()
    )
    return [lit(1.0), evidence[0], evidence[1]]


class Lexicon(dict):
    """Maps any token to its word class, with a bounded cache of recent lookups."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.stems = model.stems
        prefixes = (stem for stem in model.stems if not stem.endswith(_WORD_END))
        self.stem_lengths = sorted(set(map(len, prefixes)), reverse=True)
        self.words = dict.fromkeys(_CLAUSE_DELIMITERS, _CLAUSE_END_CODE)
        for symbol, words in model.seed_words.items():
            self.words.update(dict.fromkeys(words.split(), symbol))

    def __missing__(self, token: str) -> int:
        if len(self) >= _TOKEN_CACHE_SIZE:
            self.clear()
        self[token] = symbol = self.words.get(token) or self._by_stem(token)
        return symbol

    def _by_stem(self, word: str) -> Symbol:
        if word + _WORD_END in self.stems:
            return self.stems[word + _WORD_END]
        for length in self.stem_lengths:
            if word[:length] in self.stems and length < len(word):
                return self.stems[word[:length]]
        return Symbol.OTHER


class ClauseScorer:
    """Splits text into clauses of word classes and scores them with the grammar."""

    def __init__(self, model: ToxicityModel):
        self.grammar = build_clause_grammar()
        self.lexicon = Lexicon(model)

    def evidence(self, text: str) -> list[float]:
        """Return log1p of the summed clause scores, both in total and per 100 tokens."""
        tokens = _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))
        symbols = bytes(map(self.lexicon.__getitem__, tokens))
        if not any(trigger in symbols for trigger in TRIGGERS):
            return [0.0, 0.0]
        clauses = symbols.split(bytes([_CLAUSE_END_CODE]))
        log_total = np.logaddexp.reduce(
            [self.grammar.weigh(clause) for clause in clauses]
        )
        return np.logaddexp(
            0, [log_total, log_total + np.log(100 / len(tokens))]
        ).tolist()
