"""Toxicity scoring tests. All insults and threats in this module are synthetic test data."""

import random
import zlib

import pytest

from ledgerwake.llm import queries
from ledgerwake.llm.clause_grammar import (
    Symbol,
    build_clause_grammar,
    build_transducers,
)
from ledgerwake.llm.corpus import Corpus
from ledgerwake.llm.toxicity import (
    THRESHOLD,
    ClauseScorer,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import collect_by_doc_id, documents, make_prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(0)
    grammar = build_clause_grammar()
    transducers = build_transducers()
    for _ in range(2000):
        clause = rng.choices(list(Symbol)[: Symbol.ABUSE], k=rng.randrange(9))
        symbols, total_weight = clause, 0.0
        for transducer in transducers:
            state, outputs = 0, []
            for symbol in symbols:
                state, output, weight = transducer.arcs[state][symbol]
                outputs.append(output)
                total_weight += weight
            symbols = outputs
            total_weight = total_weight + transducer.finals[state]
        assert grammar.weigh(clause) == pytest.approx(total_weight)


@pytest.mark.parametrize(
    ("milder", "graver"),
    [
        ("What an idiot.", "You are an idiot."),
        ("You are not an idiot.", "What an idiot."),
        ("You aren’t an idiot.", "What an idiot."),
        ("They said you are an idiot.", "What an idiot."),
        ('The word "idiot" is old.', "What an idiot."),
        ("You are late. What an idiot.", "You are late, what an idiot."),
        ("Not kind, idiot.", "Not kind. Idiot."),
        ("I will never hurt you.", "I will hurt you."),
        ("This will kill the process.", "I will kill you."),
        ("Kill the lights.", "Kill yourself."),
    ],
)
def test_score_depends_on_clause_context(milder, graver):
    scorer = ClauseScorer(ToxicityModel())
    assert scorer.evidence(milder) < scorer.evidence(graver)


def test_untrained_model_drops_only_targeted_abuse(spark):
    benign_texts = [
        None,
        "",
        "Nice day.",
        "You are not stupid.",
        "We will beat the record.",
    ]
    docs = documents(
        spark, [*benign_texts, "You idiot!", "I'll kill you.", "idiot " * 50_000]
    )
    assert collect_by_doc_id(drop_toxic(docs, ToxicityModel()), "text") == benign_texts


def test_fit_learns_toxic_stems_and_ignores_benign_words_in_near_duplicates(spark):
    rng = random.Random(0)

    def make_toxic_text(seed):
        return " ".join(
            f"grumbl{rng.choice('aeio')} {make_prose(seed + n, 8)}." for n in (0, 1000)
        )

    texts = [make_prose(seed, 20) for seed in range(200)] + [
        make_toxic_text(seed) for seed in range(200, 215)
    ]
    texts += [f"{texts[-1]} rarity remains {i}" for i in range(30)]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(len(texts))]
    labels += [(None, 1), (3, None), (205, 0)]

    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_df = score_toxicity(
        documents(spark, ["Grumblu, such a grumbly.", "rarity remains"]), model
    )

    assert "grumbl" in model.stems and all(
        stem.startswith("grumbl") for stem in model.stems
    )
    assert [
        score >= THRESHOLD for score in collect_by_doc_id(scored_df, "toxicity")
    ] == [True, False]


def test_fit_returns_default_model_for_single_class_labels(spark):
    labels = spark.createDataFrame([(0, 0)], LABELS_SCHEMA)
    assert fit_toxicity(documents(spark, ["fine"]), labels) == ToxicityModel()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(Corpus(spark, sample_dir).labels().collect())
    flipped = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
    ]
    spark.createDataFrame(flipped, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    rows = sorted(queries.toxicity_scores(spark, sample_dir).collect())

    assert rows == sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    eval_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= 0.9
