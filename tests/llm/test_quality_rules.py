import duckdb
import pytest

from ledgerwake.llm import quality_rules as rules
from ledgerwake.llm import queries
from ledgerwake.llm.corpus import Corpus
from ledgerwake.llm.definitions import QUALITY_COUNTS_SQL
from ledgerwake.llm.quality_rules import (
    RULES,
    Estimate,
    Text,
    apply_quality_rules,
    plan_cascade,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, make_prose

VALID_TEXT = make_prose(1, 100)
# Each text is deliberately constructed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    rules.too_few_words: make_prose(1, 49),
    rules.repeated_phrases: VALID_TEXT + " buy this now" * 34,
    rules.odd_word_length: VALID_TEXT.replace(" ", "muchtoolong "),
    rules.too_many_symbols: VALID_TEXT + "#" * 11,
    rules.repeated_lines: VALID_TEXT + f"\n{make_prose(2, 40)}" * 2,
    rules.too_few_letters: VALID_TEXT
    + "".join(f" {number}." for number in range(100, 126)),
    rules.broken_characters: VALID_TEXT + "\x00\ufffd" * 4,
}


@pytest.mark.parametrize("rule", RULES)
def test_each_rule_rejects_only_its_own_violation(rule):
    assert not rule(Text(VALID_TEXT.encode()))
    assert [
        candidate
        for candidate in RULES
        if candidate(Text(FAILING_TEXT_BY_RULE[rule].encode()))
    ] == [rule]


def test_counts_match_known_values():
    metrics = Text("a b é|\n \n \na b é|\nx a b\u00a0<".encode())
    assert [getattr(metrics, name) for name in rules.COUNTS] == [9, 13, 3, 1, 6]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def expensive_rule(metrics):
        return sum(range(500_000)) > 0 and metrics.n_words < 40

    def cheap_rule(metrics):
        return sum(range(10_000)) > 0 and metrics.n_words < 30

    def redundant_rule(metrics):
        return sum(range(20_000)) > 0 and metrics.n_words < 5

    docs_df = documents(
        spark, [make_prose(word_count, word_count) for word_count in range(50)]
    )
    plan = plan_cascade(docs_df, [redundant_rule, expensive_rule, cheap_rule])

    assert [(step.rule, step.rejection) for step in plan] == [
        (cheap_rule, 0.6),
        (expensive_rule, 0.5),
        (redundant_rule, 0.0),
    ]


def test_rejection_short_circuits_later_rules(spark):
    def rule_requiring_words(metrics):
        return metrics.words[0] == b""

    plan = [Estimate(rules.too_few_words, 0, 0), Estimate(rule_requiring_words, 0, 0)]
    result_df = apply_quality_rules(documents(spark, [None, VALID_TEXT]), plan)
    assert collect_by_doc_id(result_df, "rejected_by") == ["too_few_words", None]


def test_rule_order_does_not_affect_filtering(spark):
    docs_df = documents(
        spark, [VALID_TEXT, *FAILING_TEXT_BY_RULE.values(), *EDGE_CASE_TEXTS]
    )
    plan = plan_cascade(docs_df)
    for rule_order in (plan, plan[::-1]):
        kept_flags = collect_by_doc_id(apply_quality_rules(docs_df, rule_order), "kept")
        assert kept_flags == [True] + [False] * (
            len(FAILING_TEXT_BY_RULE) + len(EDGE_CASE_TEXTS)
        )


def test_counts_match_sql_definition(spark, sample_texts, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *FAILING_TEXT_BY_RULE.values(), *sample_texts.values()]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )

    result_df = queries.quality_verdicts(spark, str(tmp_path)).drop("kept")
    assert sorted(result_df.collect()) == sorted(
        connection.sql(QUALITY_COUNTS_SQL).fetchall()
    )


def test_keeps_high_quality_sample_documents(spark, sample_dir):
    high_quality_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 1"
    )
    result_df = apply_quality_rules(
        Corpus(spark, sample_dir).documents(), counts=["n_words"]
    )
    kept_flags = collect_by_doc_id(
        result_df.join(high_quality_df, "doc_id").filter("n_words >= 50"), "kept"
    )
    assert sum(kept_flags) >= 0.95 * len(kept_flags)
