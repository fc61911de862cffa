"""Tests of every operator on nulls, duplicates, long texts, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from ledgerwake.llm import byte_bpe, queries
from ledgerwake.llm.batch_encoding import WordEncoder
from ledgerwake.llm.decontamination import mark_contamination
from ledgerwake.llm.line_dedup import remove_repeated_lines
from ledgerwake.llm.quality_rules import COUNTS, apply_quality_rules
from ledgerwake.llm.secret_scan import scan_secrets
from ledgerwake.llm.simhash import near_duplicate_groups
from ledgerwake.llm.substring_dedup import remove_repeated_passages
from ledgerwake.llm.token_counts import apply_edits, count_tokens
from ledgerwake.llm.token_store import TokenStore
from ledgerwake.llm.toxicity import fit_toxicity, score_toxicity
from ledgerwake.llm.vocabulary import get_tokenizer_path
from ledgerwake.session import scratch_folder
from tests.llm.texts import make_edge_case_documents


def edit_and_count(docs):
    ranks_path = get_tokenizer_path(queries.BYTE_RANKS)
    edits = expr("array(named_struct('start', 1, 'end', 2, 'replacement', ' x'))")
    return apply_edits(count_tokens(docs, ranks_path), edits, ranks_path)


def fit_and_score(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    return score_toxicity(docs, fit_toxicity(docs, labels_df))


def store_and_read(docs):
    store = TokenStore(docs.sparkSession, scratch_folder(docs.sparkSession, "tokens"))
    store.write(docs, WordEncoder(get_tokenizer_path(queries.WORD_TOKENIZER), docs), 1)
    return store.documents()


def judge_with_counts(docs):
    return apply_quality_rules(docs, counts=COUNTS)


def mark_own_openings(docs):
    return mark_contamination(
        docs, docs.selectExpr("doc_id as item_id", "left(text, 200) as text")
    )


OPERATORS = [
    near_duplicate_groups,
    pytest.param(
        lambda docs: byte_bpe.encode(docs, get_tokenizer_path(queries.BYTE_RANKS)),
        id="bpe",
    ),
    remove_repeated_passages,
    edit_and_count,
    scan_secrets,
    fit_and_score,
    judge_with_counts,
    store_and_read,
    mark_own_openings,
    remove_repeated_lines,
]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return make_edge_case_documents(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_one_row_per_input_row_and_handles_empty_input(awkward, operator):
    result_df = operator(awkward)
    empty_df = operator(awkward.filter("doc_id < -99"))

    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        row.doc_id for row in awkward.select("doc_id").collect()
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("operator", [remove_repeated_lines, judge_with_counts])
def test_other_columns_pass_through_unchanged(awkward, operator):
    passthrough_df = operator(awkward).select(
        "doc", "doc_order", "text_hash", "removed", "`a.b`"
    )
    assert passthrough_df.distinct().collect() == [("clash",) * 5]
