"""Tests of line and passage deduplication."""

import random
from itertools import pairwise

import duckdb
import pytest

from ledgerwake.llm import queries
from ledgerwake.llm.definitions import LINES_REMOVED_SQL
from ledgerwake.llm.line_dedup import remove_repeated_lines
from ledgerwake.llm.repeats import after_first, repeated
from ledgerwake.llm.substring_dedup import (
    SpanThreshold,
    remove_repeated_passages,
    find_sentence_boundaries,
)
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    executed_plan,
    make_prose,
    make_text_df,
)


def reference_remove_repeats(sequences, is_long_enough):
    """Return each sequence with previously seen runs removed if they satisfy ``is_long_enough``."""
    seen, deduplicated = set(), []
    for items in sequences:
        removed_indices = set()
        for start in range(len(items)):
            for end in range(start + 1, len(items) + 1):
                run = tuple(items[start:end])
                if is_long_enough(run) and run in seen:
                    removed_indices.update(range(start, end))
                seen.add(run)
        deduplicated.append(
            [item for index, item in enumerate(items) if index not in removed_indices]
        )
    return deduplicated


@pytest.mark.parametrize(("min_lines", "kinds"), [(1, 400), (2, 30), (3, 10), (5, 4)])
def test_winnowing_finds_every_repeated_run(spark, min_lines, kinds):
    rng = random.Random(min_lines)
    docs = [
        [f"line {rng.randrange(kinds)}" for _ in range(rng.randrange(25))]
        for _ in range(60)
    ]

    cleaned_df = remove_repeated_lines(
        documents(spark, map("\n".join, docs)), min_lines
    )

    expected = reference_remove_repeats(docs, lambda run: len(run) >= min_lines)
    assert expected != docs
    assert collect_by_doc_id(cleaned_df, "text") == list(map("\n".join, expected))
    assert not any(
        node in executed_plan(cleaned_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_line_dedup_matches_known_examples(spark):
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        ("x\n  b\r\n\nc\nd\n\ny", "x\n\ny"),
        ("a\nb\nother\nc\nd", "a\nb\nother\nc\nd"),
        ("a\nb\nc\nd", ""),
        ("z\nz\nz\nz\nz", "z"),
        ("\n\n\n\n\n", "\n\n\n\n\n"),
        (None, None),
    ]
    cleaned_df = remove_repeated_lines(documents(spark, [text for text, _ in cases]))
    assert collect_by_doc_id(cleaned_df, "text") == [expected for _, expected in cases]


def test_removes_one_or_two_line_duplicates_only_if_long_or_whole_document(spark):
    long_line = make_prose(1, 30)
    short_line = make_prose(2, 29)
    first_half = make_prose(3, 15)
    second_half = make_prose(4, 15)
    original = f"{long_line}\na\n{short_line}\nb\n{first_half}\n{second_half}"
    cases = [
        (original, original),
        (f"c\n{long_line}\nd", "c\nd"),
        (f"e\n{first_half}\n\n {second_half}\nf", "e\nf"),
        (long_line, ""),
        (f"g\n{short_line}\nh\n{first_half}", f"g\n{short_line}\nh\n{first_half}"),
        ("Yours\ntruly", "Yours\ntruly"),
        ("Yours\ntruly", ""),
        ("i\nYours\ntruly", "i\nYours\ntruly"),
        ("Thanks", "Thanks"),
        ("Thanks", ""),
    ]
    cleaned_df = remove_repeated_lines(documents(spark, [text for text, _ in cases]))
    assert collect_by_doc_id(cleaned_df, "text") == [expected for _, expected in cases]


@pytest.mark.parametrize("min_lines", [3, 5])
def test_removes_every_repeated_run_meeting_word_threshold(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = [
        make_prose(seed, word_count)
        for seed, word_count in enumerate([1, 1, 2, 9, 14, 15, 16, 29, 30, 70])
    ]
    docs = [rng.choices(line_pool, k=rng.randrange(min_lines, 12)) for _ in range(40)]

    def is_long_enough(run):
        return len(run) >= min_lines or len(" ".join(run).split()) >= 30

    cleaned_df = remove_repeated_lines(
        documents(spark, map("\n".join, docs)), min_lines
    )
    assert collect_by_doc_id(cleaned_df, "text") == list(
        map("\n".join, reference_remove_repeats(docs, is_long_enough))
    )


def test_line_dedup_matches_sql_definition_on_sample(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(LINES_REMOVED_SQL).fetchall())

    assert any(removed_count for _, _, removed_count in expected)
    assert sorted(queries.lines_removed(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, remove):
    text = "\n".join(f"{make_prose(seed, 10)}." for seed in range(4))
    cleaned_df = remove(
        make_text_df(spark, [(None, text), (4, text), (4, text), (6, text), (6, text)])
    )

    rows = sorted(
        cleaned_df.select("doc_id", "text").collect(), key=lambda row: row.doc_id or 9
    )
    assert rows == [(4, text), (4, text), (6, ""), (6, ""), (None, "")]


@pytest.mark.parametrize(
    "length", [SpanThreshold(), SpanThreshold(2, 5, 9)], ids=["usual", "short"]
)
def test_passage_dedup_matches_brute_force(spark, length):
    rng = random.Random(0)
    sentence_pool = [
        f"{make_prose(seed, word_count)}. "
        for seed, word_count in enumerate([1, 1, 2, 3, 7, 8, 12, 17, 31])
    ]
    docs = [rng.choices(sentence_pool, k=rng.randrange(16)) for _ in range(60)]

    def is_long_enough(run):
        word_count = len("".join(run).split())
        meets_minimums = len(run) >= length.sentences and word_count >= length.min_words
        return meets_minimums or word_count >= length.ample_words

    cleaned_df = remove_repeated_passages(documents(spark, map("".join, docs)), length)
    assert collect_by_doc_id(cleaned_df, "text") == list(
        map("".join, reference_remove_repeats(docs, is_long_enough))
    )


def test_passage_dedup_matches_known_examples(spark):
    passage = " ".join(f"{make_prose(seed, 18)}." for seed in range(3))
    cases = [
        (f"First. {passage} Last.", f"First. {passage} Last."),
        (f"Früh 😀. {passage}\nNext line.", "Früh 😀. \nNext line."),
        (f"Top\n{passage.replace(' ', '  ')}\nBottom", "Top\nBottom"),
        ("Yes. No. Thanks. Yes. No. Thanks.", "Yes. No. Thanks. Yes. No. Thanks."),
        (None, None),
        ("  ", "  "),
    ]
    rows = sorted(
        remove_repeated_passages(
            documents(spark, [text for text, _ in cases])
        ).collect()
    )

    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert rows[1].removed_spans == [(8, 8 + len(passage))]


def test_removed_chars_matches_length_difference_on_sample(
    spark, sample_dir, sample_texts
):
    rows = queries.passages_removed(spark, sample_dir).collect()

    assert all(
        len(row.text) + row.removed_chars == len(sample_texts[row.doc_id])
        for row in rows
    )
    assert 0 < sum(row.removed_chars > 0 for row in rows) < len(sample_texts) / 3


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    text = '\n Pi is 3.14! "Really?" Yes\n\n本当。はい'
    assert [
        text[start:end] for start, end in pairwise(find_sentence_boundaries(text))
    ] == [
        "\n Pi is 3.14! ",
        '"Really?" ',
        "Yes\n\n",
        "本当。",
        "はい",
    ]


def test_skewed_key_is_split_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    occurrences_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) as piece",
        "id as doc_order",
        "0L as text_hash",
        "0 as start",
    )
    for operator, expected_count in ((repeated, 100_000), (after_first, 99_999)):
        summary_df = operator(occurrences_df, ["piece"]).selectExpr(
            "count(*)", "max(doc_order)"
        )
        assert summary_df.collect() == [(expected_count, 299_997)]
        assert "skew=true" in executed_plan(summary_df)
