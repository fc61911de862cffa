import random

import pytest
from pyspark.sql.functions import col

from ledgerwake.llm import queries
from ledgerwake.llm.corpus import Corpus
from ledgerwake.llm.secret_scan import PASSWORD_WORDS, find_secrets, get_frequent_words
from ledgerwake.llm.token_counts import apply_edits, count_tokens
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, make_prose

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"


def edited(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


def collect_edited_rows(spark, ranks_path, cases):
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    docs = spark.createDataFrame(
        rows, f"doc_id int, text string, edits {EDITS_TYPE}"
    ).coalesce(1)
    return sorted(
        apply_edits(count_tokens(docs, ranks_path), col("edits"), ranks_path).collect()
    )


@pytest.mark.parametrize("leaf_chars", [1, 256])
def test_token_counts_match_full_text_encoding(
    spark, ranks_path, encode_plainly, leaf_chars
):
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 5000)]
    counts_df = count_tokens(documents(spark, texts), ranks_path, leaf_chars)
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(encode_plainly(text or "")) for text in texts
    ]


@pytest.mark.parametrize("leaf_chars", [1, 12])
def test_persisted_token_trees_stay_correct_after_random_edits(
    spark, tmp_path, ranks_path, encode_plainly, leaf_chars
):
    rng = random.Random(leaf_chars)

    def random_text(part_limit):
        parts = [
            "the",
            "re",
            "'",
            "s",
            "ll",
            " ",
            " ",
            "\n",
            ".",
            "42",
            "é",
            "😀",
            "\u00a0",
        ]
        return "".join(rng.choices(parts, k=rng.randrange(part_limit)))

    def random_edits(text):
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(4)))
        return [
            (a, b, random_text(rng.choice([1, 3, 30])))
            for a, b in zip(offsets[::2], offsets[1::2])
        ]

    texts = [random_text(60) for _ in range(400)]
    counts_df = count_tokens(documents(spark, texts), ranks_path, leaf_chars)
    for iteration in range(3):
        edits = list(map(random_edits, texts))
        texts = list(map(edited, texts, edits))
        edits_df = spark.createDataFrame(
            list(enumerate(edits)), f"doc_id bigint, edits {EDITS_TYPE}"
        )
        updated_df = apply_edits(
            counts_df.join(edits_df, "doc_id"), col("edits"), ranks_path, leaf_chars
        )
        updated_df.drop("edits").write.parquet(str(tmp_path / f"turn{iteration}"))
        counts_df = spark.read.parquet(str(tmp_path / f"turn{iteration}"))

        assert collect_by_doc_id(counts_df, "text") == texts
        assert collect_by_doc_id(counts_df, "n_tokens") == [
            len(encode_plainly(text)) for text in texts
        ]


def test_edit_reencodes_only_surrounding_text(spark, ranks_path, encode_plainly):
    [row] = collect_edited_rows(
        spark, ranks_path, [(make_prose(1, 50_000), [(150_000, 150_004, "new words")])]
    )

    assert row.n_tokens == len(encode_plainly(row.text))
    assert 0 < row.reencoded_chars < 600


def test_insertion_updates_only_nodes_on_leaf_to_root_path(spark, ranks_path):
    text = make_prose(1, 5000)
    before, after = collect_edited_rows(
        spark, ranks_path, [(text, []), (text, [(100, 100, make_prose(2, 10))])]
    )

    old_counts = before.token_tree.tokens
    new_counts = after.token_tree.tokens
    changed = [
        node
        for node, (old, new) in enumerate(zip(old_counts, new_counts, strict=True))
        if old != new
    ]
    assert changed == [2**level for level in range(len(old_counts).bit_length() - 1)]


def test_apply_edits_handles_edge_cases(spark, ranks_path, encode_plainly):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 3, "x")], "one two"),
        ("one two", [(3, 99, None)], "one"),
        ("one two", [(-5, 0, "zero "), (50, 60, "!")], "zero one two!"),
        ("one two", [(2, 6, "B"), (0, 4, "A")], "ABo"),
        ("one two", [(0, 7, "")], ""),
        (None, [(0, 0, "new text")], "new text"),
        (None, [], None),
    ]
    rows = collect_edited_rows(spark, ranks_path, [case[:2] for case in cases])
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, len(encode_plainly(text or ""))) for *_, text in cases
    ]


def test_common_corpus_word_is_not_masked(spark, tmp_path):
    # These credentials are synthetic test data.
    texts = ["the lighthouse keeper", "its secret is lighthouse", "token: x9$Kq2!vB7"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_doc_id(
        queries.tokens_after_masking(spark, str(tmp_path)), "n_edits"
    ) == [0, 0, 1]


def test_sample_token_counts_match_reference_after_masking(
    spark, sample_dir, sample_texts, encode_plainly
):
    rows = queries.tokens_after_masking(spark, sample_dir).collect()
    words = dict.fromkeys(
        PASSWORD_WORDS + get_frequent_words(Corpus(spark, sample_dir).documents())
    )
    word_ranks = {word: rank for rank, word in enumerate(words, 1)}

    assert len(rows) == len(sample_texts) and any(row.n_edits for row in rows)
    for row in rows:
        text, masks = sample_texts[row.doc_id], []
        for _, start, end, _ in find_secrets(text, word_ranks, 40.0):
            if masks and start < masks[-1][1]:
                masks[-1][1] = max(masks[-1][1], end)
            else:
                masks.append([start, end, "[SECRET]"])
        assert row.n_tokens == len(encode_plainly(text))
        assert row.n_tokens_masked == len(encode_plainly(edited(text, masks)))
