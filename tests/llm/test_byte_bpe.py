import base64
import hashlib
import random

import pytest

from ledgerwake.llm import byte_bpe, queries, word_cache
from ledgerwake.llm.vocabulary import get_matching_characters
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    executed_plan,
    make_prose,
    tiktoken_encoder,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_ranks(directory, tokens) -> str:
    all_tokens = [bytes([byte]) for byte in range(256)] + tokens
    path = directory / "ranks.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(all_tokens)
        )
    )
    return str(path)


@pytest.mark.parametrize("common_words", [0, 50])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, ranks_path, encode_plainly, monkeypatch, common_words
):
    monkeypatch.setattr(word_cache, "MAX_WORDS", common_words)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab e'sé=  \n\t0日😀", k=300)) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 100_001,
        "=" * 999,
        make_prose(1, 300).replace(" ", ""),
    ]

    encoded_df = byte_bpe.encode(documents(spark, texts), ranks_path)
    rows = sorted(byte_bpe.decode(encoded_df, ranks_path).collect())

    assert [row[1] for row in rows] == [encode_plainly(text or "") for text in texts]
    assert [row[2] for row in rows] == [(text or "").encode() for text in texts]


def test_splitting_long_words_preserves_merges(spark, ranks_path, encode_plainly):
    rng = random.Random(1)
    alphabets = [
        "abcdefghijklmnopqrstuvwxyzé",
        "ACGT",
        "0123456789",
        "日本語のテキスト",
        "=-*/😀",
    ]
    long_words = ["".join(rng.choices(alphabet, k=2000)) for alphabet in alphabets]
    texts = ["", *long_words, None, "", " short ".join(long_words), "end"]
    texts.append("".join(rng.choices(alphabets[0], k=300_000)))

    encoded_df = byte_bpe.encode(documents(spark, texts).coalesce(1), ranks_path)

    assert collect_by_doc_id(encoded_df, "token_ids") == [
        encode_plainly(text or "") for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    spark, ranks_path, encode_plainly
):
    alphanumerics = get_matching_characters(r"\p{L}") + get_matching_characters(
        r"\p{N}"
    )
    adjacent_chars = {
        chr(ord(character) + offset)
        for character in alphanumerics
        for offset in (-1, 1)
    }
    characters = sorted({*alphanumerics, *adjacent_chars})
    # The apostrophe starts a new token only after a letter or a digit.
    texts = ["'s ".join(characters[start::100]) for start in range(100)]

    token_ids = collect_by_doc_id(
        byte_bpe.encode(documents(spark, texts), ranks_path), "token_ids"
    )

    assert {"\u0870", "\U00011f50", "\U00031350"} <= set(alphanumerics)
    assert token_ids == list(map(encode_plainly, texts))


def test_sample_digests_are_computed_without_shuffle(
    spark, sample_dir, sample_texts, encode_plainly
):
    result_df = queries.bpe_round_trip(spark, sample_dir)
    token_ids_by_doc = {
        doc_id: encode_plainly(text) for doc_id, text in sample_texts.items()
    }

    assert sorted(result_df.collect()) == sorted(
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    assert "ShuffleQueryStage" not in executed_plan(result_df)
    assert len(executed_plan(result_df)) < 20_000


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right(spark, tmp_path):
    path = write_ranks(tmp_path, [b"bc", b"ab", b"aa", b"abc"])
    texts = ["abc", "aaa", "aabb"]

    token_ids = collect_by_doc_id(
        byte_bpe.encode(documents(spark, texts), path), "token_ids"
    )

    assert token_ids == [[259], [258, 97], [97, 257, 98]]
    assert token_ids == list(map(tiktoken_encoder(path), texts))


def test_rejects_token_unreachable_by_merges(spark, tmp_path):
    with pytest.raises(ValueError, match="no merge"):
        byte_bpe.encode(documents(spark, ["xyz"]), write_ranks(tmp_path, [b"xyz"]))
