import random
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerwake.llm import queries, word_cache
from ledgerwake.llm.batch_encoding import TextEncoder, WordEncoder
from ledgerwake.llm.direct_codes import Codes
from ledgerwake.llm.token_store import TokenStore
from ledgerwake.llm.vocabulary import get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, make_text_df


def reference_token_stream(tokenizer_path, rows):
    """Return (doc_id, start offset, token count, token bytes) for rows stored in the given order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    records = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        records.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return records


@pytest.mark.parametrize(("kinds", "levels"), [(1, 1), (256, 1), (257, 2), (70_000, 3)])
def test_codes_round_trip_and_support_random_access(kinds, levels):
    rng = np.random.default_rng(kinds)
    ids = np.concatenate([np.arange(kinds), rng.zipf(1.2, 5000) % kinds]).astype(
        np.uint32
    )
    ids = rng.permutation(~ids)
    positions = rng.permutation(len(ids))

    codes = Codes.pack(ids)

    assert len(codes.levels) == levels
    assert np.array_equal(codes.unpack(), ids)
    assert np.array_equal(codes.at(positions), ids[positions])


def test_frequent_ids_use_one_chunk():
    codes = Codes.pack(np.array([*range(1000), *[49_000] * 9000], np.uint32))
    assert [len(level.chunks) for level in codes.levels] == [10_000, 745]


@pytest.mark.parametrize("by_word", [False, True])
def test_store_round_trips_documents_and_individual_tokens(
    spark, tmp_path, monkeypatch, settings, by_word
):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 100)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(make_prose(seed, 300) for seed in range(30))], -5
        )
    )
    rows += [(99, "twice"), (99, "twice"), (None, "l.a.s.t., é,1,5!. a.'s")]
    docs = make_text_df(spark, random.Random(0).sample(rows, len(rows)))
    path = get_tokenizer_path(
        queries.WORD_TOKENIZER if by_word else "byte_bpe_50k.json"
    )
    store = TokenStore(spark, str(tmp_path / "store"))

    store.write(
        docs, WordEncoder(path, docs) if by_word else TextEncoder(path), 1, 1000
    )

    expected = reference_token_stream(path, rows)
    assert sorted(store.documents().collect(), key=lambda row: row.start) == expected
    stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    positions_df = spark.range(-3, len(stream) + 9, 3).toDF("position")
    assert (
        sorted(store.tokens_at(positions_df).collect()) == list(enumerate(stream))[::3]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs, TextEncoder(path), 1)


def test_word_encoder_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(
            get_tokenizer_path("byte_bpe_50k.json"),
            make_text_df(spark, [(1, "some words")]),
        )


def test_sample_checksums_match_reference(spark, sample_dir, sample_texts):
    expected = reference_token_stream(
        get_tokenizer_path(queries.WORD_TOKENIZER), sorted(sample_texts.items())
    )
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
