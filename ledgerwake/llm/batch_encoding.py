"""Tokenization of Arrow text batches using a Hugging Face ``tokenizers`` file."""

from collections.abc import Iterator
from copy import copy
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import AddedToken, Tokenizer

from ledgerwake.llm.corpus import sanitized_text
from ledgerwake.llm.word_cache import common_words, index_words, share
from ledgerwake.llm.workers import prepare_workers

_WORDS_PER_CALL = 64
# Splitting between a Latin letter and a period or comma reduces tokenizer work by a third.
_LETTER_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,])"
_PROBE_TEXT = " Two  words,\nand more... It's (so). \n"


class TextEncoder:
    """Encodes each text as a whole, without adding special tokens. Works with any tokenizer."""

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the end offset of each text."""
        encoded = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        return encoded.flatten().to_numpy(), _offsets(encoded)[1:]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word only once, which is several times faster.

    Requires a tokenizer that drops whitespace and splits letters from punctuation, so that words
    encode independently. Raises ``ValueError`` if the tokenizer fails this check on a probe text.
    """

    def __init__(self, tokenizer_path: str, docs: DataFrame):
        super().__init__(tokenizer_path)
        prepare_workers(docs.sparkSession)
        words = common_words(
            docs, regexp_extract_all(sanitized_text(), lit(r"[^\s.,]+"), 0)
        )
        self.common = share(
            words.mapInArrow(self._with_ids, "word string, ids array<int>")
        )
        # Run the check on copies so that a loaded tokenizer is not serialized with the tasks.
        if copy(self).encode(pa.array([_PROBE_TEXT]))[0].tolist() != copy(self)._ids(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{tokenizer_path} cannot encode word by word; use TextEncoder"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced_texts = pc.replace_substring_regex(
            texts, _LETTER_PUNCTUATION_PATTERN, r"\1 \2"
        )
        words = pc.ascii_split_whitespace(spaced_texts)
        word_indices, common_ids, uncached_words = index_words(
            words.flatten(), self.common.value
        )
        encoded = pa.concat_arrays([common_ids, self._word_ids(uncached_words)]).take(
            word_indices
        )
        return encoded.flatten().to_numpy(), _offsets(encoded)[_offsets(words)[1:]]

    @cached_property
    def _separator(self) -> int:
        """The id of an added newline token, which delimits words encoded in a single call."""
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self.tokenizer.token_to_id("\n")

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        separator_id, token_ids = self._separator, []
        chunk_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        for chunk in pc.binary_join(
            pa.ListArray.from_arrays(chunk_offsets, words), "\n"
        ).to_pylist():
            token_ids += self._ids(f"{chunk}\n")
        ids = np.array(token_ids, np.int32)
        end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[ids != separator_id]
        )

    def _with_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("ids", self._word_ids(batch["word"]))


def _offsets(list_array: pa.ListArray) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]
