"""Broadcast cache of token ids, so that a corpus's most frequent words are encoded only once.

The cache is purely an optimization: on a miss, the task encodes the word and gets the same ids.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, octet_length

from ledgerwake.llm.corpus import sample_documents

SAMPLE_DOCUMENTS = 40_000
# These two limits cap the broadcast size: about 20 MB for prose and under 90 MB for any text.
MAX_WORDS = 500_000
MAX_WORD_BYTES = 32


def common_words(docs: DataFrame, words: Column) -> DataFrame:
    """Return the most frequent elements of ``words`` in a sample of ``docs``, as column ``word``."""
    sampled_words = sample_documents(docs, SAMPLE_DOCUMENTS).select(
        explode(words).alias("word")
    )
    counts = (
        sampled_words.filter(octet_length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    common = counts.orderBy(desc("count"), "word").limit(MAX_WORDS).select("word")
    return common.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def share(encoded_words: DataFrame) -> Broadcast[pa.Table]:
    """Broadcast the words from ``common_words`` and their token ``ids`` as an Arrow table."""
    table = encoded_words.select("word", "ids").toArrow().combine_chunks()
    return encoded_words.sparkSession.sparkContext.broadcast(table)


def index_words(
    words: pa.Array, common: pa.Table
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Dictionary-encode ``words`` and split the distinct words into cache hits and misses.

    Returns each word's dictionary index, the token ids of the hits, and the words that missed.
    The indices cover the hits first, then the misses.
    """
    dict_array = words.dictionary_encode()
    # Build the hash table on the smaller side, the batch's words, and probe it with the cache.
    positions = pc.index_in(common["word"], value_set=dict_array.dictionary)
    hits = positions.drop_null().to_numpy()
    misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
    index_map = np.empty(len(dict_array.dictionary), np.int32)
    index_map[np.concatenate([hits, misses])] = np.arange(len(index_map))
    cached_ids = (
        common["ids"]
        .filter(positions.is_valid())
        .combine_chunks()
        .cast(pa.list_(pa.int32()))
    )
    return (
        index_map[dict_array.indices.to_numpy()],
        cached_ids,
        dict_array.dictionary.take(misses),
    )
