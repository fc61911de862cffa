"""Synthetic texts and helpers for building document DataFrames."""

import random
from collections.abc import Iterable

import tiktoken
from pyspark.sql.functions import lit

from ledgerwake.llm.corpus import DOCUMENT_SCHEMA
from ledgerwake.llm.vocabulary import SPLIT_PATTERN, read_ranks
from ledgerwake.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  two\r\n\r\nlines,\x0bwe'll\x0csee   ",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301 日本語のテキスト。😀👩\u200d👩\u200d👧",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul <|endoftext|> 12345 ½",
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate random words so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstuvwyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_text_df(spark, rows: Iterable[tuple], id_col: str = "doc_id"):
    records = ({id_col: row_id, "text": text} for row_id, text in rows)
    return create_literal_df(
        spark, records, f"{id_col} bigint, text string"
    ).repartition(3)


def documents(spark, texts: Iterable[str | None], id_col: str = "doc_id"):
    """Build a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return make_text_df(spark, enumerate(texts), id_col)


def collect_by_doc_id(df, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def tiktoken_encoder(path: str):
    ranks = read_ranks(path)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_edge_case_documents(spark, output_dir):
    """Build a Parquet-backed DataFrame of edge-case documents.

    Includes unusual and very long texts, null and duplicate IDs, and column names that collide
    with those used by the operators.
    """
    long_text = "\n".join(f"{make_prose(seed % 9000, 12)}." for seed in range(10_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, make_prose(1, 80)),
        (None, None),
    ]
    rows += [
        (20, make_prose(2, 80)),
        (20, make_prose(2, 80)),
        (20, make_prose(3, 80)),
        (2**40, make_prose(3, 80)),
    ]
    conflicting_columns = """doc doc_order text_hash fingerprint component component_id copy words word spans
        start removed removed_lines removed_spans covered count token_ids n_tokens token_tree
        secrets toxic toxicity kept n_words rejected_by contaminated item_id seed _route a.b"""
    path = str(output_dir / "documents.parquet")
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = docs.withColumns(dict.fromkeys(conflicting_columns.split(), lit("clash")))
    docs.coalesce(2).write.parquet(path)
    return spark.read.parquet(path)
