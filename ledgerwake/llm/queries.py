"""Queries that run each corpus operator on the full ``documents`` table and report per document.

Each query takes a Spark session and the directory containing the corpus tables. Tokenizer files are
loaded from the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerwake.llm import byte_bpe, toxicity
from ledgerwake.llm.batch_encoding import WordEncoder
from ledgerwake.llm.corpus import Corpus
from ledgerwake.llm.decontamination import mark_contamination
from ledgerwake.llm.line_dedup import remove_repeated_lines
from ledgerwake.llm.quality_rules import COUNTS, apply_quality_rules
from ledgerwake.llm.secret_scan import BASE_KINDS, build_masking_edits, scan_secrets
from ledgerwake.llm.simhash import near_duplicate_groups
from ledgerwake.llm.substring_dedup import remove_repeated_passages
from ledgerwake.llm.token_counts import apply_edits, count_tokens
from ledgerwake.llm.token_store import TokenStore
from ledgerwake.llm.vocabulary import get_tokenizer_path
from ledgerwake.session import scratch_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    return encode_with_digests(Corpus(spark, data_dir).documents()).drop("token_ids")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus and return each text with its removed length."""
    deduped = remove_repeated_passages(Corpus(spark, data_dir).documents())
    n_removed = expr(
        "aggregate(removed_spans, 0L, (total, cut) -> total + cut.end - cut.start)"
    )
    return deduped.select("doc_id", "text", n_removed.alias("removed_chars"))


def tokens_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts before and after masking secrets, and the re-encoded character count."""
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    with_counts = count_tokens(
        scan_secrets(Corpus(spark, data_dir).documents()), ranks_path
    )
    with_edits = with_counts.withColumns(
        {"original": col("n_tokens"), "edits": build_masking_edits(col("secrets"))}
    )
    return apply_edits(with_edits, col("edits"), ranks_path).select(
        "doc_id",
        col("original").alias("n_tokens"),
        size("edits").cast("bigint").alias("n_edits"),
        col("n_tokens").alias("n_tokens_masked"),
        "reencoded_chars",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of ``BASE_KINDS`` spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` third."""
    corpus = Corpus(spark, data_dir)
    return toxicity.score_toxicity(
        corpus.documents(), train_toxicity_model(corpus)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics, ``base_failed`` (too short or repetitive) and ``kept`` (passes all rules)."""
    results = apply_quality_rules(Corpus(spark, data_dir).documents(), counts=COUNTS)
    base_failed = expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return results.select("doc_id", *COUNTS, base_failed.alias("base_failed"), "kept")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    docs = Corpus(spark, data_dir).documents()
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    store.write(
        docs, WordEncoder(get_tokenizer_path(WORD_TOKENIZER), docs), END_OF_DOCUMENT_ID
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(tokens) as ids_crc32"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and overlapping word count."""
    corpus = Corpus(spark, data_dir)
    return mark_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id", "contaminated", size("item_ids").alias("n_items"), "overlap_words"
    )


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines and return each text with its number of removed lines."""
    deduped = remove_repeated_lines(Corpus(spark, data_dir).documents())
    return deduped.select(
        "doc_id", "text", size("removed_lines").alias("n_removed_lines")
    )


def train_toxicity_model(corpus: Corpus) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding those held out for evaluation."""
    return toxicity.fit_toxicity(
        corpus.documents(), corpus.labels().filter(~_is_held_out())
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each text to ``token_ids``, with a token count and digests for verification."""
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    ids = col("token_ids")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        ids,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
