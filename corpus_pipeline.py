"""Preprocessing pipeline that turns raw documents into token ids for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last return only the columns
of ``documents``. Null and empty texts are never flagged as toxic or contaminated; they form a
single near-duplicate cluster, from which one document is kept. Empty input produces empty output.

    python corpus_pipeline.py /data/corpus /data/token-ids --work-dir /data/stages

An interrupted run resumes after its last completed stage when given the same work directory.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerwake.llm.corpus import DOCUMENT_COLUMNS, Corpus
from ledgerwake.llm.decontamination import drop_contaminated
from ledgerwake.llm.line_dedup import remove_repeated_lines
from ledgerwake.llm.queries import encode_with_digests, train_toxicity_model
from ledgerwake.llm.simhash import drop_near_duplicates
from ledgerwake.llm.toxicity import drop_toxic
from ledgerwake.session import scratch_folder, session_builder
from ledgerwake.sources.files import FileSystem, escape_glob

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(Corpus(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, update ``n_chars`` and drop documents that become blank."""
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_modified = size("removed_lines") > 0
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark table."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), Corpus(spark, sf_dir).benchmark()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as byte-level ``token_ids``, with digests of the ids and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to shared scratch space."""
    return run_stages(spark, sf_dir, scratch_folder(spark, "stages"), STAGES)


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages that have no completed output in ``work_dir`` and return the final output.

    Each stage attempt writes to a new Parquet directory, so nothing is overwritten. Spark's
    ``_SUCCESS`` marker identifies a completed attempt. A work directory is tied to one corpus
    directory and rejects any other; use a new one when the corpus tables change.
    """
    fs = FileSystem(spark, work_dir)
    corpus_marker_path = f"{work_dir}/corpus.txt"
    if not fs.exists(corpus_marker_path):
        fs.create_text(corpus_marker_path, sf_dir.rstrip("/"))
    elif fs.read_text(corpus_marker_path) != sf_dir.rstrip("/"):
        raise ValueError(f"{work_dir} holds the stages of another corpus than {sf_dir}")
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in stages:
        if success_markers := fs.paths(f"{work_dir}/{name}", "*/_SUCCESS"):
            stage_dir = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_dir = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(escape_glob(stage_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids to train on."
    )
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--work-dir", help="where finished stages are kept for a later attempt"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus pipeline").getOrCreate()
    )
    work_dir = args.work_dir or scratch_folder(spark, "stages")
    cleaned_df = run_stages(spark, args.corpus, work_dir, STAGES[:-1])
    tokenize(spark, cleaned_df, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
