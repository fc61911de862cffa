"""Corpus table readers, and the key used to identify and order documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from ledgerwake.operators.joins import lookup_join
from ledgerwake.sources.files import escape_glob

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
DOCUMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DOCUMENT_COLUMNS.items()
)
DOCUMENT_KEY = ("doc_order", "text_hash")
_NULL_ID_SORT_KEY = 2**63 - 1


@dataclass(frozen=True)
class Corpus:
    """A directory of corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        return self._read("documents", DOCUMENT_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the toxicity labels (1 if toxic, else 0), which cover a subset of the documents."""
        return self._read("labels", "doc_id bigint, toxic bigint")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items that must be excluded from training."""
        return self._read("benchmark", "item_id bigint, text string")

    def _read(self, table_name: str, schema: str) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{table_name}.parquet"
        return self.spark.read.schema(schema).parquet(escape_glob(path))


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def sample_documents(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` documents for job tuning; results must not depend on the sample."""
    return docs.sample(fraction=min(1.0, size / max(docs.count(), 1)), seed=0)


def identity() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents.

    Documents are ordered by id, nulls last, with ties broken by text hash. Rows with the same id
    and text are treated as one document and get the same result.
    """
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SORT_KEY))
    return [sort_key.alias("doc_order"), xxhash64("text").alias("text_hash")]


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each input row in a ``doc`` struct and left-join ``results`` on ``DOCUMENT_KEY``."""
    return lookup_join(
        docs.select(struct("*").alias("doc"), *identity()), results, DOCUMENT_KEY
    )


def unpack(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``results``, replacing any fields of the same name."""
    fields = df.schema["doc"].dataType.names
    doc_columns = [
        results.pop(name.lower(), col("doc")[name]).alias(name)
        for name in dict.fromkeys(fields)
    ]
    return df.select(
        *doc_columns, *(column.alias(name) for name, column in results.items())
    )
