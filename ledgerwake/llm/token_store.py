"""Storage for a corpus as a single stream of token ids, using directly addressable codes.

A store is a directory with two Parquet tables, so that Spark commits it safely on any file system:

- ``blocks`` has one row per block of roughly one to two million tokens: its binary ``codes`` (see
  ``direct_codes``), its document ids and lengths, its ``shard`` and its ``offset`` in that shard.
- ``shards`` has the stream position at which each shard starts. It is written last, so a store
  without it is incomplete.

A shard is a range partition of document ids encoded by one task. The text is therefore shuffled
once, tokens are never shuffled, and positions need only a running total over the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwake.llm.batch_encoding import TextEncoder
from ledgerwake.llm.corpus import DOCUMENT_KEY, identity, sanitized_text
from ledgerwake.llm.direct_codes import CODES_TYPE, Codes
from ledgerwake.llm.workers import coalesce_batches, make_row_udf, prepare_workers
from ledgerwake.operators.joins import lookup_join
from ledgerwake.sources.files import escape_glob

BLOCK_TEXT_BYTES = 3 * 1024 * 1024

_BLOCK_SCHEMA = (
    "shard int, offset bigint, size bigint, doc_ids array<bigint>, lengths array<bigint>, "
    f"codes {CODES_TYPE}"
)
# Store codes uncompressed in small row groups; Parquet's defaults assume much smaller rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
# Bin size, in tokens, for the range join between positions and blocks.
_RANGE_JOIN_BIN_SIZE = 2**20


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        block_text_bytes: int = BLOCK_TEXT_BYTES,
    ) -> None:
        """Encode each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

        Null or empty text is stored as just ``end_id``, and long texts are never truncated. Null
        ids sort last, ties on id are broken by text hash, and duplicate rows are preserved. Other
        columns are ignored. An existing store is never overwritten.
        """
        prepare_workers(self.spark)
        schema = StructType.fromDDL(_BLOCK_SCHEMA)
        pack = partial(
            _pack_shard,
            encoder=encoder,
            end_id=end_id,
            text_bytes=block_text_bytes,
            schema=to_arrow_schema(schema),
        )
        rows = docs.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text"), *identity()
        )
        ordered = rows.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
            *DOCUMENT_KEY
        )
        blocks = ordered.select("doc_id", "text").mapInArrow(pack, schema)
        blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{self.folder}/blocks")

        shard_sizes = (
            self._table("blocks", _BLOCK_SCHEMA)
            .groupBy("shard")
            .agg(F.sum("size").alias("size"))
        )
        start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
            f"{self.folder}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``tokens``.

        ``tokens`` holds the token ids, including the end id, as little-endian uint32 values.
        """
        prepare_workers(self.spark)
        blocks = self._blocks().select("start", "doc_ids", "lengths", "codes")
        schema = "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
        return blocks.mapInArrow(_unpack_documents, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` without decoding whole blocks.

        Positions that are null or outside the stream are omitted.
        """
        bins = expr(
            f"explode(sequence(start div {_RANGE_JOIN_BIN_SIZE}, (start + size - 1) div {_RANGE_JOIN_BIN_SIZE}))"
        )
        block_ranges = self._blocks().select("start", "size", bins.alias("cell"))
        distinct_positions = positions.select(col("position").cast("bigint")).distinct()
        offsets_by_block = (
            lookup_join(
                distinct_positions.withColumn(
                    "cell", expr(f"position div {_RANGE_JOIN_BIN_SIZE}")
                ),
                block_ranges,
                ["cell"],
            )
            .where("position >= start and position < start + size")
            .groupBy("start")
            .agg(collect_list(expr("position - start")).alias("places"))
        )
        ids = make_row_udf(self.spark, _read_tokens_at, "array<bigint>")(
            "codes", "places"
        )
        tokens_by_block = (
            self._blocks()
            .join(offsets_by_block, "start")
            .select("start", "places", ids.alias("ids"))
        )
        pairs = tokens_by_block.select("start", inline(arrays_zip("places", "ids")))
        return pairs.selectExpr("start + places as position", "ids as token_id")

    def _blocks(self) -> DataFrame:
        shards = self._table("shards", "shard int, shard_start bigint")
        joined = self._table("blocks", _BLOCK_SCHEMA).join(shards, "shard")
        return joined.withColumn("start", expr("shard_start + offset"))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )


def _pack_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    text_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for block in coalesce_batches(batches, text_bytes):
        ids, ends = encoder.encode(block["text"])
        ids = np.insert(ids.view(np.uint32), ends, end_id)
        row = {
            "shard": TaskContext.get().partitionId(),
            "offset": offset,
            "size": len(ids),
            "doc_ids": block["doc_id"].to_pylist(),
            "lengths": (np.diff(ends, prepend=0) + 1).tolist(),
            "codes": Codes.pack(ids),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
        offset += len(ids)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids, lengths = Codes.from_row(block["codes"]).unpack(), np.array(
                block["lengths"]
            )
            starts = np.cumsum(lengths) - lengths
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + starts,
                    "n_tokens": lengths,
                    "tokens": [
                        doc_tokens.tobytes() for doc_tokens in np.split(ids, starts[1:])
                    ],
                }
            )


def _read_tokens_at(codes: dict, places: list[int]) -> list[int]:
    return Codes.from_row(codes).at(np.array(places)).tolist()
