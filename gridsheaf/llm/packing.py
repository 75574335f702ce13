"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece with a length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a
sequence holds exactly ``k`` pieces of that class. This avoids searching for a sequence with enough
space, so each task packs its partition independently and no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gridsheaf.llm.frames import limit_arrow_batch_size, sanitize_text
from gridsheaf.llm.kernels.harmonic import (
    to_record_batches,
    split_by_size_class,
    encode_documents,
    pack_bins,
)
from gridsheaf.llm.kernels.word_tokens import DocumentEncoder

_PIECE_COLUMNS = "doc_tokens bigint, start bigint, ids binary, length bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.03,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per piece: the id column, ``doc_tokens``, ``start`` (token offset in the
    document), ``ids`` (little-endian unsigned 32-bit integers), ``length``, ``sequence_id`` and
    ``offset`` (in the sequence, without gaps). Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as
    needed. Every row is packed, including those with null or duplicate ids. Other columns are
    ignored, and empty input produces an empty result. Rows are sorted within each partition so
    that task retries are deterministic.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file, needed only on the driver.
        max_padding: the maximum fraction of its slot that a piece may leave empty before it is
            split to fit the next size class. Higher values split fewer documents. Incomplete
            sequences are merged at the end of each task, leaving at most one partially filled.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and most_padding between 0 and 1")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    id_field = StructField(id_column, texts.schema["id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_PIECE_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        encoded = encode_documents(
            chain([first], batches), DocumentEncoder(tokenizer_json), end_id
        )
        pieces = (
            part
            for doc in encoded
            for part in split_by_size_class(doc, capacity, max_padding)
        )
        first_id = first["worker"][0].as_py() << 32
        yield from to_record_batches(
            pack_bins(pieces, capacity), first_id, capacity, arrow_schema
        )
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    ordered = texts.sortWithinPartitions("id", "text").withColumn(
        "worker", F.spark_partition_id()
    )
    return ordered.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``. Sequences are padded to
    ``capacity`` unless their length is a power of two, since those can be batched as is.
    ``offsets`` holds the start of each piece, for building attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n"), parts.alias("parts")
    )
    ids_expr = "aggregate(parts, X'', (ids, part) -> ids || part.ids)"
    n_padding = f"IF(bit_count(n) = 1, 0, {capacity:d} - int(n))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {n_padding}))"
    return grouped.selectExpr(
        "sequence_id",
        "n AS n_tokens",
        "parts.offset AS offsets",
        f"{ids_expr} || {padding} AS ids",
    )
