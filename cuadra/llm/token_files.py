"""Store a corpus as one token id stream, in grammar-compressed shards that support random access.

The output folder contains two Parquet tables. ``shards`` has one row per shard of whole documents,
with their ids and offsets and the shard's :class:`~cuadra.llm.grammar.Grammar`. Each grammar array
is stored as byte planes, which compress well: the first bytes of its little-endian 32-bit integers,
then the second bytes, and so on. A task cannot know how many tokens precede its partition, so a
shard's ``offset`` is relative to the start of its ``part``. ``parts`` holds those start offsets and
is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.batches import to_binary_array, lengths_to_offsets, map_batches
from cuadra.llm.corpus import deduplicate_documents
from cuadra.llm.grammar import Grammar
from cuadra.llm.tokenization import ID_TYPE, encoder_for, read_vocabulary

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = """part long, offset long, n_tokens long, doc_ids array<long>, bounds array<long>,
    terminals long, left binary, right binary, lengths binary, sequence binary"""
_PART_SCHEMA = "part long, part_start long"
# Shard rows are large, so check the page size after every row and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 19,
) -> None:
    """Write tokenized texts to a new folder in ``doc_id`` order, each followed by ``end_id``.

    A shard ends with the document that brings it to at least ``shard_tokens`` tokens. A null or
    empty text is written as just ``end_id``. Rows with a null ``doc_id`` are dropped, and duplicate
    ids keep only the greatest text. Texts are never truncated, other columns are ignored, and empty
    input produces files with no shards.
    """
    spark = documents.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoded = encoder_for(vocabulary).encode(batches, end_id)
        for doc_ids, token_arrays in _split_into_shards(encoded, shard_tokens):
            grammar, bounds = Grammar.of(
                np.concatenate(token_arrays)
            ), lengths_to_offsets([*map(len, token_arrays)])
            row = {
                "part": partition_id,
                "offset": offset,
                "n_tokens": bounds[-1],
                "doc_ids": doc_ids,
            }
            row |= {"bounds": bounds, "terminals": grammar.terminals}
            row |= {
                name: _to_byte_planes(getattr(grammar, name))
                for name in _GRAMMAR_ARRAYS
            }
            yield pa.RecordBatch.from_pylist([row])
            offset += bounds[-1]

    sorted_df = (
        deduplicate_documents(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards_df = map_batches(sorted_df, compress_partition, _SHARD_SCHEMA)
    shards_df.write.options(**_WRITE_OPTIONS).parquet(f"{folder}/shards")
    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    # This collects only one row per write task.
    part_sizes = (
        written_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("part")
    )
    part_starts = {
        "part": part_sizes["part"],
        "part_start": lengths_to_offsets(part_sizes["size"].to_numpy())[:-1],
    }
    spark.createDataFrame(pa.table(part_starts), _PART_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/parts")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start`` and little-endian 32-bit ``ids``."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            bounds = np.array(shard["bounds"])
            columns = {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + bounds[:-1],
            }
            yield pa.record_batch(
                columns | {"ids": to_binary_array(grammar.expand(), bounds)}
            )

    return map_batches(
        _read_shards_with_offsets(spark, folder),
        decompress,
        "doc_id long, start long, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read tokens ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            slice_start = max(start, shard["start"])
            ids = grammar.expand(slice_start - shard["start"], stop - shard["start"])
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    # Filter on part so that Parquet statistics can skip the files of all other parts.
    parts_df = (
        spark.read.schema(_PART_SCHEMA)
        .parquet(f"{folder}/parts")
        .filter(F.col("part_start") < stop)
    )
    first_part = F.max(F.when(F.col("part_start") <= start, F.col("part")))
    min_part, max_part = parts_df.agg(first_part, F.max("part")).first()
    shard_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
    shards_df = _read_shards_with_offsets(spark, folder).filter(
        F.col("part").between(min_part or 0, max_part) & overlaps
    )
    return map_batches(shards_df, decompress, "start long, ids binary")


def _split_into_shards(
    encoded: Iterator[tuple], shard_tokens: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    doc_ids, token_arrays, num_tokens = [], [], 0
    for batch_doc_ids, ids, bounds in encoded:
        for doc_id, tokens in zip(batch_doc_ids.tolist(), np.split(ids, bounds[1:-1])):
            doc_ids.append(doc_id)
            token_arrays.append(tokens)
            if (num_tokens := num_tokens + len(tokens)) >= shard_tokens:
                yield doc_ids, token_arrays
                doc_ids, token_arrays, num_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, token_arrays


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    parts_df = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts"))
    return shards_df.join(parts_df, "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for i in range(len(batch)):
            (shard,) = batch[i : i + 1].to_pylist()
            yield shard, Grammar(
                shard["terminals"],
                *(_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS),
            )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T.copy().tobytes()


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(ID_TYPE.itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(ID_TYPE)
