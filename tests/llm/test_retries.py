"""Operators that number or count rows must be deterministic under task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.alignment import align_tokenizers
from cuadra.llm.hard_negatives import mine_hard_negatives
from cuadra.llm.queries import training_pieces
from cuadra.llm.sharding import assign_shards
from cuadra.llm.token_files import read_documents, write_token_files
from cuadra.llm.tokenization import tokenizer_path
from cuadra.runtime.scratch import materialize, allocate_scratch_folder
from tests.llm.corpora import documents, generate_words


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure that is made up for the test.")

    return df.mapInArrow(inject_failure, df.schema)


def sharded(docs: DataFrame) -> DataFrame:
    return assign_shards(
        docs, 3, size=F.length("text"), key=F.col("text"), ranges_per_shard=4
    )


def stored(docs: DataFrame) -> DataFrame:
    folder = allocate_scratch_folder(docs.sparkSession)
    path = tokenizer_path("word_bpe_49k.json")
    write_token_files(docs, folder, path, end_id=2, shard_tokens=5000)
    return read_documents(docs.sparkSession, folder)


def linked_pairs(docs: DataFrame) -> DataFrame:
    paths = map(tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(docs, *paths).pairs


def triplets(docs: DataFrame) -> DataFrame:
    vectors_df = docs.selectExpr(
        "doc_id AS vec_id",
        "array(sin(doc_id), cos(doc_id)) AS embedding",
        "doc_id % 3 AS label",
    )
    return mine_hard_negatives(vectors_df, F.lit(True))


@pytest.mark.parametrize(
    "operator", [training_pieces, sharded, stored, linked_pairs, triplets]
)
def test_task_retries_do_not_change_output(spark, configure, operator):
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 7 * doc_id))) for doc_id in range(100)
    ]
    docs = materialize(documents(spark, rows).select("doc_id", "text"))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})

    assert sorted(operator(fail_first_attempt(docs)).collect()) == sorted(
        operator(docs).collect()
    )
