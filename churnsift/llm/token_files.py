"""Write and read a corpus as shards of bit-packed token ids."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from churnsift.execution import get_shuffle_partitions
from churnsift.llm import task_files
from churnsift.llm.arrays import to_bytes, split_bounds_by_weight
from churnsift.llm.expressions import select_id_and_text
from churnsift.llm.tasks import Batches, Columns, map_batches, workspace
from churnsift.llm.token_shard import ShardWriter, TokenShard
from churnsift.llm.tokenization import Vocabulary
from churnsift.operators.ordering import with_running_totals
from churnsift.sources.files import join_path, qualify_path
from churnsift.sources.scratch import materialize

TOKEN_READ_BATCH_SIZE = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = 2**16,
    shard_tokens: int = 2**28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all texts and write them to a new folder of shards, by ascending document id.

    Token ids use the minimum bit width that fits the vocabulary. A task rolls over to a new shard
    once the current one reaches ``shard_tokens``. Returns the manifest, with one row per shard:
    ``file``, ``n_documents``, ``n_tokens``, ``last_doc_id``, and ``start``, the number of tokens in
    all earlier shards.

    A null or empty text is encoded as just the end-of-text token, and long texts are never split or
    truncated. Every row is written: null ids sort first, and ties are broken by a hash of the text.
    """
    spark = docs.sparkSession
    task_files.require_no_manifest(spark, folder)
    bits = max(1, vocabulary.highest_id().bit_length())
    # The hash lets a skewed id span partitions without putting texts in the range bounds.
    sort_keys = col("doc_id"), xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards,
        qualify_path(spark, folder),
        vocabulary,
        bits,
        block_tokens,
        shard_tokens,
    )
    schema = "file string, n_documents long, n_tokens long, last_doc_id long"
    with workspace(spark):
        shards = materialize(map_batches(sorted_docs, write_partition, schema))
        shards_with_totals = with_running_totals(
            shards, ["file"], {"start": "n_tokens"}
        )
        manifest = shards_with_totals.withColumn(
            "start", col("start") - col("n_tokens")
        )
        return task_files.commit_manifest(manifest, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the token offset in the whole corpus. ``token_ids`` holds little-endian unsigned
    32-bit ids.
    """
    shards = task_files.read_manifest(spark, folder).select("file", "start")
    return map_batches(
        shards.repartitionByRange(get_shuffle_partitions(spark), "start"),
        partial(_read_shards, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _write_shards(
    folder: str,
    vocabulary: Vocabulary,
    bits: int,
    block_tokens: int,
    shard_tokens: int,
    batches: Batches,
) -> Iterator[Columns]:
    encoded = vocabulary.encode(batches)
    for shard_idx, chunk in enumerate(encoded):
        file_name = task_files.attempt_file_name(shard_idx, ".tokens")
        writer = ShardWriter(
            task_files.create_file(folder, file_name), bits, block_tokens
        )
        writer.append(*chunk)
        while writer.n_tokens < shard_tokens and (chunk := next(encoded, None)):
            writer.append(*chunk)
        doc_ids = writer.close()
        yield [file_name], [len(doc_ids)], [writer.n_tokens], [doc_ids[-1].as_py()]


def _read_shards(folder: str, batches: Batches) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with TokenShard(join_path(folder, row["file"])) as shard:
            lengths = np.diff(shard.doc_offsets)
            doc_ids = pa.array(
                shard.doc_ids, mask=np.arange(len(lengths)) < shard.n_unnamed
            )
            for start, stop in pairwise(
                split_bounds_by_weight(lengths, TOKEN_READ_BATCH_SIZE)
            ):
                offsets = shard.doc_offsets[start : stop + 1]
                tokens = to_bytes(
                    shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield doc_ids[start:stop], row["start"] + offsets[:-1], lengths[
                    start:stop
                ], tokens
