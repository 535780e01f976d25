"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and stores every document with its partition-local offset. Prefix sums of the
partition token counts convert those to global offsets, and the second pass splits at multiples of the sequence
length. Neither texts nor tokens are shuffled, and only the last sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.columns import bind, null_to_empty
from sensorflock.llm.tables import create_literal_dataframe, save
from sensorflock.llm.tokenizing import ID_TYPE, Encoder, token_ids_to_bytes
from sensorflock.llm.workers import WorkerBroadcast

SEQUENCE_LENGTH = 2048
_TEXT_CHUNK_BYTES = 2 * 2**20


def pack(
    documents: DataFrame,
    encoder: Encoder,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    Each piece has its document's id and ``doc_tokens``, its ``start`` in the document, its ``length``, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian unsigned 32-bit integers.

    Documents are concatenated in input order, each terminated by ``end_id``. A null or empty text yields only that
    token, and a long text spans as many sequences as needed. Rows with null or duplicate ids are packed too:
    ``doc_offset``, the global token offset, distinguishes duplicates. Other columns are ignored, and empty input
    returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts_df = documents.select(
        F.col(id_col).alias("id"), null_to_empty(text_col).cast("binary").alias("text")
    )
    tokenize = partial(
        _tokenize_batches,
        encoder=WorkerBroadcast(documents.sparkSession, encoder),
        end_id=end_id,
    )
    schema = f"id {texts_df.dtypes[0][1]}, part int, local_offset long, doc_tokens long, tokens binary"
    tokenized_df = save(texts_df.mapInArrow(tokenize, schema), "tokens")
    joined_df = tokenized_df.join(
        F.broadcast(_compute_partition_offsets(tokenized_df)), "part"
    )
    with_offsets_df = joined_df.withColumn(
        "doc_offset", F.col("part_offset") + F.col("local_offset")
    )
    return with_offsets_df.select(
        F.col("id").alias(id_col),
        "doc_tokens",
        "doc_offset",
        F.inline(_split_into_pieces(sequence_length)),
    )


def assemble_sequences(
    pieces_df: DataFrame,
    *,
    pad_id: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence with its ``ids``, its ``n_tokens`` before padding and its piece ``boundaries``.

    A short sequence is padded to the full length, unless its own length is a power of two.
    """
    piece_struct = F.struct("offset", "length", "start", id_col, "ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids, sequence_length * ID_TYPE.itemsize, F.lit(token_ids_to_bytes([pad_id]))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: WorkerBroadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, emitting offsets with the tokens so they stay consistent if a task retry reorders rows."""
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _TEXT_CHUNK_BYTES
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            chunk = batch[start:end]
            tokens = pc.binary_join_element_wise(
                encoder.get().encode(chunk["text"]), token_ids_to_bytes([end_id]), b""
            )
            token_counts = (
                pc.binary_length(tokens).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "part": np.full(len(chunk), partition_id, np.int32),
                    "local_offset": total_tokens
                    + np.cumsum(token_counts)
                    - token_counts,
                    "doc_tokens": token_counts,
                    "tokens": tokens,
                }
            )
            total_tokens += token_counts.sum()


def _compute_partition_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Return the number of tokens preceding each partition, with one row per first-pass task."""
    token_counts = dict(
        sorted(tokenized_df.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    offsets = zip(token_counts, accumulate(token_counts.values(), initial=0))
    return create_literal_dataframe(
        tokenized_df.sparkSession, offsets, "part int, part_offset long"
    )


def _split_into_pieces(sequence_length: int) -> Column:
    doc_start = F.col("doc_offset")
    doc_end = doc_start + F.col("doc_tokens")

    def build_piece(tokens: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        global_start = F.greatest(doc_start, sequence_start)
        start = global_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - global_start
        ids = F.substring(
            tokens,
            (start * ID_TYPE.itemsize + 1).cast("int"),
            (length * ID_TYPE.itemsize).cast("int"),
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (global_start - sequence_start).alias("offset"),
            ids.alias("ids"),
        )

    sequence_ids = F.sequence(
        *[
            F.call_function("div", offset, F.lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        ]
    )
    return bind(
        F.col("tokens"),
        lambda tokens: F.transform(
            sequence_ids, lambda sequence_id: build_piece(tokens, sequence_id)
        ),
    )
