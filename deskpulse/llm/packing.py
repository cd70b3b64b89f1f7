"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass encodes each partition's documents and stores their token ids with a running token count. Prefix sums
over the partition totals then give every document its offset in the global token stream, and the second pass splits
that stream into sequences. No token ids are shuffled, and only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.corpus import text_or_empty
from deskpulse.llm.prefix_sums import to_global_prefix_sums
from deskpulse.llm.tasks import lengths_to_offsets, map_batches, spread
from deskpulse.llm.tokenizer import Encoder
from deskpulse.llm.words import get_utf8_buffers


def pack_documents(
    documents: DataFrame, encoder: Encoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack documents into sequences, returning one boundary record per document segment in a sequence.

    The columns are sequence_id, offset (within the sequence), doc_id, start (token offset within the document), length,
    doc_tokens and ids. Each document ends with `end_id`, which is the only token of a null or empty text. Long
    documents span multiple sequences. Documents are packed in table order, so shuffle the table first.

    Rows with a null or duplicate doc_id are all packed, other columns are ignored, and empty input produces no rows.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive, and end_id not negative")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    id_dtype = np.dtype("<u2" if max(encoder.n_ids() - 1, end_id) < 2**16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids, counts in broadcast_encoder.value.encode(
                batch["text"], end_id
            ):
                offsets = lengths_to_offsets(counts)
                raw = [
                    doc_token_ids.tobytes()
                    for doc_token_ids in np.split(
                        token_ids.astype(id_dtype), offsets[1:-1]
                    )
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(counts)],
                        "position": total + offsets[:-1],
                        "weight": counts,
                        "raw": raw,
                    }
                )
                total = total + len(token_ids)
                doc_ids = doc_ids[len(counts) :]

    @F.arrow_udf("array<int>")
    def deserialize_ids(raw: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffers(raw)
        return pa.ListArray.from_arrays(
            offsets // id_dtype.itemsize, np.frombuffer(data, id_dtype).astype(np.int32)
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    encoded_df = map_batches(
        spread(texts), encode, "doc_id long, position long, weight long, raw binary"
    )
    positioned_df, _ = to_global_prefix_sums(encoded_df, "token-ids")

    position = F.col("position")
    seq_start = F.col("sequence_id") * sequence_length
    seg_start = F.greatest(position, seq_start)
    start = seg_start - position
    length = (
        F.least(position + F.col("weight"), seq_start + sequence_length) - seg_start
    )
    segment = F.substring(
        "raw",
        (start * id_dtype.itemsize + 1).cast("int"),
        (length * id_dtype.itemsize).cast("int"),
    )
    sequence_ids = F.expr(
        f"sequence(position div {sequence_length}, (position + weight - 1) div {sequence_length})"
    )
    return positioned_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "sequence_id",
        (seg_start - seq_start).alias("offset"),
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.col("weight").alias("doc_tokens"),
        deserialize_ids(segment).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble `pack_documents` segments into sequence_id, ids (padded to `sequence_length`) and ordered boundaries."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    token_ids = F.flatten("pieces.ids")
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            F.concat(
                token_ids,
                F.array_repeat(F.lit(pad_id), sequence_length - F.size(token_ids)),
            ).alias("ids"),
            F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )
