"""Cost-balanced packing of documents into training sequences.

With intra-document attention, a piece of n tokens costs O(n) in the dense layers and O(n^2) in
attention. Two full sequences can therefore differ widely in cost, and a training step waits for
the most expensive one. To balance cost, pieces are processed longest first, and each is assigned
to the lowest-cost sequence with enough remaining capacity.

Each task packs its own documents in pools of bounded size. A pool fills thousands of sequences,
which is enough to balance them without shuffling any tokens.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.llm.tasks import valid_utf8_text, ship_library
from tillhouse.llm.texts import blocks, counts_to_offsets, to_binary_array
from tillhouse.llm.tokenizing import Encoder

TOKEN_BYTES = 4
_ENCODED_BYTES = 1 << 22
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)


@dataclass(frozen=True)
class Packing:
    """Settings for packing `end_id`-terminated documents into sequences of up to `capacity` tokens.

    A piece of n tokens costs `n + attention_cost * n * n`; a causal transformer with hidden size d
    has an attention cost of about 1 / (12 d). A piece that fits in no sequence is split to fill the
    largest gap if that gap holds at least `shortest_cut` tokens, or else starts a new sequence.
    """

    end_id: int
    capacity: int = 2048
    attention_cost: float = 1 / (12 * 1024)
    shortest_cut: int = 16
    pool_tokens: int = 1 << 22

    def __post_init__(self):
        if (
            min(self.capacity, self.shortest_cut, self.pool_tokens) < 1
            or self.attention_cost < 0
        ):
            raise ValueError(
                "sizes must be positive, and the attention cost not negative"
            )

    def cost(self, num_tokens: int) -> float:
        """Estimate the compute cost of a piece, in units of one token's dense-layer cost."""
        return num_tokens + self.attention_cost * num_tokens * num_tokens


def pack_documents(
    documents: DataFrame, tokenizer_file: str, config: Packing
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token is in exactly one piece.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, as
    little-endian 32-bit `token_ids`, and is placed at `offset` in sequence `sequence_id`. Sequence
    ids are unique but not consecutive. Both they and the packing depend on the input partitioning.

    A null or empty text yields only `end_id`, and a very long text is split into full sequences and
    a remainder. A null `doc_id` is passed through, and duplicate rows are each packed. Ties are
    broken by lowest `doc_id` and earliest sequence. Other columns are ignored, and empty input
    produces no pieces.
    """
    spark = documents.sparkSession
    ship_library(spark)
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in _iter_tokenized_pools(batches, encoder.value, config.pool_tokens):
            first_sequence_id = (pool["task"][0].as_py() << 32) + num_sequences
            pieces = _pack_pool(pool, config, first_sequence_id)
            num_sequences += (
                pieces["sequence_id"].to_numpy().max() - first_sequence_id + 1
            )
            yield pieces

    # Sort within partitions so that packing is deterministic across task retries.
    return (
        documents.select(
            col("doc_id").cast("long"),
            valid_utf8_text(),
            spark_partition_id().alias("task"),
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `token_ids`, `doc_ids` and `lengths`.

    A sequence is padded to `capacity`, unless its length is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    num_tokens = col("tokens")
    padded_length = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity).cast("int")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            rpad(token_ids, padded_length * TOKEN_BYTES, padding).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def place_pieces(
    doc_lengths: list[int], config: Packing
) -> list[tuple[int, int, int, int, int]]:
    """Split a pool's documents into pieces by token count and assign each piece to a sequence.

    Return one `(doc_index, start, length, sequence_index, offset)` tuple per piece.
    """
    capacity = config.capacity
    pieces = [
        (-min(capacity, doc_length - start), doc_index, start)
        for doc_index, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, capacity)
    ]
    heapq.heapify(pieces)
    costs = [0.0] * -(-sum(doc_lengths) // capacity)
    # Pieces only get shorter, so a sequence that has room stays a candidate until it is chosen.
    fill_heap = [(0, sequence_index) for sequence_index in range(len(costs))]
    cost_heap = []
    placements = []
    while pieces:
        neg_length, doc_index, start = heapq.heappop(pieces)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            used_tokens, sequence_index = heapq.heappop(fill_heap)
            heapq.heappush(
                cost_heap, (costs[sequence_index], sequence_index, used_tokens)
            )

        if cost_heap:
            _, sequence_index, used_tokens = heapq.heappop(cost_heap)
        elif capacity - fill_heap[0][0] >= config.shortest_cut:
            used_tokens, sequence_index = heapq.heappop(fill_heap)
            gap = capacity - used_tokens
            heapq.heappush(pieces, (gap - length, doc_index, start + gap))
            length = gap
        else:
            used_tokens, sequence_index = 0, len(costs)
            costs.append(0.0)

        placements.append((doc_index, start, length, sequence_index, used_tokens))
        costs[sequence_index] += config.cost(length)
        heapq.heappush(fill_heap, (used_tokens + length, sequence_index))
    return placements


def _iter_tokenized_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, pool_tokens: int
) -> Iterator[pa.Table]:
    """Yield document pools of about `pool_tokens` tokens, with `text` replaced by token `ids`."""
    pool, num_tokens = [], 0
    for batch in batches:
        for block in blocks(batch["text"], min(pool_tokens, _ENCODED_BYTES)):
            token_ids = encoder.encode(batch["text"][block])
            pool.append(
                batch[block].drop_columns("text").append_column("ids", token_ids)
            )
            num_tokens += len(token_ids.values) + len(token_ids)
            if num_tokens >= pool_tokens:
                yield pa.Table.from_batches(pool)
                pool, num_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def _pack_pool(
    pool: pa.Table, config: Packing, first_sequence_id: int
) -> pa.RecordBatch:
    encoded = pool["ids"].combine_chunks()
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths), config.end_id
    )
    doc_lengths += 1
    # Sorted in document order, the pieces are contiguous slices of `token_ids`.
    placements = sorted(place_pieces(doc_lengths.tolist(), config))
    doc_indices, starts, lengths, sequence_indices, offsets = np.array(placements).T
    piece_bytes = to_binary_array(
        counts_to_offsets(lengths) * TOKEN_BYTES, token_ids.astype("<u4", copy=False)
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].combine_chunks().take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": offsets,
            "token_ids": piece_bytes.cast(pa.binary()),
        }
    )
