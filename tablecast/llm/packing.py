"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Pieces are packed best-fit decreasing into open sequences of any
length. When none has room, a new sequence is opened at the length with the lowest cost per token.
Finally, each sequence is shrunk to the cheapest length that fits its contents (Friesen and
Langston, "Variable Sized Bin Packing", 1986).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.llm import arrays
from tablecast.llm.batches import ArrayFunctionFactory, map_partitions, sanitize_text
from tablecast.sources.scratch import written

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# Number of low bits in a sequence id for its index within the shard. The high bits store the shard.
_SHARD_SHIFT = 32


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of a sequence of each length.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which
    equals the token count at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column,
    id_col: str = "doc_id",
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 8_192,
) -> DataFrame:
    """Assign every token of every document to exactly one position in one sequence.

    ``n_tokens`` is the document length. ``costs`` maps each allowed sequence length to its cost
    and defaults to :func:`training_costs`. Pieces are hash-partitioned into shards of about
    ``shard_pieces``, which are packed in parallel. Input partitioning does not affect the result.

    Returns one row per piece: ``id_col``, ``piece`` (zero-based), ``token_start`` in the document,
    ``n_tokens``, ``sequence_id``, ``sequence_length`` and ``position`` in the sequence.

    A document with a null or non-positive length yields one empty piece with no sequence. Rows with
    a null id and duplicate rows are packed normally. Ties in length are broken by id. Other columns
    are ignored, and empty input returns an empty result.
    """
    costs = _validate_costs(costs, shard_pieces)
    max_length = max(costs)

    length = F.greatest(n_tokens.cast("bigint"), F.lit(0)).alias("length")
    doc_lengths = docs.select(F.col(id_col).alias("id"), length)
    doc_lengths = written(
        doc_lengths.groupBy("id", "length").agg(F.count("*").alias("copies"))
    )
    piece_count = F.greatest(F.ceil(F.col("length") / max_length), F.lit(1))
    total_pieces = doc_lengths.agg(F.sum(piece_count * F.col("copies"))).first()[0] or 1

    # Salt duplicate rows with a copy number so that they are also distributed across shards.
    pieces = doc_lengths.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    pieces = pieces.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), piece_count - 1))
    )
    token_start = F.col("piece") * max_length
    shard = F.pmod(
        F.xxhash64("id", "length", "copy", "piece"),
        math.ceil(total_pieces / shard_pieces),
    )
    pieces = pieces.select(
        "id",
        F.col("piece").cast("int").alias("piece"),
        token_start.alias("token_start"),
        F.least(F.col("length") - token_start, F.lit(max_length)).alias("n_tokens"),
        shard.alias("shard"),
    )

    def pack_shard(shard_rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = shard_rows.sort_by(sort_keys)
        sizes = rows["n_tokens"].to_numpy()
        assignments = np.zeros((3, len(sizes)), np.int64)
        assignments[:, sizes > 0] = best_fit(sizes[sizes > 0].tolist(), costs)
        assignments[0] += rows["shard"][0].as_py() << _SHARD_SHIFT
        for name, values in zip(
            ("sequence_id", "sequence_length", "position"), assignments
        ):
            rows = rows.append_column(name, pa.array(values, mask=sizes == 0))
        return rows.drop_columns("shard")

    schema = (
        f"{pieces.drop('shard').schema.toNullable().toDDL()}, "
        "sequence_id bigint, sequence_length bigint, position bigint"
    )
    return (
        pieces.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .withColumnRenamed("id", id_col)
    )


def pack_tokens(
    docs: DataFrame,
    token_ids: Column,
    id_col: str = "doc_id",
    costs: Mapping[int, float] | None = None,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Build packed training sequences from each document's ``token_ids``.

    Each partition packs its own documents in shards of about ``shard_tokens``, which avoids a
    shuffle and bounds the group size. Unlike in :func:`pack_sequences`, which documents share a
    sequence therefore depends on the partitioning.

    Returns one row per sequence: ``sequence_id``, ``sequence_length``, ``n_tokens``, unpadded
    ``token_ids``, and its ``pieces`` in order, each with ``id_col``, ``token_start`` in its
    document, ``position`` in the sequence and ``n_tokens``.

    Documents with null or empty tokens are skipped. Rows with a null id and duplicate rows are
    packed normally, and ties in length are broken by input order. Other columns are ignored
    regardless of their names, and empty input returns no sequences.
    """
    tokens = token_ids.cast("array<int>")
    return _pack_documents(
        docs, tokens, lambda: nullcontext(lambda ids: ids), id_col, costs, shard_tokens
    )


def pack_texts(
    docs: DataFrame,
    encoder_factory: ArrayFunctionFactory,
    text_col: str = "text",
    id_col: str = "doc_id",
    costs: Mapping[int, float] | None = None,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize each full text using ``encoder_factory``, then pack as in :func:`pack_tokens`.

    Encoding and packing run in the same Python worker. A separate UDF would need two workers per
    core, and Spark would keep both, along with their memory, for subsequent jobs.
    """
    return _pack_documents(
        docs, sanitize_text(text_col), encoder_factory, id_col, costs, shard_tokens
    )


def _pack_documents(
    docs: DataFrame,
    content: Column,
    encoder_factory: ArrayFunctionFactory,
    id_col: str,
    costs: Mapping[int, float] | None,
    shard_tokens: int,
) -> DataFrame:
    costs = _validate_costs(costs, shard_tokens)
    df = docs.select(
        content.alias("content"),
        F.col(id_col).alias("id"),
        F.spark_partition_id().alias("partition"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        with encoder_factory() as encode:
            encoded_batches = (
                batch.set_column(0, "tokens", encode(batch["content"]))
                for batch in batches
            )
            for shard in _iter_shards(encoded_batches, shard_tokens):
                first_sequence_id = (
                    shard["partition"][0].as_py() << _SHARD_SHIFT
                ) + n_sequences
                sequences = _pack_shard(
                    shard["id"], shard["tokens"], id_col, costs, first_sequence_id
                )
                n_sequences += len(sequences)
                yield sequences

    id_ddl = df.select(F.col("id").alias(id_col)).schema.toNullable().toDDL()
    schema = (
        "sequence_id bigint, sequence_length bigint, n_tokens bigint, token_ids array<int>, "
        f"pieces array<struct<{id_ddl}, token_start bigint, position bigint, n_tokens bigint>>"
    )
    return map_partitions(df, pack_partition, schema)


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` in order, returning each item's bin index, bin length and offset in the bin."""
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    bin_indices, positions = [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_index)
        else:
            free_space, bin_index = _choose_cheapest_length(
                costs, size, remaining_tokens
            ), len(bin_loads)
            bin_loads.append(0)
        bin_indices.append(bin_index)
        positions.append(bin_loads[bin_index])
        bin_loads[bin_index] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    bin_lengths = [_choose_cheapest_length(costs, load, load) for load in bin_loads]
    return bin_indices, [bin_lengths[bin_index] for bin_index in bin_indices], positions


def _choose_cheapest_length(
    costs: Mapping[int, float], min_length: int, available_tokens: int
) -> int:
    """Return the cheapest length per token, at least ``min_length``, given ``available_tokens``."""
    valid_lengths = (length for length in costs if length >= min_length)
    return min(
        valid_lengths,
        key=lambda length: (costs[length] / min(length, available_tokens), length),
    )


def _validate_costs(
    costs: Mapping[int, float] | None, shard_size: int
) -> dict[int, float]:
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or shard_size < 1:
        raise ValueError(
            "need at least one sequence length, and all sizes must be positive"
        )
    return costs


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += arrays.list_offsets(batch["tokens"])[-1]
        if n_tokens >= shard_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if n_tokens:
        yield pa.concat_batches(buffer)


def _pack_shard(
    doc_ids: pa.Array,
    tokens: pa.Array,
    id_col: str,
    costs: Mapping[int, float],
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Split a shard's documents into pieces, pack them, and gather the tokens of each sequence."""
    max_length = max(costs)
    doc_offsets = arrays.list_offsets(tokens)
    piece_offsets = arrays.lengths_to_offsets(-(-np.diff(doc_offsets) // max_length))
    doc_indices = arrays.row_indices(piece_offsets)
    starts = arrays.positions_in_row(piece_offsets) * max_length
    sizes = np.minimum(np.diff(doc_offsets)[doc_indices] - starts, max_length)

    longest_first = np.argsort(-sizes, kind="stable")
    assignments = np.array(
        [longest_first, *best_fit(sizes[longest_first].tolist(), costs)]
    )
    piece_indices, sequence_indices, sequence_lengths, positions = assignments[
        :, np.argsort(assignments[1], kind="stable")
    ]
    doc_indices = doc_indices[piece_indices]
    starts = starts[piece_indices]
    sizes = sizes[piece_indices]

    flat_tokens = tokens.flatten()
    source_offsets = doc_offsets[doc_indices] + starts
    packed_tokens = pa.concat_arrays(
        list(map(flat_tokens.slice, source_offsets.tolist(), sizes.tolist()))
    )
    sequence_offsets = arrays.lengths_to_offsets(np.bincount(sequence_indices))
    token_offsets = arrays.lengths_to_offsets(sizes)[sequence_offsets]
    pieces = {
        id_col: doc_ids.take(doc_indices),
        "token_start": starts,
        "position": positions,
        "n_tokens": sizes,
    }
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + sequence_indices[sequence_offsets[:-1]],
            "sequence_length": sequence_lengths[sequence_offsets[:-1]],
            "n_tokens": np.diff(token_offsets),
            "token_ids": arrays.to_list_array(packed_tokens, token_offsets),
            "pieces": arrays.to_list_array(
                arrays.to_struct_array(**pieces), sequence_offsets
            ),
        }
    )
