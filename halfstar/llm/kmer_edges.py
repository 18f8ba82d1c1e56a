"""Prefilter the edges of a corpus's de Bruijn graph, so that only potentially repeated edges enter the graph.

Every sequence of k words is an edge, and its occurrences are grouped by a short hash. There are about as
many occurrences as words, so they are shuffled in compressed packets, at about 6 bytes per occurrence.
The positions of occurrences with a duplicate hash are then shuffled back by document in the same way.

Duplicates are recorded at the first stage that sees them, and only one occurrence is forwarded. This limits
skew: an edge shared by a third of all documents reaches its final bucket once per sender, not once per document.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.words import (
    HASH_MULTIPLIER,
    VERBATIM_TABLE,
    Words,
    binary_array,
    bounded_slices,
    concat_ranges,
    rolling_hashes,
)
from halfstar.session import get_shuffle_partitions

PACKET_FIELDS = dict(
    bucket=pa.int64(),
    salt=pa.int64(),
    is_repeat=pa.bool_(),
    n_rows=pa.int64(),
    packet=pa.binary(),
)
PACKET_SCHEMA = from_arrow_schema(pa.schema(PACKET_FIELDS))


@dataclass(frozen=True)
class Exchange:
    """Tuning options for shuffling edge occurrences. They do not affect which words are reported as repeated.

    Each bucket receives the occurrences from about `bucket_bytes` of text. A sender partitions its output at
    most `max_fan_out` ways, so larger bucket counts take several shuffle rounds. Lowering `hash_bits` shrinks
    the packets but lets more unique edges into the graph. `node_bits` is the width of the graph's node hashes;
    lowering it leaves more false-positive paths for verification to remove.
    """

    bucket_bytes: int = 8 * 2**20
    max_fan_out: int = 512
    hash_bits: int = 40
    node_bits: int = 64


def find_repeated_edge_spans(texts: DataFrame, k: int, exchange: Exchange) -> DataFrame:
    """Return the maximal runs of edges with duplicate hashes, as `doc_id` and the word range [`start`, `end`)."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(math.ceil(n_bytes / exchange.bucket_bytes), 2 * n_partitions)
    n_rounds = math.ceil(math.log(n_buckets, exchange.max_fan_out))
    fan_out = math.ceil(n_buckets ** (1 / n_rounds))
    n_hashes = np.uint64(min(fan_out**n_rounds << exchange.hash_bits, 2**63))

    def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"], exchange.bucket_bytes // 2):
                yield _partition_into_packets(
                    *_find_duplicate_hashes(
                        _edge_traversals(batch[chunk], k, n_hashes)
                    ),
                    0,
                    fan_out,
                    n_rounds - 1
                )

    def make_forwarder(rounds_left: int):
        def forward_packets(packets: pa.Table) -> pa.Table:
            distinct, positions = _find_duplicate_hashes(
                _decompress_packets(packets, is_repeat=False)
            )
            positions = np.hstack(
                [positions, _decompress_packets(packets, is_repeat=True)]
            )
            if rounds_left:
                return pa.table(
                    _partition_into_packets(
                        distinct,
                        positions,
                        packets["bucket"][0].as_py(),
                        fan_out,
                        rounds_left - 1,
                    )
                )
            return pa.table(
                _partition_into_packets(
                    distinct[:, :0], positions, 0, fan_out, n_rounds - 1
                )
            )

        return forward_packets

    def merge_into_spans(packets: pa.Table) -> pa.Table:
        positions = _decompress_packets(packets, is_repeat=True)
        doc_ids, starts = positions.take(np.lexsort(positions[::-1]), axis=1)
        is_span_start = np.concatenate(
            [[True], (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > 1)]
        )
        starts = starts.astype(np.int32)
        return pa.table(
            {
                "doc_id": doc_ids[is_span_start],
                "start": starts[is_span_start],
                "end": starts[np.roll(is_span_start, -1)] + k,
            }
        )

    packets, rounds = texts.mapInArrow(emit_packets, PACKET_SCHEMA), range(
        n_rounds - 1, -1, -1
    )
    for rounds_left in [*rounds, *rounds[:-1]]:
        packets = packets.groupBy("bucket", "salt").applyInArrow(
            make_forwarder(rounds_left), PACKET_SCHEMA
        )
    return packets.groupBy("bucket", "salt").applyInArrow(
        merge_into_spans, "doc_id bigint, start int, end int"
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word's bytes. Each distinct word is hashed only once."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _edge_traversals(batch: pa.RecordBatch, k: int, n_hashes: np.uint64) -> np.ndarray:
    """Return all edge occurrences in a batch as three rows: hashes, document ids and start positions."""
    words = Words.of(batch["text"], VERBATIM_TABLE)
    hashes = rolling_hashes(word_hashes(binary_array(*words.spaced())), k)
    n_edges = np.maximum(words.counts - k + 1, 0)
    batch_offsets = concat_ranges(words.firsts[:-1], n_edges)
    starts = batch_offsets - np.repeat(words.firsts[:-1], n_edges)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_edges)
    return np.stack(
        [(hashes[batch_offsets] % n_hashes).view(np.int64), doc_ids, starts]
    )


def _find_duplicate_hashes(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences deduplicated by hash, and the document ids and starts of all with a duplicate hash."""
    hash_order = np.argsort(occurrences[0])
    equals_prev = np.diff(occurrences[0][hash_order]) == 0
    duplicate_idx = hash_order[1:][equals_prev]
    is_repeat = np.zeros(len(hash_order), bool)
    is_repeat[duplicate_idx] = is_repeat[hash_order[:-1][equals_prev]] = True
    return np.delete(occurrences, duplicate_idx, axis=1), occurrences[1:].compress(
        is_repeat, axis=1
    )


def _partition_into_packets(
    occurrences: np.ndarray,
    positions: np.ndarray,
    bucket: int,
    fan_out: int,
    rounds_left: int,
) -> pa.RecordBatch:
    """Radix-partition occurrences by the next hash digit, which is dropped, and positions by a document hash digit."""
    remaining_hashes, hash_digits = np.divmod(occurrences[0], fan_out)
    document_digits = (
        (positions[0].view(np.uint64) * HASH_MULTIPLIER >> 24)
        // fan_out**rounds_left
        % fan_out
    )
    rows = []
    payloads = (False, np.vstack([remaining_hashes, occurrences[1:]]), hash_digits), (
        True,
        positions,
        document_digits,
    )
    for is_repeat, columns, digits in payloads:
        digits = digits.astype(np.min_scalar_type(fan_out))
        sorted_columns = columns.take(np.argsort(digits, kind="stable"), axis=1)
        for digit, part in enumerate(
            np.split(sorted_columns, np.cumsum(np.bincount(digits)), axis=1)
        ):
            if part.size:
                # An intermediate bucket holds the rows of many final buckets, so salt it across that many tasks.
                packet = _compress_columns(part)
                salt = xxhash.xxh32_intdigest(packet) % fan_out**rounds_left
                rows.append(
                    (bucket * fan_out + digit, salt, is_repeat, part.shape[1], packet)
                )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(PACKET_FIELDS)))


def _compress_columns(columns: np.ndarray) -> bytes:
    """Compress integer columns (one per array row) with XOR delta encoding, a byte shuffle and zstd."""
    deltas = columns.copy(order="C")
    deltas[:, 1:] ^= columns[:, :-1]
    return pa.compress(
        deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(),
        "zstd",
        True,
    )


def _decompress_packets(packets: pa.Table, is_repeat: bool) -> np.ndarray:
    n_columns = 2 if is_repeat else 3
    selected = packets.filter(packets["is_repeat"].to_numpy() == is_repeat)
    parts = [np.empty((n_columns, 0), np.int64)]
    for n_rows, packet in zip(
        selected["n_rows"].to_pylist(), selected["packet"], strict=True
    ):
        byte_planes = np.frombuffer(
            pa.decompress(packet.as_buffer(), 8 * n_columns * n_rows, "zstd"), np.uint8
        )
        deltas = (
            byte_planes.reshape(n_columns, 8, n_rows)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[:, :, 0]
        )
        parts.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.hstack(parts)
