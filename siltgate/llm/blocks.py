"""Corpus-wide counts and lookups for high-cardinality keys, roughly one per word.

One Spark row per n-gram would shuffle several times the size of the corpus. Instead, each row
holds a *block* of documents encoded as arrays. A block pre-aggregates by key and sends each
*shard*, a range of the 64-bit key space, one message row with the sorted, compressed keys in that
range. Keys are hashes, so shards are balanced, and a hot key costs one entry per block regardless
of its frequency. Grouping by shard produces sums or lookup responses, and grouping by block routes
the responses back. Blocks and tables are bucketed, so only keys and responses are shuffled.

With very many shards, each message would hold only a few keys. Keys are then shuffled in two stages
through *relays*: a relay merges one wide key range from many blocks and forwards it like a block.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from siltgate.llm import arrays
from siltgate.llm.storage import store, store_bucketed

Columns = Sequence[np.ndarray]
KeyExtractor = Callable[[Columns], np.ndarray]

BLOCK_TEXT_BYTES = 8 << 20
KEYS_PER_SHARD = 1_000_000
MOST_SHARDS_WITHOUT_RELAYS = 4_096

_MESSAGE_SCHEMA = "block long, shard long, payload binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "payload": pa.binary()}
)
_COLUMN_HEADER = "<3sQ"
_NUM_SENDER_COLUMNS = 3


def serialize_columns(columns: Columns) -> bytes:
    """Serialize and compress numeric arrays, grouping bytes by significance (byte shuffle)."""
    parts = []
    for column in map(np.ascontiguousarray, columns):
        parts.append(
            struct.pack(_COLUMN_HEADER, column.dtype.str.encode(), len(column))
        )
        parts.append(column.view(np.uint8).reshape(-1, column.itemsize).T.copy())
    return zstandard.compress(b"".join(parts), 1)


def unpack(payload: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the arrays written by ``serialize_columns``."""
    data = zstandard.decompress(payload.as_buffer())
    columns = []
    offset = 0
    while offset < len(data):
        dtype, length = struct.unpack_from(_COLUMN_HEADER, data, offset)
        offset += struct.calcsize(_COLUMN_HEADER)
        column = np.empty(length, dtype.decode())
        for byte_plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            byte_plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        columns.append(column)
    return columns


@dataclass(frozen=True)
class KeyTable:
    """A materialized lookup table mapping keys to ``width`` numbers, with one row per shard."""

    rows: DataFrame
    shards: int
    width: int

    def summarize(
        self, summary_func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``summary_func`` to each shard's value columns and return the resulting rows."""

        def summarize_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    summary_func(*unpack(payload)[1:]) for payload in batch["payload"]
                )

        return self.rows.mapInArrow(summarize_shards, schema)


@dataclass(frozen=True)
class LookupResult:
    """Materialized responses with ``width`` numbers per key that ``keys_of`` finds in a block."""

    rows: DataFrame
    keys_of: KeyExtractor
    width: int


@dataclass(frozen=True)
class Blocks:
    """A materialized corpus in which each row encodes a few megabytes of text as arrays.

    Blocks, key tables and lookup results are written to ``folder``, or the shared folder if blank.
    """

    rows: DataFrame
    shards: int
    folder: str = ""

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        encode: Callable[[pa.RecordBatch], Columns],
        folder: str = "",
    ) -> "Blocks":
        """Encode documents into blocks. The first array's length estimates a block's key count."""

        def encode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in map(
                encode, arrays.chunk_by_text_size(batches, BLOCK_TEXT_BYTES)
            ):
                yield pa.record_batch(
                    {"keys": [len(columns[0])], "payload": [serialize_columns(columns)]}
                )

        encoded_df = docs.mapInArrow(encode_blocks, "keys long, payload binary")
        blocks_df = store_bucketed(
            encoded_df.withColumn("block", monotonically_increasing_id()),
            "block",
            folder,
        )
        num_keys = blocks_df.agg(F.sum("keys")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        return cls(
            blocks_df.drop("keys"),
            max(parallelism, -(-num_keys // KEYS_PER_SHARD)),
            folder,
        )

    def map(
        self, func: Callable[..., pa.Table], schema: str, *lookups: LookupResult
    ) -> DataFrame:
        """Apply ``func(block_id, columns, *values)`` to every block and return the resulting rows.

        ``values`` holds the value columns of each lookup result, aligned with the block's keys.
        """
        lookup_specs = [(lookup.keys_of, lookup.width) for lookup in lookups]

        def map_without_lookups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                    yield from func(block, unpack(payload)).to_batches()

        def map_with_lookups(block: pa.Table, parcels: pa.Table) -> pa.Table:
            columns = unpack(block["payload"][0])
            values = [
                _align_responses_to_keys(
                    parcels.filter(pc.field("question") == index),
                    key_func(columns),
                    width,
                )
                for index, (key_func, width) in enumerate(lookup_specs)
            ]
            return func(block["block"][0].as_py(), columns, *values)

        if not lookups:
            return self.rows.mapInArrow(map_without_lookups, schema)
        tagged_dfs = [
            lookup.rows.withColumn("question", lit(i))
            for i, lookup in enumerate(lookups)
        ]
        grouped_responses = reduce(DataFrame.unionByName, tagged_dfs).groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(grouped_responses)
            .applyInArrow(map_with_lookups, schema)
        )

    def sum_by_key(
        self,
        entries_func: Callable[..., Columns],
        *lookups: LookupResult,
        finish: Callable[..., Columns] = lambda *totals: totals,
        width: int = 1,
    ) -> KeyTable:
        """Sum the value columns of ``entries_func(columns, *values)``, keyed by its first column.

        ``finish`` converts the totals into the table's ``width`` value columns.
        """
        num_shards = self.shards

        def aggregate_shard(parcels: pa.Table) -> pa.Table:
            keys, *totals = _sum_by_key(_decode_messages(parcels)[0])
            return _partition_by_shard(0, [keys, *finish(*totals)], num_shards)

        messages_df, _ = self._send(
            lambda *inputs: _sum_by_key(entries_func(*inputs)), num_shards, *lookups
        )
        totals_df = messages_df.groupBy("shard").applyInArrow(
            aggregate_shard, _MESSAGE_SCHEMA
        )
        return KeyTable(
            store_bucketed(totals_df, "shard", self.folder), num_shards, width
        )

    def look_up(self, key_func: KeyExtractor, table: KeyTable) -> LookupResult:
        """Look up every block's keys in ``table``, returning zeros for missing keys."""
        width = table.width

        def look_up_shard(parcels: pa.Table, table_shard: pa.Table) -> pa.Table:
            if not len(parcels):
                return parcels
            (requested_keys,), senders = _decode_messages(parcels)
            if not len(table_shard):
                return _build_responses(
                    senders, [np.zeros(len(requested_keys), np.int64)] * width
                )
            keys, *values = _decode_messages(table_shard)[0]
            indices = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
            found = keys[indices] == requested_keys
            return _build_responses(
                senders, [np.where(found, column[indices], 0) for column in values]
            )

        messages_df, relays = self._send(
            lambda block: _count_keys(key_func(block))[:1], table.shards
        )
        cogrouped = messages_df.groupBy("shard").cogroup(table.rows.groupBy("shard"))
        return self._receive(
            cogrouped.applyInArrow(look_up_shard, _MESSAGE_SCHEMA),
            relays,
            key_func,
            width,
        )

    def count(self, key_func: KeyExtractor) -> LookupResult:
        """Return the corpus-wide frequency of every key in every block."""

        def count_shard(parcels: pa.Table) -> pa.Table:
            (keys, counts), senders = _decode_messages(parcels)
            inverse = np.unique(keys, return_inverse=True)[1]
            return _build_responses(
                senders, [np.bincount(inverse, counts).astype(np.int64)[inverse]]
            )

        messages_df, relays = self._send(
            lambda block: _count_keys(key_func(block)), self.shards
        )
        responses_df = messages_df.groupBy("shard").applyInArrow(
            count_shard, _MESSAGE_SCHEMA
        )
        return self._receive(responses_df, relays, key_func, 1)

    def _send(
        self,
        entries_func: Callable[..., Columns],
        num_shards: int,
        *lookups: LookupResult,
    ) -> tuple[DataFrame, "Blocks | None"]:
        """Partition each block's sorted entries by shard and return the messages and any relays."""
        is_direct = num_shards <= MOST_SHARDS_WITHOUT_RELAYS
        num_ranges = num_shards if is_direct else math.isqrt(num_shards) + 1

        def partition_block(block: int, *inputs: Columns) -> pa.Table:
            return _partition_by_shard(block, entries_func(*inputs), num_ranges)

        def partition_relay(relay_id: int, relay_columns: Columns) -> pa.Table:
            return _partition_by_shard(
                relay_id, _sum_by_key(relay_columns[_NUM_SENDER_COLUMNS:]), num_shards
            )

        messages_df = self.map(partition_block, _MESSAGE_SCHEMA, *lookups)
        if is_direct:
            return messages_df, None
        relay_group = pmod(xxhash64("block"), lit(-(-self.shards // num_ranges)))
        by_relay = messages_df.withColumn(
            "relay", relay_group * num_ranges + col("shard")
        ).groupBy("relay")
        merged_df = by_relay.applyInArrow(_merge_messages, "block long, payload binary")
        relays = Blocks(
            store_bucketed(merged_df, "block", self.folder), num_shards, self.folder
        )
        return relays.map(partition_relay, _MESSAGE_SCHEMA), relays

    def _receive(
        self,
        responses_df: DataFrame,
        relays: "Blocks | None",
        key_func: KeyExtractor,
        width: int,
    ) -> LookupResult:
        """Route shard responses back to the requesting blocks and materialize them."""

        def forward_responses(
            _relay_id: int, relay_columns: Columns, values: Columns
        ) -> pa.Table:
            return _build_responses(relay_columns[:_NUM_SENDER_COLUMNS], values)

        if relays:
            relay_lookup = LookupResult(
                store(responses_df, self.folder), itemgetter(_NUM_SENDER_COLUMNS), width
            )
            responses_df = relays.map(forward_responses, _MESSAGE_SCHEMA, relay_lookup)
        return LookupResult(store(responses_df, self.folder), key_func, width)


def _merge_messages(parcels: pa.Table) -> pa.Table:
    """Merge messages into one relay block: the sender columns followed by the entry columns."""
    entries, senders = _decode_messages(parcels)
    return pa.table(
        {
            "block": parcels["relay"][:1],
            "payload": [serialize_columns([*senders, *entries])],
        }
    )


def _count_keys(keys: np.ndarray) -> Columns:
    sorted_keys = np.sort(keys)
    starts, counts = arrays.find_runs(sorted_keys)
    return [sorted_keys[starts], counts]


def _sum_by_key(columns: Columns) -> Columns:
    """Group by the first column and return its sorted keys with the sums of the other columns."""
    keys, *values = columns
    order = np.argsort(keys)
    starts, counts = arrays.find_runs(keys[order])
    return [
        keys[order[starts]],
        *(arrays.sums(column[order], counts) for column in values),
    ]


def _partition_by_shard(block: int, columns: Columns, num_shards: int) -> pa.Table:
    """Partition entries sorted by key into one message per shard. Keys are delta-encoded."""
    keys, *values = columns
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
    starts, sizes = arrays.find_runs(shard_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    payloads = _serialize_parts([deltas, *values], sizes)
    return pa.table(
        [[block] * len(sizes), shard_ids[starts].tolist(), payloads],
        _MESSAGE_ARROW_SCHEMA,
    )


def _decode_messages(parcels: pa.Table) -> tuple[Columns, Columns]:
    """Return the concatenated entries and each message's sender metadata (block, shard, size)."""
    decoded = [
        [np.cumsum(deltas), *values]
        for deltas, *values in map(unpack, parcels["payload"])
    ]
    sizes = np.array([len(columns[0]) for columns in decoded])
    senders = [parcels["block"].to_numpy(), parcels["shard"].to_numpy(), sizes]
    return [np.concatenate(parts) for parts in zip(*decoded)], senders


def _build_responses(senders: Columns, values: Columns) -> pa.Table:
    block_ids, shard_ids, sizes = senders
    return pa.table(
        [block_ids, shard_ids, _serialize_parts(values, sizes)], _MESSAGE_ARROW_SCHEMA
    )


def _serialize_parts(columns: Columns, sizes: np.ndarray) -> list[bytes]:
    return [
        serialize_columns(part)
        for part in zip(*(arrays.split_sequences(column, sizes) for column in columns))
    ]


def _align_responses_to_keys(
    responses: pa.Table, keys: np.ndarray, width: int
) -> Columns:
    """Expand response values, one per sorted distinct key, to align with all of a block's keys."""
    if not len(keys):
        return [np.zeros(0, np.int64)] * width
    decoded = map(unpack, responses.sort_by("shard")["payload"])
    inverse = np.unique(keys, return_inverse=True)[1]
    return [np.concatenate(parts)[inverse] for parts in zip(*decoded)]
