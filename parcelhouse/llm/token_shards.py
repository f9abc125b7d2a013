"""Store token ids in training order as fixed-stride binary shards that a trainer reads sequentially.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation assigns
each sequence a *slot*, its position in training order. Slot s is at a fixed offset in shard
``s // sequences_per_shard``, so the ordering needs no index or sort, and a trainer can resume from just the number of
sequences it has consumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelhouse.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    splitmix64,
    enumerate_parts,
)
from parcelhouse.llm.offsets import seeded_fraction, materialize_with_offsets
from parcelhouse.llm.runtime import map_batches, ship_library, store
from parcelhouse.llm.ties import with_tiebreak
from parcelhouse.llm.tokenizing import encoder_for, tokenizer_file
from parcelhouse.storage.files import Folder, temporary_steps

MANIFEST = "manifest.json"
_FEISTEL_ROUNDS = 6


def permute(
    indices: np.ndarray, size: int, seed: int, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to ``indices`` without a lookup table.

    A Feistel network permutes integers of an even bit width. Cycle walking reapplies it to out-of-range results,
    fewer than four times on average (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    round_keys = splitmix64(
        splitmix64(np.full(_FEISTEL_ROUNDS, seed % 2**64, np.uint64))
        + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys[::-1] if inverse else round_keys:
            left, right = (
                (right ^ splitmix64(left + key) & mask, left)
                if inverse
                else (right, left ^ splitmix64(right + key) & mask)
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


@dataclass(frozen=True)
class TokenShards:
    """Layout and reader for a set of token shards. The stream's last sequence is padded with ``end_id``."""

    folder: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    seed: int

    @classmethod
    def open(cls, folder: str) -> TokenShards:
        """Load the manifest, which is written only after all shards are complete."""
        fs, path = FileSystem.from_uri(folder)
        with fs.open_input_stream(f"{path}/{MANIFEST}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots_of(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.sequences),
        )

    def read(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(first slot, block)`` for each block of consecutive sequences. Does not require a SparkSession."""
        fs, path = FileSystem.from_uri(self.folder)
        slot = first_slot
        end_slot = self.sequences if end_slot is None else min(end_slot, self.sequences)
        while slot < end_slot:
            shard, slot_in_shard = divmod(slot, self.sequences_per_shard)
            count = min(
                max(1, BATCH_BYTES // self.stride),
                self.sequences_per_shard - slot_in_shard,
                end_slot - slot,
            )
            with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
                content = file.read_at(count * self.stride, slot_in_shard * self.stride)
            yield slot, np.frombuffer(content, self.id_type).reshape(
                count, self.sequence_length
            )
            slot += count

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Read the shards as ``slot``, ``shard``, ``byte_offset``, ``sequence_id`` (stream position) and ``ids``."""
        ship_library(spark)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for slot_range in (
                self.slots_of(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            ):
                for first_slot, block in self.read(slot_range.start, slot_range.stop):
                    slots = np.arange(first_slot, first_slot + len(block))
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "shard": (slots // self.sequences_per_shard).astype(
                                np.int32
                            ),
                            "byte_offset": slots
                            % self.sequences_per_shard
                            * self.stride,
                            "sequence_id": permute(
                                slots, self.sequences, self.seed, inverse=True
                            ),
                            "ids": binary_array(
                                block.ravel(),
                                np.arange(len(block) + 1) * self.sequence_length,
                            ),
                        }
                    )

        shard_ids_df = spark.range(self.shards, numPartitions=max(1, self.shards))
        return shard_ids_df.mapInArrow(
            read_shards,
            "slot long, shard int, byte_offset long, sequence_id long, ids binary",
        )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
    tokenizer_path: str | None = None,
    num_waves: int = 3,
) -> TokenShards:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each document, and write shards to a new ``folder``.

    Documents are ordered by a seeded hash, so the output is deterministic for the same rows and seed. Each task
    writes one slot range and commits it with a rename, which makes retries idempotent. Shards are written in up to
    ``num_waves`` waves to limit how much data is shuffled at once. ``folder`` must be on a file system that Arrow can
    also access from every executor.

    A null or empty text produces only ``end_id``, and long texts span multiple sequences. Special token strings are
    encoded as ordinary text. Rows with a null or duplicate ``doc_id`` are all written. Other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    if min(sequence_length, sequences_per_shard, num_waves) < 1:
        raise ValueError(
            "the sequence length, shard size and number of waves must be positive"
        )
    folder = Folder(documents.sparkSession, folder).uri
    fs, path = FileSystem.from_uri(folder)
    if fs.get_file_info(path).type != FileType.NotFound:
        raise FileExistsError(f"{folder} exists already")
    tokenizer_path = tokenizer_path or tokenizer_file()

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encoder_for(tokenizer_path, True).encode(batch["text"], end_id)
        return pa.record_batch(
            {
                "draw": batch["draw"],
                "length": np.diff(bounds),
                "ids": binary_array(ids, bounds),
            }
        )

    id_type = encoder_for(tokenizer_path, True).id_type(end_id).str
    with temporary_steps(documents.sparkSession):
        texts_df = with_tiebreak(documents.select("doc_id", "text"), "doc_id")
        keyed_df = texts_df.select(
            seeded_fraction(seed, "doc_id", "text", "tiebreak").alias("draw"), "text"
        )
        encoded_df = map_batches(
            keyed_df, encode_batch, "draw double, length long, ids binary"
        )
        tokens_df = materialize_with_offsets(
            encoded_df, ["draw", "ids"], col("length"), "token-stream"
        )
        num_tokens = tokens_df.agg(F.sum("length")).first()[0] or 0
        layout = TokenShards(
            folder,
            num_tokens,
            sequence_length,
            sequences_per_shard,
            id_type,
            end_id,
            seed,
        )
        fs.create_dir(path)
        shards_per_wave = max(1, -(-layout.shards // num_waves))
        for start in range(0, layout.shards, shards_per_wave):
            _write_wave(
                tokens_df.select("offset", "ids"),
                layout,
                range(layout.shards)[start : start + shards_per_wave],
            )
    _publish(folder, MANIFEST, json.dumps(asdict(layout)).encode())
    return layout


def _write_wave(tokens_df: DataFrame, layout: TokenShards, shards: range) -> None:
    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = shards[key[0].as_py()]
        ids = np.full(
            len(layout.slots_of(shard)) * layout.sequence_length,
            layout.end_id,
            layout.id_type,
        )
        content = ids.view(np.uint8)
        for batch in batches:
            data, bounds = flatten_bytes(batch["ids"])
            for byte_offset, start, end in zip(
                batch["byte_offset"].to_numpy(), bounds[:-1], bounds[1:]
            ):
                content[byte_offset : byte_offset + end - start] = data[start:end]
        _publish(layout.folder, _shard_name(shard), content)
        yield pa.record_batch({"shard": [shard]})

    split_batch = partial(_split_into_fragments, layout=layout, shards=shards)
    fragments_df = map_batches(
        tokens_df,
        split_batch,
        "range int, byte_offset long, ids binary",
        sized_by="ids",
    )
    fragments_by_shard = fragments_df.repartitionById(len(shards), "range").groupBy(
        "range"
    )
    store(fragments_by_shard.applyInArrow(write_shard, "shard long"), "written-shards")


def _split_into_fragments(
    batch: pa.RecordBatch, layout: TokenShards, shards: range
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and return the fragments for ``shards`` with their write positions."""
    data, bounds = flatten_bytes(batch["ids"])
    ids = data.view(layout.id_type)
    seq_len = layout.sequence_length
    doc_starts = batch["offset"].to_numpy()
    doc_ends = doc_starts + np.diff(bounds) // ids.itemsize
    doc_indices, fragment_indices = enumerate_parts(
        (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
    )
    seq_ids = doc_starts[doc_indices] // seq_len + fragment_indices
    starts = np.maximum(doc_starts[doc_indices], seq_ids * seq_len)
    stops = np.minimum(doc_ends[doc_indices], (seq_ids + 1) * seq_len)
    shard, slot_in_shard = np.divmod(
        permute(seq_ids, layout.sequences, layout.seed), layout.sequences_per_shard
    )
    fragments = {
        "range": (shard - shards.start).astype(np.int32),
        "byte_offset": slot_in_shard * layout.stride + starts % seq_len * ids.itemsize,
        "ids": binary_array(ids, lengths_to_bounds(stops - starts)),
    }
    return pa.record_batch(fragments).filter(
        (shard >= shards.start) & (shard < shards.stop)
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _publish(folder: str, name: str, content) -> None:
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{path}/{name}")
