"""Batch text encoding with a byte-level BPE tokenizer, deduplicating words within each batch."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from parcelhouse.llm.arrays import (
    as_list,
    binary_array,
    lengths_to_bounds,
    distinct_slices,
    flatten_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, about ten times faster.

    A byte-level tokenizer never merges a non-whitespace character with the whitespace after it, or a letter with a
    comma or period. Texts are split at those boundaries and only the distinct words of a batch are encoded: simple
    words in a single ``tiktoken`` call with the same merges (the fast path), and the rest by the original tokenizer.
    With ``special_as_text``, special token strings are encoded as ordinary text rather than as their special ids.
    """

    def __init__(self, path: str, special_as_text: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.encode_special_tokens = special_as_text
        self.size = self.tokenizer.get_vocab_size()
        self.added_strings = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        ranks = _merge_ranks(json.loads(Path(path).read_bytes()))
        if ranks is None or any(
            set(added_token) & set(" \n,.") for added_token in self.added_strings
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._merger = tiktoken.Encoding(
            path, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def id_type(self, *extra_ids: int) -> np.dtype:
        """Return little-endian uint16 if the vocabulary and ``extra_ids`` fit in it, otherwise little-endian uint32."""
        return np.dtype("<u2" if max([self.size - 1, *extra_ids]) < 1 << 16 else "<u4")

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text bounds, appending ``end_id`` to each text if set. Nulls count as empty."""
        data, bounds = flatten_bytes(texts)
        before, after = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _ends_non_whitespace_char(data)[:-1] & (
            (after == ord(" ")) | (after == ord("\n"))
        )
        is_boundary[1:-1] |= (
            (before >= ord("a"))
            & (before <= ord("z"))
            & ((after == ord(",")) | (after == ord(".")))
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words, word_indices = distinct_slices(data, word_bounds)
        encoded, byte_bounds = flatten_bytes(
            self._encode_words(words).take(word_indices)
        )
        ids = encoded.view(self.id_type())
        bounds = byte_bounds[np.searchsorted(word_bounds, bounds)] // ids.itemsize
        if end_id is None:
            return ids, bounds
        return np.insert(
            ids.astype(self.id_type(end_id)), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. The ids must not include added tokens."""
        return self._merger.decode(ids.tolist())

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, bounds = flatten_bytes(words)
        # Fast-path words keep their boundaries when concatenated and contain only characters below U+0800, whose
        # character classes are the same in all Unicode versions in use.
        use_fast_path = (
            np.isin(data[bounds[:-1]], list(b" \n"))
            & _ends_non_whitespace_char(data)[bounds[1:] - 1]
        )
        use_fast_path[
            np.searchsorted(bounds, np.flatnonzero(data >= 0xE0), "right") - 1
        ] = False
        for added_token in self.added_strings:
            use_fast_path &= ~pc.match_substring(words, added_token).to_numpy(
                zero_copy_only=False
            )
        data, bounds = flatten_bytes(words.filter(use_fast_path))
        concatenated = data.tobytes().decode(errors="ignore")
        if len(concatenated.encode()) < len(data):
            use_fast_path[:], concatenated, bounds = False, "", bounds[:1]
        ids = self._merger.encode_to_numpy(concatenated, disallowed_special=())
        fast_encoded = binary_array(
            ids.astype(self.id_type()),
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds),
        )

        fallback_words = [
            word.decode(errors="replace")
            for word in as_list(words.filter(~use_fast_path))
        ]
        fallback_encoded = self.tokenizer.encode_batch_fast(
            fallback_words, add_special_tokens=False
        )
        fallback_encoded = pa.array(
            [
                np.array(encoding.ids, self.id_type()).tobytes()
                for encoding in fallback_encoded
            ],
            pa.binary(),
        )
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_encoded) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_encoded, fallback_encoded]).take(indices)


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a known non-whitespace character: printable ASCII or U+00C0 to U+07FF."""
    mask = (data > 0x20) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >= 0x80)
    return mask


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [token["rstrip"] for token in config["added_tokens"]]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        return None
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
    )
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *code_point_to_byte]), *merged_tokens]
    return {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


@lru_cache(maxsize=1)
def encoder_for(path: str, special_as_text: bool) -> Encoder:
    """Return an encoder, cached per process and reused across tasks. ``path`` must exist on every node."""
    # Spark runs one task per core, so threads inside the tokenizer would only compete with the other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path, special_as_text)
