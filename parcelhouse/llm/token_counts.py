"""Count tokens for a unigram tokenizer using a Viterbi search that does not materialize the tokens."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from parcelhouse.llm.arrays import (
    as_list,
    batch_slices,
    lengths_to_bounds,
    distinct_slices,
    flatten_bytes,
    run_starts,
)
from parcelhouse.llm.runtime import batch_function

WORD_BOUNDARY_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_WORD_BYTES_PER_BATCH = 128 << 10


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities. With ``byte_fallback``, an unknown character counts as one token
    per UTF-8 byte; without it, consecutive unknown characters count as a single token.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a ``tokenizers`` JSON file or a SentencePiece model, ignoring its normalizer.

        SentencePiece BPE models store merge ranks instead of probabilities. Their pieces are assigned Zipf
        probabilities, so the resulting token counts are only estimates.
        """
        if path.endswith(".json"):
            model = json.loads(Path(path).read_bytes())["model"]
            if model.get("type") != "Unigram":
                raise ValueError(f"{path} is not a unigram tokenizer")
            return cls(
                tuple(map(tuple, model["vocab"])), model.get("byte_fallback", False)
            )
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = model.get_score(ids)
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
        return cls(
            tuple(zip(model.id_to_piece(ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )


class UnigramTokenCounter:
    """Token counter that exactly matches the ``tokenizers`` ``Unigram`` model with a ``Metaspace`` pre-tokenizer.

    Spaces become word boundary markers, each text starts with a marker, and words are segmented independently. Scores
    are summed left to right in double precision. Ties go to the path with the longest final piece.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        pieces, scores = zip(*vocabulary.pieces)
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._unknown = len(pieces)
        self._lengths = np.array([*map(len, pieces), 1])
        self._scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])

    def count(self, texts: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(
            pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        )
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        distinct_words, word_indices = distinct_slices(data, word_bounds)
        words = [
            WORD_BOUNDARY_MARKER + word.decode(errors="replace").removeprefix(" ")
            for word in as_list(distinct_words)
        ]
        counts = np.zeros(len(words), np.int64)
        for batch_slice in (
            batch_slices(distinct_words, _WORD_BYTES_PER_BATCH) if words else ()
        ):
            counts[batch_slice] = self._count_words(words[batch_slice])
        return np.diff(
            lengths_to_bounds(counts[word_indices])[
                np.searchsorted(word_bounds, bounds)
            ]
        )

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's inclusive end position and piece id, ordered by end position, then longest first."""
        match_ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        is_unknown = np.ones(len(text), bool)
        is_unknown[match_ends[self._lengths[piece_ids] == 1]] = False
        unknown_positions = np.flatnonzero(is_unknown)
        insert_at = np.searchsorted(match_ends, unknown_positions, "right")
        return np.insert(match_ends, insert_at, unknown_positions), np.insert(
            piece_ids, insert_at, self._unknown
        )

    def _count_words(self, words: list[str]) -> np.ndarray:
        """Count tokens per word with vectorized Viterbi: step n finds the best path for each n-character prefix."""
        # Words contain no spaces, so the separator before each word can hold its initial state (the empty path).
        text = " " + " ".join(words)
        bounds = lengths_to_bounds([len(word) + 1 for word in words])
        prefix_lengths = np.arange(len(text)) - np.repeat(bounds[:-1], np.diff(bounds))
        match_ends, piece_ids = self._matches(text)
        order = np.flatnonzero(self._lengths[piece_ids] <= prefix_lengths[match_ends])
        order = order[
            np.argsort(
                prefix_lengths.astype(np.min_scalar_type(prefix_lengths.max()))[
                    match_ends[order]
                ],
                kind="stable",
            )
        ]
        match_ends = match_ends[order]
        piece_ids = piece_ids[order]
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        utf8_lengths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")

        best_scores = np.zeros(len(text))
        counts = np.zeros(len(text), np.int64)
        ends_unknown = np.zeros(len(text), bool)
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(prefix_lengths[match_ends])), len(match_ends)]
        ):
            ends = match_ends[start:stop]
            candidate_ids = piece_ids[start:stop]
            prev_ends = ends - self._lengths[candidate_ids]
            candidate_scores = self._scores[candidate_ids] + best_scores[prev_ends]
            group_starts = np.flatnonzero(run_starts(ends))
            best_scores[ends[group_starts]] = np.maximum.reduceat(
                candidate_scores, group_starts
            )
            best = np.flatnonzero(candidate_scores == best_scores[ends])
            best = best[run_starts(ends[best])]
            ends = ends[best]
            prev_ends = prev_ends[best]
            is_unknown = candidate_ids[best] == self._unknown
            unknown_counts = (
                utf8_lengths[ends] if self._byte_fallback else ~ends_unknown[prev_ends]
            )
            counts[ends], ends_unknown[ends] = (
                counts[prev_ends] + np.where(is_unknown, unknown_counts, 1),
                is_unknown,
            )
        return counts[bounds[1:] - 1]


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: UnigramVocabulary) -> UnigramTokenCounter:
    return UnigramTokenCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the most probable segmentation of each ``text``.

    An Aho-Corasick automaton finds all pieces in the distinct words of a batch, and the Viterbi search tracks only a
    score and a count per character, with no backpointers. No shuffle is required.

    Null or empty texts have zero tokens, and long texts and words are never truncated. Rows are counted independently.
    An existing ``n_tokens`` column is replaced and other columns are preserved. Empty input produces empty output.
    """
    # Safe to broadcast: the vocabulary size depends on the tokenizer file, not on the corpus.
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(broadcast_vocabulary.value).count(texts))

    return documents.withColumn(
        "n_tokens", batch_function(documents.sparkSession, count_batch, "long")("text")
    )
