"""Token-level chat formatting that prevents message text from injecting turn markers.

A turn is ``<start> role \\n text <end>``. The two markers are reserved token ids inserted between separately encoded
segments, so no token crosses a segment boundary and the loss mask is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelhouse.llm.arrays import (
    as_list,
    lengths_to_bounds,
    flatten_values,
    list_array,
    struct_array,
)
from parcelhouse.llm.runtime import batch_function
from parcelhouse.llm.tokenizing import Encoder, encoder_for, tokenizer_file
from parcelhouse.operators.ordered import OrderedGroups, next_value, running_sum

PART_BYTES = 1 << 20
_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, n_loss_tokens long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and tokenizer. Markers use the two ids after the vocabulary unless it already contains them.

    The loss mask covers the text of turns by ``learned_roles``, plus their end marker if ``learn_end`` is set.
    """

    tokenizer: str
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = True

    @property
    def encoder(self) -> Encoder:
        return encoder_for(self.tokenizer, True)

    @cached_property
    def marker_ids(self) -> tuple[int, int]:
        vocab_ids = [
            self.encoder.tokenizer.token_to_id(marker)
            for marker in (self.start, self.end)
        ]
        return tuple(
            self.encoder.size + i if token_id is None else token_id
            for i, token_id in enumerate(vocab_ids)
        )

    @cached_property
    def _controls(self) -> re.Pattern:
        """Pattern matching the first character of a special token and any escape backslashes after it."""
        special_tokens = (self.start, self.end, *self.encoder.added_strings)
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\*(?={re.escape(token[1:])})"
                for token in special_tokens
            )
        )

    def escape(self, text: str) -> str:
        """Insert a backslash into every special token, including already escaped ones, so escaping is reversible."""
        return self._controls.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._controls.sub(lambda match: match[0].removesuffix("\\"), text)

    def header(self, role: str) -> str:
        """Return the header line for a role. Newlines within the role are percent-encoded."""
        return self.escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"

    def role_of(self, header: str) -> str:
        return self.unescape(header.replace("%0A", "\n").replace("%25", "%"))

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build ``input_ids`` and ``loss_mask`` for each list of turns."""
        turns = conversations.flatten()
        roles = as_list(turns.field("role"))
        texts = as_list(turns.field("text"))
        segments = [
            part
            for role, text in zip(roles, texts)
            for part in (self.header(role), self.escape(text))
        ]
        ids, bounds = self.encoder.encode(pa.array(segments, pa.large_string()))
        marker_positions = np.column_stack([bounds[:-1:2], bounds[2::2]]).ravel()
        ids = np.insert(
            ids.astype(np.int32), marker_positions, np.tile(self.marker_ids, len(roles))
        )

        turn_bounds = bounds[::2] + 2 * np.arange(len(roles) + 1)
        text_starts = bounds[1::2] + 2 * np.arange(len(roles)) + 1
        is_loss_turn = np.array([role in self.learned_roles for role in roles], bool)
        # The mask is the cumulative sum of a difference array: +1 where a loss span starts and -1 where it ends.
        deltas = np.zeros(len(ids) + 1, np.int8)
        deltas[text_starts[is_loss_turn]] += 1
        deltas[turn_bounds[1:][is_loss_turn] - (not self.learn_end)] -= 1
        mask = np.cumsum(deltas[:-1], dtype=np.int8) > 0
        bounds = turn_bounds[
            lengths_to_bounds(conversations.value_lengths().to_numpy())
        ]
        return struct_array(
            input_ids=list_array(ids, bounds), loss_mask=list_array(mask, bounds)
        )

    def turn_texts(self, ids: np.ndarray) -> list[str]:
        """Decode the text between each turn's markers, without unescaping it."""
        starts, ends = (np.flatnonzero(ids == marker) for marker in self.marker_ids)
        return [
            self.encoder.decode(ids[start + 1 : end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode ``ids`` back into the original ``(role, text)`` pairs."""
        split_turns = (text.split("\n", 1) for text in self.turn_texts(ids))
        return [
            (self.role_of(header), self.unescape(text)) for header, text in split_turns
        ]

    def render(self, ids: np.ndarray) -> str:
        """Render ``ids`` as one string in which the real turn markers are the only unescaped special tokens."""
        return "".join(self.start + text + self.end for text in self.turn_texts(ids))

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return all text covered by the loss mask, unescaped and without markers."""
        edges = np.flatnonzero(
            np.diff(mask & (ids != self.marker_ids[1]), prepend=False, append=False)
        )
        return "".join(
            self.unescape(self.encoder.decode(ids[start:end]))
            for start, end in edges.reshape(-1, 2)
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Tokenize ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, is_last, input_ids, loss_mask)`` rows.

    Each conversation produces one row, with ``part`` 0. A conversation larger than ``part_bytes`` is split at turn
    boundaries into parts that separate tasks format; concatenating them in ``part`` order gives the full conversation.

    A null role or text is treated as empty. Turns are sorted by ``turn`` (nulls first), then by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Long texts are never
    split or truncated. Other columns are ignored, and empty input produces empty output.
    """
    template = template or ChatTemplate(tokenizer_file())
    cleaned_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    order_by = ["turn", "role", "text"]
    turn_bytes = (
        octet_length("role") + octet_length("text") + len(template.start + template.end)
    )
    groups = OrderedGroups.of(
        turns.select("conv_id", "turn", *cleaned_cols),
        ["conv_id"],
        order_by,
        is_stored=True,
    )
    by_part = groups.with_columns(
        through=running_sum(turn_bytes), goes_on=next_value(lit(True))
    ).rows
    by_part = by_part.groupBy(
        "conv_id", floor((col("through") - turn_bytes) / part_bytes).alias("part")
    )
    is_last = expr("bool_or(goes_on IS NULL) AS is_last")
    parts = by_part.agg(
        is_last, sort_array(collect_list(struct(*order_by))).alias("turns")
    )
    assemble = batch_function(
        turns.sparkSession,
        template.assemble,
        "input_ids array<int>, loss_mask array<boolean>",
    )
    return parts.withColumn("tokens", assemble("turns")).select(
        "conv_id", "part", "is_last", "tokens.*"
    )


def audit_chats(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode formatted conversations and compute checksums for reconciliation with the source data.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each role and text, newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the text covered by the loss mask), ``formatted_chars`` (the rendered
    length), ``n_tokens`` and ``n_loss_tokens``. Single-part conversations are decoded before the shuffle. Only
    multi-part conversations have their token ids shuffled, and they are hashed incrementally, one part at a time.
    """

    def audit_single_part(
        ids: pa.ListArray, masks: pa.ListArray, is_single_part: pa.BooleanArray
    ) -> pa.Array:
        parts = zip(_split_into_parts(ids, masks), as_list(is_single_part))
        return pa.array(
            [
                _audit_conversation([part], template) if single else None
                for part, single in parts
            ],
            audit_type,
        )

    def audit_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            group_keys = zip(batch["conv_id"].to_pylist(), batch["audit"].to_pylist())
            return zip(
                group_keys, _split_into_parts(batch["input_ids"], batch["loss_mask"])
            )

        groups = groupby(chain.from_iterable(map(iter_rows, batches)), itemgetter(0))
        audits = (
            (
                key,
                precomputed or _audit_conversation(map(itemgetter(1), rows), template),
            )
            for (key, precomputed), rows in groups
        )
        for chunk in batched(audits, 1024):
            keys, results = zip(*chunk)
            yield pa.record_batch(
                {
                    "conv_id": pa.array(keys, pa.int64()),
                    "audit": pa.array(results, audit_type),
                }
            )

    audit_type = pa.struct(to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA)))
    is_single_part = expr("part = 0 AND is_last")
    token_cols = ("input_ids", "loss_mask")
    audit = batch_function(formatted.sparkSession, audit_single_part, _AUDIT_SCHEMA)(
        *token_cols, is_single_part
    )
    pending_cols = [
        when(is_single_part, array()).otherwise(col(name)).alias(name)
        for name in token_cols
    ]
    rows = formatted.select(
        col("conv_id").cast("long"), "part", audit.alias("audit"), *pending_cols
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        audit_multipart, f"conv_id long, audit struct<{_AUDIT_SCHEMA}>"
    ).select("conv_id", "audit.*")


def _split_into_parts(
    ids: pa.ListArray, masks: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    (ids, bounds), (masks, _) = flatten_values(ids), flatten_values(masks)
    return ((ids[start:end], masks[start:end]) for start, end in pairwise(bounds))


def _audit_conversation(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for ids, mask in parts:
        turns, loss_text = template.turns(ids), template.learned_text(ids, mask)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts.update(
            n_turns=len(turns),
            loss_chars=len(loss_text),
            formatted_chars=len(template.render(ids)),
        )
        counts.update(n_tokens=len(ids), n_loss_tokens=int(mask.sum()))
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
