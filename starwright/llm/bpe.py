"""Byte-level BPE encoding and decoding with a given vocabulary. Neither requires a shuffle.

Encoding has two stages. For each batch of text, a minimal perfect hash looks up the pre-tokens that exactly match
a vocabulary entry. Only the rest are merged from their bytes, using a heap over a linked list, which
takes O(n log n) time even for multi-megabyte pre-tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column
from starwright.llm.columns import encode_utf8
from starwright.llm.perfect_hash import PerfectHash
from starwright.llm.tasks import to_list_array, apply_arrow_udf, lengths_to_offsets
from starwright.operators.sizing import ensure_scan_parallelism
from starwright.storage.filesystem import Location

# Byte-level pre-tokenization pattern: matches a contraction, or a run of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The `regex` package recognizes them, but tiktoken considers them
# unassigned and treats them as symbols.
NEWEST_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

# Size limit for the broadcast vocabulary. The largest public vocabularies are a tenth of this size.
MAX_TOKENS = 2**21
# Memory limit for the merge cache in each Python worker.
MEMO_BYTES = 48 * 2**20


class MergeCache:
    """An LFU cache of token ids for merged pre-tokens. When full, it evicts the least frequently used half."""

    def __init__(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def ids_of(
        self, pieces: pa.Array, merge: Callable[[bytes], list[int]]
    ) -> pa.ListArray:
        """Return the token ids for each pre-token, calling `merge` on cache misses. `pieces` must be distinct."""
        matches = pc.index_in(self._pieces, pieces)
        indices = np.full(len(pieces), -1)
        indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(map(merge, misses.to_pylist()), self._ids.type)]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[indices] += 1
        token_ids = self._ids.take(indices)
        while self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            top_k = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(top_k),
                self._ids.take(top_k),
                self._uses[top_k] // 2,
            )
        return token_ids


class Vocabulary:
    """A BPE vocabulary mapping byte strings to ranks. A token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(tokens_by_rank) < len(ranks)
            or min(tokens_by_rank) < 0
            or max(tokens_by_rank) >= MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be different numbers from 0 to {MAX_TOKENS - 1}"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._hash = PerfectHash(list(ranks))
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        self._memo = MergeCache()

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = map(str.split, Location(spark, path).read_text().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as token ids, resolving each distinct pre-token only once."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        has_new_chars = pc.match_substring_regex(
            pa.array(decoded, pa.string()), NEWEST_CHARACTERS
        ).to_pylist()
        pieces_by_text = pa.array(
            map(self._split, decoded, has_new_chars), pa.list_(pa.binary())
        )
        pieces = pieces_by_text.values.dictionary_encode()
        ids = self._resolve(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[pieces_by_text.offsets.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(
                tokens, lengths_to_offsets(pc.list_value_length(ids).to_numpy())
            ),
            b"",
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a pre-token and return its ids. The lowest-ranked pair merges first, leftmost on ties."""
        get_rank, size = self._ranks.get, len(piece)
        # Linked list indexed by start offset: each segment's end (0 once merged away) and its predecessor's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size - 1))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size:
                prev_starts[end] = start
                if (rank := get_rank(piece[start : ends[end]])) is not None:
                    heapq.heappush(heap, (rank, start, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]

    def _split(self, text: str, has_new_chars: bool) -> list[str]:
        if not has_new_chars:
            return self._pattern.findall(text)
        masked_text = regex.sub(NEWEST_CHARACTERS, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _resolve(self, pieces: pa.Array) -> pa.ListArray:
        candidate_ids = self._rank_in_slot[
            self._hash.slots(pieces.to_numpy(zero_copy_only=False))
        ]
        needs_merge = pc.not_equal(self._tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        direct_ids = to_list_array(candidate_ids, np.arange(len(pieces) + 1))
        merged_ids = self._memo.ids_of(pieces.filter(needs_merge), self.merge)
        indices = np.where(
            needs_merge,
            len(direct_ids) + np.cumsum(needs_merge) - 1,
            np.arange(len(direct_ids)),
        )
        return pa.concat_arrays([direct_ids, merged_ids]).take(indices)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: ColumnOrName = "text"
) -> DataFrame:
    """Tokenize the full text of every row, including duplicates, into a `token_ids` column.

    No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is decoded as U+FFFD.
    An empty DataFrame gives an empty result. Letters and digits follow Unicode 16, matching tiktoken.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ids = apply_arrow_udf(
        docs.sparkSession,
        lambda texts: vocab_bc.value.encode(texts),
        encode_utf8(text),
        "array<int>",
    )
    return ensure_scan_parallelism(docs).withColumn("token_ids", ids)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids: ColumnOrName = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. The bytes may end partway through a UTF-8 character.

    A null or empty list decodes to empty bytes; a list containing a null or unknown id decodes to null.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids_or_empty = F.coalesce(as_column(ids), F.array())
    decoded = apply_arrow_udf(
        df.sparkSession,
        lambda id_lists: vocab_bc.value.decode(id_lists),
        ids_or_empty,
        "binary",
    )
    return df.withColumn("decoded", decoded)
