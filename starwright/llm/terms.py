"""Term extraction: lowercase words, plus prefix stems like `wor*` that generalise to unseen inflections."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starwright.llm.tasks import to_list_array, lengths_to_offsets

# Measured in characters.
STEM_LENGTHS = range(3, 9)

_REST_OF_WORD = regex.compile(r"[\pL\pM\pN]*")


class TermCounts(NamedTuple):
    """A sparse document-term matrix: `count[i]` is how often `lexicon[term[i]]` occurs in the text at index `text[i]`."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lexicon: pa.Array


def count_terms(texts: pa.Array, lexicon: pa.Array | None = None) -> TermCounts:
    """Count the terms in each text, restricted to `lexicon` if given. Each distinct token is processed once."""
    tokens_by_text = pc.utf8_split_whitespace(texts)
    tokens = tokens_by_text.values.dictionary_encode()
    token_indices, terms = _extract_terms(tokens.dictionary)
    lexicon = terms.unique() if lexicon is None else lexicon
    term_indices = pc.index_in(terms, lexicon)
    token_indices = token_indices[
        term_indices.is_valid().to_numpy(zero_copy_only=False)
    ]
    terms_by_token = to_list_array(
        term_indices.drop_null().take(np.argsort(token_indices)),
        lengths_to_offsets(
            np.bincount(token_indices, minlength=len(tokens.dictionary))
        ),
    )
    occurrences = terms_by_token.take(tokens.indices)
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(occurrences.offsets.to_numpy()[tokens_by_text.offsets.to_numpy()]),
    )
    flat_indices, counts = np.unique(
        text_indices * len(lexicon) + occurrences.values.to_numpy(), return_counts=True
    )
    return TermCounts(*np.divmod(flat_indices, len(lexicon)), counts, lexicon)


def drop_overlapping_terms(terms: Iterable[str]) -> Iterator[str]:
    """Skip terms that can match the same word as a term already yielded, so that each word counts at most once."""
    selected_terms, selected_stems = set(), set()
    for term in terms:
        prefix = term.removesuffix("*")
        stems = {f"{prefix[:size]}*" for size in STEM_LENGTHS if size < len(prefix)}
        if term not in selected_stems and selected_terms.isdisjoint(stems):
            selected_terms.add(term)
            selected_stems |= stems
            yield term


def split_into_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, pa.Array]:
    """Split texts into sliding windows that cover them fully. Return each window's text index and the windows, in order.

    A text of up to `length` characters is a single window. A longer one is split evenly into windows of at most about
    that length, with 50% overlap and without splitting words.
    """
    windows_by_text = [_split_text(text, length) for text in texts.to_pylist()]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(windows) for windows in windows_by_text]
    )
    return text_indices, pa.array(
        [window for windows in windows_by_text for window in windows], pa.string()
    )


def _split_text(text: str, length: int) -> list[str]:
    if len(text) <= length:
        return [text]
    num_strides = math.ceil(2 * len(text) / length)
    split_points = [0]
    for i in range(1, num_strides + 1):
        split_points.append(
            _REST_OF_WORD.match(
                text, max(i * len(text) // num_strides, split_points[-1])
            ).end()
        )
    return [
        text[start:end]
        for start, end in zip(split_points, split_points[2:], strict=False)
    ]


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract words and stems from tokens. Return each term's token index and the terms."""
    words_by_token = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = words_by_token.values
    parent_indices = pc.list_parent_indices(words_by_token).to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    variants = [
        (word_lengths > 0, words),
        *(
            (word_lengths > size, pc.utf8_replace_slice(words, size, 2**31, "*"))
            for size in STEM_LENGTHS
        ),
    ]
    token_indices = np.concatenate([parent_indices[mask] for mask, _ in variants])
    return token_indices, pa.concat_arrays(
        [terms.filter(mask) for mask, terms in variants]
    )
