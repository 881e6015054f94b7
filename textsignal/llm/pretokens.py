r"""Vectorized pre-tokenization: the split that a byte-level BPE tokenizer applies before merging bytes.

Each special token is one pre-token, and the text between special tokens is split into matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import functools
import re
import sys
from dataclasses import dataclass

import numpy as np
from tokenizers import Regex, pre_tokenizers

from textsignal.llm.texts import Texts

OTHER, LETTER, NUMBER, BLANK = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}
# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, using the tokenizer library's own Unicode tables."""
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="replace").decode()
    )
    classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


@dataclass(frozen=True)
class SplitOffsets:
    """Byte offsets into a batch of texts."""

    # Start offsets of each character and each pre-token, followed by the end offset of the batch.
    characters: np.ndarray
    pretokens: np.ndarray
    # Offsets at which a truncated text would pre-tokenize differently from the full text.
    unsettled: np.ndarray


def split(texts: Texts, classes: np.ndarray, special_tokens: list[str]) -> SplitOffsets:
    """Compute the pre-token offsets for a batch of texts."""
    code_points, byte_offsets = texts.characters()
    text_bounds = np.searchsorted(byte_offsets, texts.offsets)
    # The pattern never matches or looks ahead across the boundary of a text or special token.
    is_boundary = np.zeros(len(code_points) + 1, bool)
    in_special_token = is_boundary.copy()
    is_boundary[text_bounds] = True
    for start, end in _find_special_token_spans(texts, text_bounds, special_tokens):
        is_boundary[start : end + 1] = in_special_token[start + 1 : end] = True

    char_classes = classes[code_points]
    is_whitespace = char_classes == BLANK
    is_start = is_boundary.copy()
    # A change of character class starts a pre-token, which includes the preceding space if there is one.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run starts a new pre-token if non-whitespace follows.
    last_whitespace = 1 + np.flatnonzero(
        is_whitespace[:-2]
        & is_whitespace[1:-1]
        & ~is_whitespace[2:]
        & ~is_boundary[1:-2]
        & ~is_boundary[2:-1]
    )
    is_start[last_whitespace] = True

    is_unstable = in_special_token.copy()
    is_unstable[last_whitespace + 1] = True
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
        is_unstable[matches + len(suffix)] |= len(suffix) > 1
    return SplitOffsets(
        byte_offsets,
        byte_offsets[is_start & ~in_special_token],
        byte_offsets[is_unstable],
    )


def _find_special_token_spans(
    texts: Texts, text_bounds: np.ndarray, special_tokens: list[str]
) -> list[tuple[int, int]]:
    batch_text = str(texts.data, "utf-8")
    present_tokens = sorted(
        (token for token in special_tokens if token in batch_text),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return []
    pattern = re.compile("|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in zip(text_bounds, text_bounds[1:])
        for match in pattern.finditer(batch_text, start, end)
    ]
