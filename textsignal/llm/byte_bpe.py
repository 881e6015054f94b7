"""Byte-pair encoding using dynamic programming over prefixes.

Removing the last token of an encoding yields the encoding of the remaining prefix. A table of each
prefix's last token therefore determines the encodings of all prefixes, and
``counts[i] = counts[i - length(last_tokens[i])] + 1``.

``last_tokens[i]`` is computed from earlier entries. It starts as byte ``i`` and is extended to the left.
The candidate left neighbours are the last token of the preceding prefix and the tokens along the right
edge of that token's merge tree. It is merged with the earliest candidate for which that merge ranks
before the one that would otherwise consume the candidate. This repeats until no candidate qualifies.
"""

import functools
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from textsignal.llm.pretokens import character_classes, split
from textsignal.llm.texts import Texts, lengths_to_offsets, expand_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
N_BYTES = 256
# Pre-tokens are vectorized one byte position at a time. With this many or fewer left, a plain loop is faster.
_MIN_VECTORIZED_BATCH = 48


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary. Tokens are numbered by rank: the bytes first, then one per merge."""

    # Merges keyed as ``left * n_tokens + right``: an index in rank order, and a mapping from key to rank.
    merges: pd.Index
    merge_ranks: dict[int, int]
    # Indexed by rank: the right-hand token of the merge, the length in bytes, and the token id.
    rights: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    special_ids: dict[str, int]
    classes: np.ndarray

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        bounds = split(texts, self.classes, list(self.special_ids)).pretokens
        unique_pretokens, inverse = Texts(texts.data, bounds).distinct()
        last_tokens, counts = self._prefix_table(unique_pretokens)

        ends = unique_pretokens.offsets[1:] - 1
        sizes = counts[ends]
        token_offsets = lengths_to_offsets(sizes)
        ids = np.empty(token_offsets[-1], np.uint32)
        output_starts = token_offsets[:-1]
        while len(ends):
            tokens = last_tokens[ends]
            n_preceding = counts[ends] - 1
            ids[output_starts + n_preceding] = self.ids[tokens]
            ends = (ends - self.lengths[tokens])[n_preceding > 0]
            output_starts = output_starts[n_preceding > 0]
        offsets = lengths_to_offsets(sizes[inverse])[
            np.searchsorted(bounds, texts.offsets)
        ]
        return ids[expand_ranges(token_offsets[inverse], sizes[inverse])], offsets

    def prefix_counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of every character prefix of each text, and each text's offsets into them."""
        split_result = split(texts, self.classes, list(self.special_ids))
        bounds = split_result.pretokens
        unique_pretokens, inverse = Texts(texts.data, bounds).distinct()
        _, counts = self._prefix_table(unique_pretokens)

        lengths = np.diff(bounds)
        token_offsets = lengths_to_offsets(
            counts[unique_pretokens.offsets[1:] - 1][inverse]
        ).astype(np.int32)
        running_counts = np.zeros(len(texts.data) + 1, np.int32)
        running_counts[1:] = (
            np.repeat(token_offsets[:-1], lengths)
            + counts[expand_ranges(unique_pretokens.offsets[inverse], lengths)]
        )

        # Truncating a text affects its pre-tokenization at most two pre-tokens before the truncated one.
        cut_points = split_result.unsettled
        text_starts = texts.offsets[np.searchsorted(texts.offsets, cut_points) - 1]
        reencode_from = np.maximum(
            np.searchsorted(bounds, cut_points) - 3,
            np.searchsorted(bounds, text_starts),
        )
        running_counts[cut_points] = token_offsets[reencode_from] + np.diff(
            self.encode(texts.cut(bounds[reencode_from], cut_points))[1]
        )

        offsets = np.searchsorted(split_result.characters, texts.offsets)
        return (
            running_counts[split_result.characters[1:]]
            - np.repeat(running_counts[texts.offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _prefix_table(self, pretokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and the token count for every byte prefix of each pre-token."""
        last_tokens = pretokens.data.astype(np.int64)
        counts = np.ones(len(last_tokens), np.int32)
        starts = pretokens.offsets[:-1]
        ends = pretokens.offsets[1:]
        byte_index = 1
        while len(starts) > _MIN_VECTORIZED_BATCH:
            has_more_bytes = starts + byte_index < ends
            starts = starts[has_more_bytes]
            ends = ends[has_more_bytes]
            self._extend_all(last_tokens, counts, starts + byte_index, byte_index + 1)
            byte_index += 1
        self._fill_singly(pretokens, last_tokens, counts, zip(starts, ends))

        candidates = pretokens.to_arrow()
        for rank, special_token in enumerate(
            self.special_ids, N_BYTES + len(self.merges)
        ):
            if (match_index := candidates.index(special_token.encode()).as_py()) >= 0:
                end = pretokens.offsets[match_index + 1] - 1
                last_tokens[end], counts[end] = rank, 1
        return last_tokens, counts

    def _extend_all(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        end_positions: np.ndarray,
        prefix_length: int,
    ) -> None:
        """Fill the prefix table for a batch of equal-length prefixes ending at ``end_positions``."""
        n_tokens = len(self.ids)
        active_positions = end_positions
        while len(active_positions):
            tokens = last_tokens[active_positions]
            left = last_tokens[active_positions - self.lengths[tokens]]
            positions = active_positions
            right = tokens
            rank_limit = n_tokens
            while len(positions):
                merged = self.merges.get_indexer(left * n_tokens + right) + N_BYTES
                merge_indices = np.flatnonzero(
                    (merged >= N_BYTES) & (merged < rank_limit)
                )
                last_tokens[positions[merge_indices]] = merged[merge_indices]
                descend_indices = np.flatnonzero((left >= N_BYTES) & (left > right))
                positions = positions[descend_indices]
                right = right[descend_indices]
                rank_limit = left[descend_indices]
                left = self.rights[rank_limit]
            new_tokens = last_tokens[active_positions]
            active_positions = active_positions[
                (new_tokens != tokens) & (self.lengths[new_tokens] < prefix_length)
            ]
        lengths = self.lengths[last_tokens[end_positions]]
        counts[end_positions] = 1 + counts[end_positions - lengths] * (
            lengths < prefix_length
        )

    def _fill_singly(
        self,
        pretokens: Texts,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        ranges: Iterable[tuple],
    ) -> None:
        """Fill the prefix table sequentially for the pre-tokens in the given byte ranges."""
        rights = self.rights.tolist()
        lengths = self.lengths.tolist()
        n_tokens = len(self.ids)
        for start, end in ranges:
            tokens, token_counts = [], [0]
            for position, new_token in enumerate(pretokens.data[start:end].tolist()):
                token = None
                while new_token != token and lengths[new_token] <= position:
                    token = new_token
                    left = tokens[position - lengths[token]]
                    rank_limit = n_tokens
                    while rank_limit >= N_BYTES and rank_limit > token:
                        if (
                            merged := self.merge_ranks.get(
                                left * n_tokens + token, n_tokens
                            )
                        ) < rank_limit:
                            new_token = merged
                        left, rank_limit = rights[left], left
                tokens.append(new_token)
                token_counts.append(token_counts[-lengths[new_token]] + 1)
            last_tokens[start:end], counts[start:end] = tokens, token_counts[1:]


def load_vocabulary(path: str | None = None) -> ByteBpe:
    """Load a byte-level BPE file in ``tokenizers`` format, by default from ``TOKENIZER_DIR``.

    Only the driver needs the file: the vocabulary is a few megabytes and is serialized with the tasks.
    Raises if the file uses settings that this encoder cannot reproduce exactly.
    """
    return _read_vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@functools.cache
def _read_vocabulary(path: str) -> ByteBpe:
    config = json.loads(Tokenizer.from_file(path).to_str())
    if not _is_supported_byte_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    model = config["model"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    token_strings = [
        *_bytes_to_unicode(),
        *(left + right for left, right in model["merges"]),
    ]
    token_to_rank = {token: rank for rank, token in enumerate(token_strings)}
    merge_pairs = np.array(
        [[token_to_rank[part] for part in merge] for merge in model["merges"]], np.int64
    ).reshape(-1, 2)
    if (
        len(token_to_rank) < len(token_strings)
        or (merge_pairs.max(axis=1) >= np.arange(N_BYTES, len(token_strings))).any()
    ):
        raise ValueError(
            f"in {path}, each token must come from one merge of two earlier tokens"
        )

    ids = [*(model["vocab"][token] for token in token_strings), *special_ids.values()]
    merge_keys = merge_pairs[:, 0] * len(ids) + merge_pairs[:, 1]
    return ByteBpe(
        merges=pd.Index(merge_keys),
        merge_ranks={
            key: rank for rank, key in enumerate(merge_keys.tolist(), N_BYTES)
        },
        rights=np.pad(merge_pairs[:, 1], (N_BYTES, len(special_ids))),
        lengths=np.array(
            [
                *map(len, token_strings),
                *(len(special_token.encode()) for special_token in special_ids),
            ]
        ),
        ids=np.array(ids, np.uint32),
        special_ids=special_ids,
        classes=character_classes(),
    )


def _is_supported_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not any(unsupported_options)
    )


def _bytes_to_unicode() -> list[str]:
    """Return each byte's character in vocabulary files: Latin-1 for visible bytes, U+0100 onwards for the rest."""
    remapped_bytes = [
        byte
        for byte in range(N_BYTES)
        if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(N_BYTES + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(N_BYTES)
    ]
