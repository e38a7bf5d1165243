r"""Pre-tokenization for byte-level BPE: split texts into the pre-tokens within which merges are applied.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Their boundaries depend only on neighboring characters, so a whole chunk is split with vectorized array operations.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from readloom.llm.kernels import to_code_points, map_characters, to_byte_buffer

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_char_class_cache: dict[str, int] = {}


def _classify_char(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    if character not in _char_class_cache:
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        probe_chars = {_LETTER: "a", _NUMBER: "1", _OTHER: "!", _SPACE: "\t"}
        _char_class_cache[character] = next(
            char_class
            for char_class, probe in probe_chars.items()
            if len(pre_tokenize(probe + character)) == 1
        )
    return _char_class_cache[character]


def _find_added_token_spans(
    texts: list[str], offsets: np.ndarray, added_tokens: Sequence[str]
) -> list[tuple[int, int]]:
    if not added_tokens:
        return []
    find_matches = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    ).finditer
    return [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(texts, offsets.tolist())
        for match in find_matches(text)
    ]


def pretoken_offsets(texts: pa.Array, added_tokens: Sequence[str] = ()) -> np.ndarray:
    """Return the byte offsets of the pre-tokens in the concatenated texts. Each added token is its own pre-token."""
    strings = texts.to_pylist()
    code_points, offsets = to_code_points(strings)
    n_chars = len(code_points)
    char_classes = map_characters(code_points, _classify_char, np.uint8)
    spans = _find_added_token_spans(strings, offsets, added_tokens)
    # The edges of texts and added tokens are hard boundaries: no splitting rule looks across them.
    is_hard_boundary = np.zeros(n_chars + 1, bool)
    is_hard_boundary[offsets] = True
    is_hard_boundary[np.array(spans, np.intp)] = True

    is_start = is_hard_boundary.copy()
    is_start[1:n_chars] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:n_chars]
    is_start[: len(is_last_space)] |= is_last_space
    is_start[1:n_chars] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophe_indices = np.flatnonzero(is_start[:n_chars] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophe_indices
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    for start, stop in spans:
        is_start[start + 1 : stop] = False

    is_lead_byte = np.append((to_byte_buffer(texts)[0] & 0xC0) != 0x80, True)
    is_start_byte = np.zeros(len(is_lead_byte), bool)
    is_start_byte[is_lead_byte] = is_start
    return np.flatnonzero(is_start_byte)
