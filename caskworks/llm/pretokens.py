"""Split text into pre-tokens, the runs inside which byte-level BPE merges bytes."""

from __future__ import annotations

import functools
import re

import regex

#: Contractions, words, numbers and signs with one leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split = regex.compile(PATTERN).findall
#: Below this point every Unicode version agrees on what letters and numbers are.
_recent = re.compile("[Հ-\U0010ffff]").search


@functools.cache
def _library_splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(PATTERN), "isolated").pre_tokenize_str


def pretokens(text: str) -> list[str]:
    """The pre-tokens of a text, in order; joined they give the text.

    The tokenizer libraries know an older Unicode version than the pattern module, so a
    text with characters on which the two may differ is split by the library itself.
    """
    if text.isascii() or not _recent(text):
        return _split(text)
    return [piece for piece, _ in _library_splitter()(text)]
