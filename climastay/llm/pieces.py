"""Cutting texts where a byte-level BPE tokenizer always cuts.

The split pattern of byte-level BPE never lets a token run from a visible character into the
white space after it.  So the places between a visible character and white space are token
boundaries in every encoding of a text, whatever stands around them, and the pieces between
them can be encoded one by one.
"""

from __future__ import annotations

import re

# White space as Unicode defines it, which is what the tokenizer's split pattern means by \s.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def cut(text: str) -> list[str]:
    """The pieces of a text in order; joined they give the text again."""
    return _PIECE.findall(text)
