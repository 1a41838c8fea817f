"""Byte-level BPE ids of whole texts, with words encoded once per Python worker.

Byte-level pre-tokens never span the place between a visible character and the
space or line break after it. A text can therefore be cut in front of single
spaces and line breaks, and each piece looked up in a table of pieces seen before; only new pieces are encoded.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np

from fleetpulse.llm.common import Remembered

#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in front of a space or line break: there a cut could fall inside a pre-token.
_UNSAFE = re.compile(r"\s[ \n]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """``encode(text)`` gives the ids as a numpy array of unsigned 32-bit integers.

    ``definition`` is the content of a ``tokenizers`` JSON file with a
    byte-level BPE model whose ids rise in merge order (checked), no
    normaliser and no prefix space. Strings of added tokens become their ids.
    """

    def __init__(self, definition: str, remember: int = 400_000) -> None:
        import tiktoken

        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if merged != sorted(merged) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE vocabulary in merge order")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letter = _byte_letters()
        ranks = {bytes(letter[c] for c in k): v for k, v in vocabulary.items() if k not in added}
        self._bpe = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._added = list(added)
        self._pieces = Remembered(lambda piece: self._ids(piece if piece[:1] == "\n" else " " + piece), remember)

    def _ids(self, text: str) -> bytes:
        """Ids of a text without strings of added tokens."""
        return array("I", self._bpe.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if any(string in text for string in self._added):
            return np.array(self._bpe.encode(text, allowed_special="all"), dtype=np.uint32)
        if not text or _UNSAFE.search(text):
            return np.frombuffer(self._ids(text), np.uint32)
        first, *rest = text.replace("\n", " \n").split(" ")
        return np.frombuffer(self._ids(first) + b"".join(map(self._pieces.__getitem__, rest)), np.uint32)
