"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

# The split pattern of this family of tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file as text, to send to the tasks; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_encoder(description: str, specials: bool = True) -> Callable[[str | None], np.ndarray]:
    """A function from a text (null: no ids) to its ids in a byte-level BPE tokenizer file whose ids
    follow the order of its merges. With ``specials``, a special token's string gives that token.

    The ids are those of the ``tokenizers`` library; ``tiktoken`` finds them several times as fast,
    but can't split runs of a million blanks, which go to ``tokenizers``."""
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(description)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    # Such files write each byte as a printable character: itself, or one counted up from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    allowed = "all" if specials else set()

    def encode(text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.uint32)
        try:
            return np.asarray(fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()), dtype=np.uint32)
        except ValueError:
            exact = Tokenizer.from_str(description)
            exact.encode_special_tokens = not specials
            return np.asarray(exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode
