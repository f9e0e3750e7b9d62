"""Token ids of a byte-level BPE vocabulary.

``byte_bpe_50k.json`` in the tokenizer folder defines the ids. Ordinary text takes the same
vocabulary's rank file, which encodes several times faster to the same ids; texts that spell out a
special token, or hold very long runs without a break, take the definition itself.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNUSUAL = re.compile(r"<\||\S{400}|\s{400}")


@lru_cache(maxsize=2)
def _whole(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


@lru_cache(maxsize=2)
def _ranked(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, folder: str | None = None) -> list[int]:
    """The text's token ids. ``folder`` defaults to the process's ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if _UNUSUAL.search(text):
        return _whole(folder).encode(text, add_special_tokens=False).ids
    return _ranked(folder).encode_ordinary(text)
