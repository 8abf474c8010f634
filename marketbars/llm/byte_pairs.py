"""Byte-level BPE from a file of ranks: ids of texts, and the bytes of ids."""

from __future__ import annotations

import base64
import os
from functools import cache

#: How the vocabulary's own tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The byte-level ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding(path: str, reserved: tuple[str, ...] = ()):
    """The tokenizer of a rank file; ``reserved`` strings get the ids that follow its own.

    Its ``encode_ordinary`` never returns a reserved id, whatever the text holds.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks=ranks,
        special_tokens={text: len(ranks) + i for i, text in enumerate(reserved)},
    )
