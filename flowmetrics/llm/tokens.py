"""Token ids of texts by the byte-level vocabulary, for tasks on any executor."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np

#: How the vocabulary's own tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """The files of the byte-level vocabulary: merge ranks, and the full definition.

    Together they hold about 3 MB, whatever the corpus, and so may be broadcast.
    `added` are tokens added to the vocabulary, such as an end mark, with their ids.
    """

    ranks: bytes
    definition: bytes
    added: tuple[tuple[str, int], ...]


def tokenizer_folder(folder: str | None = None) -> Path:
    """The folder of the vocabulary files, by default that named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"])


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Read the vocabulary where the job is started, so that executors need no copy of its files."""
    files = tokenizer_folder(folder)
    definition = (files / "byte_bpe_50k.json").read_bytes()
    added = tuple((token["content"], token["id"]) for token in json.loads(definition)["added_tokens"])
    return Vocabulary((files / "byte_bpe_50k.tiktoken").read_bytes(), definition, added)


def token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes of each token id, added tokens excepted."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, vocabulary.ranks.splitlines()))
    return [token for _, token in ranked]


def _defined(definition: bytes, added: bool):
    """The full definition takes much memory and is rarely needed, so workers don't keep it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = not added
    return tokenizer


@lru_cache(maxsize=2)
def _ranked(vocabulary: Vocabulary, added: bool):
    import tiktoken

    merges = {token: rank for rank, token in enumerate(token_bytes(vocabulary))}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=dict(vocabulary.added) if added else {})


def token_ids(vocabulary: Vocabulary, text: str, added: bool = True) -> np.ndarray:
    """Ids of a whole text, as little-endian unsigned 32-bit numbers.

    Where a text spells out a token that was added to the vocabulary, such as
    its end mark, it gets that token's id; without `added` it is plain text.
    """
    try:
        ids = _ranked(vocabulary, added).encode_to_numpy(text, allowed_special="all", disallowed_special=())
    except ValueError:
        # The faster library gives up on white space of about a million characters in a row.
        ids = np.array(_defined(vocabulary.definition, added).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4")
