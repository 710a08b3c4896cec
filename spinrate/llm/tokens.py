"""Tokenizer files and the splitting of texts into pieces that tokenize independently."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# A space starts a new pre-token unless it lies inside or at the end of a longer run of white space.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer in ``folder``, by default that in TOKENIZER_DIR.

    It is read on Spark's driver and sent along with the tasks, so executors
    need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def loaded(definition: str) -> Tokenizer:
    """The tokenizer, once per Python process, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# How tokenizers of the byte-level kind split a text before they merge bytes.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """The ids of a plain byte-level vocabulary by their bytes, if they follow the order of its merges; None for all others."""
    model, splitter = definition["model"], definition["pre_tokenizer"] or {}
    plain = not any(model.get(option) for option in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    plain = plain and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    if not plain or definition["normalizer"] or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in definition["added_tokens"]):
        return None
    # Bytes that are printable characters stand for themselves, and the others for characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {token["content"] for token in definition["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): number for token, number in model["vocab"].items() if token not in added}
    merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
    merged = [ranks[bytes(byte[c] for c in left + right)] for left, right in merges]
    return ranks if merged == list(range(256, 256 + len(merged))) and len(ranks) == 256 + len(merged) else None


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Turns a text into the ids that the tokenizers library gives for it, without added special tokens.

    Byte-level vocabularies whose ids follow their merges go through tiktoken,
    which gives the same ids several times as fast.
    """
    tokenizer, parts = loaded(definition), json.loads(definition)

    def plain(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    ranks = _byte_ranks(parts)
    if ranks is None:
        return plain
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    fast = tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # it gives up on white space of very great length
            return plain(text)

    return encode
