"""Byte-level BPE encoding from a tokenizer file, and the bytes that each id stands for."""

from __future__ import annotations

import json
from functools import cache, partial

#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_sign() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """The ids of a byte-level BPE file.

    ``encode`` takes the names of special tokens in a text as plain text, ``encode_special`` as those tokens.

    Merging the pair with the lowest id first gives the same ids as the file's list of merges
    where that list makes ids in rising order. Files for which this does not hold, or which
    normalise texts, are refused.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, cut = settings["model"], settings["pre_tokenizer"] or {}
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", ())]
        made = [model["vocab"][a + b] for a, b in merges]
        if (model["type"], cut.get("type"), cut.get("use_regex", True), cut.get("add_prefix_space")) != ("BPE", "ByteLevel", True, False) or (
                settings["normalizer"] or model.get("ignore_merges") or made != sorted(made)):
            raise ValueError(f"not a plain byte-level BPE file: {path}")
        signs = _byte_of_sign()
        ranks = {bytes(map(signs.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelled[i] = token
        encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.encode, self.encode_special = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")


@cache
def byte_pairs(path: str) -> BytePairs:
    """One encoder per process and file."""
    return BytePairs(path)
