"""Token ids of texts, from a byte-pair vocabulary file.

Every process loads a vocabulary once. Ids come as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import tiktoken

SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # read as one token where a text holds it
RANKS_FILE = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 400_000  # words whose ids a worker keeps
# White space as the split pattern sees it. Its look-ahead cannot step back over a very long run.
_LONG = 10_000
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}+" % _LONG)


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``; the environment variable TOKENIZER_DIR names the default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class WordIds(dict):
    """Ids of each word with the space before it.

    A byte-pair tokenizer never joins characters across a space that stands between two words,
    so a text's ids are its words' ids in a row. A word that holds white space at its ends (the
    text has several white spaces together) maps to None, and the text is encoded as a whole.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._text = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self._blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        return self._text.encode(text, allowed_special="all") if "<|" in text else self._text.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        ids, at = [], 0
        for run in _LONG_BLANK.finditer(text) if len(text) >= _LONG else ():
            # The last blank goes with the word after it, if there is one.
            ends = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            stop = run.end() if ends else run.end() - 1
            ids += self._ids(text[at:run.start()])
            ids += self._blank.encode_ordinary(text[run.start():stop])
            at = stop
        ids += self._ids(text[at:])
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, word: str) -> bytes | None:
        plain = word and not word[0].isspace() and not word[-1].isspace()
        ids = self.encode(" " + word) if plain else None
        if len(self) < _REMEMBERED:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self.encode(first) + b"".join(map(self.__getitem__, rest))
            except TypeError:
                pass
        return self.encode(text)


@cache
def word_ids(ranks_file: str) -> WordIds:
    """The ids of one vocabulary; a worker keeps them from task to task."""
    return WordIds(ranks_file)
