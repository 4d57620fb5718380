"""Cut texts at spaces that no token reaches across, and remember what each word becomes.

Tokenizers that join a space only to the word after it give a text the ids of
its words one after another.  Most words of a collection are repeated, so each
task encodes a word once and looks it up from then on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

#: A space that follows something other than white space starts a word.
_SPACE = re.compile(r" (?<=\S )")
_WIDE = re.compile(r" (?<=\s )| (?=\s)")

#: How byte-level BPE splits texts into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words are neither remembered nor merged by the quick encoder, which is made for short ones.
LONG = 200


def cut(text: str) -> list[str]:
    """The words of a text, each without the one space before it.

    A word starts at every space that follows a character other than white
    space, so further white space stays inside the words:
    ``" ".join(cut(text)) == text``.
    """
    return _SPACE.split(text) if text[:1] == " " or _WIDE.search(text) else text.split(" ")


class Remembered(dict):
    """What ``make`` returns for a word, made once as long as there is room for it."""

    def __init__(self, make: Callable[[str], object], limit: int):
        self.make, self.limit = make, limit

    def __missing__(self, word: str) -> object:
        found = self.make(word)
        if len(word) <= LONG:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found


@cache
def byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class ByteLevel:
    """A byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    With ``plain``, special tokens in a text are ordinary text.  Where ids
    follow the order of the merges, tiktoken finds the same ids from the same
    vocabulary in a fifth of the time, and encodes all but very long words.
    """

    def __init__(self, file: str, plain: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = plain
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        letters, model, split = byte_letters(), content["model"], content["pre_tokenizer"] or {}
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.special = {} if plain else special
        #: The bytes of each id.
        self.bytes = {i: bytes(letters[c] for c in x) for x, i in model["vocab"].items() if x not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        self.quick = None
        if content["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and merged == sorted(merged):
            import tiktoken

            self.quick = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks={x: i for i, x in self.bytes.items()}, special_tokens=self.special)

    def encode(self, text: str) -> list[int]:
        if self.quick is None or len(text) > LONG:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.quick.encode(text, allowed_special="all") if self.special else self.quick.encode_ordinary(text)
