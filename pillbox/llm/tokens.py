"""Exact token ids of whole texts from a cache of pre-token ids.

A byte-level BPE never merges across pre-tokens, so a text's ids are the ids
of its pre-tokens in order.  Each Python worker therefore runs the BPE of the
tokenizers library once per distinct pre-token and joins the stored bytes for
every later occurrence.  Texts for which that shortcut is not certain to be
exact (special strings, characters the two pattern engines class differently)
are encoded whole by the library.
"""

from __future__ import annotations

import functools
import operator
import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import regex
from tokenizers import Tokenizer

# The byte-level pre-token pattern of the GPT-2 family.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Entries a worker keeps (about 200 bytes each) and the longest string worth
# keeping; the cache only saves time, never changes a result.
CACHE_ENTRIES = 400_000
CACHED_LENGTH = 64
# Stands between strings that are encoded together: it becomes a byte that UTF-8 never uses.
SEPARATOR = "\udcff"


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the rest follow from 256 on."""
    printable = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def name_of(pre_token: str) -> str:
    """A pre-token's name in the cache: a word loses the space before it, all else gets
    one more.  So what stands between two spaces of a text is its own name."""
    return pre_token[1:] if pre_token[0] == " " and not pre_token.isspace() else " " + pre_token


def pre_token_of(name: str) -> str:
    return name[1:] if name[0] == " " else " " + name


class Encoder:
    """Turns texts into values; subclasses say what is kept of the ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.known_chars: set[str] = set()
        self.odd_chars: set[str] = set()
        self.symbols = byte_symbols()
        # Values of pre-tokens, and of all that stands between two spaces, by name.
        self.values: dict = {}

    def of_ids(self, ids: list[int], bounds: list[int]) -> list:
        """The values of the parts of `ids` between consecutive bounds."""
        raise NotImplementedError

    def join(self, values: list):
        """The value of consecutive pieces."""
        raise NotImplementedError

    def of_names(self, names: list[str]):
        """The value of a text from the names of its pre-tokens."""
        return self.join(self.look_up(names))

    def whole(self, text: str):
        """The value of a text by the library alone."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.of_ids(ids, [0, len(ids)])[0]

    def encode(self, text: str | None):
        """The value of a text (null: as empty), equal to `whole`."""
        if not text:
            return self.join([])
        chars = set(text)
        if not self._plain(text, chars):
            return self.whole(text)
        # A text may be cut before any space but one between white space and
        # white space (or an end), where neighbours share a pre-token.
        if text[0] == " " or text[-1] == " " or any(f" {c}" in text for c in chars if c.isspace()):
            names = list(map(name_of, PRE_TOKEN.findall(text)))
        else:
            first, *names = text.split(" ")
            names[:0] = map(name_of, PRE_TOKEN.findall(first))
        value = self.of_names(names)
        if len(self.values) > CACHE_ENTRIES:
            # The latest half goes: frequent words were met early.
            for name in list(self.values)[CACHE_ENTRIES // 2:]:
                del self.values[name]
        return value

    def look_up(self, names: list[str]) -> list:
        """The values of names, new ones included."""
        found = list(map(self.values.get, names))
        missing = [i for i, value in enumerate(found) if value is None]
        if missing:
            new = {names[i] for i in missing}
            self.learn(new)
            for i in missing:
                found[i] = self.values[names[i]]
            self.forget_long(new)
        return found

    def forget_long(self, names: set[str]) -> None:
        for name in names:
            if len(name) > CACHED_LENGTH:
                del self.values[name]

    def learn(self, names: set[str]) -> None:
        """Find the values of `names`; the BPE runs once for each new pre-token in them."""
        pre_tokens = {n for n in names if n[0] == " " or n.isalpha()}
        mixed = list(names - pre_tokens)
        parts: list[list[str]] = []
        for p in PRE_TOKEN.findall("".join(" " + n for n in mixed)):
            if p[0] == " ":
                parts.append([])
            parts[-1].append(name_of(p))
        extra = {p for ps in parts for p in ps}.difference(self.values, pre_tokens)
        new = [*pre_tokens, *extra]
        joined = SEPARATOR.join(map(pre_token_of, new)).encode("utf-8", "surrogateescape").decode("latin-1").translate(self.symbols)
        ids: list[int] = []
        bounds = [0]
        for symbols in joined.split(self.symbols[0xFF]):
            ids += [t.id for t in self.model.tokenize(symbols)]
            bounds.append(len(ids))
        self.values.update(zip(new, self.of_ids(ids, bounds)))
        for name, ps in zip(mixed, parts):
            self.values[name] = self.join([self.values[p] for p in ps])
        self.forget_long(extra.difference(names))

    def _plain(self, text: str, chars: set[str]) -> bool:
        """Whether both pattern engines split the text alike and it holds no special string."""
        for c in chars - self.known_chars:
            probe = f"a{c}1{c}!{c} {c}"
            theirs = [end - start for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            if theirs != [len(x) for x in PRE_TOKEN.findall(probe)] or c.isalpha() != (theirs[0] == 2):
                self.odd_chars.add(c)
            self.known_chars.add(c)
        if self.odd_chars and not self.odd_chars.isdisjoint(chars):
            return False
        return not (self.special and self.special.search(text))


class IdEncoder(Encoder):
    """Values are ids as unsigned little-endian bytes, `width` (2 or 4) for each."""

    def __init__(self, path: str, width: int = 4):
        super().__init__(path)
        self.width = width

    def of_ids(self, ids: list[int], bounds: list[int]) -> list[bytes]:
        data = np.array(ids, f"<u{self.width}").tobytes()
        return [data[self.width * a:self.width * b] for a, b in pairwise(bounds)]

    def join(self, values: list[bytes]) -> bytes:
        return b"".join(values)


class CountEncoder(Encoder):
    """Values are numbers of ids: the ids themselves are not kept."""

    def of_ids(self, ids: list[int], bounds: list[int]) -> list[int]:
        return [b - a for a, b in pairwise(bounds)]

    def join(self, values: list[int]) -> int:
        return sum(values)

    def of_names(self, names: list[str]) -> int:
        """The frequencies of a text's pre-tokens joined to the token count of each."""
        frequencies = Counter(names)
        return sum(map(operator.mul, frequencies.values(), self.look_up(list(frequencies))))


# The encoders of this Python process, by their arguments.
id_encoder = functools.cache(IdEncoder)
count_encoder = functools.cache(CountEncoder)


@functools.cache
def id_width(path: str) -> int:
    """The bytes that every id of a vocabulary fits in: 2 or 4."""
    return 2 if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else 4
