"""Token ids of whole texts with a public tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

# The published split pattern of byte-level BPE vocabularies.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARKS = re.compile(r"((?:[^\s\w]|_)+)")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, but not to the tokenizers
CACHED_WORDS = 600_000


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteTokenizer:
    """Byte-level BPE over the vocabulary of a tokenizer file, its ids being merge ranks."""

    def __init__(self, path: str):
        import tiktoken
        config = json.loads(Path(path).read_text())
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        # Printable bytes stand for themselves in these files, the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, word)): i
                 for word, i in config["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL, mergeable_ranks=ranks,
                                          special_tokens=special)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; a null text is empty."""
        return [self.encoding.encode_to_numpy(t or "", allowed_special="all").astype("<u4").tobytes()
                for t in texts]


class WordTokenizer:
    """Lower-casing BPE that drops white space and never merges across words.

    Encodes each distinct word once and joins the ids, which equal those of the whole text.
    The memory of words is cleared when it is full. Texts whose words can't be told apart by
    white space and marks alone (apostrophes, separator controls, ...) are cut at spaces only.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.word_ends = {i for w, i in self.tokenizer.get_vocab().items() if w.endswith("</w>")}
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Encode single words in one call, cutting the ids at the word ends."""
        single = [w for w in words if w.isalpha()]
        for at in range(0, len(single), 20_000):
            part = single[at:at + 20_000]
            ids = self._ids(" ".join(part))
            ends = [i + 1 for i, x in enumerate(ids) if x in self.word_ends]
            if len(ends) == len(part):
                joined = array("I", ids).tobytes()
                self.words.update((w, joined[4 * a:4 * b]) for w, a, b in zip(part, [0, *ends], ends))
        self.words.update((w, array("I", self._ids(w)).tobytes()) for w in words if w not in self.words)

    @staticmethod
    def _split(text: str) -> list[str]:
        if ("'" in text or "<|" in text or "Σ" in text or "İ" in text or any(map(text.__contains__, SEPARATORS))
                or not unicodedata.is_normalized("NFC", text)):
            return text.split(" ")
        return MARKS.sub(r" \1 ", text.lower()).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; a null text is empty."""
        out: list[bytes] = []
        for at in range(0, len(texts), 100):
            split = [self._split(t or "") for t in texts[at:at + 100]]
            words = list(chain.from_iterable(split))
            ids = list(map(self.words.get, words))
            missing = set(compress(words, (x is None for x in ids)))
            unassigned = {c for w in missing if not w.isascii() for c in w if unicodedata.category(c) == "Cn"}
            if unassigned:  # the tokenizer may know them as letters, so only spaces are safe
                split = [t.split(" ") if t and not unassigned.isdisjoint(t) else part for t, part in zip(texts[at:at + 100], split)]
                words = list(chain.from_iterable(split))
                ids = list(map(self.words.get, words))
                missing = set(compress(words, (x is None for x in ids)))
            if missing:
                if len(self.words) > CACHED_WORDS:
                    self.words.clear()
                self._learn(list(missing))
                ids = [self.words[w] if x is None else x for w, x in zip(words, ids)]
                for word in missing if unassigned else ():  # so that they are noticed again
                    if not unassigned.isdisjoint(word):
                        del self.words[word]
            low = 0
            for part in split:
                out.append(b"".join(ids[low:low + len(part)]))
                low += len(part)
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str) -> ByteTokenizer | WordTokenizer:
    """One tokenizer per file and Python worker."""
    kind = json.loads(Path(path).read_text())["pre_tokenizer"]["type"]
    return ByteTokenizer(path) if kind == "ByteLevel" else WordTokenizer(path)
