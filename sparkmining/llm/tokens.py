"""Token ids of whole texts from a byte-pair tokenizer file, word by word.

Both kinds of tokenizer used here first cut a text at its spaces (keeping or
dropping the space) and merge inside the pieces only. So the ids of a text are
the ids of its pieces in a row, and a piece is encoded once however often it
occurs. Cuts are made only before spaces that a visible character follows.

New pieces are merged together, in one call of tiktoken, which takes the pair with
the smallest id first. That is the file's own order, as these files number their
tokens in the order of merging. Rare kinds of pieces go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from sparkmining.llm.wordcache import chunks

_RUN = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
# How byte-level tokenizers cut a text that has no white space in a row.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"

# Characters of remembered pieces; with its ids and places, a word of ten takes some 200 bytes.
CACHE_CHARS = 2_500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible ones are themselves, others count from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Gives texts' ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        letters, end = byte_letters(), parts["model"]["end_of_word_suffix"] or ""
        vocabulary = parts["model"]["vocab"]
        # Words with an end mark never hold a space, so a space can stand for it.
        ranks = {bytes([letters[c] for c in t.removesuffix(end)]) + b" " * (end != "" and t.endswith(end)): i for t, i in vocabulary.items()}
        self.ranks = ranks
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(r) for r in ranks]
        self.merges = tiktoken.Encoding("pieces", pat_str=r"[^\s]+ " if end else _BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) if end else None
        self.between = "\v" if end else " "
        # Libraries know different versions of Unicode, so only Latin letters are put in lower case here.
        self.odd = re.compile(r"[^\t\n\f\r!-~¡-ɏ‐-‧]" if end else r" |\s\s").search
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def spelled(self) -> list[bytes]:
        """The bytes of each id, and nothing for ids that no text has."""
        by_id = {i: spelled for spelled, i in self.ranks.items()}
        return [by_id.get(i, b"") for i in range(len(self.sizes))]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for part in chunks(texts):
            cut = [_CUT.split(t) if _RUN.search(t) else t.split(" ") for t in part]
            # Only a tokenizer that keeps spaces treats a text's first piece in a way of its own.
            firsts = [b"" if self.words else self._whole(pieces.pop(0)) for pieces in cut]
            if self.chars > CACHE_CHARS:
                self.forget()
            self._learn(list(set(chain.from_iterable(cut)).difference(self.known)))
            for first, pieces in zip(firsts, cut):
                yield first + b"".join(map(self.known.__getitem__, pieces))

    def forget(self) -> None:
        """Free the remembered pieces."""
        self.known.clear()
        self.chars = 0

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one go, and cut the ids where the pieces end."""
        self.chars += sum(map(len, pieces))
        if self.odd("".join(pieces)):
            self.known.update((p, self._whole(" " + p)) for p in pieces if self.odd(p))
            pieces = [p for p in pieces if p not in self.known]
        joined = self.between.join(["", *pieces])
        if self.words:  # a space after each word; white space is no part of them
            joined = self.words.sub(r"\g<0> ", joined.lower())
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        counted = data >= 32 if self.words else np.ones(len(data), bool)
        before = np.concatenate([[0], np.cumsum(counted)])
        bounds = before[np.append(np.flatnonzero(data == ord(self.between)), len(data))]
        ids = self.merges.encode_to_numpy(joined)
        places = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), bounds, "right")).tolist()
        stream = ids.tobytes()
        self.known.update(zip(pieces, [stream[a:b] for a, b in zip(places, places[1:])]))


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """The encoder that a worker process keeps for its next tasks; each task lets it forget its pieces."""
    return TextEncoder(path)


def encoded(encoder: TextEncoder, batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Each row's id (first column) with the ids of its text (second column)."""
    return zip(batch.column(0).to_pylist(), encoder.encode(t.as_py() for t in batch.column(1)))
