"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Words whose ids a worker remembers; a full memory starts anew.
REMEMBERED = 1_000_000
# A word of Latin letters, and marks after it, which are a token of their own.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!#$%&*|]*)")


def byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextIds:
    """Ids of texts, remembering those of the words between spaces and line feeds.

    For tokenizers that drop white space and never join text across it, and that
    split letters from punctuation: a text's ids are then its words' ids in order.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.symbols = byte_symbols()
        self.known = {"": b""}  # ids as bytes, little-endian, 32 bits each

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words; letters and the marks after them apart."""
        pairs = {w: (m[1].lower(), m[2]) for w in words if (m := PLAIN.fullmatch(w))}
        tokenize = self.tokenizer.model.tokenize
        for word in {letters for letters, _ in pairs.values()}.difference(self.known):
            # Such a word passes normalisation and splitting as it is, so the model can have it at once.
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
            self.known[word] = array("I", [t.id for t in tokenize(symbols)]).tobytes()
        new = list({marks for _, marks in pairs.values()}.difference(self.known) | (words - pairs.keys()))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        for word, (letters, marks) in pairs.items():
            self.known[word] = self.known[letters] + self.known[marks]

    def __call__(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        if new := set(words).difference(self.known):
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))


def encoded_batches(batches: Iterator[pa.RecordBatch], path: str, text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each batch with the ids of its texts, every document's followed by END_ID."""
    ids_of, end = TextIds(path), np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        yield batch, [np.frombuffer(ids_of(t) + end, "<u4") for t in column.to_pylist()]
