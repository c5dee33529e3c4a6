"""Token ids of whole texts by public BPE tokenizers, with each distinct piece encoded once.

A BPE tokenizer never merges across the pieces its split pattern makes, so a text cut only
where the pattern surely cuts has the ids of its parts in a row. Words repeat, so most
parts come from a table that each Python worker keeps.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from catalink.llm.words import text_bytes

#: Pieces in a worker's table before it becomes the old one, which a new table draws on.
TABLE_SIZE = 700_000


def read_tokenizer(folder: str | None, name: str) -> str:
    """The tokenizer file's content; tasks get it with their code, not by a local path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Ids of whole texts, put together from those of their pieces.

    Texts are cut, on their UTF-8 bytes, before a blank in front of a visible character, between a
    letter and a following digit, mark or line break, and between a single line break and a
    letter. Split patterns and normalizers of GPT-2 and CLIP treat both sides apart there. Bytes of
    added tokens, which are found before the pattern applies, never begin a piece.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.ids = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.table: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values()).encode()
        self.blank, self.line = (ord(c) for c in " \n")
        self.cuts_blanks, self.cuts_lines = self.blank not in added, self.line not in added
        self.visible, self.letter, self.mark, self.after_blank = np.zeros((4, 256), dtype=bool)
        self.visible[0x21:0x7F] = True
        self.letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
        self.mark[:] = self.visible & ~self.letter
        self.mark[self.line] = True
        self.mark[list(added)] = False
        # White space beyond ASCII begins with one of four bytes.
        self.after_blank[:] = self.visible
        self.after_blank[0xC3:0xF5] = True
        self.after_blank[[0xE1, 0xE2, 0xE3]] = False

    def begins(self, data: np.ndarray) -> np.ndarray:
        """For each byte of a text, whether a piece begins there."""
        found = np.zeros(len(data), dtype=bool)
        found[1:] = self.letter[data[:-1]] & self.mark[data[1:]]
        if self.cuts_blanks:
            found[:-1] |= (data[:-1] == self.blank) & self.after_blank[data[1:]]
        if self.cuts_lines:
            lines = np.flatnonzero(data[1:-1] == self.line) + 1
            found[lines[self.visible[data[lines - 1]] & self.letter[data[lines + 1]]] + 1] = True
        return found

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each distinct piece, as bytes of the encoder's number type."""
        new = [x for x in pieces if x not in self.table]
        if len(self.table) + len(new) > TABLE_SIZE:
            self.table, self.old = {}, self.table
            new = pieces
        known = [x for x in new if x in self.old]
        if known:
            self.table.update(zip(known, map(self.old.__getitem__, known)))
            new = [x for x in new if x not in self.table]
        kind = np.dtype(self.ids).char
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.table[piece] = array(kind, found.ids).tobytes()
        return list(map(self.table.__getitem__, pieces))

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text (null: none)."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        data, ends = text_bytes(column)
        if not len(data):
            return [np.empty(0, dtype=self.ids) for _ in range(len(column))]
        begins = self.begins(data)
        filled = np.diff(ends) > 0
        last = ends[1:][filled] - 1
        begins[last] &= data[last] != self.blank  # what follows a last blank is another text
        begins[ends[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, edges, pa.py_buffer(data)]).dictionary_encode()
        which = pieces.indices.to_numpy()
        known = self.encode_pieces(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // np.dtype(self.ids).itemsize
        taken = sizes[which]
        before = np.concatenate([[0], np.cumsum(taken)])
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], taken) + np.arange(before[-1])
        ids = np.frombuffer(b"".join(known), dtype=self.ids)[places]
        return np.split(ids, before[np.searchsorted(starts, ends[1:-1])])


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder for each tokenizer and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(definition)
