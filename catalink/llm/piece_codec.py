"""Exact SentencePiece ids of whole texts for merge-type (BPE) models with byte fallback, and
the way back.

Such a model joins neighbouring symbols, best score first, until no join is in its
vocabulary. The same ids are found here without a queue of joins: a text's longest pieces are
taken from left to right, and a piece may follow another only if joining up the two pieces'
characters gives these two again. Where no piece fits, the search steps back and remembers the
position as failed, so each position is given up at most once.

No piece reaches from a visible character to a blank after it, nor usually from a letter to a
sign, so a text falls into parts that can be encoded alone. Parts repeat; a worker keeps them.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from catalink.llm.words import slices

BLANK = "▁"
#: Texts in a worker's table before it becomes the old one, which a new table draws on.
TABLE_SIZE = 300_000
#: Characters of the longest text in a table.
LONGEST_KEPT = 64


def read_model(folder: str | None, name: str) -> bytes:
    """The model file's content; tasks get it with their code, not by a local path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Kept(dict):
    """Results of a function for the texts that were asked for of late."""

    def __init__(self, function: Callable[[str], object]):
        self.function = function
        self.old: dict[str, object] = {}

    def __missing__(self, text: str) -> object:
        found = self.old.get(text)
        if found is None:
            found = self.function(text)
        if len(text) <= LONGEST_KEPT:
            if len(self) >= TABLE_SIZE:
                self.old = dict(self)
                self.clear()
            self[text] = found
        return found


class PieceCodec:
    """A merge-type model with byte fallback, a blank before each text and no other normalisation."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in every]
        self.end = library.eos_id()
        self.byte_ids = {int(names[i][3:-1], 16): i for i in every if library.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        silent = {i for i in every if library.is_control(i)}
        special = silent | set(self.byte_of) | {library.unk_id()}
        if library.normalize("a  ﬁ") != f"{BLANK}a{BLANK}{BLANK}ﬁ" or len(self.byte_ids) < 256:
            raise ValueError("only models without normalisation and with byte fallback are supported")
        self.ids = {names[i]: i for i in every if i not in special}
        self.scores = {names[i]: library.get_score(i) for i in every if i not in special}
        if any(BLANK in name.lstrip(BLANK) for name in self.ids):
            raise ValueError("only models that split at blanks are supported")
        #: Ids in decimal, each with a blank before it: of each piece, and the text that each stands for.
        self.codes = {name: f" {i}" for name, i in self.ids.items()}
        self.texts = {f" {i}": "" if i in silent else name.replace(BLANK, " ") for i, name in enumerate(names) if i not in self.byte_of}
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            self.automaton.add_word(name, len(name))
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ids))
        #: For each start of a piece, the next shorter piece that it starts with.
        self.shorter: dict[str, str] = {}
        for name in self.ids:
            for size in range(1, len(name) + 1):
                ends = range(size - 1, 0, -1)
                self.shorter[name[:size]] = next((name[:k] for k in ends if name[:k] in self.ids or k == 1), "")
        letters = re.compile(r"[^\W_]+")
        whole = all(name in self.ids and letters.fullmatch(name.lstrip(BLANK)) or not letters.search(name) for name in self.ids)
        visible = f"[^\\W_]+|{BLANK}*(?:_|[^\\w{BLANK}])+" if whole else f"[^{BLANK}]+"
        self.part = re.compile(f"{BLANK}*{visible}|{BLANK}+")
        self.border = Kept(self._border)
        self.words = Kept(self._word)

    def merged(self, text: str) -> list[str]:
        """Join neighbours, best score first and leftmost among equals, until none can be joined."""
        score, none = self.scores.get, -np.inf
        symbols = list(text)
        joins = [score(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while joins and (best := max(joins)) > none:
            i = joins.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = score(symbols[i - 1] + symbols[i], none)
            if i < len(joins):
                joins[i] = score(symbols[i] + symbols[i + 1], none)
        return symbols

    def _border(self, text: str) -> int:
        """Where a text that joins up to two pieces is cut; 0 if to one, -1 if to more."""
        first, *rest = self.merged(text)
        return -1 if len(rest) > 1 else len(first) if rest else 0

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose blanks are written as BLANK."""
        border, shorter, longest = self.border, self.shorter, self.automaton.longest_prefix
        failed = 0  # one bit for each position that no piece leads on from
        out: list[str] = []
        at, before = 0, ""
        piece = text[: longest(text[: self.longest]) or 1]
        while True:
            end = at + len(piece)
            if border[before + piece] == len(before) and not (failed and failed >> end & 1):
                out.append(piece)
                if end == len(text):
                    return out
                at, before = end, piece
                piece = text[at : at + (longest(text[at : at + self.longest]) or 1)]
                continue
            piece = shorter.get(piece, "")
            while not piece:  # step back, and try a shorter piece there
                failed |= 1 << at
                last = out.pop()
                at -= len(last)
                before = out[-1] if out else ""
                piece = shorter.get(last, "")

    def _decoded(self, codes: list[str]) -> str:
        """The text of ids, blanks before it included; broken byte sequences become U+FFFD."""
        try:
            return "".join(map(self.texts.__getitem__, codes))
        except KeyError:  # there are bytes among them
            raw = [self.texts[x].encode() if x in self.texts else bytes([self.byte_of[int(x)]]) for x in codes]
            return b"".join(raw).decode(errors="replace")

    def _word(self, word: str) -> tuple[str, str]:
        """The ids of a blank and a word, in decimal with a blank before each, and their text."""
        codes = []
        for part in self.part.findall(BLANK + word.replace(" ", BLANK)):
            for piece in self.pieces(part):
                code = self.codes.get(piece)
                # A character outside the vocabulary is written as its bytes.
                codes += [code] if code else [f" {self.byte_ids[b]}" for b in piece.encode()]
        return "".join(codes), self._decoded(codes)

    def coded(self, text: str | None) -> tuple[str, str]:
        """The ids of a whole text, in decimal with a blank before each, and the text decoded from them."""
        if not text:
            return f" {self.end}", ""
        text = text.replace(BLANK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":  # a word then keeps the blanks before it, but for one
            words = [word[1:] for word in re.findall(" *[^ ]+| +", " " + text)]
        else:
            words = text.split(" ")
        ids, texts = zip(*map(self.words.__getitem__, words))
        return f"{''.join(ids)} {self.end}", "".join(texts).removeprefix(" ")

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, the end id included."""
        return list(map(int, self.coded(text)[0].split()))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the blank that encoding put before it."""
        return self._decoded([f" {i}" for i in ids]).removeprefix(" ")


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec for each model and Python worker."""
    return PieceCodec(model)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks) and
    decoded_sha256 (of the text decoded from them).

    Null and empty texts are an end id alone. Repeated rows are encoded each. Other columns are
    ignored; no document gives no rows.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            for rows in slices(batch, limit=1 << 22):
                sizes, ids, texts = [], [], []
                for text in rows.column("text").to_pylist():
                    coded, decoded = coder.coded(text)
                    sizes.append(coded.count(" "))
                    ids.append(hashlib.sha256(coded[1:].encode()).hexdigest())
                    texts.append(hashlib.sha256(decoded.encode()).hexdigest())
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()), "ids_sha256": ids, "decoded_sha256": texts})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
