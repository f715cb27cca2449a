"""SentencePiece BPE: encode whole texts to piece ids and decode ids back to text.

A sequence of pieces is what merging would give exactly if merging the text of every two
neighbours gives these two again. The encoder therefore takes the longest piece at each position
(found by one Aho-Corasick pass from right to left), checks it against the piece before it by
merging both anew, and tries shorter ones where they don't fit. A position from which nothing fits
is marked in a bit field and never tried again, so that a text costs time in proportion to its length.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quire.llm.batches import text_slices
from quire.llm.byte_bpe import PieceIds

SPACE = "▁"
REMEMBERED_PAIRS = 500_000


class PieceCodec:
    """Encoder and decoder of one BPE model file with byte fallback and without text normalisation.

    Models that change texts before they are encoded, beyond writing spaces as U+2581 and adding one in
    front, are refused. Symbols that users have added to a model aren't known as such.
    """

    def __init__(self, model: bytes) -> None:
        spec = SentencePieceProcessor(model_proto=model)
        if spec.normalize(" A  ﬁ ") != f"{SPACE}{SPACE}A{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model normalises texts; only models that leave them as they are can be used")
        ids = range(spec.get_piece_size())
        self.end = spec.eos_id()
        self.bytes = {int(spec.id_to_piece(i)[1:-1], 16): i for i in ids if spec.is_byte(i)}
        plain = [i for i in ids if not (spec.is_byte(i) or spec.is_control(i) or spec.is_unknown(i) or spec.is_unused(i))]
        self.ids = {spec.id_to_piece(i): i for i in plain}
        self.scores = {spec.id_to_piece(i): spec.get_score(i) for i in plain}
        self.written = [b""] * len(ids)
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        for piece, i in self.ids.items():
            self.written[i] = piece.replace(SPACE, " ").encode()

        # Only pieces that merging can produce from their own text ever occur in a result.
        self.reachable = reachable = {piece for piece in self.ids if self.merge(piece) == [piece]}
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in reachable), piece[0]) for piece in reachable if len(piece) > 1}
        self.backwards = ahocorasick.Automaton()
        for piece in reachable:
            self.backwards.add_word(piece[::-1], piece)
        self.backwards.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}

        # No piece holds one of these characters after another one, so texts can be cut before them.
        self.openers = "".join(c for c in f"{SPACE}\n" if not any(c in piece.lstrip(c) for piece in reachable))
        runs = "|".join(f"{c}+" for c in self.openers)
        self.split = re.compile(f"(?:{runs})[^{self.openers}]*|[^{self.openers}]+" if runs else "(?s:.+)").findall
        self.parts = PieceIds(lambda part: self.encode_part(part.decode()))

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by its definition: join the pair with the best score, the leftmost first."""
        symbols, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for i in range(len(symbols) - 1):
                found = score(symbols[i] + symbols[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def fit(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives these two again."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        known = self.fits[left, right] = self.merge(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text in which spaces are already written as U+2581. Characters without a piece stand alone."""
        size = len(text)
        # Matches that end at the same place come longest first; of equal keys, a dict keeps the last.
        longest = dict(reversed(list(self.backwards.iter(text[::-1])))).get
        fits, shorter = self.fits.get, self.shorter
        failed, any_failed = bytearray(size // 8 + 1), False
        found: list[str] = []
        at, last, piece = 0, "", longest(size - 1, text[:1])
        while at < size:
            end = at + len(piece)
            fit = not (any_failed and failed[end >> 3] >> (end & 7) & 1)
            if fit and last:
                fit = fits((last, piece))
                if fit is None:
                    fit = self.fit(last, piece)
            if fit:
                found.append(piece)
                at, last = end, piece
                piece = longest(size - 1 - end) or text[end : end + 1]
            elif len(piece) > 1:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
        return found

    def encode_part(self, text: str) -> tuple[int, ...]:
        if text in self.reachable:
            return (self.ids[text],)
        ids = []
        for piece in self.pieces(text):
            known = self.ids.get(piece)
            ids += [known] if known is not None else map(self.bytes.__getitem__, piece.encode())
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without an end id."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return list(chain.from_iterable(map(self.parts.__getitem__, self.split(marked))))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts in front. Control ids have no text."""
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    """One codec per Python worker, kept over its tasks."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, piece ``ids`` with an end id, and the text ``decoded`` from these ids for every document.

    ``model_path`` is read where the job is submitted and sent to the executors; a vocabulary has a fixed size.
    A null or empty text has only the end id. Repeated rows are encoded each by itself, and other columns are
    left out. No shuffle: a lost task is simply run again.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        codec = codec_of(model.value)
        for part in text_slices(batches):
            ids = [[*codec.encode(text or ""), codec.end] for text in part.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
            columns = [part.column(0), pa.ListArray.from_arrays(ends, flat), pa.array(map(codec.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string")
