"""Encoding texts into SentencePiece ids and back, with a bounded window over the text.

A left-to-right pass keeps, for each place in the text, the last piece of the
best segmentation up to there.  These back pointers form paths; as soon as the
paths from all places that a later piece could still start from meet in one
boundary, everything before it is final and leaves the window.

Which segmentation is best follows the model: byte-pair models merge
neighbouring pieces in order of their scores, so a piece may follow another only
if merging the two from single characters leaves them apart.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tradeflows.llm.memo import Memo

SPACE = "\u2581"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
UNITS = re.compile(f"{SPACE}*[{_LETTERS}]+|{SPACE}*[^{SPACE}{_LETTERS}]+|{SPACE}+")


class PieceModel:
    """The pieces of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, serialized: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        bytes_of = {k: bytes([int(model.id_to_piece(k)[3:-1], 16)]) for k in ids if model.is_byte(k)}
        plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.ids = {model.id_to_piece(k): k for k in plain}
        self.scores = {model.id_to_piece(k): model.get_score(k) for k in plain}
        self.byte_ids = {content[0]: k for k, content in bytes_of.items()}
        self.contents = [bytes_of.get(k, b"") for k in ids]
        for piece, k in self.ids.items():
            self.contents[k] = piece.replace(SPACE, " ").encode()
        self.content_array = pa.array(self.contents, pa.binary())
        self.longest = max(map(len, self.ids), default=1)
        # If no piece joins letters with other characters, or goes on over a blank,
        # a text is encoded word by word and frequent words are remembered.
        by_word = all(len(UNITS.findall(piece)) == 1 for piece in self.ids)
        self.units = UNITS if by_word else re.compile("(?s).+")
        self.memo = Memo(lambda unit: np.array(self.segment(unit), "<i4").tobytes())
        self.halves: dict[str, tuple[str, str]] = {}
        self.endings = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        # Merging goes on from better to worse scores, but for pieces that don't score below their halves.
        tied = [piece for piece, halves in self.halves.items()
                if any(len(half) > 1 and self.scores[half] <= self.scores[piece] for half in halves)]
        self.tied = [piece for piece in tied if not any(other in piece for other in tied if other != piece)]
        self.last_parts, self.first_parts = Memo(partial(self._edge, side=1)), Memo(partial(self._edge, side=0))
        self.follows = Memo(lambda pair: self.stay_apart(*pair), limit=400_000)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours, the leftmost first among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            if len(parts) == 2:
                self.halves[text] = parts[0], parts[1]
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[float, str]]:
        """What stands at one side of a piece while it is put together: scores and parts, from a single character on."""
        parts = [(self.scores.get(piece, -np.inf), piece)]
        while len(piece) > 1:
            piece = self.halves[piece][side]
            parts.append((self.scores.get(piece, -np.inf), piece))
        return parts[::-1]

    def stay_apart(self, first: str, second: str) -> bool:
        """Whether merging two pieces from single characters leaves them as they are."""
        if any(piece in first + second for piece in self.tied):
            return self.merged(first + second) == [first, second]
        left, right = self.last_parts[first], self.first_parts[second]
        i = j = 0
        while True:
            # The next merge within each piece, against one across the border.
            next_left = left[i + 1][0] if i + 1 < len(left) else -np.inf
            next_right = right[j + 1][0] if j + 1 < len(right) else -np.inf
            across = self.scores.get(left[i][1] + right[j][1], -np.inf)
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == -np.inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def segment(self, text: str) -> list[int]:
        """Ids of a text whose blanks are written as ``SPACE``."""
        follows, window = self.follows, 4 * self.longest
        ids: list[int] = []
        last = {0: (0, "")}  # for each place of the window: where its last piece starts, and the piece
        done = end = 0
        # All pieces in the text by their ends, the longest first.
        for at, piece in self.endings.iter(text):
            if at < end:
                continue  # this place has its piece already
            while end < at:
                end += 1
                last[end] = end - 1, text[end - 1]  # no piece has this character
            start = at + 1 - len(piece)
            if start >= done and (not start or follows[last[start][1], piece]):
                end = at + 1
                last[end] = start, piece
                if end - done >= window:
                    # Later pieces start within the last ``longest`` places.
                    settled = self._commit(last, done, set(range(end - self.longest + 1, end + 1)), ids)
                    for place in range(done, settled):
                        del last[place]
                    done = settled
        for end in range(end + 1, len(text) + 1):
            last[end] = end - 1, text[end - 1]
        self._commit(last, done, {len(text)}, ids)
        return ids

    def _commit(self, last: dict, done: int, live: set[int], ids: list[int]) -> int:
        """Add the ids up to the place where the paths from all ``live`` places meet; returns that place."""
        while len(live) > 1:
            live.add(last[place := max(live)][0])
            live.remove(place)
        boundary = place = live.pop()
        pieces = []
        while place > done:
            place, piece = last[place]
            pieces.append(piece)
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[byte] for byte in piece.encode()])
        return boundary

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit numbers."""
        if not text:
            return b""
        return b"".join(map(self.memo.__getitem__, self.units.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the blank put before every text is taken off again."""
        return b"".join(map(self.contents.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Texts of many lists of ids at once, as ``decode`` gives them; a null list gives null."""
        first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        contents = self.content_array.take(ids.values.slice(first, last - first))
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), contents), b"")
        joined = pc.if_else(ids.is_valid(), joined, None)
        try:
            return pc.replace_substring_regex(joined.cast(pa.string()), r"\A ", "")
        except pa.ArrowInvalid:  # some bytes are not UTF-8
            texts = [None if text is None else text.decode("utf-8", "replace").removeprefix(" ") for text in joined.to_pylist()]
            return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encode_pieces(serialized: bytes):
    """A function of a text column giving its ids (``array<int>``).

    ``serialized`` is the content of a model file.  A null text counts as empty
    and has no ids.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what the batch before took
        model = _model(serialized)
        found = [model.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode


def decode_pieces(serialized: bytes):
    """A function of an ids column giving the text; the inverse of ``encode_pieces``.

    Only U+2581, the model's own sign for a blank, comes back as a blank.  Null ids give a null text.
    """
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        model = _model(serialized)
        # A few texts at a time, as their pieces take several times the room of the text.
        texts = [model.decode_all(ids.slice(first, 500)) for first in range(0, len(ids), 500)]
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return decode
