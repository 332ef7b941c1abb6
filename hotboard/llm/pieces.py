"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks through the text and keeps, for every position, the last
piece of the best segmentation up to there.  With a BPE vocabulary the best
one is the one that merging yields: of all pieces that end at a position,
exactly one fits the piece before it, in that merging the two strings
together gives back the same two pieces.  Only positions within the longest
piece's length can still be continued.  As soon as the paths from all of them
meet in one boundary, the ids before it are final and are handed out, so the
memory does not depend on the length of the text.

No piece holds a space after another character, so all paths meet at the
start of each word; different words of a batch are encoded once.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from .arrays import PrefixHash, binaries, flat, mix, ragged, slices

SPACE = "▁"
CHUNK = 64  # characters read between two looks for a common boundary


class Pieces:
    """The vocabulary of a SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self._fits: dict[tuple[str, str], bool] = {}
        self.frequent: dict[str, list[int]] = {}  # ids of an earlier block's frequent words, kept from task to task
        written = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        written |= {i: bytes([byte]) for byte, i in self.byte_ids.items()}
        parts = [written.get(i, b"") for i in range(size)]
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short string by merging, best score first, then leftmost."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, piece: str, after: str) -> bool:
        """Whether merging leaves the boundary between two neighbouring pieces."""
        fits = not after or self.merged(after + piece) == [after, piece]
        self._fits[after, piece] = fits
        return fits

    def stream(self, chunks: Iterable[str]) -> Iterator[str]:
        """The pieces of a text that comes in chunks, as soon as they are final.

        A character outside the vocabulary is a piece of its own.
        """
        ids, known, longest = self.ids, self._fits, self.longest
        window, last = "", [""]  # the text that is not final, and the last piece up to each position
        for chunk in chunks:
            fresh = len(window) + 1
            window += chunk
            for end in range(fresh, len(window) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = window[start:end]
                    if piece in ids or start == end - 1:
                        before = last[start]
                        fits = known.get((before, piece))
                        if fits is None:
                            fits = self.fits(piece, before)
                        if fits:
                            last.append(piece)
                            break
            if len(window) < CHUNK:
                continue
            alive = set(range(max(0, len(window) + 1 - longest), len(window) + 1))
            while len(alive) > 1:  # where the paths that can still go on meet
                end = max(alive)
                alive.remove(end)
                alive.add(end - len(last[end]) if end else 0)
            meet = alive.pop()
            yield from self._path(last, meet)
            window, last = window[meet:], last[meet:]
        yield from self._path(last, len(window))

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a text in which spaces are written as :data:`SPACE`."""
        out = []
        for piece in self.stream(text[at:at + CHUNK] for at in range(0, len(text), CHUNK)):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return out


@functools.cache
def vocabulary(path: str | None) -> Pieces:
    """The model at ``path``; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    return Pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with a space in front, cut before every run of spaces: starts, ends, first of each text."""
    space = data == 32
    new = space.copy()
    new[1:] &= ~space[:-1]
    new[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


BLOCK = 1 << 23  # bytes of text whose different words are encoded together


def _ids(model: Pieces, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The ids of texts, each different word encoded once.

    The model knows the ids of words that were frequent in an earlier block, and then of those in this one
    unless they are far fewer, as in the last rows of a task.
    """
    full = offsets[:-1][offsets[:-1] < offsets[1:]]
    data = np.insert(data, full, 32)
    offsets = offsets + np.searchsorted(full, offsets, "left")
    starts, ends, first = _segments(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    for row, end in slices(offsets, 1 << 21):
        part = slice(first[row], first[end])
        hashes[part] = mix(PrefixHash(data[offsets[row]:offsets[end]]).of(
            starts[part] - offsets[row], ends[part] - offsets[row]))
    _, index, number, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    size = (ends - starts)[index]
    words = binaries(data[ragged(starts[index], size)], np.append(0, np.cumsum(size))).cast(pa.string())
    count, ids, frequent = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], {}
    for at in range(0, len(words), 1 << 14):
        part = words.slice(at, 1 << 14).to_pylist()
        found = [model.frequent.get(word) or model.encode(word.replace(" ", SPACE)) for word in part]
        frequent |= {word: own for word, own, n in zip(part, found, times[at:at + len(part)], strict=True) if n > 1}
        count.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int32, int(count[-1].sum())))
    if 2 * len(frequent) >= len(model.frequent):
        model.frequent = frequent
    count, ids = np.concatenate(count), np.concatenate(ids)
    begin = np.cumsum(count) - count
    total = np.append(0, np.cumsum(count[number]))
    return pa.ListArray.from_arrays(pa.array(total[first].astype(np.int32)),
                                    pa.array(ids[ragged(begin[number], count[number])]))


def _encoded(path: str | None):
    def run(batches):
        model = vocabulary(path)
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for row, end in slices(offsets, BLOCK):
                ids = _ids(model, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), ids], ["doc_id", "ids"])
    return run


def encode_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: the ids that the SentencePiece model gives each text.

    Null and empty texts have no ids.  Repeated rows each give a row; other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encoded(path), f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; null ids give an empty text.

    Bytes that form no character, as at the end of a cut sequence, are replaced.
    """
    def run(batches):
        model = vocabulary(path)
        for batch in batches:
            column = batch.column("ids")
            bounds = np.append(0, np.cumsum(column.value_lengths().fill_null(0)))
            for row, end in slices(bounds, 1 << 20):
                ids = column.slice(row, end - row).flatten().to_numpy()
                size = model.sizes[ids]
                data = model.bytes[ragged(model.starts[ids], size)]
                ends = np.append(0, np.cumsum(size))[bounds[row:end + 1] - bounds[row]]
                texts = [data[a:b].tobytes().removeprefix(b" ").decode(errors="replace")
                         for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, end - row).columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "text"])
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("text", StringType())]))
