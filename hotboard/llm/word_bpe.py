"""Token ids of whole batches with a public word-level BPE tokenizer.

Words are tokenized on their own, so a batch's different words are encoded
once.  Words of plain Latin letters, digits and punctuation are merged as
rows of an array, one merge of every word at a time; all others go through
the ``tokenizers`` library.  The ids are those of that library.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

from .arrays import distinct_words, ragged

LETTERS = "a-zß-öø-ɏ"  # in lower case
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+|\n")
# capitals whose lower case is longer or none of these letters, such as Ə
FAR = "".join(c for c in map(chr, range(0xC0, 0x250))
              if c.lower() != c and not re.fullmatch(f"[{LETTERS}]", c.lower()))
# Marks of words that are not plain: other characters, the start of a special
# token, great length.
OTHER = re.compile(rf"[^\n!-~À-ɏ]|[{FAR}]|<\||[^\n]{{41}}")
NONE = np.iinfo(np.int64).max


class WordTokenizer:
    """The tokenizer stored at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.size = self.library.get_vocab_size()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids = model["vocab"]
        # bytes are written as printable characters: those that print as themselves,
        # the others as the characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        written = {**{b: chr(b) for b in printable}, **{b: chr(256 + k) for k, b in enumerate(others)}}
        self.inner = np.array([ids[written[b]] for b in range(256)])
        self.final = np.array([ids[written[b] + "</w>"] for b in range(256)])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def _merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many strings: flat ids, start and count of each string."""
        raw = [p.encode() for p in parts]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(raw), np.uint8)
        counts, done = sizes.copy(), []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            symbols = data[starts[rows][:, None] + np.arange(size)]
            symbols = np.concatenate([self.inner[symbols[:, :-1]], self.final[symbols[:, -1:]]], 1)
            ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
            for width in range(size, 0, -1):
                best = ranks.min(1, initial=NONE)
                ended = best == NONE
                counts[rows[ended]] = width
                done.append((rows[ended], symbols[ended]))
                rows, symbols, ranks, best = (x[~ended] for x in (rows, symbols, ranks, best))
                if not len(rows):
                    break
                # one merge in each row: the leftmost of the best pairs
                at, row = ranks.argmin(1), np.arange(len(rows))
                keep = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
                symbols = np.take_along_axis(symbols, keep, 1)
                symbols[row, at] = self.merged[best]
                ranks = np.take_along_axis(ranks, keep[:, :-1], 1)
                after = at < width - 2
                ranks[row[after], at[after]] = self._rank(symbols[row[after], at[after]],
                                                          symbols[row[after], at[after] + 1])
                before = at > 0
                ranks[row[before], at[before] - 1] = self._rank(symbols[row[before], at[before] - 1],
                                                                symbols[row[before], at[before]])
        starts = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int64)
        for rows, symbols in done:
            ids[starts[rows][:, None] + np.arange(symbols.shape[1])] = symbols
        return ids, starts, counts

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words: flat ids, start and count of each word."""
        joined = "\n".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        marks = np.array([m.start() for m in OTHER.finditer(joined)], np.int64)
        others = np.unique(np.searchsorted(ends, marks, "right")).tolist()
        if others:
            kept = words.copy()
            for k in others:
                kept[k] = ""
            joined = "\n".join(kept)
        split = PARTS.findall(joined.lower())
        number: dict[str, int] = {}
        part = np.array([number.setdefault(p, len(number)) for p in [*split, "\n"]], np.int64)
        breaks = np.flatnonzero(part == number["\n"])
        ids, starts, counts = self._merge(list(number))
        counts[number["\n"]] = 0
        flat = ids[ragged(starts[part], counts[part])]
        ends = np.cumsum(counts[part])[breaks]
        first = np.append(0, ends[:-1])
        size = ends - first
        if others:
            found = self.library.encode_batch([words[k] for k in others], add_special_tokens=False)
            size[others] = [len(f.ids) for f in found]
            first[others] = len(flat) + np.cumsum(size[others]) - size[others]
            flat = np.concatenate([flat, *(np.array(f.ids, np.int64) for f in found)])
        return flat, first, size

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a batch of texts, one after another, and each text's first id."""
        words, number, _, first = distinct_words(data, offsets)
        ids, starts, counts = self.words(words)
        ends = np.append(0, np.cumsum(counts[number]))
        return ids.astype(np.uint32)[ragged(starts[number], counts[number])], ends[first]


@functools.cache
def tokenizer(path: str | None) -> WordTokenizer:
    """The tokenizer at ``path``; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    return WordTokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
