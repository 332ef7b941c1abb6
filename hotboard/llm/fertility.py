"""Quality rules from simple counts and from a tokenizer's fertility.

A public vocabulary splits ordinary prose of a language into pieces of a
typical length.  Texts that it splits into much shorter or longer pieces,
into bytes, or into few different pieces are tables, symbol soup, shouting or
repetition.  The typical values come from all documents of a language; the
bands around them are wider for short texts, in which a telephone number or a
line in another language weighs much.  Texts full of symbols get less of that,
so that short tables are still told from prose.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE, PrefixHash, distinct_words, flat, mix, ragged, slices
from .near_duplicates import text_key
from .shared import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
RUN = 5
LENGTH_BAND = 0.08  # allowed deviation of characters per piece from the language's median
LENGTH_NOISE = 3.0  # and more of it for n pieces: this over the root of n
TABLE_NOISE = 0.6  # the same for texts with more than a symbol in ten words
BYTE_BAND = 0.1  # allowed share of byte pieces above the median
ENTROPY_BAND = 0.8  # least entropy, as a share of what is typical for so many pieces


@functools.cache
def pieces_model(path: str | None):
    """The SentencePiece model at ``path``; by default the one in ``TOKENIZER_DIR``."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def base_counts(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, first: np.ndarray
                ) -> tuple[np.ndarray, ...]:
    """Per text: word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    chars = _sums(~WHITE[data] & (data & 0xC0 != 0x80), offsets)
    symbols = _sums(SYMBOLS[data], offsets)

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    begun = np.append(0, np.cumsum(~WHITE[data]))
    full = begun[ends] > begun[starts]
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(offsets, starts, "right") - 1
    lines = mix(mix(PrefixHash(data).of(starts, ends)) + owner.astype(np.uint64))
    _, original = np.unique(lines, return_index=True)
    again = np.ones(len(lines), bool)
    again[original] = False
    repeated_lines = np.bincount(owner[again], minlength=len(offsets) - 1)

    windows = np.maximum(np.diff(first) - RUN + 1, 0)
    at = ragged(first[:-1], windows)
    run = np.repeat(np.arange(len(windows)), windows).astype(np.uint64)
    for k in range(RUN):
        run = mix(run + hashes[at + k])
    _, number, times = np.unique(run, return_inverse=True, return_counts=True)
    twice = at[times[number] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + RUN, -1)
    return chars, symbols, repeated_lines, _sums(np.cumsum(cover)[:-1] > 0, first)


def _measured(path: str | None):
    def run(batches):
        model = pieces_model(path)
        size = model.get_piece_size()
        as_byte = np.array([model.is_byte(i) for i in range(size)])
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for row, end in slices(offsets):
                part, at = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
                texts, number, hashes, first = distinct_words(part, at)
                base = base_counts(part, at, hashes, first)
                pieces = model.encode(texts, num_threads=1) if texts else []
                count = np.fromiter(map(len, pieces), np.int64, len(pieces))
                ids = np.fromiter((i for p in pieces for i in p), np.int64, int(count.sum()))
                used = count[number]
                per_text = _sums(used, first)
                found = ids[ragged((np.cumsum(count) - count)[number], used)]
                owner = np.repeat(np.arange(end - row), per_text)
                kinds, times = np.unique(owner * size + found, return_counts=True)
                total = np.maximum(per_text, 1)
                entropy = np.log2(total) - np.bincount(
                    kinds // size, times * np.log2(times), end - row) / total
                in_bytes = np.bincount(owner[as_byte[found]], minlength=end - row) / total
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(row, end - row) for k in ("doc_id", "lang", "key")),
                     pa.array(np.diff(first)), *map(pa.array, base), pa.array(per_text),
                     pa.array(base[0] / total), pa.array(in_bytes), pa.array(entropy)],
                    ["doc_id", "lang", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     "n_repeat_words", "n_pieces", "chars_per_piece", "byte_share", "entropy"])
    return run


def judged(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``key`` (:func:`.text_key`), the
    counts, the fertility measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words lie in
    five-word runs that the text repeats.  Null texts have no words.
    Documents without a language are judged among themselves.  Repeated rows
    each give a row; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measures = stored(docs.select("doc_id", "lang", text_key().alias("key"), "text").mapInArrow(
        _measured(model_path),
        f"doc_id {kind}, lang string, key long, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, n_pieces long, chars_per_piece double, "
        "byte_share double, entropy double"))
    typical = measures.where("n_words >= 10").groupBy(F.col("lang").alias("of")).agg(*(
        F.percentile_approx(k, 0.5).alias(f"typical_{k}")
        for k in ("chars_per_piece", "byte_share", "entropy")))
    noise = F.when(10 * F.col("n_symbols") > F.col("n_words"), TABLE_NOISE).otherwise(LENGTH_NOISE)
    wide = LENGTH_BAND + noise / F.sqrt("n_pieces")
    in_bands = ((F.abs(F.col("chars_per_piece") / F.col("typical_chars_per_piece") - 1) <= wide)
                & (F.col("byte_share") <= F.col("typical_byte_share") + BYTE_BAND)
                & (F.col("entropy") >= ENTROPY_BAND * F.least("typical_entropy", F.log2("n_pieces"))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measures.join(typical, measures["lang"].eqNullSafe(typical["of"]), "left").drop("of")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(in_bands, F.lit(False))))


def good_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` without those that :func:`judged` rejects; all columns stay."""
    bad = (judged(docs, model_path).where("not kept")
           .select(F.col("key").alias("__key"), F.col("lang").alias("__lang")).distinct())
    return docs.join(bad, (text_key() == bad["__key"]) & docs["lang"].eqNullSafe(bad["__lang"]), "left_anti")
