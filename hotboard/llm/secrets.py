"""Finding secrets in text by patterns and by character Markov models.

The patterns find values assigned to names like ``password``, access keys and
long hexadecimal strings.  Two Markov models over characters, one of random
strings and one of ordinary identifiers, find further secrets: a string whose
log-likelihood ratio per character is high enough reads like random output.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import sampled

NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LETTERS = string.ascii_letters + string.digits + "+/_=-"
SAMPLE = 2000  # documents from which the models learn
SMOOTHING = 5  # weight of single characters against pairs
MARGIN = 0.5  # log-likelihood ratio per character, in nats

Span = tuple[int, int, int]  # start, number of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, by start."""
    low = text.lower()
    found = []
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class MarkovRatio:
    """Log-likelihood ratio of two first-order character models, random against ordinary."""

    def __init__(self, random: Iterable[str], ordinary: Iterable[str]):
        self._codes = np.full(128, len(LETTERS), np.int64)
        self._codes[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
        self.ratio = self._logs(random) - self._logs(ordinary)

    def _pairs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = self._codes[np.frombuffer(text.encode("ascii"), np.uint8)]
        return codes[:-1], codes[1:]

    def _logs(self, strings: Iterable[str]) -> np.ndarray:
        """Log-probabilities of a character after another one.  Pairs that are rare in the
        samples lean on how frequent the second character is."""
        counts = np.zeros((len(LETTERS) + 1,) * 2)
        for text in strings:
            np.add.at(counts, self._pairs(text), 1)
        single = counts.sum(0) + 1
        counts += SMOOTHING * single / single.sum()
        return np.log(counts / counts.sum(1, keepdims=True))

    def score(self, text: str) -> float:
        """The ratio per character; positive if ``text`` reads like a random string."""
        return float(self.ratio[self._pairs(text)].sum()) / len(text)


def labelled_strings(texts: Iterable[str]) -> tuple[list[str], list[str]]:
    """Random strings (values that the patterns caught) and ordinary words of some texts."""
    random, ordinary = [], []
    for text in texts:
        spans = pattern_spans(text)
        random += [re.split(r"[^A-Za-z0-9+/_=-]", text[start:end])[-1] for start, _, end in spans]
        for start, _, end in reversed(spans):
            text = f"{text[:start]} {text[end:]}"
        ordinary += re.findall(r"(?<![^\s])[A-Za-z_-]{8,}(?![^\s.,;:!?])", text)
    return random, ordinary


def train(docs: DataFrame, sample: int = SAMPLE) -> MarkovRatio:
    """Models learnt from at most ``sample`` documents, chosen by a hash of their text.

    Without examples of either kind the models are alike and find nothing.
    """
    rows = sampled(docs.where("text is not null").select("text"), F.xxhash64("text"), sample).toLocalIterator()
    return MarkovRatio(*labelled_strings(row["text"] for row in rows))


def secret_spans(text: str, model: MarkovRatio, margin: float = MARGIN) -> list[Span]:
    """Pattern matches, and further strings that the models call random, by start.

    A string around a key or a hexadecimal number is a span of its own if what
    the patterns leave of it is random too.  A value assigned to a name always
    reaches the end of its string, so nothing is left there but the name.
    """
    spans = pattern_spans(text)
    more, at = [], 0
    for found in CANDIDATE.finditer(text):
        start, end = found.span()
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        rest, reached, near = "", start, at
        while near < len(spans) and spans[near][0] < end:
            if spans[near][1] == 0 and spans[near][2] > start:
                rest, reached = "", end
                break
            rest += text[reached:spans[near][0]]
            reached = max(reached, spans[near][2])
            near += 1
        rest += text[reached:end]
        if rest and model.score(rest) > margin:
            more.append((start, 3, end))
    return sorted(spans + more)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(model: MarkovRatio, margin: float):
    def run(batches):
        for batch in batches:
            found = [secret_spans(text or "", model, margin) for text in batch.column("text").to_pylist()]
            base = [[s for s in spans if s[1] < 3] for spans in found]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(3)]
            digest = pa.array([hashlib.sha256(_written(s).encode()).hexdigest() for s in base], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, digest, pa.array(map(_written, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return run


def find_secrets(docs: DataFrame, model: MarkovRatio | None = None, margin: float = MARGIN) -> DataFrame:
    """One row per document: ``doc_id``, the number of matches of each pattern,
    ``base_sha256`` of their spans, and all ``spans`` as ``kind:start:end``, in code points.

    Null and empty texts have no spans.  Repeated rows each give a row; other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan(model or train(docs), margin),
        f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(docs: DataFrame, model: MarkovRatio | None = None, margin: float = MARGIN,
             mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null."""
    model = model or train(docs)

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, reached = [], 0
        for start, _, end in secret_spans(text, model, margin):
            if start >= reached:
                parts += [text[reached:start], mark]
            reached = max(reached, end)
        return "".join([*parts, text[reached:]])

    def run(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = pa.array(map(clean, batch.column(place).to_pylist()), pa.string())
            yield batch.set_column(place, "text", texts)
    return docs.mapInArrow(run, docs.schema)
