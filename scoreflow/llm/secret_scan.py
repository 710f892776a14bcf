"""Find secrets in texts: fixed patterns, and a character network for what they miss.

The patterns give the base findings.  Every other long run of key-like characters is a candidate.
A small convolutional network in numpy reads the candidate with the characters around it and adds
those that look like secrets.  It learns from findings that the patterns label: candidates that
they confirm against those that they leave.  Half of the confirmed ones are shown without their
surroundings, so a bare key is recognised too.  A long candidate is read in overlapping windows, and the
highest score counts.  The threshold is the highest one that still finds
``RECALL`` of the confirmed candidates kept apart for calibration.

All windows of all candidates are learned from.  They are dealt out to tasks of about ``PART`` windows.
In each round every task goes on from the same network over all its windows, and the results are averaged.

Defined results: null and empty texts have no spans.  Spans count code points, end exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
AROUND, INSIDE = 24, 48
WIDTH = AROUND * 2 + INSIDE
RECALL = 0.98
ROUNDS = 12
PART = 20_000
STEP = 128  # windows between two changes of the network

Span = tuple[int, int, int]  # start, end, place of its kind in KINDS


def base_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Findings of the fixed patterns in order, and all key-like runs."""
    lower = text.lower()
    found = []
    if any(k in lower for k in KEYWORDS):
        found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [m.span() for m in RUN.finditer(text)]
    # Keys and hexadecimal strings of the required length lie within such runs.
    for start, end in runs:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text, start, end)]
        found += [(*m.span(), 2) for m in HEX.finditer(text, start, end)]
    return sorted(found, key=lambda s: (s[0], s[2])), runs


def passage(text: str, start: int, end: int) -> str:
    """A whole candidate between its surroundings, at least ``WIDTH`` characters."""
    return text[max(0, start - AROUND) : start].rjust(AROUND, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end : end + AROUND].ljust(AROUND, "\0")


def windows_of(passage: str) -> list[str]:
    """Overlapping windows of ``WIDTH`` characters over all of a passage."""
    last = len(passage) - WIDTH
    return [passage[at : at + WIDTH] for at in (*range(0, last, INSIDE // 2), last)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per document: counts and spans of the base findings, and its candidates.

    ``candidates`` holds "start:end:confirmed:passage" for each key-like run.  Of a confirmed one, the
    passage is the window at its first finding.
    """

    def look(text: str | None) -> tuple:
        text = text or ""
        found, runs = base_spans(text)
        candidates = []
        for start, end in runs:
            hit = next((s for s, e, _ in found if s < end and start < e), None)
            around = passage(text, start, end)
            if hit is not None:
                at = min(max(hit - start, 0), len(around) - WIDTH)
                around = around[at : at + WIDTH]
            candidates.append(f"{start}:{end}:{int(hit is not None)}:{around}")
        return (*(sum(k == kind for _, _, k in found) for kind in range(3)), joined(found), candidates)

    names = ["n_assign", "n_access", "n_hex", "base", "candidates"]

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, candidates array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([look(t) for t in texts], columns=names)

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def encode(windows: list[str]) -> np.ndarray:
    """Characters as numbers: ASCII as it is, everything else as 127."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(windows), -1)
    return np.minimum(codes, 127).astype(np.int64)


@dataclass
class CharNetwork:
    """Character vectors, one convolution, the strongest response of each filter, a logistic unit."""

    vectors: np.ndarray  # 128 x size
    filters: np.ndarray  # (span * size) x filters
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    threshold: float = 0.5

    @classmethod
    def fresh(cls, seed: int = 0, size: int = 8, span: int = 5, filters: int = 24) -> CharNetwork:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.3, (128, size)), r.normal(0, 0.2, (span * size, filters)), np.zeros(filters), r.normal(0, 0.2, filters), np.zeros(1))

    def forward(self, codes: np.ndarray) -> tuple:
        """Where each filter responds most, how strongly, and the score."""
        size = self.vectors.shape[1]
        span = len(self.filters) // size
        places = codes.shape[1] - span + 1
        response = self.shift
        for k in range(span):  # what each character adds at place k of the filters
            response = response + (self.vectors @ self.filters[k * size : (k + 1) * size])[codes[:, k : k + places]]
        top = response.argmax(axis=1)
        strongest = np.maximum(np.take_along_axis(response, top[:, None], 1)[:, 0], 0)
        return top, strongest, 1 / (1 + np.exp(-np.clip(strongest @ self.weights + self.bias, -30, 30)))

    def scores(self, windows: list[str]) -> np.ndarray:
        parts = [self.forward(encode(windows[i : i + 512]))[-1] for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def highest(self, passages: list[str]) -> np.ndarray:
        """The highest score of each passage over its windows."""
        if not passages:
            return np.empty(0)
        windows = [windows_of(p) for p in passages]
        n = np.array([len(w) for w in windows])
        return np.maximum.reduceat(self.scores([w for own in windows for w in own]), np.cumsum(n) - n)

    def gradients(self, codes: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        top, strongest, p = self.forward(codes)
        error = (p - label) / len(label)
        flow = error[:, None] * self.weights * (strongest > 0)
        size = self.vectors.shape[1]
        # The characters below each filter at its strongest place: rows x filters x span.
        picked = codes[np.arange(len(codes))[:, None, None], top[:, :, None] + np.arange(len(self.filters) // size)]
        at = self.vectors[picked].reshape(*top.shape, -1)
        to_patch = (flow[:, :, None] * self.filters.T).reshape(-1, size)
        vectors = np.stack([np.bincount(picked.reshape(-1), column, len(self.vectors)) for column in to_patch.T], axis=1)
        return [vectors, np.einsum("nf,nfd->df", flow, at), flow.sum(0), strongest.T @ error, error.sum(keepdims=True)]


class Training:
    """A network with the running means of its gradients and of their squares (Adam)."""

    def __init__(self, seed: int = 0):
        net = CharNetwork.fresh(seed)
        self.parameters = [net.vectors, net.filters, net.shift, net.weights, net.bias]
        self.mean, self.square = ([np.zeros_like(p) for p in self.parameters] for _ in range(2))
        self.steps = 0

    def network(self) -> CharNetwork:
        return CharNetwork(*self.parameters)

    def read(self, windows: list[str], confirmed: np.ndarray, times: tuple[int, int], seed: int) -> None:
        """Go over all windows in random order, ``times`` as often over those that are not and are confirmed."""
        draw, net = np.random.default_rng(seed), self.network()
        order = draw.permutation(np.concatenate([np.repeat(np.flatnonzero(confirmed == k), times[k]) for k in (0, 1)]))
        for some in np.array_split(order, -(-len(order) // STEP)) if len(order) else []:
            codes = encode([windows[i] for i in some])
            bare = draw.random(len(some)) < 0.5
            codes[bare, :AROUND] = codes[bare, AROUND + INSIDE :] = 0
            self.steps += 1
            for p, mean, square, g in zip(self.parameters, self.mean, self.square, net.gradients(codes, confirmed[some])):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p -= 0.01 * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)

    def values(self) -> np.ndarray:
        return np.concatenate([a.reshape(-1) for a in (*self.parameters, *self.mean, *self.square)])

    def replace(self, values: np.ndarray, steps: int) -> None:
        arrays = [*self.parameters, *self.mean, *self.square]
        for a, new in zip(arrays, np.split(values, np.cumsum([a.size for a in arrays])[:-1])):
            a[...] = new.reshape(a.shape)
        self.steps = steps


def alike(others: int, confirmed: int) -> tuple[int, int]:
    """How often to show each kind so that both weigh about the same."""
    most = max(others, confirmed)
    return round(most / others), round(most / confirmed)


def fit(windows: list[str], confirmed: np.ndarray, seed: int = 0, epochs: int = ROUNDS) -> CharNetwork | None:
    """Learn from windows at hand and set the threshold on every fifth; None without both kinds."""
    confirmed = np.asarray(confirmed, float)
    held = np.arange(len(windows)) % 5 == 0
    if len(set(confirmed[held])) < 2 or len(set(confirmed[~held])) < 2:
        return None
    known, labels = [w for w, h in zip(windows, held) if not h], confirmed[~held]
    training, times = Training(seed), alike(int((labels == 0).sum()), int(labels.sum()))
    for number in range(epochs):
        training.read(known, labels, times, number)
    net = training.network()
    right = net.scores([w for w, h, c in zip(windows, held, confirmed) if h and c])
    net.threshold = float(np.quantile(right, 1 - RECALL, method="lower"))
    return net


def examples(scanned: DataFrame) -> DataFrame:
    """All windows of all candidates: window, confirmed, held (kept apart for calibration)."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["window", "confirmed", "held"], []
        for frame in frames:
            for candidate in (c for own in frame["candidates"] for c in own):
                _, _, confirmed, around = candidate.split(":", 3)
                held = zlib.crc32(around.encode("utf-8", "surrogatepass")) % 5 == 0
                for window in windows_of(around):
                    rows.append((window, confirmed == "1", held))
                    if len(rows) == 5_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    return scanned.select("candidates").mapInPandas(cut, "window string, confirmed boolean, held boolean")


def train(scanned: DataFrame) -> CharNetwork | None:
    """Learn from all candidates of the documents in ``scanned``; None without both kinds."""
    windows = examples(scanned)
    n = {(r.held, r.confirmed): r["count"] for r in windows.groupBy("held", "confirmed").count().collect()}
    if len(n) < 4:
        return None
    times, training = alike(n[False, False], n[False, True]), Training()
    # Sorted, so that reruns read them in the same order.
    dealt = windows.repartition(1 + sum(n.values()) // PART).sortWithinPartitions("window", "confirmed").persist()
    try:
        for number in range(ROUNDS):
            _next_round(dealt.where("not held"), training, times, number)
        net = training.network()
        net.threshold = _threshold(dealt.where("held and confirmed"), net)
    finally:
        dealt.unpersist()
    return net


def _next_round(known: DataFrame, training: Training, times: tuple[int, int], number: int) -> None:
    """Replace the training's state by the average of what all tasks make of it, by their windows."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat(list(frames) or [pd.DataFrame({"window": [], "confirmed": []})])
        training.read(own["window"].tolist(), own["confirmed"].to_numpy(float), times, number)
        yield pd.DataFrame({"n": [len(own)], "steps": [training.steps], "state": [training.values().tobytes()]})

    parts = known.select("window", "confirmed").mapInPandas(run, "n long, steps long, state binary").where("n > 0").toPandas()
    states = np.stack([np.frombuffer(state) for state in parts["state"]])
    training.replace(np.average(states, axis=0, weights=parts["n"]), int(parts["steps"].max()))


def _threshold(right: DataFrame, net: CharNetwork) -> float:
    """The score that ``RECALL`` of the windows reach, rounded down to four decimals."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"score": np.floor(net.scores(frame["window"].tolist()) * 10_000).astype(int)})

    counts = right.select("window").mapInPandas(run, "score int").groupBy("score").count().toPandas().sort_values("score")
    below = int((counts["count"].sum() - 1) * (1 - RECALL))
    return float(counts["score"][counts["count"].cumsum() > below].iloc[0]) / 10_000


def add_model_spans(scanned: DataFrame, network: CharNetwork | None) -> DataFrame:
    """``scanned`` with ``spans``: the base findings and what the network adds, in order."""
    shared = scanned.sparkSession.sparkContext.broadcast(network)

    def merge(base: str, more: list[str]) -> str:
        spans = [(int(s), int(e), KINDS.index(k)) for k, s, e in (x.split(":") for x in base.split(",") if x)]
        spans += [(int(s), int(e), 3) for s, e, *_ in (c.split(":", 3) for c in more)]
        return joined(sorted(spans, key=lambda s: (s[0], s[2])))

    @F.pandas_udf("string")
    def spans(base: pd.Series, candidates: pd.Series) -> pd.Series:
        net = shared.value
        if net is None:
            return base
        open_ones = [[c for c in own if c.split(":", 3)[2] == "0"] for own in candidates]
        score = iter(net.highest([c.split(":", 3)[3] for own in open_ones for c in own]))
        return pd.Series([merge(b, [c for c in own if next(score) >= net.threshold]) for b, own in zip(base, open_ones)], dtype=object)

    return scanned.withColumn("spans", spans("base", "candidates"))
