"""Secrets in texts: fixed patterns, and a small character network for what they miss.

Three patterns find keys and passwords of known form.  Other strings that look
opaque are candidates: a convolutional network in numpy reads each of them
with the characters before it.  It learns from the corpus's own findings (what
the patterns matched, against strings that are plainly numbers, names or
addresses), half of them without their context, so that a secret need not
follow a telling word.  Scores are calibrated on findings kept out of training,
and the threshold is the highest that still recalls the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.storage import materialise

# Kind, pattern, the group that holds the secret and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Runs of these characters always match whole, so the least length may stand in the pattern.
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
]
OTHER = "other"
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{12,}")
# Parts of letters, digits, or letters and then digits, as in numbers, host names and versions.
PLAIN = re.compile(r"(?:[A-Za-z]*[0-9]*[+/_=.-]+)*[A-Za-z]*[0-9]*")

BEFORE, INSIDE = 24, 40
# There is nothing to learn from fewer findings of a kind.
LEAST = 8
FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("window", pa.string()), ("secret", pa.bool_())])
FINDING_SQL = "array<struct<kind:string,start:long,end:long,score:double,window:string,secret:boolean>>"


def window(text: str, start: int, end: int) -> str:
    """What the network reads: the characters before a candidate and its first ones."""
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:min(end, start + INSIDE)].ljust(INSIDE)


def candidates(text: str) -> list[dict]:
    """All strings of ``text`` that may be secrets, by place.  ``secret`` is true for a match of the
    patterns, false for a plain string and null for one that only the network can judge."""
    found, taken = [], []
    for kind, pattern, group, least in PATTERNS:
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= least:
                found.append({"kind": kind, "start": match.start(), "end": match.end(), "window": window(text, start, end), "secret": True})
                taken.append(match.span())
    for match in OPAQUE.finditer(text):
        if any(c.isdigit() for c in match[0]) and not any(start < match.end() and match.start() < end for start, end in taken):
            found.append({"kind": OTHER, "start": match.start(), "end": match.end(), "window": window(text, *match.span()),
                          "secret": False if PLAIN.fullmatch(match[0]) else None})
    return sorted(found, key=lambda f: f["start"])


def characters(windows: list[str]) -> np.ndarray:
    """Each window as numbers: ASCII characters, letters in lower case, and 127 for all others."""
    codes = np.array([list(w.lower().encode("ascii", "replace").replace(b"?", b"\x7f")[:BEFORE + INSIDE].ljust(BEFORE + INSIDE)) for w in windows], np.uint8)
    return codes.reshape(-1, BEFORE + INSIDE)


class Network:
    """Convolution over characters, the strongest response before and inside the candidate, and a logistic unit."""

    def __init__(self, filters: int = 16, width: int = 5, seed: int = 7):
        random = np.random.default_rng(seed)
        self.width = width
        self.parameters = [random.normal(0, 0.1, (width, 128, filters)), np.zeros(filters), random.normal(0, 0.1, 2 * filters), np.zeros(1)]

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, the pooled responses and where each of them stood."""
        kernel, offset, weights, bias = self.parameters
        places = codes.shape[1] - self.width + 1
        response = sum(kernel[i][codes[:, i:i + places]] for i in range(self.width)) + offset
        parts = [response[:, :BEFORE - self.width + 1], response[:, BEFORE - self.width + 1:]]
        where = np.concatenate([parts[0].argmax(1), parts[1].argmax(1) + BEFORE - self.width + 1], axis=1)
        pooled = np.maximum(np.concatenate([p.max(1) for p in parts], axis=1), 0)
        return pooled @ weights + bias, pooled, where

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0), *(self.respond(codes[i:i + 1024])[0] for i in range(0, len(codes), 1024))])

    def gradients(self, codes: np.ndarray, labels: np.ndarray, weights_of: np.ndarray | float = 1.0) -> list[np.ndarray]:
        kernel, offset, weights, _ = self.parameters
        logits, pooled, where = self.respond(codes)
        error = (1 / (1 + np.exp(-logits)) - labels) * weights_of / len(labels)
        back = error[:, None] * weights * (pooled > 0)
        of_kernel, filters = np.zeros_like(kernel), np.tile(np.arange(len(offset)), 2)
        for i in range(self.width):
            np.add.at(of_kernel[i], (np.take_along_axis(codes, where + i, axis=1), filters[None, :]), back)
        return [of_kernel, back.sum(0).reshape(2, -1).sum(0), error @ pooled, error.sum(keepdims=True)]

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.01, seed: int = 7,
            weights_of: np.ndarray | None = None) -> Network:
        """Adam over shuffled batches; half of the examples borrow the context of another one.  ``weights_of`` says how much each counts."""
        random, step = np.random.default_rng(seed), 0
        weights_of = np.ones(len(labels)) if weights_of is None else weights_of
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parameters]
        for _ in range(epochs):
            mixed, lend = codes.copy(), random.permutation(len(codes))
            swap = random.random(len(codes)) < 0.5
            mixed[swap, :BEFORE] = codes[lend[swap], :BEFORE]
            order = random.permutation(len(codes))
            for start in range(0, len(order), batch):
                some, step = order[start:start + batch], step + 1
                for p, (mean, square), g in zip(self.parameters, moments, self.gradients(mixed[some], labels[some], weights_of[some])):
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self


@dataclass
class Scanner:
    """A trained network, the calibration of its logits and the score from which a candidate counts."""

    network: Network
    slope: float
    shift: float
    threshold: float

    def scores(self, windows: list[str]) -> np.ndarray:
        """How likely each candidate is a secret, from 0 to 1."""
        return self.probabilities(self.network.logits(characters(windows)))

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -50, 50)))


def calibration(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 20) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities: a logistic fit with softened labels."""
    positive = (labels * counts).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (counts.sum() - positive + 2))
    x, fit = np.stack([logits, np.ones_like(logits)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        curve = (x * (p * (1 - p) * counts)[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curve, x.T @ ((p - target) * counts) + 1e-3 * fit)
    return max(float(fit[0]), 1e-3), float(fit[1])


def calibrated(network: Network, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> Scanner:
    """The scanner of a trained network, from the logits of findings kept out of training and how often each occurs."""
    scanner = Scanner(network, *calibration(logits, labels, counts), 0.5)
    secrets = np.flatnonzero(labels > 0)
    secrets = secrets[np.argsort(logits[secrets])]
    up_to = np.cumsum(counts[secrets])
    lowest = secrets[np.searchsorted(up_to, int((1 - recall) * up_to[-1]), side="right")]
    scanner.threshold = max(0.5, float(scanner.probabilities(logits[lowest])))
    return scanner


def train_scanner(windows: list[str], labels: list[bool], recall: float = 0.98) -> Scanner | None:
    """Learn from labelled findings (see ``window``), every fourth of which is kept for calibration.

    The threshold is the highest that recalls the share ``recall`` of the kept
    secrets, and at least one half.  Without ``LEAST`` findings of either kind
    there is nothing to learn, and the result is None.
    """
    labels = np.array(labels, float)
    if min(labels.sum(), (1 - labels).sum()) < LEAST:
        return None
    # Every fourth of each kind, so that both are there to calibrate on.
    kept = np.zeros(len(labels), bool)
    for kind in (0, 1):
        kept[np.flatnonzero(labels == kind)[::4]] = True
    codes = characters(windows)
    network = Network().fit(codes[~kept], labels[~kept])
    return calibrated(network, network.logits(codes[kept]), labels[kept], np.ones(kept.sum()), recall)


# Logits are counted in steps of this size.
STEP = 1 / 1024


def train_scanner_in_tasks(labelled: DataFrame, secrets: int, plain: int, recall: float = 0.98, rounds: int = 15) -> Scanner:
    """As ``train_scanner``, from all rows ``(window, secret, pick)`` of a table of any size.

    In each round every task goes on learning from its own findings, and the
    networks are averaged, each by its number of findings.  Secrets and plain
    strings count the same in all, however many there are of each.
    """
    share = lambda labels: np.where(labels > 0, (secrets + plain) / (2 * secrets), (secrets + plain) / (2 * plain))
    columns = lambda batch: (characters(batch.column(0).to_pylist()), np.array(batch.column(1).to_pylist(), float))
    # Every fourth finding by hash is kept for calibration.
    kept = F.pmod("pick", F.lit(4)) == 0
    network = Network()
    for number in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], network: Network = network, seed: int = number) -> Iterator[pa.RecordBatch]:
            seen = 0
            for batch in batches:
                if batch.num_rows:
                    codes, labels = columns(batch)
                    # A task with few findings goes through them several times, or a round would teach it nothing.
                    network.fit(codes, labels, epochs=min(max(4096 // len(labels), 1), 16), seed=seed, weights_of=share(labels))
                    seen += len(labels)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "parameters": [np.concatenate([p.ravel() for p in network.parameters])]})

        learnt = labelled.filter(~kept).select("window", "secret").mapInArrow(learn, "seen long, parameters array<double>").collect()
        mean = np.average([r.parameters for r in learnt], axis=0, weights=[r.seen for r in learnt])
        ends = np.cumsum([p.size for p in network.parameters])
        network = Network()
        network.parameters = [part.reshape(p.shape) for part, p in zip(np.split(mean, ends[:-1]), network.parameters)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(network.logits(characters(batch.column(0).to_pylist())) / STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], ["step", "secret"])

    counted = (labelled.filter(kept).select("window", "secret").mapInArrow(judge, "step long, secret boolean")
               .groupBy("step", "secret").count().orderBy("step", "secret").collect())
    labels = np.array([r.secret for r in counted], float)
    return calibrated(network, np.array([r.step for r in counted]) * STEP, labels, np.array([r["count"] for r in counted]) * share(labels), recall)


def find_candidates(docs: DataFrame, id: str, text: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [candidates(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(FINDING))], ["key", "found"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).alias("value"))
    return rows.mapInArrow(find, f"key {rows.schema['key'].dataType.simpleString()}, found {FINDING_SQL}")


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", at_once: int = 4000, recall: float = 0.98) -> DataFrame:
    """``(id, findings array<struct<kind, start, end, score>>)`` for every row of ``docs``.

    Places count characters from 0, the end is exclusive.  Matches of the
    patterns (``assign``, ``access``, ``hex``) always stay; ``other`` findings are
    those the network scores at or above its threshold.  It learns from all
    different labelled findings: in one place if there are at most ``at_once`` of
    each kind, else in the tasks that hold them.  Without enough of them there
    are no ``other`` findings and no scores.

    Null and empty texts hold no findings; repeated rows get a row each.
    """
    found = materialise(find_candidates(docs, id, text), "secret_candidates")
    labelled = materialise(found.select(F.explode("found").alias("f")).filter("f.secret IS NOT NULL").select("f.window", "f.secret").distinct()
                           .withColumn("pick", F.xxhash64("window")).repartitionByRange("pick").sortWithinPartitions("pick", "window"), "labelled_findings")
    secrets, plain = labelled.agg(F.count_if("secret"), F.count_if(~F.col("secret"))).first()
    if max(secrets, plain) > at_once and min(secrets, plain) >= LEAST:
        scanner = train_scanner_in_tasks(labelled, secrets, plain, recall)
    else:
        rows = labelled.orderBy("pick", "window").collect() if min(secrets, plain) >= LEAST else []
        scanner = train_scanner([r.window for r in rows], [r.secret for r in rows], recall)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            every = [f for row in found for f in row]
            for f, score in zip(every, scanner.scores([f["window"] for f in every]).tolist() if scanner and every else ()):
                f["score"] = score
            kept = [[f for f in row if f["kind"] != OTHER or (f["score"] or 0) >= (scanner.threshold if scanner else 2)] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.list_(FINDING))], ["key", "found"])

    judged = found.mapInArrow(judge, f"key {found.schema['key'].dataType.simpleString()}, found {FINDING_SQL}")
    return judged.select(F.col("key").alias(id), F.transform("found", lambda f: F.struct(f.kind, f.start, f.end, f.score)).alias("findings"))


def finding_digests(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """``(id, n_assign, n_access, n_hex, base_sha256, spans)``: counts of the patterns' matches, a digest of
    their ``kind:start:end`` and those of all findings, comma-joined."""
    spans = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("findings", lambda f: f.kind != OTHER)
    return found.select(id, *[count(kind) for kind, *_ in PATTERNS], F.sha2(spans(fixed), 256).alias("base_sha256"),
                        spans(F.col("findings")).alias("spans"))
