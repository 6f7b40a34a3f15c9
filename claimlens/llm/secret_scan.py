"""Scan for secrets: fixed patterns, and a character network for what they miss.

Every run of at least 12 characters that keys are written in is a candidate.
Patterns settle the plain cases. All other candidates are judged together with
the text around them by a small convolutional network over characters, which
learns from labelled findings. Its scores are calibrated on findings that
it has not seen, and each shape of candidate gets the highest threshold that
still finds the asked share of its secrets. Shapes without labelled secrets are
never reported.

NULL and empty texts hold no secrets. Positions count characters, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import written

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")

# A context holds this many characters before a candidate and from its start on.
BEFORE, FROM_START = 24, 40
CONTEXT = BEFORE + FROM_START

MIN_RECALL = 0.98
#: Findings that one task learns from at a time.
PART_FINDINGS = 32_768
#: Parts are averaged in so many groups before they reach the driver.
GROUPS = 16
#: Raw scores are counted in steps of this size, and up to this many steps from 0.
SCORE_STEP, SCORE_STEPS = 1 / 256, 1 << 15

FILTERS, WIDTH = 24, 5
EPOCHS, STEP, DECAY = 8, 0.01, 1e-4
SCORED_AT_ONCE = 2048

Span = tuple[int, int, int]

_IN_KEYS = np.zeros(128, dtype=bool)
_IN_KEYS[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-", np.uint8)] = True
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")


def pattern_spans(text: str, candidates: list[tuple[int, int]]) -> list[Span]:
    """``(start, kind, end)`` of what the patterns find; each find holds one of the candidates."""
    spans = []
    if candidates and any(name in lowered for lowered in (text.lower(),) for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    for start, end in candidates:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text, start, end)]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    return sorted(spans)


def shape(candidate: str) -> int:
    """0: letters only, 1: digits only, 2: both; signs count as neither."""
    return 2 if _DIGIT.search(candidate) and _LETTER.search(candidate) else int(not _LETTER.search(candidate))


def contexts(text: str, start: int, end: int) -> list[str]:
    """The text around a candidate; a long one is cut in pieces that each have a context."""
    out = []
    for at in range(start, end, FROM_START):
        before = text[max(at - BEFORE, 0) : at]
        out.append(before.rjust(BEFORE, "\0") + text[at : at + FROM_START].ljust(FROM_START, "\0"))
    return out


def _unsettled(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the patterns, and the candidates that none of them touches."""
    candidates = [m.span() for m in CANDIDATE.finditer(text)]
    spans = pattern_spans(text, candidates)
    if spans:
        candidates = [(a, b) for a, b in candidates if all(end <= a or b <= start for start, _, end in spans)]
    return spans, candidates


def findings_by_patterns(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Label the candidates of all texts by whether a pattern finds them.

    Returns ``context`` (see :func:`contexts`), ``shape`` and ``secret``, the
    form in which :func:`train` takes findings labelled by people, too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                free = set(_unsettled(text)[1])
                for m in CANDIDATE.finditer(text):
                    rows += [(c, shape(m[0]), m.span() not in free) for c in contexts(text, *m.span())[:1]]
            columns = list(zip(*rows)) or [(), (), ()]
            types = pa.string(), pa.int32(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["context", "shape", "secret"])

    return docs.select(F.col(text_column).alias("text")).mapInArrow(run, "context string, shape int, secret boolean")


@dataclass(frozen=True)
class Scanner:
    """A trained network with the calibration and thresholds of its scores."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float
    thresholds: tuple[float, ...]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of each context to hold a secret."""
        raw = [
            _pooled(_codes(texts[i : i + SCORED_AT_ONCE]), self.filters, self.bias)[0] @ self.weights
            for i in range(0, len(texts), SCORED_AT_ONCE)
        ]
        return _logistic(self.slope * np.concatenate(raw) + self.shift) if raw else np.zeros(0)


def _codes(texts: list[str]) -> np.ndarray:
    """Contexts as numbers below 256: ASCII characters, other ones as 1, and 128 more inside the candidate."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(-1, CONTEXT)
    codes = np.where(codes < 128, codes, 1).astype(np.intp)
    codes[:, BEFORE:] += 128 * np.logical_and.accumulate(_IN_KEYS[codes[:, BEFORE:]], axis=1)
    return codes


def _pooled(codes: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest answer of each filter over all positions, at least 0, and where it is."""
    places = CONTEXT - WIDTH + 1
    answers = filters[0].take(codes[:, :places], axis=0)
    for k in range(1, WIDTH):
        answers += filters[k].take(codes[:, k : k + places], axis=0)
    best = answers.argmax(axis=1)
    return np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + bias, 0), best


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(findings: DataFrame, min_recall: float = MIN_RECALL) -> Scanner | None:
    """Learn from labelled findings: ``context``, ``shape`` and ``secret``.

    Equal contexts count once, as a secret if any of them is one. All others
    count: tasks learn from a part of the findings each, and what they learnt is
    averaged after every pass. A quarter of the findings, chosen by content,
    calibrates the scores and sets the thresholds instead. Only weights and
    counts of scores reach the driver. Without both labels there is nothing to
    learn, and the result is None.
    """
    distinct = written(findings.groupBy("context").agg(F.max("shape").alias("shape"), F.max("secret").alias("secret")), "findings")
    content, n_parts = F.crc32("context"), distinct.count() // PART_FINDINGS + 1
    in_parts = distinct.withColumns({"held_out": content % 4 == 0, "part": F.floor(content / 4) % n_parts})
    # A file for about each part, so that as many tasks learn.
    parts = written(_packed(in_parts.repartition(2 * n_parts, "held_out", "part")), "finding-parts")
    sizes = {row["held_out"]: (row["secrets"], row["n"]) for row in parts.groupBy("held_out").agg(F.sum("secrets").alias("secrets"), F.sum("n").alias("n")).collect()}
    secrets, n = (sum(size) for size in zip(*sizes.values())) if sizes else (0, 0)
    if not 0 < secrets < n:
        return None
    learnt_from = held_out = parts
    if len(sizes) == 2 and all(0 < some < of for some, of in sizes.values()):
        learnt_from, held_out = parts.where(~F.col("held_out")), parts.where("held_out")
        secrets, n = sizes[False]
    filters, bias, weights = _fit(learnt_from, secrets / n)
    counts = _score_counts(held_out, filters, bias, weights)
    step, secret, shapes, count = (counts[name].to_numpy() for name in ("step", "secret", "shape", "count"))
    slope, shift = _calibrate((step + 0.5) * SCORE_STEP, secret.astype(float), count.astype(float))
    scores = np.minimum(*(_logistic(slope * (step + edge) * SCORE_STEP + shift) for edge in (0, 1)))
    thresholds = []
    for kind in range(3):
        of_kind = np.flatnonzero((secret == 1) & (shapes == kind))
        of_kind = of_kind[np.argsort(scores[of_kind])]
        reached = np.cumsum(count[of_kind])
        missed = int((1 - min_recall) * reached[-1]) if len(reached) else 0
        thresholds.append(float(scores[of_kind[np.searchsorted(reached, missed, "right")]]) if len(reached) else 2.0)
    return Scanner(filters, bias, weights, slope, shift, tuple(thresholds))


def _packed(findings: DataFrame) -> DataFrame:
    """One row for each part, with the codes, labels and shapes of its findings in the order of their contexts."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("context")
        secret = table["secret"].to_numpy()
        values = _codes(table["context"].to_pylist()), secret, table["shape"].to_numpy()
        row = [table["held_out"][0].as_py(), len(table), int(secret.sum()), table["part"][0].as_py(), *(v.astype(np.uint8).tobytes() for v in values)]
        return pa.table([[value] for value in row], schema=pa.schema(list(zip(names, types))))

    names = ["held_out", "n", "secrets", "part", "codes", "secret", "shape"]
    types = [pa.bool_(), *[pa.int64()] * 3, *[pa.binary()] * 3]
    schema = "held_out boolean, n bigint, secrets bigint, part bigint, codes binary, secret binary, shape binary"
    return findings.groupBy("held_out", "part").applyInArrow(pack, schema)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, codes, labels and shapes of each part."""
    for batch in batches:
        for i in range(len(batch)):
            codes, secret, shapes = (np.frombuffer(batch[name][i].as_buffer(), np.uint8) for name in ("codes", "secret", "shape"))
            yield batch["part"][i].as_py(), codes.reshape(-1, CONTEXT).astype(np.intp), secret, shapes


def _score_counts(parts: DataFrame, filters: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> pa.Table:
    """How many findings of each label and shape have each raw score, in steps of ``SCORE_STEP``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, secret, shapes in _unpacked(batches):
            raw = np.concatenate([_pooled(codes[i : i + SCORED_AT_ONCE], filters, bias)[0] @ weights for i in range(0, len(codes), SCORED_AT_ONCE)])
            steps = np.clip(np.floor(raw / SCORE_STEP), -SCORE_STEPS, SCORE_STEPS).astype(np.int64)
            rows, counts = np.unique(np.stack([steps, secret, shapes], 1), axis=0, return_counts=True)
            yield pa.record_batch([*(pa.array(column) for column in rows.T), pa.array(counts)], names=["step", "secret", "shape", "count"])

    found = parts.mapInArrow(run, "step bigint, secret bigint, shape bigint, count bigint")
    return found.groupBy("step", "secret", "shape").agg(F.sum("count").alias("count")).orderBy("step", "secret", "shape").toArrow()


def _fit(parts: DataFrame, secret_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train filters and weights by Adam on the logistic loss; both labels weigh the same.

    In each pass every part goes on from the same state, and their new states
    are averaged by size.
    """
    rng = np.random.default_rng(7)
    start = rng.normal(0, 0.1, WIDTH * 256 * FILTERS), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS + 1)
    state = np.zeros((3, sum(map(len, start))), np.float32)  # parameters, and the mean and spread of their slopes
    state[0] = np.concatenate(start)

    def average(table: pa.Table) -> pa.Table:
        total, n = 0.0, sum(table["n"].to_pylist())
        for size, values in zip(table["n"].to_pylist(), table["state"]):
            total = total + np.frombuffer(values.as_buffer(), np.float32) * (size / n)
        return pa.table({"set": table["set"][:1], "n": [n], "state": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for epoch in range(EPOCHS):

        def run(batches: Iterator[pa.RecordBatch], epoch: int = epoch, state: np.ndarray = state) -> Iterator[pa.RecordBatch]:
            for part, codes, secret, _ in _unpacked(batches):
                learnt = _pass(codes, secret.astype(float), secret_share, state, epoch, part)
                yield pa.record_batch([pa.array([part % GROUPS]), pa.array([len(codes)]), pa.array([learnt.tobytes()], pa.binary())], names=["set", "n", "state"])

        schema = "set bigint, n bigint, state binary"
        groups = parts.mapInArrow(run, schema).groupBy("set").applyInArrow(average, schema).toArrow().sort_by("set")
        state = np.frombuffer(average(groups)["state"][0].as_buffer(), np.float32).reshape(state.shape)
    filters, bias, weights = _parameters(state[0])
    return filters, bias, weights[:-1]


def _parameters(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filters, their bias, and the weights with the final bias, as views of one array."""
    size = WIDTH * 256 * FILTERS
    return flat[:size].reshape(WIDTH, 256, FILTERS), flat[size : size + FILTERS], flat[size + FILTERS :]


def _pass(codes: np.ndarray, secret: np.ndarray, secret_share: float, state: np.ndarray, epoch: int, part: int) -> np.ndarray:
    """Go once over the findings of a part; each batch has its share of both labels."""
    rng = np.random.default_rng([7, epoch, part])
    p, mean, spread = state = state.copy()
    filters, bias, weights = _parameters(p)
    weight = np.where(secret == 1, 0.5 / secret_share, 0.5 / (1 - secret_share))
    steps = max(1, len(codes) // 128)
    batches = zip(*(np.array_split(rng.permutation(np.flatnonzero(secret == label)), steps) for label in (0, 1)))
    for step, rows in enumerate(map(np.concatenate, batches), epoch * steps + 1):
        of_rows = codes[rows]
        pooled, best = _pooled(of_rows, filters, bias)
        error = weight[rows] * (_logistic(pooled @ weights[:-1] + weights[-1]) - secret[rows]) / len(rows)
        back = error[:, None] * weights[:-1] * (pooled > 0)
        slope = np.zeros_like(p)
        of_filters, of_bias, of_weights = _parameters(slope)
        of_bias[:], of_weights[:] = back.sum(axis=0), np.append(pooled.T @ error, error.sum())
        _add_slopes(of_filters, of_rows, best, back)
        slope += DECAY * p
        mean += 0.1 * (slope - mean)
        spread += 0.001 * (slope * slope - spread)
        p -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return state


def _add_slopes(of_filters: np.ndarray, codes: np.ndarray, best: np.ndarray, back: np.ndarray) -> None:
    """Add each finding's slopes ``back`` to the filter entries that its characters from ``best`` on chose.

    The entries of one finding all differ, so plain additions, one finding after
    the other, give what ``np.add.at`` gives in much less time.
    """
    k, filters = np.arange(WIDTH)[:, None], np.arange(FILTERS)
    seen = codes[np.arange(len(codes))[:, None, None], best[:, None] + k]
    entries, flat = np.ravel_multi_index((k, seen, filters), of_filters.shape), of_filters.reshape(-1)
    for chosen, slopes in zip(entries, back):
        flat[chosen] += slopes


def _calibrate(raw: np.ndarray, secret: np.ndarray, stands_for: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities, by Newton steps on the weighted loss.

    Labels are drawn in a little, so that cleanly split scores keep a finite slope.
    """
    target = 0.001 + 0.998 * secret
    x = np.stack([raw, np.ones_like(raw)], axis=1)
    # Standard scores keep the steps well scaled.
    middle, width = raw.mean(), raw.std() or 1.0
    x[:, 0] = (raw - middle) / width
    total = stands_for.sum()
    beta = np.zeros(2)

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float((stands_for * (np.logaddexp(0, z) - target * z)).sum() / total + 1e-6 * b @ b)

    for _ in range(50):
        p = _logistic(x @ beta)
        slope = x.T @ (stands_for * (p - target)) / total + 2e-6 * beta
        bend = (x * (stands_for * p * (1 - p))[:, None]).T @ x / total + 2e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / width), float(beta[1] - beta[0] * middle / width)


def find_secrets(docs: DataFrame, scanner: Scanner | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of each text as ``spans``: kind, start and end, ordered by start, then as in ``KINDS``.

    Pattern finds always stay. A candidate outside them is added as
    ``learned`` if any piece of it scores at least its shape's threshold.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[Span]] = []
            waiting: list[tuple[int, int, int, float]] = []
            around: list[str] = []
            owner: list[int] = []

            def judge() -> None:
                best = np.zeros(len(waiting))
                np.maximum.at(best, owner, scanner.score(around))
                for (row, start, end, threshold), score in zip(waiting, best):
                    if score >= threshold:
                        found[row].append((start, 3, end))
                for held in (waiting, around, owner):
                    held.clear()

            for row, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                spans, candidates = _unsettled(text)
                found.append(spans)
                for start, end in candidates if scanner else ():
                    threshold = scanner.thresholds[shape(text[start:end])]
                    if threshold <= 1:
                        pieces = contexts(text, start, end)
                        around += pieces
                        owner += [len(waiting)] * len(pieces)
                        waiting.append((row, start, end, threshold))
                    if len(around) >= 8 * SCORED_AT_ONCE:
                        judge()
            if waiting:
                judge()
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, span_type)], ["id", "spans"])

    columns = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, spans array<struct<kind: string, start: int, end: int>>"
    return columns.mapInArrow(run, schema).withColumnRenamed("id", id_column)
