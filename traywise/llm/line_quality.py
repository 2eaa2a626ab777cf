"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's features are shares of kinds of characters, its
length and its repetition, of itself and of the lines before and after. The field is
trained on documents whose lines take the document's label, and a document's quality
is the mean of its lines' marginal probabilities of being good, weighted by length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traywise.llm.arrow_text import even_batches

TRAIN_ROWS = 6000
"""Training uses about this many labelled documents at most, picked by a hash of their key."""
STEPS, RATE, PENALTY = 300, 0.1, 1e-3
BATCH_CHARS = 1 << 17
"""Texts are scored in batches of about this size, as the features of their bytes take many times as much."""
KINDS = ("letter", "upper", "digit", "space", "stop", "comma", "mark", "bar", "quote", "other")
OWN = len(KINDS) + 5


@dataclass
class LineModel:
    """The field's state weights (features x 2), transitions and biases, and the slope and offset of the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    offset: float


def byte_kinds() -> np.ndarray:
    """For each byte, the number of its kind in ``KINDS``; bytes of characters beyond ASCII count as letters."""
    kind = np.full(256, KINDS.index("other"), np.int64)
    for name, characters in (("stop", ".?"), ("comma", ",;:"), ("mark", "!"), ("bar", "|"), ("quote", "'\"()-")):
        kind[[ord(c) for c in characters]] = KINDS.index(name)
    for name, low, high in (("letter", "a", "z"), ("upper", "A", "Z"), ("digit", "0", "9")):
        kind[ord(low):ord(high) + 1] = KINDS.index(name)
    kind[[9, 10, 11, 12, 13, 32]] = KINDS.index("space")
    kind[128:] = KINDS.index("letter")
    return kind


def line_features(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of the texts, each line's weight in bytes, and how many lines each text has.

    An empty text has one empty line.
    """
    lines = [text.split("\n") for text in texts]
    counts = np.array([len(x) for x in lines])
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = ends - starts
    line_of = np.repeat(np.arange(len(ends)), length + 1)
    shares = np.bincount(line_of * len(KINDS) + kinds[data], minlength=len(ends) * len(KINDS)).reshape(len(ends), -1)
    shares[:, KINDS.index("space")] -= 1
    shares = shares / np.maximum(length, 1)[:, None]
    repeated = np.empty((len(ends), 2))
    at = 0
    for group in lines:
        seen = set()
        for line in group:
            words = line.split()
            repeated[at] = 1 - len(set(words)) / max(len(words), 1), line in seen
            seen.add(line)
            at += 1
    own = np.column_stack([shares, np.log1p(length), length == 0, repeated, shares[:, KINDS.index("space")] * np.log1p(length)])
    first = np.zeros(len(ends), bool)
    first[np.concatenate([[0], np.cumsum(counts)[:-1]])] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[np.roll(first, -1)] = 0, 0
    return np.column_stack([own, before, after]), length + 1.0, counts


def _padded(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay rows out as texts x lines, with a mask of the places that are filled."""
    mask = np.arange(counts.max()) < counts[:, None]
    out = np.zeros((*mask.shape, *values.shape[1:]))
    out[mask] = values
    return out, mask


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def marginals(states: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts x lines x 2 state scores.

    Returns each line's state probabilities and the expected number of each transition in every text.
    """
    texts, lines, _ = states.shape
    forward, backward = np.zeros_like(states), np.zeros_like(states)
    forward[:, 0] = states[:, 0]
    for t in range(1, lines):
        step = _log_sum(forward[:, t - 1, :, None] + transitions, 1) + states[:, t]
        forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
    for t in range(lines - 2, -1, -1):
        step = _log_sum(transitions + (states[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
    total = _log_sum(forward[:, -1], 1)
    # A text's last forward score is carried to the end of its row, so the total is right for every length.
    single = np.exp(np.where(mask[..., None], forward + backward - total[:, None, None], -np.inf))
    pairs = (forward[:, :-1, :, None] + transitions + (states + backward)[:, 1:, None, :] - total[:, None, None, None])
    pairs = np.exp(np.where(mask[:, 1:, None, None], pairs, -np.inf)).sum(1) if lines > 1 else np.zeros((texts, 2, 2))
    return single, pairs


def _by_length(counts: np.ndarray, cells: int = 200_000) -> Iterator[np.ndarray]:
    """Groups of texts with alike numbers of lines, so that little is padded."""
    order, start = np.argsort(counts, kind="stable"), 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and counts[order[stop]] * (stop + 1 - start) <= cells and counts[order[stop]] <= 2 * counts[order[start]] + 8:
            stop += 1
        yield order[start:stop]
        start = stop


def good_share(features: np.ndarray, weight: np.ndarray, counts: np.ndarray, model: LineModel) -> np.ndarray:
    """For each text, the length-weighted mean of its lines' probabilities of being good."""
    states = np.column_stack([np.ones(len(features)), (features - model.mean) / model.scale]) @ model.weights
    starts, share = np.concatenate([[0], np.cumsum(counts)[:-1]]), np.empty(len(counts))
    for group in _by_length(counts):
        rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in group])
        scores, mask = _padded(states[rows], counts[group])
        heavy, _ = _padded(weight[rows], counts[group])
        share[group] = (marginals(scores, mask, model.transitions)[0][..., 1] * heavy).sum(1) / heavy.sum(1)
    return share


def train(labelled: DataFrame, key: str, text: str, label: str) -> LineModel:
    """Learn from documents labelled 1 (good) or 0 (bad); rows with a null label are left out.

    At most about ``TRAIN_ROWS`` documents, picked by a hash of ``key``, are fitted.
    Both labels weigh the same in the field; the document score is then fitted to the
    labels as they are. Without any labelled document, every text scores 0.5.
    """
    rows = labelled.filter(F.col(label).isNotNull())
    total = rows.count()
    pick = F.pmod(F.xxhash64(key), F.lit(10**9))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = byte_kinds()
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            if texts:
                values, weight, counts = line_features(texts, kinds)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                yield pa.record_batch({"pick": batch.column(0), "label": batch.column(1), "lines": counts, "weight": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(weight)), "features": pa.ListArray.from_arrays(
                    pa.array(offsets * values.shape[1], pa.int32()), pa.array(values.ravel()))})

    sample = (rows.select(pick.alias("pick"), F.col(label).cast("int").alias("label"), text)
              .filter(F.col("pick") < min(1.0, TRAIN_ROWS / max(total, 1)) * 1e9)
              .mapInArrow(features, "pick long, label int, lines long, weight array<double>, features array<double>")
              .toPandas().sort_values(["pick", "label"]).reset_index(drop=True))
    if sample.empty:
        size = 3 * OWN
        return LineModel(np.zeros(size), np.ones(size), np.zeros((size + 1, 2)), np.zeros((2, 2)), 0.0, 0.0)
    counts, y = sample["lines"].to_numpy(), sample["label"].to_numpy()
    x, weight = np.concatenate(list(sample["features"])).reshape(counts.sum(), -1), np.concatenate(list(sample["weight"]))
    return fit_field(x, weight, counts, y)


def fit_field(x: np.ndarray, weight: np.ndarray, counts: np.ndarray, y: np.ndarray) -> LineModel:
    """Fit the field by Adam on the penalised likelihood of the lines' labels, then the document score by Newton steps."""
    mean, scale = x.mean(0), x.std(0) + 1e-6
    model = LineModel(mean, scale, np.zeros((x.shape[1] + 1, 2)), np.zeros((2, 2)), 1.0, 0.0)
    design = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    balance = np.where(y == 1, 0.5 / max((y == 1).mean(), 1e-9), 0.5 / max((y == 0).mean(), 1e-9)) / len(y)
    starts, groups = np.concatenate([[0], np.cumsum(counts)[:-1]]), []
    for group in _by_length(counts):
        rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in group])
        groups.append((group, rows, _padded(np.ones(len(rows)), counts[group])[1]))
    parameters = [model.weights, model.transitions]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    for step in range(1, STEPS + 1):
        gradients = [PENALTY * p for p in parameters]
        for group, rows, mask in groups:
            scores = np.zeros((*mask.shape, 2))
            scores[mask] = design[rows] @ model.weights
            single, pairs = marginals(scores, mask, model.transitions)
            # Longer texts have more lines of one label, so every text weighs the same.
            each = balance[group] / counts[group]
            wanted = np.eye(2)[y[group]]
            gradients[0] += design[rows].T @ ((single - wanted[:, None]) * each[:, None, None])[mask]
            seen = (counts[group] - 1)[:, None, None] * wanted[:, :, None] * wanted[:, None, :]
            gradients[1] += ((pairs - seen) * each[:, None, None]).sum(0)
        for p, g, m in zip(parameters, gradients, moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g**2 - m[1])
            p -= RATE * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    share = good_share(x, weight, counts, model)
    inputs, beta = np.column_stack([share - 0.5, np.ones(len(share))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ beta))
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        beta -= np.linalg.solve(hessian, inputs.T @ (p - y) + 1e-2 * beta)
    model.slope, model.offset = float(beta[0]), float(beta[1])
    return model


def quality(text: Column | str, model: LineModel) -> Column:
    """The probability that a whole text is good, from 0 to 1. A null text counts as empty."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = byte_kinds()
        for batch in batches:
            found = np.empty(len(batch))
            for rows, texts in even_batches(batch.fill_null(""), lambda t: iter([t]), BATCH_CHARS):
                share = good_share(*line_features(texts, kinds), model)
                found[rows] = 1 / (1 + np.exp(-(model.slope * (share - 0.5) + model.offset)))
            yield pa.array(found)

    return scores(text)
