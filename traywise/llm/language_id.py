"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three letters. The weights are
learned with follow-the-regularised-leader (FTRL-proximal) under an elastic-net
penalty, which leaves rare n-grams at exactly 0, and a temperature fitted on texts
that training did not see makes the scores match how often they are right.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
TRAIN_ROWS = 6000
"""Training uses about this many labelled rows, picked by a hash of their key. Document frequencies cover all."""
LANGUAGE_ROWS = 100
"""Of a language that has fewer rows among those, about this many are used, or all if it has no more."""
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 1e-4, 1e-5, 3
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass
class LanguageModel:
    """What a prediction needs: language names, idf and weights of each feature, biases and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def letters_only() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space; the last entry stands for all beyond."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 18)] + [32], np.uint32)


def count_ngrams(text: str, letters: np.ndarray) -> np.ndarray | None:
    """How often each hashed n-gram of letters occurs in a text, or None if it has no letter.

    Letters are lower-cased; whatever stands between words counts as one space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letters[np.minimum(codes, len(letters) - 1)]
    spaces = codes == 32
    if spaces.all():
        return None
    keep = ~spaces
    keep[1:] |= ~spaces[:-1]
    codes = np.concatenate([[np.uint32(32)], codes[keep], [np.uint32(32)]]).astype(np.uint32)
    counts = np.zeros(FEATURES)
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(3):
        mixed = (mixed[: len(codes) - n] + codes[n:]) * MULTIPLIERS[n]
        counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's vector: logarithmic term frequency times idf, of length 1."""
    index = np.flatnonzero(counts)
    value = (1 + np.log(counts[index])) * idf[index]
    return index, value / max(np.sqrt((value**2).sum()), 1e-12)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (features x classes) and biases by FTRL-proximal with an elastic-net penalty."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            index, value = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            w = weights(index)
            score = np.exp((s := value @ w) - s.max())
            error = score / score.sum()
            error[labels[i]] -= 1
            gradient = value[:, None] * error
            grown = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / ALPHA * w
            n[index] = grown
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the scores' softmax most likely for the labels."""
    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(1, keepdims=True)
        return float((np.log(np.exp(s).sum(1)) - s[np.arange(len(s)), labels]).mean())
    return min(np.geomspace(0.05, 20, 200), key=loss) if len(labels) else 1.0


def train(labelled: DataFrame, key: str, text: str, language: str) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a language and a text with letters.

    Document frequencies and the languages come from all rows. About ``TRAIN_ROWS`` vectors at most, picked by
    a hash of ``key``, are fitted, and up to about ``LANGUAGE_ROWS`` more for each language that is rare among
    them, so every language is learned. A tenth of each language's vectors only sets the temperature. Without
    any such row the model knows no language and answers ``und``.
    """
    pick = F.pmod(F.xxhash64(key), F.lit(10**9))
    rows = (labelled.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
            .select(pick.alias("pick"), F.col(language).alias("language"), F.col(text).alias("text")))

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen, languages = letters_only(), np.zeros(FEATURES, np.int64), {}
        for batch in batches:
            for pick_, name, text_ in zip(*batch.columns, strict=True):
                if (counts := count_ngrams(text_.as_py(), letters)) is not None:
                    seen += counts > 0
                    texts, least = languages.get(name.as_py(), (0, 10**9))
                    languages[name.as_py()] = texts + 1, min(least, pick_.as_py())
        found = list(languages.values())
        yield pa.record_batch({"feature": pa.array([*range(FEATURES), *[-1] * len(found)], pa.int64()),
                               "language": pa.array([*[None] * FEATURES, *languages], pa.string()),
                               "texts": pa.array([*seen.tolist(), *(f[0] for f in found)], pa.int64()),
                               "least": pa.array([*[None] * FEATURES, *(f[1] for f in found)], pa.int64())})

    frequency = (rows.mapInArrow(document_frequencies, "feature long, language string, texts long, least long")
                 .groupBy("feature", "language").agg(F.sum("texts").alias("texts"), F.min("least").alias("least"))
                 .toPandas().sort_values(["feature", "language"]))
    known = frequency[frequency["feature"] < 0]
    if known.empty:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    total = known["texts"].sum()
    idf = np.log((1 + total) / (1 + frequency.loc[frequency["feature"] >= 0, "texts"].to_numpy())) + 1
    share = np.minimum(1, np.maximum(TRAIN_ROWS / total, LANGUAGE_ROWS / known["texts"].to_numpy()))
    # The row with the least hash is always picked, however the others fall.
    below = np.maximum(np.ceil(share * 1e9), known["least"].to_numpy() + 1).astype("int64")
    limits = labelled.sparkSession.createDataFrame(list(zip(known["language"], below.tolist(), strict=True)), "language string, below long")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letters_only()
        for batch in batches:
            found = [(k.as_py(), lang.as_py(), *tf_idf(counts, idf)) for k, lang, t in zip(*batch.columns, strict=True)
                     if (counts := count_ngrams(t.as_py(), letters)) is not None]
            yield pa.record_batch({"pick": pa.array([f[0] for f in found], pa.int64()), "language": pa.array([f[1] for f in found], pa.string()),
                                   "at": pa.array([f[2] for f in found], pa.list_(pa.int64())),
                                   "value": pa.array([f[3] for f in found], pa.list_(pa.float64()))})

    sample = (rows.join(F.broadcast(limits), "language").filter("pick < below").select("pick", "language", "text")
              .mapInArrow(vectors, "pick long, language string, at array<long>, value array<double>")
              .toPandas().sort_values(["pick", "language"]).reset_index(drop=True))
    languages = known["language"].tolist()
    labels = sample["language"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    data = list(zip(sample["at"], sample["value"], strict=True))
    held = sample.groupby("language").cumcount().to_numpy() % 10 == 9
    weights, bias = train_ftrl([d for d, h in zip(data, held, strict=True) if not h], labels[~held], len(languages))
    scores = np.array([value @ weights[at] + bias for (at, value), h in zip(data, held, strict=True) if h])
    return LanguageModel(languages, idf, weights, bias, fit_temperature(scores, labels[held]))


def predict(text: Column | str, model: LanguageModel) -> Column:
    """The language of a whole text and its probability: a struct of ``language`` and ``score``.

    Texts that are null or have no letter are ``und`` with score 0, and so are all if the model knows no language.
    """
    @F.arrow_udf("language string, score double")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letters_only()
        for batch in batches:
            names, scores = [], []
            for text_ in batch:
                counts = count_ngrams(text_.as_py(), letters) if text_.is_valid and model.languages else None
                if counts is None:
                    names.append("und")
                    scores.append(0.0)
                    continue
                at, value = tf_idf(counts, model.idf)
                s = (value @ model.weights[at] + model.bias) / model.temperature
                p = np.exp(s - s.max())
                names.append(model.languages[int(p.argmax())])
                scores.append(float(p.max() / p.sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return languages(text)
