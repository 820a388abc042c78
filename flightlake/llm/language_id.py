"""Identify the language of texts from averaged embeddings of hashed subwords.

A text is the average of the embeddings of all its byte 3-grams and 4-grams; a linear softmax over
that average gives the languages. Embeddings and weights are trained together by
stochastic gradient descent on short stretches of labelled texts. A temperature fitted on
texts kept aside makes the scores honest, and a text is rejected if its score
is lower than nearly all correct scores were there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from flightlake.llm.batches import add_columns

UNDETERMINED = "und"
_SIZES = (3, 4)


def subwords(data: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The bucket of the n-gram that starts at each byte, for each size."""
    at = np.zeros(len(data) + 4, np.uint32)
    at[: len(data)] = data
    n = len(data)
    three = at[:n] | at[1 : n + 1] << 8 | at[2 : n + 2] << 16
    four = three | at[3 : n + 3] << 24
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    return [(three * np.uint32(2654435761)) >> shift, ((four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)) >> shift]


def _lowered(text: str) -> bytes:
    return f" {text.lower()} ".encode()


@dataclass
class Model:
    """``table`` holds, for each bucket, what its subwords add to each language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Logits of whole texts; short ones are read together, long ones in stretches."""
        out = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        data = [_lowered(text) for text in texts]
        stretch, owners, size = [], [], 0
        for i, text in enumerate(data):
            for at in range(0, max(1, len(text) - 3), 1 << 20):
                stretch.append(text[at : at + (1 << 20) + 3])
                owners.append(i)
                size += len(stretch[-1])
                if size > 1 << 20:
                    self._add(stretch, owners, out, counts)
                    stretch, owners, size = [], [], 0
        if stretch:
            self._add(stretch, owners, out, counts)
        return (out / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature

    def _add(self, stretch: list[bytes], owners: list[int], out: np.ndarray, counts: np.ndarray) -> None:
        lengths = np.array([max(1, len(part) - 3) for part in stretch])
        joined = np.frombuffer(b"".join(part.ljust(4) for part in stretch), np.uint8)
        begins = np.cumsum([0, *(max(4, len(part)) for part in stretch[:-1])])
        edges = np.stack([begins, begins + lengths], 1).ravel()
        both = sum(self.table[buckets] for buckets in subwords(joined, len(self.table)))
        sums = np.add.reduceat(np.concatenate([both, np.zeros_like(both[:1])]), edges)[::2]
        np.add.at(out, owners, sums)
        np.add.at(counts, owners, len(_SIZES) * lengths)

    def scores(self, texts: list[str]) -> np.ndarray:
        logits = self.logits(texts)
        scores = np.exp(logits - logits.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(
    texts: list[str],
    labels: list[str],
    *,
    buckets: int = 1 << 15,
    size: int = 12,
    stretches: int = 12_000,
    epochs: int = 5,
    rate: float = 2.0,
    rejected_share: float = 0.0005,
    seed: int = 5,
) -> Model:
    """Train on about ``stretches`` stretches of 4 to 400 characters, as many from each text; a fifth of the texts calibrate.

    ``rejected_share`` is the share of rightly recognised calibration stretches that the
    rejection threshold may cost.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    number = {language: i for i, language in enumerate(languages)}
    samples, truth, aside = [], [], []
    for i, (text, label) in enumerate(zip(texts, labels, strict=True)):
        for _ in range(-(-stretches // len(texts))):
            length = int(np.exp(random.uniform(np.log(4), np.log(400))))
            at = int(random.integers(0, max(1, len(text) - length)))
            samples.append(text[at : at + length])
            truth.append(number[label])
            aside.append(i % 5 == 0)
    truth, aside = np.array(truth), np.array(aside)
    grams = [np.concatenate(subwords(np.frombuffer(_lowered(s), np.uint8), buckets)) for s in samples]

    vectors = random.uniform(-1 / size, 1 / size, (buckets, size))
    weights, bias = np.zeros((size, len(languages))), np.zeros(len(languages))
    learn = np.flatnonzero(~aside)
    steps = max(1, epochs * (len(learn) // 32 + 1))
    step = 0
    for _ in range(epochs):
        random.shuffle(learn)
        for at in range(0, len(learn), 32):
            some = learn[at : at + 32]
            lengths = np.array([len(grams[i]) for i in some])
            found = np.concatenate([grams[i] for i in some])
            begins = np.cumsum(lengths) - lengths
            mean = np.add.reduceat(vectors[found], begins) / lengths[:, None]
            logits = mean @ weights + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(some)), truth[some]] -= 1
            pace = rate * (1 - step / steps)
            back = wrong @ weights.T / lengths[:, None]
            weights -= pace * mean.T @ wrong / len(some)
            bias -= pace * wrong.mean(axis=0)
            np.subtract.at(vectors, found, pace * np.repeat(back, lengths, axis=0))
            step += 1

    model = Model(languages, (vectors @ weights).astype(np.float32), bias)
    if aside.any():
        kept = np.flatnonzero(aside)
        logits = model.logits([samples[i] for i in kept])
        right = truth[kept]

        def loss(temperature: float) -> float:
            z = logits / temperature
            z -= z.max(axis=1, keepdims=True)
            return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), right]).mean())

        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        scores = model.scores([samples[i] for i in kept])
        correct = scores.max(axis=1)[scores.argmax(axis=1) == right]
        if len(correct):
            model.least_score = float(np.quantile(correct, rejected_share))
    return model


def fit_language_model(
    documents: DataFrame,
    may_learn: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 1500,
    max_text_length: int = 20_000,
) -> Model:
    """Train on a bounded sample: ``texts_per_language`` labelled texts of each language, none longer
    than ``max_text_length``, chosen by a hash of their id among the rows for which ``may_learn`` holds.

    Without any labelled text the model finds every language undetermined and rejects it.
    """
    labelled = (
        documents.where(may_learn)
        .select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("hash"))
        .where(F.col("label").isNotNull() & F.length("text").between(1, max_text_length))
    )
    # A hash lets through a little more than is needed, so that few texts are sorted, however many there are.
    drawn = F.lit(False)
    for label, count in labelled.groupBy("label").count().collect():
        share = min(1.0, (texts_per_language + 10 * texts_per_language**0.5) / count)
        drawn |= (F.col("label") == label) & (F.pmod("hash", F.lit(1 << 40)) < int(share * (1 << 40)))
    order = Window.partitionBy("label").orderBy("hash", "text")
    sample = (
        labelled.where(drawn)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language)
        .orderBy("label", "place")
        .collect()
    )
    if not sample:
        return Model([UNDETERMINED], np.zeros((1, 1), np.float32), np.zeros(1), least_score=np.inf)
    return train([row.text for row in sample], [row.label for row in sample])


def identify_language(documents: DataFrame, model: Model, *, text_col: str = "text") -> DataFrame:
    """Every document with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    The prediction is ``und`` with score 0, and rejected, if the text is null or has no letter. Otherwise
    it is the most likely language, rejected if its score is below the model's ``least_score``. Each text is read
    whole. Columns with these names are replaced; no row is dropped.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> list[list]:
        scores = sent.value.scores([text or "" for text in texts])
        lettered = [any(map(str.isalpha, text or "")) for text in texts]
        best, least = scores.argmax(axis=1), sent.value.least_score
        names = [sent.value.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        top = [float(s) if ok else 0.0 for s, ok in zip(scores.max(axis=1), lettered, strict=True)]
        return [names, top, [not ok or s < least for s, ok in zip(top, lettered, strict=True)]]

    added = [("lang_pred", StringType()), ("score", DoubleType()), ("rejected", BooleanType())]
    return add_columns(documents, [text_col], predict, StructType([StructField(*a) for a in added]))
