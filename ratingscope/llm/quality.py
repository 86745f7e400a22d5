"""Score text quality from word vectors learned by random indexing.

Every word has a fixed sparse random vector.  A word's context vector is the sum of its neighbours'
random vectors over the whole corpus, so words used alike get alike vectors.  A document is the mean
of its words' vectors; a small two-layer network turns that into a probability, and a temperature
fitted on rows kept aside makes the probabilities fit the observed shares.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import map_rows, stored, texts_of

#: Words share ``BUCKETS`` vectors by hash; each random vector has ``NONZERO`` entries of +1 or -1.
BUCKETS, WIDTH, NONZERO, WINDOW = 1 << 14, 48, 2, 2
#: At most so many labelled rows are collected to fit the network.
MAX_TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH = 32, 60, 128

_AGAIN = np.array([0], "<i4").tobytes()
_PARTS = re.compile(r"(\w+)|([^\w\s]+)")


def _shape(word: str) -> list[str]:
    """A word without its marks, then its marks and, if not plainly written, its case."""
    out = []
    for letters, marks in _PARTS.findall(word):
        if marks:
            out.append(marks[:4])
        elif len(letters) > 1 and letters.isupper():
            out += [letters.lower(), "\x01upper"]
        else:
            out.append(letters.lower())
    return out


class WordBuckets:
    """Bucket numbers of a text's words and marks, with a cache of the words met.

    A word that follows itself adds the bucket ``_AGAIN``.
    """

    def __init__(self, limit: int = 300_000):
        self.limit, self.known = limit, {}

    def __call__(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self.known) > self.limit:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = np.array(
                [xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) % BUCKETS
                 for x in _shape(word)], "<i4").tobytes()
        again = sum(map(eq, words, words[1:]))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)) + _AGAIN * again, "<i4")


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each bucket's random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (BUCKETS, NONZERO)), rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all buckets, summed over every text.  Their size is fixed."""
    places, signs = random_vectors()

    def learn(batches: Iterator) -> Iterator[dict]:
        buckets, total = WordBuckets(), np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            # A gap of unused buckets keeps the texts of a batch apart.
            gap = np.full(WINDOW, -1, "<i4")
            words = np.concatenate([x for text in texts_of(batch) for x in (buckets(text), gap)] or [gap])
            for step in range(1, WINDOW + 1):
                for a, b in ((words[:-step], words[step:]), (words[step:], words[:-step])):
                    both = (a >= 0) & (b >= 0)
                    a, b = a[both].astype(np.int64), b[both]
                    for k in range(NONZERO):
                        total += np.bincount(a * WIDTH + places[b, k], signs[b, k], BUCKETS * WIDTH)
        rows = total.reshape(BUCKETS, WIDTH)
        used = np.flatnonzero(np.abs(rows).sum(1))
        yield {"bucket": used, "v": rows[used].tolist()}

    sums = map_rows(docs, ["text"], learn, "bucket int, v array<double>").groupBy("bucket").agg(
        F.array(*[F.sum(F.col("v")[k]) for k in range(WIDTH)]).alias("v")).collect()
    vectors = np.zeros((BUCKETS, WIDTH))
    for bucket, v in sums:
        vectors[bucket] = v
    # Common words have long sums in the same direction, which says little: centre and level them.
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)
    own = np.zeros_like(vectors)
    np.add.at(own, (np.arange(BUCKETS)[:, None], places), signs)
    return np.concatenate([vectors - vectors.mean(0), own], axis=1).astype(np.float32)


def document_vectors(texts: list[str], buckets: WordBuckets, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, with a constant that tells an empty text from others."""
    out = np.zeros((len(texts), vectors.shape[1] + 1), np.float32)
    for k, text in enumerate(texts):
        words = buckets(text)
        if len(words):
            counts = np.bincount(words, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            out[k, :-1] = counts[used] @ vectors[used] / len(words)
            out[k, -1] = 1
    return out


@dataclass
class Network:
    """Two layers and a temperature, on features centred and scaled to unit spread."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def level(self, x: np.ndarray) -> np.ndarray:
        """Features around 0; uncentred ones would saturate the first layer, which then learns nothing."""
        return np.clip((x - self.mean) / self.scale, -10, 10)

    def logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(self.level(x) @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, aside: np.ndarray) -> Network:
    """Train on the rows not kept ``aside`` by Adam; fit the temperature on those that are."""
    rng = np.random.default_rng(5)
    net = Network(x.mean(0), x.std(0) + 1e-4, [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
                                    np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    train, labels = net.level(x[~aside]), y[~aside]
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    step = 0
    for _ in range(EPOCHS if len(train) else 0):
        order = rng.permutation(len(train))
        for at in range(0, len(order), BATCH):
            rows, step = order[at:at + BATCH], step + 1
            a, b, c, d = net.weights
            hidden = np.tanh(train[rows] @ a + b)
            wrong = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -50, 50))) - labels[rows]) / len(rows)
            back = np.outer(wrong, c) * (1 - hidden ** 2)
            slopes = [train[rows].T @ back + 1e-3 * a, back.sum(0), hidden.T @ wrong + 1e-3 * c,
                      np.array([wrong.sum()])]
            for w, g, m, v in zip(net.weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if aside.any():
        logit, true = net.logit(x[aside]), y[aside]
        loss = lambda t: np.logaddexp(0, np.where(true == 1, -1, 1) * logit / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def training_rows(labelled: DataFrame) -> DataFrame:
    """The labelled rows of the smallest ``MAX_TRAINING_ROWS`` hashed keys.

    Keys are chosen before any text is read, so only the chosen texts travel.
    """
    labelled = labelled.where("quality in (0, 1)").select("key", "text", "quality")
    keys = labelled.select("key").distinct().withColumn("place", F.xxhash64("key"))
    # Hashes are spread evenly, so a few more than needed lie below this one.
    share = min(1.0, 1.2 * MAX_TRAINING_ROWS / max(1, keys.count()))
    few = keys.where(F.col("place") <= min(2 ** 63 - 1, int((2 * share - 1) * 2 ** 63)))
    chosen = stored(few.orderBy("place", "key").limit(MAX_TRAINING_ROWS).select("key"), "training-keys")
    return labelled.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"])


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability of quality 1, from its ``text`` alone.

    ``labelled`` (key, text, quality) gives the rows to learn from: those of the smallest
    ``MAX_TRAINING_ROWS`` hashed keys, one for each key.  Rows without a key or a label are not learned from.  A
    null text counts as empty and is scored like other empty texts; without any label all scores are 0.5.
    Repeated rows of ``docs`` are scored each time, and an empty table gives none.  Other columns of ``docs``
    are kept as they are; one named ``score`` is replaced.
    """
    vectors = word_vectors(docs)
    sample = training_rows(labelled)

    def features(batches: Iterator) -> Iterator[dict]:
        buckets = WordBuckets()
        for batch in batches:
            yield {"key": batch.column("key"), "quality": batch.column("quality"),
                   "x": document_vectors(texts_of(batch), buckets, vectors).tolist()}

    rows = map_rows(sample, [F.col("key").cast("string"), F.col("quality").cast("int"), "text"], features,
                    "key string, quality int, x array<float>").orderBy("key").collect()
    if rows:
        aside = np.array([xxhash.xxh3_64_intdigest(str(r[0]).encode(), seed=1) % 5 == 0 for r in rows])
        net = fit(np.array([r[2] for r in rows], np.float64), np.array([r[1] for r in rows]), aside)

    def score(batches: Iterator) -> Iterator[dict]:
        buckets = WordBuckets()
        for batch in batches:
            texts = [x or "" for x in batch.column("row").field(place).to_pylist()]
            found = net.probability(document_vectors(texts, buckets, vectors)) if rows else [0.5] * len(texts)
            yield {"row": batch.column("row"), "score": found}

    others = docs.drop("score")
    # The text is read from the row that is kept, so that a worker gets and returns each text only once.
    place = [c.lower() for c in others.columns].index("text")
    kept = F.struct(*[F.col(f"`{c}`") for c in others.columns])
    fields = others.schema.simpleString()
    return (map_rows(docs, [kept.alias("row")], score, f"row {fields}, score double")
            .select("row.*", "score"))
