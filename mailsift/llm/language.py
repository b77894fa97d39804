"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of two or three bytes of
lower-cased words), and a linear softmax over that average gives the language. Embeddings and
softmax are learned together by stochastic gradient descent in numpy on a bounded sample of
labelled texts. A part of the sample is held back from learning: it sets the temperature that
makes the scores honest probabilities, and the score below which a text is rejected.

Scoring needs no embeddings any more: softmax weights times embeddings is one row of class
scores per subword, so a text costs one table look-up per subword, over all its bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import small_arrow_batches

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (2, 3)
#: Table look-ups held in memory at once while scoring (subwords times languages).
LOOKUPS_AT_ONCE = 1 << 22
HAS_LETTER = r"\p{L}"


def _letters() -> np.ndarray:
    """Each byte as the scorer sees it: ASCII letters lower-cased, other ASCII as a space."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = ord(" ")
    for b in range(ord("a"), ord("z") + 1):
        table[b] = table[b - 32] = b
    return table


LETTERS = _letters()


def subwords(text: np.ndarray) -> np.ndarray:
    """Bucket of every subword of a text (uint8 array), one row per subword length.

    Column i holds the subwords that end at byte i; those that would start before the text
    are padded with spaces, as if a space stood in front of it.
    """
    padded = np.concatenate([np.full(max(LENGTHS) - 1, ord(" "), np.uint32), LETTERS[text]])
    n, rows, h = len(text), [], np.zeros(len(text), np.uint32)
    for back in range(max(LENGTHS)):
        start = max(LENGTHS) - 1 - back
        h += padded[start : start + n]
        h *= np.uint32(0x9E3779B1)
        if back + 1 in LENGTHS:
            rows.append(h >> np.uint32(32 - BUCKET_BITS))
    return np.stack(rows)


@dataclass
class LanguageModel:
    """Class scores per subword bucket, the temperature, and the rejection threshold."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: np.ndarray) -> np.ndarray:
        """Average class scores over all subwords of a text; long texts are read in pieces."""
        total, step, overlap = np.zeros(len(self.languages)), max(1, LOOKUPS_AT_ONCE // len(self.languages)), max(LENGTHS) - 1
        for start in range(0, len(text), step):
            lead = min(start, overlap)
            buckets = subwords(text[start - lead : start + step])[:, lead:]
            total += np.ones(buckets.size, np.float32) @ self.table[buckets.ravel()]
        return total / (len(text) * len(LENGTHS)) + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        e = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self.temperature)
        return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], dimensions: int = 16, epochs: int = 8, rate: float = 0.1, seed: int = 7) -> LanguageModel:
    """Learn a model from labelled texts; every fifth text (in shuffled order) calibrates it.

    With one language, or fewer than ten texts, nothing can be held back and all texts count
    for both purposes. Without texts the model knows no language, and rejects everything.
    """
    if not texts:
        return LanguageModel([], np.empty((BUCKETS, 0), np.float32), np.empty(0, np.float32))
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    documents = []
    for t in texts:
        buckets, counts = np.unique(subwords(np.frombuffer(t.encode(), np.uint8)), return_counts=True)
        documents.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    order = rng.permutation(len(texts))
    held = order[::5] if len(texts) >= 10 and len(names) > 1 else order
    learn = np.setdiff1d(order, held) if held is not order else order
    embedding = rng.normal(0, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            step = rate * (1 - done / steps)
            done += 1
            buckets, share = documents[i]
            mean = share @ embedding[buckets]
            z = mean @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Shares are small; dividing by their squared length moves the average itself by
            # one step along its gradient, whatever the length of the text.
            embedding[buckets] -= step * np.outer(share / (share @ share), back)
    model = LanguageModel(names, embedding @ weights, bias)
    logits = np.array([documents[i][1] @ model.table[documents[i][0]] + bias for i in held])
    return calibrate(model, logits, label[held])


def calibrate(model: LanguageModel, logits: np.ndarray, label: np.ndarray, lost: float = 0.001) -> LanguageModel:
    """Set the temperature of least log loss, then the threshold.

    The threshold rejects at most the share ``lost`` of rightly labelled held-back texts, and
    no score of one half, or of one and a half times what guessing gives. So only texts
    that hardly tell the languages apart are rejected.
    """

    def loss(t: float) -> float:
        model.temperature = t
        return -np.log(model.probabilities(logits)[np.arange(len(label)), label] + 1e-12).mean()

    # A temperature below 0.05 would only sharpen scores that are already certain.
    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    p = model.probabilities(logits)
    right = p.max(axis=1)[p.argmax(axis=1) == label]
    limit = min(0.5, 1.5 / len(model.languages))
    model.reject_below = min(limit, float(np.quantile(right, lost))) if len(right) else limit
    return model


def labelled_sample(docs: DataFrame, text: str, lang: str, per_language: int) -> tuple[list[str], list[str]]:
    """About ``per_language`` labelled texts of each language, chosen by a hash of the text.

    This bounds what the driver holds, however many rows there are; it is the only part of
    the corpus that learning sees.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang_, n in counts.items() for x in (lang_, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    sample = chosen.limit(2 * per_language * len(counts)).collect()
    sample.sort(key=lambda r: (r["lang"], r["text"]))
    return [r["text"] for r in sample], [r["lang"] for r in sample]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 500) -> LanguageModel:
    """A model learned from the labelled rows of ``docs``; rows without label or letters are left out.

    Without such rows the model knows no language, and rejects everything.
    """
    return train(*labelled_sample(docs, text, lang, per_language))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected``.

    A text that is null or has no letter gets ``und``, score 0, and is rejected, as does every
    text if the model knows no language; any other
    gets the most likely learned language, and is rejected if its score is below the
    model's threshold. Existing columns of these names are replaced.
    """
    small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores = [], []
        for t in texts.cast(pa.binary()):
            p = m.probabilities(m.logits(np.frombuffer(t.as_buffer(), np.uint8))) if m.languages and t.is_valid and len(t.as_buffer()) else None
            names.append(UNDETERMINED if p is None else m.languages[int(p.argmax())])
            scores.append(0.0 if p is None else float(p.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    new = ("lang_pred", "score", "lang_rejected")
    kept = [F.col(f"docs.`{c}`") for c in docs.columns if c not in new]
    source = F.col(f"docs.`{text}`")
    out = docs.alias("docs").select(*kept, scored(F.when(source.rlike(HAS_LETTER), source)).alias("_found"))
    return out.select(
        *out.columns[:-1],
        F.col("_found.lang").alias("lang_pred"),
        F.col("_found.score").alias("score"),
        ((F.col("_found.lang") == UNDETERMINED) | (F.col("_found.score") < model.reject_below)).alias("lang_rejected"),
    )
