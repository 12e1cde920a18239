"""Language identification from averaged subword embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 15
NGRAMS = (2, 3, 4)  # bytes per subword; a blank marks the ends of words
CHUNK = 1 << 18  # bytes hashed at a time, whatever the text's length
SPANS = (1, 4, 16, 64)  # words of the extra training examples cut from each text
_OTHER = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def letters_of(text: str | None) -> bytes:
    """The lower-cased words of letters and their marks, a blank before and after each; empty without letters."""
    words = _OTHER.sub(" ", (text or "").lower()).strip()
    return f" {words} ".encode("utf-8", "surrogatepass") if _LETTER.search(words) else b""


def subwords(letters: bytes):
    """Bucket numbers of all subwords, in arrays of bounded size."""
    whole, most = np.frombuffer(letters, np.uint8), max(NGRAMS)
    for at in range(0, len(whole), CHUNK):
        part = whole[at : at + CHUNK + most - 1].astype(np.uint32)
        h = part
        for n in range(2, most + 1):
            h = h[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :]
            if n in NGRAMS:
                mixed = h[:CHUNK] * np.uint32(0x9E3779B1 + 2 * n)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


def _bag(letters: bytes) -> bytes:
    counts = np.zeros(1 << BUCKET_BITS, np.float32)
    for buckets in subwords(letters):
        counts += np.bincount(buckets, minlength=len(counts))
    used = np.flatnonzero(counts)
    return used.astype(np.int32).tobytes() + counts[used].tobytes()


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's share of each language's logit."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    calibration: tuple[float, float] = (0.0, 1.0)
    threshold: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score estimates how likely the language is right."""
        letters = letters_of(text)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(letters):
            total += self.scores[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        best, score = self.decide(total / max(n, 1) + self.bias, n)
        return self.languages[best], score

    def decide(self, logits: np.ndarray, n: int) -> tuple[int, float]:
        best = int(logits.argmax())
        if len(logits) == 1:
            return best, 1.0
        return best, _sigmoid(self.calibration[0] + self.calibration[1] * _evidence(logits, n))


def _evidence(logits: np.ndarray, n: int) -> float:
    """Lead of the best language in units of the noise that ``n`` averaged subwords leave."""
    first, second = np.sort(logits)[[-1, -2]]
    return float(np.log1p((first - second) * np.sqrt(n)))


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -50, 50))))


def training_bags(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400) -> list[tuple[str, list[bytes]]]:
    """Hashed subword counts of about ``per_language`` labelled texts of each language.

    The texts are chosen by a hash, so that reruns agree, and copies of a text
    within a language count as one.  Each gives the counts
    of its whole text and of short spans, which teach the model what little
    evidence looks like.  A count has at most 2**BUCKET_BITS entries.
    """

    @F.arrow_udf("array<binary>")
    def bags(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            letters = letters_of(t.as_py())
            words, own = letters.split(), [_bag(letters)]
            rng = np.random.default_rng(len(letters))
            for n in SPANS:
                at = int(rng.integers(0, max(1, len(words) - n + 1)))
                own.append(_bag(b" " + b" ".join(words[at : at + n]) + b" "))
            out.append(own if letters else [])
        return pa.array(out, pa.list_(pa.binary()))

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    texts = labelled.groupBy(lang_col).agg(F.approx_count_distinct(F.xxhash64(text_col)))
    shares = {r[0]: min(1.0, per_language / max(1, r[1])) for r in texts.collect()}
    if not shares:
        return []
    share = F.create_map(*[F.lit(x) for kv in shares.items() for x in kv])[F.col(lang_col)]
    chosen = labelled.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < share * (1 << 30))
    single = chosen.groupBy(F.col(lang_col).alias("lang"), F.xxhash64(text_col)).agg(F.min(text_col).alias("text"))
    rows = single.select("lang", bags(F.col("text"))).toLocalIterator()
    return sorted((r[0], [bytes(b) for b in r[1]]) for r in rows)


def train(examples: list[tuple[str, list[bytes]]], dim: int = 16, epochs: int = 4, rate: float = 1.0, max_loss: float = 0.001) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate.

    Each fifth text is left out of the fit.  On these a logistic curve learns
    how often a given lead is right, and the rejection threshold is set so that
    it costs at most ``max_loss`` of the texts that were identified rightly.
    """
    examples = [(lang, own) for lang, own in examples if any(own)]
    languages = sorted({lang for lang, _ in examples})
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(0)
    emb = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim)).astype(np.float32)
    out, bias = np.zeros((len(languages), dim), np.float32), np.zeros(len(languages), np.float32)
    number = {lang: i for i, lang in enumerate(languages)}
    fit, held = [], []
    for i, (lang, own) in enumerate(examples):
        for k, raw in enumerate(own):
            n = len(raw) // 8
            used, counts = np.frombuffer(raw, np.int32, n), np.frombuffer(raw, np.float32, n, 4 * n)
            if n:
                (held if i % 5 == 0 else fit).append((used, counts / counts.sum(), number[lang], int(counts.sum()), k == 0))
    steps, done = epochs * max(1, len(fit)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(fit)):
            used, weight, target, _, _ = fit[i]
            step = rate * (1 - done / steps)
            mean = weight @ emb[used]
            logits = out @ mean + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[target] -= 1
            back = p @ out
            out -= step * np.outer(p, mean)
            bias -= 0.1 * step * p
            emb[used] -= (step * len(used) ** 0.5) * np.outer(weight, back)
            done += 1
    model = LanguageModel(languages, (emb @ out.T).astype(np.float32), bias.astype(np.float64))
    _calibrate(model, held or fit, max_loss)
    return model


def _calibrate(model: LanguageModel, held: list, max_loss: float) -> None:
    if len(model.languages) < 2 or not held:
        return
    logits = [weight @ model.scores[used] + model.bias for used, weight, *_ in held]
    x = np.array([_evidence(z, h[3]) for z, h in zip(logits, held)])
    right = np.array([z.argmax() == h[2] for z, h in zip(logits, held)], float)
    a, b = 0.0, 1.0
    for _ in range(2000):  # the ridge keeps the curve finite where all are right
        gap = 1 / (1 + np.exp(-np.clip(a + b * x, -50, 50))) - right
        a, b = a - 0.5 * (gap.mean() + 1e-3 * a), max(0.0, b - 0.5 * ((gap * x).mean() + 1e-3 * b))
    model.calibration = (a, b)
    whole = np.array([_sigmoid(a + b * v) for v, r, h in zip(x, right, held) if r and h[4]])
    model.threshold = min(0.5, float(np.quantile(whole, max_loss))) if len(whole) else 0.0


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``language`` (lang, score, accepted) in place of any of that name.

    A null text, or one without letters, is ``und`` with score 0 and not
    accepted, as is every text if the model knows no language.  ``accepted`` is
    false where the score is under the model's threshold.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def language(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        kept = [lang != UNKNOWN and score >= model.threshold for lang, score in found]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array(kept, pa.bool_())],
            ["lang", "score", "accepted"],
        )

    return docs.withColumn("language", language(F.col(text_col)))
