"""Language of documents from a linear-chain conditional random field over their words.

Each word of a text has a language, and neighbouring words tend to share it.
The evidence for a word is the sum of learned weights of its byte trigrams
(word edges included), of its first and last three bytes, and of the word itself
if it is in the lexicon of frequent words.  Features without weight favour no
language, but hashed ones can share a number with a learned one.  Learned transition weights link
neighbours, and the forward-backward algorithm gives every word's probability of
each language, also where a text switches between languages.  A document's score
for a language is the mean over its words.  Documents are laid out as rows of
words that are worked on side by side; what a row passes to the next one and back
is computed first, so the result is that of one chain over the whole document.

Training uses a bounded sample of labelled documents.  As those are mostly in
one language each, they are cut into short stretches that are shuffled together,
so that the transitions learn how stretches of languages meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starforge.llm.words import HashIndex, LOWER, add_columns, blocks, byte_class, split_words, text_bytes

WORD = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
UNKNOWN = "und"
# At most so many different labelled texts of each language, with so many characters in all, are fitted.
SAMPLE_DOCS, SAMPLE_CHARS = 150, 600_000
LEXICON = 2000
CHAIN = 64
ROUNDS = 40

_TABLE = 1 << 16
_A, _B, _C = (np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))


def _hash3(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    return ((x * _A + y) * _B + z) * _C >> np.uint32(16)


@dataclass
class Features:
    """Feature numbers of a run of words: trigrams by position, with each word's range, affixes and lexicon entry."""

    trigram: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    entry: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Summed weights of each word, by language."""
        out = np.empty((len(self.start), weights.shape[1]), np.float32)
        for k in range(weights.shape[1]):
            column = np.ascontiguousarray(weights[:, k])
            total = np.concatenate([[0], np.cumsum(column[self.trigram], dtype=np.float64)])
            out[:, k] = total[self.end] - total[self.start]
            out[:, k] += column[self.prefix] + column[self.suffix] + column[self.entry]
        return out

    def gradient(self, error: np.ndarray, size: int) -> np.ndarray:
        """What each weight contributes to ``error``, given by word and language."""
        length = self.end - self.start
        at = np.repeat(np.arange(len(self.start)), length)
        where = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(self.start, length)
        trigram, out = self.trigram[where], np.empty((size, error.shape[1]))
        for k in range(error.shape[1]):
            e = error[:, k]
            out[:, k] = np.bincount(trigram, e[at], size)
            for f in (self.prefix, self.suffix, self.entry):
                out[:, k] += np.bincount(f, e, size)
        return out


def _features(data: np.ndarray, offsets: np.ndarray, lexicon: HashIndex) -> tuple[Features, np.ndarray, np.ndarray]:
    """Features of all words, the words' hashes, and the position of each document's first word."""
    words = split_words(data, offsets, WORD)
    low = LOWER[data]
    low = np.where(WORD[low], low, 0).astype(np.uint32)
    before, after = np.roll(low, 1), np.roll(low, -1)
    # A document's edges are word edges.
    before[offsets[offsets < len(low)]] = 0
    after[offsets[offsets > 0] - 1] = 0
    s, e = words.start, words.end
    inside = lambda at: np.where((at >= s) & (at < e), low[np.clip(at, 0, len(low) - 1)] if len(low) else 0, 0).astype(np.uint32)
    trigram = _hash3(before, low, after)
    prefix = _hash3(inside(s), inside(s + 1), inside(s + 2) + np.uint32(256))
    suffix = _hash3(inside(e - 3), inside(e - 2), inside(e - 1) + np.uint32(512))
    entry = lexicon.find(words.hash) + _TABLE + 1
    return Features(trigram, s, e, prefix, suffix, entry), words.hash, words.first


def _chains(scores: np.ndarray, transition: np.ndarray, real: np.ndarray | None = None,
            before: np.ndarray | None = None, after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of words (row, step, language): each word's language probabilities
    and the expected number of each transition.

    ``real`` marks the words of rows that end early.  ``before`` and ``after``
    weigh the languages of a row's first and last word by what lies outside the row.
    """
    weight, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(transition)
    rows, n, k = weight.shape
    forward, scale = np.empty_like(weight), np.empty((rows, n), weight.dtype)
    for t in range(n):
        x = (forward[:, t - 1] @ step if t else 1 if before is None else before) * weight[:, t]
        scale[:, t] = x.sum(axis=1)
        forward[:, t] = x / scale[:, t, None]
    backward, pairs = np.ones((rows, k), weight.dtype) if after is None else after, np.zeros((k, k))
    posterior = forward.copy()
    posterior[:, -1] *= backward
    for t in range(n - 1, 0, -1):
        x = backward * weight[:, t] / scale[:, t, None]
        pairs += (forward[:, t - 1].T @ x) * step
        x = x @ step.T
        backward = x if real is None else np.where(real[:, t, None], x, backward)
        posterior[:, t - 1] *= backward
    return posterior / posterior.sum(axis=2, keepdims=True), pairs


def _borders(scores: np.ndarray, transition: np.ndarray, real: np.ndarray,
             rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its document says about the first and the last word of each row.

    Documents have ``rows`` rows each.  A row's effect on what passes through it
    is a matrix; these are multiplied from row to row, in all documents at once.
    """
    total, n, k = scores.shape
    before, after = np.ones((total, k), scores.dtype), np.ones((total, k), scores.dtype)
    first = np.cumsum(rows) - rows
    long = np.repeat(rows > 1, rows)
    if not long.any():
        return before, after
    weight, step = np.exp(scores[long] - scores[long].max(axis=2, keepdims=True)), np.exp(transition)
    through = np.eye(k, dtype=scores.dtype) * weight[:, 0, None]
    for t in range(1, n):
        x = (through @ step) * weight[:, t, None]
        through = np.where(real[long, t, None, None], x / x.max(axis=(1, 2), keepdims=True), through)
    at = np.cumsum(long) - 1
    down, up = through @ step, step @ through
    for i in range(1, rows.max()):
        r = first[rows > i] + i
        x = (before[r - 1, None] @ down[at[r - 1]])[:, 0]
        before[r] = x / x.max(axis=1, keepdims=True)
        r = (first + rows)[rows > i] - i
        x = (up[at[r]] @ after[r, :, None])[:, :, 0]
        after[r - 1] = x / x.max(axis=1, keepdims=True)
    return before, after


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transition: np.ndarray

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every word, and the position of each document's first word."""
        features, _, first = _features(data, offsets, HashIndex(self.lexicon))
        counts = np.diff(first)
        rows = -(-counts // CHAIN)
        place = np.arange(len(features.start)) + np.repeat(
            np.concatenate([[0], np.cumsum(rows)[:-1]]) * CHAIN - first[:-1], counts)
        laid = np.zeros((int(rows.sum()) * CHAIN, len(self.languages)), np.float32)
        laid[place] = features.scores(self.weights)
        real = np.zeros(len(laid), bool)
        real[place] = True
        laid, real = laid.reshape(-1, CHAIN, len(self.languages)), real.reshape(-1, CHAIN)
        transition = self.transition.astype(np.float32)
        posterior, _ = _chains(laid, transition, real, *_borders(laid, transition, real, rows))
        return posterior.reshape(-1, len(self.languages))[place], first

    def predict(self, column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        language, score = np.full(len(column), -1), np.zeros(len(column))
        for i, j in blocks(offsets) if self.languages else ():
            probability, first = self.words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(probability, axis=0, dtype=np.float64)])
            count = np.diff(first)
            mean = np.diff(total[first], axis=0) / np.maximum(count, 1)[:, None]
            language[i:j] = np.where(count > 0, mean.argmax(axis=1), -1)
            score[i:j] = np.where(count > 0, mean.max(axis=1), 0)
        letters = byte_class((0x41, 0x5A), (0x61, 0x7A))
        for d in np.flatnonzero(language >= 0):
            # Bytes above 7F may be punctuation or symbols.
            if not letters[data[offsets[d]:offsets[d + 1]]].any() and not any(map(str.isalpha, column[d].as_py())):
                language[d], score[d] = -1, 0
        names = np.array([*self.languages, UNKNOWN], object)
        return [pa.array(names[language], pa.string()), pa.array(np.clip(score, 0, 1))]


def _stretches(first: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in training order and their labels: stretches of 5 to 60 words, shuffled together."""
    rng, cuts = np.random.default_rng(3), []
    for a, b, k in zip(first[:-1], first[1:], label):
        while a < b:
            size = int(rng.integers(5, 61))
            cuts.append((a, min(a + size, b), k))
            a += size
    rng.shuffle(cuts)
    order = np.concatenate([np.arange(a, b) for a, b, _ in cuts])
    return order, np.repeat([k for _, _, k in cuts], [b - a for a, b, _ in cuts])


def fit_model(texts: list[str], labels: list[str], rounds: int = ROUNDS) -> LanguageModel:
    """A model of labelled texts, by gradient ascent on the likelihood of their words' labels."""
    languages = sorted(set(labels))
    k, label = len(languages), np.searchsorted(languages, labels)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    _, hashes, first = _features(data, offsets, HashIndex(np.zeros(0, np.uint64)))
    word, count = np.unique(hashes, return_counts=True)
    lexicon = word[np.argsort(-count, kind="stable")[:LEXICON]]
    features, _, _ = _features(data, offsets, HashIndex(lexicon))
    weights, transition = np.zeros((_TABLE + 1 + len(lexicon), k)), np.zeros((k, k))
    if k < 2 or len(hashes) < CHAIN:
        return LanguageModel(languages, lexicon, weights, transition)
    order, truth = _stretches(first, label)
    order, truth = order[:len(order) // CHAIN * CHAIN], truth[:len(order) // CHAIN * CHAIN]
    target, pairs = np.eye(k)[truth], truth.reshape(-1, CHAIN)
    seen = np.zeros((k, k))
    np.add.at(seen, (pairs[:, :-1].ravel(), pairs[:, 1:].ravel()), 1)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transition), np.zeros_like(transition)]
    for r in range(1, rounds + 1):
        scores = features.scores(weights)[order].reshape(-1, CHAIN, k).astype(np.float64)
        posterior, expected = _chains(scores, transition)
        error = np.zeros((len(hashes), k))
        error[order] = target - posterior.reshape(-1, k)
        steps = (features.gradient(error, len(weights)) / len(order) - 1e-7 * weights, (seen - expected) / len(order))
        for parameter, gradient, mean, square in zip((weights, transition), steps, moments[::2], moments[1::2]):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter += 0.1 * (mean / (1 - 0.9**r)) / (np.sqrt(square / (1 - 0.99**r)) + 1e-8)
    weights[_TABLE] = 0
    return LanguageModel(languages, lexicon, weights.astype(np.float32), transition)


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang", sample_docs: int = SAMPLE_DOCS,
                    sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model fitted on a sample of the labelled texts.

    Each language gives up to ``sample_docs`` different texts, the first in the
    order of their hashes, and up to ``sample_chars`` characters: the text that
    passes this bound is cut there and is the last.  Copies of a text count once.
    """
    spark = docs.sparkSession
    usable = docs.selectExpr(f"CAST(`{language}` AS STRING) AS lang", f"`{text}` AS text").where(
        "lang IS NOT NULL AND length(text) > 0")
    chosen = spark.sql(
        f"""SELECT lang, hash, {sample_chars} - before AS room FROM (
              SELECT *, sum(chars) OVER (PARTITION BY lang ORDER BY place) - chars AS before FROM (
                SELECT *, row_number() OVER (PARTITION BY lang ORDER BY hash) AS place FROM (
                  SELECT lang, xxhash64(text) AS hash, max(length(text)) AS chars FROM {{u}} GROUP BY 1, 2))
              WHERE place <= {sample_docs})
            WHERE before < {sample_chars}""", u=usable)
    # The chosen rows are few: at most ``sample_docs`` for each language.
    rows = spark.sql("""SELECT first(left(u.text, CAST(c.room AS INT))) AS text, u.lang
                        FROM {u} u JOIN {c} c ON u.lang = c.lang AND xxhash64(u.text) = c.hash
                        GROUP BY u.lang, c.hash""", u=usable, c=broadcast(chosen)).collect()
    if not rows:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((_TABLE + 1, 0), np.float32), np.zeros((0, 0)))
    rows.sort()
    return fit_model([r[0] for r in rows], [r[1] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over all words.

    A null text or one without a letter is ``und`` with score 0, and so is every
    text when the model knows no language.  Columns of these names are replaced.
    """
    return add_columns(docs, text, "lang_pred string, score double", model.predict, keep)
