"""Language identification with a small bidirectional gated recurrent network over bytes.

Each direction keeps ``hidden`` values that a gate mixes with new ones, byte by byte. Both
directions together label every position with a probability for each language; a document's
probabilities are the mean over its letter positions. The network is trained in numpy by
backpropagation through time on short windows of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanflow.llm.common import rows_with_keys, sampled_keys, text_groups

UNDETERMINED = "und"
SEGMENT = 128
_SLAB = 1024

# Upper-case ASCII letters read as lower case; letters are a-z and every byte above ASCII.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


@dataclass
class ByteNetwork:
    """Weights of both directions, stacked on the first axis.

    ``inputs`` (2, 256, 2h) holds what each byte adds to gate and candidate, ``recurrent``
    (2, h, 2h) what the state adds, ``outputs`` (2, h, languages) and ``bias`` give the scores.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @property
    def hidden(self) -> int:
        return self.recurrent.shape[1]

    def states(self, codes: np.ndarray, keep_gates: bool) -> tuple[np.ndarray, np.ndarray]:
        """States (time + 1, 2, rows, h) and squashed gates (time, 2, rows, 2h) of byte rows.

        The second direction reads the rows from the end, so its axis runs backwards in time.
        """
        rows, steps = codes.shape
        h = self.hidden
        states = np.zeros((steps + 1, 2, rows, h), dtype=np.float32)
        gates = np.empty((steps if keep_gates else 1, 2, rows, 2 * h), dtype=np.float32)
        columns = np.ascontiguousarray(codes.T)
        for t in range(steps):
            a = gates[t if keep_gates else 0]
            np.matmul(states[t], self.recurrent, out=a)
            a[0] += self.inputs[0].take(columns[t], axis=0)
            a[1] += self.inputs[1].take(columns[steps - 1 - t], axis=0)
            # Softsign squashes like tanh for a quarter of its time; half of it plus a half is the gate.
            a /= np.abs(a) + np.float32(1)
            state = np.subtract(a[..., h:], states[t], out=states[t + 1])
            state *= a[..., :h] * np.float32(0.5) + np.float32(0.5)
            state += states[t]
        return states, gates

    def probabilities(self, codes: np.ndarray, keep_gates: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities (time, rows, languages) with the states and gates behind them."""
        states, gates = self.states(codes, keep_gates)
        scores = states[1:, 0] @ self.outputs[0] + (states[1:, 1] @ self.outputs[1])[::-1] + self.bias
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores, states, gates

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy at letter positions, through all time steps."""
        probabilities, states, gates = self.probabilities(codes, keep_gates=True)
        rows, steps = codes.shape
        h = self.hidden
        error = probabilities
        error[:, np.arange(rows), labels] -= 1
        weight = _LETTER[codes.T].astype(np.float32)
        error *= (weight / max(1.0, weight.sum()))[..., None]
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        both = np.stack([error, error[::-1]], axis=1)
        d_outputs = np.einsum("tdrh,tdrl->dhl", states[1:], both, optimize=True)
        carried = np.zeros((2, rows, h), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            carried = carried + both[t] @ self.outputs.transpose(0, 2, 1)
            gate, candidate = gates[t][..., :h], gates[t][..., h:]
            update = gate * 0.5 + 0.5
            d_a = np.concatenate([carried * (candidate - states[t]) * 0.5, carried * update], axis=2)
            d_a *= (1 - np.abs(gates[t])) ** 2
            d_recurrent += states[t].transpose(0, 2, 1) @ d_a
            np.add.at(d_inputs[0], codes[:, t], d_a[0])
            np.add.at(d_inputs[1], codes[:, steps - 1 - t], d_a[1])
            carried = carried * (1 - update) + d_a @ self.recurrent.transpose(0, 2, 1)
        return [d_inputs, d_recurrent, d_outputs, error.sum(axis=(0, 1))]


def train_network(windows: list[bytes], labels: list[str], hidden: int = 12, epochs: int = 6,
                  batch: int = 128, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled byte windows with the Adam step rule."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNetwork(languages, draw(2, 256, 2 * hidden), draw(2, hidden, 2 * hidden),
                      draw(2, hidden, len(languages)), np.zeros(len(languages), dtype=np.float32))
    if len(languages) < 2:
        return net
    steps = max(map(len, windows))
    codes = np.full((len(windows), steps), 32, dtype=np.uint8)
    for row, window in zip(codes, windows):
        row[:len(window)] = np.frombuffer(window, dtype=np.uint8)
    codes = _FOLD[codes]
    numbers = np.array([languages.index(x) for x in labels])
    # Every language counts alike, however many of its windows there are.
    share = np.bincount(numbers)[numbers]
    weights = [net.inputs, net.recurrent, net.outputs, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    total = epochs * -(-len(codes) // batch)
    for step in range(1, total + 1):
        chosen = rng.choice(len(codes), size=min(batch, len(codes)), p=(1 / share) / (1 / share).sum())
        pace = rate * (1 - 0.9 * step / total)
        for w, g, m, s in zip(weights, net.gradients(codes[chosen], numbers[chosen]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return net


def document_probabilities(net: ByteNetwork, texts: list[str]) -> np.ndarray:
    """Mean language probabilities over the letters of each whole text; zeros where it has none.

    Texts are cut into segments of ``SEGMENT`` bytes, so long and short ones share one batch.
    """
    result = np.zeros((len(texts), len(net.languages)))
    letters = np.zeros(len(texts))
    raw = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([-(-len(b) // SEGMENT) for b in raw], dtype=np.int64)
    owners = np.repeat(np.arange(len(texts)), counts)
    joined = np.frombuffer(b"".join(b.ljust(n * SEGMENT) for b, n in zip(raw, counts)), dtype=np.uint8)
    segments = joined.reshape(-1, SEGMENT)
    for start in range(0, len(segments), _SLAB):
        codes = _FOLD[segments[start:start + _SLAB]]
        is_letter = _LETTER[codes]
        probabilities, _, _ = net.probabilities(codes)
        np.add.at(result, owners[start:start + _SLAB],
                  np.einsum("trl,rt->rl", probabilities, is_letter.astype(np.float32), optimize=True))
        np.add.at(letters, owners[start:start + _SLAB], is_letter.sum(axis=1))
    return result / np.maximum(letters, 1)[:, None]


def learn_languages(labelled: DataFrame, per_language: int = 400, windows: int = 4,
                    window_bytes: int = 64) -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang).

    The sample holds at most ``per_language`` documents of each language and ``windows`` short
    windows of each, at positions that a hash picks. None if there is no labelled text.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = rows_with_keys(usable, "doc_id", sampled_keys(usable, "doc_id", "lang", per_language))
    starts = [F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.lit(1), F.length("text") - window_bytes)) + 1
              for i in range(windows)]
    cut = chosen.select("doc_id", "lang", F.explode(F.array(
        *[F.col("text").substr(s.cast("int"), F.lit(window_bytes)) for s in starts])).alias("window"))
    rows = sorted((r.doc_id, r.window, r.lang) for r in cut.collect())
    pairs = [(w.encode("utf-8", "replace")[:window_bytes], lang) for _, w, lang in rows if any(c.isalpha() for c in w)]
    if not pairs:
        return None
    return train_network([w for w, _ in pairs], [lang for _, lang in pairs])


def language_of(net: ByteNetwork | None) -> Callable[[Column], Column]:
    """A column function from whole texts to structs of ``lang_pred`` and ``score``.

    A text that is null, empty or without any letter is ``und`` with score 0, as is every text
    when there is no network. Ties go to the language that sorts first.
    """
    def predict(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("").tolist()
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
        languages, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if net is not None and lettered.any():
            p = np.concatenate([document_probabilities(net, group)
                                for group in text_groups([t for t, ok in zip(texts, lettered) if ok])])
            languages[lettered] = np.array(net.languages, dtype=object)[p.argmax(axis=1)]
            scores[lettered] = np.clip(p.max(axis=1), 0, 1)
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return F.pandas_udf(predict, "lang_pred string, score double")


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Predicted language of every document: ``doc_id``, ``lang_pred``, ``score``; see :func:`language_of`."""
    found = docs.select("doc_id", language_of(net)("text").alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
