"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads a text in windows from both sides and gives every byte a probability for each
language. Their mean over all bytes of a text is the text's. It is trained here, by backpropagation
through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import sampled

#: Bytes of a window, and windows that run through the network side by side.
_WINDOW = 64
_SIDE_BY_SIDE = 2048
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class GatedCell:
    """A gated recurrent layer: weights of input bytes and of the state, for the update gate, the
    reset gate and the candidate, side by side."""

    of_byte: np.ndarray
    of_state: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator, width: int) -> GatedCell:
        return cls(rng.normal(0, 0.3, (256, 3 * width)).astype(np.float32),
                   rng.normal(0, width**-0.5, (width, 3 * width)).astype(np.float32))

    def read(self, steps: np.ndarray) -> np.ndarray:
        """The states that ``run`` gives, without what only training needs: in place, and with the
        weights of gates and candidate apart."""
        width = len(self.of_state)
        cut = lambda w: (np.ascontiguousarray(w[:, :2 * width] / 2), np.ascontiguousarray(w[:, 2 * width:]))
        (gate_byte, new_byte), (gate_state, new_state) = cut(self.of_byte), cut(self.of_state)
        states = np.empty((*steps.shape, width), dtype=np.float32)
        state = np.zeros_like(states[0])
        for t, letters in enumerate(steps):
            gates = state @ gate_state
            gates += gate_byte.take(letters, axis=0)
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = state @ new_state
            new *= gates[:, width:]
            new += new_byte.take(letters, axis=0)
            np.tanh(new, out=new)
            following = states[t]
            np.subtract(state, new, out=following)
            following *= gates[:, :width]
            following += new
            state = following
        return states

    def run(self, steps: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each of ``steps`` (time, row); ``kept`` gets what ``gradient`` needs."""
        width = len(self.of_state)
        state = np.zeros((steps.shape[1], width), dtype=np.float32)
        states = np.empty((*steps.shape, width), dtype=np.float32)
        for t, letters in enumerate(steps):
            given, own = self.of_byte[letters], state @ self.of_state
            gates = _sigmoid(given[:, :2 * width] + own[:, :2 * width])
            update, reset = gates[:, :width], gates[:, width:]
            new = np.tanh(given[:, 2 * width:] + reset * own[:, 2 * width:])
            if kept is not None:
                kept.append((state, update, reset, new, own[:, 2 * width:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def gradient(self, steps: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Slopes of both weights, given those of the states: backpropagation through time."""
        width = len(self.of_state)
        of_state = np.zeros_like(self.of_state)
        inputs = np.empty((*steps.shape, 3 * width), dtype=np.float32)
        later = np.zeros_like(slope[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, new, own = kept[t]
            total = slope[t] + later
            candidate = total * (1 - update) * (1 - new**2)
            to_update = total * (state - new) * update * (1 - update)
            to_reset = candidate * own * reset * (1 - reset)
            inputs[t] = np.concatenate([to_update, to_reset, candidate], axis=1)
            owns = np.concatenate([to_update, to_reset, candidate * reset], axis=1)
            of_state += state.T @ owns
            later = total * update + owns @ self.of_state.T
        flat, letters = inputs.reshape(-1, 3 * width), steps.ravel()
        of_byte = np.stack([np.bincount(letters, column, 256) for column in flat.T], axis=1)
        return [of_byte.astype(np.float32), of_state]


@dataclass
class LanguageModel:
    """A fitted network: one cell for each direction, and what their states say of each language."""

    languages: list[str]
    forward: GatedCell
    backward: GatedCell
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], width: int = 12, steps: int = 350,
            rows: int = 256, rate: float = 0.01) -> LanguageModel:
        """Train on windows of the texts, drawn alike from every language, with Adam."""
        rng = np.random.default_rng(7)
        names = sorted(set(languages))
        model = cls(names, GatedCell.random(rng, width), GatedCell.random(rng, width),
                    np.zeros((2 * width, len(names)), np.float32),
                    np.zeros(len(names), np.float32))
        windows = [windowed([t.encode("utf-8", "replace")
                             for t, own in zip(texts, languages) if own == name])[0]
                   for name in names]
        names_used = [k for k, w in enumerate(windows) if len(w)]
        if len(names_used) < 2:
            return model
        weights = [model.forward.of_byte, model.forward.of_state, model.backward.of_byte,
                   model.backward.of_state, model.out, model.bias]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            truth = rng.choice(names_used, rows)
            x = np.stack([windows[k][rng.integers(len(windows[k]))] for k in truth]).T
            for w, g, m, v in zip(weights, model._gradient(x, truth), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step))
                      / (np.sqrt(v / (1 - 0.99**step)) + 1e-8))
        return model

    def _both(self, x: np.ndarray, kept: tuple = (None, None)) -> np.ndarray:
        return np.concatenate([self.forward.run(x, kept[0]),
                               self.backward.run(x[::-1], kept[1])[::-1]], axis=2)

    def _gradient(self, x: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        kept: tuple[list, list] = ([], [])
        states = self._both(x, kept)
        slope = self._labels(states)
        slope[:, np.arange(len(truth)), truth] -= 1
        slope /= slope.shape[0] * slope.shape[1]
        width = len(self.forward.of_state)
        back = slope @ self.out.T
        flat = slope.reshape(-1, slope.shape[2])
        return [*self.forward.gradient(x, kept[0], back[:, :, :width]),
                *self.backward.gradient(x[::-1], kept[1], back[::-1, :, width:]),
                states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)]

    def _labels(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.out + self.bias
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over the bytes of each text of the probabilities of every language."""
        total = np.zeros((len(texts), len(self.languages)))
        windows, owner, length = windowed(texts)
        width = len(self.forward.of_state)
        for a in range(0, len(windows), _SIDE_BY_SIDE):
            b = a + _SIDE_BY_SIDE
            x = np.ascontiguousarray(windows[a:b].T)
            # languages first, so that each step below runs over long rows
            logits = (self.out[:width].T @ self.forward.read(x).reshape(-1, width).T
                      + self.out[width:].T @ self.backward.read(x[::-1])[::-1].reshape(-1, width).T
                      + self.bias[:, None])
            odds = np.exp(logits - logits.max(axis=0))
            odds *= (np.arange(_WINDOW)[:, None] < length[a:b]).ravel() / odds.sum(axis=0)
            np.add.at(total, owner[a:b], odds.reshape(len(odds), *x.shape).sum(axis=1).T)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)

    def predict(self, text: Column) -> Column:
        """``language`` of a text and its ``probability``. A text that is null or has no letter is
        ``und`` with probability 0."""
        model = self

        @F.pandas_udf("language string, probability double")
        def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                named = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
                found = np.full(len(texts), UNKNOWN, dtype=object)
                sure = np.zeros(len(texts))
                if named.any() and model.languages:
                    raw = [t.encode("utf-8", "replace") for t in texts[named]]
                    best = np.concatenate([model.probabilities(raw[a:b]) for a, b in runs(raw)])
                    found[named] = np.array(model.languages, dtype=object)[best.argmax(axis=1)]
                    sure[named] = best.max(axis=1)
                yield pd.DataFrame({"language": found, "probability": sure})

        return label(text)


def runs(texts: list[bytes], limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes each, one text at least."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, k
            start, size = k, 0
        size += len(text)
    yield start, len(texts)


def windowed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into windows, the last of each filled up with zeros; the text of every window and
    how many of its bytes count."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = -(-sizes // _WINDOW)
    data = np.frombuffer(b"".join(t.ljust(n * _WINDOW, b"\0") for t, n in
                                  zip(texts, counts.tolist())), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return (data.reshape(-1, _WINDOW), owner,
            np.minimum(sizes[owner] - place * _WINDOW, _WINDOW))


def spread_pieces(text: Column, most: int, pieces: int = 8) -> Column:
    """Up to ``most`` characters of a text, in equal pieces from its start to its end."""
    size = most // pieces
    step = (F.length(text) - size) / (pieces - 1)
    cut = [F.substring(text, (step * k).cast("int") + 1, F.lit(size)) for k in range(pieces)]
    return F.when(F.length(text) > most, F.concat_ws(" ", *cut)).otherwise(text)


def fit_language(docs: DataFrame, max_texts: int = 3_000, max_characters: int = 4_000) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of ``max_texts`` documents at most, from
    ``max_characters`` of each, taken from all parts of its text. Rows without a text or language teach
    nothing. Repeated rows count as often as they stand there."""
    known = docs.where("text is not null and lang is not null")
    rows = (sampled(known.select("doc_id", "lang", spread_pieces(known["text"], max_characters)
                                 .alias("text")), max_texts).orderBy("doc_id", "lang", "text").collect())
    return LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])
