"""A small bidirectional gated recurrent network over word windows, in numpy.

Each word enters as the sum of a word vector and vectors of its character
sequences (as bytes); words and sequences seen in too few training texts have
none, so that chance finds can't be learnt by heart. Two gated recurrent layers read a
window in both directions, attention pools their states, and a linear layer gives
the window's logit. A text's logit is that of its highest window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from livearrivals.llm.columns import plain_words

WINDOW = 32
#: Words from one window to the next, in training and in scoring.
TRAINING_STEP, STEP = 24, 8
HIDDEN, WIDTH = 8, 16
WINDOWS_AT_ONCE = 4096
SLICE_BYTES = 8_000_000
#: Length of the character sequences, in bytes; a space marks either end of a word.
CHARACTERS = 4
#: Training texts that must hold a word or a sequence for it to have a vector.
LEAST_TEXTS = 3
#: Scale of the first component at the start, and share of words hidden in each training step.
START, HIDDEN_WORDS = 0.2, 0.2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class Words:
    """Distinct words of some texts: their character sequences as codes, and each text as word numbers."""

    def __init__(self, texts: list[bytes]):
        numbers = _Numbers()
        self.texts = []
        for text in texts:
            words = plain_words(text)
            self.texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        self.words, self.count = list(numbers), len(numbers)
        joined = np.frombuffer(b" " + b" ".join(numbers) + b" " * CHARACTERS, np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, numbers), np.int64, self.count)
        self.held = np.maximum(sizes + 3 - CHARACTERS, 1)  # of the word with one space on each side
        self.starts = np.cumsum(self.held) - self.held
        begin = np.cumsum(sizes + 1) - sizes - 1
        at = np.repeat(begin - self.starts, self.held) + np.arange(self.held.sum())
        self.codes = sum((joined[k : len(joined) - CHARACTERS + k] << np.uint64(8 * k) for k in range(CHARACTERS)), np.uint64(0))[at]

    def windows(self, texts: list[np.ndarray], step: int) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the overlapping windows, one column each, and the first window of each text.

        The last window of a text ends with it. A short text is filled up with ``count``.
        """
        lengths = np.array([len(t) for t in texts], np.int64)
        held = np.maximum(-(-(lengths - WINDOW) // step), 0) + 1
        first = np.concatenate(([0], np.cumsum(held)))[:-1]
        place = (np.arange(held.sum()) - np.repeat(first, held)) * step
        place = np.minimum(place, np.repeat(np.maximum(lengths - WINDOW, 0), held))
        begin = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        words = np.concatenate([*texts, np.zeros(WINDOW, np.int32)])
        at = place + np.arange(WINDOW)[:, None]
        found = words[np.minimum(np.repeat(begin, held) + at, len(words) - 1)]
        return np.where(at < np.repeat(lengths, held), found, self.count).astype(np.int32), first


class GatedNetwork:
    """Parameters of the network; training and scoring."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, seed: int = 0):
        """A network with vectors for what ``texts`` hold often enough, not yet trained.

        The first component of a vector starts as the association with label 1.
        """
        self.scale, self.shift = 1.0, 0.0
        draw = np.random.default_rng(seed)
        words = Words(texts)
        codes, at = np.unique(words.codes, return_inverse=True)
        word_texts, code_texts = np.zeros((2, words.count)), np.zeros((2, len(codes)))
        for text, label in zip(words.texts, labels.astype(int), strict=True):
            mine = np.unique(text)
            word_texts[label, mine] += 1
            code_texts[label, np.unique(at[ragged(words.starts[mine], words.held[mine])])] += 1
        known_words, known_codes = (np.flatnonzero(held.sum(axis=0) >= LEAST_TEXTS) for held in (word_texts, code_texts))
        self.words = {words.words[i]: n for n, i in enumerate(known_words.tolist())}
        self.codes = codes[known_codes]
        shape = {"word": (len(self.words) + 1, WIDTH), "char": (len(self.codes) + 1, WIDTH), "into": (WIDTH, 6 * HIDDEN),
                 "again": (2, HIDDEN, 3 * HIDDEN), "query": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (6 * HIDDEN,), "level": (1,)}
        scale = {"into": WIDTH**-0.5, "again": HIDDEN**-0.5, "query": 0.1, "out": 0.3}
        self.p = {k: draw.normal(0, scale.get(k, 0), shape[k]).astype(np.float32) for k in shape}
        totals = np.bincount(labels.astype(int), minlength=2)
        self.p["word"][:-1, 0] = START * association(word_texts[:, known_words], totals)
        self.p["char"][:-1, 0] = START * association(code_texts[:, known_codes], totals)

    def rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the distinct words and of their character sequences; the last row, of zeros, is for those without a vector."""
        word = np.fromiter((self.words.get(w, len(self.words)) for w in words.words), np.int64, words.count)
        if not len(self.codes):
            return word, np.zeros(len(words.codes), np.int64)
        char = np.minimum(np.searchsorted(self.codes, words.codes), len(self.codes) - 1)
        return word, np.where(self.codes[char] == words.codes, char, len(self.codes))

    def inputs(self, words: Words) -> np.ndarray:
        """The vector of each distinct word, and a last one of zeros for places without a word."""
        found = np.zeros((words.count + 1, WIDTH), np.float32)
        if words.count:
            word, char = self.rows(words)
            chars = np.add.reduceat(self.p["char"][char], words.starts, axis=0)
            found[:-1] = self.p["word"][word] + chars / np.sqrt(words.held, dtype=np.float32)[:, None]
        return found

    def run(self, projected: np.ndarray, at: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows; ``projected`` holds each word's part of the gates in both directions."""
        size = at.shape[1]
        states = np.zeros((2, WINDOW + 1, size, HIDDEN), np.float32)
        saved: list[list[tuple[np.ndarray, ...]]] = [[], []]
        for way in (0, 1):
            gates, again, h = projected[way], self.p["again"][way], states[way, 0]
            for t in range(WINDOW):
                given, held = gates[at[t if way == 0 else WINDOW - 1 - t]], h @ again
                both = sigmoid(given[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
                z, r = both[:, :HIDDEN], both[:, HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN :] + r * held[:, 2 * HIDDEN :])
                if keep:
                    saved[way].append((z, r, new, held[:, 2 * HIDDEN :]))
                h = new + z * (h - new)
                states[way, t + 1] = h
        query, out = self.p["query"].reshape(2, HIDDEN), self.p["out"].reshape(2, HIDDEN)
        ahead, back = states[0, 1:], states[1, :0:-1]
        score = ahead @ query[0] + back @ query[1] - 1e4 * (at == len(projected[0]) - 1)
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        value = ahead @ out[0] + back @ out[1]
        return (weight * value).sum(axis=0) + self.p["level"][0], {"states": states, "saved": saved, "weight": weight, "value": value}

    def projected(self, inputs: np.ndarray) -> np.ndarray:
        gates = inputs @ self.p["into"] + self.p["bias"]
        return np.ascontiguousarray(gates.reshape(-1, 2, 3 * HIDDEN).transpose(1, 0, 2))

    def gradients(self, words: Words, at: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss, texts joined by a soft maximum of their windows."""
        inputs = self.inputs(words)
        logits, kept = self.run(self.projected(inputs), at, keep=True)
        top = np.maximum.reduceat(logits, first)
        sizes = np.diff(np.append(first, len(logits)))
        share = np.exp(logits - np.repeat(top, sizes))
        share /= np.repeat(np.add.reduceat(share, first), sizes)
        text = np.add.reduceat(share * logits, first)
        slope = (np.repeat((sigmoid(text) - labels) * weights, sizes) * share).astype(np.float32)
        states, weight, value = kept["states"], kept["weight"], kept["value"]
        ahead, back = states[0, 1:], states[1, :0:-1]
        d_value = weight * slope
        d_score = d_value * (value - (weight * value).sum(axis=0))
        grad = {"level": np.array([slope.sum()]), "again": np.zeros_like(self.p["again"])}
        for name, d in (("out", d_value), ("query", d_score)):
            grad[name] = np.concatenate([np.tensordot(d, side, axes=2) for side in (ahead, back)])
        d_gates = np.zeros((len(inputs), 6 * HIDDEN), np.float32)
        for way in (0, 1):
            part = slice(way * HIDDEN, (way + 1) * HIDDEN)
            out, query, again = self.p["out"][part], self.p["query"][part], self.p["again"][way]
            d_h = np.zeros((at.shape[1], HIDDEN), np.float32)
            rows, found = [], []
            for t in range(WINDOW - 1, -1, -1):
                place = t if way == 0 else WINDOW - 1 - t
                d_h = d_h + d_value[place][:, None] * out + d_score[place][:, None] * query
                (z, r, new, held), before = kept["saved"][way][t], states[way, t]
                d_z = d_h * (before - new) * z * (1 - z)
                d_new = d_h * (1 - z) * (1 - new * new)
                d_r = d_new * held * r * (1 - r)
                d_held = np.concatenate((d_z, d_r, d_new * r), axis=1)
                grad["again"][way] += before.T @ d_held
                rows.append(at[place])
                found.append(np.concatenate((d_z, d_r, d_new), axis=1))
                d_h = d_h * z + d_held @ again.T
            d_gates[:, way * 3 * HIDDEN : (way + 1) * 3 * HIDDEN] = summed(np.concatenate(rows), np.concatenate(found), len(inputs))
        grad["bias"], grad["into"] = d_gates.sum(axis=0), inputs.T @ d_gates
        d_inputs = (d_gates @ self.p["into"].T)[:-1]
        word, char = self.rows(words)
        grad["word"] = summed(word, d_inputs, len(self.p["word"]))
        known = np.flatnonzero(char < len(self.codes))
        owner = np.repeat(np.arange(words.count), words.held)[known]
        spread = d_inputs / np.sqrt(words.held, dtype=np.float32)[:, None]
        grad["char"] = summed(char[known], spread[owner], len(self.p["char"]))
        grad["word"][-1], grad["char"][-1] = 0, 0
        return grad

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int, rate: float = 0.01, texts_at_once: int = 32, seed: int = 0) -> GatedNetwork:
        """Train with Adam; both classes weigh the same in total."""
        draw, labels = np.random.default_rng(seed), labels.astype(np.float64)
        weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        order = np.concatenate([draw.permutation(len(texts)) for _ in range(-(-steps * texts_at_once // len(texts)))])
        for done in range(1, steps + 1):
            chosen = order[(done - 1) * texts_at_once : done * texts_at_once]
            words = Words([texts[i] for i in chosen])
            at, first = words.windows(words.texts, TRAINING_STEP)
            at[draw.random(at.shape) < HIDDEN_WORDS] = words.count
            grad = self.gradients(words, at, first, labels[chosen], weights[chosen] / len(chosen))
            pace = rate * (1 - 0.9 * done / steps)
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= (pace * mean[k] / (1 - 0.9**done) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-6)).astype(np.float32)
        return self

    def calibrate(self, texts: list[bytes], labels: np.ndarray, rounds: int = 50) -> GatedNetwork:
        """Fit the scale and level of text logits to texts that the network was not trained on.

        The highest of many windows lies above most windows seen in training, which alone would
        mark too many texts. Newton steps on the logistic loss, held back by a weak prior.
        """
        found = np.clip(self.score(iter(texts)), 1e-9, 1 - 1e-9)
        x = np.stack([np.log(found / (1 - found)), np.ones(len(texts))])
        prior, at = np.array([1.0, 0.0]), np.array([1.0, 0.0])
        for _ in range(rounds):
            p = sigmoid(at @ x)
            slope = x @ (p - labels) + (at - prior)
            at = at - 0.5 * np.linalg.solve((x * p * (1 - p)) @ x.T + np.eye(2), slope)
        self.scale, self.shift = max(float(at[0]), 0.05), float(at[1])
        return self

    def score(self, texts: Iterator[bytes]) -> np.ndarray:
        """Probability of label 1 for each text, from its highest window; 0 for a text without words."""
        found, part, size = [np.zeros(0)], [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size > SLICE_BYTES:
                found.append(self._score(part))
                part, size = [], 0
        return np.concatenate([*found, self._score(part)]) if part else np.concatenate(found)

    def _score(self, texts: list[bytes]) -> np.ndarray:
        words = Words(texts)
        projected = self.projected(self.inputs(words))
        at, first = words.windows(words.texts, STEP)
        logits = np.concatenate([self.run(projected, at[:, i : i + WINDOWS_AT_ONCE])[0] for i in range(0, at.shape[1], WINDOWS_AT_ONCE)])
        empty = np.array([len(t) == 0 for t in words.texts])
        return np.where(empty, 0.0, sigmoid(self.scale * np.maximum.reduceat(logits, first).astype(np.float64) + self.shift))


def association(texts_with: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log odds of label 1 against 0 for each column of text counts, in standard errors."""
    share = np.log((texts_with + 1) / (totals[:, None] + 2))
    return (share[1] - share[0]) / np.sqrt((1 / (texts_with + 1)).sum(axis=0))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each row number, as a table of ``size`` rows."""
    total = np.zeros((size, values.shape[1]), np.float32)
    if len(rows):
        order = np.argsort(rows, kind="stable")
        ordered = rows[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        total[ordered[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return total
