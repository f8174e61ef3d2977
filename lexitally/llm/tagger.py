"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are read as classes (letters, digits, each sign), so the model
learns shapes and contexts rather than spellings. Texts are cut into
overlapping windows; the tag scores of all windows that cover a character are
averaged by how central it is in them, and one Viterbi search over the whole
stretch reconciles the windows.
"""

from __future__ import annotations

import numpy as np

WINDOW, STEP = 64, 32
HIDDEN = 16
BATCH, UPDATES, RATE = 64, 200, 0.03

_SIGNS = "@.+-_%()/:;,'\"=|#*&!?<>[]{}$~\\ \n\t"
#: Classes: 0 padding, 1 other, 2 lower case, 3 upper case, 4 digit, then each sign.
CLASSES = 5 + len(_SIGNS)
_CLASS_OF = np.ones(0x110000, np.uint8)
_CLASS_OF[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 2
_CLASS_OF[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 3
_CLASS_OF[[ord(c) for c in "0123456789"]] = 4
_CLASS_OF[[ord(c) for c in _SIGNS]] = np.arange(5, CLASSES)


def classes_of(text: str) -> np.ndarray:
    return _CLASS_OF[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(x - most).sum(axis))


class SpanTagger:
    """Tags each character as outside (0), or as the first or a further one of a span of kind k (2k+1, 2k+2)."""

    def __init__(self, kinds: int):
        self.tags = 2 * kinds + 1
        draw = np.random.default_rng(11).normal
        self.weights = {"out": draw(0, 0.2, (2 * HIDDEN, self.tags)), "bias": np.zeros(self.tags)}
        for side in "fb":
            self.weights[f"x{side}"] = draw(0, 0.2, (CLASSES, 4 * HIDDEN))
            self.weights[f"x{side}"][:, HIDDEN : 2 * HIDDEN] += 0.5  # start by remembering
            self.weights[f"h{side}"] = draw(0, 0.2, (HIDDEN, 4 * HIDDEN))
        self.weights["moves"] = np.zeros((self.tags, self.tags))
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}
        tag = np.arange(self.tags)
        inside = (tag > 0) & (tag % 2 == 0)  # follows only its own first or further tag
        same = (tag[:, None] + 1) // 2 == (tag + 1) // 2
        self._barred = np.where(inside & ~same, np.float32(-1e4), np.float32(0))

    def _run(self, side: str, x: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for class rows ``x`` (batch by time), and what training needs, if asked."""
        w, u = self.weights[f"x{side}"], self.weights[f"h{side}"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, steps = np.empty((*x.shape, HIDDEN), np.float32), []
        for t in range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1):
            z = w[x[:, t]] + h @ u
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[:, t] = h
            if training:
                steps.append((t, i, f, o, g, squashed, *before))
        return states, steps

    def _emissions(self, x: np.ndarray, training: bool = False) -> tuple[np.ndarray, np.ndarray, dict]:
        runs = {side: self._run(side, x, training) for side in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, runs

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean CRF loss of a batch."""
        scores, states, runs = self._emissions(x, training=True)
        moves = self.weights["moves"] + self._barred
        n, length, tags = scores.shape
        ahead, behind = scores.copy(), np.zeros_like(scores)
        ahead[:, 0] += self._barred[0]
        for t in range(1, length):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        d_scores = np.exp(ahead + behind - total)
        pairs = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[..., None]
        d_moves = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_moves, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        d_scores[np.arange(n)[:, None], np.arange(length), y] -= 1
        found = {"moves": d_moves, "bias": d_scores.sum((0, 1)), "out": np.tensordot(states, d_scores, ([0, 1], [0, 1]))}
        d_states = d_scores @ self.weights["out"].T
        one_of = np.eye(CLASSES, dtype=np.float32)
        for side, part in (("f", d_states[..., :HIDDEN]), ("b", d_states[..., HIDDEN:])):
            u = self.weights[f"h{side}"]
            d_x, d_u = np.zeros_like(self.weights[f"x{side}"]), np.zeros_like(u)
            d_h = d_c = np.zeros((n, HIDDEN), np.float32)
            for t, i, f, o, g, squashed, h_before, c_before in reversed(runs[side][1]):
                d_h = d_h + part[:, t]
                d_c = d_c + d_h * o * (1 - squashed**2)
                d_z = [d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)]
                d_z = np.concatenate(d_z, axis=1)
                d_x += one_of[x[:, t]].T @ d_z
                d_u += h_before.T @ d_z
                d_h, d_c = d_z @ u.T, d_c * f
            found[f"x{side}"], found[f"h{side}"] = d_x, d_u
        return {name: gradient / n for name, gradient in found.items()}

    def train(self, x: np.ndarray, y: np.ndarray) -> SpanTagger:
        """Fit class rows ``x`` to tags ``y`` (windows by characters) by Adam steps over random batches."""
        drawn = np.random.default_rng(3)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, UPDATES + 1):
            rows = drawn.integers(0, len(x), BATCH)
            rate = RATE * min(1.0, 2 * (1 - step / (UPDATES + 1)))
            for name, gradient in self._gradients(x[rows], y[rows]).items():
                gradient = np.clip(gradient, -1, 1)
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.01 * (gradient**2 - second[name])
                mean, spread = first[name] / (1 - 0.9**step), second[name] / (1 - 0.99**step)
                self.weights[name] -= (rate * mean / (np.sqrt(spread) + 1e-6)).astype(np.float32)
        return self

    def tag(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """Tags of stretches of character classes, each decoded as a whole from overlapping windows.

        Memory follows the number of stretches times the length of the longest.
        """
        if not stretches:
            return []
        starts = [range(0, max(1, len(s) - WINDOW + STEP), STEP) for s in stretches]
        x = np.zeros((sum(map(len, starts)), WINDOW), np.uint8)
        places = [(k, start) for k, some in enumerate(starts) for start in some]
        for row, (k, start) in zip(x, places):
            part = stretches[k][start : start + WINDOW]
            row[: len(part)] = part
        central = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
        scores = [np.zeros((len(s), self.tags), np.float32) for s in stretches]
        weights = [np.zeros((len(s), 1), np.float32) for s in stretches]
        for begin in range(0, len(x), 2048):
            emissions = self._emissions(x[begin : begin + 2048])[0] * central
            for (k, start), some in zip(places[begin : begin + 2048], emissions):
                end = min(len(stretches[k]), start + WINDOW)
                scores[k][start:end] += some[: end - start]
                weights[k][start:end] += central[: end - start]
        return self._best_paths([some / weight for some, weight in zip(scores, weights)])

    def _best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        lengths = np.array([len(s) for s in scores])
        padded = np.zeros((len(scores), lengths.max(initial=0), self.tags), np.float32)
        for row, s in zip(padded, scores):
            row[: len(s)] = s
        moves = self.weights["moves"] + self._barred
        best = padded[:, 0] + self._barred[0]
        came = np.zeros(padded.shape, np.uint8)
        last = np.where(lengths == 1, best.argmax(1), 0)
        for t in range(1, padded.shape[1]):
            options = best[:, :, None] + moves
            came[:, t] = options.argmax(1)
            best = options.max(1) + padded[:, t]
            last = np.where(lengths == t + 1, best.argmax(1), last)
        paths = np.zeros(padded.shape[:2], np.uint8)
        rows = np.arange(len(scores))
        for t in range(padded.shape[1] - 1, -1, -1):
            paths[:, t] = last
            last = np.where(t < lengths, came[rows, t, last], last)
        return [path[:length] for path, length in zip(paths, lengths)]


def spans_of(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of each tagged span."""
    starts = np.flatnonzero(tags % 2 == 1)
    outside = np.flatnonzero(np.append(tags, 0) % 2 + (np.append(tags, 0) == 0) > 0)
    ends = outside[np.searchsorted(outside, starts, "right")] if len(starts) else starts
    return [((int(tags[s]) - 1) // 2, int(s), int(e)) for s, e in zip(starts, ends)]


def with_neighbours(x: np.ndarray, y: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``count`` windows in which a labelled span has others, or short numbers, right beside it.

    Texts rarely show this, and a tagger that never saw it takes such a row of spans for one.
    """
    draw = np.random.default_rng(5)
    places = [(k, s, e) for k, tags in enumerate(y) for _, s, e in spans_of(tags) if e < WINDOW]
    if not places:
        return x, y
    by_kind: dict[int, list[np.ndarray]] = {}
    for k, s, e in places:
        by_kind.setdefault(int(y[k, s]), []).append(np.stack([x[k, s:e], y[k, s:e]]))
    kinds, space = sorted(by_kind), np.array([[classes_of(" ")[0]], [0]], np.uint8)
    more = np.zeros((2, count, WINDOW), np.uint8)
    for n in range(count):
        k, s, e = places[draw.integers(len(places))]
        row = [np.stack([x[k, :s], y[k, :s]])]
        for place in range(draw.integers(2, 4)):
            some = by_kind[kinds[draw.integers(len(kinds))]]
            number = np.array([[classes_of("0")[0]], [0]], np.uint8).repeat(draw.integers(1, 7), 1)
            row += [space] * (place > 0) + [number if draw.random() < 0.25 else some[draw.integers(len(some))]]
        whole = np.concatenate([*row, np.stack([x[k, e:], y[k, e:]])], axis=1)
        part = whole[:, draw.integers(max(1, whole.shape[1] - WINDOW + 1)) :][:, :WINDOW]
        more[:, n, : part.shape[1]] = part
    return np.concatenate([x, more[0]]), np.concatenate([y, more[1]])
