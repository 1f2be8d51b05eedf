"""A gated recurrent network over symbols, in numpy, with a class-factored softmax.

Symbol s belongs to class s // MEMBERS. The network predicts the next class and
then the member within it, so a step costs two small softmaxes instead of one
over all symbols. Texts run side by side in lanes and in windows of a few steps;
a lane's state goes on from window to window and starts at zero with each text,
so a text of any length is scored as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

#: Classes, members of each, and units of the hidden state.
CLASSES, MEMBERS, HIDDEN = 24, 24, 16
SYMBOLS = CLASSES * MEMBERS
#: The symbol that ends a text; it is also what stands before the first one.
END = 0

SHAPES = {
    "inputs": (SYMBOLS, 3 * HIDDEN),
    "recurrent": (HIDDEN, 3 * HIDDEN),
    "class_weights": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "member_weights": (CLASSES, HIDDEN, MEMBERS),
    "member_bias": (CLASSES, MEMBERS),
}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def parts(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Named views into one flat array of all weights."""
    found, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        found[name] = weights[at : at + size].reshape(shape)
        at += size
    return found


def initial(counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Small random weights, with biases that already give each symbol its share of ``counts``."""
    weights = (np.random.default_rng(seed).standard_normal(SIZE) * 0.1).astype(np.float32)
    share = (counts.reshape(CLASSES, MEMBERS) + 0.5) / (counts.sum() + 0.5 * SYMBOLS)
    named = parts(weights)
    named["class_bias"][:] = np.log(share.sum(axis=1))
    named["member_bias"][:] = np.log(share / share.sum(axis=1, keepdims=True))
    named["class_weights"][:] = 0
    named["member_weights"][:] = 0
    return weights


def lanes(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and text numbers, one column for each lane; -1 where a lane has ended. Each text is in one lane, whole.

    There are no more lanes than the longest text fills, so the arrays stay in
    proportion to the texts.
    """
    lengths = [len(t) for t in texts]
    width = max(1, min(width, -(-sum(lengths) // max(lengths))))
    ends = [(0, lane) for lane in range(width)]
    place = []
    for number in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        start, lane = heapq.heappop(ends)
        place.append((number, lane, start))
        heapq.heappush(ends, (start + len(texts[number]), lane))
    symbols = np.full((max(e for e, _ in ends), width), -1, np.int32)
    owner = np.full(symbols.shape, -1, np.int32)
    for number, lane, start in place:
        symbols[start : start + len(texts[number]), lane] = texts[number]
        owner[start : start + len(texts[number]), lane] = number
    return symbols, owner


def _gate(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _windows(symbols: np.ndarray, owner: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Targets, inputs, text numbers and where a text goes on, for each window; lanes that have ended are left out."""
    before = np.concatenate([np.full((1, symbols.shape[1]), END, np.int32), symbols[:-1]])
    goes_on = np.concatenate([np.zeros((1, symbols.shape[1]), bool), owner[1:] == owner[:-1]])
    before = np.where(goes_on, before, END)
    order = np.argsort(-(symbols >= 0).sum(axis=0), kind="stable")
    for at in range(0, len(symbols), steps):
        cut = slice(at, at + steps)
        open_ = order[: int((symbols[at] >= 0).sum())]
        yield tuple(np.ascontiguousarray(a[cut][:, open_]) for a in (symbols, before, owner, goes_on))


class Network:
    """The network with its weights; ``train`` changes them."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.named = parts(self.weights)
        self.moments = np.zeros((2, SIZE), np.float32)
        self.updates = 0

    def _run(self, inputs: np.ndarray, goes_on: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The state before each step's target is known, for all steps."""
        recurrent = self.named["recurrent"]
        drive = self.named["inputs"][inputs]
        states = np.empty((len(inputs), inputs.shape[1], HIDDEN), np.float32)
        for t in range(len(inputs)):
            state = state * goes_on[t][:, None]
            inner = state @ recurrent
            gates = _gate(drive[t, :, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
            hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(drive[t, :, 2 * HIDDEN :] + reset * inner[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, hold, reset, fresh, inner[:, 2 * HIDDEN :]))
            state = fresh + hold * (state - fresh)
            states[t] = state
        return states

    def _members(self, targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The rows whose target is in each class."""
        of_class = targets // MEMBERS
        order = np.argsort(of_class, kind="stable")
        edges = np.searchsorted(of_class[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            if edges[c] < edges[c + 1]:
                yield c, order[edges[c] : edges[c + 1]]

    def score(self, texts: list[np.ndarray], width: int = 512, steps: int = 64) -> np.ndarray:
        """The natural log-probability of each text's symbols."""
        total = np.zeros(len(texts))
        if not texts:
            return total
        state = None
        for targets, inputs, owner, goes_on in _windows(*lanes(texts, width), steps):
            state = np.zeros((targets.shape[1], HIDDEN), np.float32) if state is None else state[: targets.shape[1]]
            states = self._run(inputs, goes_on, state)
            state = states[-1]
            real = targets.ravel() >= 0
            hidden, goal = states.reshape(-1, HIDDEN)[real], targets.ravel()[real]
            found = _log_softmax(hidden @ self.named["class_weights"] + self.named["class_bias"])
            chance = found[np.arange(len(goal)), goal // MEMBERS].astype(np.float64)
            for c, rows in self._members(goal):
                member = _log_softmax(hidden[rows] @ self.named["member_weights"][c] + self.named["member_bias"][c])
                chance[rows] += member[np.arange(len(rows)), goal[rows] % MEMBERS]
            total += np.bincount(owner.ravel()[real], chance, len(texts))
        return total

    def train(self, texts: list[np.ndarray], width: int = 128, steps: int = 32, rate: float = 0.01) -> None:
        """One pass of truncated backpropagation: gradients stay within a window, states do not."""
        if not texts:
            return
        state = None
        for targets, inputs, _, goes_on in _windows(*lanes(texts, width), steps):
            state = np.zeros((targets.shape[1], HIDDEN), np.float32) if state is None else state[: targets.shape[1]]
            state = self._learn(targets, inputs, goes_on, state, rate)

    def _learn(self, targets: np.ndarray, inputs: np.ndarray, goes_on: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        kept: list = []
        states = self._run(inputs, goes_on, state, kept)
        slopes = np.zeros(SIZE, np.float32)
        slope, named = parts(slopes), self.named
        real = np.flatnonzero(targets.ravel() >= 0)
        hidden, goal = states.reshape(-1, HIDDEN)[real], targets.ravel()[real]

        error = np.exp(_log_softmax(hidden @ named["class_weights"] + named["class_bias"]))
        error[np.arange(len(goal)), goal // MEMBERS] -= 1
        slope["class_weights"][:] = hidden.T @ error
        slope["class_bias"][:] = error.sum(axis=0)
        back = error @ named["class_weights"].T
        for c, rows in self._members(goal):
            error = np.exp(_log_softmax(hidden[rows] @ named["member_weights"][c] + named["member_bias"][c]))
            error[np.arange(len(rows)), goal[rows] % MEMBERS] -= 1
            slope["member_weights"][c] = hidden[rows].T @ error
            slope["member_bias"][c] = error.sum(axis=0)
            back[rows] += error @ named["member_weights"][c].T
        to_state = np.zeros((targets.size, HIDDEN), np.float32)
        to_state[real] = back
        to_state = to_state.reshape(states.shape)

        to_drive = np.empty((*targets.shape, 3 * HIDDEN), np.float32)
        later = np.zeros_like(state)
        for t in range(len(targets) - 1, -1, -1):
            before, hold, reset, fresh, inner = kept[t]
            now = to_state[t] + later
            to_fresh = now * (1 - hold) * (1 - fresh * fresh)
            to_inner = np.concatenate(
                [now * (before - fresh) * hold * (1 - hold), to_fresh * inner * reset * (1 - reset), to_fresh * reset], axis=1
            )
            to_drive[t, :, : 2 * HIDDEN] = to_inner[:, : 2 * HIDDEN]
            to_drive[t, :, 2 * HIDDEN :] = to_fresh
            slope["recurrent"] += before.T @ to_inner
            later = (now * hold + to_inner @ named["recurrent"].T) * goes_on[t][:, None]
        order = np.argsort(inputs.ravel(), kind="stable")
        used = inputs.ravel()[order]
        starts = np.flatnonzero(np.r_[True, used[1:] != used[:-1]])
        slope["inputs"][used[starts]] = np.add.reduceat(to_drive.reshape(-1, 3 * HIDDEN)[order], starts, axis=0)
        self._step(slopes / len(real), rate)
        return states[-1]

    def _step(self, slopes: np.ndarray, rate: float) -> None:
        """Adam, with the size of the whole gradient limited."""
        slopes *= min(1.0, 1.0 / (float(np.sqrt((slopes**2).sum())) + 1e-9))
        self.updates += 1
        mean, square = self.moments
        mean += 0.1 * (slopes - mean)
        square += 0.01 * (slopes**2 - square)
        self.weights -= rate * (mean / (1 - 0.9**self.updates)) / (np.sqrt(square / (1 - 0.99**self.updates)) + 1e-6)
