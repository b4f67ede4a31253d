"""A gated recurrent network over word symbols with a class-factored output, in numpy.

Symbols ``0 .. classes * members - 1`` are frequent words in classes of
``members`` each; those above are classes of one. A symbol's probability is that
of its class times its own within the class, so a step costs the square root of
the vocabulary. Many documents are read side by side in lanes, and a lane's state
goes on from window to window until its document ends.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

WINDOW = 32
# Lanes that training reads side by side, at most.
WIDTH = 128


@dataclass
class RecurrentModel:
    """Weights: inputs' share of the three gates, the state's share, classes, class members."""

    inputs: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.classes, self.members]

    @property
    def start(self) -> int:
        """The input before a document's first symbol."""
        return len(self.inputs) - 1


def new_model(counts: np.ndarray, classes: int, members: int, hidden: int) -> RecurrentModel:
    """A model that begins with each symbol at its share of ``counts``; the last output row is a bias."""
    rng = np.random.default_rng(5)
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    own = counts[: classes * members].reshape(classes, members) + 0.5
    by_class = np.concatenate([own.sum(axis=1), counts[classes * members :] + 0.5])
    out, inner = small(hidden + 1, len(by_class)), small(classes, hidden + 1, members)
    out[-1], inner[:, -1] = np.log(by_class / by_class.sum()), np.log(own / own.sum(axis=1, keepdims=True))
    return RecurrentModel(small(len(counts) + 1, 3 * hidden), small(hidden, 3 * hidden), out, inner)


def lanes(symbols: np.ndarray, offsets: np.ndarray, start: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents laid end to end in lanes of about equal length: inputs, targets, document numbers by [step, lane].

    There are only as many lanes, up to ``width``, as the documents fill to the
    length of the longest one. A place without a document has number -1.
    """
    sizes = np.diff(offsets)
    width = max(1, min(width, -(-len(symbols) // max(1, sizes.max(initial=0)))))
    loads = [(0, lane) for lane in range(width)]
    begins, lane_of = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for doc in np.argsort(-sizes, kind="stable"):
        load, lane = loads[0]
        begins[doc], lane_of[doc] = load, lane
        heapq.heapreplace(loads, (load + int(sizes[doc]), lane))
    steps = max(load for load, _ in loads)
    inputs, targets = np.full((steps, width), start, np.int32), np.zeros((steps, width), np.int32)
    docs = np.full((steps, width), -1, np.int32)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    place = begins[doc] + np.arange(len(symbols)) - offsets[doc], lane_of[doc]
    docs[place], targets[place] = doc, symbols
    before = np.roll(symbols, 1)
    before[offsets[:-1][sizes > 0]] = start
    inputs[place] = before
    return inputs, targets, docs


def read_window(model: RecurrentModel, inputs: np.ndarray, h: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step; ``keep`` gets what the backward pass needs."""
    hidden = h.shape[1]
    # One block for each gate, so that every step works on unbroken memory.
    table, state = (_by_gate(weights, hidden) for weights in (model.inputs, model.state))
    gates = np.stack([part[inputs] for part in table])
    states = np.empty((*inputs.shape, hidden), np.float32)
    begins = inputs == model.start
    for t in range(len(inputs)):
        if begins[t].any():
            h = h * ~begins[t][:, None]
        from_state = h @ state
        zr = gates[:2, t] + from_state[:2]
        np.exp(np.negative(zr, out=zr), out=zr)
        zr += 1
        z, r = np.reciprocal(zr, out=zr)
        new = r * from_state[2]
        new += gates[2, t]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((h, z, r, new, from_state[2]))
        h = np.subtract(h, new, out=states[t])
        h *= z
        h += new
    return states


def _by_gate(weights: np.ndarray, hidden: int) -> np.ndarray:
    return np.ascontiguousarray(weights.reshape(-1, 3, hidden).swapaxes(0, 1))


def log_shares(model: RecurrentModel, states: np.ndarray, targets: np.ndarray, grads: RecurrentModel | None = None):
    """Natural-log probability of each target after its state; with ``grads``, also the loss's slope by state."""
    classes, hidden, members = model.members.shape
    of_class = np.where(targets < classes * members, targets // members, targets - classes * members + classes).astype(np.int16)
    order = np.argsort(of_class, kind="stable")
    of_class, targets = of_class[order], targets[order]
    bounds = np.searchsorted(of_class, np.arange(classes + 1))
    framed = np.ones((len(states), hidden), np.float32)
    framed[:, :-1] = states[order]

    def softmax(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
        """Logs of the picked rows' shares in each column; with ``grads``, ``logits`` becomes the loss's slope."""
        columns = np.arange(len(picked))
        logits -= logits.max(axis=0)
        at = logits[picked, columns]
        np.exp(logits, out=logits)
        total = logits.sum(axis=0)
        if grads is not None:
            logits /= total
            logits[picked, columns] -= 1
        return at - np.log(total)

    outer = model.classes.T @ framed.T
    sorted_logs = softmax(outer, of_class)
    inner = np.empty((members, bounds[-1]), np.float32)
    parts = [(c, slice(bounds[c], bounds[c + 1])) for c in range(classes) if bounds[c] < bounds[c + 1]]
    for c, some in parts:
        inner[:, some] = model.members[c].T @ framed[some].T
    if parts:
        sorted_logs[: bounds[-1]] += softmax(inner, targets[: bounds[-1]] % members)
    logs = np.empty_like(sorted_logs)
    logs[order] = sorted_logs
    if grads is None:
        return logs
    grads.classes += (outer @ framed).T
    sorted_slope = outer.T @ model.classes[:-1].T
    for c, some in parts:
        grads.members[c] += (inner[:, some] @ framed[some]).T
        sorted_slope[some] += inner[:, some].T @ model.members[c][:-1].T
    slope = np.empty_like(sorted_slope)
    slope[order] = sorted_slope
    return logs, slope


def score_documents(model: RecurrentModel, symbols: np.ndarray, offsets: np.ndarray, width: int = 256) -> np.ndarray:
    """Log10 probability of each whole document's symbols."""
    total = np.zeros(len(offsets) - 1)
    if not len(symbols):
        return total
    inputs, targets, docs = lanes(symbols, offsets, model.start, width)
    h = np.zeros((inputs.shape[1], len(model.state)), np.float32)
    for first in range(0, len(inputs), WINDOW):
        part = slice(first, first + WINDOW)
        states = read_window(model, inputs[part], h)
        h = states[-1]
        used = docs[part] >= 0
        logs = log_shares(model, states[used], targets[part][used])
        total += np.bincount(docs[part][used], logs, len(total))
    return total / np.log(10)


class Trainer:
    """Backpropagation through windows of ``WINDOW`` steps, with Adam; the state is carried over, its slope is not."""

    def __init__(self, model: RecurrentModel, rate: float) -> None:
        self.model, self.rate, self.turn = model, rate, 0
        self._first, self._second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))

    def read(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Learn from whole documents, once.

        They are laid end to end and cut into lanes of equal length, so that one
        very long document takes no longer than many short ones.
        """
        before = np.roll(symbols, 1)
        before[offsets[:-1][np.diff(offsets) > 0]] = self.model.start
        width = max(1, min(WIDTH, len(symbols) // WINDOW))
        steps = -(-len(symbols) // width)
        inputs, targets = np.full((2, width * steps), self.model.start, np.int32)
        inputs[: len(symbols)], targets[: len(symbols)] = before, symbols
        used = np.arange(width * steps) < len(symbols)
        inputs, targets, used = (x.reshape(width, steps).T for x in (inputs, targets, used))
        h = np.zeros((width, len(self.model.state)), np.float32)
        for first in range(0, steps, WINDOW):
            part = slice(first, first + WINDOW)
            h = self._learn(np.ascontiguousarray(inputs[part]), targets[part], used[part], h)

    def _learn(self, inputs: np.ndarray, targets: np.ndarray, used: np.ndarray, h: np.ndarray) -> np.ndarray:
        kept: list = []
        states = read_window(self.model, inputs, h, kept)
        grads = RecurrentModel(*(np.zeros_like(w) for w in self.model.weights))
        slopes = np.zeros_like(states)
        slopes[used] = log_shares(self.model, states[used], targets[used], grads)[1]
        _backward(self.model, grads, inputs, kept, slopes)
        self.turn += 1
        step = self.rate * np.sqrt(1 - 0.99**self.turn) / (1 - 0.9**self.turn)
        for weights, g, first, second in zip(self.model.weights, grads.weights, self._first, self._second):
            g /= max(1, used.sum())
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            weights -= np.float32(step) * first / (np.sqrt(second) + np.float32(1e-8))
        return states[-1]


def _backward(model: RecurrentModel, grads: RecurrentModel, inputs: np.ndarray, kept: list, slopes: np.ndarray) -> None:
    """Add the slopes of the gates' weights, from the window's last step to its first."""
    hidden = slopes.shape[2]
    back = np.ascontiguousarray(_by_gate(model.state, hidden).swapaxes(1, 2))
    # Slopes of the three gates by the state's share, and of the last one by the input's.
    gates = np.empty((4, *slopes.shape), np.float32)
    after = np.zeros_like(slopes[0])
    for t in range(len(inputs) - 1, -1, -1):
        h, z, r, new, from_state = kept[t]
        d_z, d_r, d_reset, d_new = gates[:, t]
        slope = slopes[t] + after
        passed = slope * z
        np.subtract(slope, passed, out=d_new)
        d_new *= 1 - new * new
        np.multiply(passed, h - new, out=d_z)
        d_z *= 1 - z
        np.multiply(d_new, r, out=d_reset)
        np.multiply(d_reset, from_state, out=d_r)
        d_r *= 1 - r
        passed += (gates[:3, t] @ back).sum(axis=0)
        after = passed * (inputs[t] != model.start)[:, None]
    gates = gates.reshape(4, -1, hidden)
    before = np.concatenate([step[0] for step in kept]).T
    grads.state += np.hstack([before @ gate for gate in gates[:3]])
    flat = inputs.ravel()
    order = np.argsort(flat, kind="stable")
    runs = np.nonzero(np.diff(flat[order], prepend=-1))[0]
    by_input = np.hstack([gates[0], gates[1], gates[3]])[order]
    grads.inputs[flat[order][runs]] += np.add.reduceat(by_input, runs, axis=0)
