"""A character-level bidirectional LSTM with a CRF on top, in numpy.

It labels sequences of symbols of one fixed length. Each direction of the LSTM reads the
sequence once; both states at a place score its tags, and the CRF adds a score for each
pair of neighbouring tags. Training maximises the likelihood of whole tag sequences,
decoding finds the best one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Gradients = dict[str, np.ndarray]


class Memory(NamedTuple):
    """What the LSTM did, for the way back: symbols, gates, cells and states by step."""

    symbols: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class Tagger:
    def __init__(self, symbols: int, allowed: np.ndarray, hidden: int = 24, seed: int = 0) -> None:
        """``allowed[a, b]``: tag b may follow tag a."""
        draw, tags = np.random.default_rng(seed), len(allowed)
        self.hidden, self.barred = hidden, np.where(allowed, 0.0, -1e4)
        self.weights = {
            "symbol": draw.normal(0, 0.3, (2, symbols, 4 * hidden)),
            "state": draw.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "tag": draw.normal(0, 0.2, (2, hidden, tags)),
            "bias": np.zeros(tags),
            "pair": np.zeros((tags, tags)),
        }
        # A cell keeps what it holds until it learns otherwise.
        self.weights["symbol"][:, :, hidden:2 * hidden] += 1

    def read(self, rows: np.ndarray) -> tuple[np.ndarray, Memory]:
        """Tag scores (step, row, tag) of rows of symbols. The second direction reads backwards."""
        w, size = self.weights, self.hidden
        both = np.stack([rows.T, rows.T[::-1]], axis=1)
        steps, count = rows.shape[1], len(rows)
        gates = np.empty((steps, 2, count, 4 * size))
        cells, states = np.zeros((steps + 1, 2, count, size)), np.zeros((steps + 1, 2, count, size))
        way = np.arange(2)[:, None]
        for t in range(steps):
            z = w["symbol"][way, both[t]] + states[t] @ w["state"]
            gate = gates[t]
            gate[..., :3 * size] = 1 / (1 + np.exp(-z[..., :3 * size]))
            gate[..., 3 * size:] = np.tanh(z[..., 3 * size:])
            enter, keep, leave, new = np.split(gate, 4, axis=-1)
            cells[t + 1] = keep * cells[t] + enter * new
            states[t + 1] = leave * np.tanh(cells[t + 1])
        scores = states[1:, 0] @ w["tag"][0] + states[1:, 1][::-1] @ w["tag"][1] + w["bias"]
        return scores, Memory(both, gates, cells, states)

    def trace(self, memory: Memory, wanted: np.ndarray) -> Gradients:
        """Gradients of the weights below, from those of the tag scores."""
        w, size = self.weights, self.hidden
        states = memory.states[1:]
        out = {"symbol": np.zeros_like(w["symbol"]), "state": np.zeros_like(w["state"]), "bias": wanted.sum(axis=(0, 1)),
               "tag": np.stack([np.einsum("tbh,tbk->hk", states[:, 0], wanted),
                                np.einsum("tbh,tbk->hk", states[:, 1], wanted[::-1])])}
        to_state = np.stack([wanted @ w["tag"][0].T, wanted[::-1] @ w["tag"][1].T], axis=1)
        later_state, later_cell = np.zeros_like(states[0]), np.zeros_like(states[0])
        way = np.arange(2)[:, None]
        for t in range(len(states) - 1, -1, -1):
            enter, keep, leave, new = np.split(memory.gates[t], 4, axis=-1)
            shown = np.tanh(memory.cells[t + 1])
            of_state = to_state[t] + later_state
            of_cell = later_cell + of_state * leave * (1 - shown**2)
            z = np.concatenate([of_cell * new * enter * (1 - enter), of_cell * memory.cells[t] * keep * (1 - keep),
                                of_state * shown * leave * (1 - leave), of_cell * enter * (1 - new**2)], axis=-1)
            np.add.at(out["symbol"], (way, memory.symbols[t]), z)
            out["state"] += memory.states[t].transpose(0, 2, 1) @ z
            later_state, later_cell = z @ w["state"].transpose(0, 2, 1), of_cell * keep
        return out

    def gradients(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, Gradients]:
        """Mean negative log-likelihood of the tag rows, and its gradients."""
        scores, memory = self.read(rows)
        pair, steps, count = self.weights["pair"] + self.barred, rows.shape[1], len(rows)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + pair, axis=1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(pair + (scores[t + 1] + behind[t + 1])[:, None, :], axis=2)
        total = _log_sum(ahead[-1], axis=1)
        likely = np.exp(ahead + behind - total[:, None])
        own = tags.T
        at = np.arange(steps)[:, None], np.arange(count)
        loss = total.sum() - scores[(*at, own)].sum() - pair[own[:-1], own[1:]].sum()
        likely[(*at, own)] -= 1
        pairs = np.zeros_like(pair)
        for t in range(1, steps):
            pairs += np.exp(ahead[t - 1][:, :, None] + pair + (scores[t] + behind[t])[:, None, :] - total[:, None, None]).sum(axis=0)
        np.subtract.at(pairs, (own[:-1], own[1:]), 1)
        out = self.trace(memory, likely / count)
        return loss / count, out | {"pair": pairs / count}

    def fit(self, rows: np.ndarray, tags: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches, with a rate that falls to zero."""
        draw, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        last = rounds * -(-len(rows) // batch)
        for _ in range(rounds):
            order = draw.permutation(len(rows))
            for start in range(0, len(rows), batch):
                some, step = order[start:start + batch], step + 1
                for k, g in self.gradients(rows[some], tags[some])[1].items():
                    g = np.clip(g, -1, 1)
                    mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= rate * (1 - (step - 1) / last) * move

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        scores, _ = self.read(rows)
        pair, best = self.weights["pair"] + self.barred, scores[0]
        back = np.zeros(scores.shape, dtype=np.int64)
        for t in range(1, len(scores)):
            through = best[:, :, None] + pair
            back[t] = through.argmax(axis=1)
            best = through.max(axis=1) + scores[t]
        out = np.empty(rows.shape, dtype=np.int64)
        out[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            out[:, t - 1] = back[t][np.arange(len(rows)), out[:, t]]
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)
