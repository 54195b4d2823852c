"""A bidirectional LSTM in numpy that labels every item of a sequence with the probability of a class.

Both directions run in one loop; the second one reads each sequence from its
own end, so that padding always comes last and never reaches an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Padded items that are labelled at once.
_CELLS = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, (item, sequence, ...), and the place of each item when read from the end."""
    longest = max(map(len, sequences))
    items = np.zeros((longest, len(sequences), *sequences[0].shape[1:]), np.float32)
    back = np.tile(np.arange(longest)[:, None], len(sequences))
    for j, sequence in enumerate(sequences):
        items[:len(sequence), j] = sequence
        back[:len(sequence), j] = np.arange(len(sequence))[::-1]
    return items, back


class SequenceLabeller:
    """Weights: ``enter`` makes items dense, ``read`` and ``recall`` drive the gates, ``leave`` gives the label."""

    def __init__(self, features: int, width: int = 32, seed: int = 0):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.width = width
        self.weights = {"enter": weights(features, width), "enter_bias": np.zeros(width, np.float32),
                        "read": weights(2, width, 4 * width), "recall": weights(2, width, 4 * width),
                        "gate_bias": np.zeros((2, 1, 4 * width), np.float32),
                        "leave": weights(3 * width, 1)[:, 0], "leave_bias": np.zeros(1, np.float32)}
        self.weights["gate_bias"][..., width:2 * width] = 1  # remember at first

    def _forward(self, items: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, tuple]:
        w, n = self.weights, self.width
        columns = np.arange(items.shape[1])
        dense = np.tanh(items @ w["enter"] + w["enter_bias"])
        both = np.stack([dense, dense[back, columns]], 1)
        driven = both @ w["read"] + w["gate_bias"]
        hidden = np.zeros((len(items) + 1, 2, items.shape[1], n), np.float32)
        cells, gates = np.zeros_like(hidden), np.empty_like(driven)
        for t in range(len(items)):
            g = driven[t] + hidden[t] @ w["recall"]
            gates[t, ..., :3 * n], gates[t, ..., 3 * n:] = _sigmoid(g[..., :3 * n]), np.tanh(g[..., 3 * n:])
            enter, keep, show, new = np.split(gates[t], 4, axis=-1)
            cells[t + 1] = keep * cells[t] + enter * new
            hidden[t + 1] = show * np.tanh(cells[t + 1])
        context = np.concatenate([hidden[1:, 0], hidden[1:, 1][back, columns], dense], -1)
        return _sigmoid(context @ w["leave"] + w["leave_bias"]), (dense, both, hidden, cells, gates, context)

    def _gradients(self, items: np.ndarray, back: np.ndarray, labels: np.ndarray,
                   counted: np.ndarray) -> dict[str, np.ndarray]:
        w, n, columns = self.weights, self.width, np.arange(items.shape[1])
        found, (dense, both, hidden, cells, gates, context) = self._forward(items, back)
        error = (found - labels) * counted / counted.sum()
        of_context = error[..., None] * w["leave"]
        of_hidden = np.stack([of_context[..., :n], of_context[..., n:2 * n][back, columns]], 1)
        of_gates, later, of_cell = np.empty_like(gates), 0, 0
        for t in range(len(items) - 1, -1, -1):
            enter, keep, show, new = np.split(gates[t], 4, axis=-1)
            shown, h = np.tanh(cells[t + 1]), of_hidden[t] + later
            of_cell = of_cell + h * show * (1 - shown ** 2)
            of_gates[t] = np.concatenate([of_cell * new * enter * (1 - enter), of_cell * cells[t] * keep * (1 - keep),
                                          h * shown * show * (1 - show), of_cell * enter * (1 - new ** 2)], -1)
            later, of_cell = of_gates[t] @ w["recall"].transpose(0, 2, 1), of_cell * keep
        of_both = of_gates @ w["read"].transpose(0, 2, 1)
        of_dense = (of_context[..., 2 * n:] + of_both[:, 0] + of_both[:, 1][back, columns]) * (1 - dense ** 2)
        return {"enter": np.tensordot(items, of_dense, ((0, 1), (0, 1))), "enter_bias": of_dense.sum((0, 1)),
                "read": np.einsum("tdbi,tdbg->dig", both, of_gates, optimize=True),
                "recall": np.einsum("tdbi,tdbg->dig", hidden[:-1], of_gates, optimize=True),
                "gate_bias": of_gates.sum((0, 2))[:, None], "leave": np.tensordot(error, context, ((0, 1), (0, 1))),
                "leave_bias": error.sum()[None]}

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> None:
        """Learn from labelled sequences by the Adam method, with a rate that falls to nothing."""
        draw, done = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        sizes = np.array([len(s) for s in sequences])
        steps = rounds * -(-len(sequences) // batch)
        for _ in range(rounds):
            order = np.argsort(sizes * draw.uniform(0.7, 1.4, len(sizes)))  # about alike in length, to pad little
            for begin in draw.permutation(range(0, len(order), batch)):
                chosen, done = order[begin:begin + batch], done + 1
                items, back = _padded([sequences[i] for i in chosen])
                counted, _ = _padded([np.ones(len(sequences[i])) for i in chosen])
                wanted, _ = _padded([labels[i] for i in chosen])
                for name, g in self._gradients(items, back, wanted, counted).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g ** 2
                    step = mean[name] / (1 - 0.9 ** done) / (np.sqrt(square[name] / (1 - 0.99 ** done)) + 1e-8)
                    self.weights[name] -= (rate * (1 - done / (steps + 1)) * step).astype(np.float32)

    def label(self, sequences: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """The number of each sequence and the probabilities of its items, those of similar length together."""
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: -len(sequences[i]))
        while order:
            size = max(1, _CELLS // len(sequences[order[0]]))
            chosen, order = order[:size], order[size:]
            found, _ = self._forward(*_padded([sequences[i] for i in chosen]))
            yield from ((i, found[:len(sequences[i]), j]) for j, i in enumerate(chosen))
