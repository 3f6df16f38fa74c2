"""A small gated recurrent network over word classes, with a class-factored output, in numpy.

P(word) = P(class | state) * P(word | class, state) for words with a row of their own; the other
classes only predict that one of their many words comes, whichever it is.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> None:
    """1 / (1 + exp(-x)) in place; the hyperbolic tangent can't overflow."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


class GatedNetwork:
    """``classes`` inputs and outputs; the first ``listed`` of them hold up to ``members`` words each."""

    def __init__(self, classes: int, listed: int, members: int, hidden: int = 16):
        rng = np.random.default_rng(0)
        self.hidden, self.listed = hidden, listed
        self.p = {"input": 0.1 * rng.normal(size=(classes + 1, 3 * hidden)), "state": rng.normal(size=(hidden, 3 * hidden)) / hidden ** 0.5,
                  "classes": 0.05 * rng.normal(size=(hidden, classes)), "class_bias": np.zeros(classes),
                  "words": 0.05 * rng.normal(size=(listed, hidden, members)), "word_bias": np.zeros((listed, members))}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.start = classes  # the input before the first word

    def states(self, inputs: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each step of ``inputs`` (steps x texts) from ``h``, and what the way back needs.

        Inside, a step's values lie side by side by hidden unit, so that each gate is one block.
        """
        n, shape = self.hidden, (len(inputs), self.hidden, inputs.shape[1])
        known = np.ascontiguousarray(self.p["input"][inputs].transpose(0, 2, 1))
        weights = np.ascontiguousarray(self.p["state"].T)
        states = np.empty((shape[0] + 1, *shape[1:]), np.float32)
        gates, new, recalled = np.empty((shape[0], 2 * n, shape[2]), np.float32), np.empty(shape, np.float32), np.empty(shape, np.float32)
        states[0] = h.T
        for x, before, after, gate, candidate, own in zip(known, states, states[1:], gates, new, recalled):
            s = weights @ before
            own[:] = s[2 * n:]
            np.add(x[:2 * n], s[:2 * n], out=gate)
            _sigmoid(gate)
            np.multiply(gate[n:], own, out=candidate)
            candidate += x[2 * n:]
            np.tanh(candidate, out=candidate)
            np.subtract(before, candidate, out=after)
            after *= gate[:n]
            after += candidate
        return np.ascontiguousarray(states[1:].transpose(0, 2, 1)), (states[:-1], gates[:, :n], gates[:, n:], new, recalled)

    def _by_class(self, classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Places of the words with a row of their own, class by class, and each class's part of them."""
        order = np.argsort(classes.astype(np.int16), kind="stable")
        borders = np.searchsorted(classes[order], np.arange(self.listed + 1)).tolist()
        return order[:borders[-1]], [(c, slice(a, b)) for c, (a, b) in enumerate(zip(borders, borders[1:])) if a < b]

    def log_probability(self, states: np.ndarray, classes: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Natural log probability of each word, given the state before it (flat arrays)."""
        out = np.empty(len(classes), states.dtype)
        for begin in range(0, len(classes), 2_048):  # as many as a processor's cache holds
            part = slice(begin, begin + 2_048)
            logits = self.p["classes"].T @ states[part].T
            logits += self.p["class_bias"][:, None]
            logits -= logits.max(axis=0)
            out[part] = logits[classes[part], np.arange(logits.shape[1])]
            out[part] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        at, parts = self._by_class(classes)
        own, which, more = states[at], members[at], np.empty(len(at), states.dtype)
        for c, part in parts:
            logits = self.p["words"][c].T @ own[part].T
            logits += self.p["word_bias"][c][:, None]
            more[part] = logits[which[part], np.arange(logits.shape[1])]
            more[part] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        out[at] += more
        return out

    def train(self, classes: np.ndarray, members: np.ndarray, window: int = 24, rounds: int = 2, rate: float = 0.01) -> None:
        """Truncated backpropagation over parallel streams (steps x streams); the state is carried
        from window to window, gradients are not.  Adam steps."""
        weights = np.concatenate([v.ravel() for v in self.p.values()])
        ends = np.cumsum([v.size for v in self.p.values()])
        self.p = {k: weights[end - v.size:end].reshape(v.shape) for (k, v), end in zip(self.p.items(), ends)}
        first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
        for _ in range(rounds):
            h = np.zeros((classes.shape[1], self.hidden), np.float32)
            before = np.full(classes.shape[1], self.start)
            for begin in range(0, len(classes), window):
                want, which = classes[begin:begin + window], members[begin:begin + window]
                inputs = np.concatenate([before[None], want[:-1]])
                before = want[-1]
                states, trace = self.states(inputs, h)
                h = states[-1]
                slopes = self._slopes(inputs, states, trace, want, which)
                g = np.concatenate([slopes[k].ravel() for k in self.p])
                step += 1
                np.clip(g, -1, 1, out=g)
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                scale = rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                weights -= scale * first / (np.sqrt(second) + 1e-6)

    def _slopes(self, inputs, states, trace, want, which) -> dict[str, np.ndarray]:
        n, texts = self.hidden, want.shape[1]
        classes, members = want.ravel(), which.ravel()
        flat = np.ones((len(classes), n + 1), np.float32)  # the last column stands for the biases
        flat[:, :n] = states.reshape(-1, n)
        error = np.concatenate([self.p["classes"], self.p["class_bias"][None]]).T @ flat.T
        error -= error.max(axis=0)
        np.exp(error, out=error)
        error /= error.sum(axis=0) * texts
        error[classes, np.arange(len(classes))] -= 1 / texts
        output = (error @ flat).T
        back = error.T @ self.p["classes"].T

        # Words of one class lie side by side, so that only the products need a step for each class.
        at, parts = self._by_class(classes)
        weights = np.concatenate([self.p["words"], self.p["word_bias"][:, None]], axis=1)
        own, error, words = flat[at], np.empty((len(at), weights.shape[2]), weights.dtype), np.zeros_like(weights)
        for c, part in parts:
            np.matmul(own[part], weights[c], out=error[part])
        np.exp(error, out=error)
        error /= (error @ np.ones(error.shape[1], error.dtype) * texts)[:, None]
        error[np.arange(len(at)), members[at]] -= 1 / texts
        more = np.empty((len(at), n), error.dtype)
        for c, part in parts:
            np.matmul(own[part].T, error[part], out=words[c])
            np.matmul(error[part], self.p["words"][c].T, out=more[part])
        back[at] += more

        # What a slope of the state after a step means for both gates and the new state.
        h, z, r, new, recalled = trace
        d_new = (1 - z) * (1 - new * new)
        d_state = np.concatenate([(h - new) * z * (1 - z), d_new * recalled * r * (1 - r), d_new * r], axis=1).reshape(len(h), 3, n, texts)
        later = np.ascontiguousarray(back.reshape(states.shape).transpose(0, 2, 1))
        for t in reversed(range(len(inputs))):
            d_state[t] *= later[t]
            if t:
                later[t - 1] += later[t] * z[t]
                later[t - 1] += self.p["state"] @ d_state[t].reshape(3 * n, texts)
        d_state = d_state.reshape(len(h), 3 * n, texts).transpose(1, 0, 2).reshape(3 * n, -1)
        d_input = np.concatenate([d_state[:2 * n], (later * d_new).transpose(1, 0, 2).reshape(n, -1)])
        seen = np.zeros((inputs.size, len(self.p["input"])), np.float32)
        seen[np.arange(inputs.size), inputs.ravel()] = 1
        return {"input": (d_input @ seen).T, "state": (d_state @ h.transpose(0, 2, 1).reshape(-1, n)).T,
                "classes": output[:n], "class_bias": output[n], "words": words[:, :n], "word_bias": words[:, n]}

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]], window: int = 64, together: int = 512) -> np.ndarray:
        """Natural log probability of each whole text, given as its words' classes and members."""
        out, order = np.zeros(len(texts)), sorted(range(len(texts)), key=lambda i: -len(texts[i][0]))
        for begin in range(0, len(order), together):
            group = order[begin:begin + together]
            sizes = np.array([len(texts[i][0]) for i in group])
            h, before = np.zeros((len(group), self.hidden), np.float32), np.full(len(group), self.start)
            for at in range(0, sizes[0], window):
                n = int((sizes > at).sum())  # longest first, so those that go on are in front
                steps = min(window, sizes[0] - at)
                classes, members = np.zeros((2, steps, n), np.int64)
                for j in range(n):
                    own = texts[group[j]]
                    part = own[0][at:at + steps]
                    classes[:len(part), j], members[:len(part), j] = part, own[1][at:at + steps]
                states, _ = self.states(np.concatenate([before[None, :n], classes[:-1]]), h[:n])
                h, before = states[-1], classes[-1]
                real = np.arange(at, at + steps)[:, None] < sizes[:n]
                found = np.zeros(real.shape)
                found[real] = self.log_probability(states[real], classes[real], members[real])
                out[group[:n]] += found.sum(axis=0)
        return out
