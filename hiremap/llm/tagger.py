"""A character tagger in numpy: a bidirectional LSTM whose label scores feed a linear-chain CRF."""

from __future__ import annotations

import numpy as np

SYMBOLS = 130  # ASCII, other letters, everything else


def symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    high = np.flatnonzero(points > 127)
    points[high] = [128 if text[i].isalpha() else 129 for i in high]
    return points


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharTagger:
    """Labels for every character of equally long windows."""

    def __init__(self, labels: int, hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"out": rng.normal(0, 0.1, (2 * hidden, labels)), "bias": np.zeros(labels), "next": np.zeros((labels, labels))}
        for side in ("ahead", "back"):
            self.p[f"{side}_in"] = rng.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            self.p[f"{side}_in"][:, hidden : 2 * hidden] += 0.5  # remember at first
            self.p[f"{side}_state"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, side: str, chars: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each character, over columns of ``chars`` (time, window)."""
        n, inputs, state = self.hidden, self.p[f"{side}_in"], self.p[f"{side}_state"]
        h = c = np.zeros((chars.shape[1], n), np.float32)
        states, kept = np.empty((*chars.shape, n), np.float32), []
        for t, column in enumerate(chars):
            z = inputs[column] + h @ state
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, c = c, gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            kept.append((h, before, gates, new, squashed))
            h = states[t] = gates[:, 2 * n :] * squashed
        return states, kept

    def _learn(self, side: str, chars: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one reading direction from those of its states."""
        n, state = self.hidden, self.p[f"{side}_state"]
        dh = dc = np.zeros((chars.shape[1], n), np.float32)
        dz, dstate = np.empty((*chars.shape, 4 * n), np.float32), np.zeros_like(state)
        for t in range(len(chars) - 1, -1, -1):
            h, before, gates, new, squashed = kept[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
            dstate += h.T @ dz[t]
            dh, dc = dz[t] @ state.T, dc * f
        one_hot = np.zeros((chars.size, SYMBOLS), np.float32)
        one_hot[np.arange(chars.size), chars.ravel()] = 1
        return {f"{side}_in": one_hot.T @ dz.reshape(-1, 4 * n), f"{side}_state": dstate}

    def _scores(self, chars: np.ndarray):
        ahead, kept_ahead = self._read("ahead", chars)
        back, kept_back = self._read("back", chars[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"], both, kept_ahead, kept_back

    def gradients(self, chars: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of ``labels`` (time, window)."""
        scores, both, kept_ahead, kept_back = self._scores(chars)
        steps, windows, n = scores.shape
        follow = self.p["next"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + follow, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(follow + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)[:, None]
        dscores = np.exp(alpha + beta - total)
        joint = np.exp(alpha[:-1, :, :, None] + follow + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, :, None]).sum(axis=(0, 1))
        np.subtract.at(joint, (labels[:-1].ravel(), labels[1:].ravel()), 1)
        dscores[np.arange(steps)[:, None], np.arange(windows), labels] -= 1
        dscores /= windows
        flat = dscores.reshape(-1, n)
        dboth = dscores @ self.p["out"].T
        out = {"out": both.reshape(-1, both.shape[2]).T @ flat, "bias": flat.sum(axis=0), "next": joint / windows}
        out |= self._learn("ahead", chars, kept_ahead, dboth[:, :, : self.hidden])
        return out | self._learn("back", chars[::-1], kept_back, dboth[::-1, :, self.hidden :])

    def fit(self, chars: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 0) -> CharTagger:
        """Adam steps over windows in the rows of ``chars`` and ``labels``."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        batches = max(1, len(chars) // batch)
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(chars)), batches):
                step += 1
                slopes = self.gradients(chars[rows].T, labels[rows].T)
                size = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
                for k, g in slopes.items():
                    g = g * min(1.0, 5 / max(size, 1e-9))
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g**2 - square[k])
                    lr = rate * (1 - epoch / epochs)
                    self.p[k] -= (lr * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self

    def label(self, chars: np.ndarray) -> np.ndarray:
        """The best label sequence of each window, in rows."""
        scores = self._scores(chars.T)[0]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.p["next"]
            came[t] = ways.argmax(axis=1)
            best = scores[t] + ways.max(axis=1)
        out = np.empty(chars.shape, np.int8)
        out[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(len(out)), out[:, t]]
        return out
