"""A linear-chain conditional random field in numpy.

Words carry hashed features; a label's score for a word is the sum of its
weights there, and learned transitions join neighbouring words.  Long word
sequences are cut into chains of a fixed length, so that many chains advance
together.  Labels and their probabilities join the chains again, so neither
depends on the cuts; only training takes each chain by itself.
"""

from __future__ import annotations

import numpy as np

CHAIN = 64


def cut_chains(lengths: np.ndarray, width: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """(index, valid) of shape (width, chains): where each step of each chain lies among all words.

    ``lengths`` are the word counts of consecutive sequences; no chain spans two.
    """
    per = -(-lengths // width)
    nth = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
    start = np.repeat(np.cumsum(lengths) - lengths, per) + nth * width
    length = np.minimum(width, np.repeat(lengths, per) - nth * width)
    steps = np.arange(width)[:, None]
    valid = steps < length
    return np.where(valid, start + steps, 0), valid


class ChainModel:
    """Weights of ``labels`` over ``buckets`` hashed features, and transitions between labels."""

    def __init__(self, labels: list[str], buckets: int) -> None:
        self.labels, self.buckets = labels, buckets
        self.weights = np.zeros((buckets, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)), np.float32)

    def scores(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """A row per word: the sums of the weights of its features, which begin at ``firsts``."""
        return np.add.reduceat(self.weights[features], firsts, axis=0)

    def fit(self, features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, lengths: np.ndarray, *,
            rounds: int = 30, rate: float = 0.1, decay: float = 1e-3) -> ChainModel:
        """Climb the likelihood of ``labels`` with Adam steps over all chains at once."""
        index, valid = cut_chains(lengths)
        n, k = len(labels), len(self.labels)
        counts = np.diff(np.append(firsts, len(features)))
        truth = np.eye(k, dtype=np.float32)[labels]
        follows = valid[1:]
        pairs = np.bincount((labels[index[:-1]] * k + labels[index[1:]])[follows], minlength=k * k).reshape(k, k)
        state = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.weights, self.moves)]
        for step in range(1, rounds + 1):
            own, moved = self._expected(self.scores(features, firsts)[index], valid)
            word = np.zeros((n, k), np.float32)
            word[index[valid]] = own[valid]
            slope = np.repeat(truth - word, counts, axis=0)
            up = np.stack([np.bincount(features, slope[:, j], self.buckets) for j in range(k)], axis=1)
            for value, grown, (mean, square) in zip((self.weights, self.moves), (up, pairs - moved), state, strict=True):
                grown = grown / n - decay * value
                mean += 0.1 * (grown - mean)
                square += 0.001 * (grown ** 2 - square)
                value += (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(
                    np.float32)
        return self

    def _expected(self, scores: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each word's label probabilities and the expected number of each move."""
        odds, moves = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self.moves)
        forward, scale = np.empty_like(odds), np.empty(odds.shape[:2], odds.dtype)
        for t, here in enumerate(odds):
            reach = here if t == 0 else here * (forward[t - 1] @ moves)
            scale[t] = reach.sum(axis=1)
            forward[t] = reach / scale[t][:, None]
        after = np.ones_like(odds[0])
        moved = np.zeros_like(moves)
        for t in range(len(odds) - 1, 0, -1):
            inward = odds[t] * after / scale[t][:, None]
            inward[~valid[t]] = 0
            moved += forward[t - 1].T @ inward
            before = inward @ moves.T
            before[~valid[t]] = 1  # the chain ends before t
            forward[t] *= after
            after = before
        forward[0] *= after
        return forward, moved * moves

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label probabilities of every word, by forward-backward over every sequence as a whole.

        All chains advance together: first as matrices, which say what a chain
        makes of whatever comes into it; then, with what the chains before and
        after them pass on, as vectors.
        """
        out = np.zeros_like(scores)
        if not len(scores):
            return out
        index, valid = cut_chains(lengths)
        odds, moves = scores[index], np.exp(self.moves)
        odds = np.exp(odds - odds.max(axis=2, keepdims=True))
        k, chains = len(self.labels), index.shape[1]
        count = -(-lengths[lengths > 0] // CHAIN)
        heads = np.cumsum(count) - count
        head = np.zeros(chains, bool)
        head[heads] = True

        into, after = np.ones((2, chains, k), odds.dtype)
        if count.max() > 1:
            through = np.tile(np.eye(k, dtype=odds.dtype), (chains, 1, 1))
            for t, here in enumerate(odds):
                step = through @ moves
                if t == 0:
                    step[head] = through[head]
                step *= here[:, None]
                step /= step.max(axis=(1, 2), keepdims=True)
                through = np.where(valid[t][:, None, None], step, through)
            order = np.argsort(-count, kind="stable")  # the sequences that go on come first
            heads, live = heads[order], np.searchsorted(-count[order], -np.arange(count.max()))
            for nth in range(1, len(live)):
                at = heads[:live[nth]] + nth
                into[at] = np.einsum("ck,ckj->cj", into[at - 1], through[at - 1])
                into[at] /= into[at].max(axis=1, keepdims=True)
            for nth in range(len(live) - 1, 0, -1):
                at = heads[:live[nth]] + nth
                after[at - 1] = np.einsum("ckj,cj->ck", through[at], after[at])
                after[at - 1] /= after[at - 1].max(axis=1, keepdims=True)

        forward = np.empty_like(odds)
        for t, here in enumerate(odds):
            reach = into @ moves
            if t == 0:
                reach[head] = into[head]
            reach *= here
            forward[t] = into = np.where(valid[t][:, None], reach / reach.sum(axis=1, keepdims=True), into)
        for t in range(len(odds) - 1, -1, -1):
            forward[t] *= after
            before = (odds[t] * after) @ moves.T
            after = np.where(valid[t][:, None], before / before.max(axis=1, keepdims=True), after)
        chances = forward[valid]
        out[index[valid]] = chances / chances.sum(axis=1, keepdims=True)
        return out

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely labels of every sequence as a whole, by Viterbi.

        All chains advance together, once for each label that the word before
        them may have; then the chains of each sequence are joined in order.
        """
        out = np.zeros(len(scores), np.int8)
        if not len(scores):
            return out
        index, valid = cut_chains(lengths)
        count = -(-lengths[lengths > 0] // CHAIN)
        heads = np.cumsum(count) - count
        k, chains = len(self.labels), np.arange(index.shape[1])
        best = self.moves[:, :, None] + scores[index[0]].T  # label before the chain, label here, chain
        best[:, :, heads] = scores[index[0, heads]].T
        back = np.zeros((len(index), *best.shape), np.int8)
        for t in range(1, len(index)):
            ways = best[:, :1] + self.moves[0][:, None]
            for label in range(1, k):
                other = best[:, label:label + 1] + self.moves[label][:, None]
                np.copyto(back[t], label, where=other > ways)
                np.maximum(ways, other, out=ways)
            np.copyto(back[t], np.arange(k, dtype=np.int8)[:, None], where=~valid[t])
            best = np.where(valid[t], ways + scores[index[t]].T, best)
        before, last = self._join(best, heads, count)
        for t in range(len(index) - 1, -1, -1):
            out[index[t][valid[t]]] = last[valid[t]]
            last = back[t][before, last, chains] if t else last
        return out

    def _join(self, best: np.ndarray, heads: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The labels before and at the end of each chain, where a sequence has ``count`` chains from its head on."""
        came = np.zeros(best.shape[1:], np.int8)
        before, last = np.zeros((2, best.shape[2]), np.int8)
        order = np.argsort(-count, kind="stable")  # the sequences that go on come first
        heads, live = heads[order], np.searchsorted(-count[order], -np.arange(count.max()))
        total = np.zeros((len(self.labels), len(heads)), best.dtype)
        for nth, n in enumerate(live):
            ways = total[:, None, :n] + best[:, :, heads[:n] + nth]
            came[:, heads[:n] + nth] = ways.argmax(axis=0)
            total[:, :n] = ways.max(axis=0) - ways.max(axis=(0, 1))  # sums stay small, so long sequences lose no precision
        label = total.argmax(axis=0)
        for nth in range(len(live) - 1, -1, -1):
            at = heads[:live[nth]] + nth
            last[at] = label[:len(at)]
            before[at] = label[:len(at)] = came[last[at], at]
        return before, last
