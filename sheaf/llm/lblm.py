"""A log-bilinear language model in numpy, trained by noise-contrastive estimation.

What is sought after two words is a sum of their vectors, each weighted by its position. A
row of the vocabulary scores the product of that with its own vector, plus its bias. Rows are
dealt out to groups, which have vectors and biases too: a row's probability is that of its
group, times that of the row within the group. Both are normalised exactly, for many tokens
at once by products of matrices, at the cost of the groups and one group's rows rather than
the whole vocabulary.

Training never normalises. It learns to tell the row, and the group, that follows from noise
drawn by frequency, with the noise of a whole batch in one product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SIZE = 16
#: Tokens that are scored together.
BATCH = 2048
#: Tokens that are told from the same noise at once: what is computed for them fits the processor's cache.
TOLD = 1024
#: Tokens that are learned from together, at first and at most.
LEAST_LEARNED, MOST_LEARNED = 1024, 16384
#: Noise rows for each group, and noise groups, for each batch.
NOISE = 64
#: Scores beyond this are cut off, so that their exponentials stay finite.
MOST = 60.0
#: Sums of products of exponentials below this have lost terms.
LEAST = 1e-28


class Parameters(NamedTuple):
    """For rows 0 to n - 1, of which each group has equally many in a row; contexts also have n, which stands before a text.

    The last column of rows and groups is their bias.
    """

    context: np.ndarray  # (n + 1, SIZE)
    position: np.ndarray  # (2, SIZE): weights of the last word and of the one before it
    rows: np.ndarray  # (n, SIZE + 1)
    groups: np.ndarray  # (groups, SIZE + 1)


def dealt(n: int) -> tuple[int, np.ndarray]:
    """Number of groups for at least ``n`` rows, and the row of each rank of frequency.

    Ranks go round the groups, so that each gets its share of frequent words.
    """
    groups = max(1, int(np.sqrt(n / 2)))
    members = -(-n // groups)
    ranks = np.arange(groups * members)
    return groups, ranks % groups * members + ranks // groups


def start(frequencies: np.ndarray, groups: int, seed: int = 5) -> Parameters:
    """Parameters that ignore the context: frequencies of the rows and small random vectors."""
    random, n = np.random.default_rng(seed), len(frequencies)
    chance = (frequencies + 0.1) / (frequencies + 0.1).sum()
    vectors = [(random.standard_normal((rows, SIZE)) * 0.1).astype(np.float32) for rows in (n + 1, n, groups)]
    bias = [np.log(c)[:, None].astype(np.float32) for c in (chance, chance.reshape(groups, -1).sum(1))]
    return Parameters(vectors[0], np.ones((2, SIZE), np.float32), np.hstack([vectors[1], bias[0]]), np.hstack([vectors[2], bias[1]]))


def contexts(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The last word and the word before it, for every word of a text."""
    padded = np.concatenate([np.array([n, n], words.dtype), words])
    return padded[1:-1], padded[:-2]


class Trainer:
    """Adjusts a copy of the parameters to batches of words with their contexts (AdaGrad)."""

    def __init__(self, parameters: Parameters, rate: float = 0.2, seed: int = 0):
        self.parameters = Parameters(*(p.copy() for p in parameters))
        self.uses = [np.zeros(len(p), np.float32) for p in parameters]
        self._squares = [np.full_like(p, 0.1) for p in parameters]
        self._rate, self._random, self._seen = rate, np.random.default_rng(seed), 0
        # The noise is distributed as the first biases say: that of rows within each group, and
        # that of groups over all.
        self._noise = []
        for table, parts in ((parameters.rows, len(parameters.groups)), (parameters.groups, 1)):
            chances = np.exp(table[:, -1].astype(np.float64)).reshape(parts, -1)
            chances /= chances.sum(1, keepdims=True)
            ladder = (np.cumsum(chances, axis=1) + np.arange(parts)[:, None]).ravel()
            self._noise.append((parts, ladder, np.log(NOISE * chances).ravel().astype(np.float32)))

    def learn(self, last: np.ndarray, before: np.ndarray, word: np.ndarray) -> None:
        """Learns from any number of tokens, in batches that grow with what was learned before."""
        at = 0
        while at < len(word):
            size = min(MOST_LEARNED, LEAST_LEARNED + self._seen // 32)
            self._learn(*(x[at : at + size] for x in (last, before, word)))
            at, self._seen = at + size, self._seen + size

    def _learn(self, last: np.ndarray, before: np.ndarray, word: np.ndarray) -> None:
        context, position, rows, groups = self.parameters
        members = len(rows) // len(groups)
        order = _in_order(word, len(rows))
        last, before, word = last[order], before[order], word[order]
        one, two = context.take(last, 0), context.take(before, 0)
        sought = np.ones((len(word), SIZE + 1), np.float32)
        sought[:, :-1] = one * position[0] + two * position[1]
        step = np.zeros((len(word), SIZE), np.float32)
        group = word // members
        self._tell(groups, 1, sought, group, [*range(0, len(word), TOLD), len(word)], step)
        self._tell(rows, 0, sought, word, [*_begins(group).tolist(), len(word)], step)
        self._adjust_contexts((last, before), step)
        self.uses[1] += len(word)
        self._adjust(1, np.arange(2), np.stack([np.einsum("ij,ij->j", step, x) for x in (one, two)]) / len(word))

    def _tell(self, table: np.ndarray, kind: int, sought: np.ndarray, own: np.ndarray, begins: list[int], step: np.ndarray) -> None:
        """Learns to tell what follows from noise of the same part of a table; adds to ``step`` how ``sought`` should move for that.

        ``own`` is in order, and all of it between two of ``begins`` lies in one part.
        """
        parts, ladder, offsets = self._noise[kind]
        members, total = len(table) // parts, np.zeros_like(table)
        drawn = np.searchsorted(ladder, (self._random.random((NOISE, parts)) * (1 - 1e-9) + np.arange(parts)).ravel())
        times = np.bincount(np.minimum(drawn, len(table) - 1), minlength=len(table)).astype(np.float32)
        true = table.take(own, 0)
        pull = _sigmoid(offsets[own] - np.einsum("ij,ij->i", sought, true))[:, None]
        step += pull * true[:, :-1]
        first = _begins(own)
        total[own[first]] = np.add.reduceat(pull * sought, first, axis=0)
        noise = np.flatnonzero(times)
        false, weight = table[noise], -times[noise]
        # Products with this are the scores over the noise's own chance, with the sign turned.
        against, vectors, moved = -false, np.ascontiguousarray(false[:, :-1]), np.zeros_like(false)
        against[:, -1] += offsets[noise]
        ends = np.searchsorted(noise, np.arange(parts + 1) * members).tolist()
        for begin, end, part in zip(begins, begins[1:], (own[begins[:-1]] // members).tolist(), strict=False):
            part, asked = slice(ends[part], ends[part + 1]), sought[begin:end]
            blame = asked @ against[part].T
            np.exp(blame.clip(-30, 30, out=blame), out=blame)
            blame += 1
            np.divide(weight[part], blame, out=blame)
            step[begin:end] += blame @ vectors[part]
            moved[part] += blame.T @ asked
        total[noise] += moved
        uses = np.bincount(own, minlength=len(table)) + times
        self.uses[2 + kind] += uses
        used = np.flatnonzero(uses)
        self._adjust(2 + kind, used, total.take(used, 0))

    def _adjust(self, which: int, places: np.ndarray, total: np.ndarray) -> None:
        squares = self._squares[which].take(places, 0)
        squares += total * total
        self._squares[which][places] = squares
        total *= self._rate
        total /= np.sqrt(squares, out=squares)
        self.parameters[which][places] += total

    def _adjust_contexts(self, words: tuple[np.ndarray, np.ndarray], step: np.ndarray) -> None:
        context, position = self.parameters[:2]
        total, uses = np.zeros_like(context), np.zeros(len(context), np.float32)
        for places, weights in zip(words, position, strict=True):
            order = _in_order(places, len(context))
            places = places[order]
            begins = _begins(places)
            total[places[begins]] += np.add.reduceat(step.take(order, 0), begins, axis=0) * weights
            uses[places[begins]] += np.diff(np.append(begins, len(places)))
        self.uses[0] += uses
        used = np.flatnonzero(uses)
        self._adjust(0, used, total.take(used, 0))


def _in_order(places: np.ndarray, n: int) -> np.ndarray:
    """The order that sorts places below ``n``; short numbers are sorted faster."""
    return np.argsort(places.astype(np.uint16) if n <= 1 << 16 else places, kind="stable")


def _begins(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-x, -30, 30)))


class Scorer:
    """Probabilities under finished parameters.

    A group's score is a sum of what the last word and the one before it give, so its
    exponential is a product. Those of all words are kept, and the sum over all groups
    takes one product of two rows for each token. Where the two words want groups so different
    that the product is too small to be exact, the sum is taken over the scores themselves.
    """

    def __init__(self, parameters: Parameters):
        self._parameters = context, position, _, groups = parameters
        self._given = []
        for weights, bias in zip(position, (groups[:, -1], 0), strict=True):
            scores = (context * weights) @ groups[:, :-1].T + bias
            most = scores.max(1, keepdims=True)
            self._given.append((np.exp(scores - most), most[:, 0].astype(np.float64)))

    def log_probabilities(self, *texts: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability after the words before it, the texts one after another."""
        context, position, rows, groups = self._parameters
        last, before = (np.concatenate(x) for x in zip(*(contexts(t, len(rows)) for t in texts), strict=True))
        word, members = np.concatenate(texts), len(rows) // len(groups)
        group = word // members
        order = _in_order(group, len(groups))
        (one, most_one), (two, most_two) = self._given
        found = np.empty(len(word), np.float64)
        begins = _begins(group[order]).tolist()
        for begin, end in zip(begins, [*begins[1:], len(word)], strict=True):
            g = int(group[order[begin]])
            table = np.ascontiguousarray(rows[g * members : (g + 1) * members].T)
            for at in range(begin, end, BATCH):
                own = order[at : min(at + BATCH, end)]
                a, b = last[own], before[own]
                sought = np.ones((len(own), SIZE + 1), np.float32)
                sought[:, :-1] = context.take(a, 0) * position[0] + context.take(b, 0) * position[1]
                total = np.einsum("ij,ij->i", one.take(a, 0), two.take(b, 0))
                everything = np.log(np.maximum(total, LEAST)) + most_one[a] + most_two[b]
                small = np.flatnonzero(total < LEAST)
                if len(small):
                    scores = sought[small] @ groups.T
                    most = scores.max(1)
                    everything[small] = most + np.log(np.exp(scores - most[:, None]).sum(1))
                found[own] = sought @ groups[g] - everything + _normalised(sought, table, word[own] - g * members)
        return found


def _normalised(sought: np.ndarray, table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the chosen column of ``table`` for each row of ``sought``."""
    scores = sought @ table
    np.clip(scores, -MOST, MOST, out=scores)
    own = scores[np.arange(len(chosen)), chosen]
    return own - np.log(np.exp(scores, out=scores) @ np.ones(table.shape[1], np.float32))


def log_probabilities(model: Parameters, *texts: np.ndarray) -> np.ndarray:
    """:meth:`Scorer.log_probabilities` for a single use of a model."""
    return Scorer(model).log_probabilities(*texts)
