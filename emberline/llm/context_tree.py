"""Context-tree weighting over bytes, from counts.

Each byte is eight binary decisions. For each decision the model keeps a Krichevsky-Trofimov
estimate in every context along the path from no context to the last six bytes, and mixes
them with the weights that the counts themselves give to shorter and longer contexts. The
weights are those of the whole training text. Contexts are told apart by 64 classes of bytes.

Every context that occurs is a node, so the tree grows with the text and is worked on in
parts: the contexts that end in the same three bytes form one branch, which needs nothing of
the others but what all of them add to the trunk, the contexts of up to two bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 6
CLASS_BITS = 6
#: Length of the contexts at which branches leave the trunk.
BRANCH = 3
#: What a gram is shifted by to leave the context of its branch.
BRANCH_SHIFT = 8 + CLASS_BITS * (DEPTH - BRANCH)
#: Contexts of the trunk's last level, each with 256 places for decisions, of which 255 are used.
TRUNK = (1 << CLASS_BITS * (BRANCH - 1), 256)

#: Class of each byte as context: letters, white space and the commonest marks have their
#: own, digits share one, and bytes of longer characters share some by their low bits.
CLASSES = np.full(256, 32, dtype=np.int64)
CLASSES[97:123] = np.arange(1, 27)
CLASSES[[0x20, 0x00]] = 27, 28
CLASSES[48:58] = 29
CLASSES[[0x2E, 0x2C]] = 30, 31
CLASSES[0x80:0xC0] = 41 + np.arange(64) % 23
CLASSES[0xC0:] = 33 + np.arange(64) % 8


def grams(stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each byte one number: the classes before it, the last one in the highest bits, and
    the byte itself in the lowest eight. Before the begin of a text (``begins``) they are 0."""
    found, classes = stream.astype(np.int64), CLASSES[stream]
    for back in range(1, DEPTH + 1):
        found[back:] |= classes[:-back] << (8 + CLASS_BITS * (DEPTH - back))
    for k in range(DEPTH):
        at = begins + k
        at = at[at < len(stream)]
        beyond = ((1 << CLASS_BITS * (DEPTH - k)) - 1) << 8
        found[at] &= ~beyond
    return found


#: Logarithm of the gamma function at n + 1/2 and at n + 1, for small n.
_SMALL = 4096
_AT_HALF = 0.5 * np.log(np.pi) + np.concatenate([[0.0], np.cumsum(np.log(np.arange(_SMALL - 1) + 0.5))])
_AT_ONE = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1.0, _SMALL)))])


def _log_gamma(n: np.ndarray, small: np.ndarray, plus: float) -> np.ndarray:
    """At n + plus: from the table, or by Stirling's series where n is large."""
    found = small[np.minimum(n, _SMALL - 1).astype(np.int32)]
    large = n >= _SMALL
    x = n[large] + plus
    found[large] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    return found


def _block(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the estimator's probability of all that it has met."""
    met = _log_gamma(total - ones, _AT_HALF, 0.5) + _log_gamma(ones, _AT_HALF, 0.5)
    return met - _log_gamma(total, _AT_ONE, 1.0) - np.log(np.pi)


def _own_weight(block: np.ndarray, split: np.ndarray) -> np.ndarray:
    """Weight of a context's own estimate against those of its longer forms."""
    return 1 / (1 + np.exp(np.clip(split - block, -700, 700)))


@dataclass
class Mix:
    """The estimates along paths from the root: their weighted sum so far, the weight that is
    left, and the last estimate of a context that training has met."""

    known: np.ndarray
    left: np.ndarray
    last: np.ndarray

    def at(self, rows: np.ndarray) -> Mix:
        return Mix(self.known[rows], self.left[rows], self.last[rows])

    def longer(self, total: np.ndarray, ones: np.ndarray, weight: np.ndarray | float) -> Mix:
        """One context further. What training has not met there adds nothing to the mix."""
        last = np.where(total > 0, (ones + 0.5) / (total + 1), self.last)
        own = np.where(total > 0, weight, 0.0)
        return Mix(self.known + self.left * own * last, self.left * (1 - own), last)

    def ones(self) -> np.ndarray:
        """The probability of a one."""
        return self.known + self.left * self.last


@dataclass
class _Nodes:
    """One decision in all contexts of one length: what was met, and each node's place among
    those of the shorter contexts."""

    total: np.ndarray
    ones: np.ndarray
    parent: np.ndarray
    weight: np.ndarray | float = 1.0


class Branches:
    """Whole branches of the tree, from their distinct grams, ascending, and how often each
    occurs in training. Grams to be scored that training lacks are there with a count of 0."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        # Pairs of context and next byte, for each length of context from the longest to the
        # trunk's; ``ups`` leads from each to that of the shorter context.
        self.entries, self.sums, self.ups = [keys], [counts.astype(np.float64)], []
        for _ in range(DEPTH - BRANCH + 1):
            longer = self.entries[-1]
            found, up = np.unique((longer >> (8 + CLASS_BITS) << 8) | (longer & 255), return_inverse=True)
            self.sums.append(np.bincount(up, weights=self.sums[-1], minlength=len(found)))
            self.entries.append(found)
            self.ups.append(up)

    def _decision(self, level: int) -> tuple[list[_Nodes], np.ndarray, np.ndarray, np.ndarray]:
        """The nodes of one of the eight decisions, longest contexts first; the node of each
        gram; the places in the trunk where the branches begin, and their probability there."""
        owners, firsts = [], []
        for own in self.entries:
            node = own >> (8 - level)
            new = np.concatenate([[True], node[1:] != node[:-1]])
            firsts.append(np.flatnonzero(new))
            owners.append(np.cumsum(new) - 1)
        nodes: list[_Nodes] = []
        mixed = np.empty(0)
        for i, up in enumerate(self.ups):
            total = np.add.reduceat(self.sums[i], firsts[i])
            ones = np.add.reduceat(self.sums[i] * (self.entries[i] >> (7 - level) & 1), firsts[i])
            block, weight = _block(total, ones), 1.0
            if nodes:
                split = np.bincount(nodes[-1].parent, weights=mixed, minlength=len(total))
                weight = _own_weight(block, split)
                mixed = np.logaddexp(block, split) - np.log(2)
            else:
                mixed = block
            nodes.append(_Nodes(total, ones, owners[i + 1][up[firsts[i]]], weight))
        first = self.entries[-1][firsts[-1]]
        place = (first >> 8 << 8) | (1 << level) | ((first & 255) >> (8 - level))
        return nodes, owners[0], place, mixed

    def trunk(self) -> list[np.ndarray]:
        """What these branches add to the trunk: places there, decisions met, ones among them,
        and the logarithm of the branches' probability."""
        found = []
        for level in range(8):
            nodes, _, place, mixed = self._decision(level)
            last = nodes[-1]
            found.append([place, *(np.bincount(last.parent, weights=x, minlength=len(place)) for x in (last.total, last.ones, mixed))])
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    def scores(self, trunk: Mix) -> np.ndarray:
        """log10 of the probability of each gram's byte after its context."""
        keys = self.entries[0]
        found = np.zeros(len(keys))
        for level in range(8):
            nodes, owner, place, _ = self._decision(level)
            mix = trunk.at(place)
            for n in reversed(nodes):
                mix = mix.at(n.parent).longer(n.total, n.ones, n.weight)
            ones = mix.ones()[owner]
            found += np.log10(np.where(keys >> (7 - level) & 1, ones, 1 - ones))
        return found


def fit_trunk(place: np.ndarray, total: np.ndarray, ones: np.ndarray, split: np.ndarray) -> Mix:
    """The mix at the end of the trunk, from the sums of what all branches add to it."""
    sums = [np.bincount(place, weights=x, minlength=TRUNK[0] * TRUNK[1]).reshape(TRUNK) for x in (total, ones, split)]
    levels = []
    for _ in range(BRANCH):
        block = _block(*sums[:2])
        levels.append((*sums[:2], _own_weight(block, sums[2])))
        sums[2] = np.logaddexp(block, sums[2]) - np.log(2)
        if len(block) > 1:
            sums = [x.reshape(-1, 1 << CLASS_BITS, TRUNK[1]).sum(axis=1) for x in sums]
    mix = Mix(np.zeros((1, TRUNK[1])), np.ones((1, TRUNK[1])), np.full((1, TRUNK[1]), 0.5))
    for total, ones, weight in reversed(levels):
        mix = mix.at(np.arange(len(total)) >> CLASS_BITS).longer(total, ones, weight)
    return Mix(mix.known.ravel(), mix.left.ravel(), mix.last.ravel())
