"""A recurrent network that tells a page's main text from what surrounds it.

Each block of text becomes a vector: learned vectors of the hashed tags and
names around it, learned vectors of its hashed words, and a few measures. A
bidirectional LSTM reads a page's blocks in order, so each block is judged
with the whole page in view.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np

from accesslens.llm.html_blocks import Block

PATHS, WORDS = 1 << 13, 1024
PATH_SIZE, WORD_SIZE, HIDDEN = 12, 8, 16
MEASURES = 7
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
#: Tables of learned vectors. Tags and names are added up, so that a telling one isn't lost among others; words are averaged.
TABLES = (("paths", PATH_SIZE, 0.0), ("words", WORD_SIZE, 1.0))
#: Pulls the vectors of names and words that don't tell anything back to zero.
DECAY = {"paths": 1e-4, "words": 1e-4}
EVERYWHERE = {"<html>", "<body>"}


class Numbers(dict):
    """Word numbers by hash, kept for words that were asked for lately."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = number = zlib.crc32(word.lower().encode("utf-8", "replace")) % self.size
        return number


class Features(NamedTuple):
    paths: list[list[int]]
    words: list[list[int]]
    measures: np.ndarray


_path_numbers, _word_numbers = Numbers(PATHS), Numbers(WORDS)


def features(blocks: list[Block]) -> Features:
    paths, words, measures = [], [], []
    for i, block in enumerate(blocks):
        every = block.text.split(" ")
        around = [name for name in block.path if name not in EVERYWHERE]
        paths.append([*map(_path_numbers.__getitem__, around)])
        words.append([*map(_word_numbers.__getitem__, every)])
        size = len(block.text)
        measures.append(
            (math.log1p(size) / 6, math.log1p(len(every)) / 4, block.linked / size, block.text[-1] in ".!?…", i / len(blocks), i < 3, 1)
        )
    return Features(paths, words, np.array(measures, dtype=np.float64).reshape(-1, MEASURES))


def _joined_rows(table: np.ndarray, rows: list[list[int]], power: float) -> np.ndarray:
    """For each list of row numbers, the sum of those rows of ``table`` over a power of how many they are."""
    sizes = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), table.shape[1]))
    if sizes.sum():
        some = sizes > 0
        starts = np.cumsum(sizes[some]) - sizes[some]
        flat = np.fromiter((x for r in rows for x in r), np.int64, int(sizes.sum()))
        out[some] = np.add.reduceat(table[flat], starts) / sizes[some, None] ** power
    return out


def _add_joined_rows(into: np.ndarray, rows: list[list[int]], power: float, change: np.ndarray) -> None:
    sizes = np.array([len(r) for r in rows])
    flat = np.fromiter((x for r in rows for x in r), np.int64, int(sizes.sum()))
    np.add.at(into, flat, np.repeat(change / np.maximum(sizes, 1)[:, None] ** power, sizes, axis=0))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, backward: bool):
    """Hidden states of one direction for (pages, blocks, inputs), and what training needs of each step."""
    pages, n, _ = x.shape
    gates, states, steps = x @ w + b, np.zeros((pages, n, HIDDEN)), []
    h = c = np.zeros((pages, HIDDEN))
    for t in range(n - 1, -1, -1) if backward else range(n):
        z = gates[:, t] + h @ u
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g, before = np.tanh(z[:, 3 * HIDDEN :]), (h, c)
        c = (f * c + i * g) * mask[:, t, None]
        h = o * np.tanh(c)
        states[:, t] = h
        steps.append((t, i, f, o, g, c, before))
    return states, steps


def _lstm_gradient(x, mask, w, u, steps, change):
    """Gradients of inputs and parameters, for a change of the hidden states."""
    gates, du = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(u)
    dh = dc = 0.0
    for t, i, f, o, g, c, (h_before, c_before) in reversed(steps):
        dh = dh + change[:, t]
        bent = np.tanh(c)
        dc = (dc + dh * o * (1 - bent**2)) * mask[:, t, None]
        dz = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        gates[:, t], du = dz, du + h_before.T @ dz
        dh, dc = dz @ u.T, dc * f
    flat = gates.reshape(-1, 4 * HIDDEN)
    return gates @ w.T, x.reshape(-1, INPUT).T @ flat, du, flat.sum(axis=0)


class BlockLabeller:
    """The network; ``parameters`` is a dictionary of arrays, so it travels with Spark tasks."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: rng.normal(0, 1 / math.sqrt(shape[0]), shape)
        self.parameters = {
            "paths": np.zeros((PATHS, PATH_SIZE)),  # names that were never seen tell nothing
            "words": np.zeros((WORDS, WORD_SIZE)),
            "out": scaled(2 * HIDDEN),
            "out_b": np.zeros(1),
        }
        for side in "fb":
            self.parameters |= {f"w{side}": scaled(INPUT, 4 * HIDDEN), f"u{side}": scaled(HIDDEN, 4 * HIDDEN), f"b{side}": np.zeros(4 * HIDDEN)}
            self.parameters[f"b{side}"][HIDDEN : 2 * HIDDEN] = 1  # remember at first

    def _forward(self, pages: list[Features]):
        p, sizes = self.parameters, [len(f.paths) for f in pages]
        inputs, mask = np.zeros((len(pages), max(sizes), INPUT)), np.zeros((len(pages), max(sizes)))
        for row, page in enumerate(pages):
            mask[row, : sizes[row]] = 1
        flat = [_joined_rows(p[k], [r for f in pages for r in getattr(f, k)], power) for k, _, power in TABLES]
        inputs[mask > 0] = np.concatenate([*flat, np.concatenate([f.measures for f in pages])], axis=1)
        sides = [_lstm(inputs, mask, p[f"w{s}"], p[f"u{s}"], p[f"b{s}"], s == "b") for s in "fb"]
        states = np.concatenate([s[0] for s in sides], axis=2)
        return inputs, mask, sides, states, _sigmoid(states @ p["out"] + p["out_b"])

    def label(self, pages: list[list[Block]], together: int = 64) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of like length are read together."""
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        for at in range(0, len(order), together):
            some = order[at : at + together]
            shares = self._forward([features(pages[i]) for i in some])[-1]
            for row, i in enumerate(some):
                labels[i] = shares[row, : len(pages[i])] >= 0.5
        return labels

    def gradient(self, pages: list[Features], truth: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """The mean cross entropy of the blocks' labels, and its gradient."""
        p = self.parameters
        inputs, mask, sides, states, shares = self._forward(pages)
        wanted = np.zeros_like(mask)
        wanted[mask > 0] = np.concatenate(truth)
        n = mask.sum()
        loss = -(mask * np.log(np.where(wanted > 0, shares, 1 - shares) + 1e-12)).sum() / n
        error = (shares - wanted) * mask / n
        found = {"out": np.einsum("ptk,pt->k", states, error), "out_b": np.array([error.sum()])}
        change, into = error[..., None] * p["out"], np.zeros_like(inputs)
        for side, (_, steps), k in zip("fb", sides, (0, HIDDEN)):
            dx, dw, du, db = _lstm_gradient(inputs, mask, p[f"w{side}"], p[f"u{side}"], steps, change[..., k : k + HIDDEN])
            into += dx
            found |= {f"w{side}": dw, f"u{side}": du, f"b{side}": db}
        flat, at = into[mask > 0], 0
        for name, size, power in TABLES:
            found[name] = np.zeros_like(p[name])
            _add_joined_rows(found[name], [r for f in pages for r in getattr(f, name)], power, flat[:, at : at + size])
            at += size
        return loss, found

    def train(self, pages: list[list[Block]], truth: list[np.ndarray], rounds: int = 8, rate: float = 0.01, seed: int = 2) -> float:
        """Adam over seeded batches; returns the last mean loss."""
        rng, prepared = np.random.default_rng(seed), [features(b) for b in pages]
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square, step, losses = {k: np.zeros_like(v) for k, v in self.parameters.items()}, 0, [0.0]
        by_size = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [by_size[i : i + 16] for i in range(0, len(pages), 16)]
        for turn in range(rounds):
            losses = []
            for b in rng.permutation(len(batches)):
                loss, found = self.gradient([prepared[i] for i in batches[b]], [truth[i] for i in batches[b]])
                losses.append(loss)
                step += 1
                for name, decay in DECAY.items():
                    found[name] += decay * self.parameters[name]
                for k, g in found.items():
                    g = np.clip(g, -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    pace = rate * (1 - turn / rounds) / (1 - 0.9**step)
                    self.parameters[k] -= pace * mean[k] / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return float(np.mean(losses))
