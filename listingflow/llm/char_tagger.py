"""A character tagger in numpy: bidirectional LSTM scores with CRF transitions, trained from labelled spans.

Texts are read in overlapping windows. Every character takes its tag from the
window in which it lies deepest, so no decision rests on a cut edge, and runs
of one tag over the whole text become spans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 96
STRIDE = 48
LETTER, OTHER, PAD = 128, 129, 130
Params = dict[str, np.ndarray]


def char_codes(text: str) -> np.ndarray:
    """ASCII characters as they are, other letters and other characters as one class each."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    beyond = np.where(points >= 0xC0, LETTER, OTHER)
    return np.where(points < 128, points, beyond).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(codes: np.ndarray, table: np.ndarray, recur: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (time, row, unit) for codes (time, row)."""
    units = recur.shape[0]
    hidden = np.zeros((codes.shape[1], units), np.float32)
    cell, out, past = hidden, np.empty((*codes.shape, units), np.float32), []
    for t, now in enumerate(codes):
        z = table[now] + hidden @ recur
        gates, new = _sigmoid(z[:, :3 * units]), np.tanh(z[:, 3 * units:])
        i, f, o = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        before, cell = cell, f * cell + i * new
        squashed = np.tanh(cell)
        if keep:
            past.append((hidden, before, i, f, o, new, squashed))
        hidden = out[t] = o * squashed
    return out, past


def _lstm_gradients(codes, past, recur, d_out) -> tuple[np.ndarray, np.ndarray]:
    units = recur.shape[0]
    d_table, d_recur = np.zeros((PAD + 1, 4 * units), np.float32), np.zeros_like(recur)
    d_hidden = d_cell = np.zeros_like(d_out[0])
    for t in range(len(codes) - 1, -1, -1):
        hidden, before, i, f, o, new, squashed = past[t]
        d_hidden = d_hidden + d_out[t]
        d_cell = d_cell + d_hidden * o * (1 - squashed ** 2)
        d_z = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f),
                              d_hidden * squashed * o * (1 - o), d_cell * i * (1 - new ** 2)], axis=1)
        np.add.at(d_table, codes[t], d_z)
        d_recur += hidden.T @ d_z
        d_hidden, d_cell = d_z @ recur.T, d_cell * f
    return d_table, d_recur


def _scores(params: Params, codes: np.ndarray, keep: bool = False):
    ahead, past = _lstm(codes, params["ahead"], params["ahead_recur"], keep)
    back, back_past = _lstm(codes[::-1], params["back"], params["back_recur"], keep)
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ params["out"] + params["bias"], both, past, back_past


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of the tags, with gradients of the scores and transitions."""
    steps, rows, kinds = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    chance = np.exp(ahead + back - total[None, :, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
    truth = np.eye(kinds, dtype=np.float32)[tags]
    moved = np.einsum("tri,trj->ij", truth[:-1], truth[1:])
    loss = (total.sum() - (scores * truth).sum() - (moves * moved).sum()) / rows
    return float(loss), (chance - truth) / rows, (pairs.sum((0, 1)) - moved) / rows


def train(codes: np.ndarray, tags: np.ndarray, kinds: int, units: int = 16, epochs: int = 8, batch: int = 128,
          rate: float = 0.02, seed: int = 7) -> Params:
    """Fit the tagger to windows: ``codes`` and ``tags`` are (row, time), tag 0 means no span. Uses Adam."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    params = {"ahead": draw(PAD + 1, 4 * units), "back": draw(PAD + 1, 4 * units), "ahead_recur": draw(units, 4 * units),
              "back_recur": draw(units, 4 * units), "out": draw(2 * units, kinds), "bias": np.zeros(kinds, np.float32),
              "moves": np.zeros((kinds, kinds), np.float32)}
    mean, square, step = {k: 0.0 for k in params}, {k: 0.0 for k in params}, 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            x, y = codes[order[at:at + batch]].T, tags[order[at:at + batch]].T
            scores, both, past, back_past = _scores(params, x, keep=True)
            _, d_scores, d_moves = _crf_gradients(scores, params["moves"], y)
            d_both = d_scores @ params["out"].T
            grads = {"out": np.einsum("tru,trk->uk", both, d_scores), "bias": d_scores.sum((0, 1)), "moves": d_moves}
            grads["ahead"], grads["ahead_recur"] = _lstm_gradients(x, past, params["ahead_recur"], d_both[..., :units])
            grads["back"], grads["back_recur"] = _lstm_gradients(
                x[::-1], back_past, params["back_recur"], d_both[::-1, :, units:])
            step += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                change = rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                params[k] = (params[k] - change).astype(np.float32)
    return params


def decode(params: Params, codes: np.ndarray) -> np.ndarray:
    """Best tag sequence (row, time) of each window (row, time)."""
    scores, moves = _scores(params, codes.T)[0], params["moves"]
    best, came = scores[0], np.empty(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = best[:, :, None] + moves
        came[t] = paths.argmax(1)
        best = paths.max(1) + scores[t]
    tags = np.empty(codes.shape, np.int8)
    tags[:, -1] = best.argmax(1)
    rows = np.arange(len(codes))
    for t in range(len(scores) - 1, 0, -1):
        tags[:, t - 1] = came[t][rows, tags[:, t]]
    return tags


def window_starts(triggers: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows that hold a trigger character."""
    starts = np.arange(-STRIDE // 2, max(len(triggers) - STRIDE // 2, 1), STRIDE)
    places = np.flatnonzero(triggers)
    return starts[np.searchsorted(places, starts + WINDOW) > np.searchsorted(places, starts)]


def windows(coded: Sequence[np.ndarray], owners: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Padded codes of the windows that begin at ``starts`` in the texts ``owners``."""
    cut = np.full((len(starts), WINDOW), PAD, np.uint8)
    for row, text, start in zip(cut, owners, starts):
        inside = coded[text][max(start, 0):start + WINDOW]
        row[max(-start, 0):][:len(inside)] = inside
    return cut


def spans(texts: Sequence[str], params: Params, triggers: str, rows: int = 4096) -> list[list[tuple[int, int, int]]]:
    """(start, end, tag) spans of every text.

    A span without any character of ``triggers`` is not valid, so windows that
    hold none cannot add a span and are not decoded. The others are cut out
    ``rows`` at a time, since together they take many times the texts' memory.
    """
    is_trigger = np.zeros(PAD + 1, bool)
    is_trigger[[ord(c) for c in triggers]] = True
    coded = [char_codes(t) for t in texts]
    cut = [window_starts(is_trigger[c]) for c in coded]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in cut])
    if not len(owner):
        return found
    every = np.concatenate(cut)
    # The middle half of each window is deeper in it than in any neighbour.
    middle = slice((WINDOW - STRIDE) // 2, (WINDOW + STRIDE) // 2)
    tags = np.concatenate([decode(params, windows(coded, owner[i:i + rows], every[i:i + rows]))[:, middle] for i in range(0, len(every), rows)])
    for text in np.unique(owner):
        starts, own = cut[text], tags[owner == text]
        whole = np.zeros(len(coded[text]) + WINDOW * 2, np.int8)
        for start, row in zip(starts, own):
            whole[WINDOW + start + middle.start:WINDOW + start + middle.stop] = row
        whole = np.concatenate([[0], whole[WINDOW:WINDOW + len(coded[text])], [0]])
        edges = np.flatnonzero(np.diff(whole))
        for a, b in zip(edges, edges[1:]):
            if whole[a + 1] and is_trigger[coded[text][a:b]].any():
                found[text].append((int(a), int(b), int(whole[a + 1])))
    return found
