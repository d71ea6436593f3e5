"""Suffix arrays by induced sorting, with array operations in place of a loop over characters.

A suffix is S-type if it is smaller than the next one, else L-type. The leftmost S-type
suffixes (LMS) split the text into substrings; once the LMS suffixes are in order, one
pass over the first characters in ascending order places all L-type suffixes, and one in
descending order all S-type suffixes. The order of the LMS suffixes comes from the same
two passes, which sort the LMS substrings, and from the shorter text of their names.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _s_type(text: np.ndarray) -> np.ndarray:
    """True for suffixes smaller than the next; the last one counts as S-type."""
    step = np.sign(np.diff(text.astype(np.int32)))
    differs = np.append(np.flatnonzero(step), len(text) - 1)
    step = np.append(step, 1)
    return step[differs[np.searchsorted(differs, np.arange(len(text)))]] > 0


def _induce(text: np.ndarray, s_type: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order. ``text`` ends with its only 0."""
    letters = int(text.max()) + 1

    def spread(suffixes: np.ndarray, kind: bool, into: list[list[np.ndarray]], own: int) -> np.ndarray:
        """Put the predecessors of a type behind the others of their letter; return those of letter ``own``."""
        before = suffixes[suffixes > 0] - 1
        before = before[s_type[before] == kind]
        letter = text[before]
        again = before[letter == own]
        before, letter = before[letter != own], letter[letter != own]
        if len(before):
            order = np.argsort(letter, kind="stable")
            before, letter = before[order], letter[order]
            cuts = np.flatnonzero(letter[1:] != letter[:-1]) + 1
            for part, c in zip(np.split(before, cuts), letter[np.append(0, cuts)].tolist(), strict=True):
                into[c].append(part)
        return again

    def sweep(order: range, kind: bool, into: list[list[np.ndarray]], last: list[np.ndarray]) -> None:
        """Go through the letters: first what was put there and what follows from it, then ``last``."""
        for c in order:
            wave = np.concatenate(into[c]) if into[c] else last[c][:0]
            into[c] = [wave]
            while len(wave):  # more than once for runs of one letter only
                wave = spread(wave, kind, into, c)
                into[c].append(wave)
            into[c] = [np.concatenate(into[c])]
            spread(last[c], kind, into, c)

    lms_letter = text[lms]
    by_letter = np.argsort(lms_letter, kind="stable")
    bounds = np.searchsorted(lms_letter[by_letter], np.arange(letters + 1))
    starts = [lms[by_letter[a:b]] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    large: list[list[np.ndarray]] = [[] for _ in range(letters)]
    sweep(range(letters), False, large, starts)
    ordered = [np.concatenate(x) for x in large]
    small: list[list[np.ndarray]] = [[] for _ in range(letters)]
    sweep(range(letters - 1, -1, -1), True, small, [x[::-1] for x in ordered])
    small[0] = [np.array([len(text) - 1], np.int32)]
    return np.concatenate([part for l, s in zip(ordered, small, strict=True) for part in (l, np.concatenate(s)[::-1])])


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of the text of names in order.

    Suffixes with equal prefixes share a rank, the first place of their group. Each round
    compares prefixes twice as long, by the ranks of both halves, within the groups left.
    """
    n, width = len(names), 1
    order = np.argsort(names)
    key = names[order]
    places = np.arange(n)
    rank = np.full(n + 1, -1)  # beyond the end: the smallest
    while True:
        first = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = np.maximum.accumulate(np.where(first, places, 0))
        tied = ~(first & np.append(first[1:], True))
        places = places[tied]
        if not len(places):
            return order
        group = order[places]
        key = rank[group] << 32 | rank[np.minimum(group + width, n)] + 1
        by_key = np.argsort(key)
        order[places], key = group[by_key], key[by_key]
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of an array of small non-negative integers, in order."""
    if len(text) < 2:
        return np.arange(len(text))
    text = np.append(text.astype(np.int16) + 1, 0).astype(np.int16)
    s_type = _s_type(text)
    lms = (np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1).astype(np.int32)
    # Sort the LMS substrings (start to next start), then name them: equal ones get one name.
    found = _induce(text, s_type, lms)
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    found = found[is_lms[found]]
    powers = np.cumprod(np.full(len(text), _MULTIPLIER))
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers))
    stop = np.append(lms[1:] + 1, len(text))
    length = np.zeros(len(text), np.int64)
    content = np.zeros(len(text), np.uint64)
    length[lms] = stop - lms
    content[lms] = (sums[stop] - sums[lms]) * powers[len(text) - 1 - lms]
    new = (length[found][1:] != length[found][:-1]) | (content[found][1:] != content[found][:-1])
    name = np.zeros(len(text), np.int64)
    name[found] = np.cumsum(np.append(False, new))
    names = name[lms]
    if names.max() < len(lms) - 1:
        found = lms[_order_of_names(names)]
    return _induce(text, s_type, found)[1:]


def permuted_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each start, the length of the common prefix with the start before it in ``order``, up to ``most``.

    ``order`` may leave starts out; they get 0. The length is put together from powers of
    two, each compared by the hashes of all runs of that length.
    """
    n = len(text)
    previous = np.full(n, -1, np.int32)
    previous[order[1:]] = order[:-1]
    hashes = [(text.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER]
    while 2 << len(hashes) - 1 <= most:
        width = 1 << len(hashes) - 1
        last = hashes[-1]
        h = last[:-width] * np.uint64(0xD6E8FEB86659FD93) + last[width:] if len(last) > width else last[:0]
        hashes.append(h ^ h >> np.uint64(32))
    common = np.zeros(n, np.int32)
    here = np.flatnonzero(previous >= 0).astype(np.int32)
    for k in range(len(hashes) - 1, -1, -1):
        for _ in range(2 if k == len(hashes) - 1 else 1):
            a, b = here + common[here], previous[here] + common[here]
            fits = np.maximum(a, b) < len(hashes[k])
            fits[fits] = hashes[k][a[fits]] == hashes[k][b[fits]]
            common[here[fits]] += 1 << k
    return np.minimum(common, most)
