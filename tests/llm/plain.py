"""Plain Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def word_sets(texts: dict[int, str], size: int) -> dict[int, set]:
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text or ""))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[key] = grams or ({tuple(words)} if words else set())
    return sets


def groups(keys, links) -> dict[int, int]:
    """Smallest key reachable from each key."""
    parent = {key: key for key in keys}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {key: top(key) for key in keys}


def similar_sets(sets: dict[int, set], percent: int):
    where: dict = {}
    for key, grams in sets.items():
        for gram in grams:
            where.setdefault(gram, []).append(key)
    met = {(a, b) for keys in where.values() for a in keys for b in keys if a < b}
    for a, b in met:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            yield a, b


def without_repeats(texts: dict[int, str], window: int) -> dict[int, list[str]]:
    """Words left of each text once windows of documents with smaller keys are taken out."""
    words = {key: WORD.findall(text or "") for key, text in texts.items()}
    first: dict = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), key)
    left = {}
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < key:
                gone.update(range(i, i + window))
        left[key] = [word for i, word in enumerate(own) if i not in gone]
    return left
