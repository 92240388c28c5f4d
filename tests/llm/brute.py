"""Plain single-process versions of the corpus operators, for comparison. Documents are {id: text} dicts."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

SPACE = " \t\n\v\f\r"


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lines_kept(docs: dict[int, str | None], min_chars: int = 40, min_docs: int = 5) -> dict[int, tuple[int, int, str]]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(SPACE).translate(lower)
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    return out


def copies(docs: dict[int, str | None]) -> dict[int, tuple[int, int, bool, str]]:
    norm = {i: (t or "").translate({ord(c): None for c in SPACE}) for i, t in docs.items()}
    groups = defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    out = {}
    for t, members in groups.items():
        keep = min(members, key=lambda i: (-len(docs[i] or ""), i))
        out.update({i: (keep, len(members), i == keep, digest(t)) for i in members})
    return out


def shingle_sets(docs: dict[int, str | None]) -> dict[int, frozenset]:
    out = {}
    for i, text in docs.items():
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        out[i] = frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1)) if words else frozenset()
    return out


def near_components(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = shingle_sets(docs)
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    distinct = {}
    for i in sorted(docs):
        if sets[i] and (first := distinct.setdefault(sets[i], i)) != i:
            root[i] = find(first)
    shared = Counter()
    firsts = set(distinct.values())
    for members in holders.values():
        members = [i for i in members if i in firsts]
        shared.update((a, b) for k, a in enumerate(members) for b in members[k + 1 :])
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in docs}


def repeats_removed(docs: dict[int, str | None], size: int = 200) -> dict[int, tuple[int, int, int, str]]:
    data = {i: (t or "").encode() for i, t in docs.items()}
    seen = Counter(b[k : k + size] for b in data.values() for k in range(len(b) - size + 1))
    out = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[b[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        runs = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        out[i] = (len(b), sum(gone), runs, digest(bytes(x for x, g in zip(b, gone) if not g)))
    return out
