"""Plain single-machine statements of what the corpus operators return, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import permutations

import xxhash


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    """doc_id -> smallest reachable doc_id, comparing all pairs."""
    distinct = defaultdict(list)
    for doc, value in prints.items():
        distinct[value].append(doc)
    left, result = set(distinct), {}
    while left:
        todo, group = [left.pop()], []
        while todo:
            one = todo.pop()
            group.append(one)
            near = {v for v in left if (v ^ one).bit_count() <= distance}
            left -= near
            todo += near
        docs = [d for v in group for d in distinct[v]]
        result |= dict.fromkeys(docs, min(docs))
    return result


WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def contamination(texts: dict[int, str | None], items: list[tuple[object, str | None]], width: int = 10) -> dict[int, tuple]:
    """doc_id -> (words, hit words, items found, digest)."""
    words = lambda t: re.findall(WORD, ascii_lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - width + 1) if own else 0):
            windows[tuple(own[i:i + width])].add(str(item))
    lengths = {len(w) for w in windows}
    result = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[w]
        result[doc] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
    return result


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub("[^0-9]", "", v)) <= 19 and _luhn(re.sub("[^0-9]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def personal_data(text: str | None) -> list[str]:
    """Spans of known formats as kind:start:end, in order."""
    found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, ok)) in enumerate(KINDS.items())
             for m in re.finditer(pattern, text or "") if ok(m[0])]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]


def duplicates(texts: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """doc_id -> (keep_id, group size, digest)."""
    groups = defaultdict(list)
    for doc, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    return {doc: (min(g)[1], len(g), hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, doc in g}


def filter_interactions(docs: list[tuple], good: set[int], toxic: set[int]) -> dict[tuple, tuple]:
    """(part, order, step) -> kept, removed, redundant, unique, good lost, toxic lost, Shapley sum, by applying every order.

    ``docs`` holds (doc_id, text, source).
    """
    first: dict[str, int] = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    parts = defaultdict(list)
    for doc, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < doc}
        parts[source or ""].append((doc, {f for f, x in failed.items() if x}))
    result, totals = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                totals[part, letter] += len(gone)
                result[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in f for _, f in rows) - len(gone), sum(f == {letter} for _, f in rows),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def similar_sets(texts: dict[int, str | None], width: int = 4, percent: int = 80) -> dict[int, tuple[int, int]]:
    """doc_id -> (set size, smallest reachable doc_id), counting shared shingles for all pairs."""
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    holders, shared = defaultdict(list), defaultdict(int)
    for doc in sorted(sets):
        for shingle in sets[doc]:
            for other in holders[shingle]:
                shared[other, doc] += 1
            holders[shingle].append(doc)
    root = {doc: doc for doc in sets}
    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}
