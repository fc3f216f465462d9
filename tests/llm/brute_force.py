"""Plain single-machine versions of the corpus operators, to compare results with."""

import hashlib
import re
from collections import defaultdict

import numpy as np

UPPER_TO_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def repeated_lines(docs, min_chars=20, min_documents=3):
    """doc_id -> (lines, dropped lines, remaining text)"""
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(UPPER_TO_LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_documents
                                         and doc != max(holders[key(x)]))]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def passages(docs, items, width=10):
    """doc_id -> (words, hit words, sorted items as text)"""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(width, len(w))
        for i in range(len(w) - n + 1) if w else ():
            windows[tuple(w[i:i + n])].add(str(item))
    widths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in widths:
            for i in range(len(w) - n + 1):
                if (t := tuple(w[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[t]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def components(docs, words=3, over=9, under=10):
    """doc_id -> (shingles, smallest doc_id linked)"""
    sets = {}
    for doc, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))
        n = min(words, len(w))
        sets[doc] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    holders = defaultdict(list)
    for doc, s in sets.items():
        for x in s:
            holders[x].append(doc)
    for doc, s in sets.items():
        overlap = defaultdict(int)
        for x in s:
            for other in holders[x]:
                overlap[other] += 1
        for other, n in overlap.items():
            if under * n >= over * (len(s) + len(sets[other]) - n):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
    return {doc: (len(s), root(doc)) for doc, s in sets.items()}


def top_scores(vectors, k=10, every=100):
    """(query, rank, vector, score) rows"""
    usable = {i: np.floor(np.array(v, float) * 1024).astype(np.int64) for i, v in vectors
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in usable:
        if q % every == 0:
            best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def clusters(vectors, k=8, rounds=10, seed=3, width=64):
    """id -> (cluster, squared distance), and the final centroids"""
    rows = [(i, [int(np.floor(float(x) * 1024)) for x in v]) for i, v in vectors if v is not None and len(v) == width
            and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(rows, key=lambda r: (sha(f"{seed}:{r[0]}"), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in rows:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return {i: nearest(v)[::-1] for i, v in rows}, centroids


def manifest(rows):
    """doc_id -> (leaf, subroot, root, siblings up to the root) for (doc_id, group, fields) rows"""
    def leaf(fields):
        return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    def grow(digests):
        """The root, and each leaf's siblings level by level"""
        at, paths = list(range(len(digests))), [[] for _ in digests]
        while len(digests) > 1:
            for path, i in zip(paths, at):
                run = i // 8 * 8
                path.append(("".join(digests[run:i]), "".join(digests[i + 1:run + 8])))
            digests = [sha("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
            at = [i // 8 for i in at]
        return digests[0], paths
    groups = defaultdict(list)
    for doc, group, fields in rows:
        groups[group].append((doc, leaf(fields)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: grow([x for _, x in sorted(groups[g])]) for g in order}
    root, above = grow([grown[g][0] for g in order])
    return {doc: (digest, grown[g][0], root, path + above[n]) for n, g in enumerate(order)
            for (doc, digest), path in zip(sorted(groups[g]), grown[g][1])}
