"""The corpus operators' results worked out the plain way, one text or pair after the other."""

import hashlib
import itertools
import re

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def fingerprint(text, k=4):
    words = WORD.findall((text or "").translate(A_TO_Z))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    values = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def near_groups(texts, distance=4):
    """texts: {doc_id: text}. Returns {doc_id: (hex fingerprint, component)}."""
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(texts), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (f"{prints[i]:016x}", find(i)) for i in texts}


def benchmark_hits(text, items, window=10):
    """items: [(item_id, text)]. Returns (words, hit words, sorted item ids found)."""
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = cut.findall((text or "").translate(A_TO_Z))
    hit, found = set(), set()
    for item, passage in items:
        own = cut.findall((passage or "").translate(A_TO_Z))
        n = min(window, len(own))
        for piece in {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) == piece:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def known_secrets(text):
    """Spans (start, order, end, kind) of the three known forms."""
    letters = "(?i:password|passwd|secret|token|api_?key)"
    forms = [
        ("assign", letters + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    return sorted(
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern, group, least) in enumerate(forms)
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    )


def without_repeats(texts, window=50):
    """texts: {doc_id: text}. Returns {doc_id: (words, removed words, digest of the kept words)}."""
    first, out = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone, pieces = set(), [tuple(words[s : s + window]) for s in range(len(words) - window + 1)]
        for s, piece in enumerate(pieces):
            if first.setdefault(piece, i) != i:
                gone.update(range(s, s + window))
        kept = " ".join(w for s, w in enumerate(words) if s not in gone)
        out[i] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def top_products(vectors, is_query, k=20):
    """vectors: {vec_id: whole numbers}. Returns {(query, rank): (vec_id, score)}."""
    out = {}
    for q in filter(is_query, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        out.update({(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(scores[:k])})
    return out


def target_shares(sizes, most=3):
    """sizes: [(source, words)] in order. Returns the targets, resharing what goes over the limit."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    target, held = {}, set()
    while True:
        left = sum(n for _, n in sizes) - sum(target[s] for s in held)
        share = sum(w for (s, _), w in zip(sizes, weights) if s not in held)
        for (s, _), w in zip(sizes, weights):
            if s not in held:
                target[s] = left * w / share
        over = {s for s, n in sizes if s not in held and target[s] > most * n}
        if not over:
            return target
        held |= over
        target.update({s: most * n for s, n in sizes if s in over})


def longest_repeats(words):
    """For every word, the longest run beginning there that the text has elsewhere too."""
    out = []
    for i in range(len(words)):
        n = 0
        while any(words[i : i + n + 1] == words[j : j + n + 1] for j in range(len(words) - n) if j != i) and i + n < len(words):
            n += 1
        out.append(n)
    return out


def covered(longest, least):
    return len({i + s for i, n in enumerate(longest) if n >= least for s in range(n)})


def phrases(docs, longest=3, least=10, best=2000):
    """docs: [(lang, text)]. Returns {(lang, rank): (phrase, a, l, r, n, score)}."""
    counts = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", {})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    key = tuple(words[i : i + size])
                    own[key] = own.get(key, 0) + 1
    out = {}
    for lang, f in counts.items():
        rows = []
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in common.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 2 * b >= a and inside(q) for q, b in common.items()):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            out[lang, rank] = phrase.decode(), -a, left, right, n, -score
    return out
