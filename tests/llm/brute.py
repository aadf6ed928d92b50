"""Plain restatements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def common_lines(docs, min_docs=10):
    """``{doc_id: (n_lines, n_dropped, kept text)}``."""
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    found = Counter(k for _, text in docs for k in {key(x) for x in (text or "").split("\n")} if k)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < min_docs]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def contamination(docs, items, window=13):
    """``{doc_id: (n_words, n_hit, sorted item ids, contaminated)}``."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall((text or "").translate(LOWER))

    windows = defaultdict(set)
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            windows[tuple(own[i:i + window])].add(str(item_id))
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    ids |= found
                    hit |= set(range(i, i + n))
        out[doc_id] = (len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own))
    return out


def fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").translate(LOWER).encode())
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs, distance=2):
    """``{doc_id: (fingerprint, smallest linked id)}``."""
    prints = {doc_id: fingerprint(text) for doc_id, text in docs}
    members = defaultdict(list)
    for doc_id, value in prints.items():
        members[value].append(doc_id)
    low = {value: min(ids) for value, ids in members.items()}
    near = {1 << a | 1 << b for a in range(64) for b in range(64)} if distance == 2 else None
    links = [(v, v ^ mask) for v in members for mask in near if v ^ mask in members]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return {doc_id: (value, low[value]) for doc_id, value in prints.items()}


def repeated_bytes(docs, length=200):
    """``{doc_id: (n_bytes, n_removed, n_spans, kept bytes)}``."""
    texts = {doc_id: (text or "").encode() for doc_id, text in docs}
    found = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if found[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(t), sum(gone), spans, bytes(b for b, x in zip(t, gone) if not x))
    return out


def base_statistics(text):
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def importance(docs, target, buckets=10_000, percent=5, min_words=20, seed=42):
    """``{doc_id: (n_features, weight, score, rank)}``."""
    def features(text):
        words = plain_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    own = Counter(b for _, text in docs for b in features(text))
    wanted = Counter(b for text in target for b in features(text))
    all_own, all_wanted = own.total() + buckets, wanted.total() + buckets
    out = {}
    for doc_id, text in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted))) for b in found)
        h = int(sha(f"{seed}:{doc_id}")[:8], 16)
        out[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((-out[d][2], d) for d, text in docs if len(plain_words(text)) >= min_words)
    for rank, (_, doc_id) in enumerate(order[:percent * len(order) // 100], 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in out.items()}


def infilling(docs, pattern=r"[^\n]*\n|[^\n]+", rate=100, suffix_first=50, seed=7):
    """``{doc_id: (n, form, prefix characters, middle characters, output)}``."""
    out = {}
    for doc_id, text in docs:
        text = text or ""
        units, digest = re.findall(pattern, text), sha(f"{seed}:{doc_id}")
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
            out[doc_id] = (len(units), "plain", None, None, text)
        elif h[3] % 100 < suffix_first:
            out[doc_id] = (len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}")
        else:
            out[doc_id] = (len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}")
    return out


def overlaps(docs, percent=90, width=3):
    """``{doc_id: (size of its set, smallest linked id)}``, every pair compared."""
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    low = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            changed |= low[a] != low[b]
            low[a] = low[b] = min(low[a], low[b])
    return {doc_id: (len(s), low[doc_id]) for doc_id, s in sets.items()}
