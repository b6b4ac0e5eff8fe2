"""Unoptimized plain Python reference implementations of the corpus operators."""

import math
import re
import struct
import zlib
from collections import Counter
from itertools import accumulate, combinations, count, takewhile

import xxhash
from tokenizers import Tokenizer

from placeknit.llm.fragments import get_tokenizer_path
from tests.llm.corpus import word_ngrams


def split_words(text):
    return re.findall(r"[^\x00-\x20]+", text or "")


def shingles(text, ngram_size=5):
    words = split_words((text or "").lower())
    return set(word_ngrams(words, ngram_size)) or {tuple(words)}


def find_jaccard_pairs(docs):
    shingle_sets = sorted((doc_id, shingles(text)) for doc_id, text in docs)
    candidates = (
        (a, x, b, y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if 0.79 < len(x) / len(y) < 1.26
    )
    scored = (
        (a, b, len(x & y) / len(x | y))
        for a, x, b, y in candidates
        if not x.isdisjoint(y)
    )
    return [pair for pair in scored if pair[2] >= 0.8]


def find_jaccard_clusters(docs):
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    degrees = Counter()
    for a, b, _ in find_jaccard_pairs(docs):
        degrees.update((a, b))
        if b not in clusters[a]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, min(members), degrees[doc_id]) for doc_id, members in clusters.items()
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for y, diagonal, up in zip(b, prev_row, prev_row[1:]):
            row.append(min(diagonal + (x != y), up + 1, row[-1] + 1))
    return row[-1]


def shares_passage(a, b):
    """Return whether a span of 50+ words in ``a`` aligns in ``b`` with matching endpoints and at most 20% edits."""
    for a_start, b_start in (
        (x, y) for x in range(len(a) - 49) for y in range(len(b)) if a[x] == b[y]
    ):
        b_suffix = b[b_start:]
        row = list(range(len(b_suffix) + 1))
        for length, x in enumerate(a[a_start:], 1):
            prev_row, row = row, [length]
            for y, diagonal, up in zip(b_suffix, prev_row, prev_row[1:]):
                row.append(min(diagonal + (x != y), up + 1, row[-1] + 1))
                if x == y and length >= 50 and 5 * diagonal <= length:
                    return True
    return False


def contamination(docs, items, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_ngrams = [
        (item_id, min(5, len(w)), set(word_ngrams(w, min(5, len(w)))))
        for item_id, text in items
        if (w := tokenize(text))
    ]
    overlaps = []
    for doc_id, text in docs:
        doc_ngrams = {
            ngram
            for n in {n for _, n, _ in item_ngrams}
            for ngram in word_ngrams(tokenize(text), n)
        }
        overlaps += [
            (
                doc_id,
                item_id,
                len(ngrams),
                len(ngrams & doc_ngrams),
                len(ngrams & doc_ngrams) / len(ngrams),
            )
            for item_id, _, ngrams in item_ngrams
        ]
    return [row for row in overlaps if row[-1] >= threshold]


def compute_base_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 over byte strings as an unsigned integer. Each value's hash seeds the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def build_mixture(rows, seed=0):
    """Poisson-sample ``(id, text, ..., source)`` rows, weighting each source by the square root of its size.

    Return ``(row, copy_index, sort_key)`` tuples ordered by sort key.
    """
    source_sizes, copies = Counter(), []
    for row in rows:
        source_sizes[row[-1]] += len((row[1] or "").encode()) + 1
    for row in rows:
        rate = (
            source_sizes.total()
            / math.sqrt(source_sizes[row[-1]])
            / sum(map(math.sqrt, source_sizes.values()))
        )
        doc_key = (
            spark_xxhash64(*([] if row[1] is None else [row[1].encode()]))
            if row[0] is None
            else row[0] % 2**64
        )
        hash_inputs = struct.pack("<i", seed), struct.pack("<Q", doc_key)
        uniform_draw = (spark_xxhash64(b"copies", *hash_inputs) >> 11) / 2**53
        poisson_cdf = accumulate(
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        for copy_index, _ in enumerate(
            takewhile(lambda p: p <= uniform_draw, poisson_cdf)
        ):
            sort_key = spark_xxhash64(
                b"order", *hash_inputs, struct.pack("<q", copy_index)
            )
            copies.append((row, copy_index, sort_key - 2**64 * (sort_key >= 2**63)))
    return sorted(copies, key=lambda x: x[2])


def encode_texts(texts, model="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(model))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def build_token_index(docs):
    """Return ``(doc_id, token offset, token count, CRC32)`` for ``(id, text)`` rows given in token stream order."""
    encoded_docs = encode_texts(text for _, text in docs)
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, _), ids, offset in zip(docs, encoded_docs, offsets)
    ]
