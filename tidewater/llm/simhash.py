"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared where they meet at an anchor. Anchors are the pairs of
codewords of the perfect binary Golay code over the first two runs of 23 bits: every
word lies within 3 bits of exactly one codeword, the covering radius. Two fingerprints
at most ``bits`` apart have a point at most half as far (rounded up) from each of them,
so both reach the anchor of that point when each is copied to all anchors within the
covering radius plus that distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.llm.components import connected_components
from tidewater.operators.joins import splittable
from tidewater.session import read_table, work_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
# Golay code: word length, covering radius, generator x^11+x^10+x^6+x^5+x^4+x^2+1
LENGTH, RADIUS, GENERATOR = 23, 3, 0b110001110101


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over all shingles of a text, as a signed number. Words are runs of
    anything but ASCII white space, A-Z in lower case. A text of fewer words is one
    shingle; one without words has fingerprint 0."""
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, key: str, text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(``key``, fingerprint) for every row; a null text counts as empty."""
    def start():
        return lambda batch: (None, {"fingerprint": [fingerprint(t, words) for t in batch.column("text").to_pylist()]})

    texts = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(texts, [key], {"fingerprint": "long"}, start)


def error_patterns(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of weight up to ``most``, ordered by syndrome, with the weight of each and
    where each syndrome begins. A word differs from each codeword around it by a pattern
    of its own syndrome."""
    patterns = np.array([sum(1 << b for b in c) for w in range(most + 1) for c in combinations(range(LENGTH), w)])
    order = np.argsort(syndrome(patterns), kind="stable")
    patterns = patterns[order]
    starts = np.searchsorted(syndrome(patterns), np.arange((1 << (LENGTH - 12)) + 1))
    return patterns, np.bitwise_count(patterns).astype(np.int64), starts


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word by the generator polynomial; codewords have 0."""
    rest = words.copy()
    for bit in range(LENGTH - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def anchors(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within the covering radius plus ``reach`` of each fingerprint, over both runs
    of bits together: (index of the fingerprint, anchor)."""
    patterns, weights, starts = error_patterns(RADIUS + reach)
    row, anchor, used = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), np.int64)
    for run in range(2):
        part = (prints >> (run * LENGTH)) & ((1 << LENGTH) - 1)
        own = syndrome(part)
        counts = (starts[own + 1] - starts[own])[row]
        at = np.repeat(starts[own[row]], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        row, anchor, used = (np.repeat(x, counts) for x in (row, anchor, used))
        used = used + np.maximum(weights[at] - RADIUS, 0)
        anchor = anchor << LENGTH | (part[row] ^ patterns[at])
        near = used <= reach
        row, anchor, used = row[near], anchor[near], used[near]
    return row, anchor


def near_pairs(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``fingerprint`` at most ``bits`` apart."""
    def copied(batch):
        rows, anchor = anchors(batch.column("fingerprint").to_numpy(), (bits + 1) // 2)
        return rows, {"anchor": anchor}

    at_anchors = map_batches(prints.where("fingerprint is not null").select("fingerprint").distinct(),
                             ["fingerprint"], {"anchor": "long"}, lambda: copied)
    left, right = (at_anchors.withColumnRenamed("fingerprint", name) for name in ("a", "b"))
    return (left.join(right, "anchor").where((F.col("a") < F.col("b")) & (F.expr("bit_count(a ^ b)") <= bits))
            .select("a", "b").distinct())


def near_duplicates(documents: DataFrame, key: str, text: str, words: int = SHINGLE_WORDS,
                    bits: int = MOST_BITS) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row. Rows whose fingerprints are linked
    by steps of at most ``bits`` share the least key among them; a null key takes part but
    never names a group unless it is alone. Equal texts have one fingerprint, so large
    groups of copies are compared once."""
    work_dir(documents.sparkSession)
    prints = fingerprints(documents, key, text, words).checkpoint()
    linked = connected_components(near_pairs(prints, bits))
    classes = (prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
               .join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(splittable(named), "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


ship_by_value(__name__)
