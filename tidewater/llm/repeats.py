"""Removal of passages that occur more than once anywhere in a corpus.

Texts are parsed into phrases as in prefix-free parsing: a rolling hash triggers a phrase
start wherever it is the least of a window, so equal passages get equal phrases whatever
surrounds them. Every string of ``length`` bytes belongs to the first phrase start in it
that its own content fixes (its anchor), and neighbouring strings share their anchor.
Corpus order is needed only to bring equal continuations of an anchor together, and
digests of these continuations do that without sorting suffixes. Strings are judged
together as long as possible, first all of an anchor, then runs of BLOCK neighbours:

* where the part common to such a group (``core``) occurs once, no string is repeated;
* where all that the group covers (``whole``) recurs, all strings are repeated;
* only where the two disagree, at the edges of a repeat, is the group taken apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.llm.stages import stored
from tidewater.operators.joins import splittable
from tidewater.session import read_table

LENGTH = 400
WINDOW = 256
GRAM = 8
BLOCK = 24


def phrase_starts(text: bytes, length: int, window: int) -> tuple[list[int], list[int], list[int]]:
    """Anchors of all strings of ``length`` bytes in ``text``: position of each, with the first
    and last start of the strings that belong to it. Empty for a shorter text."""
    strings = len(text) - length + 1
    if strings < 1:
        return [], [], []
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    grams = len(text) - GRAM + 1
    hashes = codes[:grams].copy()
    for i in range(1, GRAM):
        hashes |= codes[i:grams + i] << np.uint64(8 * i)
    for _ in range(2):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    # least hash, then last position: both depend on the window's content alone
    ranks = (hashes << np.uint64(32)) | np.arange(grams, 0, -1).astype(np.uint64)
    rows = np.append(ranks, np.full(-grams % window, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, window)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:strings], ahead[window - 1:window - 1 + strings])
    anchors = grams - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return anchors[first].tolist(), first.tolist(), (np.append(first[1:], strings) - 1).tolist()


def _digest(data: bytes) -> int:
    import xxhash

    value = xxhash.xxh3_64_intdigest(data)
    return value - (value >> 63 << 64)


def _anchors(texts: DataFrame, length: int, window: int) -> DataFrame:
    """All strings of every text, grouped by anchor."""
    def parse(batch):
        rows, found = [], {"first": [], "last": [], "core": [], "whole": []}
        for row, text in enumerate(batch.column("text").to_pylist()):
            text = text.encode()
            for anchor, first, last in zip(*phrase_starts(text, length, window)):
                rows.append(row)
                found["first"].append(first)
                found["last"].append(last)
                found["core"].append(_digest(text[anchor:anchor + length - window + 1]))
                found["whole"].append(_digest(text[first:last + length]))
        return rows, found

    types = {"first": "int", "last": "int", "core": "long", "whole": "long"}
    return map_batches(texts, ["text_id", "n_bytes"], types, lambda: parse)


def _packed(texts: DataFrame, others: list[str]) -> DataFrame:
    """``texts`` with their bytes compressed, to be shuffled."""
    def pack(batch):
        return None, {"packed": [pa.compress(text.encode(), "zstd", asbytes=True) for text in batch.column("text").to_pylist()]}

    return map_batches(texts, [*others, "text_id", "n_bytes"], {"packed": "binary"}, lambda: pack)


def _unpacked(packed: bytes, n_bytes: int) -> bytes:
    return pa.decompress(packed, n_bytes, "zstd", asbytes=True) if n_bytes else b""


def _texts_once(batch, seen: set) -> Iterator[tuple[int, bytes, list[dict]]]:
    """Each text with the ``ranges`` to look into. All strings of a text with copies are known as
    repeated, so further copies would add nothing."""
    ids = zip(batch.column("text_id").to_pylist(), batch.column("n_bytes").to_pylist())
    for row, (text_id, packed, ranges) in enumerate(zip(
            ids, batch.column("packed").to_pylist(), batch.column("ranges").to_pylist())):
        if text_id not in seen:
            seen.add(text_id)
            yield row, _unpacked(packed, text_id[1]), ranges


def _blocks(texts: DataFrame, length: int, window: int) -> DataFrame:
    """The strings of the listed ranges in groups of neighbours, counted from their anchor. Anchors
    are found anew in these texts, which is cheaper than shuffling them with every range."""
    def start():
        seen = set()

        def cut(batch):
            rows, found = [], {"first": [], "last": [], "open": [], "core": [], "whole": []}
            for row, text, ranges in _texts_once(batch, seen):
                positions, firsts, _ = phrase_starts(text, length, window)
                anchors = dict(zip(firsts, positions))
                for part in ranges:
                    anchor, at = anchors[part["first"]], part["first"]
                    while at <= part["last"]:
                        near = (anchor - at) // BLOCK * BLOCK  # the group's least distance from the anchor
                        last = min(anchor - near, part["last"])
                        rows.append(row)
                        found["first"].append(at)
                        found["last"].append(last)
                        found["open"].append(part["open"])
                        found["core"].append(_digest(text[anchor - near:anchor - near - BLOCK + 1 + length]))
                        found["whole"].append(_digest(text[at:last + length]))
                        at = last + 1
            return rows, found

        return cut

    types = {"first": "int", "last": "int", "open": "boolean", "core": "long", "whole": "long"}
    return map_batches(texts, ["text_id", "n_bytes"], types, start)


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """One row per string of the listed ranges: its 128-bit digest, where it starts, and whether it
    is ``open``, that is not known as repeated."""
    def start():
        from xxhash import xxh3_128_digest

        seen = set()

        def compare(batch):
            rows, found = [], {"digest": [], "at": [], "open": []}
            for row, text, ranges in _texts_once(batch, seen):
                for part in ranges:
                    for at in range(part["first"], part["last"] + 1):
                        rows.append(row)
                        found["digest"].append(xxh3_128_digest(text[at:at + length]))
                        found["at"].append(at)
                        found["open"].append(part["open"])
            return rows, found

        return compare

    return map_batches(texts, ["text_id", "n_bytes"], {"digest": "binary", "at": "int", "open": "boolean"}, start)


def _sift(groups: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the open groups that consist of repeated strings, and per text the ``ranges`` of
    those left to take apart, with one of each kind that may hold the same strings."""
    place = F.struct("text_id", "n_bytes", "first", "last")
    classes = groups.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max("open").alias("any_open")).withColumn(
        "open", F.expr("n = 1 and any_open"))
    # counted and judged by the same columns as the edges below, so that Spark groups once for both
    recurring = classes.where("n > 1 and any_open").select("core", "whole")
    certain = groups.where("open").join(splittable(recurring), ["core", "whole"]).select(
        "text_id", "n_bytes", F.col("first").alias("start"), (F.col("last") + length).alias("end")).distinct()
    edges = classes.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.max("open").alias("open")).where(
        "kinds > 1 and open").select("core")
    ranges = (classes.join(splittable(edges), "core").groupBy("place.text_id", "place.n_bytes")
              .agg(F.collect_list(F.struct("place.first", "place.last", "open")).alias("ranges")))
    return stored(certain), stored(ranges)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans`` (start, end)."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def remove_repeats(documents: DataFrame, text: str, length: int = LENGTH, window: int = WINDOW) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else,
    in another document or the same one.

    Returns every row with its other columns, ``n_bytes``, ``kept`` (the remaining bytes,
    which may split a character where a repeat did) and ``spans`` (start and end of each
    removed run, as text ``start-end start-end``). A null text counts as empty, and texts
    shorter than ``length`` are kept. A text's identity is a 64-bit hash with its length.
    """
    if window > length - GRAM:
        raise ValueError("window must leave room for a hashed gram in each string")
    others = [c for c in documents.columns if c not in (text, "text_id", "n_bytes", "kept", "spans", "ranges", "runs", "packed")]
    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(*others, F.xxhash64(content).alias("text_id"), F.octet_length(content).alias("n_bytes"),
                             content.alias("text"))
    long = texts.where(F.col("n_bytes") >= length).select("text_id", "n_bytes", "text")
    anchors = _anchors(long, length, window)
    recurring = anchors.groupBy("core").count().where("count > 1").select("core")
    hits = stored(anchors.join(splittable(recurring), "core").withColumn("open", F.lit(True)))

    key = ["text_id", "n_bytes"]
    packed = _packed(long, [])
    certain, ranges = _sift(hits, length)
    blocks = stored(_blocks(packed.join(splittable(ranges), key), length, window))
    certain_blocks, ranges = _sift(blocks, length)
    strings = _strings(packed.join(splittable(ranges), key), length)
    repeated = strings.groupBy("digest").count().where("count > 1").select("digest")
    single = strings.where("open").join(splittable(repeated), "digest").select(
        *key, F.col("at").alias("start"), (F.col("at") + length).alias("end"))

    covered = (certain.unionByName(certain_blocks).unionByName(single).groupBy(*key)
               .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def merge(batch):
        runs = (merged([(r["start"], r["end"]) for r in ranges]) for ranges in batch.column("ranges").to_pylist())
        return None, {"runs": [" ".join(f"{a}-{b}" for a, b in found) for found in runs]}

    spans = stored(map_batches(covered, key, {"runs": "string"}, lambda: merge))

    def cut(batch):
        kept, spans = [], [runs or "" for runs in batch.column("runs").to_pylist()]
        for packed, n_bytes, runs in zip(batch.column("packed").to_pylist(), batch.column("n_bytes").to_pylist(), spans):
            data = _unpacked(packed, n_bytes)
            edges = [0, *(int(edge) for run in runs.split() for edge in run.split("-")), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return None, {"kept": kept, "spans": spans}

    return map_batches(_packed(texts, others).join(splittable(spans), key, "left"), [*others, "n_bytes"],
                       {"kept": "binary", "spans": "string"}, lambda: cut)


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when repeated passages are removed from the corpus."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text")
    runs = F.when(F.col("spans") == "", 0).otherwise(F.size(F.split("spans", " ")))
    return found.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
                        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        runs.cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
