"""Byte-level BPE token ids of whole texts, and their bytes back.

Texts up to one chunk are encoded where they are read. Longer ones are cut into
overlapping chunks that tasks pre-tokenise in parallel. Each chunk starts wherever it
falls, so its first pre-tokens may be cut wrongly; the split pattern looks at most one
character ahead and never back, so the cuts of two neighbours coincide from the first
shared one on. There the chunks are stitched, and the pieces between these places are
encoded in parallel, too.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.session import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Id of each token's bytes, from a rank file (base64 token and rank per line)."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(rank_file: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    ranks = load_ranks(rank_file)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode(frame: DataFrame, text: str, rank_file: str) -> DataFrame:
    """Replace column ``text`` (last) by ``ids``."""
    def start():
        encode = load_encoding(rank_file).encode_to_numpy
        return lambda batch: (None, {"ids": [np.asarray(encode(t.as_py()), "<u4").tobytes()
                                             for t in batch.column(text)]})

    return map_batches(frame, [c for c in frame.columns if c != text], {"ids": "binary"}, start)


def _with_cuts(chunks: DataFrame, chunk: int) -> DataFrame:
    """Add ``head`` and ``tail``: where pre-tokens start in the part shared with the chunk
    before and in that shared with the next, counted from the start of the shared part."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex

        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text in batch["text"]:
                # after white space the piece before would end in it and be split otherwise
                starts = [m.start() for m in pattern.finditer(text) if m.start() and not text[m.start() - 1].isspace()]
                heads.append([s for s in starts if s < len(text) - chunk or len(text) <= chunk])
                tails.append([s - chunk for s in starts if s >= chunk])
            yield batch.assign(head=heads, tail=tails)

    ints = F.array().cast("array<int>")
    return chunks.mapInPandas(cut, chunks.withColumns({"head": ints, "tail": ints}).schema)


def encode(documents: DataFrame, key: str, text: str, rank_file: str, chunk: int = 1 << 16,
           overlap: int = 1 << 12) -> DataFrame:
    """Token ids of each row's whole text as ``ids``, little-endian unsigned 32-bit numbers.

    Returns one row (``key``, ``ids``) per input row, repeated rows included; a null or
    empty text has no ids, and special tokens are read as plain text. ``chunk`` and
    ``overlap`` count characters. Chunks without a common cut are joined before encoding.
    """
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = _encode(texts.where(F.length("text") <= chunk), "text", rank_file)

    long = texts.where(F.length("text") > chunk).groupBy("key", "text").agg(F.count(F.lit(1)).alias("copies"))
    chunks = long.select(
        "key", F.xxhash64("text").alias("text_hash"), "copies", F.posexplode(F.expr(
            f"transform(sequence(0, length(text) - 1, {chunk}), s -> substring(text, s + 1, {chunk + overlap}))"))
        .alias("chunk_no", "text"))
    cut = _with_cuts(chunks.repartition("key", "text_hash", "chunk_no"), chunk)
    order = Window.partitionBy("key", "text_hash").orderBy("chunk_no")
    joint = cut.withColumn("start", F.when(F.col("chunk_no") == 0, 0).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(order)))))
    end = F.when(F.lead("chunk_no").over(order).isNull(), F.length("text")).otherwise(
        chunk + F.coalesce(F.lead("start").over(order), F.lit(0)))
    parts = (joint.withColumn("end", end).withColumn("piece", F.count("start").over(order))
             .withColumn("text", F.expr("substring(text, coalesce(start, 0) + 1, end - coalesce(start, 0))")))
    pieces = (parts.groupBy("key", "text_hash", "copies", "piece")
              .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "text"))).alias("parts"))
              .select("key", "text_hash", "copies", "piece", F.array_join("parts.text", "").alias("text")))
    encoded = _encode(pieces.repartition("key", "text_hash", "piece"), "text", rank_file)
    whole = (encoded.groupBy("key", "text_hash", "copies")
             .agg(F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("ids")))).alias("pieces"))
             .select("key", F.unhex(F.array_join("pieces.ids", "")).alias("ids"),
                     F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    return short.unionByName(whole.drop("copy")).withColumnRenamed("key", key)


def decode(ids, rank_file: str):
    """Column of the bytes that a column of ``ids`` stands for: the tokens' bytes in a row.
    They need not be valid UTF-8 where ids were cut; null gives null."""
    @pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: token for token, rank in load_ranks(rank_file).items()}.__getitem__
        for batch in batches:
            yield pd.Series([None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist()))
                             for x in batch], dtype=object)

    return joined(ids)


def token_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes decoded from
    them, to compare tokenised copies of the corpus. ``tokenizer_dir`` defaults to
    TOKENIZER_DIR."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode(read_table(spark, data_dir, "documents"), "doc_id", "text", rank_file)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("ids"), rank_file), 256).alias("decoded_sha256"))


ship_by_value(__name__)
