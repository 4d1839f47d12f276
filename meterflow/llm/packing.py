"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; all others stay whole.  Pieces are placed by best
fit, longest first.  Then a local search empties sequences: it takes the emptiest one and
moves a piece into another sequence, or exchanges it for one or two shorter pieces, always so
that the sum of squared fills grows.  Free space so gathers in few sequences until they can
be dropped.

Pieces are packed in groups of about ``GROUP`` by a hash, each group in a task of its own.
A group leaves at most about one sequence partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ngrams import chunks
from meterflow.llm.tokens import DROPPED_BLANKS, encoder, read_file
from meterflow.session import work_folder

SEQUENCE = 2048
GROUP = 10_000
PATIENCE = 50
END = np.array([0], "<u4").tobytes()
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every whole text as token pieces.

    A document's ids end with id 0.  Pieces are counted from 0 and hold ``sequence`` ids, the
    last one the rest.  With ``keep_ids`` the ids follow as little-endian 32-bit numbers.
    The tokenizer must be one that drops white space.  A null text counts as empty.
    """
    content = read_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content, DROPPED_BLANKS)
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                ids = [encode(text) + END for text in texts]
                row = [(i, at) for i, own in enumerate(ids) for at in range(0, len(own), 4 * sequence)]
                parts = [ids[i][at: at + 4 * sequence] for i, at in row]
                columns = {
                    "doc_id": batch.column(0).take(pa.array([start + i for i, _ in row])),
                    "piece": pa.array([at // (4 * sequence) for _, at in row], pa.int32()),
                    "start": pa.array([at // 4 for _, at in row], pa.int64()),
                    "length": pa.array([len(part) // 4 for part in parts], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(part) for part in parts], pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array(parts, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(cut, _PIECES + (", ids binary" if keep_ids else "")))


def best_fit(lengths: np.ndarray, sequence: int) -> np.ndarray:
    """The bin of each piece, placing the longest first where it leaves least space."""
    bins = np.empty(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(sequence + 1)]
    spaces, opened = 0, 0  # bit n of spaces: some bin has n tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, own = sequence, opened
            opened += 1
        bins[i] = own
        by_space[space - length].append(own)
        spaces |= 1 << (space - length)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, sequence: int) -> np.ndarray:
    """Better bins for the pieces: exchanges empty the least filled bins, one after another.

    Ends once the free space no longer adds up to a bin, or when ``PATIENCE`` of the emptiest
    bins allow no further exchange.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    every = np.arange(len(lengths))

    def partners() -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(bins, kind="stable")
        near = [(order[:-k], order[k:]) for k in (1, 2, 3) if len(order) > k]
        first = np.concatenate([a for a, _ in near]) if near else order[:0]
        second = np.concatenate([b for _, b in near]) if near else order[:0]
        same = bins[first] == bins[second]
        return first[same], second[same]

    stuck: list[int] = []
    while len(stuck) < PATIENCE:
        open_bins = fill.copy()
        open_bins[stuck] = 0
        used = np.flatnonzero(open_bins)
        if len(used) < 2:
            break
        source = int(used[np.argmin(fill[used])])
        if (sequence - fill[fill > 0]).sum() < sequence:
            break
        first, second = partners()
        pair = lengths[first] + lengths[second]
        while fill[source]:
            best = (0, None, None, [])
            space = np.where(fill > 0, sequence - fill, 0)
            space[source] = 0
            for piece in np.flatnonzero(bins == source).tolist():
                length = int(lengths[piece])
                fits = np.where((space >= length) & (fill + length > fill[source]), fill, -1)
                if fits.max() > 0:
                    best = (length, piece, int(fits.argmax()), [])
                    break
                for gain, home, out in ((length - lengths, bins, (every,)), (length - pair, bins[first], (first, second))):
                    better = (gain <= space[home]) & (home != source) & (fill[home] + gain > fill[source])
                    valid = np.where(better, gain, 0)
                    if len(valid) and valid.max() > best[0]:
                        i = int(valid.argmax())
                        best = (int(valid[i]), piece, int(home[i]), [int(part[i]) for part in out])
            gain, piece, target, back = best
            if piece is None:
                stuck.append(source)
                break
            bins[piece] = target
            bins[back] = source
            fill[target] += gain
            fill[source] -= gain
            stuck = []
            kept = ~(np.isin(first, [piece, *back]) | np.isin(second, [piece, *back]))
            first, second, pair = first[kept], second[kept], pair[kept]
    return bins


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence.

    Offsets of a sequence start at 0 and leave no gaps.  Only the columns of ``token_pieces``
    come back.  ``pieces`` is read twice, so it should be a stored table.
    """
    columns = _PIECES.replace(" bigint", "").replace(" int", "").split(", ")
    groups = max(1, round(pieces.where(F.col("length") < sequence).count() / group))
    chosen = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int")

    def place(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")
        lengths = own["length"].to_numpy()
        own["bin"] = empty_bins(lengths, best_fit(lengths, sequence), sequence)
        own = own.sort_values("bin", kind="stable")
        own["offset"] = own.groupby("bin")["length"].cumsum() - own["length"]
        own["sequence_id"] = own["group"].astype("int64") * (1 << 32) + own["bin"]
        return own[[*columns, "sequence_id", "offset"]]

    short = (pieces.select(*columns, chosen.alias("group")).where(F.col("length") < sequence)
             .groupBy("group").applyInPandas(place, f"{_PIECES}, sequence_id bigint, offset bigint"))
    # A full piece is a sequence of its own; negative numbers keep its id apart from the others.
    full = pieces.select(*columns).where(F.col("length") == sequence).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return short.union(full)


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every document's pieces and their places in as few sequences as the search finds.

    See ``token_pieces`` and ``pack``.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_folder(spark, "token-pieces")
    token_pieces(docs, tokenizer, sequence).write.parquet(path)
    return pack(spark.read.schema(_PIECES).parquet(path), sequence)


def assemble(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """(sequence_id, ids): the sequences themselves, from pieces with their ids and their places."""
    ids = pieces.select("doc_id", "piece", "ids")
    return (places.join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids")))
