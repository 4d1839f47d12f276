"""Token counts and packing against the tokenizers library and simple rules."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.packing import assemble, best_fit, empty_bins, pack, token_pieces
from meterflow.llm.token_cache import TokenCache, count_tokens
from meterflow.llm.tokens import DROPPED_BLANKS, LEADING_BLANKS, encoder, read_file
from tests.llm.texts import ODD, documents, prose

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k"))
PARTS = [" ", "  ", "\n", "\t", " \n", "\x1c", "\x85", "\xa0", "a", "Bc", "é", "é", "1", "12", "'s", " '", ".", "...",
         "<|endoftext|>", "ΑΣ", "ß", "​", "　", "中", "\U0001F600", "\r", "İ", "|", "Word", "###"]


@pytest.mark.parametrize(("path", "blanks"), [(BYTES, LEADING_BLANKS), (WORDS, DROPPED_BLANKS)])
def test_ids_equal_those_of_the_library(path, blanks):
    draw = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(20_000)]
    encode = encoder(read_file(path), blanks)
    for text, known in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encode(text), "<u4").tolist() == known.ids, repr(text)


def test_cache_counts_once_and_keeps_counts(spark, tmp_path):
    texts = [*ODD, *ODD, prose(3, 50)]
    docs = documents(spark, texts).withColumn("digest", F.lit("a column of the caller"))
    cache = TokenCache(spark, str(tmp_path / "cache"), BYTES)
    library = Tokenizer.from_file(BYTES)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for i, t in enumerate(texts)}
    stored = lambda: spark.read.parquet(cache.path).count()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, cache).collect()} == expected
    assert stored() == len({t or "" for t in texts})
    again = TokenCache(spark, str(tmp_path / "cache"), BYTES)
    assert count_tokens(docs.union(docs).union(documents(spark, [(None, "new")]).withColumn("digest", F.lit(""))),
                        again).count() == 2 * len(texts) + 1
    assert stored() == len({t or "" for t in texts}) + 1
    assert count_tokens(docs.limit(0), again).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_search_keeps_bins_valid_and_never_adds_one(seed):
    lengths = np.random.default_rng(seed).integers(1, 100, 300 * seed)
    bins = best_fit(lengths, 100)
    better = empty_bins(lengths, bins, 100)
    for own in (bins, better):
        assert len(own) == len(lengths) and (not len(own) or np.bincount(own, lengths).max() <= 100)
    assert len(set(better)) <= len(set(bins))


def test_search_finds_exchanges():
    # Best fit leaves 6+3 and 5+4 tokens in bins of ten, and 2 in a third.
    lengths = np.array([6, 3, 5, 4, 2])
    assert len(set(empty_bins(lengths, np.array([0, 0, 1, 1, 2]), 10))) == 2


def test_packed_sequences_hold_every_document_whole(spark, tmp_path):
    texts = [*ODD, *[prose(i, 20 + i) for i in range(80)], prose(9, 4000)]
    docs = documents(spark, texts)
    token_pieces(docs, WORDS, 512, keep_ids=True).write.parquet(str(tmp_path / "pieces"))
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    places = pack(pieces, 512, group=40).cache()
    sequences = {r.sequence_id: bytes(r.ids) for r in assemble(pieces, places).collect()}
    library, rebuilt, filled = Tokenizer.from_file(WORDS), defaultdict(bytes), defaultdict(int)
    for r in sorted(places.collect(), key=lambda r: (r.doc_id, r.piece)):
        part = sequences[r.sequence_id][4 * r.offset: 4 * (r.offset + r.length)]
        assert zlib.crc32(part) == r.ids_crc32 and r.start == 512 * r.piece
        rebuilt[r.doc_id] += part
        filled[r.sequence_id] += r.length
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(rebuilt[i], "<u4").tolist() == ids
    assert {s: len(ids) // 4 for s, ids in sequences.items()} == dict(filled)
    assert max(filled.values()) <= 512 and len(filled) <= sum(filled.values()) / 512 + 4
    assert pack(pieces.limit(0), 512).count() == 0
