"""Packing of token pieces: ids equal the tokenizer's, every piece has its place, few sequences."""

import os
import random
import tracemalloc
import zlib
from array import array
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm import packing, queries, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(items, room):
    """The smallest number of sequences, by trying everything."""
    best = [len(items)]

    def place(at, free):
        if len(free) >= best[0]:
            return
        if at == len(items):
            best[0] = len(free)
            return
        for i in {f: i for i, f in enumerate(free) if f >= items[at]}.values():
            place(at + 1, free[:i] + [free[i] - items[at]] + free[i + 1:])
        place(at + 1, free + [room - items[at]])

    place(0, [])
    return best[0]


def test_packings_of_few_pieces_are_the_best():
    draw = random.Random(1)
    beaten = 0
    for _ in range(150):
        room = draw.choice((20, 50, 100))
        items = sorted((draw.randint(room // 8, int(room * draw.choice((0.5, 0.7, 1)))) for _ in range(draw.randint(1, 10))), reverse=True)
        found = packing.complete_bins(Counter(items), room)
        assert Counter(n for filling, times in found for n in filling * times) == Counter(items)
        assert all(sum(filling) <= room for filling, _ in found)
        assert sum(times for _, times in found) == fewest(items, room) >= packing.least_sequences(Counter(items), room)
        beaten += sum(times for _, times in packing.best_fit(Counter(items), room)) > fewest(items, room)
    assert beaten
    assert packing.complete_bins({}, 10) == []


def test_a_packing_of_many_lengths_takes_little_memory():
    draw = random.Random(0)
    counts = {n: draw.randint(1, 2 + 20_000 // n) for n in range(9, 1001)}
    tracemalloc.start()
    found = packing.complete_bins(counts, 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(times for _, times in found) == packing.least_sequences(counts, 1000) < sum(n for _, n in packing.best_fit(counts, 1000))
    assert peak < 10_000_000


def test_every_piece_has_its_own_place(spark):
    draw = random.Random(2)
    lengths = [1] * 400 + [100] * 50 + [draw.randint(1, 100) for _ in range(500)]
    rows = [(i % 300, n, "x") for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, length int, offset string").repartition(5)
    found = packing.pack_pieces(pieces, room=100)
    assert found.columns == ["doc_id", "length", "offset", "sequence_id", "offset_"]
    found = found.collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(rows)
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset_"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *accumulate(n for _, n in parts)][:-1] and sum(n for _, n in parts) <= 100
    assert len(sequences) == packing.least_sequences(Counter(lengths), 100)
    assert packing.pack_pieces(pieces.limit(0), room=100).count() == 0
    with pytest.raises(Exception, match="1 to 50 tokens"):
        packing.pack_pieces(pieces, room=50)


# Odd spellings made up for the test: marks, special tokens in two cases, other scripts, control signs.
ODD = ["İ. a", "Σας. ΟΔΟΣ.", "don't it's' 's.", None, "", " \n", "<|endoftext|>. <|EndOfText|>, a<|endoftext|>b", "é. é, ...a",
       "1,000.5 a1.", "a\x1cb\x85c", "你好。世界. ñ!", "x" * 3000, "one two. " * 40]


def test_ids_equal_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([*enumerate(ODD), (3, "three"), (None, "none")], "doc_id long, text string").repartition(2)
    expected = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 16)):
            own = ids[start:start + 16]
            crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
            expected[r["doc_id"], piece, start, len(own), crc, tuple(own)] += 1
    pieces = tokens.token_pieces(docs, TOKENIZER, end_id=1, most=16)
    assert Counter((*tuple(r)[:5], tuple(r["ids"])) for r in pieces.collect()) == expected
    packed = packing.packed_sequences(packing.pack_pieces(pieces, room=16)).collect()
    assert Counter(tuple(r["ids"][a:b]) for r in packed for a, b in zip(r["starts"], [*r["starts"][1:], None])) == Counter(
        k[-1] for k in expected.elements())
    assert tokens.token_pieces(docs.limit(0), TOKENIZER, end_id=1, most=16).count() == 0


def test_documents_of_a_folder(spark, data_root):
    base = os.path.join(data_root, "odd")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = queries.packed_documents(spark, base)
    assert found.dtypes == [("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"),
                            ("sequence_id", "bigint"), ("offset", "bigint")]
    total = Counter()
    for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect():
        total[r["doc_id"]] += len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1
    assert {r["doc_id"]: r["n"] for r in found.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == total
    assert found.select("sequence_id", "offset").distinct().count() == found.count()


def test_common_words_are_encoded_once_among_ever_new_ones(monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 20)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    learned, learn = Counter(), encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.update(words), learn(words)))
    # Words made up for the test.
    texts = ["The café, Again " + " ".join(f"new{chr(97 + i)}{chr(97 + j)}" for j in range(10)) for i in range(20)]
    ids = [found for text in texts for found in encoder.encode(pa.array([text]))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert ids == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert learned["The"] == learned["café"] == learned["Again"] == 1
    assert len(encoder.known) + len(encoder.older) < 100


def test_latin_words_go_to_the_model_directly():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    whole, slow = encoder.tokenizer, []
    encoder.tokenizer = SimpleNamespace(model=whole.model, encode=lambda words, **kind: (slow.extend(words), whole.encode(words, **kind))[1])
    # Words made up for the test; the capital I with a dot becomes two pieces.
    texts = ["Café, ÉCOLE. straße! niño;", "don't İ. Iİ, x.y. a4 e\u0301. \u4e2d\u6587, ΟΔΟΣ.", None, "a. b.,\vc? d", ""]
    assert list(encoder.encode(pa.array(texts))) == [
        array("I", whole.encode(text or "", add_special_tokens=False).ids).tobytes() for text in texts]
    assert not {"Café", "ÉCOLE", "straße", "niño"} & set(slow)
