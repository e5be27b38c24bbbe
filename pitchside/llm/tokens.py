"""Token ids of whole documents, cut into pieces that fit a training sequence.

Tokenizers that drop white space treat every word alike wherever it stands, so a
task encodes each distinct word once and puts the ids of a text together from
those. Prose repeats its words, which makes this several times faster than
encoding texts one by one, with the same ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# A letter with marks behind it at the end of a word; the capital I with a dot becomes a letter and an accent.
_MARKED = r"([^\PL\x{130}])([.,;:!?]+)(\s|$)"
# Bytes of text that a task encodes at once, so that long documents don't add up.
_TEXT_AT_ONCE = 1 << 23
# Corpora hold ever new words, and every task of an executor keeps its own: those of the newest texts, and as many before.
_KNOWN_WORDS = 300_000


class WordEncoder:
    """Ids of texts by way of their distinct words.

    Right for tokenizers whose pieces never hold white space. A word and the marks
    at its end are looked up apart, as a letter and a mark never share a piece.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.letters = self._whole_letters()

    def _whole_letters(self) -> dict[str, str]:
        """Latin letters with the form in which each reaches the model, if every run of them stays one piece."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()):
            return {}

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
        forms = {c: pieces(c) for c in map(chr, range(0x250)) if c.isalpha()}
        letters = {c: form[0] for c, form in forms.items() if len(form) == 1}
        runs = ("".join(letters), "".join(letters)[::-1])
        return letters if all(pieces(run) == ["".join(map(letters.get, run))] for run in runs) else {}

    def _learn(self, words: list[str]) -> None:
        # The model alone takes a third of the time of the whole tokenizer.
        split, whole, rest = self.tokenizer.model.tokenize, frozenset(self.letters).issuperset, []
        forms = str.maketrans(self.letters)
        for word in words:
            if whole(word):
                found = [t.id for t in split(word.translate(forms))]
                self.known[word] = pack(f"<{len(found)}I", *found)
            else:
                rest.append(word)
        found = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(rest)), "right") * 4
        body, start = np.array(found.ids, dtype="<u4").tobytes(), 0
        for word, end in zip(rest, ends.tolist()):
            self.known[word] = body[start:end]
            start = end

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > _KNOWN_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        needed = [w for w in words if w not in known]
        known.update({w: older[w] for w in needed if w in older})
        self._learn([w for w in needed if w not in older])
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null counts as empty."""
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.fill_null(texts, ""), _MARKED, r"\1 \2\3"))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes, own = np.fromiter(map(len, ids), np.int64, len(ids)) // 4, coded.indices.to_numpy()
        first, ends = np.cumsum(sizes) - sizes, np.append(0, np.cumsum(sizes[own]))
        # Each word's ids are copied from their place among those of the distinct words.
        places = np.repeat(first[own] - ends[:-1], sizes[own]) + np.arange(ends[-1])
        body = np.frombuffer(b"".join(ids), dtype="<u4")[places].tobytes()
        cuts = 4 * ends[np.asarray(words.offsets) - words.offsets[0].as_py()]
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield body[start:end]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, most: int, keep_ids: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids and ``end_id`` after them, in pieces of ``most`` ids; the last may be shorter.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` over the little-endian 32-bit ids and, unless ``keep_ids`` is false, the ``ids``.
    Null and empty texts have ``end_id`` alone. Repeated rows and null ids are documents like any
    other. ``tokenizer_file`` is read where this is called, and must drop white space.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if most < 1:
        raise ValueError("most must be at least 1")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), end_id.to_bytes(4, "little")
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(pc.fill_null(batch.column("text"), "")).to_numpy())
            starts = np.flatnonzero(np.diff(sizes // _TEXT_AT_ONCE, prepend=-1))
            for at, to in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
                part = batch.slice(at, to - at)
                rows = []
                for row, ids in enumerate(encoder.encode(part.column("text"))):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, most)):
                        own = ids[4 * start:4 * (start + most)]
                        rows.append((row, piece, start, len(own) // 4, crc32(own), own))
                row, piece, start, length, crc, own = zip(*rows)
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                if keep_ids:
                    offsets = np.append(0, np.cumsum(length)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(own), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    rows = docs.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                                + ", ids array<int>" * keep_ids)
