"""Token counts of texts of any length.

A SentencePiece BPE model works on a whole text at once, so a huge document
would need memory and time without bound. Such documents are encoded in
overlapping chunks. Two neighbouring chunks are spliced in their overlap at a
stable boundary: a place between two characters that no piece of the vocabulary
holds next to each other. No merge can ever cross it, so the tokens on its left
depend only on the text to the left, and those on its right only on the text to
the right, and both chunks must agree with the whole text there. If an overlap
holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
OVERLAP = 256
BATCH_CHARS = 1 << 21


def ship_model(docs: DataFrame, path: str) -> str:
    """Send a model file to all executors; gives the name they know it by."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=4)
def load_model(name: str) -> sentencepiece.SentencePieceProcessor:
    """The shipped model, loaded once for each worker."""
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))


class ChunkedCounter:
    """Counts the tokens of a text exactly as encoding the whole of it would."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model, self.chunk, self.overlap = model, chunk, min(overlap, chunk // 2)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        # Splicing needs a model that leaves the text as it is but for its spaces.
        self.plain = model.normalize("a  béﬁ ").replace("▁", " ").strip(" ") == "a  béﬁ"

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.plain:
            return len(self.model.encode(text))
        total, begin, skip = 0, 0, 0
        stop = self.chunk
        while stop < len(text):
            at, overlap = None, self.overlap
            while at is None and overlap < 2 * (stop - begin):
                start = max(begin, stop - overlap)
                at = self.splice(text, max(start, begin + skip) + 1, stop)
                overlap *= 2
            if at is None:  # no stable place in the whole chunk: it has to grow
                stop = min(len(text), stop + self.chunk)
                continue
            total += self.tokens(text[begin:stop], skip, at - begin)
            begin, skip = start, at - start
            stop = begin + self.chunk
        last = text[begin:]
        return total + self.tokens(last, skip, len(last))

    def splice(self, text: str, first: int, last: int) -> int | None:
        """The last stable boundary in text[first:last], if there is one."""
        for at in range(last - 1, first - 1, -1):
            pair = text[at - 1:at + 1].replace(" ", "▁")
            if pair not in self.joined:
                return at
        return None

    def tokens(self, chunk: str, begin: int, end: int) -> int:
        """How many tokens of a chunk start within chunk[begin:end]."""
        low, high = len(chunk[:begin].encode()), len(chunk[:end].encode())
        offsets = [p.begin for p in self.model.encode(chunk, return_type="proto").pieces]
        if begin == 0 and end == len(chunk):
            return len(offsets)
        return int(np.searchsorted(offsets, high) - (np.searchsorted(offsets, low) if begin else 0))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK) -> DataFrame:
    """One row per input row: id, n_bytes (UTF-8) and n_tokens, as the
    SentencePiece model at ``model_path`` encodes the whole text, without begin or
    end tokens. Null counts as an empty text, with 0 tokens. Repeated rows are
    counted each; other columns are ignored.
    """
    name = ship_model(docs, model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(name)
        counter = ChunkedCounter(model, chunk)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n = np.zeros(len(texts), np.int64)
            short, held = [], 0
            for i, text in enumerate(texts):
                if len(text) > chunk:
                    n[i] = counter.count(text)
                    continue
                short.append(i)
                held += len(text)
                if held > BATCH_CHARS:
                    n[short] = [len(x) for x in model.encode([texts[j] for j in short], num_threads=1)]
                    short, held = [], 0
            if short:
                n[short] = [len(x) for x in model.encode([texts[j] for j in short], num_threads=1)]
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(n)})

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "id long, n_bytes long, n_tokens long")
