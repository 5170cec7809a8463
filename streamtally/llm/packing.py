"""Packing tokenized documents into fixed-length training sequences.

Each task packs the documents it reads, in order and in one pass.  A document
longer than a window first fills whole windows.  What is left goes to the fill
level that keeps the sum of squared counts of partly filled windows smallest, so
that no level piles up windows that nothing will complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.staging import bound_batches
from streamtally.llm.word_tokens import WordTokenizer
from streamtally.sources.tables import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
OPEN_WINDOWS = 2048
# Characters of the texts that are tokenized together.
GROUP = 250_000
# Finished sequences sent on together: about a megabyte of ids.
SENT_TOGETHER = 64
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")

# A piece is (doc_id, start, ids, doc_tokens).
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Open windows by fill level; ``full`` collects finished sequences."""

    def __init__(self, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.window, self.open_windows = window, open_windows
        self.count = np.zeros(window + 1, np.int64)
        self.levels: dict[int, list[list[Piece]]] = {}
        self.full: list[list[Piece]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.full.append([(doc_id, start, ids[start:start + self.window], len(ids))])
        if whole < len(ids):
            # A copy, so that an open window does not keep the whole document in memory.
            self._place((doc_id, whole, ids[whole:].copy() if whole else ids, len(ids)))
            if self.count.sum() > self.open_windows:
                self.close()

    def _place(self, piece: Piece) -> None:
        size, count = len(piece[2]), self.count
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 (count[h + size] - count[h]) + 2.  A window leaves the sum when it is
        # full and enters it when it is new; each saves one term.
        change = 2 * (count[size:] - count[:self.window + 1 - size]) + 2
        change[0] -= 1
        change[-1] -= 1
        usable = count[:self.window + 1 - size] > 0
        usable[0] = True
        fits = np.flatnonzero(usable)
        level = int(fits[::-1][np.argmin(change[fits][::-1])])
        content = []
        if level:
            content = self.levels[level].pop()
            count[level] -= 1
        content.append(piece)
        if level + size == self.window:
            self.full.append(content)
        else:
            self.levels.setdefault(level + size, []).append(content)
            count[level + size] += 1

    def close(self) -> None:
        """Finish all open windows: fill the fullest by cutting up the emptiest.

        At most one window stays short.  It is cut into sequences whose lengths
        are powers of two, which need no padding.
        """
        rest = [(level, w) for level in sorted(self.levels, reverse=True)
                for w in self.levels[level]]
        spare: list[Piece] = []
        while rest:
            level, content = rest.pop(0)
            while level < self.window and (spare or rest):
                if not spare:
                    spare = rest.pop()[1]
                head, tail = _cut(spare.pop(), self.window - level)
                content.append(head)
                level += len(head[2])
                if tail:
                    spare.append(tail)
            self._finish(content, level)
        if spare:
            self._finish(spare, sum(len(p[2]) for p in spare))
        self.levels.clear()
        self.count[:] = 0

    def _finish(self, content: list[Piece], size: int) -> None:
        while size:
            length = self.window if size >= self.window else 1 << (size.bit_length() - 1)
            size -= length
            sequence = []
            while length:
                head, tail = _cut(content.pop(0), length)
                sequence.append(head)
                length -= len(head[2])
                if tail:
                    content.insert(0, tail)
            self.full.append(sequence)


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece | None]:
    doc_id, start, ids, total = piece
    if len(ids) <= length:
        return piece, None
    return (doc_id, start, ids[:length], total), (doc_id, start + length, ids[length:], total)


def _groups(texts: list[str], characters: int = GROUP) -> Iterator[slice]:
    """Runs of texts with about so many characters; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack every document, tokenized whole and closed by ``end_id``.

    Returns one row per piece: the document, where the piece starts in it, its
    length and ids (little-endian unsigned 32-bit), the document's token count,
    and the piece's sequence and offset there.  Null and empty texts hold the end
    token alone.  Repeated rows are packed each.  Nothing is shuffled; memory is
    bounded by the open windows, which are closed early when they grow too many.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_path))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, packer = shared.value, Packer(window)
        numbered = TaskContext.get().partitionId() << 36

        def finished() -> pd.DataFrame:
            nonlocal numbered
            rows = []
            for sequence in packer.full:
                offset = 0
                for doc_id, start, ids, total in sequence:
                    rows.append((doc_id, start, len(ids), total, numbered, offset, ids.tobytes()))
                    offset += len(ids)
                numbered += 1
            packer.full.clear()
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens",
                                               "sequence_id", "offset", "ids"]
                                ).astype({"doc_id": "Int64"})

        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            for at in _groups(texts):
                for doc_id, ids in zip(batch["doc_id"].iloc[at], tokenizer.ids(texts[at])):
                    packer.add(None if pd.isna(doc_id) else int(doc_id),
                               np.append(ids, np.uint32(end_id)).astype("<u4"))
                    if len(packer.full) >= SENT_TOGETHER:
                        yield finished()
        packer.close()
        if packer.full:
            yield finished()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, PIECES)


def tokenizer_file() -> str:
    """The tokenizer used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; ids as checksums."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
