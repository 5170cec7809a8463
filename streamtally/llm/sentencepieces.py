"""SentencePiece encoding and decoding through the tokenizers library.

The model's protobuf is parsed and its parts are rebuilt for the faster library:
the normaliser, the marker for spaces, the pieces with their scores, and the
fallback to bytes.  The original library also encodes each new segment of a text,
and a fixed share of whole texts; a difference fails the job.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from streamtally.llm.staging import bound_batches
from streamtally.sources.tables import read_table

MARKER = "▁"
# Pieces never reach over these borders: before a run of markers, around a line feed.
SEGMENTS = re.compile(f"\n|{MARKER}*[^{MARKER}\n]+|{MARKER}+")
UNIGRAM, BPE = 1, 2
NORMAL, BYTE = 1, 6
CACHED_SEGMENTS = 400_000


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    found = [(-score, i, piece[:i], piece[i:]) for piece, score in scores.items()
             for i in range(1, len(piece)) if piece[:i] in scores and piece[i:] in scores]
    return [(a, b) for _, _, a, b in sorted(found)]


class PieceTokenizer:
    """Encodes and decodes like the given SentencePiece model.

    ``threads`` encode a batch at once.  Every segment is compared with the original
    library's ids when it is first met, and one whole text in ``checked_share``.
    """

    def __init__(self, model: bytes, threads: int = 1, checked_share: int = 16):
        self.model, self.threads, self.checked_share = model, threads, checked_share
        self._build()

    def _build(self) -> None:
        os.environ["RAYON_NUM_THREADS"] = str(self.threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if self.threads > 1 else "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, models, normalizers

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model)
        unknown = proto.trainer_spec.unk_id
        fallback = proto.trainer_spec.byte_fallback
        if proto.trainer_spec.model_type == UNIGRAM:
            backend = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, fallback)
        elif proto.trainer_spec.model_type == BPE:
            normal = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
            backend = models.BPE({p.piece: i for i, p in enumerate(proto.pieces)},
                                 _merges(normal), unk_token=proto.pieces[unknown].piece,
                                 fuse_unk=True, byte_fallback=fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        spec = proto.normalizer_spec
        self._dummy_prefix = spec.add_dummy_prefix
        self._trims = spec.remove_extra_whitespaces
        self._normalizer = (normalizers.Precompiled(spec.precompiled_charsmap)
                            if spec.precompiled_charsmap else None)
        self._bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                       else p.piece.encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self._segments: dict[str, bytes] = {}
        self._original = SentencePieceProcessor(model_proto=self.model)
        self._backend = Tokenizer(backend)
        # Segments are normalised already, so their check leaves them as they are.
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        spec.precompiled_charsmap = b""
        spec.name = "identity"
        self._plain = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _marked(self, text: str) -> str:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        if self._trims:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self._dummy_prefix:
            text = " " + text
        return text.replace(" ", MARKER)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        parts = [SEGMENTS.findall(self._marked(t)) for t in texts]
        known = self._segments
        if len(known) > CACHED_SEGMENTS:
            known.clear()
        new = list({s for segments in parts for s in segments if s not in known})
        encoded = [e.ids for e in self._backend.encode_batch_fast(new, add_special_tokens=False)]
        for segment, found, original in zip(new, encoded, self._plain.encode(new, num_threads=1)):
            if found != original:
                raise ValueError(f"ids differ from the original library's: {segment[:80]!r}")
            known[segment] = np.array(found, np.int32).tobytes()
        ids = [np.frombuffer(b"".join(map(known.__getitem__, p)), np.int32) for p in parts]
        for text, found in zip(texts, ids):
            if zlib.crc32(text.encode("utf-8", "replace")) % self.checked_share == 0:
                if self._original.encode(text) != found.tolist():
                    raise ValueError(f"ids differ from the original library's: {text[:80]!r}")
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before every text."""
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        text = text.replace(MARKER, " ")
        return text[1:] if self._dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _shared(model: bytes, threads: int) -> PieceTokenizer:
    """One tokenizer to a worker, for any number of jobs."""
    return PieceTokenizer(model, threads)


def encode(docs: DataFrame, model_path: str, threads: int = 1) -> DataFrame:
    """Add ``ids`` and ``round_trip``: whether decoding them gives the text back.

    Null texts count as empty and have no ids.  Repeated rows are encoded each.
    Columns of the input that are named like the new ones are replaced.
    A text with the marker character itself comes back with spaces instead.
    """
    bound_batches(docs.sparkSession)
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), threads))

    @F.pandas_udf("ids array<int>, round_trip boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _shared(*shared.value)
        for batch in batches:
            texts, ids, same = batch.fillna("").tolist(), [], []
            for at in range(0, len(texts), 256):
                part = texts[at:at + 256]
                found = tokenizer.encode(part)
                ids += found
                same += [tokenizer.decode(i) == t for i, t in zip(found, part)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype="object"), "round_trip": same})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "round_trip")]
    return docs.select(F.struct(*kept).alias("row"), encoded("text").alias("found")).select("row.*", "found.*")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the 32,000-piece model in TOKENIZER_DIR."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(docs, model).select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                                      "round_trip")
