"""SentencePiece encoding and decoding over a table of distinct chunks.

In the models used here no piece reaches from a word into the next white-space
marker, so the segmentation of a text is that of its marked words, one after
another.  Words repeat: each distinct one is segmented once, and its ids are
joined back to every position where the word stands.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable
from itertools import chain

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import read, with_python_column

MARK = "▁"
#: Distinct chunks that one worker remembers before it starts afresh.
REMEMBERED = 300_000

_CHUNK = re.compile(r" +[^ ]*")


class ChunkCodec:
    """Encodes and decodes texts exactly as the model does.

    Raises ``ValueError`` for a model whose pieces cross white-space markers, or
    that changes white space before it segments.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("pieces of this model cross white-space markers")
        if self.model.decode(self.model.encode(" a  b ")) != " a  b ":
            raise ValueError("this model changes white space")
        self.segments: dict[str, list[int]] = {}

    def _learn(self, chunks: Iterable[str]) -> None:
        new = [chunk for chunk in chunks if chunk not in self.segments]
        # The model itself puts a marker before a text: it stands for the chunk's first one.
        self.segments.update(zip(new, self.model.encode([chunk[1:] for chunk in new], num_threads=1)))
        if " " in new:
            self.segments[" "] = [self.model.piece_to_id(MARK)]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of each text; none for an empty or missing one."""
        if len(self.segments) > REMEMBERED:
            self.segments = {}
        chunked = [_CHUNK.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        self._learn(set(chain.from_iterable(chunked)))
        segment = self.segments.__getitem__
        return [list(chain.from_iterable(map(segment, chunks))) for chunks in chunked]

    def decode(self, ids: list[int] | None) -> str:
        return self.model.decode(ids) if ids else ""


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> ChunkCodec:
    """This process's codec for the content of a model file."""
    return ChunkCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text; null and empty texts have none.

    All other columns pass through; one already named ``ids`` is replaced.
    """
    return with_python_column(docs, ids, "array<int>", text, lambda texts: codec(model).encode(texts))


def decode_documents(docs: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """``docs`` with the text that each list of ids stands for; an empty or null list gives an empty text."""
    return with_python_column(docs, text, "string", ids, lambda lists: [codec(model).decode(x) for x in lists])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, for every document."""
    model = read_model()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
