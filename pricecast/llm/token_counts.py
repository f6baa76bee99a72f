"""Token counts of whole texts from the lengths of their pieces, without shuffling any piece.

A small table of the corpus's most frequent pieces goes to every worker; the
tokenizer sees only the others, once each in a worker that remembers them.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.storage import written
from pricecast.llm.tokens import REMEMBERED, ByteLetters, load

_SPACE = "\t-\r \x85\xa0  -     　"
#: Pieces between which byte-level tokenizers always part: words with the space before them, and runs of white space.
PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_TRAILING_STOP = re.compile(r"(.*[A-Za-z])([.,])", re.DOTALL)


class PieceLengths(dict):
    """How many tokens each piece of text has; looks in ``frequent`` first, and encodes what is new."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = load(path)
        self.model, self.letters = self.tokenizer.model, ByteLetters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        if parts := _TRAILING_STOP.fullmatch(piece):
            length = self[parts[1]] + self[parts[2]]
        elif piece.removeprefix(" ").isalpha():  # one word: ask the model, which is several times faster
            length = len(self.model.tokenize(piece.translate(self.letters)))
        else:
            length = self.whole(piece)
        if len(self) < REMEMBERED:
            self[piece] = length
        return length

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        """Tokens of a whole text; strings of special tokens change the pieces around them, so those texts are encoded."""
        if any(s in text for s in self.special):
            return self.whole(text)
        return sum(map(self.__getitem__, PIECE.findall(text)))


@functools.cache
def _lengths(path: str, frequent: tuple[tuple[str, int], ...]) -> PieceLengths:
    return PieceLengths(path, dict(frequent))


def frequent_pieces(docs: DataFrame, most: int = 1 << 17) -> list[str]:
    """The pieces that make up at least one in ``most`` of all pieces, so there are never more than that.

    Each task counts its own texts and sends on its commonest pieces only.
    The list decides how fast counting is, never what it returns.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(PIECE.findall(text or ""))
                if len(seen) > REMEMBERED:
                    seen = Counter(dict(seen.most_common(REMEMBERED // 2)))
        top = seen.most_common(1 << 15)
        yield pa.record_batch([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    pieces = docs.select("text").mapInArrow(counted, "piece string, n long").where(F.length("piece") < 64)
    total = written(pieces.groupBy("piece").agg(F.sum("n").alias("n")), "piece-counts")
    every = total.agg(F.sum("n")).first()[0] or 0
    return sorted(r.piece for r in total.where(F.col("n") * most >= every).select("piece").collect())


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``n_tokens`` as the tokenizer file gives for the whole text.

    Made for byte-level tokenizers that keep white space.  A null or empty
    text has no tokens; each repeated row gives a row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = load(tokenizer)
    pieces = frequent_pieces(docs)
    frequent = tuple(zip(pieces, (len(e) for e in known.encode_batch(pieces, add_special_tokens=False)), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer, shared.value)
        for batch in batches:
            counts = [lengths.count(text or "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_tokens long")
