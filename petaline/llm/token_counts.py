"""Token counts of documents under a vocabulary of word pieces.

The vocabulary's strings are checked once, before the corpus is read: those that
the tokenizer gives back as a single token are whole tokens.  A text is then cut
at its spaces, where no token of such a vocabulary can reach across.  A word
that is a whole token counts one without being tokenized, and only the distinct
other words of a batch are merged by the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import byte_slices

#: Stands for a space in the vocabulary.
SPACE = "▁"
#: Words whose counts a worker remembers.
REMEMBERED = 1 << 19


def whole_tokens(model_file: str) -> list[str]:
    """Words that the tokenizer turns into a single token, of all strings in its vocabulary.

    Fails for a tokenizer whose texts can't be counted word by word: one that changes
    characters or spaces, or that has tokens with a space after another character.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    processor = SentencePieceProcessor(model_file=model_file)
    model = sentencepiece_model_pb2.ModelProto.FromString(processor.serialized_model_proto())
    rules = model.normalizer_spec
    plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
    marked = rules.escape_whitespaces and rules.add_dummy_prefix and not model.trainer_spec.treat_whitespace_as_suffix
    normal = sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL
    pieces = [p.piece for p in model.pieces if p.type == normal]
    if not (plain and marked) or any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"texts can't be counted word by word with {model_file}")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and p.strip(SPACE)]
    return [w for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1]


class TokenCounter:
    """Counts the tokens of texts, batch by batch."""

    def __init__(self, model_file: str, whole: list[str]):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=model_file)
        self.whole = pa.array(whole, pa.string())
        self.known: dict[str, int] = {}

    def merged(self, words: list[str]) -> list[int]:
        """Token counts of words, each with the space before it."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        return [self.known[w] for w in words]

    def after_spaces(self, spaces: int, word: str) -> int:
        """Tokens of a run of spaces and the word after it, empty at the end of a text.

        The spaces and the word are merged together, as a space may go with either.
        """
        if word:
            return len(self.processor.encode(" " * (spaces - 1) + word))
        return len(self.processor.encode("a" + " " * spaces)) - len(self.processor.encode("a"))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Token counts of texts without nulls."""
        if not len(texts):
            return np.zeros(0, dtype=np.int64)
        cut = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
        ends = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        words = cut.flatten().dictionary_encode()
        distinct, word = words.dictionary, words.indices.to_numpy()
        tokens = np.ones(len(distinct), dtype=np.int64)
        rest = np.flatnonzero(~pc.is_in(distinct, value_set=self.whole).to_numpy(zero_copy_only=False))
        tokens[rest] = self.merged(distinct.take(pa.array(rest)).to_pylist())
        counts = tokens[word]
        empty = pc.index(distinct, "").as_py()
        if empty >= 0:
            self._count_runs(counts, word, word == empty, ends, distinct)
        total = np.concatenate([[0], np.cumsum(counts)])
        # An empty text is cut into one empty word, but has no tokens.
        return np.where(pc.binary_length(texts).to_numpy() > 0, total[ends[1:]] - total[ends[:-1]], 0)

    def _count_runs(self, counts: np.ndarray, word: np.ndarray, blank: np.ndarray, ends: np.ndarray, distinct: pa.Array) -> None:
        """Count words after more than one space again; empty words stand for the further spaces."""
        starts = np.zeros(len(word) + 1, dtype=bool)
        starts[ends] = True
        first = np.flatnonzero(blank & (starts[:-1] | ~np.roll(blank, 1)))
        last = np.flatnonzero(blank & (starts[1:] | ~np.roll(blank, -1)))
        follows = ~starts[last + 1]
        after = np.where(follows, word[np.minimum(last + 1, len(word) - 1)], -1)
        runs, which = np.unique(np.stack([last - first + 1, after]), axis=1, return_inverse=True)
        found = [
            self.after_spaces(int(n) + (w >= 0), distinct[int(w)].as_py() if w >= 0 else "") for n, w in runs.T
        ]
        counts[blank] = 0
        at = np.where(follows, last + 1, last)
        counts[at] = np.array(found, dtype=np.int64)[which.ravel()]


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than ``limit`` tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.  No begin or end token is
    counted, and the names of special tokens inside a text are ordinary text.  A null text
    counts as empty, with no tokens.  Repeated rows and null ids stay as they are, other
    columns are left out, and an empty table gives no rows.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(model_file))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_file, whole.value)
        for batch in batches:
            texts = batch.column("text")
            sizes = pc.binary_length(texts).cast(pa.int64())
            counts = [counter.count(texts.slice(a, b - a)) for a, b in byte_slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(np.concatenate(counts))], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sized = rows.mapInArrow(measure, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
