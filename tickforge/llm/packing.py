"""Pack documents into fixed-length token sequences, in document order.

Documents are laid end to end in the order they are read, and a dynamic
program chooses where each sequence ends.  A sequence costs its padding plus
a penalty for the place it is cut: none at the end of a document, little at
the end of a sentence, more inside one.  Costs depend on the start of a
sequence only through ``cost so far + position``, so the best start for
every end is the minimum of a sliding window, which a monotone queue yields
in constant time.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)

#: Padding tokens that one cut is worth avoiding.
SENTENCE_CUT = 2.0
INNER_CUT = 8.0
#: Cut places inside sentences lie this many tokens apart.
INNER_STEP = 32
#: Tokens for which cuts are chosen together.
BLOCK_TOKENS = 1 << 20
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 1_000_000


class WordIds(dict):
    """Ids of words as little-endian bytes, each word tokenized once.

    Right for tokenizers that drop white space, so that words between spaces
    never share a token.  Plain Latin words go straight to the merge table;
    everything else takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = (chr(c) for c in range(0x41, 0x250) if chr(c).isalpha() and chr(c) != "İ")
        self.letters = {ord(c): level.pre_tokenize_str(c.lower())[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1]
        if word.isalpha() and (word.isascii() or all(ord(c) in self.letters for c in word)):
            lower = word.lower()
            if lower != word:
                self[word] = data = self[lower]
                return data
            ids = [t.id for t in self.merges.tokenize(word.translate(self.letters))]
        elif word[-1:] in (",", ".") and stem.isalpha() and stem[-1] != "İ":
            # The dot that a small İ carries would join the mark after it.
            self[word] = data = self[stem] + self[word[-1]]
            return data
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = data = np.array(ids, "<u4").tobytes()
        return data

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether the token closes a sentence."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            mark = token.removesuffix("</w>")
            ends[i] = mark != token and mark[:1] in (".", "!", "?") and not any(map(str.isalnum, mark))
        return ends


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's word table, kept from task to task."""
    return WordIds(path)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """Ends of sequences with the least padding and cut penalties.

    ``places`` are ascending token positions at most ``size`` apart, the
    first within ``size`` of 0.  The last cut lies less than ``size`` before
    the last place; what follows it is left to the caller.
    """
    count = len(places)
    at = [0, *places.tolist()]
    penalty = [0.0, *penalties.tolist()]
    before = [0] * (count + 1)
    cost = [0.0] * (count + 1)
    waiting = deque([(0.0, 0)])
    for j in range(1, count + 1):
        end = at[j]
        while at[waiting[0][1]] < end - size:
            waiting.popleft()
        key, before[j] = waiting[0]
        cost[j] = total = key + size - end + penalty[j]
        key = total + end
        while waiting and waiting[-1][0] >= key:
            waiting.pop()
        waiting.append((key, j))
    first = int(np.searchsorted(places, at[-1] - size, "right")) + 1
    j = min(range(first, count + 1), key=cost.__getitem__, default=count)
    cuts = []
    while j:
        cuts.append(at[j])
        j = before[j]
    return np.array(cuts[::-1], np.int64)


class _Packer:
    """Documents waiting to be cut, and the pieces cut so far."""

    def __init__(self, size: int, ends: np.ndarray, first_sequence: int):
        self.size, self.ends, self.sequence = size, ends, first_sequence
        self.parts: list[bytes] = []
        self.docs: list[tuple[int | None, int, int, int]] = []  # id, ids before, waiting ids, all ids
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens = len(ids) // 4
        self.parts.append(ids)
        self.docs.append((doc_id, 0, tokens, tokens))
        self.waiting += tokens

    def cut(self, last: bool) -> pa.RecordBatch:
        """Cut what waits; unless it is the last call, keep an open end."""
        data = b"".join(self.parts)
        doc_ends = np.cumsum([d[2] for d in self.docs])
        total = self.waiting
        cuts = np.zeros(0, np.int64)
        if total > self.size:
            penalties = np.full(total + 1, np.inf)
            penalties[INNER_STEP::INNER_STEP] = INNER_CUT
            penalties[1:][self.ends[np.frombuffer(data, "<u4")]] = SENTENCE_CUT
            penalties[doc_ends] = 0
            places = np.flatnonzero(np.isfinite(penalties))
            cuts = choose_cuts(places, penalties[places], self.size)
        done = int(cuts[-1]) if len(cuts) else 0
        if last:  # lengths that are powers of two need no padding
            rest, tail = total - done, []
            for bit in reversed(range(rest.bit_length())):
                if rest >> bit & 1:
                    done += 1 << bit
                    tail.append(done)
            cuts = np.concatenate([cuts, np.array(tail, np.int64)])
        stops = np.union1d(cuts, doc_ends[doc_ends < done])
        starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[: len(stops)]
        doc = np.searchsorted(doc_ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right")
        opened = np.concatenate([[0], cuts]).astype(np.int64)[sequence]
        doc_starts = np.concatenate([[0], doc_ends]).astype(np.int64)
        before = np.array([d[1] for d in self.docs], np.int64)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[d][0] for d in doc], pa.int64()),
                pa.array(before[doc] + starts - doc_starts[doc] if len(doc) else [], pa.int64()),
                pa.array(stops - starts, pa.int64()),
                pa.array([self.docs[d][3] for d in doc], pa.int64()),
                pa.array(self.sequence + sequence, pa.int64()),
                pa.array(starts - opened, pa.int64()),
                pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
            ],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        self.sequence += len(cuts)
        kept = int(np.searchsorted(doc_ends, done, "right"))
        if kept < len(self.docs):
            doc_id, start, tokens, all_tokens = self.docs[kept]
            gone = done - int(doc_starts[kept])
            self.docs = [(doc_id, start + gone, tokens - gone, all_tokens), *self.docs[kept + 1 :]]
        else:
            self.docs = []
        self.parts, self.waiting = [data[4 * done :]], total - done
        return batch


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pieces of documents with their places in sequences of ``size`` ids.

    Every document's ids are followed by ``end_id``; a null or empty text is
    that id alone, and repeated rows are documents of their own.  Each id
    lies in one piece (``ids``, little-endian unsigned 32-bit).  An empty
    table gives no pieces.  Other columns are ignored.

    Each input partition is packed by one task in the order it is read,
    holding about a million ids at a time, and ends in sequences whose
    lengths are powers of two.  ``size`` must be a power of two.  Read from
    files, a retried task gives the same pieces.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")

    def pack(batches):
        words = word_ids(tokenizer_path)
        packer = _Packer(size, words.sentence_ends(), TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, words.of(text.as_py() or "") + end)
                if len(words) > CACHED_WORDS:
                    words.clear()
                if packer.waiting >= BLOCK_TOKENS:
                    yield packer.cut(last=False)
        if packer.waiting:
            yield packer.cut(last=True)

    columns = docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string"))
    return columns.mapInArrow(pack, PIECES)
