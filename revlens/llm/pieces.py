"""SentencePiece encoding and decoding with a published vocabulary.

An Aho-Corasick automaton over the pieces reads each word once. At each
position it follows its output links to every piece that ends there, and a
Viterbi step keeps the best-scored way to reach the position. For a unigram
vocabulary all pieces may follow each other. For a BPE vocabulary two pieces
may be neighbours only if merging would leave them apart; one way to reach a
position remains then, and it is the one that BPE merging takes.

Texts are cut at spaces and marks, across which no piece reaches. Each different
word of a batch is looked up once, and for a BPE vocabulary the new ones are read
side by side, a character of all of them at a time. Texts and ids travel as Arrow
arrays, so no list of Python integers is built for a text.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
REMEMBERED_WORDS, LONGEST_REMEMBERED = 300_000, 100
REMEMBERED_PAIRS = 1 << 18
PAIR_SLOTS = 2_097_143
BYTES_AT_ONCE = 1 << 21
START = -1
BLANK, LINE_FEED, MARK, OTHER = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``words`` has those that texts are made of and
    ``bytes_at`` the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    words: dict[str, int]
    bytes_at: list[int]
    unknown: int
    merges: bool


def read_vocabulary(path: str | None = None, merges: bool = True) -> Vocabulary:
    """Read a SentencePiece model file, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    ``merges`` says whether the model is a BPE or a unigram one.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    byte_ids = {pieces[i]: i for i in ids if model.is_byte(i)}
    return Vocabulary(
        pieces=pieces, scores=[model.get_score(i) for i in ids],
        words={pieces[i]: i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                                 or model.is_byte(i) or model.is_unused(i))},
        bytes_at=[byte_ids.get(f"<0x{b:02X}>", model.unk_id()) for b in range(256)],
        unknown=model.unk_id(), merges=merges)


class Merges:
    """Tells which pieces BPE merging leaves apart.

    A piece comes about by one last merge of two others, at the time its score
    sets. Going back in time from two neighbours, the younger one is undone
    step by step; they stay apart if at no time the two that then met at the
    border could merge before the next merge was due.
    """

    def __init__(self, texts: list[str], scores: list[float]):
        at = {t: i for i, t in enumerate(texts)}
        order = {x: n for n, x in enumerate(sorted(set(scores), reverse=True))}
        self.time = [order[x] if len(t) > 1 else -1 for t, x in zip(texts, scores, strict=True)]
        self.joins = {(at[t[:n]], at[t[n:]]): self.time[i] for i, t in enumerate(texts)
                      for n in range(1, len(t)) if t[:n] in at and t[n:] in at}
        self.left, self.right = list(range(len(texts))), list(range(len(texts)))
        self.reachable = [True] * len(texts)
        for i, text in enumerate(texts):
            if len(text) > 1:
                parts = self._last_two(text, at)
                if parts:
                    self.left[i], self.right[i] = at[parts[0]], at[parts[1]]
                else:
                    self.reachable[i] = False
        self.apart = lru_cache(REMEMBERED_PAIRS)(self._apart)
        # The last pair met for each slot, doubled, and one more if the two stay apart.
        self._met = np.full(PAIR_SLOTS, -1, np.int64)

    def _last_two(self, text: str, at: dict[str, int]) -> list[str] | None:
        """The parts whose merge gives ``text``, if merging its characters ends there."""
        parts = list(text)
        while len(parts) > 2:
            joins = [(self.time[at[a + b]], n) for n, (a, b)
                     in enumerate(zip(parts, parts[1:], strict=False)) if a + b in at]
            if not joins:
                return None
            n = min(joins)[1]
            parts[n:n + 2] = [parts[n] + parts[n + 1]]
        return parts

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbours stay two pieces."""
        limit = math.inf
        while not self.joins.get((left, right), math.inf) < limit:
            born_left, born_right = self.time[left], self.time[right]
            if born_left < 0 and born_right < 0:
                return True
            # Of merges due at one time the leftmost comes first.
            if born_left > born_right:
                limit, left = born_left, self.right[left]
            else:
                limit, right = born_right + 1, self.left[right]
        return False

    def all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for many neighbours."""
        pairs = left * len(self.time) + right
        slots = pairs % PAIR_SLOTS
        met = self._met[slots]
        new = np.flatnonzero(met >> 1 != pairs)
        if len(new):
            distinct, places = np.unique(pairs[new], return_inverse=True)
            answers = [self._apart(*divmod(pair, len(self.time))) for pair in distinct.tolist()]
            met[new] = (2 * distinct + answers)[places]
            self._met[slots[new]] = met[new]
        return met & 1 == 1


class Codec(dict):
    """Encodes and decodes texts with one vocabulary.

    As a dictionary it gives the token ids of a word, as the bytes of 32-bit
    integers, and remembers them.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        plain = [p.replace(SPACE, " ") for p in vocabulary.pieces]
        named = [p.encode() for p in plain]
        for value, i in enumerate(vocabulary.bytes_at):
            if i != vocabulary.unknown:
                named[i] = bytes([value])
        self._named = pa.array(named, pa.binary())
        texts = [plain[i] for i in vocabulary.words.values()]
        ids = [_packed([i]) for i in vocabulary.words.values()]
        scores = [vocabulary.scores[i] for i in vocabulary.words.values()]
        # Characters that only longer pieces hold are written as bytes.
        alone = sorted(set(chain.from_iterable(texts)) - set(texts))
        texts += alone
        ids += map(self._bytes, alone)
        scores += [min(scores, default=0.0) - 10] * len(alone)
        self._ids, self._sizes, self._scores = ids, [len(t) for t in texts], scores
        self._id_array, self._size_array = pa.array(ids, pa.large_binary()), np.array(self._sizes, np.int64)
        self._known = frozenset(chain.from_iterable(texts))
        self._merges = Merges(texts, scores) if vocabulary.merges else None
        self._single = {t: piece for piece, t in enumerate(texts) if len(t) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, text in enumerate(texts):
            if not self._merges or (len(text) > 1 and self._merges.reachable[piece]):
                self._automaton.add_word(text, piece)
        self._automaton.make_automaton()
        pattern, self._kinds = _word_ends(texts)
        self._split = pattern.findall
        self._older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self._older.get(chunk)
        if ids is None:
            words = self._split(chunk)
            if len(words) > 1:
                return b"".join(map(self.__getitem__, words))
            ids = self._encode_word(chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            self._remember({chunk: ids})
        return ids

    def _remember(self, found: dict[str, bytes]) -> None:
        if len(self) + len(found) > REMEMBERED_WORDS:
            # Words met since the last time are kept once more.
            self._older = dict(self)
            self.clear()
        self.update(found)

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks, found for all of them together."""
        new = list(islice((c for c in chunks if c not in self and c not in self._older
                           and len(c) <= LONGEST_REMEMBERED and self._known.issuperset(c)), REMEMBERED_WORDS))
        if new:
            self._remember(dict(zip(new, self._merged_paths(new), strict=True)))

    def _encode_word(self, word: str) -> bytes:
        if self._known.issuperset(word):
            return self._best_path(word)
        runs = ((known, "".join(run)) for known, run in groupby(word, self._known.__contains__))
        return b"".join(self._best_path(run) if known else self._bytes(run) for known, run in runs)

    def _best_path(self, run: str) -> bytes:
        """Ids of a run of known characters, by one reading of it."""
        # The piece that ends at each character; the item after the last one, which index -1
        # names too, stands for the start.
        last = [*map(self._single.get, run), START]
        # At each position the automaton gives every piece that ends there, the longest first.
        matches = self._automaton.iter(run)
        if self._merges:
            # One piece ends a position, the one that merging leaves there: if no longer one
            # does, it is the character itself.
            apart, settled = self._merges.apart, -1
            for end, piece in matches:
                if end != settled and ((left := last[end - self._sizes[piece]]) == START or apart(left, piece)):
                    last[end], settled = piece, end
        else:
            best = [-math.inf] * len(run) + [0.0]
            for end, piece in matches:
                if (score := best[end - self._sizes[piece]] + self._scores[piece]) > best[end]:
                    last[end], best[end] = piece, score
        path, end = [], len(run) - 1
        while end >= 0:
            path.append(self._ids[last[end]])
            end -= self._sizes[last[end]]
        path.reverse()
        return b"".join(path)

    def _merged_paths(self, words: list[str]) -> list[bytes]:
        """What ``_best_path`` gives for each word if pieces merge; each step takes the next
        character of all words."""
        text, sizes = "".join(words), np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        first = np.repeat(ends - sizes, sizes)
        last = np.fromiter(map(self._single.__getitem__, text), np.int64, len(text))
        at, piece = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64).reshape(-1, 2).T
        before = at - self._size_array[piece]
        place = at - first[at]
        # Matches that reach into the word before are none.
        order = np.argsort(place, kind="stable")
        order = order[(before >= first[at] - 1)[order]]
        at, piece, before = at[order], piece[order], before[order]
        for a, b in pairwise(np.searchsorted(place[order], range(sizes.max() + 1)).tolist()):
            left = before[a:b]
            stays = left < first[at[a:b]]
            inner = np.flatnonzero(~stays)
            stays[inner] = self._merges.all_apart(last[left[inner]], piece[a:b][inner])
            last[at[a:b][stays]] = piece[a:b][stays]
        taken, here = np.zeros(len(text), bool), ends - 1
        while len(here):
            taken[here] = True
            left = here - self._size_array[last[here]]
            here = left[left >= first[here]]
        ids = self._id_array.take(pa.array(last[taken]))
        bounds = np.cumsum(pc.binary_length(ids).to_numpy())[np.cumsum(taken)[ends - 1] - 1]
        packed = ids.buffers()[2].to_pybytes()
        return [packed[a:b] for a, b in pairwise([0, *bounds.tolist()])]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the same as the SentencePiece library gives.

        One exception keeps decoding exact: the mark that stands for a space
        inside pieces is written as bytes where the text itself holds it.
        """
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text of an Arrow array; null for null."""
        rows = max(1, len(texts) * BYTES_AT_ONCE // max(1, texts.nbytes))
        # A text has at most one id for each byte and one for the space before it. The array is
        # written from the front, and the system gives memory only to what is written.
        ids = np.empty(texts.nbytes + len(texts), np.int32)
        ends = np.zeros(len(texts) + 1, np.int64)
        for n in range(0, len(texts), rows):
            found, bounds = self._encode_some(texts[n:n + rows])
            ids[ends[n]:ends[n] + len(found)] = found
            ends[n:n + len(bounds)] = ends[n] + bounds
            del found
            # Else each worker keeps what Arrow needed on the way.
            pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[:ends[-1]]), mask=texts.is_null())

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many of them stand before each text and after the last one."""
        chunks, ends = self._chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if self._merges:
            self._learn(distinct)
        ids = pa.array(map(self.__getitem__, distinct), pa.large_binary()).take(chunks.indices)
        sizes = pc.binary_length(ids).to_numpy() // 4
        return np.frombuffer(ids.buffers()[2] or b"", np.int32), np.concatenate([[0], np.cumsum(sizes)])[ends]

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts, each behind a space, in chunks that no piece reaches across; and how many
        chunks end before each text and after the last one. Empty and null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " "))
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        data = texts.buffers()[2]
        kinds = self._kinds[np.frombuffer(data or b"", np.uint8)[:bounds[-1]]]
        begins = kinds == LINE_FEED
        begins[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[:-1] != BLANK)
        begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.append(np.flatnonzero(begins), bounds[-1])
        chunks = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
        return chunks, np.searchsorted(starts, bounds)

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The texts that ``encode`` was given; unknown pieces read as they are named."""
        ends = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        named = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *ends], dtype=np.int32)),
                                         self._named.take(lists.flatten()), mask=lists.is_null())
        whole = pc.binary_join(named, b"")
        try:
            texts = whole.cast(pa.string())
        except pa.ArrowInvalid:
            # Lists that no text gives may hold parts of characters.
            texts = pa.array([b if b is None else b.decode("utf-8", "replace") for b in whole.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)

    def _bytes(self, text: str) -> bytes:
        return _packed([self.vocabulary.bytes_at[b] for b in text.encode()])


def _word_ends(texts: list[str]) -> tuple[re.Pattern, np.ndarray]:
    """Finds the parts of a text, spaces before them included, across whose ends no piece reaches.

    A mark ends a word if no piece holds it beside a letter, and a line feed if no piece holds one.
    The array has the kind of each byte, by which most of these ends are seen without the pattern.
    """
    joined = {c for t in texts for pair in zip(t, t[1:], strict=False) if any(map(str.isalpha, pair)) for c in pair}
    marks = {c for c in chain.from_iterable(texts) if not c.isalpha() and c not in " \n"} - joined
    ends = " " if any("\n" in t for t in texts) else " \n"
    some = re.escape("".join(sorted(marks)))
    kinds = np.full(256, OTHER, np.uint8)
    kinds[[ord(c) for c in marks if c.isascii()]] = MARK
    kinds[[ord(c) for c in ends]] = [BLANK, LINE_FEED][:len(ends)]
    return re.compile(f" *[^{ends}{some}]+" + (f"| *[{some}]+" if some else "") + "| +|\n"), kinds


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


_CODECS: dict[str, Codec] = {}


def _shared_codec(spark: SparkSession, vocabulary: Vocabulary):
    """A function that gives a worker its codec, which later tasks of that worker use again."""
    key = hashlib.sha256(repr((vocabulary.pieces, vocabulary.scores, vocabulary.merges)).encode()).hexdigest()
    shared = spark.sparkContext.broadcast(vocabulary)

    def codec() -> Codec:
        if key not in _CODECS:
            _CODECS.clear()
            _CODECS[key] = Codec(shared.value)
        return _CODECS[key]

    return codec


def encoded(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column: null for null, an empty list for an empty text."""
    codec = _shared_codec(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return codec().encode_all(texts)

    return encode(text)


def decoded(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of token ids; null for null."""
    codec = _shared_codec(spark, vocabulary)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return codec().decode_all(lists)

    return decode(ids)


def tokenized(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``, replacing columns of those names.

    Whole texts are encoded, whatever their length. Null texts have null ids
    and no tokens; repeated rows stay; an empty table stays empty.
    """
    return (docs.withColumn("token_ids", encoded(docs.sparkSession, F.col(text_column), vocabulary))
            .withColumn("n_tokens", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long")))
