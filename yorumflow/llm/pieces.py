"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks over a text and keeps, for each boundary inside a window as long as the
longest piece, the best path that ends there.  As soon as the paths of all boundaries in
the window run through one boundary, the ids before it are final and leave the window, so a
text of any length takes bounded memory.

In a unigram model the best path has the highest sum of piece scores.  A merge model (BPE)
scores the order of merges instead, so there a path is valid when merging would never join
or cut across any two neighbouring pieces; exactly one path to each boundary is.  That makes
no choice depend on a sum, so the search goes through many words at once, as arrays.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yorumflow.llm.corpus import char_class, documents, fresh_name, texts

SPACE = "▁"
KNOWN_WORDS = 300_000  # that a worker remembers
KNOWN_PAIRS = 400_000
LONG_WORD = 100  # characters; such words are searched on their own and not remembered
BYTES_AT_ONCE = 2 << 20  # of text that a worker turns into objects
UNKNOWN, PREFIX = -1, -2


LETTERS = f"[{char_class(r'\p{L}')}]"


def _kind(char: str) -> str:
    return "space" if char == SPACE else "letter" if re.match(LETTERS, char) else "other"


class PieceTree:
    """Finds every piece that lies in a run of characters."""

    def __init__(self, ids: dict[str, int]):
        begun = sorted({p[:n] for p in ids for n in range(len(p) + 1)})  # every node, the empty one first
        numbers = {p: i for i, p in enumerate(begun)}
        letters = sorted({p[-1] for p in begun if p})
        self.letters = np.zeros(0x110000, np.int32)  # 0: in no piece
        self.letters[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 1
        self.piece = np.array([ids.get(p, UNKNOWN) for p in begun], np.int32)
        steps = np.array([numbers[p[:-1]] * self.width + int(self.letters[ord(p[-1])]) for p in begun if p], np.int64)
        order = np.argsort(steps)
        self.steps, self.after = steps[order], order + 1

    def find(self, text: str, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of all pieces; ``room`` says how many characters each start may use."""
        chars = self.letters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        starts, nodes, found, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), [], 0
        while len(starts):
            steps = nodes * self.width + chars[starts + length]
            at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            known = self.steps[at] == steps
            starts, nodes, length = starts[known], self.after[at[known]], length + 1
            pieces = self.piece[nodes]
            whole = pieces != UNKNOWN
            found.append((starts[whole], np.full(np.count_nonzero(whole), length), pieces[whole]))
            more = room[starts] > length
            starts, nodes = starts[more], nodes[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class PieceEncoder:
    """Encoder and decoder for one model file whose normalisation keeps text as it is."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.text = [sp.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.spelled = [p.encode() for p in self.text]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.unknown_id = sp.unk_id()
        self.ids = {self.text[i]: i for i in plain}
        self.score = {i: sp.get_score(i) for i in plain}
        #: Merge models number their merges; unigram models store logarithms of probabilities.
        self.merges = all(score.is_integer() for score in self.score.values())
        self.unknown_score = min(self.score.values(), default=0.0) - 10
        #: The id of every piece, and a mark for what only begins one.
        self.table = {p[:n]: PREFIX for p in self.ids for n in range(1, len(p))} | self.ids
        self.longest = max(map(len, self.ids), default=1)
        #: Where no piece crosses from one kind of character to another, every path has a boundary.
        inside = {(_kind(a), _kind(b)) for p in self.ids for a, b in pairwise(p)}
        self.cuts = not any(b == "space" and a != "space" for a, b in inside)
        self.words = re.compile(
            f"{SPACE}*{LETTERS}+|{SPACE}*[^{SPACE}{LETTERS[1:]}+|{SPACE}+" if self.cuts and ("letter", "other") not in inside
            and ("other", "letter") not in inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        self.pieces = pa.array(self.spelled, pa.binary())
        self.lengths = np.array([len(p) for p in self.text])
        self.tree = PieceTree(self.ids) if self.merges and self.cuts else None
        self.pairs, self.fit = np.array([-1]), np.array([False])  # seen neighbours in order, and whether they are valid

    @classmethod
    def kept(cls, model: bytes) -> PieceEncoder:
        """This process's encoder.  It stays for later tasks, which then know the words already."""
        own = cls.__dict__.get("current")
        if own is None or own[0] != model:
            own = cls.current = (model, cls(model))
        return own[1]

    def _order(self, piece: int) -> float:
        """When merging makes a piece; single characters are there from the start."""
        return -1.0 if piece == UNKNOWN or len(self.text[piece]) == 1 else -self.score[piece]

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge makes ``piece``; None for a single character."""
        if piece == UNKNOWN or len(self.text[piece]) == 1:
            return None
        if piece not in self.parts:
            text = self.text[piece]
            found = [(self.ids[text[:n]], self.ids[text[n:]]) for n in range(1, len(text)) if text[:n] in self.ids and text[n:] in self.ids]
            self.parts[piece] = next((x for x in found if self._stay_apart(*x, self._order(piece))), None)
        return self.parts[piece]

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether merging builds both pieces and, before time ``until``, nothing across their border.

        It takes the merges back from the latest one, and looks at each moment for an earlier merge across.
        """
        left_until, right_until = until, until
        while True:
            if left != UNKNOWN and right != UNKNOWN:
                joined = self.ids.get(self.text[left] + self.text[right])
                if joined is not None:
                    made, limit = self._order(joined), min(left_until, right_until)
                    # Of equal merges the left one comes first.
                    if made < limit or made == limit and right_until == made and left_until > made:
                        return False
            a, b = self._halves(left), self._halves(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and self._order(left) > self._order(right):
                left_until, left = self._order(left), a[1]
            else:
                right_until, right = self._order(right), b[0]

    def _valid(self, left: int, right: int) -> bool:
        pair = left * len(self.text) + right
        valid = self.apart.get(pair)
        if valid is None:
            valid = self._stay_apart(left, right)
            if len(self.apart) < KNOWN_PAIRS:
                self.apart[pair] = valid
        return valid

    def _all_valid(self, pairs: np.ndarray) -> np.ndarray:
        """:meth:`_valid` for many pairs, each given as one number."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        new = np.unique(pairs[self.pairs[at] != pairs])
        if len(new):
            fit = np.array([self._stay_apart(*divmod(pair, len(self.text))) for pair in new.tolist()])
            if len(self.pairs) > KNOWN_PAIRS:  # start again: frequent pairs are soon back
                self.pairs, self.fit = self.pairs[:1], self.fit[:1]
                new = np.unique(pairs)
                fit = np.array([self._stay_apart(*divmod(pair, len(self.text))) for pair in new.tolist()])
            places = np.searchsorted(self.pairs, new)
            self.pairs, self.fit = np.insert(self.pairs, places, new), np.insert(self.fit, places, fit)
            at = np.searchsorted(self.pairs, pairs)
        return self.fit[at]

    def _search_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, by one search over all of them.

        It goes from boundary to boundary in all words at once, and keeps the piece that ends there
        on the one valid path.  Every character has to be a piece.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        first = np.repeat(ends - sizes, sizes)  # of the word, for each character
        starts, lengths, pieces = self.tree.find("".join(words), np.repeat(ends, sizes) - np.arange(len(first)))
        lasts = starts + lengths - 1
        depths = lasts - first[lasts]
        order = np.argsort(depths.astype(np.uint16), kind="stable")
        best = np.full(len(first), UNKNOWN)  # the last piece of the path that ends after each character
        for same in np.split(order, np.cumsum(np.bincount(depths))[:-1]):
            start, last, piece = starts[same], lasts[same], pieces[same]
            begins = start == first[start]
            best[last[begins]] = piece[begins]
            start, last, piece = start[~begins], last[~begins], piece[~begins]
            valid = self._all_valid(best[start - 1] * len(self.text) + piece)
            best[last[valid]] = piece[valid]
        chosen, at, left = np.zeros(len(first), bool), ends - 1, ends - sizes
        while len(at):
            chosen[at] = True
            at = at - self.lengths[best[at]]
            more = at >= left
            at, left = at[more], left[more]
        ids = best[chosen].astype(np.int32).tobytes()
        bounds = [0, *(4 * np.cumsum(chosen)[ends - 1]).tolist()]
        return (ids[a:b] for a, b in pairwise(bounds))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of the words that are new."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:  # start again: frequent words are soon back
            self.known.clear()
            new = words
        new = [w for w in new if len(w) < LONG_WORD and self.characters.issuperset(w)]
        if new:
            self.known.update(zip(new, self._search_words(new), strict=True))

    def search(self, text: str) -> Iterator[int]:
        """Pieces of a text, given out as soon as they are final."""
        paths: dict[int, tuple[float, int, int]] = {0: (0.0, UNKNOWN, -1)}  # by end: score, piece, start
        final, size, table, merges = 0, len(text), self.table, self.merges
        for start in range(size):
            score, before, _ = paths[start]
            for end in range(start + 1, min(size, start + self.longest) + 1):
                piece = table.get(text[start:end])
                if piece is None:
                    if end > start + 1:
                        break
                    piece = UNKNOWN
                elif piece == PREFIX:
                    if end > start + 1:
                        continue
                    piece = UNKNOWN
                if merges:
                    if end not in paths and (start == 0 or self._valid(before, piece)):
                        paths[end] = (0.0, piece, start)
                else:
                    total = score + (self.unknown_score if piece == UNKNOWN else self.score[piece])
                    if end not in paths or total > paths[end][0]:
                        paths[end] = (total, piece, start)
            if start - final >= 4 * self.longest:
                yield from self._settle(paths, final, agreed := self._agreed(paths, final, start + 1))
                final = agreed
        yield from self._settle(paths, final, size)

    @staticmethod
    def _agreed(paths: dict, final: int, first: int) -> int:
        """The last boundary on the paths to all open boundaries from ``first`` on."""
        ends = {e for e in paths if e >= first}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(max(paths[last][2], final))
        return ends.pop()

    def _settle(self, paths: dict, final: int, end: int) -> list[int]:
        """Take the pieces between two boundaries out of the window."""
        pieces, at = [], end
        while at > final:
            pieces.append(paths[at][1] if paths[at][1] != UNKNOWN else ~at)
            at = paths[at][2]
        for old in [e for e in paths if e < end] if end - final > self.longest else ():
            del paths[old]
        return pieces[::-1]

    def _ids(self, text: str) -> list[int]:
        out = []
        for piece in self.search(text):
            if piece >= 0:
                out.append(piece)
            else:  # the character that ends at ~piece is in no piece
                out += [self.bytes[b] for b in text[~piece - 1].encode()] if self.bytes else [self.unknown_id]
        return out

    def encode_all(self, given: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in given]
        words = [self.words.findall(text) if self.cuts else [text] for text in marked]
        if self.tree:
            self._learn(set().union(*words))
        return [np.frombuffer(b"".join([self.known.get(w) or self._word(w) for w in some]), np.int32) for some in words]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; an empty text has none."""
        return self.encode_all([text])[0]

    def _word(self, word: str) -> bytes:
        ids = np.array(self._ids(word), np.int32).tobytes()
        if len(self.known) < KNOWN_WORDS and len(word) < LONG_WORD:
            self.known[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        spelled = self.pieces.take(pa.array(ids))
        _, offsets, data = spelled.buffers()
        out = data.to_pybytes()[:np.frombuffer(offsets, np.int32)[len(ids)]] if len(ids) else b""
        return out.decode(errors="replace").replace(SPACE, " ")[1:]


def few_texts(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """The same texts in slices of about ``size`` bytes, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    return (texts.slice(a, b - a) for a, b in pairwise([0, *cuts, len(texts)]) if b > a)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with two more columns: ``ids`` (array of int) and ``round_trip``.

    ``round_trip`` says whether decoding gives the text again.  That fails only for texts
    that hold the model's own space mark.  Null counts as empty and has no ids.  If a
    name is taken already, the new column gets an underscore in front.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder.kept(model)
        for batch in batches:
            for few in few_texts(batch):
                given = [x or "" for x in few.to_pylist()]
                ids = encoder.encode_all(given)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                same = [encoder.decode(i) == x for i, x in zip(ids, given, strict=True)]
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(same)], ["ids", "same"])

    ids, same, both = (fresh_name(docs, x) for x in ("ids", "round_trip", "encoded"))
    coded = docs.withColumn(both, encode("text"))
    return coded.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(both)["ids"].alias(ids), F.col(both)["same"].alias(same))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encode_texts(texts(documents(spark, folder)), default_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")
