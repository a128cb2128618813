"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizer file.

Most words are tokenised right by taking the longest vocabulary entry again and
again. So that is tried first, and each pair of neighbouring tokens is then checked
for a merge that byte-pair encoding would have made across their border. A token
sequence without such a merge is the encoding. Only words that fail the check are
merged pair by pair.

Token ids travel packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from runlens.llm.batches import extended, slices

#: Splits text into words, numbers, symbols and white space before encoding.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Two spaces in a row, where a word's encoding depends on more than the word.
SPACES = re.compile(r"\s\s")
#: Encoded words a Python worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Bytes by which the longest possible token is looked up.
HEAD = 4
#: Words up to so many bytes are merged together, one merge in each at a time.
SHORT = 48
NEVER = np.int64(1 << 40)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others get the characters
    from 256 onwards, in order."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Decoder:
    """Decodes token ids with one tokenizer file's contents (JSON)."""

    def __init__(self, specification: str):
        self.load(json.loads(specification))

    def load(self, loaded: dict) -> None:
        as_byte = byte_characters()
        entries = loaded["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.size = 1 + max([*entries.values(), *self.added.values()])
        self.pieces = [b""] * self.size
        for entry, token in entries.items():
            self.pieces[token] = bytes(as_byte[c] for c in entry)
        for content, token in self.added.items():
            self.pieces[token] = content.encode()

    def decode(self, packed: bytes) -> str:
        """Text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


class Coder(Decoder):
    """Encodes texts as well, for which it also holds the merges."""

    def load(self, loaded: dict) -> None:
        super().load(loaded)
        entries = loaded["model"]["vocab"]
        self.apart_at = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

        # formed: rank of the merge that makes a token (-1 for single bytes), from parts first and last
        self.formed = np.full(self.size, -1, np.int64)
        self.first = np.arange(self.size)
        self.last = np.arange(self.size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(loaded["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, made = entries[left], entries[right], entries[left + right]
            self.merges.setdefault((a, b), (rank, made))
            if self.formed[made] < 0:
                self.formed[made], self.first[made], self.last[made] = rank, a, b
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        ranks = np.array([rank for rank, _ in self.merges.values()], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        self.makes = np.array([made for _, made in self.merges.values()], np.int64)[order]

        # only tokens that encode to themselves can be proposed
        tokens = np.array([t for t in entries.values()], np.int64)
        merged = tokens[self.formed[tokens] >= 0]
        whole = self.stay_apart(self.first[merged], self.last[merged], self.formed[merged])
        own = {int(t) for t in merged[whole]} | {int(t) for t in tokens if len(self.pieces[t]) == 1}
        self.proposals = {self.pieces[t]: t for t in own}
        # longest entry by its first bytes, so that few lengths need a try
        self.reach: dict[bytes, int] = {}
        for piece in self.proposals:
            self.reach[piece[:HEAD]] = max(len(piece), self.reach.get(piece[:HEAD], 0))
        self.single = np.array([self.proposals[bytes([b])] for b in range(256)], np.int64)
        self.after_space: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | np.int64 = NEVER) -> np.ndarray:
        """Whether no merge joins each pair of tokens before the rank ``until``.

        Runs the merges that made both tokens backwards, the latest first. At any
        time, the part of ``left`` next to the border and that of ``right`` are
        known, and how long each lasts. A merge of the two with a rank in that time
        would have come first. At equal ranks the pair further left is merged first.
        """
        apart = np.ones(len(left), bool)
        at = np.arange(len(left))
        left, right = left.copy(), right.copy()
        left_until = np.broadcast_to(until, len(left)).copy()
        right_until = left_until.copy()
        while len(at):
            key = left * self.size + right
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[found] == key, self.ranks[found], NEVER)
            joined = (rank < left_until) & (rank <= right_until)
            apart[at[joined]] = False
            go = ~joined & ((self.formed[left] >= 0) | (self.formed[right] >= 0))
            at, left, right = at[go], left[go], right[go]
            left_until, right_until = left_until[go], right_until[go]
            undo = self.formed[left] > self.formed[right]
            left_until = np.where(undo, self.formed[left], left_until)
            right_until = np.where(undo, right_until, self.formed[right])
            left, right = np.where(undo, self.last[left], left), np.where(undo, right, self.first[right])
        return apart

    def propose(self, word: bytes) -> list[int]:
        """Tokens of a word by taking the longest vocabulary entry each time."""
        tokens, start, entries, reach = [], 0, self.proposals, self.reach
        while start < len(word):
            for end in range(start + reach.get(word[start:start + HEAD], HEAD - 1), start, -1):
                token = entries.get(word[start:end])
                if token is not None:
                    tokens.append(token)
                    start = end
                    break
            else:
                raise ValueError("The vocabulary lacks a single byte.")
        return tokens

    def merge_together(self, words: list[bytes]) -> list[np.ndarray]:
        """Tokens of many short words, by one merge in each of them at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_of = np.repeat(np.arange(len(words)), lengths)
        tokens = self.single[np.frombuffer(b"".join(words), np.uint8)]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            key = tokens[:-1] * self.size + tokens[1:]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            mergeable = (self.keys[found] == key) & (word_of[:-1] == word_of[1:])
            # the lowest rank of each word, and of equal ranks the leftmost
            at = np.flatnonzero(mergeable)
            order = at[np.lexsort((at, self.ranks[found[at]], word_of[at]))]
            chosen = order[np.diff(word_of[order], prepend=-1) != 0]
            active = np.zeros(len(words), bool)
            active[word_of[chosen]] = True
            ended = ~active[word_of]
            done.append((word_of[ended], tokens[ended]))
            tokens[chosen] = self.makes[found[chosen]]
            ended[chosen + 1] = True
            word_of, tokens = word_of[~ended], tokens[~ended]
        owner = np.concatenate([w for w, _ in done])
        merged = np.concatenate([t for _, t in done])[np.argsort(owner, kind="stable")]
        return np.split(merged, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word by making the merge of the lowest rank, leftmost first,
        until none is left."""
        tokens: list[int | None] = [self.proposals[word[k:k + 1]] for k in range(len(word))]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(word):
                found = self.merges.get((tokens[k], tokens[after[k]]))
                if found:
                    queue.append((found[0], k, tokens[k], tokens[after[k]], found[1]))

        for k in range(len(word) - 1):
            offer(k)
        heapq.heapify(queue)
        while queue:
            _, k, left, right, made = heapq.heappop(queue)
            gone = after[k]
            if tokens[k] != left or gone >= len(word) or tokens[gone] != right:
                continue
            tokens[k], tokens[gone] = made, None
            after[k] = after[gone]
            if after[k] < len(word):
                before[after[k]] = k
            held = len(queue)
            offer(before[k])
            offer(k)
            added = queue[held:]
            del queue[held:]
            for entry in added:
                heapq.heappush(queue, entry)
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[bytes]) -> list[list[int] | np.ndarray]:
        """Tokens of many words: proposed, checked together, and merged where the check fails."""
        proposed = [self.propose(word) for word in words]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for tokens in proposed for t in tokens), np.int64, int(lengths.sum()))
        word_of = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, which = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        apart = self.stay_apart(pairs // self.size, pairs % self.size)[which]
        failed = np.unique(word_of[inner[~apart]]).tolist()
        short = [k for k in failed if len(words[k]) <= SHORT]
        for k, tokens in zip(short, self.merge_together([words[k] for k in short]) if short else [], strict=True):
            proposed[k] = tokens
        for k in failed:
            if len(words[k]) > SHORT:
                proposed[k] = self.merge(words[k])
        return proposed

    def learn(self, words: Iterable[str], memory: dict[str, bytes], before: str) -> None:
        """Remember the encodings of new space-separated words."""
        new = [word for word in {*words} if word not in memory]
        parts = [[part.encode() for part in WORDS.findall(before + word)] for word in new]
        distinct = list({part for some in parts for part in some})
        tokens = dict(zip(distinct, (np.array(t, "<u4").tobytes() for t in self.encode_words(distinct)), strict=True))
        for word, some in zip(new, parts, strict=True):
            memory[word] = b"".join([tokens[part] for part in some])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text. Added tokens in a text become their own id."""
        if len(self.after_space) + len(self.plain) > REMEMBERED:
            self.after_space, self.plain = {}, {}
        split, spaced, alone = [], set(), set()
        for text in texts:
            sections = []
            for section in self.apart_at.split(text) if self.apart_at else [text]:
                if section in self.added:
                    sections.append(section)
                elif SPACES.search(section) or section[:1].isspace() or section[-1:].isspace():
                    words = WORDS.findall(section)
                    alone.update(words)
                    sections.append((words, []))
                elif section:
                    first, *rest = section.split(" ")
                    alone.add(first)
                    spaced.update(rest)
                    sections.append(([first], rest))
            split.append(sections)
        self.learn(alone, self.plain, "")
        self.learn(spaced, self.after_space, " ")
        plain, after_space = self.plain.__getitem__, self.after_space.__getitem__
        return [
            b"".join([
                self.added[s].to_bytes(4, "little") if isinstance(s, str)
                else b"".join(map(plain, s[0])) + b"".join(map(after_space, s[1]))
                for s in sections])
            for sections in split
        ]


@lru_cache(maxsize=1)
def coder(specification: str) -> Coder:
    """The coder of a tokenizer file's contents, made once per Python worker."""
    return Coder(specification)


@lru_cache(maxsize=1)
def decoder(specification: str) -> Decoder:
    """The decoder of a tokenizer file's contents, which is much smaller than its coder."""
    return Decoder(specification)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, text_column: str = "text", rows: int = 500, decoded_column: str | None = None
) -> DataFrame:
    """Documents without their text, with ``ids`` (packed token ids) and ``n_tokens``.

    The driver reads ``tokenizer_file`` and sends it along; it is a few MB at most.
    Whole texts are encoded, ``rows`` at a time. Null and empty texts have no tokens.
    With ``decoded_column``, the ids are decoded again into that column, which checks
    the encoding without a second pass over the table.
    Columns named like the new ones are replaced; an empty table gives no rows.
    """
    specification = _sent(documents, tokenizer_file)
    made = ["ids", "n_tokens", *([decoded_column] if decoded_column else [])]
    others = [c for c in documents.columns if c not in (text_column, *made)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            own = coder(specification.value)
            ids = own.encode([t or "" for t in batch.column(text_column).to_pylist()])
            arrays = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if decoded_column:
                arrays.append(pa.array(map(own.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *arrays], names=[*others, *made])

    columns = "ids binary, n_tokens bigint" + (f", `{decoded_column}` string" if decoded_column else "")
    schema = extended(documents.select(*others).schema, columns)
    return documents.select(*others, text_column).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str, text_column: str = "text", rows: int = 500) -> DataFrame:
    """Encoded documents with their text in ``text_column``; null ids give an empty text."""
    specification = _sent(encoded, tokenizer_file)
    others = [c for c in encoded.columns if c != text_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            texts = [decoder(specification.value).decode(x or b"") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), pa.array(texts, pa.string())], names=[*others, text_column])

    return encoded.select(*others).mapInArrow(decode, extended(encoded.select(*others).schema, f"`{text_column}` string"))


def _sent(frame: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())

