"""Byte-level BPE encoding and decoding with a published vocabulary.

Texts are split into words, and each distinct word is encoded once. New words
of a batch are encoded together through an index of pair occurrences: every
pair of neighbouring symbols maps to all its positions in all the words, the
pair with the lowest rank is merged at all of them at once, and only the lists
of the neighbouring pairs change. A run of a million equal letters therefore
costs no more per letter than a short word.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelshock.llm.texts import id_and_text, map_columns

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Words whose ids a Python worker remembers; beyond it, only those that just came up again
#: stay. Most words of a corpus are rare, and workers keep their memory between jobs.
REMEMBERED_WORDS = 100_000

#: Words that are held in memory together.
WORDS_AT_ONCE = 300_000

#: New words that are encoded through one index. It takes a few hundred bytes a word.
WORDS_PER_INDEX = 30_000

#: Unicode white space, as the split of text into words sees it.
BLANK = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

#: Characters up to here are split by the standard library's faster expressions.
LATIN_END = 0x250


def word_pattern(letters: str, numbers: str) -> str:
    """The split that the vocabulary was built with, for given character classes."""
    return (
        rf" ?[{letters}]+| ?[{numbers}]+|'(?:s|t|re|ve|m|ll|d)"
        rf"| ?[^{BLANK}{letters}{numbers}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
    )


def latin_characters(category: str) -> str:
    """All characters below LATIN_END whose Unicode category starts with a letter."""
    return "".join(f"\\u{c:04x}" for c in range(LATIN_END) if unicodedata.category(chr(c))[0] == category)


def printable_bytes() -> dict[str, int]:
    """The vocabulary file writes each byte as one printable character: printable
    Latin-1 as itself, the other bytes as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class BytePairCodec:
    """Encodes texts to token ids and back."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, values = described["model"], printable_bytes()
        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.token_bytes[number] = bytes(values[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(values.items(), key=lambda item: item[1])], np.int32)

        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.lefts = [ids[left] for left, _ in pairs]
        self.rights = [ids[right] for _, right in pairs]
        self.merged = [ids[left + right] for left, right in pairs]
        self.step = len(self.token_bytes) + 1
        codes = np.array(self.lefts) * self.step + np.array(self.rights) + 1
        self.ranks = np.append(np.argsort(codes), -1)
        self.codes = np.append(np.sort(codes), np.iinfo(np.int64).max)

        self.words = regex.compile(word_pattern(r"\p{L}", r"\p{N}"))
        self.latin_words = re.compile(word_pattern(latin_characters("L"), latin_characters("N")))
        self.beyond_latin = re.compile(f"[^\0-{chr(LATIN_END - 1)}]")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text, its token ids as little-endian unsigned 32-bit integers."""
        encoded: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        count = 0
        for i, text in enumerate(texts):
            for words in self._split(text):
                held.append((i, words))
                count += len(words)
                if count >= WORDS_AT_ONCE:
                    self._encode_words(held, encoded)
                    held, count = [], 0
        self._encode_words(held, encoded)
        return [b"".join(parts) for parts in encoded]

    def _split(self, text: str) -> Iterator[list[str]]:
        """The words of a text in lists of bounded length; a special token is one word."""
        marked = self.specials is not None and any(token in text for token in self.special)
        for part in self.specials.split(text) if marked else [text]:
            pattern = self.words if self.beyond_latin.search(part) else self.latin_words
            if part in self.special:
                yield [part]
            elif len(part) <= WORDS_AT_ONCE:
                yield pattern.findall(part)
            else:
                found = pattern.finditer(part)
                while words := [match.group() for match in islice(found, WORDS_AT_ONCE)]:
                    yield words

    def _encode_words(self, held: list[tuple[int, list[str]]], encoded: list[list[bytes]]) -> None:
        distinct = set().union(*(words for _, words in held))
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {word: self.known[word] for word in distinct.intersection(self.known)}
        new = distinct.difference(self.known)
        for token in new & self.special.keys():
            self.known[token] = self.special[token].to_bytes(4, "little")
        plain = list(new.difference(self.special))
        for start in range(0, len(plain), WORDS_PER_INDEX):
            part = plain[start : start + WORDS_PER_INDEX]
            self.known.update(zip(part, self.encode_distinct(part), strict=True))
        for i, words in held:
            encoded[i].append(b"".join(map(self.known.__getitem__, words)))

    def _rank(self, symbols: np.ndarray, following: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place; -1 for pairs that never merge."""
        codes = symbols[places].astype(np.int64) * self.step + symbols[following[places]] + 1
        found = np.searchsorted(self.codes, codes)
        return np.where(self.codes[found] == codes, self.ranks[found], -1)

    def encode_distinct(self, words: list[str]) -> list[bytes]:
        """Encodes words together through one index of pair occurrences."""
        raw = [word.encode() for word in words]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        starts = np.append(0, ends[:-1])
        count = int(ends[-1])
        # The slot behind the last symbol stands for "no neighbour" in both directions.
        symbols = np.append(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], np.int32(-1))
        following = np.append(np.arange(1, count + 1), count).astype(np.int32)
        previous = np.append(np.arange(-1, count - 1), count).astype(np.int32)
        following[ends - 1] = count
        previous[starts] = count

        ranks = self._rank(symbols, following, np.arange(count))
        order = np.argsort(ranks, kind="stable")
        bounds = np.flatnonzero(np.diff(ranks[order], prepend=-2))
        index: dict[int, list[int]] = {}
        for start, end in zip(bounds.tolist(), [*bounds[1:].tolist(), count], strict=True):
            index[int(ranks[order[start]])] = order[start:end].tolist()
        index.pop(-1, None)
        active = list(index)
        heapq.heapify(active)

        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.lefts[rank], self.rights[rank], self.merged[rank]
            at = np.array(sorted(set(index.pop(rank))))
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols, every other pair merges, from the left.
                heads = np.flatnonzero(np.append(True, following[at[:-1]] != at[1:]))
                at = at[(np.arange(len(at)) - np.repeat(heads, np.diff(heads, append=len(at)))) % 2 == 0]
            if not len(at):
                continue
            taken = following[at]
            symbols[at], symbols[taken] = merged, -1
            following[at] = following[taken]
            previous[following[at]] = at
            changed = np.concatenate([at, previous[at]])
            ranks = self._rank(symbols, following, changed)
            live = ranks >= 0
            for new_rank, place in zip(ranks[live].tolist(), changed[live].tolist(), strict=True):
                if new_rank in index:
                    index[new_rank].append(place)
                else:
                    index[new_rank] = [place]
                    heapq.heappush(active, new_rank)

        kept = symbols[:-1] >= 0
        ids = symbols[:-1][kept].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))).tolist()
        return [ids[start:stop] for start, stop in zip([0, *stops[:-1]], stops, strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once per Python process."""
    return BytePairCodec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder of tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, n_tokens, token_ids).

    NULL and empty texts have no tokens. Repeated rows are encoded like any other.
    ``vocabulary`` must be readable under the same path on every executor.
    """

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        codec = load_codec(vocabulary)
        encoded = codec.encode([text or "" for text in batch.column("text").to_pylist()])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
        numbers = np.frombuffer(b"".join(encoded), dtype="<i4")
        return {
            "id": batch.column("id"),
            "n_tokens": np.diff(ends).astype(np.int64),
            "token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers)),
        }

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    return map_columns(source, f"id {kind}, n_tokens bigint, token_ids array<int>", encode, sliced=True).withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every whole text and keeps digests of both results, to
    compare two encoders or to prove that nothing was lost: (id, n_tokens,
    ids_sha256 over the ids as 32-bit little-endian integers, decoded_sha256)."""

    def digest(batch: pa.RecordBatch) -> dict[str, object]:
        codec = load_codec(vocabulary)
        encoded = codec.encode([text or "" for text in batch.column("text").to_pylist()])
        return {
            "id": batch.column("id"),
            "n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in encoded],
            "decoded_sha256": [hashlib.sha256(codec.decode(ids).encode()).hexdigest() for ids in encoded],
        }

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_columns(source, schema, digest).withColumnRenamed("id", id_col)
