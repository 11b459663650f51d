"""Personal data: fixed patterns, and a linear-chain conditional random field.

Patterns find addresses and numbers in their usual forms. People also write
"jane (at) mail.com", or a phone number without a country code. Such forms are
labelled by a conditional random field over the shapes of words and of their
neighbours. It is trained in a second from a small labelled table and decoded by
Viterbi's algorithm, many stretches of text at a time.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelshock.llm.texts import id_and_text, map_columns, slices


class Span(NamedTuple):
    """A find, from ``start`` up to but without ``end``, in characters."""

    start: int
    order: int
    kind: str
    end: int


BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("address", "contact", "account")
KINDS = BASE_KINDS + LEARNED_KINDS

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
#: All base kinds, and all forms that were learned, hold one of these.
TELLING = re.compile(r"[0-9@]|[(\[]at[)\]]")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, each as long as possible. Searching from each ``@``
    outwards keeps long runs of letters from costing time."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            last = domain.end()
        else:
            last = max(last, at + 1)
        at = text.find("@", max(last, at + 1))


def base_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, by start and kind."""
    found = [Span(start, 0, "email", end) for start, end in find_emails(text)]
    found += [Span(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m.group()) if m.end() - m.start() <= 37 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), 2, "card", m.end()))
    found += [Span(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m.group())) <= 15]
    return sorted(found)


def labelled_table(rows_per_form: int = 12, seed: int = 7) -> list[tuple[str, str]]:
    """The training table: texts, and per word the label's first letter or ``-``.

    Made by rule from forms of writing, with invented digits and names (# is any
    digit, ~ any word). The forms labelled ``-`` throughout are what must be left alone.
    """
    forms = [
        ("~ write to ~ (at) mail.com ~", "---aaa-"), ("~ ~ [at] web.org, ~", "-aaa-"), ("mail: ~@ ~ . com or", "-aaaa-"),
        ("~ call (###) ###-#### ~ ~", "--cc--"), ("~ at ###-###-#### ~", "--c-"), ("tel. ### #### ~", "-cc-"), ("~ 0### ####### ~.", "-cc-"),
        ("phone: ###-#### or ~", "-c--"), ("~ ### ### #### ~", "-ccc-"), ("call ### ### #### ~ ~", "-ccc--"), ("~ ~ ##-####-#### ~", "--c-"), ("~ (0##) #### #### ~", "-ccc-"),
        ("~ ############# ~", "-n-"), ("~ ################ ~ ~", "-n--"), ("account ########## ~", "-n-"), ("~ ###-##-#### ~", "-n-"),
        ("iban DE## #### #### #### #### ## ~", "-nnnnnn-"), ("~ card #### #### #### #### ~", "--nnnn-"), ("~ ###############, ~", "-n-"),
        ("~ ISBN ############# ~", "----"), ("isbn: ###-#-###-#####-# ~", "---"), ("ISBN #-###-#####-# ~ ~", "----"), ("~ 978########## ~ ~", "----"), ("~ 978-#-##-######-# ~", "---"),
        ("~ version #.# ~", "----"), ("~ License, Version #.#.", "----"), ("~ CC BY-NC #.#.", "----"), ("version #.", "--"), ("~ in #### ~ ~", "-----"),
        ("~ ## ~ and ### ~", "------"), ("~ ###.##.###.## ~", "---"), ("~ ~.##@mail#.example.com ~", "---"), ("~ +# (###) ###-#### ~", "-----"),
        ("~ #,###.## ~", "---"), ("~ ##/##/#### ~ ~", "----"), ("~ ####-##-## ~", "---"), ("~ ##:## ~", "---"), ("page ## of ###", "----"),
        ('~ = "a##b#c##d##e#f###a##b#c#" ~', "----"), ("~ $## ~ #.## %", "-----"), ("~ | ### | ## | ~", "-------"), ("~ ~ ~ ~", "----"),
    ]
    chance = random.Random(seed)
    rows = []
    for form, labels in forms:
        for _ in range(rows_per_form):
            text = re.sub("#", lambda _: chance.choice("0123456789"), form)
            text = re.sub("~", lambda _: "".join(chance.choice("aeinorstlh") for _ in range(chance.randint(2, 9))), text)
            rows.append((text, labels))
    return rows


LABELS = "-acn"


def shape(word: str) -> str:
    """Digits as 9, letters as a or A, runs of more than four cut to four."""
    plain = re.sub(r"[^\W\d_]", lambda m: "A" if m.group().isupper() else "a", re.sub("[0-9]", "9", word[:40]))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1", re.sub("[aA]*a", "a", plain))


def features(words: list[str]) -> list[list[str]]:
    """What the model sees of each word: its shape, its digits, both neighbours, and whether
    it is numbered like a book."""
    shapes = [shape(word) for word in words]
    digits = [sum(c in "0123456789" for c in word) for word in words]
    padded = ["<", *shapes, ">"]
    plain = [word.lower().strip(".,:;") if not count and len(word) < 9 else "" for word, count in zip(words, digits, strict=True)]
    return [
        [
            "bias", f"s={padded[i + 1]}", f"p={padded[i]}", f"n={padded[i + 2]}", f"d={min(digits[i], 20)}",
            f"dp={min(digits[i - 1], 6) if i else 0}", f"dn={min(digits[i + 1], 6) if i + 1 < len(words) else 0}",
            f"w={plain[i]}", f"pw={plain[i - 1] if i else ''}", f"b={digits[i] == 13 and words[i].startswith(('978', '979'))}",
        ]
        for i in range(len(words))
    ]


FEATURE_COUNT = len(features(["x"])[0])


class WordShapeModel:
    """A linear-chain conditional random field with one label per word."""

    def __init__(self, rows: list[tuple[str, str]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> None:
        chains = [(features(text.split()), [LABELS.index(c) for c in labels]) for text, labels in rows]
        counts: dict[str, int] = {}
        for chain, _ in chains:
            for names in chain:
                for name in names:
                    counts[name] = counts.get(name, 0) + 1
        self.index = {name: i for i, name in enumerate(sorted(name for name, n in counts.items() if n > 2))}
        self.weights = np.zeros((len(self.index) + 1, len(LABELS)))  # the last row is for unseen features
        self.moves = np.zeros((len(LABELS), len(LABELS)))
        ids, lengths = self._table([chain for chain, _ in chains])
        truth = np.zeros(ids.shape[:2], dtype=int)
        for i, (_, labels) in enumerate(chains):
            truth[i, : len(labels)] = labels
        self._train(ids, lengths, truth, steps, rate, decay)

    def _table(self, chains: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(chain) for chain in chains])
        ids = np.full((len(chains), lengths.max(), FEATURE_COUNT), len(self.index))
        for i, chain in enumerate(chains):
            for j, names in enumerate(chain):
                ids[i, j] = [self.index.get(name, len(self.index)) for name in names]
        return ids, lengths

    def _train(self, ids: np.ndarray, lengths: np.ndarray, truth: np.ndarray, steps: int, rate: float, decay: float) -> None:
        """Gradient ascent on the likelihood, with expectations from forward-backward."""
        count, longest, _ = ids.shape
        alive = np.arange(longest) < lengths[:, None]
        one = np.eye(len(LABELS))
        seen = one[truth] * alive[..., None]
        seen_moves = np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:])
        square, square_moves = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(steps):
            scores = self.weights[ids].sum(axis=2)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, longest):
                forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1)
            for t in range(longest - 2, -1, -1):
                later = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(alive[:, t + 1, None], later, 0)
            total = np.logaddexp.reduce(forward[np.arange(count), lengths - 1], axis=1)
            expected = np.exp(forward + backward - total[:, None, None]) * alive[..., None]
            joint = forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
            slope_moves = seen_moves - (np.exp(np.minimum(joint, 0)) * alive[:, 1:, None, None]).sum(axis=(0, 1)) - decay * self.moves
            slope = -decay * self.weights
            np.add.at(slope, ids, (seen - expected)[:, :, None, :])
            square += slope**2
            square_moves += slope_moves**2
            self.weights += rate * slope / np.sqrt(square)
            self.moves += rate * slope_moves / np.sqrt(square_moves)
        self.weights[-1] = 0

    def decode(self, chains: list[list[str]]) -> list[str]:
        """The most likely labels of each chain of words, by Viterbi over all at once."""
        if not chains:
            return []
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        found = [""] * len(chains)
        for start in range(0, len(order), 512):  # chains of like length share a table
            part = order[start : start + 512]
            ids, lengths = self._table([features(chains[i]) for i in part])
            scores = self.weights[ids].sum(axis=2)
            best, back = scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                back[:, t] = ways.argmax(axis=1)
                best = np.where((t < lengths)[:, None], ways.max(axis=1) + scores[:, t], best)
            label = best.argmax(axis=1)
            labels = np.zeros(scores.shape[:2], dtype=np.int8)
            for t in range(scores.shape[1] - 1, -1, -1):
                labels[:, t] = label
                label = np.where(t < lengths, back[np.arange(len(part)), t, label], label)
            for i, row, length in zip(part, labels, lengths, strict=True):
                found[i] = "".join(LABELS[k] for k in row[:length])
        return found


WORD = re.compile(r"\S+")
#: Plain words on each side of a telling one that belong to its chain: the longest reach of a learned form.
CONTEXT_WORDS = 4
#: Long chains are decoded in pieces of this many words. Each piece also sees the words around it,
#: so that no form is cut.
PIECE_WORDS, AROUND_WORDS = 400, 40


def word_chains(text: str) -> list[list[tuple[int, int]]]:
    """Stretches of words near a digit, an @ or an (at). All other words are ordinary."""
    words = [m.span() for m in WORD.finditer(text)]
    chains: list[list[tuple[int, int]]] = []
    end = 0
    for i, (start, stop) in enumerate(words):
        if TELLING.search(text, start, stop):
            first = max(end, i - CONTEXT_WORDS)
            if not chains or first > end:
                chains.append([])
            chains[-1].extend(words[first : i + CONTEXT_WORDS + 1])
            end = min(i + CONTEXT_WORDS + 1, len(words))
    return chains


def label_chains(texts: list[str], chains: list[tuple[int, list[tuple[int, int]]]], model: WordShapeModel) -> list[str]:
    """The labels of each chain, given with the place of its text."""
    pieces, kept = [], []
    for owner, (place, chain) in enumerate(chains):
        for start in range(0, len(chain), PIECE_WORDS):
            first = max(start - AROUND_WORDS, 0)
            pieces.append([texts[place][a:b] for a, b in chain[first : start + PIECE_WORDS + AROUND_WORDS]])
            kept.append((owner, start - first))
    labels = [""] * len(chains)
    for (owner, skip), found in zip(kept, model.decode(pieces), strict=True):
        labels[owner] += found[skip : skip + PIECE_WORDS]
    return labels


def find_personal_data(texts: list[str], model: WordShapeModel) -> list[list[Span]]:
    """All finds in each text, by start and kind. What the model finds is added unless the
    patterns found all of it."""
    found: list[list[Span]] = []
    chains: list[tuple[int, list[tuple[int, int]]]] = []
    for i, text in enumerate(texts):
        telling = TELLING.search(text) is not None
        found.append(base_spans(text) if telling else [])
        if telling:
            chains += [(i, chain) for chain in word_chains(text)]
    added: dict[int, list[Span]] = {}
    for (i, chain), marks in zip(chains, label_chains(texts, chains, model), strict=True):
        for run in re.finditer(r"([^-])\1*", marks):
            text = texts[i][chain[run.start()][0] : chain[run.end() - 1][1]]
            core = text.strip(".,;:!?\"'*#$%&|<>")
            start = chain[run.start()][0] + text.find(core)
            order = len(BASE_KINDS) + LABELS.index(run.group(1)) - 1
            if core:
                added.setdefault(i, []).append(Span(start, order, KINDS[order], start + len(core)))
    for i, spans in added.items():
        base = found[i]
        free = [span for span in spans if not any(other.start <= span.start and span.end <= other.end for other in base)]
        found[i] = sorted(base + free)
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)


def detect_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text: (id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans, n_learned).

    ``spans`` lists kind:start:end by start; ``base_sha256`` digests those that the
    patterns found. NULL and empty texts have none.
    """
    model = WordShapeModel(labelled_table())

    def detect(batch: pa.RecordBatch) -> dict[str, object]:
        found = find_personal_data([text or "" for text in batch.column("text").to_pylist()], model)
        base = [[span for span in spans if span.order < len(BASE_KINDS)] for spans in found]
        counts = {f"n_{kind}": pa.array([sum(span.kind == kind for span in spans) for spans in base], pa.int64()) for kind in BASE_KINDS}
        return counts | {
            "id": batch.column("id"),
            "base_sha256": [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base],
            "spans": [written(spans) for spans in found],
            "n_learned": pa.array([len(a) - len(b) for a, b in zip(found, base, strict=True)], pa.int64()),
        }

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, n_learned bigint"
    return map_columns(source, schema, detect).withColumnRenamed("id", id_col)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each find replaced by its kind in angle brackets."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], f"<{span.kind}>"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with personal data masked in the text column.
    NULL stays NULL."""
    model = WordShapeModel(labelled_table())

    def mask(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(text_col).to_pylist()
        found = find_personal_data([text or "" for text in texts], model)
        masked = [text and redact(text, spans) for text, spans in zip(texts, found, strict=True)]
        return {name: batch.column(name) for name in batch.schema.names} | {text_col: pa.array(masked, pa.string())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = mask(part)
                yield pa.RecordBatch.from_arrays([columns[name] for name in part.schema.names], names=part.schema.names)

    return docs.mapInArrow(run, docs.schema)
