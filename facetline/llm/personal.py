"""Personal data: patterns, and a skip-chain conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.
Every other word or group of words with a digit or an at sign is a candidate.  Patterns' finds and
candidates of a document are the nodes of a random field: neighbours in the text are linked in a
chain, and distant nodes that are alike (the same last digits, the same mailbox) by skip edges, so
that a number given in full once is recognised wherever it comes back without its prefix.  Loopy
belief propagation lets the nodes of each document agree on their labels, for as long as that takes;
the finds of the patterns keep theirs.

The field's weights are fitted by pseudo-likelihood on at most ``SAMPLE_DOCUMENTS`` documents, labelled by
the patterns.  Each find comes a second time in a bare form, and once with other digits as a
counter-example.

A null or empty text has no personal data.  Texts are searched one by one, so repeated rows and ids get equal
results; an empty table gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.llm import arrays
from facetline.llm.spans import Span, digest, joined, positions, replaced

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

SAMPLE_DOCUMENTS = 1000
SAMPLE_LENGTH = 20_000
FIT_STEPS, RATE, PENALTY = 400, 0.5, 1e-3
DAMPING, SETTLED = 0.5, 1e-4
# Rounds, besides one for each node of a document, before its messages take smaller steps.
PATIENCE = 100
# Words between two candidates that still count as neighbours.
NEAR = 5
ALIKE_DIGITS = 7
LEAST_BELIEF = 0.5

MAILBOX = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(rb"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(rb"[0-9().+-]+")
DIGITS = re.compile(rb"[0-9]")
MARKS = arrays.byte_table(b"0123456789@")
BETWEEN_WORDS = arrays.byte_table(arrays.WHITE)
TRIM = b".,;:!?\"'<>[]{}()"


def digits_of(text: bytes) -> bytes:
    return b"".join(DIGITS.findall(text))


def passes_luhn(digits: bytes) -> bool:
    """Whether the last digit of a card number is its check digit."""
    values = [x - 48 for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def find_emails(text: bytes) -> list[Span]:
    """From each at sign, back over the mailbox and on over the domain; linear in the text."""
    found, free, at = [], 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find(b"@", free)
    return found


def find_patterns(text: bytes) -> list[Span]:
    """What the patterns find, in byte offsets."""
    found = find_emails(text)
    if not DIGITS.search(text):
        return found
    for match in DOTTED.finditer(text):
        # Four numbers at a time; a chain of dotted numbers can hold several addresses.
        parts = match[0].split(b".") if b"." in match[0] else []
        at = match.start()
        for n in range(0, len(parts) - 3, 4):
            size = sum(map(len, parts[n:n + 4])) + 3
            if all(len(p.lstrip(b"0")) <= 3 and int(p.lstrip(b"0") or b"0") <= 255 for p in parts[n:n + 4]):
                found.append(("ip", at, at + size))
            at += size + 1
    for match in CARD.finditer(text):
        if len(match[0]) >= 14 and 14 <= len(digits := digits_of(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if b"+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return found


@dataclass
class Nodes:
    """Nodes of the random fields of some documents, in reading order."""

    document: np.ndarray
    span: list[tuple[int, int]]
    label: np.ndarray
    features: np.ndarray
    pairs: np.ndarray
    skip: np.ndarray


def describe(text: bytes) -> list[bool]:
    """Features of a candidate's form."""
    digits = digits_of(text)
    count, letters = len(digits), bool(re.search(rb"[A-Za-z\x80-\xff]", text))
    return [True, b"@" in text, b"@" in text and b"." in text.partition(b"@")[2], letters, letters and count > 0,
            text.startswith(b"+"), b"(" in text, b"-" in text, b" " in text, text.count(b".") == 3 and not letters,
            *(low <= count <= high for low, high in ((0, 0), (1, 3), (4, 6), (7, 9), (10, 13), (14, 19), (20, 1 << 60))),
            14 <= count <= 19 and passes_luhn(digits)]


def likeness(text: bytes) -> bytes:
    """What alike mentions have in common: the last digits of a number, or the mailbox of an address."""
    if re.search(rb"[A-Za-z\x80-\xff]", text):
        return text.partition(b"@")[0].lower()
    return digits_of(text)[-ALIKE_DIGITS:]


def candidates(text: bytes, words: list[tuple[int, int]], taken: list[Span]) -> list[tuple[int, int]]:
    """Marked words outside the patterns' finds; numbers that follow one another are one candidate."""
    out: list[tuple[int, int]] = []
    finds, n = sorted((a, b) for _, a, b in taken), 0
    for start, end in words:
        word = text[start:end]
        plain = NUMBER.fullmatch(word.rstrip(b",;:.")) is not None
        left = len(word) - len(word.lstrip(TRIM.replace(b"(", b"") if plain else TRIM))
        start, end = start + left, end - len(word) + len(word.rstrip(TRIM))
        while n < len(finds) and finds[n][1] <= start:
            n += 1
        if start >= end or n < len(finds) and finds[n][0] < end:
            continue
        if plain and out and text[out[-1][1]:start] in (b" ", b") ") and NUMBER.fullmatch(text[out[-1][0]:out[-1][1]].replace(b" ", b"")):
            out[-1] = out[-1][0], end
        else:
            out.append((start, end))
    return out


def build_nodes(texts: list[bytes], marked: list[list[tuple[int, int]]], finds: list[list[Span]]) -> Nodes:
    """Nodes and edges of all documents; ``marked`` are the words with a digit or an at sign."""
    document, spans, labels, features, pairs, skip = [], [], [], [], [], []
    for row, (text, words, found) in enumerate(zip(texts, marked, finds)):
        nodes = sorted([(a, b, 0) for a, b in candidates(text, words, found)] + [(a, b, LABELS.index(k)) for k, a, b in found])
        keys = [likeness(text[a:b]) for a, b, _ in nodes]
        sure: dict[bytes, int] = {}
        for n, (key, (_, _, label)) in enumerate(zip(keys, nodes), len(spans)):
            if label:
                sure.setdefault(key, n)
        seen: dict[bytes, int] = {}
        alike: set[tuple[int, int]] = set()
        for n, (key, (a, b, label)) in enumerate(zip(keys, nodes)):
            here, mention = len(spans), text[a:b]
            if n and text[spans[-1][1]:a][:200].count(b" ") <= NEAR and a - spans[-1][1] < 200:
                pairs.append((here - 1, here))
                skip.append(False)
            if len(key) >= 4:
                # Each mention is tied to the last one like it, and to the first find like it, however far away.
                alike |= {(min(n, here), max(n, here)) for n in (seen.get(key, here), sure.get(key, here)) if n != here}
                seen[key] = here
            document.append(row)
            spans.append((a, b))
            labels.append(label)
            features.append(describe(mention))
        pairs += sorted(alike)
        skip += [True] * len(alike)
    return Nodes(np.array(document, np.int64), spans, np.array(labels, np.int64), np.array(features, float).reshape(-1, len(describe(b""))),
                 np.array(pairs, np.int64).reshape(-1, 2), np.array(skip, bool))


@dataclass
class Field:
    """Weights of features, of neighbouring labels, and of alike mentions' labels."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def tables(self, skip: np.ndarray) -> np.ndarray:
        """Each edge's potential for every two labels."""
        return np.where(skip[:, None, None], self.skip, self.chain)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def fit_field(nodes: Nodes) -> Field:
    """Maximise every node's likelihood given its neighbours' labels."""
    size = len(LABELS)
    field = Field(np.zeros((nodes.features.shape[1], size)), np.zeros((size, size)), np.zeros((size, size)))
    if not len(nodes.label):
        return field
    truth, (left, right) = np.eye(size)[nodes.label], nodes.pairs.T
    for _ in range(FIT_STEPS):
        tables, scores = field.tables(nodes.skip), nodes.features @ field.unary
        np.add.at(scores, right, tables[np.arange(len(left)), nodes.label[left]])
        np.add.at(scores, left, tables[np.arange(len(left)), :, nodes.label[right]])
        error = (truth - softmax(scores)) / np.sqrt(len(truth))
        field.unary += RATE * (nodes.features.T @ error / np.sqrt(len(truth)) - PENALTY * field.unary)
        for table, some in ((field.chain, ~nodes.skip), (field.skip, nodes.skip)):
            step = truth[left[some]].T @ error[right[some]] + error[left[some]].T @ truth[right[some]]
            table += RATE * ((step + step.T * (table is field.skip)) / np.sqrt(len(truth)) - PENALTY * table)
    return field


def infer(field: Field, nodes: Nodes) -> np.ndarray:
    """Belief in each label of each node once the messages of its document have settled; labelled nodes are sure."""
    scores = nodes.features @ field.unary
    known = nodes.label > 0
    scores[known] = -50.0
    scores[known, nodes.label[known]] = 0.0
    source, target = np.concatenate((nodes.pairs, nodes.pairs[:, ::-1])).T
    tables = field.tables(nodes.skip)
    tables = np.concatenate((tables, tables.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(nodes.pairs))
    messages = np.zeros((len(source), len(LABELS)))
    # A message crosses a document in fewer rounds than it has nodes.  Messages that still move after that swing
    # to and fro, and ever smaller steps settle them.
    patience = PATIENCE + np.bincount(nodes.document)
    # Nothing changes a labelled node, so no messages go there.
    live, rounds = np.flatnonzero(~known[target]), 0
    while len(live):
        belief = scores.copy()
        np.add.at(belief, target[live], messages[live])
        sent = (belief[source[live]] - messages[back[live]])[:, :, None] + tables[live]
        top = sent.max(1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(1))
        new -= new.max(1, keepdims=True)
        document = nodes.document[target[live]]
        step = (1 - DAMPING) * 0.5 ** (rounds // patience[document])
        change = step[:, None] * (new - messages[live])
        messages[live] += change
        moved = np.zeros(len(patience))
        np.maximum.at(moved, document, np.abs(change).max(1))
        live, rounds = live[moved[document] >= SETTLED], rounds + 1
    np.add.at(scores, target, messages)
    return softmax(scores)


def marked_words(column: pa.Array) -> tuple[list[bytes], list[list[tuple[int, int]]]]:
    """All texts, and the words of each that hold a digit or an at sign."""
    offsets, data = arrays.text_bytes(column)
    starts, ends, bounds = arrays.find_words(data, offsets, BETWEEN_WORDS)
    marks = np.concatenate(([0], np.cumsum(MARKS[data], dtype=np.int64)))
    some = np.flatnonzero(marks[ends] > marks[starts])
    row = np.searchsorted(bounds, some, "right") - 1
    whole = data.tobytes()
    texts = [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    words: list[list[tuple[int, int]]] = [[] for _ in texts]
    for r, a, b in zip(row.tolist(), (starts[some] - offsets[row]).tolist(), (ends[some] - offsets[row]).tolist()):
        words[r].append((a, b))
    return texts, words


def find_personal(column: pa.Array, field: Field) -> list[tuple[bytes, list[Span], list[Span]]]:
    """Each text, the patterns' finds and the mentions that the random field adds, in byte offsets."""
    texts, words = marked_words(column)
    finds = [find_patterns(t) if w else [] for t, w in zip(texts, words)]
    nodes = build_nodes(texts, words, finds)
    added: list[list[Span]] = [[] for _ in texts]
    if len(nodes.label):
        belief = infer(field, nodes)
        best = belief[:, 1:].argmax(1) + 1
        sure = belief[np.arange(len(best)), best] > LEAST_BELIEF
        for n in np.flatnonzero(sure & (nodes.label == 0)).tolist():
            added[nodes.document[n]].append((LABELS[best[n]], *nodes.span[n]))
    return list(zip(texts, finds, added))


def bare(kind: str, mention: bytes) -> bytes:
    """The form in which a mention comes back: without country code, domain or separators."""
    if kind == "email":
        return mention.partition(b"@")[0]
    return digits_of(mention)[-10:] if kind == "phone" else digits_of(mention) if kind == "card" else mention


def lessons(texts: list[bytes]) -> Nodes:
    """Labelled nodes: the texts with their finds, each followed by its bare form and by one with other digits."""
    swap = bytes.maketrans(b"0123456789", b"3948571602")
    longer, answers = [], []
    for text in texts:
        found, more = find_patterns(text), []
        for kind, a, b in found:
            again = bare(kind, text[a:b])
            if kind != "ip" and DIGITS.search(again):
                text += b"\n the and of in to on "
                more.append((kind, len(text), len(text) + len(again)))
                text += again + b" the and of in to on " + again.translate(swap)
        longer.append(text)
        answers.append(found + more)
    texts, words = marked_words(pa.array(longer, pa.binary()))
    return build_nodes(texts, words, answers)


def train_field(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit the weights on at most ``sample`` documents of moderate length that hold a digit or an at sign."""
    named, key = arrays.id_and_text(documents), F.xxhash64("doc_id")
    some = arrays.thinned(named, key, sample).where((F.length("text") < SAMPLE_LENGTH) & F.col("text").cast("string").rlike("[0-9@]"))
    rows = some.orderBy(key, "text").limit(sample).collect()
    return fit_field(lessons([bytes(r.text) for r in rows]))


def personal_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the finds of each pattern, their digest, and all spans in code points."""
    documents = arrays.id_and_text(documents, id_column, text_column)
    shared = documents.sparkSession.sparkContext.broadcast(train_field(documents))
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text, found, added in find_personal(batch.column(1), shared.value):
                places = positions(text, found + added)
                counts = [sum(kind == k for k, _, _ in found) for kind in KINDS]
                rows.append((*counts, digest(joined(places[:len(found)], KINDS)), joined(places, KINDS), len(added)))
            columns = list(zip(*rows)) or [()] * 7
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], [x.split()[0] for x in schema.split(", ")])
        return apply

    return arrays.map_texts(documents, start, schema)


def redact(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each mention replaced by its kind, such as ``<EMAIL>``."""
    shared = documents.sparkSession.sparkContext.broadcast(
        train_field(arrays.id_and_text(documents, id_column, text_column)))
    at = documents.columns.index(text_column)

    def start():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [replaced(t, found + added).decode() for t, found, added in find_personal(batch.column(at), shared.value)]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type, mask=columns[at].is_null().to_numpy(zero_copy_only=False))
            return pa.RecordBatch.from_arrays(columns, batch.schema.names)
        return apply

    return arrays.map_texts(documents, start, documents.schema, at)
