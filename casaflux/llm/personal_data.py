"""Find personal data with fixed patterns and a skip-chain conditional random field.

The patterns find complete e-mail addresses, IP addresses, card and phone numbers. The random
field then labels the tokens that hold a digit or an @ and lie outside these spans, such as a
phone number repeated without its prefix. Tokens that stand side by side share a potential, and
so do repeated or similar tokens anywhere in the document. Loopy message passing thus lets one
clear mention settle an unclear one far away.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from string import ascii_lowercase, digits
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, functions as F

from casaflux.llm.common import map_batches, sample_of_each

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S*[0-9@]\S*")
EDGES = "\"'.,;:!?()[]{}<>"

#: Ways in which two tokens can be linked: side by side, of the same form, or with the same ending.
BESIDE, FORM, SAME = range(3)
#: What a repeated mention may leave out: a phone number's country, an address's first part or last domains.
PREFIX = re.compile(r"\+(?:[0-9]{1,3}[\x20().-]+|[0-9]{2})")

Span = tuple[int, int, int]


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right. Each @ is looked at once, so long words cost no more."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        free = max(free, at + 1) if start == at else free
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end()))
            free = match.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the fixed patterns find, by kind and start."""
    if not MARKED.search(text):
        return []
    spans = [(0, *span) for span in emails(text)]
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) < 256 for part in parts):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        number = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(number) <= 19 and passes_luhn(number):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((3, *match.span()))
    return spans


def shape(token: str) -> str:
    """Digits as 9 and runs of letters as a; runs of over four digits are cut to five."""
    return re.sub(r"9{5,}", "99999", re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token)))[:40]


def describe(text: str) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """The places of marked tokens, and what is known of each: its form and its neighbours'."""
    places, forms, checks = [], [], []
    for match in TOKEN.finditer(text):
        start, end = match.span()
        while start < end - 1 and text[start] in EDGES.replace("(", ""):
            start += 1
        while end > start + 1 and text[end - 1] in EDGES.replace(")", ""):
            end -= 1
        places.append((start, end))
        forms.append(shape(text[start:end]))
        number = text[start:end].replace("-", "")
        card = 13 <= len(number) <= 19 and number.isascii() and number.isdigit()
        checks.append(f"check {passes_luhn(number)}" if card else "check none")
    known = []
    for i, form in enumerate(forms):
        before = forms[i - 1] if i and places[i][0] - places[i - 1][1] <= 2 else "-"
        after = forms[i + 1] if i + 1 < len(forms) and places[i + 1][0] - places[i][1] <= 2 else "-"
        known.append([f"form {form}", f"before {before}", f"after {after}", f"both {form} {after}",
                      f"digits {min(20, form.count('9'))}", f"at {'@' in form}", f"dots {min(4, form.count('.'))}", checks[i],
                      f"both {form} {checks[i]}"])
    return places, known


def core(token: str) -> str:
    """What a token shares with a shorter mention of the same thing: the name before an @, or its last digits."""
    if "@" in token:
        return token[:token.index("@") + 1].lower()
    return re.sub("[^0-9]", "", token)[-4:]


def links(text: str, places: list[tuple[int, int]], known: list[list[str]]) -> list[tuple[int, int, int]]:
    """Pairs of linked tokens with the kind of link.

    Every token is linked to the next one if they touch, and to the next ones in the text that
    have the same core or the same form, so that links grow with the tokens only.
    """
    found, last = [], {}
    for i, (start, end) in enumerate(places):
        if i and start - places[i - 1][1] <= 2:
            found.append((i - 1, i, BESIDE))
        for kind, key in ((SAME, core(text[start:end])), (FORM, known[i][0])):
            if (kind, key) in last and (last[kind, key], i, SAME) not in found[-1:]:
                found.append((last[kind, key], i, kind))
            last[kind, key] = i
    return found


class RandomField:
    """Weights of token features for each label, and the potentials that linked tokens share."""

    def __init__(self, weights: dict[str, np.ndarray], potentials: np.ndarray):
        self.weights, self.potentials = weights, potentials

    def marginals(self, text: str, places: list[tuple[int, int]], known: list[list[str]],
                  given: list[int] | None = None, rounds: int = 8) -> np.ndarray:
        """Each marked token's chance of each label, by loopy message passing.

        `given` holds the labels that are settled, and OTHER for tokens whose label is sought.
        """
        nothing = np.zeros(OTHER + 1)
        own = np.array([sum((self.weights.get(f, nothing) for f in features), nothing) for features in known])
        for i, label in enumerate(given or []):
            if label != OTHER:
                own[i] = np.where(np.arange(OTHER + 1) == label, 0, -20)
        linked = links(text, places, known)
        if linked:
            a, b, kind = np.array(linked).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            shared = self.potentials[kind]
            shared = np.concatenate([shared, shared.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(a))
            messages = np.zeros((len(source), OTHER + 1))
            for _ in range(rounds):
                belief = own.copy()
                np.add.at(belief, target, messages)
                sent = (belief[source] - messages[back])[:, :, None] + shared
                peak = sent.max(axis=1, keepdims=True)
                new = np.log(np.exp(sent - peak).sum(axis=1)) + peak[:, 0]
                messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            np.add.at(own, target, messages)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)

    def spans(self, text: str, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
        """The pattern spans, and the spans that the field adds outside them."""
        base = pattern_spans(text)
        if not MARKED.search(text):
            return base, []
        places, known = describe(text)
        taken = covered(places, base)
        if all(label != OTHER for label in taken):
            return base, []
        chances, added = self.marginals(text, places, known, taken), []
        for place, label, chance in zip(places, taken, chances):
            best = int(chance.argmax())
            if label != OTHER or best == OTHER or chance[best] < sure:
                continue
            if added and added[-1][0] == best and place[0] - added[-1][2] <= 2:
                added[-1] = (best, added[-1][1], place[1])
            else:
                added.append((best, *place))
        return base, added


def covered(places: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """The kind of the span that each token overlaps, or OTHER."""
    ordered, labels, i = sorted(spans, key=lambda s: s[1]), [], 0
    for start, end in places:
        while i < len(ordered) and ordered[i][2] <= start:
            i += 1
        labels.append(ordered[i][0] if i < len(ordered) and ordered[i][1] < end else OTHER)
    return labels


def shortened(kind: int, mention: str) -> str:
    """The mention as people repeat it: without its prefix, its last domains or all but four card digits."""
    if KINDS[kind] == "email":
        return mention[:mention.index(".", mention.index("@"))]
    if KINDS[kind] == "ip":
        return mention[mention.index(".") + 1:]
    return mention[-4:] if KINDS[kind] == "card" else PREFIX.sub("", mention, count=1)


def lookalike(mention: str, seed: int) -> str:
    """A mention of the same form with other letters and digits, as ordinary numbers may have it."""
    draw = random.Random(seed)
    other = re.sub("[0-9]", lambda _: draw.choice(digits), mention)
    return re.sub("[A-Za-z]", lambda _: draw.choice(ascii_lowercase), other) if "@" in mention else other


def with_repeats(text: str, lookalikes: int = 2) -> tuple[str, list[Span]]:
    """The text with a shortened repeat of each personal detail somewhere else, and where the repeats stand.

    For each repeat, `lookalikes` that repeat nothing are put in too and listed as OTHER. They
    differ from repeats only in what the rest of the text says.
    """
    spans, added = pattern_spans(text), []
    for kind, start, end in spans:
        seed, mention = crc32(f"{start}:{text[start:end]}".encode()), shortened(kind, text[start:end])
        for k in range(1 + lookalikes):
            at = text.find(" ", random.Random(seed + k).randrange(len(text)))
            if at >= 0 and not any(a <= at <= b for _, a, b in spans):
                added.append((at, OTHER, lookalike(mention, seed + k)) if k else (at, kind, mention))
    out, length, done, places = [], 0, 0, []
    for at, kind, mention in sorted(added):
        out += [text[done:at], " ", mention]
        length += at - done + 1 + len(mention)
        places.append((kind, length - len(mention), length))
        done = at
    return "".join([*out, text[done:]]), places


def examples(text: str) -> list[tuple[list[str], int, int, int]]:
    """What a text teaches: (features, label, -1, -1) of each token that the patterns leave, and ([], label, label, kind) of each link.

    The text is given shortened repeats of its personal details, labelled as such, and lookalikes.
    """
    text, repeats = with_repeats(text)
    places, known = describe(text)
    given = covered(places, pattern_spans(text))
    labels = [a if a != OTHER else b for a, b in zip(given, covered(places, repeats))]
    return [*((features, label, -1, -1) for features, label, settled in zip(known, labels, given) if settled == OTHER),
            *(([], labels[a], labels[b], kind) for a, b, kind in links(text, places, known))]


def train(rows: list[tuple[list[str], int, int, int, int]], rounds: int = 500) -> RandomField:
    """Fit the field to distinct examples, each with its count at the end.

    The feature weights are a softmax regression's; the shared potentials are the log ratios of
    how often two labels meet over a link to how often they would by chance.
    """
    tokens = [row for row in rows if row[3] < 0]
    names = {name: i for i, name in enumerate(sorted({f for features, *_ in tokens for f in features}))}
    potentials = np.zeros((3, OTHER + 1, OTHER + 1))
    if not names:
        return RandomField({}, potentials)
    columns = np.array([[names[f] for f in features] for features, *_ in tokens])
    labels, times = (np.array([row[k] for row in tokens]) for k in (1, 4))
    weights = np.zeros((len(names), OTHER + 1))
    # Longer steps overshoot, as a token's features all move its score at once.
    step = 3.5 / (times.sum() * columns.shape[1])
    for _ in range(rounds):
        z = weights[columns].sum(axis=1)
        error = np.exp(z - z.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(tokens)), labels] -= 1
        error *= times[:, None]
        slope = np.stack([np.bincount(columns.ravel(), np.repeat(error[:, k], columns.shape[1]), len(names))
                          for k in range(OTHER + 1)], axis=1)
        weights -= slope * step + 1e-4 * weights
    for kind in (BESIDE, FORM, SAME):
        met = np.full((OTHER + 1, OTHER + 1), 0.5)
        for _, label, other, link, count in rows:
            if link == kind:
                met[label, other] += count
        share = met / met.sum()
        potentials[kind] = np.clip(np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0))), -3, 3)
    return RandomField({name: weights[i] for name, i in names.items()}, potentials)


def fit(docs: DataFrame, sample: int = 2000) -> RandomField:
    """Train on the marked tokens of at most `sample` documents, the same ones on every run.

    The patterns' own findings are the labels, and so are shortened repeats of them that are put
    into the sampled texts, among lookalikes that repeat nothing. What is learnt is how such tokens look and how the labels of linked
    tokens agree, so that incomplete mentions are found as well. Rows without a doc_id teach nothing.
    """
    marked = docs.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    chosen = sample_of_each(marked.select("doc_id", F.lit(0).alias("all")), "all", sample).select("doc_id").distinct()
    names = ("features", "label", "other", "link")

    def start():
        def learn(batch: dict[str, list]) -> dict:
            rows = [row for text in batch["text"] for row in examples(text)]
            return {name: [row[i] for row in rows] for i, name in enumerate(names)}

        return learn

    found = map_batches(marked.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text"),
                        "features array<string>, label int, other int, link int", start)
    return train(sorted(tuple(row) for row in found.groupBy(*names).count().collect()))


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_spans(docs: DataFrame, field: RandomField) -> DataFrame:
    """Find personal data in every whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone and base_sha256 for the patterns' spans, and
    spans for all of them. Places count code points, ends are exclusive. A null text counts as
    empty. Repeated rows are searched alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def start():
        own = shared.value

        def find(batch: dict[str, list]) -> dict:
            found = [own.spans(text or "") for text in batch["text"]]
            counts = [Counter(kind for kind, *_ in base) for base, _ in found]
            return {
                "doc_id": batch["doc_id"], **{f"n_{kind}": [c[i] for c in counts] for i, kind in enumerate(KINDS)},
                "base_sha256": [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found],
                "spans": [listed(base + added) for base, added in found]}

        return find

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_email long, n_ip long, n_card long, "
                       "n_phone long, base_sha256 string, spans string", start)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span's place taken by its kind in brackets. Overlapping spans make one place."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask(docs: DataFrame, field: RandomField) -> DataFrame:
    """The corpus with personal data masked in `text` and `n_chars` counted anew. Null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def start():
        own = shared.value

        def clean(batch: dict[str, list]) -> dict:
            texts = [None if text is None else masked(text, sum(own.spans(text), [])) for text in batch["text"]]
            return batch | {"text": texts, "n_chars": [None if text is None else len(text) for text in texts]}

        return clean

    columns = docs.select("doc_id", "text", "lang", "source", "n_chars")
    return map_batches(columns, "doc_id long, text string, lang string, source string, n_chars long", start)
