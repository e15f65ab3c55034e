"""Find licence notices by the relative positions of their rarest words."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from casaflux.llm.common import map_batches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices, as (label, notice, phrases that a copy must hold).
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
     ["permission is hereby granted free of charge", "without restriction"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3",
     ["gnu lesser general public license version 3"]),
    ("agpl-3", "licensed under the gnu affero general public license version 3",
     ["gnu affero general public license version 3"]),
    *((label, f"{name} as published by the free software foundation either {version} of the license", [name, version])
      for label, name, version in [
          ("gpl-2", "gnu general public license", "version 2"),
          ("gpl-3", "gnu general public license", "version 3"),
          ("lgpl-2", "gnu library general public license", "version 2"),
          ("lgpl-2.1", "gnu lesser general public license", "version 2 1"),
          ("lgpl-3", "gnu lesser general public license", "version 3"),
          ("agpl-3", "gnu affero general public license", "version 3")]),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met",
     ["redistribution and use in source and binary forms", "conditions are met"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     ["creative commons attribution 4 0"]),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", ["cc0 1 0 universal"]),
]


@dataclass
class Template:
    """A text to find: its label, words, phrases that must be there, and whether gaps are allowed."""

    label: str
    words: list[str]
    required: list[list[str]]
    exact: bool
    rare: set[str] = field(default_factory=set)


class NoticeIndex:
    """Postings (template, position) of each template's rarest words.

    A word's rarity is its inverse document frequency over the templates. Each template is
    indexed by its `depth` rarest words, so a text is only looked at around those.
    """

    def __init__(self, depth: int = 3, slack: int = 3):
        self.slack = slack
        self.templates = [Template(label, phrase.split(), [phrase.split()], True) for phrase, label in PHRASES.items()]
        self.templates += [Template(label, notice.split(), [p.split() for p in required], False)
                           for label, notice, required in NOTICES]
        found_in = Counter(word for t in self.templates for word in set(t.words))
        self.rarity = {word: math.log((1 + len(self.templates)) / n) for word, n in found_in.items()}
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(self.templates):
            ranked = sorted(set(template.words), key=lambda word: (-self.rarity[word], -len(word), word))
            template.rare = set(ranked[:depth])
            for place, word in enumerate(template.words):
                if word in template.rare:
                    self.postings[word].append((number, place))

    def scan(self, text: str | None) -> tuple[int, list[int], list[str], list[str], float]:
        """Words, places of the base phrases, their labels, all labels, and the best match's share."""
        words = WORD.findall((text or "").translate(LOWER))
        if self.postings.keys().isdisjoint(words):
            return len(words), [], [], [], 0.0
        votes: dict[tuple[int, int], set[str]] = defaultdict(set)
        for at, word in enumerate(words):
            if word in self.postings:
                for number, place in self.postings[word]:
                    votes[number, at - place].add(word)
        places, base, labels, best = set(), set(), set(), 0.0
        for (number, start), seen in votes.items():
            template = self.templates[number]
            if template.exact:
                if seen == template.rare and start >= 0 and words[start: start + len(template.words)] == template.words:
                    places.add((number, start))
                    base.add(template.label)
                    best = 1.0
            elif 2 * len(seen) > len(template.rare):
                around = words[max(0, start - self.slack): start + len(template.words) + self.slack]
                if all(holds(around, phrase) for phrase in template.required):
                    labels.add(template.label)
                    shared = sum((Counter(template.words) & Counter(around)).values())
                    best = max(best, shared / len(template.words))
        return len(words), sorted(start for _, start in places), sorted(base), sorted(labels | base), best


def holds(words: list[str], phrase: list[str]) -> bool:
    """Whether the phrase's words stand together in order."""
    return any(words[i: i + len(phrase)] == phrase for i, word in enumerate(words) if word == phrase[0])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Each document's licence labels.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and last_word
    (their smallest and largest start, null if none), base_labels, labels and score (the share
    of the best matching notice's words, 0 without a match). A null text counts as empty.
    Repeated rows are scanned alike, and other columns are ignored.
    """
    def start():
        index = NoticeIndex()

        def scan(batch: dict[str, list]) -> dict:
            counts, places, base, labels, scores = zip(*map(index.scan, batch["text"]))
            return {
                "doc_id": batch["doc_id"], "n_words": counts, "n_base": [len(p) for p in places],
                "first_word": [p[0] if p else None for p in places], "last_word": [p[-1] if p else None for p in places],
                "base_labels": [",".join(x) for x in base], "labels": [",".join(x) for x in labels], "score": scores}

        return scan

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, score double", start)
