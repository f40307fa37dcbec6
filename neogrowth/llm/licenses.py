"""Licence notices in documents, found by their rarest words.

Every notice has key phrases that must stand in a text for the notice to count.  An index holds the two rarest
words of each phrase with their places in it.  A document looks up only those words; where both point to the
same start, the phrase is compared word for word, and the notice's other phrases are sought around it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neogrowth.llm.decontaminate import words_of

# Phrases that name a licence wherever they stand.
PHRASES = {"mit": "MIT License", "apache": "Apache License", "gpl": "General Public License"}
# Labels and wordings of common licence notices.  Double braces mark the key phrases.
NOTICES = (
    ("mit", "Released under the {{MIT License}}"),
    ("mit", "{{Permission is hereby granted, free of charge, to any person obtaining a copy}} of this software and associated "
            "documentation files (the Software), to deal in the Software {{without restriction}}"),
    ("apache", "Licensed under the {{Apache License}}"),
    ("apache-2.0", "Licensed under the {{Apache License, Version 2.0}}"),
    ("gpl", "This program is licensed under the GNU {{General Public License}}"),
    ("gpl-2.0", "licensed under the GNU {{General Public License, version 2}}"),
    ("gpl-2.0", "GNU {{General Public License}} as published by the Free Software Foundation, either {{version 2}} of the License"),
    ("gpl-3.0", "licensed under the GNU {{General Public License, version 3}}"),
    ("gpl-3.0", "GNU {{General Public License}} as published by the Free Software Foundation, either {{version 3}} of the License"),
    ("lgpl", "licensed under the GNU {{Lesser General Public License}}"),
    ("agpl", "licensed under the GNU {{Affero General Public License}}"),
    ("bsd", "{{Redistribution and use in source and binary forms}}, with or without modification, are {{permitted provided that}} "
            "the following conditions are met"),
    ("isc", "{{Permission to use, copy, modify, and/or distribute this software}} for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}"),
    ("epl-2.0", "made available under the terms of the {{Eclipse Public License 2.0}}"),
    ("unlicense", "This is {{free and unencumbered software}} released into the public domain"),
    ("cc0-1.0", "Licensed under {{CC0 1.0}}"),
    ("cc-by-4.0", "Licensed under {{CC BY 4.0}}"),
    ("cc-by-4.0", "licensed under a {{Creative Commons Attribution 4.0}} International License"),
    ("cc-by-sa-4.0", "Licensed under {{CC BY-SA 4.0}}"),
    ("cc-by-nc-4.0", "Licensed under {{CC BY-NC 4.0}}"),
    ("cc-by-nd-4.0", "Licensed under {{CC BY-ND 4.0}}"),
    ("cc-by-nc-sa-4.0", "Licensed under {{CC BY-NC-SA 4.0}}"),
    ("cc-by-nc-nd-4.0", "Licensed under {{CC BY-NC-ND 4.0}}"),
)
# Words of each phrase that are looked up.
LOOKED_UP = 2
# Words by which the parts of a notice may have moved against each other.
DRIFT = 8

Words = tuple[bytes, ...]


@dataclass(frozen=True)
class Notice:
    """A licence notice: its words, and its key phrases with their places among them."""

    label: str
    words: Words
    phrases: tuple[tuple[int, Words], ...]

    @classmethod
    def parse(cls, label: str, text: str) -> Notice:
        words, phrases = [], []
        for i, part in enumerate(text.replace("}}", "{{").split("{{")):
            said = words_of(part.encode())
            if i % 2 and said:
                phrases.append((len(words), tuple(said)))
            words += said
        if not phrases:
            raise ValueError(f"the notice has no key phrase: {text}")
        return cls(label, tuple(words), tuple(phrases))


class PhraseIndex:
    """Where the rarest words of all phrases stand in them."""

    def __init__(self, phrases: Iterable[Words], rarity: Mapping[bytes, float]):
        self.postings: dict[bytes, list[tuple[Words, int]]] = defaultdict(list)
        self.looked_up: dict[Words, int] = {}
        for phrase in dict.fromkeys(phrases):
            rarest = sorted(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], i))[:LOOKED_UP]
            self.looked_up[phrase] = len(rarest)
            for i in rarest:
                self.postings[phrase[i]].append((phrase, i))

    def places(self, words: list[bytes]) -> dict[Words, list[int]]:
        """The starts of every phrase in ``words``, in order."""
        known = self.postings.keys() & set(words)
        if not known:
            return {}
        starts: Counter[tuple[Words, int]] = Counter()
        for at, word in enumerate(words):
            if word in known:
                starts.update((phrase, at - i) for phrase, i in self.postings[word])
        found = defaultdict(list)
        for (phrase, start), agreeing in starts.items():
            if agreeing == self.looked_up[phrase] and start >= 0 and tuple(words[start : start + len(phrase)]) == phrase:
                found[phrase].append(start)
        return {phrase: sorted(places) for phrase, places in found.items()}


def notice_places(notice: Notice, words: list[bytes], found: Mapping[Words, list[int]], rarity: Mapping[bytes, float]) -> Iterator[tuple[int, float]]:
    """Where all key phrases of ``notice`` stand near their places, with the share of its words around them, weighted by rarity."""
    if any(phrase not in found for _, phrase in notice.phrases):
        return
    (lead, phrase), *others = notice.phrases
    vocabulary = set(notice.words)
    for at in found[phrase]:
        start = at - lead
        for offset, other in others:
            places = found[other]
            i = bisect_left(places, start + offset - DRIFT)
            if i == len(places) or places[i] > start + offset + DRIFT:
                break
        else:
            around = vocabulary.intersection(words[max(0, start - DRIFT) : start + len(notice.words) + DRIFT])
            yield at, sum(rarity[w] for w in sorted(around)) / sum(rarity[w] for w in sorted(vocabulary))


def word_rarity(texts: DataFrame, vocabulary: Iterable[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of each word of ``vocabulary`` over all ``texts`` (one column, no nulls)."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            seen[b""] += batch.num_rows
            for text in batch.column(0).cast(pa.binary()):
                seen.update(wanted.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    rows = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()  # one for each wanted word at most
    documents = {bytes(word): n for word, n in rows}
    return {word: log((documents.get(b"", 0) + 1) / (documents.get(word, 0) + 0.5)) for word in wanted}


def find_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Iterable[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_words``, ``phrases`` and ``notices``, arrays of what was found and where.

    ``phrases`` has a label and the number of the first word (from 0) for each place of a phrase; ``notices`` also a score, the
    share of the notice's words found around its key phrases, weighted by their rarity in all documents.
    A-Z are lower-cased; words are runs of letters, digits and characters beyond ASCII.  Null and empty texts have
    none.  Repeated rows are searched one by one, other columns play no part, and an empty table gives an empty result.
    """
    named = [(label, tuple(words_of(text.encode()))) for label, text in phrases.items()]
    known = [Notice.parse(label, text) for label, text in notices]
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rarity = word_rarity(texts.select("text"), {w for n in known for w in n.words} | {w for _, p in named for w in p})
    index = PhraseIndex([p for _, p in named] + [p for n in known for _, p in n.phrases], rarity)
    place = "label string, at long"
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, phrases array<struct<{place}>>, notices array<struct<{place}, score double>>"
    at = [("label", pa.string()), ("at", pa.int64())]
    types = pa.int64(), pa.list_(pa.struct(at)), pa.list_(pa.struct([*at, ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = words_of(text.as_py())
                found = index.places(words)
                said = [{"label": label, "at": i} for label, phrase in named for i in found.get(phrase, ())]
                whole = [{"label": n.label, "at": i, "score": score} for n in known if found for i, score in notice_places(n, words, found, rarity)]
                rows.append((len(words), said, whole))
            columns = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=[id_col, "n_words", "phrases", "notices"])

    return texts.mapInArrow(scan, schema)
