"""Finding licence notices in whole texts with a suffix automaton of licence templates.

All templates go into one generalised suffix automaton over their tokens.  A
document is streamed through it: at every token the automaton knows the longest
run ending there that stands in some template.  Long runs of the same template
that follow each other in order are chained into a span; a span that covers
enough of the template is a notice.  Short phrases that name a licence are part
of the same automaton and are reported wherever they stand.

Only pairs of neighbouring tokens that stand in some template can continue a
run, so runs are cut out in numpy first, and equal runs are streamed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bimarts.llm.text import WORD_BYTES, find_words, hash_words, text_chunks

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices of common licences, as projects and pages carry them.
TEMPLATES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit-full": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}


# Licences whose notices differ in a few words only: what comes after "Creative Commons Attribution", and the GNU licences.
_CC = {"by": "", "by-nc": "NonCommercial", "by-nc-nd": "NonCommercial NoDerivatives", "by-nc-sa": "NonCommercial ShareAlike",
       "by-nd": "NoDerivatives", "by-sa": "ShareAlike"}
_GNU = {
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
}
for _name, _terms in _CC.items():
    TEMPLATES[f"cc-{_name}-4.0"] = f"This work is licensed under a Creative Commons Attribution {_terms} 4.0 International License."
for _name, (_licence, _version) in _GNU.items():
    TEMPLATES[_name] = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {_licence}
        as published by the Free Software Foundation, either {_version} of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

# What a notice must hold to be told from its relatives.
TELLING = {
    "apache-2.0": ("Apache License Version 2.0",),
    "isc": ("provided that the above copyright notice",),
    "mpl-2.0": ("Mozilla Public License v. 2.0",),
    **{f"cc-{name}-4.0": (f"Creative Commons Attribution {terms} 4.0",) for name, terms in _CC.items()},
    **{name: (licence, f"{version} of the License") for name, (licence, version) in _GNU.items()},
}


def words_of(text: str) -> list[bytes]:
    data, starts, ends, _ = find_words([text.encode().lower()], WORD_BYTES)
    return [data[a:b].tobytes() for a, b in zip(starts, ends)]


class Automaton:
    """A generalised suffix automaton over token numbers.

    ``ends[state]`` says, for every template that holds the state's strings,
    where the first of them ends; ``phrases[state]`` lists the phrases that
    end wherever a match of at least their length is in this state.
    """

    def __init__(self, templates: list[list[int]], phrases: list[list[int]]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [{}]
        for t, tokens in enumerate(templates + phrases):
            last = 0
            for place, token in enumerate(tokens):
                last = self._extend(last, token)
                if t < len(templates):
                    self.ends[last].setdefault(t, place + 1)
        for state in sorted(range(1, len(self.length)), key=lambda s: -self.length[s]):
            for t, end in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[t] = min(end, known.get(t, end))
        self.phrases = [[] for _ in self.length]
        homes = {}
        for p, tokens in enumerate(phrases):
            state = 0
            for token in tokens:
                state = self.next[state][token]
            homes.setdefault(state, []).append((p, len(tokens)))
        for state in range(len(self.length)):
            at = state
            while at > 0:
                self.phrases[state] += homes.get(at, [])
                at = self.link[at]

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            target = self.next[last][token]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][token]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
        return new

    def _split(self, last: int, token: int, target: int) -> int:
        """Give the strings of ``target`` that reach it through ``last`` a state of their own."""
        new = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = new
        while last >= 0 and self.next[last].get(token) == target:
            self.next[last][token] = new
            last = self.link[last]
        return new

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.length) - 1

    def stream(self, tokens: list[int], long: int) -> tuple[list, list]:
        """Phrases as (start, phrase), and runs of ``long`` or more tokens that cannot grow as (start, length, state)."""
        named, runs = [], []
        state = matched = 0
        for place, token in enumerate(tokens):
            if matched >= long and token not in self.next[state]:
                runs.append((place - matched, matched, state))
            while state and token not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if token in self.next[state]:
                state, matched = self.next[state][token], matched + 1
            named += [(place + 1 - n, p) for p, n in self.phrases[state] if matched >= n]
        if matched >= long:
            runs.append((len(tokens) - matched, matched, state))
        return named, runs


def chain(runs: list[tuple[int, int, dict]], sizes: list[int], cover: float, gap: int) -> list[tuple[int, int, int]]:
    """Template spans (template, start, end) made of runs (start, length, ends by template) in document order."""
    open_, spans = {}, []

    def close(t: int) -> None:
        start, end, _, matched = open_.pop(t)
        if matched >= cover * sizes[t]:
            spans.append((t, start, end))

    for start, length, ends in runs:
        for t, end in ends.items():
            held = open_.get(t)
            if held and (start - held[1] > gap or end <= held[2]):
                close(t)
                held = None
            new = length if not held else min(length, start + length - held[1], end - held[2])
            first, matched = (held[0], held[3]) if held else (start, 0)
            open_[t] = first, start + length, end, matched + max(0, new)
    for t in list(open_):
        close(t)
    return sorted(spans)


def scan_licences(
    docs: DataFrame,
    templates: dict[str, str] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    telling: dict[str, tuple[str, ...]] = TELLING,
    long: int = 4,
    cover: float = 0.6,
    gap: int = 12,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licence phrases and notices of every whole text; one row per row of ``docs``.

    Words are runs of lower-cased letters, digits and characters beyond ASCII.
    ``n_base`` counts the places where a phrase stands, ``first_word`` and
    ``last_word`` are the smallest and largest start (NULL without any), and
    ``base_labels`` their labels.  ``spans`` are notices of which runs of
    ``long`` or more words, at most ``gap`` words apart, cover the share
    ``cover``, and that hold all their ``telling`` phrases, which relatives lack;
    ``labels`` joins both kinds and ``score`` is the share of the
    text's words that lie in phrases or notices.  NULL and empty texts have no
    words, no labels ('') and the score 0.
    """
    vocabulary: dict[bytes, int] = {}
    numbered = [[vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)] for t in [*templates.values(), *phrases]]
    automaton = Automaton(numbered[: len(templates)], numbered[len(templates) :])
    pairs = np.zeros((len(vocabulary),) * 2, bool)
    for tokens in numbered:
        pairs[tokens[:-1], tokens[1:]] = True
    joined = np.frombuffer(b"\n".join(vocabulary) + b"\n", np.uint8)
    sizes = np.array([len(w) for w in vocabulary])
    hashes = hash_words(joined, np.cumsum(sizes + 1) - sizes - 1, np.cumsum(sizes + 1) - 1)
    order = np.argsort(hashes)
    hashes, near = hashes[order], np.zeros(1 << 20, bool)
    near[hashes >> np.uint64(44)] = True
    labels, names = list(templates), list(phrases.values())
    lengths, phrase_lengths = [len(t) for t in numbered[: len(labels)]], [len(t) for t in numbered[len(labels) :]]

    def notices(texts: list[bytes]) -> list[tuple]:
        data, starts, ends, counts = find_words([t.lower() for t in texts], WORD_BYTES)
        words = hash_words(data, starts, ends)
        token = np.full(len(words), -1)
        maybe = np.flatnonzero(near[words >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(hashes, words[maybe]), len(hashes) - 1)
        token[maybe] = np.where(hashes[slot] == words[maybe], order[slot], -1)
        doc = np.repeat(np.arange(len(texts)), counts)
        both = np.flatnonzero((token[:-1] >= 0) & (token[1:] >= 0) & (doc[:-1] == doc[1:])) if len(token) else token
        both = both[pairs[token[both], token[both + 1]]]
        begins = both[np.diff(both, prepend=-2) != 1]
        stops = both[np.diff(both, append=len(token) + 1) != 1] + 2
        first = np.cumsum(counts) - counts
        found: dict[int, tuple[list, list]] = {}
        for a, b, d in zip(begins.tolist(), stops.tolist(), doc[begins].tolist()):
            tokens = tuple(token[a:b].tolist())
            if tokens not in known:
                known[tokens] = automaton.stream(tokens, long)
            named, runs = known[tokens]
            if named or runs:
                own, at = found.setdefault(d, ([], [])), a - int(first[d])
                own[0].extend((at + s, p) for s, p in named)
                own[1].extend((at + s, n, automaton.ends[state]) for s, n, state in runs)
        return [_row(token[a : a + n], *found.get(d, ([], []))) for d, (a, n) in enumerate(zip(first.tolist(), counts.tolist()))]

    def _told(tokens: np.ndarray, template: int, start: int, end: int) -> bool:
        held = f" {' '.join(map(str, tokens[start:end].tolist()))} "
        return all(phrase in held for phrase in marks[template])

    def _row(tokens: np.ndarray, named: list, runs: list) -> tuple:
        n_words = len(tokens)
        spans = [span for span in chain(runs, lengths, cover, gap) if _told(tokens, *span)]
        covered = {w for s, p in named for w in range(s, s + phrase_lengths[p])} | {w for _, a, b in spans for w in range(a, b)}
        base = {names[p] for _, p in named}
        return (
            n_words,
            len(named),
            min((s for s, _ in named), default=None),
            max((s for s, _ in named), default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | {labels[t] for t, _, _ in spans})),
            len(covered) / n_words if n_words else 0.0,
            [{"label": labels[t], "start": a, "end": b} for t, a, b in spans],
        )

    # Telling phrases as the numbers of their words; a word that stands in no template cannot be found.
    marks = [[f" {' '.join(str(vocabulary.get(w, -2)) for w in words_of(p))} " for p in telling.get(t, ())] for t in labels]
    known: dict[tuple, tuple] = {}
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), span]
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            values = [pa.array(v, t) for v, t in zip(zip(*notices(texts)), types)]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *values], ["doc_id", *columns])
            if len(known) > 100_000:
                known.clear()

    rows = docs.selectExpr(f"cast(`{key}` as long) as doc_id", f"cast(`{text}` as string) as text")
    return rows.mapInArrow(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, start: bigint, end: bigint>>",
    )
