"""Find licence notices anywhere in texts by comparing word pairs with licence templates.

A text is its sequence of neighbouring word pairs (lower case, letters and digits
only), whatever its lines and comment marks. The similarity of a run of words and a
template is the Dice coefficient of their sets of word pairs: twice the common pairs
over the sum of both sizes. Around a word pair of the template that holds a telling
word, the run is extended on both sides to where it is most similar.

A run that reaches the threshold shares more than two thirds of the template's pairs,
so every template has enough telling words for any such run to hold one. Texts
without telling words are left out at once.

Everything is a DataFrame expression. Nothing is shuffled: the templates are a
parameter of some hundred kilobytes and are broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Names under which texts commonly refer to licences. A name without a version stands for all that have no entry.
NAMES = {
    "Apache": ("the Apache License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"),
    "MIT": ("the MIT License", "an MIT License", "MIT"),
    "BSD": ("the BSD License", "a BSD License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"),
    "ISC": ("the ISC License", "ISC"),
    "MPL": ("the Mozilla Public License", "the MPL"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0", "MPL 2.0"),
    **{short: (f"the GNU {name} Public License", f"the GNU {short}", f"the {short}") for short, name in _GNU.items()},
    **{f"{short}-{version}": tuple(
        f"{name}{form}" for name in (f"the GNU {_GNU[short]} Public License", f"the GNU {short}", f"the {short}", short)
        for form in dict.fromkeys((f" version {version}", f" v{version}", f" {version}", f" version {version.removesuffix('.0')}",
                                   f" v{version.removesuffix('.0')}", f" {version.removesuffix('.0')}"))
    ) + (f"the {short}v{version.removesuffix('.0')}", f"{short}v{version.removesuffix('.0')}")
       for short, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    **{f"CC-{short}-{version}": (f"a Creative Commons {name} {version} {scope} License", f"the Creative Commons {name} {version} {scope} License",
                                 f"Creative Commons {name} {version}", f"CC {short} {version}", f"the CC {short} {version} License")
       for short, name in _CREATIVE_COMMONS.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))},
}

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_2 = (f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

# Notices by which texts commonly state their licence, as published by the licences' stewards.
NOTICES = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
                   "See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((f"{short}-{version}", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                             f"{_GNU[short]} Public License as published by the Free Software Foundation, either version "
                             f"{version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for short, version, work in (("GPL", "2.0", "program"), ("GPL", "3.0", "program"), ("LGPL", "2.1", "library"),
                                   ("LGPL", "3.0", "library"), ("AGPL", "3.0", "program"))),
    *((f"CC-{short}-{version}", f"Creative Commons {name} {version} {scope} License") for short, name in _CREATIVE_COMMONS.items()
      for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
)

TEMPLATES = tuple(dict.fromkeys((
    *NOTICES,
    *((license, f"{start} under {terms}{name}") for license, names in NAMES.items() for name in names
      for start in ("Licensed", "This work is licensed", "Released", "Distributed")
      for terms in (("", "the terms of ") if name.startswith("the ") else ("",))),
    *((license, f"SPDX-License-Identifier: {license}") for license in NAMES if license not in ("Apache", "BSD", "MPL", *_GNU)),
)))

# Words too frequent to look for; a word that is missing here costs time only.
COMMON = frozenset("a all an and any are as at be by can for from if in is it may not of on or other that the this to under use version "
                   "was with without work you 0 1 2 3 4".split())
MATCH = "struct<first: int, last: int, margin: double, similarity: double, license: string>"


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out a single time however often it is used."""
    return F.transform(F.array(value), then)[0]


def template_pairs(template: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = re.findall(r"[^\W_]+", template.lower())
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def word_pairs(text: Column) -> Column:
    """All pairs of neighbouring words in order; words are lower-case runs of letters and digits."""
    words = F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " ")
    return once(F.transform(words, F.lower), lambda w: F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(templates: list[list[str]], threshold: float) -> set[str]:
    """Words of which every run that is similar enough to a template holds one, in a pair of that template."""
    chosen: set[str] = set()
    for pairs in templates:
        # With c common pairs the similarity is at most 2c / (c + all), so this many pairs can be missing.
        spare = len(pairs) - threshold * len(pairs) / (2 - threshold) + 1e-9
        for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in COMMON, w not in chosen, -len(w), w)):
            if sum(not chosen.isdisjoint(p.split()) for p in pairs) > spare:
                break
            chosen.add(word)
    return chosen


def _extent(pairs: Column, template: Column, held: Column, threshold: float) -> Column:
    """How many of ``pairs``, from the first on, to add to a run that has the pairs ``held`` already.

    A run is similar enough if 2 * common - threshold * (its pairs + the template's)
    is not negative, so each new pair adds a fixed amount; the largest sum wins.
    """
    gains = F.transform(pairs, lambda p, i: F.when((F.array_position(pairs, p) <= i) | F.array_contains(held, p), 0.0)
                        .when(F.array_contains(template, p), 2 - threshold).otherwise(-threshold))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"), F.lit(0).alias("length"), F.lit(0).alias("at"))

    def add(state: Column, gain: Column) -> Column:
        total, better = state["sum"] + gain, state["sum"] + gain > state["best"] + 1e-9
        return F.struct(total.alias("sum"), F.when(better, total).otherwise(state["best"]).alias("best"),
                        F.when(better, state["at"] + 1).otherwise(state["length"]).alias("length"), (state["at"] + 1).alias("at"))

    return F.aggregate(gains, start, add, lambda state: state["length"])


def _run_around(pairs: Column, at: Column, t: Column, threshold: float) -> Column:
    """The run of words around pair number ``at`` that is most similar to template ``t``, as a MATCH."""
    size = F.size(t["pairs"])

    def match(right: Column) -> Column:
        left = F.reverse(F.slice(pairs, F.greatest(at - 2 * size, F.lit(0)) + 1, F.least(at, 2 * size)))
        return once(once(left, lambda p: _extent(p, t["pairs"], right, threshold)), lambda more: once(
            F.array_distinct(F.slice(pairs, at - more + 1, more + F.size(right))), lambda run: once(
                F.size(F.array_intersect(run, t["pairs"])), lambda common: F.struct(
                    (at - more).alias("first"), (at + F.size(right)).alias("last"),
                    (2 * common - threshold * (F.size(run) + size)).alias("margin"),
                    (2 * common / (F.size(run) + size)).alias("similarity"), t["license"].alias("license")).cast(MATCH))))

    ahead = once(F.slice(pairs, at + 1, 2 * size), lambda p: F.slice(
        p, 1, _extent(p, t["pairs"], F.array().cast("array<string>"), threshold)))
    return once(ahead, match)


def _matches(pairs: Column, seeds: Column, templates: Column, threshold: float) -> Column:
    """Every template's matches; a seed inside a match of the same template is not tried again."""

    def of(t: Column) -> Column:
        def try_seed(found: Column, at: Column) -> Column:
            inside = (F.size(found) > 0) & (at < F.element_at(found, -1)["last"])
            # Once more from the last pair: a run may have begun at a stray pair of another notice before it.
            return F.when(F.coalesce(inside, F.lit(False)), found).otherwise(once(
                once(_run_around(pairs, at, t, threshold), lambda m: F.when(m["similarity"] == 1, m).otherwise(
                    _run_around(pairs, m["last"] - 1, t, threshold))),
                lambda m: F.when(m["similarity"] >= threshold, F.concat(found, F.array(m))).otherwise(found)))

        return F.aggregate(F.filter(seeds, lambda at: F.array_contains(t["pairs"], F.get(pairs, at))),
                           F.array().cast(f"array<{MATCH}>"), try_seed)

    return F.flatten(F.transform(templates, of))


def _best_apart(matches: Column) -> Column:
    """Of matches that share words only the one furthest above the threshold, then the first by name."""
    ranked = F.array_sort(F.transform(matches, lambda m: F.struct(
        (-F.round(m["margin"], 6)).alias("rank"), m["license"].alias("license"), m["first"].alias("first"), m.alias("match"))))
    return F.aggregate(ranked, F.array().cast(f"array<{MATCH}>"), lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["first"] <= r["match"]["last"]) & (r["match"]["first"] <= k["last"])), kept)
        .otherwise(F.concat(kept, F.array(r["match"]))))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """(doc_id, license, passage, similarity): every distinct passage of a text that matches a licence.

    Passages may begin and end anywhere and do not overlap: of several templates
    that match the same words, the one with the most in common counts. Null and
    empty texts match nothing. Repeated rows are reported each.
    """
    known = [(license, pairs) for license, template in templates if (pairs := template_pairs(template))]
    words = telling_words([pairs for _, pairs in known], threshold)
    telling = sorted({p for _, pairs in known for p in pairs if not words.isdisjoint(p.split())})
    table = (docs.sparkSession.createDataFrame(known, "license string, pairs array<string>")
             .agg(F.collect_list(F.struct("license", "pairs")).alias("templates"))
             .select("templates", F.array_distinct(F.flatten("templates.pairs")).alias("all_pairs")))

    def search(pairs: Column) -> Column:
        seeds = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(telling), i)), lambda i: i.isNotNull())
        # Only templates of which the text holds enough pairs at all.
        possible = once(F.array_intersect("all_pairs", pairs), lambda held: F.filter("templates", lambda t: (
            F.size(F.array_intersect(t["pairs"], held)) * (2 - threshold) >= threshold * F.size(t["pairs"]) - 1e-9)))
        return once(seeds, lambda s: F.when(F.size(s) > 0, once(possible, lambda t: _best_apart(_matches(pairs, s, t, threshold)))))

    def passages(matches: Column) -> Column:
        # Each word with the marks after it; those after the last word end at the first white space.
        parts = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
        return F.when(F.size(matches) > 0, once(parts, lambda words: F.array_distinct(F.transform(matches, lambda m: F.struct(
            m["license"].alias("license"),
            F.regexp_replace(F.array_join(F.slice(words, m["first"] + 1, m["last"] - m["first"] + 1), ""),
                             r"\s[^\p{L}\p{N}]*$", "").alias("passage"), m["similarity"].alias("similarity"))))))

    pattern = r"(?<![\p{L}\p{N}])(?:" + "|".join(sorted(words)) + r")(?![\p{L}\p{N}])"
    return (docs.select("doc_id", "text").where(F.lower("text").rlike(pattern))
            .crossJoin(F.broadcast(table))  # one row of templates
            .select("doc_id", F.explode(once(once(word_pairs(F.col("text")), search), passages)).alias("found"))
            .select("doc_id", "found.license", "found.passage", "found.similarity"))
