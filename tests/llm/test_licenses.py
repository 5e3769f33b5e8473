"""Licence texts and notices inside longer documents. All documents are made up."""

from __future__ import annotations

import random
import re

from shelfwise.llm.license_texts import APACHE_HEADER, AS_IS, BSD_ENDORSEMENT, BSD_TERMS, GNU_HEADER, MIT, TEMPLATES
from shelfwise.llm.licenses import LEAST_DICE, scan_licenses


def prose(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(["the", "of", "use", "software", "garden", "license", "green", "any", "copy", "walks"]) for _ in range(count))


def wrapped(text: str, mark: str = " * ", width: int = 9) -> str:
    words = text.split()
    return "\n".join(mark + " ".join(words[k:k + width]) for k in range(0, len(words), width))


def test_full_texts_and_notices_are_found_anywhere(spark):
    rng = random.Random(2)
    own_words = MIT.replace("Software", "Library").replace("free of charge", "gratis")
    cases = {
        "Copyright 2020 Jane Doe. Released under the MIT License.": {"MIT"},
        prose(rng, 300) + "\n/*\n" + wrapped(MIT + AS_IS) + "\n*/\n" + prose(rng, 300): {"MIT"},
        "Copyright (c) 1999 Somebody\n" + own_words + AS_IS: {"MIT"},
        wrapped(GNU_HEADER.format(name="GNU General Public License", version="2"), "# "): {"GPL-2.0"},
        prose(rng, 50) + wrapped(GNU_HEADER.format(name="GNU General Public License", version="3"), "; "): {"GPL-3.0"},
        wrapped(BSD_TERMS + BSD_ENDORSEMENT): {"BSD-3-Clause"},
        prose(rng, 9) + "\n" + wrapped(APACHE_HEADER, "// ") + "\nand parts: licensed under CC BY-SA 4.0": {"Apache-2.0", "CC-BY-SA-4.0"},
        prose(rng, 5000): set(), MIT[:150]: set(), "MIT": set(), "": set(), None: set(), "\n" * 50_000: set()}
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(cases)], "doc_id long, text string, license string")
    found: dict[int, set] = {k: set() for k in range(len(cases))}
    for row in scan_licenses(docs).collect():
        found[row.doc_id].add(row.license)
        assert row.dice >= LEAST_DICE and row.places == 1
    assert found == dict(enumerate(cases.values()))
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_passage_that_reaches_the_coefficient_is_found(spark):
    """Brute force compares each template with the passage at every word from which
    some pair stands where the template has it."""
    def pairs(words):
        return {*zip(words, words[1:])}
    templates = [(f"L{k}", text) for k, (_, text) in enumerate(TEMPLATES[:2] + TEMPLATES[3:5] + TEMPLATES[13:14] + TEMPLATES[18:])]
    rng, texts = random.Random(7), []
    for _ in range(120):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(["other", "terms", "the"])
        texts.append(prose(rng, rng.randint(0, 9)) + " " + " ".join(words) + " " + prose(rng, rng.randint(0, 9)))
    expected = set()
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text.lower())
        for name, template in templates:
            wanted = re.findall(r"[^\W_]+", template.lower())
            best = max((2 * len(pairs(own) & pairs(wanted)) / (len(pairs(own)) + len(pairs(wanted)))
                        for k in range(len(words)) for own in [words[k:k + len(wanted)]]
                        if {*enumerate(zip(own, own[1:]))} & {*enumerate(zip(wanted, wanted[1:]))}), default=0)
            if best >= LEAST_DICE:
                expected.add((doc, name, round(best, 6)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    each = [scan_licenses(docs, [template]) for template in templates]
    found = {(r.doc_id, r.license, round(r.dice, 6)) for part in each for r in part.collect()}
    assert {x[:2] for x in found} == {x[:2] for x in expected} and found == expected
