"""Licence notices and texts; the sentences around them are made up."""
from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from molar.llm import licences

KNOWN = licences.known_wordings()
TEXTS = Path(licences.__file__).with_name("licence_texts")


def names(text):
    return [name for name, *_ in licences.find_notices(text, KNOWN, 0.8)]


def test_notice_is_found_with_a_changed_word():
    notice = licences.wording("x", "licensed under the quite [open licence] version two")
    text = "the the under " * 40 + "Licensed under the very open licence, version two. The end"
    (name, coverage, start, end), = licences.find_notices(text, [notice], 0.8)
    assert (name, coverage, text[start:end]) == ("x", 7 / 8, "Licensed under the very open licence, version two")
    assert licences.find_notices("", [notice], 0.8) == []
    assert licences.find_notices("licensed under the quite open old licence version two", [notice], 0.8) == []


@pytest.mark.parametrize("text, found", [
    ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"), ("Licensed under CC BY 4.0", "CC-BY-4.0")])
def test_versions_and_variants_are_told_apart(text, found):
    assert names(f"Read this. It is {text}. Thank you") == [found]


@pytest.mark.parametrize("name", sorted(licences.WHOLE))
def test_whole_texts_are_named_also_with_words_missing(name):
    text = (TEXTS / f"{name}.txt").read_text("utf-8")
    assert names(f"Intro. {text} End") == [name]
    title = " ".join(licences.WHOLE[name]).lower()
    random = Random(1)
    worn = [w for w in text.split() if w.strip('.,;:"()').lower() in title or random.random() > 0.1]
    assert name in names(" ".join(worn))


def test_every_notice_of_a_text_is_returned_in_order():
    notices = {name: text.replace("[", "").replace("]", "") for name, text in licences.NOTICES}
    for a, b in combinations(sorted(notices), 2):
        assert names(f"{notices[a]}. Some parts differ, as we say here: {notices[b]}") == [a, b]


def test_scan_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, "é under the MIT License", 0), (1, "é under the MIT License", 0), (2, None, 0), (3, "", 0),
                                  (4, "under the MIT License. Licensed under CC BY 4.0", 0), (None, "no notice", 0)],
                                 "doc_id long, text string, licence int")
    assert sorted(map(str, map(tuple, licences.scan(docs).collect()))) == sorted(map(str, [
        (1, "MIT", 1.0, 3, 24), (1, "MIT", 1.0, 3, 24), (2, None, 0.0, None, None), (3, None, 0.0, None, None),
        (4, "MIT", 1.0, 0, 21), (4, "CC-BY-4.0", 1.0, 23, 47), (None, None, 0.0, None, None)]))
    assert licences.scan(docs.limit(0)).collect() == []
