"""Spelling groups against a search of all pairs of words. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from scanlake.llm.spelling import group_spellings, near_words


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("cell_words,sample_words", [(1 << 16, 1000), (60, 1000), (60, 100)])
def test_near_words_in_cells_of_any_size(spark, cell_words, sample_words):
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abcdéá", k=draw.choice([5, 6, 7]))) for _ in range(900)} | {"a" * 300, "a" * 301, "a" * 299 + "b", "a"})
    vocabulary = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in near_words(vocabulary, cell_words, sample_words).collect()]
    assert sorted(found) == sorted((a, b, n) for a in words for n, b in enumerate(words) if one_edit(a, b))


def test_forms_and_roots(spark):
    counts = {"lettering": 300, "letterin": 30, "lettrin": 3, "leterin": 2, "naïvety": 20, "naivety": 20, "naévety": 2, "short": 50, "once": 1, "solitary": 4}
    long = " ".join(w for w, n in counts.items() for _ in range(n))
    docs = spark.createDataFrame([(1, long, 0), (2, "LETTERING! solitary-Solitary", 0), (3, None, 0), (4, "", 0), (5, "solitary unseenword", 0)], "doc_id int, text string, n int")
    n = {w: c for w, c in Counter(re.findall("[a-zà-ÿ]+", long)).items() if len(w) >= 7} | {"lettering": 301, "solitary": 7, "naévety": 2, "naïvety": 20}
    found = {r.word: r for r in group_spellings(docs).collect()}
    assert {w: r.n for w, r in found.items()} == {w: c for w, c in n.items() if len(w) >= 7}
    for w, r in found.items():
        near = [x for x in found if one_edit(w, x)]
        top = min(near, key=lambda x: (-found[x].n, x), default=None)
        form = top if top and found[top].n >= 10 * r.n else None
        assert (r.n_near, r.form, r.form_n) == (len(near), form, form and found[form].n)
    assert found["lettrin"].root == found["letterin"].root == "lettering" and found["lettrin"].form == "letterin"
    assert found["naévety"].form == "naivety" and found["solitary"].root == "solitary"
    assert group_spellings(docs.where("doc_id in (3, 4)")).count() == group_spellings(docs.limit(0)).count() == 0
