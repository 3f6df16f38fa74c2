import random

import pytest

from ledgerwise.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), form[word] and counts[form[word]]))
    return sorted(rows)


@pytest.mark.parametrize("cell_words", [40_000, 60])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(2)
    words = {"".join(rng.choice("abceé") for _ in range(rng.randrange(6, 9))) for _ in range(700)}
    for word in list(words)[:250]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "ÿ" + word[at:], word[:at] + "z" + word[at + 1:]}
    words |= {"a" * 300, "a" * 301, "b" + "a" * 300, "abcdef" * 50}
    counts = {word: rng.choice([5, 5, 5, 26, 130, 700, 4000]) for word in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_forms(table).collect()), key=lambda r: r[0]) == by_hand(counts)


def test_words_and_their_counts(spark):
    rows = [(1, "Straße, STRASSE Élodie's ÉLODIE short"), (2, None), (3, ""), (4, "strasse" * 2000), (5, "straSSe")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = docs.selectExpr("doc_id", "text").select(spelling.words_of(docs.text).alias("w")).selectExpr("explode(w) word")
    found = {r.word: r.n for r in spelling.frequent_words(words, 1).collect()}
    assert found == {"straße": 1, "strasse": 2, "Élodie": 2, "strasse" * 2000: 1}
    assert spelling.spelling_forms(spelling.frequent_words(words, 9)).collect() == []
