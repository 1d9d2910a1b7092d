"""Groups of spelling variants."""

import random
import re
from collections import Counter, defaultdict

from caskworks.llm import spelling
from caskworks.llm.spelling import spelling_variants
from tests.llm.rows import documents

LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter(run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near, form = defaultdict(set), {}
    for word in counts:
        near[word] = {other for other in counts if is_near(word, other)}
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    result = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return result


def vocabulary(seed, n):
    """Made-up words with misspellings of each, and how often they occur."""
    pick = random.Random(seed)
    words = {}
    for _ in range(n):
        word = "".join(pick.choices("abÀàé", k=pick.randint(6, 9)))
        for _ in range(4):
            words[word] = pick.choice([5, 6, 25, 30, 125, 150, 700])
            at, letter = pick.randrange(len(word)), pick.choice("abcé")
            word = pick.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
    return words


def test_variants_equal_brute_force(spark):
    texts = [f"{word} " * n for word, n in vocabulary(1, 60).items()]
    texts += [None, "", "Short short4SHORT", "Letters1letters_LETTERS-letteRs letters letter", "ΩlettersЖ", "x" * 3000 + " ", "y".join(["x" * 3000] * 2)]
    texts += ["x" * 3000] * 6 + ["x" * 2999 + "z"] * 5 + ["x" * 2999] * 40
    got = [tuple(row) for row in spelling_variants(documents(spark, texts)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(texts)
    assert spelling_variants(documents(spark, [None, ""])).count() == 0


def test_halves_of_many_words_are_divided(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_LETTERS", 60)
    pick = random.Random(3)
    texts = [f"stamm{''.join(pick.choices('abc', k=5))} " * 6 for _ in range(150)]
    got = [tuple(row) for row in spelling_variants(documents(spark, texts)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(texts)
