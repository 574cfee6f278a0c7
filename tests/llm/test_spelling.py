import random
import re
from collections import Counter

from assaykit.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts, min_count=5):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]{6,}", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in words if abs(len(v) - len(w)) <= 1 and one_edit_apart(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def found_variants(documents, **options):
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(documents, **options).collect()}


def test_variants_of_random_words(spark):
    """Words of few letters, which have many near words and many equally rare pairs."""
    random_ = random.Random(5)
    words = ["".join(random_.choices("abcé", k=random_.randrange(6, 9))) for _ in range(700)]
    words += ["aaaaaa", "aaaaaaa", "bbbbbbbb", "Aaaaaab", "ÀBCDEFG", "short"]
    texts = [" ".join(random_.choices(words, range(1, len(words) + 1), k=60)) for _ in range(500)]
    expected = plain_variants(texts)
    assert sum(v[0] is not None for v in expected.values()) > 10
    assert found_variants(spark.createDataFrame(enumerate(texts), "doc_id long, text string")) == expected


def test_forms_lead_to_the_last_word(spark):
    chain = {"letters": 1, "lettersa": 5, "lettersab": 25, "lettersabc": 125, "lettersabcd": 625, "lettersabcde": 3125}
    text = " ".join(" ".join([word] * n) for word, n in chain.items())
    found = found_variants(spark.createDataFrame([(1, text)], "doc_id long, text string"), min_count=1)
    assert {word: row[1] for word, row in found.items()} == dict.fromkeys(chain, "lettersabcde")


def test_odd_and_empty_tables(spark, odd, empty):
    assert found_variants(odd, min_count=1) == plain_variants([r["text"] for r in odd.collect()], 1)
    assert found_variants(empty) == {}
