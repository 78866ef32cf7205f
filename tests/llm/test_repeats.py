import random
from collections import Counter

import pytest

from tidewater.llm import repeats


def slow_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        removed = set()
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                removed.update(range(i, i + length))
        results.append(bytes(b for i, b in enumerate(d) if i not in removed))
    return results


@pytest.mark.parametrize("length, window", [(40, 12), (40, 31), (60, 2)])
def test_removes_what_brute_force_removes(spark, length, window):
    rng = random.Random(length + window)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))

    passages = [words(n) for n in (6, 9, 14, 30)]
    texts = [None, "", "short", "z" * 300, "ab" * 100, words(60)]
    for _ in range(60):  # passages between new words, some with a letter changed
        text = words(rng.randint(0, 12)) + rng.choice(passages) + words(rng.randint(0, 12)) + rng.choice(passages)
        at = rng.randrange(len(text))
        texts.append(text if rng.random() < 0.4 else text[:at] + "x" + text[at + 1:])
    texts += texts[-5:] + [texts[5]]
    rows = spark.createDataFrame([(i // 2, t, "a", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, row int")
    got = {r.row: r for r in repeats.remove_repeats(rows, "text", length, window).collect()}
    assert [bytes(got[i].kept) for i in range(len(texts))] == slow_removal(texts, length)
    for row in got.values():
        runs = [tuple(map(int, s.split("-"))) for s in row.spans.split()]
        assert sum(b - a for a, b in runs) == row.n_bytes - len(row.kept)
        assert all(a[1] < b[0] for a, b in zip(runs, runs[1:]))


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), "text").count() == 0
