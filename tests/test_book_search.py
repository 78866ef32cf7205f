import math
import re
from collections import Counter

import pytest

from tidewater.plans import book_search


def slow_search(books, queries, n):
    """books: (id, title, short, long)."""
    counts = {}
    for book, *texts in books:
        joined = " ".join(t for t in texts if t is not None)
        counts[book] = Counter(w.lower() for w in re.findall(r"[^\W_]+", joined))
    mean = sum(c.total() for c in counts.values()) / len(counts)
    found = []
    for query in {q for q in queries if q is not None}:
        scores = Counter()
        for word in {w.lower() for w in re.findall(r"[^\W_]+", query)}:
            holding = [b for b in counts if counts[b][word]]
            for b in holding:
                often = counts[b][word]
                scores[b] += (math.log(1 + (len(counts) - len(holding) + 0.5) / (len(holding) + 0.5)) * 2.2 * often
                              / (often + 1.2 * (0.25 + 0.75 * counts[b].total() / mean)))
        best = sorted((-round(score, 6), b) for b, score in scores.items())[:n]
        found += [(query, rank, b, -score) for rank, (score, b) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("queries", [None, ["", "no such word here", "a the de", "2", "MO mo Mo", None]])
def test_equals_scoring_every_book(spark, odd_dir, queries, tmp_path):
    found = book_search.search_job(spark, odd_dir, queries, 7, str(tmp_path))
    books = sorted((r.id, r.title, r.short_description, r.long_description)
                   for r in spark.read.parquet(f"{tmp_path}/catalogue/books").collect())
    asked = [b[1] for b in books[:10]] if queries is None else queries
    titles = {b[0]: b[1] for b in books}
    got = sorted(found.collect())
    expected = slow_search(books, asked, 7)
    assert [(r.query, r["rank"], r.id) for r in got] == [e[:3] for e in expected]
    assert all(abs(r.score - e[3]) < 2e-6 and r.title == titles[r.id] for r, e in zip(got, expected))
    assert got or queries
