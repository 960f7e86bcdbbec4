"""Collocations against a plain count of all phrases, on small rows that the test makes up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from paysplit.llm.collocations import collocations

SCHEMA = "id long, text string, lang string, n long, phrase string"  # the last two clash with names used inside


def _expected(rows, min_count, max_words, top):
    seen, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                seen[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, counts in seen.items():
        held = {p: a for p, a in counts.items() if a >= min_count and len(p) > 1}
        inside = {q[i:j] for q, b in held.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1)
                  if j - i < len(q) and b == counts[q[i:j]]}
        best = []
        for p, a in held.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "été", "été", "漢字", "a", "b", "x" * 300]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(rng.randint(0, 40)))
        yield text + (" in the city of new york" if i % 3 else ""), rng.choice(["en", "fr", None, "und", ""])


@pytest.mark.parametrize("min_count,max_words,top", [(5, 5, 2000), (12, 3, 7), (1, 2, 50)])
def test_collocations(spark, min_count, max_words, top):
    rows = [*_texts(), (None, "en"), ("", "en"), (" ., ", None), ("again " * 3000, "en"), ("again " * 3000, "en")]
    documents = spark.createDataFrame([(i, t, lang, 1, "p") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations(documents, min_count=min_count, max_words=max_words, top=top)
    assert sorted(map(tuple, found.collect())) == _expected(rows, min_count, max_words, top)


def test_scores_beyond_64_bits(spark):
    from paysplit.llm.collocations import _scored

    a, n = 7 * 10**12 + 1, 9 * 10**13 + 7
    row = _scored(spark.createDataFrame([(a, n, [a, a + 5], [a + 3, a + 4])], "a long, n long, begins array<long>, ends array<long>")).first()
    assert row.best.score == min(1000 * a * n // (a * (a + 3)), 1000 * a * n // ((a + 5) * (a + 4)))


def test_no_documents(spark):
    found = collocations(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and not found.count()


def test_relations_are_read_in_slices(monkeypatch):
    import numpy as np

    from paysplit.llm import collocations as module

    class Known:
        def has(self, ids):
            return ids != 0

    ids = np.array([1, 2, 3, 0, 4, 5, 0, 0, 6, 7, 8, 9, 0], dtype=np.uint64)
    whole = [(at, int(ids[at]), int(ids[at + 1])) for at in range(len(ids) - 1) if ids[at] and ids[at + 1]]
    for size in (1, 2, 3, 5, 50):
        monkeypatch.setattr(module, "SLICE_POSITIONS", size)
        assert [tuple(map(int, row)) for part in module._adjacent(ids, Known()) for row in zip(*part)] == whole


def test_relation_holds_only_neighbouring_phrases():
    import numpy as np

    from paysplit.llm import collocations as module

    documents = [[1, 2, 0, 3, 0], [0], [4, 0, 0, 5, 0], [0, 0, 6, 7, 8, 0, 0, 9, 9, 0], [0, 1, 0]]
    first = np.cumsum([0] + [len(d) for d in documents])
    rows = module._rows(first, np.concatenate(documents).astype(np.uint64))
    assert rows.column(0).to_pylist() == [[1, 2, 0], [6, 7, 8, 0, 9, 9, 0]]
    assert module._rows(np.array([0, 1]), np.zeros(1, dtype=np.uint64)).num_rows == 0


def test_counting_task_holds_little(spark):
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from paysplit.llm import collocations as module

    class Known:
        def has(self, ids):
            return ids != 0

    class Relation:  # runs the counting function here, where its memory can be measured
        def mapInArrow(self, function, schema):
            self.function = function
            return self

        def groupBy(self, *columns):
            return self

        agg = groupBy

    words = np.random.default_rng(3).integers(1, 3000, (60, 50_000))
    words[:, -1] = 0
    expected = Counter()
    for row in words:
        expected.update((row[:-2] * 3000 + row[1:-1]).tolist())
    batches = [pa.RecordBatch.from_arrays([pa.array(list(part))], names=["phrases"]) for part in np.split(words, 6)]
    count, found = module._count_longer(Relation(), Known()).function, Counter()
    tracemalloc.start()
    try:
        peak = 0
        for batch in count(iter(batches)):
            peak = max(peak, tracemalloc.get_traced_memory()[1])
            left, right, n = (column.to_numpy() for column in batch.columns)
            tracemalloc.stop()  # what the test itself holds doesn't count
            for key, times in zip((left * 3000 + right).tolist(), n.tolist()):
                found[key] += times
            tracemalloc.start()
    finally:
        tracemalloc.stop()
    assert found == expected
    assert peak < 100e6
