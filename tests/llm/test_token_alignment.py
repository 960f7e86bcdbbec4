"""Token alignment against a plain walk over both tokenizers' output, on small rows that the test makes up."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest

from paysplit.llm import token_alignment
from paysplit.llm.token_alignment import Aligner, align_tokens

MODELS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "  two  spaces ", "plain words, as they come", "plain words, as they come", "Größe été 漢字 naïve 😀",
         "line\nbreaks\r\nand\ttabs", "already ▁ marked", "<|endoftext|> </s> <unk> <0x41>", "a b c d", "a\x00b",
         "unbelievably antidisestablishmentarianism " * 40, "x" * 5000, "1234567890 3.14159 don't we'll"]


@pytest.fixture(scope="module")
def aligner():
    with open(MODELS[0], "rb") as first, open(MODELS[1], "rb") as second:
        return Aligner(first.read(), second.read())


def _expected(aligner, texts):
    figures, links = [], []
    for text in texts:
        a = aligner.first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = aligner.second.encode(text or "")
        parts = [[aligner.bytes[side][i] for i in ids] for side, ids in enumerate((a, b))]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            figures.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = [list(accumulate(map(len, p))) for p in parts]
        shared = sorted(set(ends[0]) & set(ends[1]))
        cuts = [[0, *(e.index(s) + 1 for s in shared)] for e in ends]
        groups = [(a[i:j], b[k:m]) for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        figures.append((len(a), len(b), len(groups), hashlib.sha256(listed.encode()).hexdigest()))
        links.append([(first[-1], second[-1]) for first, second in groups])
    counts, best = Counter(pair for row in links for pair in row), Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return [(n_a, n_b, n, n, sum(counts[p] == best[p[1]] for p in row), sum(counts[p] for p in row), digest)
            for (n_a, n_b, n, digest), row in zip(figures, links)]


def test_alignment(spark, aligner):
    rows = [(i if i else None, text, 1, "b") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n long, block string").repartition(3)
    found = {tuple(row) for row in align_tokens(documents, *MODELS).collect()}
    assert found == {(row[0], *figures) for row, figures in zip(rows, _expected(aligner, TEXTS))}


def test_long_texts_in_steps(aligner, monkeypatch):
    texts = [t or "" for t in TEXTS]
    whole = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "STEP_CHARS", 20)
    monkeypatch.setattr(token_alignment, "KNOWN_PARTS", 5)
    for before, after in zip(whole, aligner.align(texts)):
        assert list(map(str, before)) == list(map(str, after))


def test_no_documents(spark):
    assert not align_tokens(spark.createDataFrame([], "doc_id long, text string"), *MODELS).count()
