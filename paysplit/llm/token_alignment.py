"""How two tokenizers cut the same texts, and which of their tokens go together.

The bytes where tokens of both end cut a text into groups; the last tokens of a group are linked.  Most
groups hold one token each with the same bytes.  These follow a fixed map from the first vocabulary to the
second and are counted in one vector as long as the vocabulary; only the other links are counted as pairs.

Neither tokenizer joins anything across a single space between two other characters, so texts are cut there
and each distinct part is aligned once for as long as a worker remembers it.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.session import materialize

# Documents share a list of pairs in blocks of about this many characters; tasks align that many in several steps.
BLOCK_CHARS = 1 << 22
STEP_CHARS = 1 << 20
# A Python worker remembers this many distinct parts, also from one task to the next.
KNOWN_PARTS = 300_000
PART_END = re.compile(r"(?<=\S) (?=\S)")


def _first_vocabulary(tokenizer) -> list[bytes]:
    """Bytes of each token of a byte-level vocabulary.

    Printable bytes stand for themselves there, the others for the characters from U+0100 on, in order.
    """
    printable = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    rest = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    out = [b""] * tokenizer.get_vocab_size(with_added_tokens=False)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        out[number] = bytes(value[c] for c in token)
    return out


def _second_vocabulary(pieces) -> list[bytes]:
    """Bytes of each piece; control pieces, which no text yields, have none."""
    def content(i: int) -> bytes:
        if pieces.IsControl(i) or pieces.IsUnknown(i):
            return b""
        piece = pieces.IdToPiece(i)
        return bytes([int(piece[1:-1], 16)]) if pieces.IsByte(i) else piece.replace("▁", " ").encode()

    return [content(i) for i in range(pieces.GetPieceSize())]


class Aligner:
    """Both tokenizers, and the alignment of the parts seen so far."""

    def __init__(self, first_model: bytes, second_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_buffer(first_model)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second_model)
        self.bytes = _first_vocabulary(self.first), _second_vocabulary(self.second)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.bytes]
        same = {}
        for number, token in reversed(list(enumerate(self.bytes[1]))):
            if token and not (self.second.IsByte(number) and token in same):
                same[token] = number
        #: Token of the second vocabulary with the same bytes, or -1.
        self.twin = np.array([same.get(token, -1) for token in self.bytes[0]])
        self.labels = [np.array([f"{i}{end}" for i in range(len(tokens))], dtype=object)
                       for tokens, ends in zip(self.bytes, (",|", ",;")) for end in ends]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.listed: list[str] = []
        self.figures = np.zeros((0, 4), dtype=np.int64)  # tokens of both, groups, 1 if the bytes agree
        self.links = np.zeros(0, dtype=np.int64)
        self.first_link = np.zeros(1, dtype=np.int64)

    def learn(self, parts: list[str]) -> None:
        """Aligns parts; those whose bytes a tokenizer changes have no tokens."""
        found = []
        for part, b in zip(parts, self.second.encode(parts, num_threads=1)):
            a = self.first.encode(" " + part, add_special_tokens=False).ids
            text = b" " + part.encode()
            agree = b"".join([self.bytes[0][i] for i in a]) == text == b"".join([self.bytes[1][i] for i in b])
            found.append((a, b, 1) if agree else ([], [], 0))
        a, b = (np.fromiter(chain.from_iterable(f[side] for f in found), dtype=np.int64) for side in range(2))
        n_a, n_b = (np.array([len(f[side]) for f in found], dtype=np.int64) for side in range(2))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        last_a, last_b = np.searchsorted(end_a, shared), np.searchsorted(end_b, shared)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        pair_a, pair_b = a[last_a], b[last_b]
        plain = (size_a == 1) & (size_b == 1) & (self.twin[pair_a] == pair_b)
        links = np.where(plain, pair_a, -1 - (pair_a << 32 | pair_b))
        n_groups = np.diff(np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)])))

        # Tokens in listing order: those of the first tokenizer before those of the second in each group.
        order = np.empty(len(a) + len(b), dtype=object)
        is_last = np.zeros(len(a), dtype=bool)
        is_last[last_a] = True
        order[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = np.where(is_last, self.labels[1][a], self.labels[0][a])
        is_last = np.zeros(len(b), dtype=bool)
        is_last[last_b] = True
        order[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = np.where(is_last, self.labels[3][b], self.labels[2][b])
        listed, ends = order.tolist(), np.cumsum(n_a + n_b).tolist()

        for number, part in enumerate(parts, len(self.listed)):
            self.known[part] = number
        self.listed += ["".join(listed[s:e]) for s, e in zip([0, *ends], ends)]
        figures = np.column_stack([n_a, n_b, n_groups, [f[2] for f in found]]).astype(np.int64)
        self.figures = np.concatenate([self.figures, figures])
        self.first_link = np.concatenate([self.first_link, self.first_link[-1] + np.cumsum(n_groups)])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Figures of each text (tokens of both, groups), the links of all of them, and digests of their groups.

        A link is the first tokenizer's id where the fixed map gives the other, else -1 minus both ids in one number.
        """
        figures, agree = np.zeros((len(texts), 3), dtype=np.int64), np.array([len(t) > 0 for t in texts], dtype=bool)
        links, digests, ends = [], [hashlib.sha256() for _ in texts], [""] * len(texts)
        for step in _steps(texts):
            new = list(dict.fromkeys(p for _, parts in step for p in parts if p not in self.known))
            if len(self.known) + len(new) > KNOWN_PARTS:
                self.forget()
                new = list(dict.fromkeys(p for _, parts in step for p in parts))
            if new:
                self.learn(new)
            numbers = [self.known[p] for _, parts in step for p in parts]
            listed, at = [self.listed[i] for i in numbers], 0
            for text, parts in step:
                groups = ends[text] + "".join(listed[at:at + len(parts)])
                at += len(parts)
                digests[text].update(groups[:-1].encode())  # the last separator only counts if more follows
                ends[text] = groups[-1:]
            numbers, owner = np.array(numbers), np.repeat([text for text, _ in step], [len(parts) for _, parts in step])
            found = self.figures[numbers]
            np.add.at(figures, owner, found[:, :3])
            agree[owner[found[:, 3] == 0]] = False
            n = found[:, 2]
            links.append(self.links[np.repeat(self.first_link[numbers] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        every = np.concatenate([np.zeros(0, dtype=np.int64), *links])[np.repeat(agree, figures[:, 2])]
        figures[~agree] = 0
        return figures, every, [d.hexdigest() if ok else "" for d, ok in zip(digests, agree)]


@lru_cache(maxsize=1)
def _worker_aligner(models: tuple[bytes, bytes]) -> Aligner:
    return Aligner(*models)


def _steps(texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
    """The parts of the texts, as (number of the text, parts), in steps of about ``STEP_CHARS`` characters."""
    step, size = [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = PART_END.search(text, at + STEP_CHARS) if len(text) - at > STEP_CHARS else None
            end = cut.start() if cut else len(text)
            step.append((number, PART_END.split(text[at:end])))
            size += end - at
            at = cut.end() if cut else len(text)
            if size >= STEP_CHARS:
                yield step
                step, size = [], 0
    if step:
        yield step


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of a batch in blocks of about ``BLOCK_CHARS`` characters."""
    ids, texts, first, size = batch.column(0), [], 0, 0
    for row, text in enumerate(batch.column(1), 1):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS or row == batch.num_rows:
            yield ids.slice(first, row - first), texts
            texts, first, size = [], row, 0


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)),
                                    pa.array(values.astype(np.int32)))


def _sums(lists: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """Sum of the values that each row's list of numbers points to."""
    lists = lists.combine_chunks()
    first = lists.offsets.to_numpy()
    total = np.concatenate([[0], np.cumsum(values[lists.flatten().to_numpy()], dtype=np.int64)])
    return np.diff(total[first - first[0]])


_PAIR = pa.struct([("first", pa.int32()), ("second", pa.int32()), ("n", pa.int64())])
_ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, plain array<int>, "
            "other array<int>, pairs array<struct<first:int,second:int,n:long>>, counts array<long>")


def align_tokens(documents: DataFrame, first_model: str, second_model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Groups of tokens that two tokenizers form on every text, and how common the linked tokens are.

    ``first_model`` is the path of a byte-level BPE model (JSON of the tokenizers library) and ``second_model`` that
    of a SentencePiece model with byte fallback; the calling process reads both.  Texts are encoded after a space
    and without special tokens.

    Returns doc_id, n_a and n_b (tokens of either), n_groups, n_links, n_best (links whose pair is the most frequent
    one of its second token in the whole corpus), count_sum (the corpus-wide counts of the links' pairs, added up)
    and groups_sha256 (digest of ``a1,a2|b1;a3|b2``, the ids of each group).  A null or empty text, and one whose
    bytes a tokenizer changes, has no tokens: zeros and an empty digest.  One row for each input row.
    """
    spark = documents.sparkSession
    models = spark.sparkContext.broadcast((Path(first_model).read_bytes(), Path(second_model).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(models.value)
        counts = np.zeros(len(aligner.twin), dtype=np.int64)
        for batch in batches:
            for ids, texts in _blocks(batch):
                figures, links, digests = aligner.align(texts)
                owner, plain = np.repeat(np.arange(len(texts)), figures[:, 2]), links >= 0
                counts += np.bincount(links[plain], minlength=len(counts))
                pairs, number, n = np.unique(-1 - links[~plain], return_inverse=True, return_counts=True)
                listed = [{"first": p >> 32, "second": p & 0xFFFFFFFF, "n": c} for p, c in zip(pairs.tolist(), n.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([secrets.randbits(63)] * len(texts)), "doc_id": ids,
                    **{name: pa.array(figures[:, i]) for i, name in enumerate(("n_a", "n_b", "n_groups"))},
                    "groups_sha256": pa.array(digests), "plain": _lists(links[plain], owner[plain], len(texts)),
                    "other": _lists(number, owner[~plain], len(texts)),
                    "pairs": pa.array([listed] + [None] * (len(texts) - 1), pa.list_(_PAIR)),
                    "counts": pa.nulls(len(texts), pa.list_(pa.int64()))})
        # The task's counts of plain links follow in a row without a block.
        last = {name: pa.nulls(1, pa.int64()) for name in ("block", "doc_id", "n_a", "n_b", "n_groups")}
        yield pa.RecordBatch.from_pydict(last | {
            "groups_sha256": pa.nulls(1, pa.string()), "plain": pa.nulls(1, pa.list_(pa.int32())),
            "other": pa.nulls(1, pa.list_(pa.int32())), "pairs": pa.nulls(1, pa.list_(_PAIR)), "counts": pa.array([counts])})

    aligned = materialize(spark, documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(align, _ALIGNED))
    pairs = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("number", "pair")).select("block", "number", "pair.*")
    totals = materialize(spark, pairs.groupBy("first", "second").agg(F.sum("n").alias("total")))

    # Vectors with one entry for each token of a vocabulary.
    aligner = Aligner(*models.value)
    twin, plain, best = aligner.twin, np.zeros(len(aligner.twin), dtype=np.int64), np.zeros(len(aligner.bytes[1]), dtype=np.int64)
    for row in (aligned.where("block is null").select(F.posexplode("counts").alias("first", "n"))
                .groupBy("first").agg(F.sum("n").alias("n")).where("n > 0").toArrow().to_pylist()):
        plain[row["first"]] = row["n"]
    for row in totals.groupBy("second").agg(F.max("total").alias("n")).toArrow().to_pylist():
        best[row["second"]] = row["n"]
    np.maximum.at(best, twin[plain > 0], plain[plain > 0])
    vectors = spark.sparkContext.broadcast((plain, plain == best[twin], best))

    def rate(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        plain, plain_best, best = vectors.value
        number, total = pairs["number"].to_numpy(), np.zeros(len(pairs), dtype=np.int64)
        other_best = np.zeros(len(pairs), dtype=bool)
        total[number] = pairs["total"].to_numpy()
        other_best[number] = pairs["total"].to_numpy() == best[pairs["second"].to_numpy()]
        return pa.table({
            **{name: rows[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}, "n_links": rows["n_groups"],
            "n_best": _sums(rows["plain"], plain_best) + _sums(rows["other"], other_best),
            "count_sum": _sums(rows["plain"], plain) + _sums(rows["other"], total), "groups_sha256": rows["groups_sha256"]})

    return (aligned.where("block is not null").drop("pairs", "counts").groupBy("block")
            .cogroup(pairs.join(totals, ["first", "second"])
                     .select(F.col("block").alias("of"), "number", "second", "total").groupBy("of"))
            .applyInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                "count_sum long, groups_sha256 string"))
