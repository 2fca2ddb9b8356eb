"""Sequences, vector codes and the filter audit against plain Python on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from shelfwise.llm import filter_audit, packing, vector_codes

ODD_TEXTS = [
    None, "", " \n\t ", "one", "Don't  stop,\nit's 12 o'clock!", "<|endoftext|> a<|endoftext|>b <|startoftext|>", "a <| b", "É é ΑΣ 漢字\r\nx",
    "word " * 5000, "x" * 3000, "same text", "same text", "# $ %", "ABC def " * 150,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, random.Random(i).choice(["a", "b", None, ""]), "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "one", "a", "clash"), (None, "same text", "b", "clash"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")


def test_pieces_put_together_are_the_documents(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    packing.write_sequences(docs, f"{scratch}/sequences", path, end_id=1, longest=64)
    got = packing.read_sequences(spark, f"{scratch}/sequences").collect()
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(len(r.tokens) == 4 * r.length and r.length in (1, 2, 4, 8, 16, 32, 64) for r in got)
    want = Counter()
    for r in docs.collect():
        want[r.doc_id, (*library.encode(r.text or "", add_special_tokens=False).ids, 1)] += 1
    pieces = Counter((r.doc_id, r.start, r.tokens) for r in got)
    cut = Counter()
    for (doc, ids), n in want.items():
        start = 0
        while start < len(ids):
            size = min(64, 1 << (len(ids) - start).bit_length() - 1)
            cut[doc, start, np.array(ids[start : start + size], "<u4").tobytes()] += n
            start += size
    assert pieces == cut
    packing.write_sequences(docs.limit(0), f"{scratch}/none", path, end_id=1)
    with pytest.raises(ValueError):
        packing.write_sequences(docs, f"{scratch}/odd", path, end_id=1, longest=100)


@pytest.mark.parametrize("top", [1, 1 << 27, 1 << 30])
def test_products_of_large_numbers_are_exact(top):
    r = np.random.default_rng(top)
    a, b = r.integers(-top, top, (3, 20, 5), endpoint=True), r.integers(-top, top, (3, 7, 5), endpoint=True)
    want = [[[sum(int(p) * int(q) for p, q in zip(x, y)) for y in b[i]] for x in a[i]] for i in range(3)]
    assert vector_codes.exact_products(a, b).tolist() == want


def vector_rows():
    r = random.Random(3)
    rows = [(i, [r.gauss(0, 1) * 10 ** r.choice([0, 0, 4]) for _ in range(6)], r.choice([1, 2, None])) for i in range(200)]
    rows += [(i, list(rows[7][1]), 1) for i in range(200, 260)]  # copies of one vector
    odd = [None, [], [None] * 6, [math.nan] * 6, [1.0] * 5 + [math.inf], [1.0] * 9]
    return rows + [(-i, v, 9) for i, v in enumerate(odd)] + [(None, [0.5] * 6, 2), (5, [0.5] * 6, 2)]


def plain_codes(rows, parts, entries, rounds):
    """Codebooks and (id, label, code, error) of every usable row."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    cut = lambda v, p: tuple(v[p * 6 // parts : (p + 1) * 6 // parts])
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    books = [[cut(v, p) for _, v, _ in rows[:entries]] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e)) for p in range(parts)] for _, v, _ in rows]
        if turn < rounds:
            for p in range(parts):
                near = defaultdict(list)
                for (_, v, _), c in zip(rows, codes):
                    near[c[p]].append(cut(v, p))
                for e, found in near.items():
                    books[p][e] = tuple(sum(x) // len(found) for x in zip(*found))
    return books, [(i, label, bytes(c), sum(far(cut(v, p), books[p][c[p]]) for p in range(parts))) for (i, v, label), c in zip(rows, codes)]


def test_vector_codes_equal_plain_python(spark):
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    # The vector with the smallest id sets the length; that of nine numbers comes before it.
    vectors = vectors.where("vec_id <> -5 OR vec_id IS NULL")
    books, want = plain_codes(rows, 3, 8, 2)
    codebooks = vector_codes.learn_codebooks(vectors, parts=3, entries=8)
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    sums = Counter()
    for _, label, _, error in want:
        sums[label] += error
    got = vector_codes.with_label_error(vector_codes.encode_vectors(vectors, codebooks)).collect()
    assert Counter((r.vec_id, r.label, bytes(r.code), r.error, r.label_error) for r in got) == Counter((*w, sums[w[1]]) for w in want)
    none = vectors.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).count() == 0


def test_registered_vector_query(spark, sf001):
    got = vector_codes.codes_of_embeddings(spark, sf001)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    codebooks = vector_codes.learn_codebooks(spark.read.parquet(f"{sf001}/embeddings.parquet"))
    row = got.orderBy("vec_id").first()
    assert len(row.code) == 32 and row.codebooks_sha256 == hashlib.sha256(",".join(str(x) for part in codebooks for e in part for x in e).encode()).hexdigest()


def failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search(r"[#$%&*|]", text) is not None, copy,
    )) if fails)


def test_audit_equals_running_every_order(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 14, 2)] + [(99, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text] = min(i, first.get(text, i))
    known = {i: (i % 2 == 1, i % 3 == 0) for i in range(0, 14, 2)}
    judged = [(part, failed(text, i is not None and i > first[text]), *known.get(i, (False, False))) for i, text, part in rows]
    want, removed_by = {}, Counter()
    for part in {p for p, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, own in enumerate(order, 1):
                gone = [j for j in left if own in j[1]]
                failing = [j for j in judged if j[0] == part and own in j[1]]
                left = [j for j in left if own not in j[1]]
                removed_by[part, own] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(j[1] == own for j in failing), sum(j[2] for j in gone), sum(j[3] for j in gone)
                )
    failures = dict(zip("ABCDE", ("short", "repetitive", "capitals", "symbols", "copy")))
    got = filter_audit.audit_filters(filter_audit.judge_texts(docs, labels), "part", failures, {"good_lost": "is_good", "toxic_lost": "is_toxic"}).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == {
        k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()
    }
    assert len(got) == len(want)
    assert filter_audit.judge_texts(docs.limit(0), labels.limit(0)).count() == 0


def test_registered_sequences_have_checksums(spark, sf001):
    got = packing.sequences_of_documents(spark, sf001)
    per_doc = got.groupBy("doc_id", "doc_tokens").agg({"length": "sum"}).collect()
    assert all(r["sum(length)"] == r.doc_tokens for r in per_doc) and len(per_doc) == 1000
    empty = got.where("doc_tokens = 1").first()
    assert empty is None or empty.ids_crc32 == zlib.crc32(b"\x01\0\0\0")
