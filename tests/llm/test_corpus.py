"""Corpus operators on small made-up texts, against brute force, libraries and round trips."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import near_duplicates as near_duplicate_search
from shelfwise.llm import ngram_scores
from shelfwise.llm.decontamination import benchmark_matches
from shelfwise.llm.language_id import identify_languages, learn_languages
from shelfwise.llm.licenses import NOTICES, find_licenses
from shelfwise.llm.near_duplicates import CROWD, TREES, VALUES, _agreeing, _link, _search, _sign, near_duplicates
from shelfwise.llm.ngram_scores import score_documents
from shelfwise.llm.quality import judge_quality, learn_quality
from shelfwise.llm.sentence_pieces import PieceModel, decode, encode
from shelfwise.llm.token_counts import commit_changes, token_totals
from shelfwise.llm.token_files import EliasFano, read_token_files, write_token_files
from shelfwise.llm.url_filters import judge_urls
from shelfwise.llm.words import WHITE_SPACE, WordHasher
from shelfwise.operators.graph import connected_components

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe".split()


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Null, blank, one-word and very long texts, copies, near copies, and unusual characters."""
    base = prose(1, 80)
    edited = [" ".join(base[:i] + ["edit"] + base[i + 1 :]) for i in range(3, 60, 9)]
    return [
        None, "", " \n\t", "word", "word", "MIT License", "  a  b\n c ", "\0é漢🤗 ▁x", "12 34!",
        " ".join(base), " ".join(base).upper(), *edited, " ".join(prose(2, 30_000)), "x" * 2000,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_word_hashes_tell_words_apart(texts):
    hashes, offsets = WordHasher(WHITE_SPACE)(pa.array(texts, pa.string()))
    words = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] for t in texts]
    assert np.diff(offsets).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = []
    for t in texts:
        w = re.findall(r"\S+", (t or "").lower())
        sets.append({tuple(w[i : i + 2]) for i in range(max(len(w) - 1, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = by_id(near_duplicates(docs, words=2))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    assert near_duplicates(none).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(prose(i, 40)) for i in range(20, 24))
    rows = [(5, a), (5, a), (None, b), (None, b), (7, a), (7, c), (3, d), (9, d), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, corpus_pipeline.one_of_each(spark, docs, "").collect()))
    assert got == Counter([(5, a), (None, b), (7, c), (3, d), (8, None), (8, None)])


def test_one_near_copy_of_a_group_stays_after_a_single_search(spark, monkeypatch):
    """Texts made up for the test: edits of one original. No intermediate table is made again for further pairs."""
    stored, store = [], near_duplicate_search.keep
    monkeypatch.setattr(near_duplicate_search, "keep", lambda df, name: (stored.append(name), store(df, name))[1])
    base = prose(30, 60)
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(40)] + [(99, " ".join(prose(31, 60)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 99}
    assert len(stored) == len(set(stored))


@pytest.mark.parametrize("lone", [1, 250])
def test_a_document_meets_others_through_its_own_group(spark, lone):
    """One document is like a single member of a large group that lies far off in every order."""
    r = np.random.default_rng(lone)
    signatures = r.integers(0, 1 << 16, (500, VALUES), np.uint16)
    signatures[:, :3] = 7  # one crowded region, over several tasks
    signatures[:, 3] = np.arange(500) % 250
    alike = [v for v in range(4, VALUES) if v % 4]  # no other order starts with three of these
    signatures[499, alike] = signatures[lone, alike]
    rows = [(i, s.tobytes(), int(i == 499)) for i, s in enumerate(signatures)]
    classes = spark.createDataFrame(rows, "rep long, signature binary, group long")
    assert (lone, 499) in {(p.a, p.b) for p in _search(classes.where("rep % 250 <> 249 OR rep = 499"), 80, most=4).collect()}


def test_links_follow_the_documents_of_a_group(spark):
    """Many near copies of one signature: each joins its family once in a tree, however many others are like it."""
    r = np.random.default_rng(3)
    signatures = np.tile(r.integers(0, 1 << 16, VALUES, np.uint16), (600, 1))
    signatures[np.arange(600), r.integers(0, VALUES, 600)] = np.arange(600)
    classes = spark.createDataFrame([(i, s.tobytes(), i) for i, s in enumerate(signatures)], "rep long, signature binary, group long")
    links = [(r.a, r.b) for r in _search(classes, 80, most=1000).collect()]
    families = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b", shares=1).collect()
    assert len(links) < TREES * 600 and sorted(map(tuple, families)) == [(i, 0) for i in range(600)]


@pytest.mark.parametrize("head", [0, 4])
def test_similar_signatures_meet_in_a_crowded_region(head):
    r, count = np.random.default_rng(8), CROWD + 500
    signatures = r.integers(0, 1 << 16, (count, VALUES), np.uint16)
    signatures[:, head : head + 3] = 7
    signatures[count - 1, 14:] = signatures[5, 14:]
    signatures[100:400] = signatures[100]
    table = pa.table({"signature": [s.tobytes() for s in signatures]})
    found = {(int(a), int(b)) for x, y in _agreeing(35)(table, np.array([0, count])) for a, b in zip(x, y)}
    assert found == {(5, count - 1)} | {(100, i) for i in range(101, 400)}


@pytest.mark.parametrize("most", [1 << 20, 1000])
def test_edited_copies_match_all_pairs(spark, most):
    """Texts made up for the test: edits of one original, near the limit of similarity, in one part and in several."""
    r, base = random.Random(5), prose(6, 60)
    texts = [" ".join(w if r.random() > share else f"edit{r.random()}" for w in base) for share in (0.03, 0.06, 0.09) for _ in range(40)]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    source = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = source.mapInArrow(_sign(2), "rep long, n_shingles long, set_key binary, signature binary")
    got = {r.node: r.component for r in _link(source, classes, 2, 80, most).collect()}
    assert len(set(group)) > 10 and [got.get(i, i) for i in range(len(texts))] == group


def test_benchmark_passages_are_found_word_for_word(spark, none):
    item = prose(5, 25)
    text = ["before", *item[2:15], "break", *item[14:], "Tiny", "item"]
    docs = spark.createDataFrame([(1, ", ".join(text).upper()), (2, " ".join(item[:9])), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "tiny item"), (9, None), (10, "")], "item_id int, text string")
    got = by_id(benchmark_matches(docs, items, ["doc_id"]))
    assert [tuple(m) for m in got[1].matches] == [("7", 2, 1, 13), ("7", 14, 15, 11), ("8", 0, 26, 2)]
    assert [(got[i].n_words, got[i].n_hit) for i in (1, 2, 3)] == [(28, 26), (9, 0), (0, 0)]
    assert benchmark_matches(none, items, ["doc_id"]).count() == 0
    assert sum(r.n_hit for r in benchmark_matches(docs, items.limit(0), ["doc_id"]).collect()) == 0


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(decode(encode(docs, ["doc_id", "id"], model), ["doc_id"], model))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert (got[i].ids, got[i].decoded) == (want, library.decode(want))


@pytest.mark.parametrize("alphabet", [["a"], ["=", "=-"], list("ab"), list("etaoinshr"), ["the", "in", "ing", "er", "e", "00", "1", "é", "漢"]])
def test_unbroken_runs_equal_the_library(alphabet):
    """Made-up runs without a blank, in which the same pair stands many times and may overlap."""
    model, r = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), random.Random(8)
    words = ["".join(r.choices(alphabet, k=k)) for k in [*range(1, 60), 400, 401, 5000]]
    sizes, ids = model.encode_words(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [model.library.encode(w) for w in words]


def test_token_files_give_back_every_document(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    got, start, library = by_id(read_token_files(spark, f"{scratch}/tokens")), 0, Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].tokens, "<u4").tolist()) == (start, want)
        start += len(want)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], sorted(random.Random(4).choices(range(100_000), k=500))])
def test_elias_fano_selects(values):
    coded = EliasFano.of(np.array(values, np.int64))
    assert values == [coded.select(i) for i in range(len(values))]


def test_licenses(docs, spark, none):
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0; see the Apache  LICENSE and the mit license"
    got = find_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert sorted((r.label, r.exact, r.first_word, r.last_word, r.score) for r in got) == [
        ("apache", True, 14, 15, 1.0), ("cc-by-nc", False, 5, 11, 1.0),
        ("mit", True, 3, 4, 1.0), ("mit", True, 18, 19, 1.0),
    ]
    assert find_licenses(none).count() == 0


def test_licence_notices_must_stand_in_order(spark):
    """Made-up texts around the words of notices."""
    notice = dict(NOTICES)
    bsd, gpl, lgpl = (notice[label].split() for label in ("bsd", "gpl", "lgpl"))
    shuffled = random.Random(1).sample(bsd, len(bsd))
    cases = {
        "4 0 x by 4 x cc by x under cc x licensed under": [],
        " ".join(bsd): [("bsd", 0, 20)],
        " ".join(["so", *bsd[:8], "kindly", *bsd[8:15], "all", "of", *bsd[15:]]): [("bsd", 1, 24)],
        " ".join([*bsd[:9], *bsd[10:]]): [("bsd", 0, 19)],
        " ".join([*bsd[10:], *bsd[:10]]): [], " ".join(shuffled): [],
        " ".join(bsd + bsd): [("bsd", 0, 20), ("bsd", 21, 41)],
        " ".join(gpl): [("gpl", 0, 23)], " ".join(lgpl): [("lgpl", 0, 24)],
        "licensed under cc by 4 0 licensed under cc by nc 4 0": [("cc-by", 0, 5), ("cc-by-nc", 6, 12)],
        " ".join(random.Random(2).choices([*gpl, *bsd], k=50_000)): [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {i: [] for i in range(len(cases))}
    for r in find_licenses(docs, phrases=[]).orderBy("doc_id", "first_word").collect():
        got[r.doc_id].append((r.label, r.first_word, r.last_word))
    assert list(got.values()) == list(cases.values())


def test_quality_measures_and_verdict(spark, none):
    usual = [random.Random(i).choices(prose(3, 8), k=60) for i in range(60)]
    good, noisy = [" ".join(t) for t in usual[:40]], [" ".join(w + "##" for w in t) for t in usual[40:]]
    loop = " ".join(prose(9, 10) * 6) + "\nline one\n\nline one"
    docs = spark.createDataFrame(list(enumerate([*good, *noisy, loop, None])), "doc_id long, text string")
    ratios = learn_quality(docs, docs.where("doc_id < 30").select("doc_id"))
    got = by_id(judge_quality(docs, ratios))
    assert [i for i, r in got.items() if r.kept] == list(range(40))
    assert (got[60].n_words, got[60].n_repeat_words, got[60].n_dup_lines, got[60].base_failed) == (64, 60, 1, True)
    assert (got[40].n_symbols, got[61].n_words, got[61].word_chars) == (120, 0, 0)
    assert judge_quality(none, learn_quality(none, none)).count() == 0


def test_languages_are_told_apart(spark, data_root, none):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    got = identify_languages(docs.where("doc_id % 2 = 1"), ["lang"], model)
    assert got.where("lang = lang_pred").count() >= 0.98 * got.where("lang IS NOT NULL").count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, ["doc_id"], model).collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(3), [], learn_languages(docs.limit(0))).where("lang_pred = 'und'").count() == 3


def check_scores(spark, texts, order):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(score_documents(docs, order=order))
    words = [(t or "").split() for t in texts]

    def runs(t):
        return Counter(tuple(t[i : i + k]) for k in range(1, order + 1) for i in range(len(t) - k + 1))

    n, total = Counter(), sum(map(len, words))
    for t in words:
        n.update(runs(t))
    for i, t in enumerate(words):
        own, want = runs(t), 0.0
        for end in range(1, len(t) + 1):
            run, share = tuple(t[max(0, end - order) : end]), 1.0
            while len(run) > 1 and n[run] == own[run]:
                run, share = run[1:], 0.4 * share
            want += math.log(share * ((n[run] - own[run]) / n[run[:-1]] if len(run) > 1 else n[run] / total))
        assert got[i].n_words == len(t) and math.isclose(got[i].log_score, want, rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_equal_the_formula(spark, none, order):
    check_scores(spark, [" ".join(random.Random(i).choices("a b c d e".split(), k=i)) for i in range(12)] + [None], order)
    assert score_documents(none, order=order).count() == 0


def test_scores_tell_many_rare_words_apart(spark):
    """Each word is a tiny share of the corpus, and some stand in one text only."""
    r = random.Random(6)
    check_scores(spark, [" ".join(f"w{r.randrange(90_000)}" for _ in range(4000)) for _ in range(50)] + ["seen nowhere else"], 2)


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "b.net", "/x"), ("block", "b.net", "/x")]
    cases = {
        "http://a.NET/q?x": "net/", "http://www.example.net/en/1": "example.net/en/", "http://example.net/en": "net/",
        "http://b.net/xyz/1": "b.net/x", "http://net.com/": None, "http://a.net": None, "a.net/en/": None, None: None,
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(pages, ["url"], rules).collect()}
    verdicts = {"net/": "block", "example.net/en/": "allow", "b.net/x": "block", None: "allow"}
    assert got == {u: (rule, verdicts[rule]) for u, rule in cases.items()}


def test_token_totals_follow_changes_once(spark, scratch):
    schema = "source string, lang string, tokenizer string, kind string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("a", "en", "t", "insert", 5, None), ("a", "en", "t", "insert", 7, None), (None, None, "t", "insert", 1, None)], schema)
    later = spark.createDataFrame([("a", "en", "t", "revise", 9, 7), ("a", "en", "t", "delete", 5, None), (None, None, "t", "delete", 1, None)], schema)
    for changes, batch in ((first, "1"), (later, "2"), (later, "2")):
        commit_changes(changes, f"{scratch}/totals", batch)
    assert [tuple(r) for r in token_totals(spark, f"{scratch}/totals").collect()] == [("a", "en", "t", 1, 9)]
    commit_changes(later.limit(0), f"{scratch}/totals", "2")  # the batch turned out to be empty
    assert {tuple(r) for r in token_totals(spark, f"{scratch}/totals").collect()} == {("a", "en", "t", 2, 12), (None, None, "t", 1, 1)}


def test_scores_store_no_row_larger_than_a_document(spark, monkeypatch):
    stored, keep = {}, ngram_scores.keep
    monkeypatch.setattr(ngram_scores, "keep", lambda df, name: stored.setdefault(name, keep(df, name)))
    texts = [" ".join(prose(i, 20)) for i in range(50)]
    assert score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 50
    assert sorted(r.text for r in stored["chunks"].collect()) == sorted(texts)


def test_runs_of_words_travel_packed():
    """Made-up text of many rare words: a run takes less room than its hash."""
    r = random.Random(7)
    text = " ".join(f"w{r.randrange(90_000)}" for _ in range(100_000))
    docs = pa.RecordBatch.from_pydict({"chunk": [0], "id": [0], "text": [text]})
    rows = ngram_scores._count(3, 4)(pa.Table.from_batches(ngram_scores._wrap([docs])))
    assert sum(rows["size"].to_pylist()) > 200_000
    assert rows["runs"].nbytes + rows["n"].nbytes < 6 * sum(rows["size"].to_pylist())


def test_words_are_hashed_in_small_blocks():
    """Made-up text of 8 MB: the work beside the result takes little memory."""
    texts = pa.array(["word" * 25 + " "] * 80_000)
    tracemalloc.start()
    assert len(WordHasher(WHITE_SPACE)(texts)[0]) == 80_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20
