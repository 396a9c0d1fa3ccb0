"""Line quality, phrase mining and ranked search against plain Python, over small made-up tables with odd rows."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from audiencelake.llm import line_quality, phrases, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "river Ünder stone çafé moon WALKS quick brown fox and the of".split()
# Made up for the tests: missing, empty, very long and odd texts.
ODD = [None, "", " \n\t ", "...", "🙂 🙂 🙂 🙂 🙂", "a\x0bb\x0cc d\x00e", "The the THE the", "x" * 5000, "word " * 20_000]


def made_up_texts(seed, n=120):
    rng = random.Random(seed)
    ends = [" ", " ", " ", "\t ", ", ", ".\n"]
    return ["".join(w + rng.choice(ends) for w in rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(n)]


def plain_phrases(rows, support, top):
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = {p[i:i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * counts[p[i:i + m]]}
        rated = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        words = sum(a for p, a in counts.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, words, -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:top])]
    return sorted(out)


@pytest.mark.parametrize("part", [300, 2_000_000])
def test_phrases_equal_a_plain_count(spark, part):
    """Small parts are mined with a support of one, large ones with a support lowered to their share."""
    texts = made_up_texts(1) + ODD
    rows = [(t, (None, "en", "de", "und")[i % 4], "clash") for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "text string, lang string, phrase string").repartition(4)
    got = sorted(map(tuple, phrases.collocations(df, support=12, top=25, part=part).collect()))
    assert got == plain_phrases([r[:2] for r in rows], 12, 25)
    assert {r[0] for r in got} == {"en", "de", "und"}


def test_phrases_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def plain_search(docs, items, n):
    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(d, Counter(cut(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    held = Counter(w for _, c in counts for w in c)
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(cut(text)) if c[w])
            if score and d is not None:
                scores.append((-score, d))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:n])]
    return sorted(out)


@pytest.mark.parametrize("index_terms", [3, 500_000])
def test_search_equals_a_plain_ranking(spark, monkeypatch, index_terms):
    """With small blocks of items and few scores at a time, too; repeated texts tie and go by id."""
    monkeypatch.setattr(search, "CELLS", 40)
    texts = made_up_texts(2, 60) + ODD
    docs = [(i, t, "clash") for i, t in enumerate(texts + texts[:20])] + [(None, "river stone", "")]
    items = [(i, t) for i, t in enumerate(["quick river", "The stone, the MOON", None, "", "nowhere", "ünder Ünder çafé", "word x"])]
    got = search.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(5), spark.createDataFrame(items, "item_id int, text string"), 7, index_terms=index_terms)
    assert sorted(map(tuple, got.collect())) == plain_search([d[:2] for d in docs], items, 7)


def test_search_with_text_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 2)
    docs = spark.createDataFrame([("b", "x y"), ("a", "x y"), ("c", "x z z")], "doc_id string, text string").coalesce(1)
    got = search.ranked_search(docs, spark.createDataFrame([("i", "x y")], "item_id string, text string"), 2)
    assert [r["doc_id"] for r in got.orderBy("rank").collect()] == ["a", "b"]


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    lines, steps = np.array([1, 4, 2, 4]), np.array([-0.7, 1.1])
    gain = rng.normal(size=lines.sum())
    good, pairs = line_quality._marginals(gain, steps, lines)
    for first, n in zip(np.cumsum(lines) - lines, lines, strict=True):
        weight = {y: math.exp(sum(y[k] * (gain[first + k] + (steps[y[k - 1]] if k else 0)) for k in range(n))) for y in itertools.product((0, 1), repeat=int(n))}
        total = sum(weight.values())
        for k in range(n):
            assert good[first + k] == pytest.approx(sum(w for y, w in weight.items() if y[k]) / total)
            if k:
                assert pairs[first + k, 0, 1] == pytest.approx(sum(w for y, w in weight.items() if y[k - 1:k + 1] == (0, 1)) / total)


def test_line_measures_equal_a_plain_count():
    texts = [t or "" for t in ODD] + made_up_texts(4, 20) + ["ABC def! 12\n\n#$ x\nsame same one same."]
    measures, lines = line_quality.line_measures(texts)
    split = [line for t in texts for line in t.split("\n")]
    assert lines.tolist() == [t.count("\n") + 1 for t in texts] and len(measures) == len(split)
    for row, line in zip(measures, split, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", line)
        assert row[0] == len(line) and row[1] == len(words)
        letters = [c for c in line if c.isalpha()]
        assert row[3] == pytest.approx(sum(c.isupper() for c in letters) / max(len(letters), 1))
        assert row[7] == pytest.approx(len({w.translate(LOWER) for w in words}) / max(len(words), 1))


def test_line_quality_on_texts_held_out(spark):
    """Lines of symbols are bad; a bad text may hold good lines too."""
    rng = random.Random(5)

    def text(good):
        clean = [" ".join(rng.choices(WORDS, k=rng.randint(5, 15))) + "." for _ in range(rng.randint(1, 6))]
        return "\n".join(clean if good else clean[:1] + ["# ".join(rng.choices(WORDS, k=30)) for _ in range(3)])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, text string, label int")
    unusable = spark.createDataFrame([(None, 1), ("x", None), ("y", 7)], "text string, label int")
    chain = line_quality.train(df.where("id < 200").select("text", "label").unionByName(unusable))
    odd = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(ODD)], df.schema)
    found = line_quality.score_texts(df.where("id >= 200").unionByName(odd).withColumn("score", df["id"]), chain).collect()
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == 200 + len(ODD)
    assert sum((r["score"] >= 0.5) == (r["label"] == 1) for r in found if r["id"] >= 0) >= 198


def test_line_quality_without_labels(spark):
    df = spark.createDataFrame([("a", None)], "text string, label int")
    assert line_quality.train(df) is None
    assert line_quality.score_texts(df, None).first()["score"] == 0.5
