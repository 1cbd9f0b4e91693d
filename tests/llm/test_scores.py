"""Text counts, quality, toxicity and tokens, against plain versions and held-out labels."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from lamitrace.llm import additive_model, quality_classifier, quality_rules, queries, token_counts, toxicity
from lamitrace.llm.common import labelled_ids
from lamitrace.llm.text_stats import COUNTS, repeated_words, stats
from lamitrace.session import shared_dir

ODD = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, " \n\t ", None), (None, "word " * 30, "x"), (4, "long text \U0001f600 " * 20_000, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice("ab") if rng.random() < 0.5 else str(i % 9) for i in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        n = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(8)}
        ids = np.array([words.index(w) for w in words], np.int64)
        assert repeated_words(ids) == len(covered)


def test_counts_of_one_text():
    found = dict(zip(COUNTS, stats("Ab #é\nx!\n\nAb #é\n \t\nx!")))
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_lines"]) == (6, 12, 2, 2, 4)


def test_rules_find_junk_without_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.judge_quality(docs).join(labels, "doc_id").where("not base_failed").select("quality", "kept").collect()
    kept = {q: np.mean([r.kept for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.97 and kept[0] < 0.2


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    model = additive_model.fit(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_quality_and_toxicity(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    train, test = labels.where("doc_id % 4 > 0"), labels.where("doc_id % 4 = 0")
    good = quality_classifier.classify_quality(docs, train).join(test, "doc_id")
    assert good.where("predicted = quality").count() > 0.97 * good.count()
    toxic = toxicity.score_toxicity(docs, toxicity.train(docs, train)).join(test, "doc_id").cache()
    assert toxic.where("predicted = 1 and toxic = 1").count() > 0.8 * toxic.where("toxic = 1").count()
    assert toxic.where("predicted = 1 and toxic = 0").count() < 0.02 * toxic.where("toxic = 0").count()


def test_toxic_sentence_is_located():
    # The insults are made up for this test.
    texts = [f"Plain words number {i}. {'You grobnik fool.' if i % 2 else 'You kind person.'} More text here." for i in range(60)]
    model = toxicity.fit(texts, [i % 2 for i in range(60)])
    found = [texts[1][a:b] for a, b, p in model.sentences(texts[1]) if p >= 0.5]
    assert len(found) == 1 and "grobnik" in found[0]
    assert model.score(model.sentences(texts[0])) < 0.5


def test_tokens_equal_the_library_and_are_cached(spark, data_root, odd, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The last text holds special strings and letters that normalisation changes.
    extra = spark.createDataFrame([(9, "Don't <|endoftext|>x İΣΣ é ́a b\x1cc 12's")], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text")).union(extra)
    plain = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    for _ in range(2):
        found = token_counts.token_counts(docs, path, str(tmp_path / "cache"), drops_spaces=True)
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found.collect()) == want
    cache = spark.read.parquet(str(tmp_path / "cache"))
    assert cache.count() == cache.select("digest").distinct().count()


def test_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (None, 0, 0)], "doc_id long, quality int, toxic int")
    model = toxicity.train(odd, labels)
    for docs, n in ((odd, len(ODD)), (odd.limit(0), 0)):
        for result in (quality_rules.judge_quality(docs), quality_classifier.classify_quality(docs, labels), toxicity.score_toxicity(docs, model)):
            assert result.count() == n
        assert toxicity.drop_toxic(docs, model).columns == docs.columns
    judged = {r.doc_id: r for r in quality_rules.judge_quality(odd).collect()}
    assert judged[1].base_failed and judged[1].n_words == 0 and not judged[1].kept
    assert judged[4].n_words == 2 * 20_000


def test_a_second_run_encodes_nothing(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(queries.document_tokens(spark, folder).collect(), key=str)
    path = f"{shared_dir(spark)}/lamitrace/token-cache"
    counted = spark.read.parquet(path).count()
    assert sorted(queries.document_tokens(spark, folder).collect(), key=str) == first
    assert spark.read.parquet(path).count() == counted > 0


def test_training_rows_do_not_depend_on_partitions(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'x' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic").union(spark.sql("select null, 1")).union(spark.sql("select 9999L, 1"))
    found = [sorted(map(tuple, labelled_ids(docs.repartition(n), labels.repartition(n), "doc_id", "toxic", 300).collect())) for n in (1, 9)]
    assert len(found[0]) == 300 and found[0] == found[1] and all(label == i % 2 for i, label in found[0])


def test_a_feature_counts_once_a_sentence():
    # The insult is made up for this test.
    model = toxicity.ToxicityModel({"grob~": 4.0}, -3.0)
    scores = {round(model.score(model.sentences(t)), 6) for t in ("grobnik.", "Grobnik grobnik GROBNIK grobheit!", "这里 grobnik。")}
    assert len(scores) == 1 and len(model.sentences("一 grobnik。二 grobnik。")) == 2
