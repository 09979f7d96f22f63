"""Corpus operators against plain versions and on odd rows. All texts here are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskpanel.llm import (
    decontaminate, main_text, near_duplicates, nearest_vectors, personal_data, quality_votes, repeated_passages,
    source_mix, token_counts, toxicity)
from riskpanel.llm.components import connected_components
from tests.llm import plain_personal_data

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n_tokens long, key int"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(n))


PASSAGE, ITEM = words(120, 1), words(30, 2)
TEXTS = [
    (1, words(60, 3) + " " + PASSAGE), (2, PASSAGE + " " + words(60, 4)), (3, words(90, 5)), (4, words(90, 5)),
    (5, words(80, 6)), (6, words(80, 6) + " changed"), (7, None), (8, ""), (8, ""), (None, words(50, 7)), (None, None),
    (9, "ab" * 2000), (10, words(40, 8) + " " + ITEM.upper() + " " + words(9, 9)), (11, "one two"), (12, "mail a.b@example.org now"),
]


def documents(spark, rows=TEXTS):
    """Odd rows: nulls, empty and long texts, repeats, and columns named like those that operators add."""
    return spark.createDataFrame([(i, t, None, f"s{n % 3}" if n % 4 else None, None, "x", 1, 2) for n, (i, t) in enumerate(rows)], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer())
    texts = ["It's 3.5k!!", "a<|endoftext|> b", "<|ENDOFTEXT|>", "x\x1cy z\xa0ÀÉ", None, "", " \n ", "It's It's", words(300, 1)]
    rows = token_counts.count_tokens(documents(spark, list(enumerate(texts))), tokenizer(), limit=3).collect()
    want = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 3) and r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in rows)


def test_personal_data_equals_the_plain_rules(spark):
    texts = ["a@b.c%d@e.f a@b.c.", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111 9",
             "+1 (555) 555-1234 +12+1234567890", "é😀 a@b.co", "5" * 2000, None, "", "a@b.c@d.e"]
    rows = personal_data.find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.strict] for r in rows}
    assert got == {i: plain_personal_data.spans(t) for i, t in enumerate(texts)}
    assert all(set(s) <= set(r.spans) for r in rows for s in [[tuple(x)[:3] for x in r.strict]])


def test_mix_meets_targets(spark):
    rows = [(i, words(20 + i % 70, i)) for i in range(400)] + [(None, None), (1, words(20, 1))]
    docs = documents(spark, rows)
    got = source_mix.words_taken(docs).toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    for _, part in got.groupby(["source_size", "target"]):
        assert abs(part.taken.sum() / part.target.iloc[0] - 1) < 0.02
    again = source_mix.words_taken(docs).toPandas()
    columns = list(got.columns)
    assert got.sort_values(columns).values.tolist().__repr__() == again.sort_values(columns).values.tolist().__repr__()


@pytest.mark.parametrize("anchor_rows", [repeated_passages.ANCHOR_ROWS, 1, 2])
def test_repeated_passages_equal_brute_force(spark, anchor_rows):
    length = repeated_passages.LENGTH
    common = [(30 + i, words(60 + i, 40 + i % 7) + " " + PASSAGE + " " + words(60, 50 + i % 5)) for i in range(12)]
    data = [(t or "").encode() for _, t in TEXTS + common]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        want.append((len(d), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~gone])).hexdigest()))
    got = repeated_passages.remove_repeats(documents(spark, TEXTS + common), anchor_rows=anchor_rows).collect()
    assert sorted(want) == sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_repeats_are_not_broadcast_and_full_filters_lose_none(spark, monkeypatch):
    docs = documents(spark, TEXTS)
    hinted, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: hinted.append(df) or broadcast(df))
    want = sorted(map(str, repeated_passages.remove_repeats(docs).collect()))
    assert not any("spans" in df.columns for df in hinted)
    monkeypatch.setattr(repeated_passages, "FILTER_WORDS", 1)
    monkeypatch.setattr(repeated_passages, "BROADCAST_ROWS", 0)
    assert sorted(map(str, repeated_passages.remove_repeats(docs).collect())) == want


def test_similar_texts(spark):
    got = near_duplicates.similar_texts(documents(spark)).collect()
    assert len(got) == len(TEXTS)
    of = {r.doc_id: r for r in got if r.doc_id}
    assert of[4].class_id == 3 and of[4].n_links == 0
    assert of[6].group_id == 5 and of[5].n_links == of[6].n_links == 1
    assert of[1].n_links == 0 and of[8].n_links == 0
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(documents(spark)).collect()]
    assert 5 in kept and 6 not in kept and 4 not in kept and kept.count(7) == 1 and 8 not in kept
    assert kept.count(None) == 1  # the other one repeats the empty text of 7


def test_rows_are_dropped_by_their_own_text(spark):
    copied, clean = words(60, 41), words(60, 42)
    rows = [(1, copied), (1, copied), (None, copied), (2, copied), (2, clean), (None, words(60, 43))]
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", copied), ("2", clean), ("None", rows[-1][1])])
    items = spark.createDataFrame([(1, copied)], "item_id int, text string")
    kept = decontaminate.drop_contaminated(documents(spark, rows), items).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("2", clean), ("None", rows[-1][1])])


def test_common_labels_are_compared_in_parts(spark):
    text = words(200, 21).split()
    rows = [(i, " ".join(text[:i] + [f"new{i}"] + text[i + 1:])) for i in range(0, 200, 5)] + TEXTS
    whole, parts = (near_duplicates.similar_texts(documents(spark, rows), label_rows=n).collect() for n in (1000, 3))
    assert sorted(map(str, whole)) == sorted(map(str, parts))
    assert all(r.group_id == 0 and r.n_links == 39 for r in parts if r.doc_id is not None and r.doc_id >= 15 and r.doc_id % 5 == 0)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 52), (51, 52), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {got[i] for i in range(1, 41)} == {1} and got[51] == got[52] == 50


def test_benchmark_overlap_survives_substitutions(spark):
    changed = ITEM.split()
    changed[9], changed[19] = "other", "words"
    docs = documents(spark, TEXTS + [(20, words(7, 11) + " " + " ".join(changed))])
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, words(25, 77))], "item_id int, text string")
    got = {r.doc_id: r for r in decontaminate.find_overlaps(docs, items).collect()}
    assert set(got) == {10, 20} and got[10].first_word == 40 and got[10].n_words == 30 and got[20].n_same == 28
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count() - 2


@pytest.mark.parametrize("n, replaced", [(15, (3, 11)), (20, (4, 15))])
def test_benchmark_overlap_of_short_items(spark, n, replaced):
    item = words(n, 31).split()
    changed = ["new" if i in replaced else word for i, word in enumerate(item)]
    docs = documents(spark, [(1, " ".join([words(30, 32), *changed, words(30, 33)])), (2, words(80, 34))])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    got, = decontaminate.find_overlaps(docs, items).collect()
    assert (got.doc_id, got.first_word, got.n_words, got.n_same) == (1, 30, n, n - 2)


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)]
    x[40:80] = x[40]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0] * 3), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(rows, rows.where("vec_id % 100 = 0"), bucket_size=100).toPandas()
    scores = x[::100] @ x.T
    scores[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    found = got.groupby("query_id").vec_id.apply(set)
    assert (got.groupby("query_id").size() == 20).all()
    assert np.mean([len(found[100 * i] & set(b)) / 20 for i, b in enumerate(best)]) >= 0.9
    few = rows.where("vec_id < 5")
    assert nearest_vectors.nearest(few, few).count() == 20


def test_nearest_vectors_keep_recall_where_buckets_would_be_tiny(spark):
    x = np.random.default_rng(2).normal(size=(4000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(rows, rows.where("vec_id % 100 = 0"), bucket_size=40).toPandas()
    scores = x[::100] @ x.T
    scores[np.arange(40), np.arange(0, 4000, 100)] = -np.inf
    found = got.groupby("query_id").vec_id.apply(set)
    assert np.mean([len(found[100 * i] & set(b)) / 20 for i, b in enumerate(np.argsort(-scores, axis=1)[:, :20])]) >= 0.85


@pytest.mark.parametrize("page, text", [
    ("<nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>One, two.<p>Three <b>fo</b>ur\n five.</article><footer>c</footer>",
     "T & U\n\nOne, two.\n\nThree four five."),
    ("<body class='has-sidebar'><div class='top-menu'>a b</div><div id=c><h2>Head</h2><div><p>A long text, with marks, and more. "
     "Yes.</p><p>Short.</p></div><div class='comments'><p>First, of all, nice!</p></div></div>", "Head\n\nA long text, with marks, and more. Yes.\n\nShort."),
    (None, ""), ("", ""), ("<p>", ""), ("cut <b", "cut"), ("<script>x</script>plain", "plain"),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_sections_of_an_article_stay_and_side_elements_go():
    page = ("<article><h2 id='social-effects'>Effects</h2><p>One, two.</p><section id='related-work' class='related-work'><p>Three, four.</p>"
            "</section><div class='related-posts'><p>Read more, now.</p></div><div class='share'><p>Share it.</p></div></article>")
    assert main_text.main_text(page) == "Effects\n\nOne, two.\n\nThree, four."


def test_time_for_open_tags_grows_in_proportion():
    import time

    def seconds(n):
        start = time.process_time()
        assert main_text.main_text("<b>" * n + "text") == "text"
        return time.process_time() - start

    assert seconds(64_000) < 12 * seconds(16_000) + 0.5


def test_main_text_outside_a_teaser_article():
    story = [f"Part {i} of the story, with many words, marks, and more; it goes on for a while." for i in range(6)]
    page = f"<div id=story>{''.join(f'<p>{p}</p>' for p in story)}</div><article><p>Read this too.</p></article>"
    assert main_text.main_text(page).split("\n\n")[:6] == story


def test_classifiers_on_held_out_texts(spark):
    good = [(i, words(40, i)) for i in range(300)]
    rows = [(i, t + " vile" * 2 + " " + words(5, i)) if i % 3 == 0 else (i, t) for i, t in good]
    bad = [(i, (words(1, i) + "!! ") * 40) if i % 4 == 0 else (i, t) for i, t in good]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 4 != 0)) for i in range(200)], "doc_id long, toxic int, quality int")
    toxic = documents(spark, rows + [(900, None), (901, "")])
    got = toxicity.score_toxicity(toxic, toxicity.fit(toxic, labels, "toxic")).collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 == 0) for r in got if 200 <= r.doc_id < 900) and len(got) == 302
    mixed = documents(spark, bad + [(900, None), (901, "")])
    got = quality_votes.score_quality(mixed, quality_votes.fit(mixed, labels, "quality")).collect()
    assert all((r.score > 0.5) == (r.doc_id % 4 != 0) for r in got if 200 <= r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in got)


def test_identity_terms_are_swapped():
    assert toxicity.swapped("The Women and men", toxicity.IDENTITY_TERMS) == "The men and women"


def test_empty_tables(spark):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (token_counts.count_tokens(docs, tokenizer()), personal_data.find_personal_data(docs), source_mix.words_taken(docs),
                   repeated_passages.remove_repeats(docs), near_duplicates.similar_texts(docs), decontaminate.find_overlaps(docs, items),
                   nearest_vectors.nearest(vectors, vectors)):
        assert result.count() == 0


def test_penalty_makes_scores_blind_to_groups(spark):
    """Made-up texts in which toxic ones happen to name one group more often than the other."""
    rng = random.Random(5)
    rows = [(i, f"{words(20, i)} the {'women' if (i % 2 == 0) == (rng.random() < 0.9) else 'men'} {'are vile' * (i % 2 == 0)}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(400)], "doc_id long, toxic int")
    import pyarrow as pa
    pairs = [pa.array([f"{words(20, i)} the {group} went home" for i in range(500, 560)]) for group in ("women", "men")]

    def change(fairness):
        model = toxicity.fit(docs, labels, "toxic", fairness=fairness)
        return float(np.abs(model.score(pairs[0]) - model.score(pairs[1])).mean())

    assert change(100.0) < 0.3 * change(0.0)


def test_without_labels_nothing_is_judged(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    docs = documents(spark)
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels, "toxic")).collect())
    assert all(r.score == 0.5 for r in quality_votes.score_quality(docs, quality_votes.fit(docs, labels, "quality")).collect())


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    """Repeated ids and columns named like those that stages add; all stages but the last keep the columns."""
    rows = TEXTS + [(70, words(20, 71)), (70, words(200, 72))]
    docs = documents(spark, rows).withColumns({c: F.lit(1) for c in ("n_words", "extra", "label", "size", "taken", "score")})
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for name, table in {"documents": docs, "labels": labels, "benchmark": spark.createDataFrame([(1, ITEM)], "item_id int, text string")}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    folder, columns = str(tmp_path), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == columns
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.n_words for r in mixed if r.doc_id == 70} == {20, 200}
    assert all(0 < r.n_words_taken <= 3 * r.n_words for r in mixed) and 10 not in {r.doc_id for r in mixed}
    masked = corpus_pipeline.mask_private(spark, docs, folder).where("doc_id = 12").first()
    assert (masked.text, masked.n_chars) == ("mail <email> now", 16)
