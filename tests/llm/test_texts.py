"""Text operators against plain brute-force versions, on made-up documents."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spells.llm import language, mixing, near_texts, packing, passages, quality, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: unique ones, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(1, 300)) for _ in range(60)]
    shared = words(rng, 90)
    texts += [f"{words(rng, 20)} {shared} {words(rng, 25)}" for _ in range(8)]
    base = words(rng, 200)
    texts += [base] * 5
    for _ in range(12):
        near = base.split()
        near[rng.randrange(200)] = "changed"
        texts.append(" ".join(near))
    texts += [None, "", " \t\n", "one", "ONE", "a b c d", "A b c d", "é" * 500, "ab " * 400, "... 123 !!", words(rng, 20_000)]
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}", None, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def jaccard_components(rows):
    upper, lower = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
    sets = {}
    for r in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().translate(bytes.maketrans(upper, lower)))
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_texts_equal_all_pairs(documents):
    got = {i: (r.n_shingles, r.component_id) for i, r in by_key(near_texts.components(documents)).items()}
    assert got == jaccard_components(documents.collect())


def test_longer_prefixes_lose_no_pair(documents, monkeypatch):
    """Every token counts as frequent, so all documents ask for several shared tokens."""
    monkeypatch.setattr(near_texts, "extra_documents", lambda seen: np.full(len(seen), 50, dtype=np.float32))
    got = {i: (r.n_shingles, r.component_id) for i, r in by_key(near_texts.components(documents)).items()}
    assert got == jaccard_components(documents.collect())


def test_texts_around_the_threshold_equal_all_pairs(spark):
    """Copies of one text with two to twelve words changed, about half of them just too different from the original."""
    rng = random.Random(9)
    base = words(rng, 200, 5000).split()
    texts = [" ".join(base)]
    for i in range(60):
        near = list(base)
        for at in rng.sample(range(200), 2 + i % 11):
            near[at] = f"new{rng.randrange(40)}"
        texts.append(" ".join(near[:rng.randrange(170, 201)]))
    table = spark.createDataFrame([(i, t, "en", "a", None, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {i: (r.n_shingles, r.component_id) for i, r in by_key(near_texts.components(table)).items()}
    expected = jaccard_components(table.collect())
    assert got == expected and 1 < len({c for _, c in expected.values()}) < 60


def test_near_copies_around_the_threshold_are_not_paired_up(spark, monkeypatch):
    """Made-up copies of one text with one to nine words changed, most into words that a few other copies have too."""
    rng = random.Random(21)
    base = words(rng, 150, 5000).split()
    texts = [" ".join(base)]
    for i in range(240):
        near = list(base)
        for at in rng.sample(range(150), 1 + i % 9):
            near[at] = f"new{rng.randrange(3)}"
        texts.append(" ".join(near))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared = []
    similar = near_texts.similar

    def counted(documents, members, pairs):
        compared.append(pairs.count())
        return similar(documents, members, pairs)

    monkeypatch.setattr(near_texts, "similar", counted)
    got = {i: (r.n_shingles, r.component_id) for i, r in by_key(near_texts.components(table)).items()}
    assert got == jaccard_components(table.collect())
    assert sum(compared) < 10 * len(texts)


def test_copies_just_below_the_threshold_are_not_compared_whole(spark, monkeypatch):
    """Made-up copies of one text that each have five of twenty changes, so most differ a little too much."""
    rng = random.Random(5)
    base = words(rng, 150, 5000).split()
    texts = []
    for _ in range(160):
        near = list(base)
        for at in rng.sample(range(5, 145, 7), 5):
            near[at] = "changed"
        texts.append(" ".join(near))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared = []
    similar = near_texts.similar

    def counted(documents, members, pairs):
        compared.append(pairs.count())
        return similar(documents, members, pairs)

    monkeypatch.setattr(near_texts, "similar", counted)
    got = {i: (r.n_shingles, r.component_id) for i, r in by_key(near_texts.components(table)).items()}
    assert got == jaccard_components(table.collect())
    assert sum(compared[1:]) < 10 * len(texts)


def test_passages_equal_every_window(documents):
    rows = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    seen = Counter(t[i:i + 400] for t in rows.values() for i in range(len(t) - 399))
    expected = {}
    for key, text in rows.items():
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected[key] = (np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans)
    got = {i: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for i, r in by_key(passages.without_repeats(documents)).items()}
    assert got == expected


def test_passages_in_words_equal_every_window(spark, documents):
    """Also a passage of 51 short words, differently spaced, and one of 49 that stays."""
    rng = random.Random(12)
    short = [" ".join(rng.choices("abcdefghijklmnop", k=n)) for n in (51, 49)]
    more = [(9000 + i, f"{words(rng, 9)} {t} {words(rng, 9)}") for i, t in enumerate(short + [short[0].replace(" ", " \n"), short[1]])]
    table = documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = {r.doc_id: [(m.start(), m[0].lower()) for m in re.finditer(rb"[^\x20\x09-\x0D]+", (r.text or "").encode())] for r in table.collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in table.collect()}
    seen = Counter(tuple(w for _, w in ws[i:i + 50]) for ws in rows.values() for i in range(len(ws) - 49))
    expected = {}
    for key, ws in rows.items():
        gone = np.zeros(len(texts[key]), dtype=bool)
        for i in range(len(ws) - 49):
            if seen[tuple(w for _, w in ws[i:i + 50])] > 1:
                gone[ws[i][0]:ws[i + 50][0] if i + 50 < len(ws) else None] = True
        expected[key] = np.frombuffer(texts[key], np.uint8)[~gone].tobytes()
    got = {i: bytes(r.kept) for i, r in by_key(passages.without_repeats(table, in_words=True)).items()}
    assert got == expected and [len(texts[i]) > len(got[i]) for i in range(9000, 9004)] == [True, False, True, False]


def test_texts_beyond_the_place_bits_are_an_error(monkeypatch):
    monkeypatch.setattr(passages, "_PLACE_BITS", 10)
    with pytest.raises(ValueError, match="2000 bytes"):
        passages.anchors([b"a" * 2000])


def test_repeated_rows_and_keys_give_a_row_each(spark):
    """Made-up rows: one twice, and one id with two texts."""
    rng = random.Random(13)
    a, b, c = (words(rng, 30) for _ in range(3))
    table = spark.createDataFrame([(4, a), (4, a), (7, b), (7, c), (2, c), (9, None), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_texts.components(table).collect())
    assert got == [(2, 2), (4, 4), (4, 4), (7, 2), (7, 7), (9, 9), (9, 9)]


def test_packing_is_gapless_and_meets_its_bound(documents):
    vocabulary = packing.default_vocabulary()
    rows = packing.pack(packing.token_pieces(documents, vocabulary)).toPandas()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    for r in documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        pieces = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert pieces["start"].tolist() == list(range(0, len(ids), 4096)) and pieces["length"].sum() == len(ids)
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[i:i + 4096], "<u4").tobytes()) for i in range(0, len(ids), 4096)]
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (rows["offset"] == before).all() and rows.groupby("sequence_id")["length"].sum().max() <= 4096
    assert rows["sequence_id"].nunique() == packing.fewest_bins(rows["length"].to_numpy(), 4096)


def test_packing_exchanges_between_groups(spark):
    pieces = spark.range(8000).selectExpr("id as doc_id", "0 as piece", "cast(500 + id * 37 % 3000 as long) as length")
    rows = packing.pack(pieces, group=800).toPandas()
    assert len(rows) == 8000 and rows.groupby("sequence_id")["length"].sum().max() <= 4096
    at_once = len(packing.best_fit_decreasing(rows["length"].to_numpy(), 4096)[2])
    assert rows["sequence_id"].nunique() <= 1.03 * at_once


def test_languages(spark, documents):
    rng = random.Random(1)
    draw = {"xx": "abcdefg", "yy": "qrstuvw"}  # invented languages with letters of their own
    rows = [(i, " ".join("".join(rng.choices(draw[k], k=5)) for _ in range(20)), k) for i, k in enumerate(["xx", "yy"] * 60)]
    model = language.train(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    told = language.identify(spark.createDataFrame(rows[80:], "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang == r.lang_pred and r.lang_score > 0.9 for r in told)
    odd = by_key(language.identify(documents, model))
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd.values())
    assert language.train(documents.limit(0)) is None
    assert {r.lang_pred for r in language.identify(documents, None).collect()} == {"und"}


def test_disguised_insults_are_restored(spark):
    rng = random.Random(2)
    clean = [words(rng, 60, 60) for _ in range(150)]
    rude = [f"{words(rng, 30, 60)} {rng.choice(['idiot', 'scum'])} {words(rng, 30, 60)}" for _ in range(60)]
    rows = [(i, t, int(i >= 150)) for i, t in enumerate(clean + rude)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    # made up for this test
    tries = {"w1 w2 you 1d10t w3": 1, "w4 i d i o t w9": 1, "w5 idiiiiot!!": 1, "w5 $cum w6": 1, "w7 w8 w9 10 20": 0, "": 0, None: 0}
    told = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string"), model).collect()
    assert {r.text: int(r.toxicity >= 0.5) for r in told} == tries


def test_insults_in_spaced_out_sentences(spark):
    """Made-up texts with letters set apart: after a one-letter word, and through a whole long sentence."""
    rng = random.Random(2)
    common = "you are a man what the we see of green trees and birds over there".split()
    clean = [" ".join(rng.choices(common, k=40)) for _ in range(150)]
    rude = [f"{' '.join(rng.choices(common, k=20))} stupid {' '.join(rng.choices(common, k=20))}" for _ in range(60)]
    labelled = spark.createDataFrame([(i, t, int(i >= 150)) for i, t in enumerate(clean + rude)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    long = "we see the green trees and birds over there and you are a {} man"
    tries = {"you are a s t u p i d man": 1, " ".join(long.format("stupid").replace(" ", "")): 1,
             " ".join(long.format("green").replace(" ", "")): 0}
    told = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string"), model).collect()
    assert {r.text: int(r.toxicity >= 0.5) for r in told} == tries
    disguised = ["st" + "u" * 50 + "pid", ".".join("youareastupidman"), "s  t  u  p  i  d", "s\tt\tu\tp\ti\td", "we_see_green_trees", "g" * 60]
    told = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(disguised)), "doc_id long, text string"), model)
    assert [r.toxicity >= 0.5 for r in told.orderBy("doc_id").collect()] == [True] * 4 + [False] * 2
    restorer = toxicity.Restorer(model.trigrams, model.vocabulary)
    assert restorer.text("you are a s t u p i d man") == "you are a stupid man"


def test_texts_with_one_header_all_count_in_training(spark):
    """Made-up forum posts that open and close alike."""
    rng = random.Random(7)
    frame = "posted by a reader of the weekly town newspaper: {} -- sent from the reader's own small telephone"
    rows = [(i, frame.format(words(rng, 30, 60) + (" scum" if i % 3 == 0 else "")), int(i % 3 == 0)) for i in range(210)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    told = toxicity.score_toxicity(labelled, model).collect()
    assert all((r.toxicity >= 0.5) == r.toxic for r in told)


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made-up posts, each insult in a few of very many texts."""
    rng = random.Random(9)
    insults = [f"scum{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    insults = [word[::-1] for word in insults]
    rows = [(i, words(rng, 12, 60) + (f" {insults[i % 40]}" if i < 600 else ""), int(i < 600)) for i in range(14_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    n = labelled.filter("toxic = 0").select("text").distinct().count()
    odds = math.log(15.5 / 601) - math.log(0.5 / (n + 1))
    assert set(insults) <= set(model.marks)
    assert all(abs(model.marks[word] - odds) < 1e-9 for word in insults)


def test_quality_learns_from_long_texts(spark):
    rng = random.Random(3)
    rows = [(i, (words(rng, 4000) if i % 2 else words(rng, 4000).upper() + "!!"), i % 2) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert min(len(t) for _, t, _ in rows) > 12_000
    told = quality.score_quality(frame.filter("doc_id >= 60"), quality.train(frame, frame.filter("doc_id < 60"))).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in told]) > 0.95


def test_quality_on_held_out_texts(spark, documents):
    rng = random.Random(3)
    rows = [(i, (words(rng, 80) if i % 2 else words(rng, 80).upper() + "!!"), i % 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(frame, frame.filter("doc_id < 200"))
    told = quality.score_quality(frame.filter("doc_id >= 200"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in told]) > 0.95
    scores = [r.quality_score for r in quality.score_quality(documents, model).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality.train(frame, frame.limit(0)) is None


def test_mixing_reaches_targets(spark):
    rows = [(i, "word " * 100, "en" if i % 4 else "de", "hot" if i % 3 else "cold", None, None) for i in range(6000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    share = lambda **s: spark.createDataFrame(list(s.items()), "value string, share double")
    drawn = mixing.mix(frame, targets={"source": share(hot=0.5, cold=0.5), "lang": share(en=0.6, de=0.4), "topic": share(note=1.0)},
                       kept_share=0.4).toPandas()
    assert abs(len(drawn) / 6000 - 0.4) < 0.03
    assert abs((drawn["source"] == "hot").mean() - 0.5) < 0.04 and abs((drawn["lang"] == "en").mean() - 0.6) < 0.04


def test_mixing_handles_odd_and_empty_tables(documents):
    drawn = mixing.mix(documents).toPandas()
    assert drawn["doc_id"].is_unique and 0 < len(drawn) < documents.count()
    assert mixing.mix(documents.limit(0)).count() == 0


def test_edited_counts_equal_a_fresh_count(spark):
    count = token_counts._counter(token_counts._ranks(token_counts.default_vocabulary()))
    rng = random.Random(5)
    for _ in range(60):
        text = words(rng, rng.randrange(0, 300)) + rng.choice(["", " é ß\n\n  x", "don't  stop"])
        tree = token_counts.plant(text, count)
        for _ in range(6):
            start, length = rng.randrange(len(text) + 5), rng.randrange(60)
            new = rng.choice(["", " ", "x", " more words here", "\n", "'s"])
            at = min(start, len(text))
            expected = text[:at] + new + text[at + length:]
            text, _ = token_counts.edit(text, tree, start, length, new, count)
            assert text == expected and token_counts.total(tree) == count(text)


def test_empty_tables(documents):
    none = documents.limit(0)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_texts.components(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert packing.pack(packing.token_pieces(none, vocabulary)).count() == 0
