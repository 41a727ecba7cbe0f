"""Text operators against brute force, round trips and held-out rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kontor.llm import bpe, components, fingerprints, html_text, language_id, language_model, mixing, near_documents
from kontor.llm import repeated_lines, top_k, warc, word_model

ODD = [None, "", " ", "one", "one two\tthree", "Σίσυφος İ don't <|endoftext|> 日本 🎉", "x" * 5000, "a b " * 3000]


def documents(spark, texts, **more):
    rows = [(i, t, *more.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in more))


def random_texts(n, words, seed=1, vocabulary=400):
    draw = random.Random(seed)
    known = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(draw.choices(known, k=words)) for _ in range(n)]


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("inthera", k=3000))]
    rows = bpe.decode(bpe.encode(documents(spark, texts, decoded="clash"), path), path).collect()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)
    readable = bpe.decode(bpe.encode(documents(spark, ["Hello 日本"]), path), path, readable=True).first()["decoded"]
    assert readable == "hello 日本"


def test_languages_of_held_out_texts(spark):
    a, b = random_texts(60, 40, 1, 80), random_texts(60, 40, 2, 80)
    labelled = spark.createDataFrame([(t, "aa") for t in a[:40]] + [(t, "bb") for t in b[:40]] + [("?", None)], "text string, lang string")
    trees = language_id.fit(labelled)
    rows = language_id.predict(documents(spark, a[40:] + b[40:] + [None, "", "12 !"]), trees).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language_id.predict(documents(spark, ["abc"]), language_id.fit(labelled.limit(0))).first()["lang_pred"] == "und"


def test_context_tree_costs_follow_the_counts():
    trees = language_id.ContextTrees({"aa": ["abab"]}, order=1)
    # After "a" only "b" was seen, twice: 2 / (2 + 1). A new byte escapes twice and costs eight bits.
    assert trees.code_lengths(["ab"])[0, 0] == pytest.approx(-math.log2(1 / 2) - math.log2(2 / 3), abs=1e-4)
    assert trees.code_lengths(["az"])[0, 0] == pytest.approx(1 + math.log2(3) + math.log2(3) + 8, abs=1e-4)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav>", ""),
        ("<article><h1>T &amp; x</h1><p><b>One\n two<br><p>Three</article><footer>f</footer>", "T & x\n\nOne two\n\nThree"),
        ("<div class=sidebar><p>no</p></div><main><p>A text, with commas, and enough words.</p><aside>no</aside></main>", "A text, with commas, and enough words."),
        ("<article><p>Body text of the page, long enough.</p><div id=comments><p>Nice, I liked it, thanks a lot!</p></div></article>", "Body text of the page, long enough."),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_web_archives_round_trip(spark):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/ b", long), (2, None, long), (3, "u", "x"), (4, "u", "x"), (5, "u", None)], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    index = warc.write_archives(warc.plan_records(pages), folder, "2026-07-01T00:00:00Z")
    got = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    for page_id, url, html in pages.collect():
        payload, row = (html or "").encode(), got[page_id]
        assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert row["payload"] == (None if page_id == 1 else payload)
    assert [r["page_id"] for r in warc.read_records(index.filter("page_id = 3"), folder).collect()] == [3]


def test_top_k_equals_brute_force(spark):
    draw = random.Random(5)
    vectors = {i: [draw.randint(-3, 3) for _ in range(6)] for i in range(120)}
    df = spark.createDataFrame([*vectors.items(), (900, None)], "vec_id long, v array<long>")
    got = [tuple(r) for r in top_k.search(df.filter("vec_id % 20 = 0"), df, k=7).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 120, 20):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scored, 1)]
    assert got == want
    assert top_k.search(df.limit(0), df, k=7).count() == 0
    odd = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None, 1.0],), (None,)], "x array<float>")
    assert [r[0] for r in odd.select(top_k.quantised(F.col("x"))).collect()] == [[32, -1], None, None, None]


@pytest.mark.parametrize("largest, kind", [(40, np.float32), (5_000, np.int64), (1 << 29, np.int64)])
def test_top_k_is_exact_for_components_of_any_size(spark, largest, kind):
    draw = random.Random(largest)
    rows = [(i, [draw.randint(-largest, largest) for _ in range(6)]) for i in range(60)]
    rows += rows[:25]  # ids that come twice are found twice
    block = pd.DataFrame(rows, columns=["vec_id", "v"]).assign(v=lambda d: d["v"].map(np.array))
    assert top_k._partial_scores(*top_k._matrices(block, block), 4).dtype == kind
    df = spark.createDataFrame([*rows, (None, [1] * 6), (901, []), (902, [largest] * 5)], "vec_id long, v array<long>")
    got = top_k.search(df.filter("vec_id % 20 = 10"), df.filter("vec_id is not null"), k=7).orderBy("query_id", "rank")
    want = []
    for q in (10, 30, 50):
        asked = [v for i, v in rows if i == q]
        scored = sorted((-sum(a * b for a, b in zip(x, v)), i) for x in asked for i, v in rows if i != q)[:7]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scored, 1)]
    assert [tuple(r) for r in got.collect()] == want


def test_top_k_is_the_same_for_blocks_of_any_size(spark, monkeypatch):
    draw = random.Random(9)
    df = spark.createDataFrame([(i, [draw.randint(-9, 9) for _ in range(8)]) for i in range(90)], "vec_id long, v array<long>")
    found = []
    for rows in (top_k.QUERIES, 30):
        monkeypatch.setattr(top_k, "QUERIES", rows)
        monkeypatch.setattr(top_k, "CANDIDATES", rows)
        found.append(top_k.search(df, df, k=5).orderBy("query_id", "rank").collect())
    assert len(found[0]) == 450 and found[0] == found[1]


def test_fingerprints_and_radius_search(spark):
    base = random_texts(1, 300)[0]
    texts = [base, base, base + " more words at the end", random_texts(1, 300, 9)[0], None, ""]
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(documents(spark, texts), ["doc_id"]).collect()}
    differ = lambda a, b: (int(prints[a], 16) ^ int(prints[b], 16)).bit_count()
    assert differ(0, 1) == 0 and differ(0, 2) < 20 < differ(0, 3) and prints[4] == prints[5] == "0" * 32
    draw = random.Random(2)
    numbers = [draw.getrandbits(128) for _ in range(30)]
    numbers += [n ^ sum(1 << b for b in draw.sample(range(128), k)) for n in numbers[:20] for k in (1, 3, 4)]
    table = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    got = {tuple(r) for r in fingerprints.within_radius(table, table, radius=3, blocks=5).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in numbers for b in numbers if (a ^ b).bit_count() <= 3}


def test_mix_reaches_targets_and_keeps_the_limit(spark):
    rows = [(i, "w " * (1 + i % 9), [None, "a", "b", "c"][min(i % 40, 3)]) for i in range(4000)] + [(9000, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).collect()
    by_source = {r["source"]: r for r in mixed}
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert all(r["target"] <= 3 * r["source_size"] + 1e-6 and r["copies"] <= 3 for r in mixed)
    for source, row in by_source.items():
        assert sum(r["size"] * r["copies"] for r in mixed if r["source"] == source) == pytest.approx(row["target"], rel=0.05)
    assert mixing.emit(mixing.mix(docs), docs.columns).count() == sum(r["copies"] for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_near_documents_equal_brute_force(spark):
    draw, texts = random.Random(4), random_texts(30, 60)
    for text in texts[:12]:
        for changes in (1, 2, 4):
            words = text.split()
            for place in draw.sample(range(60), changes):
                words[place] = "new"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0], None, "", "two words"]
    shingle = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} if t and t.split() else set()
    sets = {t: shingle(t) for t in texts}
    near = lambda a, b: a != b and bool(sets[a] and sets[b]) and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    got = near_documents.near_documents(documents(spark, texts, links="clash")).collect()
    for row in got:
        text = texts[row["doc_id"]]
        assert row["links"] == sum(near(text, other) for other in set(texts) if other)
        assert row["class_id"] == min(i for i, t in enumerate(texts) if (t or "") == (text or ""))
    assert len(got) == len(texts)


def test_connected_groups(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (99, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["group"] for r in components.connected_groups(edges).collect()}
    assert got == {**{i: 0 for i in range(51)}, 99: 99, 100: 99, 101: 99}


def test_repeated_lines_keep_their_first_occurrence(spark):
    long = random_texts(1, 80)[0]
    texts = [f"{long}\nok", f"own line of text here\n{long}\nPage 3 of 10", "page 44 of 9\nshort", None, "", long.upper()]
    rows = repeated_lines.remove_repeated_lines(documents(spark, texts, doc="clash")).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "own line of text here\nPage 3 of 10", "short", None, "", ""]
    assert [r["removed_lines"] for r in rows] == [0, 1, 1, 0, 0, 1]


def test_near_lines_equal_brute_force(spark):
    draw, lines = random.Random(6), random_texts(40, 60)
    for line in lines[:20]:
        for _ in range(draw.choice([1, 1, 3])):
            words = line.split()
            words[draw.choice([0, -1])] = "new"
            lines.append(" ".join(words))

    group = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if repeated_lines.edit_distance(lines[a], lines[b]) <= 0.2 * max(len(lines[a]), len(lines[b])):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    expected = [int(group[i] != i or lines.index(line) != i) for i, line in enumerate(lines)]
    got = repeated_lines.remove_repeated_lines(documents(spark, lines)).orderBy("doc_id").collect()
    assert [r["removed_lines"] for r in got] == expected and sum(expected) > 5


def test_other_columns_may_have_any_name(spark):
    line = "a line of text that stands twice"
    more = {"source": "s", "_source": "x", "target": "x", "source_size": "x", "_doc": "d", "_gone": "g"}
    docs = documents(spark, [line, line], **more)
    cleaned = repeated_lines.remove_repeated_lines(docs).orderBy("doc_id")
    assert [(r["text"], r["_doc"], r["_gone"]) for r in cleaned.collect()] == [(line, "d", "g"), ("", "d", "g")]
    mixed = mixing.mix(docs).collect()
    assert [(r["_source"], r["source_size"], r["size"]) for r in mixed] == [("x", 14, 7)] * 2


def test_short_lines_and_lines_without_spaces_go_if_equal(spark):
    texts = ["All rights reserved.\n你好世界这是一行没有空格的文字\nok", "Own text.\nall rights  reserved.\nok", "你好世界这是一行没有空格的文字", "All rights returned."]
    rows = repeated_lines.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "Own text.\nok", "", texts[3]]


def test_edit_distance_may_stop_above_a_limit():
    draw = random.Random(8)
    for _ in range(500):
        a, b = ("".join(draw.choices("abc ", k=draw.randrange(20))) for _ in range(2))
        whole, most = repeated_lines.edit_distance(a, b), draw.randrange(12)
        assert whole == repeated_lines.edit_distance(b, a)
        assert min(whole, most + 1) == min(repeated_lines.edit_distance(a, b, most), most + 1)


def test_lines_with_few_other_words_need_no_edit_distance(monkeypatch):
    draw, texts = random.Random(9), random_texts(60, 40, vocabulary=30)
    for text in texts[:30]:
        words = text.split()
        for place in draw.sample(range(40), draw.randrange(12)):
            words[place] = draw.choice(["new", "", "two words"])
        other = " ".join(" ".join(words).split())
        for a, b in ((text, other), (other, text), (text, texts[-1])):
            whole = repeated_lines.edit_distance(a, b)
            assert repeated_lines.aligned_distance(a, b) >= whole
            for most in (0, whole - 1, whole, 30):
                likely = repeated_lines.likely_distance(a, b, most, most)
                assert whole <= likely <= most if whole <= most else most < likely <= whole
    monkeypatch.setattr(repeated_lines, "edit_distance", None)
    line = " ".join(map(str, range(50)))
    assert repeated_lines.likely_distance(line, line.replace(" 20 21 ", " x ").replace(" 30 ", " 30 y "), 12, 12) <= 12


def test_large_groups_need_few_comparisons_with_other_lines(monkeypatch):
    base, other = random_texts(2, 60)
    lines = [f"{base} {n:b}".replace("0", "a").replace("1", "b") for n in range(150)] + [f"{other} {'xy'[n % 2] * n}" for n in range(10)]
    rows = pd.DataFrame({"bucket": 1, "meeting": 0, "chunk": 0, "id": range(160), "print": 5, "text": lines})
    called, whole = [], repeated_lines.edit_distance
    monkeypatch.setattr(repeated_lines, "edit_distance", lambda *a: called.append(a) or whole(*a))
    edges = pd.concat(repeated_lines._similar_lines([rows], 0.8))
    assert len(edges) == 158 and ((edges["a"] < 150) == (edges["b"] < 150)).all()
    assert len(called) < 200  # of 1,500 pairs


def test_edit_distance():
    assert [repeated_lines.edit_distance(*p) for p in (("kitten", "sitting"), ("", "ab"), ("ab", "ab"), ("abc", "ca"))] == [3, 2, 0, 3]


def test_word_scores_equal_brute_force(spark):
    texts = random_texts(20, 30) + [None, "", " Never Seen "]
    learned, tokens = texts[:15], lambda t: (t or "").lower().split() + [""]
    counts = Counter(w for t in learned for w in tokens(t))
    n, v = counts.total(), len(counts)
    for row in word_model.word_scores(documents(spark, learned), documents(spark, texts)).collect():
        words = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))


def test_context_mixing_predicts_held_out_text(spark):
    texts = random_texts(80, 60, vocabulary=50)
    model = language_model.fit(documents(spark, texts[:60]))
    scored = language_model.score(documents(spark, texts[60:] + [None, random_texts(1, 60, 77)[0]]), model).orderBy("doc_id").collect()
    bits = [-r["score"] / math.log10(2) / (len(r["text"] or "") + 1) for r in scored]
    assert max(bits[:20]) < 2.2 < bits[21]


def test_distinct_bytes_are_counted_whole(monkeypatch):
    texts = random_texts(30, 60) + [None, "", "a" * 5000]
    expected, n = Counter(), language_model.LONGEST
    for text in texts:
        raw = b"\n" * n + language_model.canonical(text)
        expected.update(int.from_bytes(raw[i - n : i + 1]) for i in range(n, len(raw)))
    monkeypatch.setattr(language_model, "BATCH_BYTES", 700)
    for held in (1 << 21, 1000):
        monkeypatch.setattr(language_model, "HELD_KEYS", held)
        got = Counter()
        for keys, times in language_model.counted_keys([pd.DataFrame({"text": texts[:20]}), pd.DataFrame({"text": texts[20:]})]):
            assert len(set(keys.tolist())) == len(keys)
            got.update(dict(zip(keys.tolist(), times.tolist())))
        assert got == expected


def test_distinct_keys_come_in_order():
    keys = np.random.default_rng(1).integers(0, 1 << 55, 1 << 20).astype(np.uint64)
    keys[: 1 << 19] = keys[1 << 19 :]
    assert language_model.distinct(keys).tolist() == sorted(set(keys.tolist()))
    assert language_model.distinct(keys[:0]).tolist() == []


def test_bits_after_a_context_equal_brute_force():
    raw = b"banana bandana cabana "
    keys = np.array([int.from_bytes(raw[i - 3 : i + 1]) for i in range(3, len(raw))], np.uint64)
    for size in (1, 2, 3):
        followers = [(raw[i - size : i], raw[i]) for i in range(3, len(raw))]
        for bit, (zeros, ones) in enumerate(language_model.Counts(size, keys, np.ones(len(keys), np.int64)).bits(keys)):
            for (context, byte), *found in zip(followers, zeros, ones):
                same = [b for c, b in followers if c == context and b >> (8 - bit) == byte >> (8 - bit)]
                assert found == [sum(b >> (7 - bit) & 1 == value for b in same) for value in (0, 1)]


def test_scores_with_nothing_to_learn_and_clashing_columns(spark):
    docs = documents(spark, ["abc", None, "abc"]).withColumns({c: F.lit(7) for c in ("digest", "chunk", "bits", "c0", "bits_per_byte")})
    model = language_model.fit(docs.limit(0))
    scored = language_model.score(docs, model)
    assert scored.columns == [*[c for c in docs.columns if c != "bits_per_byte"], "score", "bits_per_byte"]
    assert sorted((r["doc_id"], round(r["score"] / math.log10(2), 3), r["bits_per_byte"], r["digest"]) for r in scored.collect()) == [
        (docs_id, -8.0 * size, 8.0, 7) for docs_id, size in zip(sorted(r["doc_id"] for r in docs.collect()), (4, 1, 4))
    ]
    assert language_model.score(docs.limit(0), language_model.fit(docs)).count() == 0
