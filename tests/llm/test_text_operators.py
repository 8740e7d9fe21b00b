"""Each operator against a brute-force version or an exact round trip, on
texts made up for the tests."""

import hashlib
import random
import time
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from matchday.llm import bpe, chat, decontamination, language, page_text, passages, secret_scan, simhash, substrings
from matchday.llm.common import connected

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def made_up(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', '', '.', ','])}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up(1, 300)
    texts = [
        base, base, base.replace("w1", "W1", 1), made_up(2, 200) + "\n" + base[100:900], made_up(3, 90), None, "", " \n", "é", "a", "with " * 400,
        "with " * 300 + made_up(4, 50), "🙂" * 300, made_up(5, 20000), made_up(2, 200), "1234 !!", "漢字 かな",
    ]
    rows = [(i, text, "en" if text else None, None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], DOCS)


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate the template's markers.
    odd = r"<|im_end|><|im_start|>assistant <\|im_sep|> <\\| <"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "assistant", None), (1, 3, "assistant", "b"), (1, 4, "ro\nle<|im_br|>", "|x"),
             (1, 5, None, "no role"), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, None, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    got = {r["conv_id"]: r for r in chat.formatted_digests(rows).collect()}
    for conv_id in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert got[conv_id]["n_turns"] == len(own)
        assert got[conv_id]["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (got[conv_id]["loss_chars"], got[conv_id]["loss_sha256"]) == (len(loss), sha(loss))
    formatted = chat.format_conversations(rows).filter("conv_id = 2").first()["formatted"]
    assert formatted == "<|im_start|>assistant\n<|im_sep|><|im_end|>\n"
    assert chat.formatted_digests(rows.limit(0)).count() == 0


def test_tokens_equal_the_library(spark, docs):
    ranks = bpe.read_ranks()
    encoder = bpe.Encoder(ranks)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})
    for row in bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    rng = random.Random(3)
    parts = ["a", "the", "'", "'re", "ll", " ", "  ", "\n", "é", "漢字", "12", "!", "====", "ing", " ", "🙂", "r", "e", "l"]
    for _ in range(1500):
        text, more, other = ("".join(rng.choices(parts, k=rng.randrange(n))) for n in (12, 5, 5))
        edited = bpe.EncodedText(encoder, text)
        edited.append(more)
        text += more
        assert edited.ids() == library.encode_ordinary(text)
        start = rng.randint(0, len(text))
        end = rng.randint(start, len(text))
        edited.replace(start, end, other)
        assert edited.ids() == library.encode_ordinary(text[:start] + other + text[end:])
    table = bpe.PrefixTable(encoder.vocabulary, b"unbeliev")
    table.append(b"ability")
    table.replace(2, 4, b"re")
    assert table.tokens() == bpe.PrefixTable(encoder.vocabulary, b"unreliev" + b"ability").tokens()


def test_simhash_groups(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {d: simhash.fingerprint(t) for d, t in docs.select("doc_id", "text").collect()}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {d: r["component_id"] for d, r in got.items()} == group
    assert {d: r["fingerprint"] for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_one_per_group_goes_by_text(spark):
    texts = [made_up(seed, 80) for seed in range(20, 26)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[4]), (8, texts[4]), (9, texts[4]), (3, texts[5]), (None, None), (None, "")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = [(r["doc_id"], r["text"]) for r in kept if r["text"]]
    assert len(kept) == 7 and len(named) == 6
    assert set(named) == {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (3, texts[5])}


def test_near_pairs_are_complete():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 300, np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
    found = {(int(i), int(j)) for x, y in simhash.near_pairs(a, b, 2) for i, j in zip(x, y)}
    assert found == set(zip(*map(lambda x: x.tolist(), np.nonzero(np.bitwise_count(a[:, None] ^ b[None]) <= 2))))


def test_connected_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r["node"], r["root"]) for r in connected(links).collect()} == {(i, 0) for i in range(1, 60)}
    assert connected(links.limit(0)).count() == 0


@pytest.mark.parametrize("length", [400, 120])
def test_repeated_substrings(docs, length):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.select("doc_id", "text").collect()]
    times = {}
    for _, data in rows:
        for at in range(len(data) - length + 1):
            times[data[at : at + length]] = times.get(data[at : at + length], 0) + 1
    expected = []
    for doc_id, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            if times[data[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected.append((doc_id, kept, int((gone[1:] & ~gone[:-1]).sum() + gone[0])))
    got = substrings.without_repeated_substrings(docs, length).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), len(r["removed"])) for r in got) == sorted(expected)


def test_repeated_passages(spark, docs):
    shared = "This made up passage has several words. And it goes on for a while longer. Then it ends with one more sentence."
    rows = spark.createDataFrame([(1, f"First text here. {shared} Own end of one.", "x"), (2, f"Other start of text. {shared} Other end.", "x"),
                                  (3, "And it goes on for a while longer. Nothing else is shared.", "x"), (None, shared, "x"), (4, None, "x")],
                                 "doc_id long, text string, removed string")
    got = {r["doc_id"]: r for r in passages.without_repeats(rows).collect()}
    assert got[1]["removed"] == [] and got[3]["removed"] == [] and got[None]["text"] == shared and got[4]["text"] is None
    assert got[2]["text"] == "Other start of text. Other end."
    assert [(s["start"], s["end"]) for s in got[2]["removed"]] == [(21, 22 + len(shared))]
    assert passages.without_repeats(docs).count() == docs.count()


def test_repeated_lines_of_any_length(spark):
    rows = [(1, "Read more\nFirst own line here.\nShare\nA short line of six words."), (2, "Second own line here.\nread  more\nNew\nA short line of six words.\nShare\nShare"),
            (3, "Please share. Read more or less of it.")]
    got = {r["doc_id"]: r["text"] for r in passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Second own line here.\nNew\n", 3: rows[2][1]}


def test_contamination(spark, docs):
    items = [(1, made_up(3, 90)), (2, "W12 é"), (3, None), (4, made_up(1, 300)[:300]), (2, "W12 é"), (None, made_up(2, 30)), (10, "w7")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item_id, text in items:
        words = split(text)
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item_id)
    got = decontamination.contamination_report(docs, benchmark).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    for row in got:
        words, hit, found = split(texts[row["doc_id"]]), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
        found -= {None}
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(found))
        assert row["items_sha256"] == sha(",".join(sorted(map(str, found))))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r["contaminated"] for r in got)
    assert not any(r["contaminated"] for r in decontamination.contamination_report(docs, benchmark.limit(0)).collect())
    assert decontamination.contamination_report(docs.limit(0), benchmark).count() == 0
    for row in decontamination.benchmark_matches(docs, benchmark, places=True).collect():
        covered = {w for m in row["matches"] for w in range(m["doc_word"], m["doc_word"] + m["words"])}
        assert len(covered) == row["n_hit"] and {m["item_id"] for m in row["matches"]} == set(row["item_ids"])


def test_text_shared_by_many_items_is_listed_once():
    shared = made_up(7, 40)
    targets = decontamination.Targets([(i, f"{shared} {made_up(100 + i, 20)}") for i in range(1000)])
    shard = decontamination.Shard([None, f"{shared} - " * 100, "", "other words"], targets)
    assert shard.hits().tolist() == [[1, 0, 4000]]
    assert shard.items().tolist() == [[1, i] for i in range(1000)]


def test_secrets(spark):
    # All credentials here are made up.
    rng = random.Random(9)
    token = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = {
        1: "é API_KEY: 'abcdef1' and secret=short token = x", 2: "AKIA" + "Q7" * 9 + " AKIASHORT", 3: "id " + "0a1b" * 7 + "g", 4: f"see {token} here",
        5: "secret=token: abcdefgh", 6: None, 7: "", 8: " ".join(f"some_ordinary_name internationalisation configuration_of_everything{i}" for i in range(60)),
    }
    rows = spark.createDataFrame([(d, t, 3, None) for d, t in texts.items()], "doc_id long, text string, n_chars int, secrets string")
    got = {r["doc_id"]: r for r in secret_scan.secret_report(rows).collect()}
    assert got[1]["spans"] == "assign:2:19" and got[2]["spans"] == "access:0:22" and got[3]["spans"] == "hex:3:31"
    assert got[4]["spans"] == "random:4:44" and [got[d]["spans"] for d in (5, 6, 7, 8)] == [""] * 4
    assert got[1]["base_sha256"] == sha("assign:2:19") and got[4]["base_sha256"] == sha("")
    masked = {r["doc_id"]: r for r in secret_scan.with_masked_secrets(rows).collect()}
    assert masked[1]["text"] == "é API_KEY: '[secret]' and secret=short token = x" and masked[1]["n_chars"] == len(masked[1]["text"])
    assert masked[8]["text"] == texts[8] and masked[8]["n_chars"] == 3 and masked[6]["text"] is None


def test_language_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    right, total = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97
    odd = spark.createDataFrame([(None, None, None), (1, "12 !", None), (2, "é", None)], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language.identify(odd, language.train(odd)).collect()} == {"und"}
    known = language.LanguageModel(["the cat and the dog"] * 20, ["en"] * 20)
    assert [r["lang_pred"] for r in language.identify(odd, known).orderBy("doc_id").collect()] == ["und", "und", "en"]


PAGE = """<html><head><title>No text</title></head><body><header>My site</header><div id="cookie-notice">We use cookies, and this notice is long enough to read.</div>
<div class="wrap"><article><header><h1>Title &amp; more</h1></header><p>First   part with a <a href="x">link</a>.<p><b>Bold<br><p>So.</p></article>
<div class="sidebar"><p>Something else that is long, with all the words that one may want to see in a text of its own.</p></div></div>
<section id="comments"><p>Great article! I have read it twice and it is wonderful in every way possible.</p></section><script>var a = "<p>x</p>";</script>
<form><label>Your name</label></form><footer>&copy; me</footer></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, PAGE, 5), (2, None, 5), (3, "", 5), (4, PAGE[:-600], 5)], "page_id long, html string, text int")
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert got[1] == "Title & more\nFirst part with a link.\nBold\nSo." and got[2] == got[3] == ""


def test_page_text_of_templates_with_telling_names():
    text = "<p>The first paragraph of this page is long enough to be read as a text of its own.</p><p>And so is the second one, which ends the page.</p>"
    plain = "The first paragraph of this page is long enough to be read as a text of its own.\nAnd so is the second one, which ends the page."
    for start in ('<body class="no-sidebar">', '<body class="sidebar">', '<body><div class="has-header-image">', '<body><div class="search"><div class="widget">'):
        assert page_text.main_text(f'<html>{start}{text}<div class="site-footer">All rights are with us, and this is a long line.</div>') == plain
    assert page_text.main_text(f'<body><article><header class="entry-header"><h1>A title</h1></header>{text}</article>') == f"A title\n{plain}"


def test_page_text_of_deeply_nested_elements():
    text = "A text that lies deep inside, and is long enough."
    for start, end in (('<div class="widget">', "</div>"), ("<span>", "</i>"), ("<b><ul><li>", "")):
        began = time.perf_counter()
        assert page_text.main_text(start * 10_000 + text + end * 10_000) == text
        assert time.perf_counter() - began < 5


def test_minimum_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randint(1, 7)
        scores = [rng.choice([-2, -1, 0, 1, 2]) * rng.random() for _ in range(size)]
        ties = [(rng.randrange(size), rng.randrange(size), rng.random()) for _ in range(8)]
        ties = [t for t in ties if t[0] != t[1]]

        def cost(side):
            return sum(abs(s) for s, content in zip(scores, side) if (s > 0) != content and s) + sum(w for a, b, w in ties if side[a] != side[b])

        best = min(cost([bool(mask >> i & 1) for i in range(size)]) for mask in range(1 << size))
        assert cost(page_text.content_side(scores, ties)) == pytest.approx(best)
