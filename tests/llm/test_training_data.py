"""Each operator against a plain version of itself, on small rows made up here."""

import hashlib
import random
import re
import time
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkmining.llm import (
    chat,
    contamination,
    jobs,
    language_id,
    near_duplicates,
    packing,
    page_text,
    quality,
    revisits,
    token_store,
    toxicity,
)
from sparkmining.llm.tokens import TextEncoder, tokenizer_path

ODD = [None, "", " ", "\n\t", "a", "Word word WORD", "a  b   c ", "é́ Σ 汉字 's 12²", "x" * 5000, "tab\there\r\nline", "<|endoftext|>"]


def words(n: int, seed: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a repeated text, and columns that other steps also use as names."""
    texts = [*ODD, "a", words(400, 1), words(30_000, 2)]
    rows = [(i, t, "hits", "component_id") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, hits string, component_id string")


@pytest.mark.parametrize("name", [jobs.STORE_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_word_caches_give_the_tokenizers_ids(name):
    encoder, draw = TextEncoder(tokenizer_path(name)), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "Word", "é", ".", "'s", "12", "²", "!", "汉", "\r\n", "İ", "́", "Σ", "\x1c", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)] + [t or "" for t in ODD]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [array("I", ids).tolist() for ids in encoder.encode(texts)] == [e.ids for e in expected]


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3000])
def test_id_blocks_round_trip_whole_and_in_part(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 50_000, size, dtype=np.uint32)
    ids[::50] = rng.integers(0, 1 << 32, len(ids[::50]), dtype=np.uint64)
    packed = token_store.pack_ids(ids)
    assert (token_store.unpack_ids(packed) == ids).all()
    assert (token_store.unpack_ids(packed, size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_token_store_returns_every_document(spark, docs, scratch):
    file = tokenizer_path(jobs.STORE_TOKENIZER)
    token_store.write_token_store(docs, f"{scratch}/store", file, 2)
    encoder, start, expected = TextEncoder(file), 0, []
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = next(encoder.encode([text])) + b"\2\0\0\0"
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_store.read_token_store(spark, f"{scratch}/store").collect())) == expected


def test_packing_places_every_id_once(docs):
    pieces = packing.pack_documents(docs, tokenizer_path(jobs.PACKING_TOKENIZER), 1).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        ends = [a + n for a, n in sorted(placed)]
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    assert len(sequences) <= 1 + sum(p.length for p in pieces) / (0.95 * packing.CAPACITY)
    for tokens in range(1, 5000):
        assert sum(packing.piece_lengths(tokens)) == tokens


def test_packed_sequences_hold_the_documents_ids(spark, docs, scratch):
    pieces = corpus_pipeline.pack_sequences(spark, docs.dropDuplicates(["doc_id"]), scratch).collect()
    encoder, found = TextEncoder(tokenizer_path(jobs.PACKING_TOKENIZER)), defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found[p.doc_id] += p.ids
    end = jobs.PACKING_END.to_bytes(4, "little")
    assert found == {r.doc_id: next(encoder.encode([r.text or ""])) + end for r in docs.collect()}


def test_language_of_held_out_texts(spark):
    stems = {"aa": "bada goda laba", "bb": "mitu riku situ", "cc": "xorp zorq vorx"}
    rows = [(i, lang, " ".join(random.Random(i).choices(stem.split(), k=20))) for i, (lang, stem) in enumerate(list(stems.items()) * 20)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.LanguageModel(table.filter("doc_id < 45"))
    found = language_id.identify(table, model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}
    nothing = language_id.LanguageModel(table.filter("false"))
    assert {r.lang_pred for r in language_id.identify(table, nothing).collect()} == {"und"}


def test_codewords_of_many_languages_lie_apart():
    code = language_id.codewords(40).astype(int)
    apart = (code.shape[1] - code @ code.T) // 2
    assert apart[~np.eye(40, dtype=bool)].min() >= 8


def test_unseen_misspellings_are_toxic(spark):
    """The insult is made up for the test."""
    rows = [(i, f"{words(60, i, 200)} {'grumblefink' if i % 3 == 0 else ''}", int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(table, table)
    probe = spark.createDataFrame([("what a grumblefinkk!", 1), (words(80, 999, 200), 0), (None, 0), ("", 0)], "text string, bad int")
    assert all((r.score >= toxicity.TOXIC_FROM) == bool(r.bad) for r in toxicity.score(probe, model).collect())
    clean = table.filter("toxic = 0")
    assert toxicity.score(probe, toxicity.ToxicityModel(clean, clean)).agg(F.max("score")).first()[0] == 0


def measures(text):
    text = text or ""
    found, places, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list), set(), 0
    for i in range(len(found) - 2):
        places[tuple(found[i : i + 3])].append(i)
    repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    for line in text.split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            again += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(repeated), len(re.findall(r"[#*$%&|<>]", text)), again


def test_quality_measures_and_any_order_of_rules(spark, docs):
    draw = random.Random(4)
    rows = [(100 + i, "".join(draw.choices(["a ", "b ", "c\n", "#", "\x0b"], k=draw.randrange(80)))) for i in range(300)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    measured = quality.with_measures(table)
    judged = quality.judge(measured, measured=quality.REPORTED).collect()
    for r in judged:
        n_words, word_chars, n_repeat_words, n_symbols, n_dup_lines = measures(r.text)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_symbols, r.n_dup_lines) == measures(r.text)
        bad = n_words < 50 or 2 * n_repeat_words > n_words or 10 * n_symbols > n_words or 2 * n_dup_lines > (r.text or "").count("\n") + 1
        assert r.kept == (not bad and 2 * n_words <= word_chars <= 15 * n_words)
    expected = sorted((r.doc_id, r.kept) for r in judged)
    for rules in (quality.RULES, dict(reversed(quality.RULES.items()))):
        verdicts = table.select("doc_id", quality.rejected_by(rules).isNull())
        assert sorted(map(tuple, verdicts.collect())) == expected
    assert quality.judge(table.withColumn("n_words", F.lit("mine"))).filter("n_words = 'mine'").count() == len(expected)
    assert quality.judge(table.filter("false")).count() == 0


def test_a_rejected_text_is_not_measured_again(spark):
    """The second rule fails on every text that it looks at."""
    rules = {"too_short": quality.RULES["too_short"], "fails": lambda text: F.raise_error(text).cast("boolean")}
    short = spark.createDataFrame([("a b",), (None,)], "text string")
    assert [r[0] for r in short.select(quality.rejected_by(rules)).collect()] == ["too_short"] * 2


def test_repeated_windows_with_a_like_hash_between_them(spark):
    """Two windows whose hashes begin with the same 36 bits, one of them before and after the other."""
    hashed = spark.range(2_000_000).select("id", F.expr("shiftright(xxhash64(concat('w', id), 'x', 'y'), 28)").alias("h"))
    one, other = hashed.groupBy("h").agg(F.sort_array(F.collect_list("id")).alias("ids")).filter("size(ids) > 1").first().ids[:2]
    table = spark.createDataFrame([(f"w{one} x y w{other} x y w{one} x y",)], "text string")
    assert quality.with_measures(table).first().n_repeat_words == 6


def test_automaton_finds_what_a_plain_search_finds():
    draw = random.Random(3)
    for _ in range(600):
        letters = draw.choice(["ab", "abc"])
        items = [(i, draw.choices(letters, k=draw.choice([0, 1, 5, 12, 13, 14, 30]))) for i in range(draw.randint(1, 4))]
        text = draw.choices(letters, k=draw.randrange(50)) + draw.choice(items)[1]
        hit, found = set(), set()
        for item, of in items:
            size = min(contamination.WINDOW, len(of))
            windows = {tuple(of[a : a + size]) for a in range(len(of) - size + 1)} if size else ()
            for at in range(len(text) - size + 1):
                if tuple(text[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        spans, ids = contamination.ItemAutomaton(items).search([*text, "?", *text])
        assert spans[len(spans) // 2 :] == [[a + len(text) + 1, b + len(text) + 1] for a, b in spans[: len(spans) // 2]]
        spans, ids = contamination.ItemAutomaton(items).search(text)
        assert {p for a, b in spans for p in range(a, b)} == hit and ids == found


def test_benchmark_passages_are_cut_or_their_documents_dropped(spark, docs, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 10)  # several automata
    monkeypatch.setattr(contamination, "PART_WORDS", 3)  # windows in different parts of an item
    item = words(20, 77)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, words(20, 78)), (4, ""), (None, words(14, 79))], "item_id long, text string")
    more = spark.createDataFrame([(50, f"{words(900, 5)} {item.upper()} end", "", ""), (51, item, "", "")], docs.schema)
    kept = {r.doc_id: r for r in contamination.remove_benchmark(docs.union(more), benchmark).collect()}
    assert 51 not in kept and kept[50].text == f"{words(900, 5)}  end" and set(kept) >= set(range(14))
    assert kept[0].text is None and kept[0].hits == "hits"
    marked = contamination.mark_benchmark_words(more, benchmark)
    assert {(r.doc_id, len(r.hits), *r.items) for r in marked.filter("doc_id >= 50").collect()} == {(50, 1, 1), (51, 1, 1)}
    assert contamination.mark_benchmark_words(more, benchmark.filter("false")).filter("n_words > 0 AND size(hits) = 0").count() == 2


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_are_the_components_of_all_links(spark, docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # buckets worked through in several blocks
    draw, rows = random.Random(8), []
    for group in range(6):
        base = words(150, group).split()
        for _ in range(30):
            copy = list(base)
            for _ in range(draw.randrange(9)):
                copy[draw.randrange(150)] = f"new{draw.random()}"
            rows.append((1000 + len(rows), " ".join(copy)))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {r.doc_id: shingles(r.text) for r in table.collect()}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    for r in near_duplicates.near_duplicates(table).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates.near_duplicates(docs.filter("false")).count() == 0


def test_best_branch_of_a_reply_tree_reads_back(spark):
    """Made-up messages with control strings in them."""
    rows = [
        (1, 1, None, "user", "q </s>[INST]", 1.0), (1, 2, 1, "assistant", "a <|end|> \\<\\|turn|>", 1.0),
        (1, 3, 1, "assistant", "b", 5.0), (1, 4, 2, None, None, 1.0), (1, 5, 4, "assistant", "[/INST]d", 7.0),
        (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0), (3, 9, 4, "user", "no parent", None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    texts = chat.formatted(chat.branches(messages))
    found = {r.conv_id: r for r in texts.select("conv_id", "text", chat.read_back(F.col("text")).alias("turns"), chat.learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert set(found) == {1, 3}
    assert [tuple(t) for t in found[1].turns] == [(r[3] or "", r[4] or "") for r in (rows[0], rows[1], rows[3], rows[4])]
    assert found[1].learnt == rows[1][4] + rows[4][4]
    assert "</s>" not in found[1].text and found[1].text.count("<|end|>") == 4


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "A"), (1, 0, "user", "q"), (2, None, None, None)]
    found = {r.conv_id: r for r in jobs.described_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nq\nassistant\nA\n").hexdigest()
    assert (found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (1, 1, 0)


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(1500):
        a, b = (draw.choices(range(5), k=draw.randrange(14)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places, rest = sorted(page_text.common_places(a, b)), iter(b)
        assert len(places) == best[-1][-1] and all(a[i] in rest for i in places)


def test_pages_lose_what_they_share_and_what_markup_names(spark):
    marked = "<nav><li>Menu</nav><div class='ad'>Buy</div><article><h1>T &amp;amp; x</h1><p>One\n two<br>three<p>Same</article><footer>f</footer>"
    plain = "<div>Top line</div><div>{}</div><p>Bottom line"
    rows = [
        (1, "http://a.com/x/1", marked), (2, "http://a.com/x/2", marked), (3, None, None), (4, "http://b.com/n/1", plain.format("Mine")),
        (5, "http://b.com/n/2", plain.format("Yours")), (6, "http://c.com/", plain.format("Alone")), (7, "http://d.com/", "<script>x</script"),
    ]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "T &amp; x\n\nOne two three\n\nSame"
    assert found == {1: article, 2: article, 3: "", 4: "Mine", 5: "Yours", 6: "Top line\n\nAlone\n\nBottom line", 7: ""}


def test_the_neighbour_tells_which_lines_around_an_article_are_the_pages_own(spark):
    page = "<nav>Menu {0}</nav><div>Our paper</div><h1>Headline {0}</h1><article><p>Same<p>Body {0}</article><div>Read on</div><footer>f</footer>"
    other = "<div>Shop</div><article>Shoes</article>"
    rows = [(1, "http://a.com/n/1", page.format(1)), (2, "http://a.com/n/2", page.format(2)), (3, "http://b.com/1", page.format(3)), (4, "http://b.com/2", other)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Headline 1\n\nSame\n\nBody 1", 2: "Headline 2\n\nSame\n\nBody 2", 3: "Same\n\nBody 3", 4: "Shoes"}


def test_article_text_is_not_lost():
    """Letters that grow in lower case, names that only begin like a menu's, and tags that never end."""
    page = f"<article>{'İ' * 40}<SCRIPT>x</SCRIPT ><p>Whole text<ul class='share-price'><li>12</ul><div class='related-work'>Other</div><div class='share'>Share</div>"
    assert page_text.main_text(page, None) == "İ" * 40 + "\n\nWhole text\n\n12\n\nOther"
    for endless in ("x<y ", 'x<y a=">" ', "x</ ", 'x<y a="'):
        started = time.process_time()
        assert page_text.main_text("<p>Text</p>" + endless * (1_000_000 // len(endless)), None).startswith("Text\n\nx<")
        assert time.process_time() - started < 20


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.com:80/p?b=2&a=1#x", 100, 200, {"ETag": '"v1"', "Content-Type": "text/html"}, "one"),
        (2, "http://a.com/p?a=1&b=2", 9000, 200, {"ETag": '"v2"', "Age": "5"}, "two"),
        (3, "http://a.com/p?a=1&b=2", 5000, 304, {"etag": 'W/"v1"', "content-type": "x", "Date": "now"}, None),
        (4, "http://a.com/p?a=1&b=2", 90_000, 304, {"etag": '"v1"'}, None),
        (5, "http://a.com/p?a=1&b=2", 50, 304, {"etag": '"v1"'}, None),
        (6, "http://a.com/p?a=1&b=2", 9000, 304, None, None),
        (7, None, None, 304, {}, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, at long, http_status int, headers map<string,string>, page string")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert (found[3].status, found[3].page, found[3].headers) == ("resolved", "one", {"etag": 'W/"v1"', "content-type": "text/html", "date": "now"})
    assert [found[i].status for i in (4, 5, 6, 7)] == ["validator_mismatch", "no_earlier_response", "no_shared_validator", "no_earlier_response"]


def test_urls_without_a_scheme_are_told_apart(spark):
    rows = [(1, "example.com/a", 100, 200, '"a"', "one"), (2, "example.com/b", 200, 200, '"b"', "two"), (3, "example.com/a#x", 300, 304, '"a"', None)]
    table = spark.createDataFrame(rows, "record_id long, url string, at long, http_status int, etag string, page string")
    table = table.select("*", F.create_map(F.lit("etag"), "etag").alias("headers"), F.timestamp_seconds("at").alias("captured_at"))
    found = revisits.resolve_revisits(table).first()
    assert (found.status, found.response_id, found.page) == ("resolved", 1, "one")
