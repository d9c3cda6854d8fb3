"""Chat perspectives, main text, token shards, languages, vector search and secrets on small tables, odd rows included.

All texts, pages, dialogues and credentials here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa

from ledgerline.llm import language_id, main_text, perspectives, secret_scan, token_shards, tokens, vector_search


def test_every_participant_gets_the_dialogue(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 2, "bob", "Hi <|im_end|>"), (1, 1, "ann", "Hello"), (1, 1, "ann", "Hello"), (1, 3, "cy", None),
             (1, None, "bob", "late"), (2, 0, "system", "alone"), (3, 0, None, "who?"), (3, 1, "ann", "me"), (None, 0, "ann", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = perspectives.perspectives(table).collect()
    assert {(r["conv_id"], r["speaker"]) for r in found} == {(1, "ann"), (1, "bob"), (1, "cy"), (3, "ann")}
    ann = next(r for r in found if r["speaker"] == "ann" and r["part"] == 0 and r["conv_id"] == 1)
    assert ann["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=bob\nHi < |im_end|><|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
    )
    assert [ann["text"][s["start"] : s["end"]] for s in ann["loss_spans"]] == ["Hello<|im_end|>"]
    assert perspectives.perspectives(table.limit(0)).count() == 0


def test_long_dialogues_keep_their_system_turn_and_what_was_said(spark):
    turns = [(1, 0, "system", "Be kind.")] + [(1, n, "ann" if n % 2 else "bob", f"turn {n}") for n in range(1, 201)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    whole = {r["speaker"]: r for r in perspectives.perspectives(table).collect()}
    assert {r["n_turns"] for r in whole.values()} == {201} and set(whole) == {"ann", "bob"}
    said = [whole["ann"]["text"][s["start"] : s["end"]] for s in whole["ann"]["loss_spans"]]
    assert said == [f"turn {n}{perspectives.TURN_END}" for n in range(1, 201, 2)]
    parts = [r for r in perspectives.perspectives(table, part_turns=50).collect() if r["speaker"] == "bob"]
    assert len(parts) == 5 and all(r["text"].startswith(f"{perspectives.TURN_START}system\nBe kind.") for r in parts)
    assert sum(len(r["loss_spans"]) for r in parts) == 100


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    labelled = "<title>T</title><nav><a href='/'>Home page</a></nav><article><h1>Head</h1><p>" + "word " * 60 + "</p></article><footer>All rights</footer>"
    page = (
        '<html><head><title>No</title></head><body><nav><ul><li><a href="x>y">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>'
        "<div><h1>A &amp; B</h1><p>First <b>bo</b>ld\n  line<br>next.<aside>See also this</aside><p>Caf&eacute; ends here, with enough words to count."
        '<form><input name=q>Search now</form><script>var t = "</p>";</script></div><section id="comments"><p>I disagree with it all.</p></section><footer>(c)</footer>'
    )
    table = spark.createDataFrame([(n, labelled) for n in range(20)] + [(50, page), (51, None), (52, ""), (53, "just text"), (54, "<nav>only</nav>")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.with_main_text(table).collect()}
    assert found[50] == "A & B First bold line next. Café ends here, with enough words to count."
    assert found[0] == "Head " + " ".join(["word"] * 60)
    assert (found[51], found[52], found[53], found[54]) == ("", "", "just text", "")


def test_furniture_around_the_whole_page_leaves_its_article():
    weights = main_text.weights_of(main_text.count_pieces("<nav><a>Home</a></nav><article><p>" + "word " * 60 + "</p></article>"))
    article = "<article><header><h1>Head</h1></header><div>First part.</div><p>Second part.</p></article>"
    after = "<aside>See also</aside><section id='comments'><article><p>I disagree.</p></article></section>"
    for page in ('<div class="layout has-sidebar"><div>Top</div>{}</div>', "<body><form action='/'>{}</form></body>", '<main><div class="has-sidebar">{}</div></main>', "{}"):
        assert main_text.main_text(page.format(article + after), weights) == "Head First part. Second part.", page


def test_names_and_careless_markup_do_not_lose_an_article():
    weights = main_text.weights_of(main_text.count_pieces("<nav><a>Home</a></nav><article><p>" + "word " * 60 + "</p></article>"))
    text = "<p>One paragraph of text.</p><p>Another paragraph of text.</p>"
    head = "<html><head><meta charset=utf-8><title>A <b> title</title><style>p > a {}</style>"
    for page in (
        f'<article class="post hentry category-social">{text}</article>',
        f'<article class="has-sidebar">{text}</article>',
        f'<main class="content with-sidebar">{text}</main>',
        f"{head}<body><nav>Home</nav><article>{text}</article>",
        f"{head}</head><body><nav>Home</nav><article>{text}</article>",
        f"{head}<article>{text}</article>",
        f"<article><a title=it's href=/x></a>{text}</article><article class=comment>It's a comment.</article>",
        f'<article><img alt="a > b" src=\'x>y\'>{text}</article>',
    ):
        assert main_text.main_text(page, weights) == "One paragraph of text. Another paragraph of text.", page


def test_best_stretch_equals_a_search_over_all_stretches():
    weights = main_text.weights_of(main_text.count_pieces("<nav><a>Home</a> <a>News</a></nav><article><p>" + "word " * 60 + "</p></article>"))
    rng = random.Random(8)
    for _ in range(60):
        parts = [rng.choice([f"word{n} " * rng.randint(1, 4), "<p>", "<a>", "</a>", "<li>", "<br>"]) for n in range(25)]
        page = "".join(parts)
        scores = [(len(text.split()) * weights["word", "plain"] if what == "text" else weights.get((what, kind), main_text._UNSEEN)) for what, kind, text, _ in main_text.pieces(page)]
        texts = [text if what == "text" else " " if text else "" for what, _, text, _ in main_text.pieces(page)]
        spans = [(sum(scores[a:b]), "".join(texts[a:b])) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max(score for score, _ in spans)
        assert main_text.main_text(page, weights) in {" ".join(text.split()) for score, text in spans if abs(score - best) < 1e-9}


def test_lists_do_not_cut_an_article():
    menu = "<nav><ul>" + "<li><a href='/'>Home</a></li>" * 6 + "</ul></nav>"
    weights = main_text.weights_of(main_text.count_pieces(menu + "<article><p>" + "word " * 60 + "</p></article>" + menu))
    items = "<ul>" + "<li><a href='/'>one</a></li>" * 30 + "</ul>"
    listed, prose = " ".join(["one"] * 30), "Some words of prose."
    related = "<aside>" + items + "</aside>"
    for parts in ([items, prose], [prose, items], [prose, items, prose], [prose, related, prose]):
        page = f"{menu}<article>{''.join(f'<div>{p}</div>' for p in parts)}</article>{menu}"
        assert main_text.main_text(page, weights) == " ".join({items: listed, prose: prose}[p] for p in parts if p != related)


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 1000, 4097):
        slots = token_shards.permuted(np.arange(count), count)
        assert sorted(slots) == list(range(count))
    assert (token_shards.permuted(np.arange(1000), 1000, key=1) != token_shards.permuted(np.arange(1000), 1000, key=2)).any()


def test_token_shards_hold_every_text(spark, work_dir, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_SEQUENCES", 3)
    texts = ["short", "", None, "naïve café 東京 " * 900, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    index = token_shards.write_token_shards(docs, vocabulary, work_dir).orderBy("slot").collect()
    files = {}
    for folder, _, names in os.walk(work_dir + "/shards"):
        for name in names:
            if name.startswith("part-"):
                with open(os.path.join(folder, name), "rb") as file:
                    files[int(folder.rpartition("=")[2])] = file.read()
    assert [r["slot"] for r in index] == list(range(len(index))) and set(files) == {r["shard"] for r in index}
    with open(vocabulary, "rb") as file:
        encoding = token_shards._encoding(file.read())
    sequences = spark.read.parquet(work_dir + "/sequences").collect()
    records = {files[r["shard"]][r["offset"] : r["offset"] + token_shards.STRIDE - 1] for r in index}
    assert records == {bytes(r["tokens"]) for r in sequences}
    stream = np.frombuffer(b"".join(bytes(r["tokens"]) for r in sorted(sequences, key=lambda r: (r["task"], r["nth"]))), "<u2")
    parts = np.split(stream, np.flatnonzero(stream == token_shards.END_OF_TEXT) + 1)
    assert sorted(encoding.decode(p[:-1].tolist()) for p in parts if len(p) > 1) == sorted(t for t in texts if t)
    assert token_shards.write_token_shards(docs.limit(0), vocabulary, work_dir + "/none").count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "wh", "er"], "bb": ["ción", "os", "ñe", "ll"], "cc": ["sch", "ung", "ü", "ein"]}
    rows = [(n, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang) for n in range(600) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "aa"), (902, rows[0][1], None)], "doc_id long, text string, lang string")
    found = language_id.with_language(docs.selectExpr("*", "1 AS score")).withColumn("held", language_id.held_out()).collect()
    held = [r for r in found if r["held"] and r["doc_id"] < 900]
    assert len(held) > 60 and np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.97
    others = {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] >= 900}
    assert others == {900: "und", 901: "und", 902: rows[0][2]} and all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language_id.with_language(docs.where("lang IS NULL")).collect()} == {"und"}


def test_gradients_match_differences():
    network, rng = language_id.Network(3, units=4), np.random.default_rng(0)
    codes, labels = rng.integers(0, 256, (6, 5)), rng.integers(0, 3, 5)

    def loss():
        found = network.probabilities(network.states(codes).astype(np.float64))
        return -np.log(found[:, labels, np.arange(5)]).mean()

    for name, gradient in network.gradients(codes, labels).items():
        table = getattr(network, name)
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        table[place] += 0.01
        above = loss()
        table[place] -= 0.02
        below = loss()
        table[place] += 0.01
        assert abs((above - below) / 0.02 - gradient[place]) < 0.02 * abs(gradient[place]) + 1e-4, name


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (400, 16)).astype(np.float32)]
    vectors[3] = vectors[40] = vectors[41] = vectors[20]  # ties
    rows = [*enumerate(vectors), (500, None), (520, [None] * 16), (540, [float("nan")] * 16), (560, [float("inf")] * 16)]
    table = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * np.array(vectors))
    expected = []
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        best = [int(n) for n in np.lexsort((np.arange(400), -scores)) if n != query][:20]
        expected += [(query, rank, n, int(scores[n])) for rank, n in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    again = table.unionByName(table.where("vec_id IN (20, 41)"))  # a repeated query and a repeated candidate
    assert [tuple(r) for r in vector_search.nearest(again.where("vec_id % 20 = 0"), again).orderBy("query_id", "rank").collect()] == expected


def test_secrets_equal_plain_regular_expressions(spark):
    rng = random.Random(5)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = [f'é {w} = "{rng.randbytes(20).hex()}" and token: short, secret: api_key: abcdefgh' for w in ("Token", "API_KEY", "passwd") for _ in range(20)]
    texts += [f"AKIA{'B7' * 8} {rng.randbytes(16).hex()}", None, "", f"look {key} here", "internationalization_of_configuration_parameters"]
    parts = ["config", "param", "nation", "order", "value", "index", "table", "query", "user", "total"]
    shapes = [str.lower, str.title, str.upper, lambda w: f"{w}_{rng.randint(1, 99)}", lambda w: f"{w}-{rng.choice(parts)}"]
    texts += [" ".join(rng.choice(shapes)(rng.choice(parts) + rng.choice(parts)) for _ in range(100)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.secrets(docs).select("doc_id", secret_scan.listed("assign", "access", "hex").alias("base"), "random").collect()}
    patterns = (("assign", secret_scan.ASSIGNMENT), ("access", r"AKIA[A-Z0-9]+"), ("hex", r"[0-9a-f]+"))
    for n, text in enumerate(texts):
        spans = []
        for order, (kind, pattern) in enumerate(patterns):
            for m in re.finditer(pattern, text or "", re.A):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        assert found[n]["base"] == ",".join(s for _, _, s in sorted(spans)), text
    assert [tuple(s) for s in found[63]["random"]] == [(5, 45)] and not found[64]["random"]


def test_a_text_with_very_many_secrets(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "PRIOR_ODDS", 1e9)  # every long token counts as random
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n))
    # Made-up credentials; every other one is held by no pattern.
    parts = [f"token={draw(24)}" if n % 2 else draw(32) for n in range(100_000)]
    docs = spark.createDataFrame([(1, " ".join(parts)), (2, "some ordinary words here " * 50), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.secrets(docs).collect()}
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    spans = [(int(end) - len(p), int(end)) for p, end in zip(parts, ends)]
    assert [tuple(s) for s in found[1]["assign"]] == spans[1::2]
    assert [tuple(s) for s in found[1]["random"]] == spans[::2]
    assert not found[2]["random"] and not found[3]["assign"]


def test_tokens_do_not_depend_on_where_scanning_stops(monkeypatch):
    texts = pa.array(["Some words, here", None, "", "some WORDS"] * 50)
    whole, bounds = tokens.token_hashes(texts)
    monkeypatch.setattr(tokens, "SCAN_BYTES", 7)
    parts, again = tokens.token_hashes(texts)
    assert (whole == parts).all() and (bounds == again).all() and whole[0] == whole[3] and whole[1] != whole[4]
