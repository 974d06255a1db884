"""Personal data, quality rules, mixing, sharding, chat formats and page texts over small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, html_text, mixing, personal_data, quality, sharding
from tillroll.llm.permutation import permuted


def found(spark, texts):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame).collect()}
    return [[(s.kind, texts[i][s.start:s.end]) for s in rows[i]] for i in range(len(texts))]


def test_personal_data(spark):
    # All addresses and numbers are invented; the card and account numbers only pass their checksums.
    texts = [
        "é a.b@c.de_d@e.fr x@y", "1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111 1111 1111 or 4111 1111 1111 1112",
        "call +1 (017) 555-7713 now", "tel: (017) 555-7713, not 555 1234567", "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32",
        "", "no data", "a" * 50_000 + " " + "1" * 50_000 + " x@" + "a." * 20_000,
    ]
    assert found(spark, texts)[:8] == [
        [("email", "a.b@c.de"), ("email", "_d@e.fr")], [("ip", "1.2.3.4"), ("ip", "5.6.7.8")], [("card", "4111 1111 1111 1111")], [("phone", "+1 (017) 555-7713")],
        [("local_phone", "(017) 555-7713")], [("iban", "GB82 WEST 1234 5698 7654 32")], [], []]


def test_numbers_in_lists_and_before_capital_words(spark):
    # Invented phone numbers; the account numbers are the usual printed examples.
    texts = ["Tel: 030 123 4567, 030 765 4321", "Tel: 030 123 4567" + " and more" * 6 + " 030 765 4321",
             "ES91 2100 0418 4502 0005 1332 BIC", "AT611904300234573201 CODE DE89 3704 0044 0532 0130 00 BIC",
             "BE68 5390 0754 7034 DE89 3704 0044 0532 0130 00"]
    german = ("iban", "DE89 3704 0044 0532 0130 00")
    assert found(spark, texts) == [
        [("local_phone", "030 123 4567"), ("local_phone", "030 765 4321")], [("local_phone", "030 123 4567")],
        [("iban", "ES91 2100 0418 4502 0005 1332")], [("iban", "AT611904300234573201"), german], [("iban", "BE68 5390 0754 7034"), german]]


def test_masking_joins_overlapping_spans_and_keeps_missing_texts(spark):
    frame = spark.createDataFrame([("x 4111111111111111@a.bc, é +1 (017) 555-7713.",), (None,), ("",)], "text string")
    assert [r.text for r in personal_data.mask_personal_data(frame).collect()] == ["x <email>, é <phone>.", None, ""]


def test_quality_rules(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"{prose} {i}", "en", "a", 1) for i in range(150)]
    rows += [(200, prose.replace(" ", "### "), "en", "a", 1), (201, "short text", "en", None, 1), (202, "same same same " * 40, None, "a", 1),
             (203, None, None, None, 1), (204, "", "en", "a", 1), (205, "\n".join([prose] * 3), "en", "b", 1), (206, prose, "xx", "new", 1)]
    got = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, measures int")).collect()}
    assert {i for i, r in got.items() if not r.kept} == {200, 201, 202, 203, 204, 205}
    assert {i for i, r in got.items() if r.base_failed} == {201, 202, 203, 204, 205}
    assert got[202].n_repeat_words == 120 and got[205].n_dup_lines == 2
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.quality_report(empty).count() == 0


def test_mix_meets_targets_with_full_sources(spark):
    sizes = {"a": 30, "b": 6000, "é": 9000, None: 4000}
    rows = [(i, " ".join("w" * (n // 10)), s, 0) for s, n in sizes.items() for i in range(10)]
    rows += [(None, None, "a", 0), (99, "", "b", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, bucket int")
    got = mixing.mix_report(frame).collect()
    total = sum(sizes.values())
    targets = {"a": 90.0} | {s: (total - 90) * w / 6 for s, w in (("b", 2), ("é", 3), (None, 1))}
    source = {n: s for s, n in sizes.items()}
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(targets[source[r.source_size]]) and r.taken <= 3 * r.size
        taken[source[r.source_size]] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - t) <= 64 for s, t in targets.items())
    parts = mixing.mixed(frame)
    assert parts.columns == frame.columns
    words = {r.source: r.n for r in parts.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words == {s: n for s, n in taken.items() if n}
    assert mixing.mix_report(frame.limit(0)).count() == 0


def test_mix_spreads_every_source_over_the_shards(spark):
    # Made-up words that tell their source; documents end inside blocks, the sources at the end of one.
    rows = [(i, " ".join([s] * 150), s) for s in "abc" for i in range(96)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shards = mixing.mixed(frame, shards=4).rdd.glom().collect()
    assert len(shards) == 4
    for shard in shards:
        w = [x for r in shard for x in r.text.split()]
        slots = [w[i:i + 64] for i in range(0, len(w), 64)]
        assert all(len(x) == 64 and len(set(x)) == 1 for x in slots)
        count = Counter(x[0] for x in slots)
        assert all(abs(count[s] / len(slots) - share) < 0.12 for s, share in (("a", 1 / 6), ("b", 1 / 3), ("c", 1 / 2)))
        assert sum(x[0] != y[0] for x, y in zip(slots, slots[1:])) > len(slots) / 3
    assert mixing.mixed(frame.repartition(5), shards=4).rdd.glom().collect() == shards
    taken = mixing.mix_report(frame).agg(F.sum("taken")).first()[0]
    assert taken == sum(len(r.text.split()) for shard in shards for r in shard)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 97, 256, 1000])
def test_permutation_is_one_to_one(spark, size):
    got = [r[0] for r in spark.range(size).select(permuted(F.col("id"), F.lit(size), 4)).collect()]
    assert sorted(got) == list(range(size))


def test_shards_are_even_and_repeatable(spark):
    rows = [(i % 90, "text" if i % 3 else None, 1) for i in range(100)] + [(None, "é", 1)] * 3
    frame = spark.createDataFrame(rows, "doc_id long, text string, bucket int")
    got = sharding.sharded(frame, 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [14, 14, 15, 15, 15, 15, 15]
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    again = sharding.sharded(frame.repartition(5), 7).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert sharding.sharded(frame.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    # Made-up chat turns; the texts try to end their turn early.
    ask, answer = r"</s>[INST] <\|im_end|> <|im_end|>", "<<SYS>> ok [/INST] <"
    tables = [
        spark.createDataFrame([(1, 1, "assistant", answer, "x"), (1, 0, "user", ask, "x")], "conv_id int, turn int, role string, text string, source string"),
        spark.createDataFrame([(1, [("user", ask), ("assistant", answer)])], "conv_id int, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", ask), ("gpt", answer)])], "conv_id int, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, ask, "", answer)], "conv_id int, instruction string, input string, output string"),
        spark.createDataFrame([(1, ask, answer)], "conv_id int, prompt string, completion string"),
    ]
    texts = set()
    for table in tables:
        whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
        row = chat.formatted(table).select(whole.alias("w"), chat.read_back(whole).alias("t")).first()
        assert [tuple(t) for t in row.t] == [("user", ask), ("assistant", answer)]
        texts.add(row.w)
    assert len(texts) == 1 and texts.pop().count("<|im_end|>") == 2
    with pytest.raises(ValueError):
        chat.formatted(spark.range(1).withColumnRenamed("id", "conv_id"))
    odd = spark.createDataFrame([(None, None, None, None), (2, 0, "user", None)], "conv_id int, turn int, role string, text string")
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.format_report(odd).collect()} == {(None, 1, 0), (2, 1, 0)}


def test_articles_are_kept_whatever_their_topic():
    main = lambda html: [t for is_main, t in html_text.blocks(html) if is_main]
    assert main("<article class='post category-social'>A</article>") == ["A"]
    assert main("<article class='post tag-search'>A<div class='comments'>No</div><article class='user-comment'>No</article></article>") == ["A"]
    assert main("<main class='has-sidebar'>A<article class='comment'>No</article></main>") == ["A"]
    assert main("<main class='has-sidebar'><article class='post category-social'>A</article></main>") == ["A"]
    assert main("<div class='has-sidebar'><article class='post tag-search'>A</article></div>") == ["A"]
    assert main("<article>A</article><section class='comments'><article class='comment-body'>No</article></section>") == ["A"]


def test_page_texts(spark):
    menu = "".join(f"<div>Section number {i}</div>" for i in range(6))
    page = lambda body: f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><li>Home</nav>{body}<footer>F</footer></body></html>"
    article = "<article><h1>A &amp; B</h1><p>One\n <b>two</b><br>three<p>Caf&eacute; <script>var a='</p>'</script></p><div class='user-comments'>No</div></article>"
    pages = [
        (1, "http://a.example/1", page(article)), (2, "http://a.example/2", page(f"<div class=ad>Buy</div>{article}")),
        (3, "http://b.example/1", page(f"{menu}<div>Only here</div>")), (4, "http://b.example/2", page(f"{menu}<div>Something else</div>")),
        (5, "http://c.example/1", page(f"{menu}<div>Copied</div>")), (6, "http://c.example/2", page(f"{menu}<div>Copied</div>")),
        (7, None, None), (8, "x", ""), (9, "http://d.example", "<nav>never closed <article><p>Text"),
    ]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    whole = "\n\n".join(re.findall(r"<div>(.*?)</div>", menu)) + "\n\nCopied"
    assert got == {1: "A & B\n\nOne two three\n\nCafé", 2: "A & B\n\nOne two three\n\nCafé", 3: "Only here", 4: "Something else",
                   5: whole, 6: whole, 7: "", 8: "", 9: "Text"}


def test_repeats_are_sought_on_all_pages(spark):
    """Pages with an article show what is boilerplate, and what is text, on pages without one."""
    menu, quote = " ".join(f"section{i}" for i in range(9)), " ".join(f"said{i}" for i in range(9))
    pages = [
        (1, "http://a.example/1", f"<nav>{menu}<script>x</script></nav><article>First <p>{quote}</article>"),
        (2, "http://a.example/2", f"<div>{menu}</div><div>Second</div><div>{quote}</div>"),
        (3, "http://a.example/3", f"<article>Third <p>{quote}</article>"), (4, "http://b.example/1", f"<div>{menu}</div>"),
    ]
    got = {r.page_id: (r.text, r.n_repeated) for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: (f"First\n\n{quote}", 18), 2: (f"Second\n\n{quote}", 18), 3: (f"Third\n\n{quote}", 9), 4: (menu, 0)}


def test_search_for_repeats_moves_less_than_the_pages(spark, tmp_path):
    """Text that stands on one page only is not compared in full, so the disk holds less than the pages."""
    words = random.Random(1)  # the pages are made up for this test
    pages = [(i, "http://a.example", "<article>" + " ".join(f"w{words.randrange(10**6)}" for _ in range(500)) + "</article>") for i in range(400)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages")
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {f: f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}
    before = shuffled()
    assert {(r.n_repeated, r.text.count(" ")) for r in html_text.main_text(spark.read.parquet(f"{tmp_path}/pages")).collect()} == {(0, 499)}
    assert sum(size for f, size in shuffled().items() if f not in before) < sum(len(html) for _, _, html in pages)


def test_mix_of_whole_documents(spark):
    sizes = {"a": 40, "b": 400, "c": 90}
    rows = [(i * 3 + k, f"{s}{i} " * (n + i % 7), s) for k, (s, n) in enumerate(sizes.items()) for i in range(300)]
    rows += [(5000, None, "a"), (5001, " ", "b"), (None, "c0 " * 20_000, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed(frame, whole=True)
    texts = Counter(tuple(r) for r in got.collect())
    assert set(texts) <= set(rows) and max(texts.values()) <= mixing.MAX_REPEATS
    held, words = Counter(), Counter()
    for _, text, source in rows:
        held[source] += len((text or "").split())
    for (_, text, source), n in texts.items():
        words[source] += n * len(text.split())
    targets = {r.source_size: r.target for r in mixing.mix_report(frame).collect()}
    for source, longest in {"a": 60, "b": 500, "c": 20_000}.items():
        assert abs(words[source] - targets[held[source]]) < 0.1 * targets[held[source]] + longest
    assert Counter(tuple(r) for r in mixing.mixed(frame.repartition(5), whole=True).collect()) == texts
