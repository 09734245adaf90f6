import re
import time
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import quality_rules, source_mixing
from tidewater.llm.main_text import extract_main_text, main_text
from tidewater.llm.tokens import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(docs, texts):
    got = {r["doc_id"]: r["q"] for r in docs.select("doc_id", quality_rules.quality(F.col("text")).alias("q")).collect()}
    for i, text in texts:
        text = text or ""
        w = WORD.findall(text)
        runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        often = Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        q = got[i]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"], q["n_dup_lines"]) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert q["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w)) and not (q["base_failed"] and q["kept"])


def test_quality_keeps_prose_and_drops_junk(spark, no_docs):
    prose = " ".join(f"{w} {a}{b}" for w, a, b in zip("the of and to in".split() * 20, "walk read swim sing".split() * 25, map(str, range(100))))
    made_up = [(1, prose), (2, re.sub(r"(\w+)", r"\1###", prose)), (3, prose.upper() + "!!"), (4, None)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string")
    assert [r["doc_id"] for r in quality_rules.keep_good(docs).collect()] == [1]
    assert quality_rules.keep_good(no_docs).count() == 0


def test_targets_share_the_total_and_respect_the_limit(spark):
    sizes = {None: 10, "a": 1000, "b": 1, "c": 500, "Z": 0, "é": 20}
    got = {r["source"]: r["target"] for r in source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["Z", "a", "b", "c", "é", None], [1, 2, 3, 1, 2, 3]))
    full, total = set(), sum(sizes.values())
    while True:  # shares the excess again and again
        level = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        above = {s for s, w in weights.items() if s not in full and level * w > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for s, w in weights.items():
        assert abs(got[s] - (3 * sizes[s] if s in full else level * w)) < 1e-6


def test_long_documents_do_not_carry_a_source_off_its_target(spark):
    sizes = [20_000, 9_000, 9_000, 5_000] + [100 + i for i in range(300)]
    rows = [(i, source, "w " * n) for source in "abcd" for i, n in enumerate(sizes)]
    taken = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    by_source = taken.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] / r["target"] - 1) < 0.01 for r in by_source.collect())


def test_each_seed_draws_with_the_fraction_as_probability(spark):
    seeds = spark.range(8).select(F.col("id").cast("int").alias("seed"))
    drawn = spark.range(4000).join(seeds).select("seed", source_mixing._gets_further_copy(F.col("id"), F.col("seed"), F.lit(0.4)).cast("int").alias("taken"))
    parts = [r["part"] for r in drawn.groupBy("seed").agg(F.avg("taken").alias("part")).collect()]
    assert len(set(parts)) > 1 and all(abs(part - 0.4) < 0.04 for part in parts)


def test_the_seed_nearest_to_the_target_is_used(spark):
    sizes = spark.createDataFrame([(None, n, n * 7) for n in (500, 90, 60, 31, 20, 3)] + [("a", 5, 1)], "source string, size long, draw long")
    targets = spark.createDataFrame([(None, 2, 1000.0, 1, 0.42), ("a", 1, 5.0, 1, 0.0)], "of string, source_rank long, target double, copies long, fraction double")
    best = {r["source_rank"]: r["seed"] for r in source_mixing.best_seeds(sizes, targets, seeds=8).collect()}
    off = {}
    for seed in range(1, 9):
        further = source_mixing._gets_further_copy(F.col("draw"), F.lit(seed), F.lit(0.42))
        taken = sizes.where("source IS NULL").select(F.sum(F.col("size") * (1 + further.cast("int")))).first()[0]
        off[seed] = abs(taken - 1000.0)
    assert best == {1: 1, 2: min(off, key=lambda seed: (off[seed], seed))}


def test_every_source_of_a_small_corpus_comes_near_its_target(spark, mid_dir):
    by_target = source_mixing.document_mix(spark, mid_dir).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
    assert all(abs(r["taken"] / r["target"] - 1) < 0.03 for r in by_target.collect())


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs, repeated, no_docs):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), (F.col("id") % 7).cast("string")).alias("source"), F.repeat(F.lit("word "), (F.col("id") % 50).cast("int")).alias("text"))
    taken = source_mixing.mix(many).groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in taken.collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.03 and r["most"] <= 3
    once = source_mixing.mixed_documents(docs)
    assert once.columns == docs.columns
    count = lambda df: Counter(r["doc_id"] for r in df.collect())
    assert count(once) == count(source_mixing.mixed_documents(docs.repartition(3)))
    assert source_mixing.mixed_documents(repeated).count() >= 0 and source_mixing.mixed_documents(no_docs).count() == 0


ARTICLE = "<h1>Title &amp; more</h1><p>First  long paragraph\n of the <b>text</b>, with enough words to be seen as such.<p>Second one, which has a <a href=x>link</a> and also quite a few words in it.</p><div class='ad'>Buy!</div><p>End.</p>"
TEXT = "Title & more\nFirst long paragraph of the text, with enough words to be seen as such.\nSecond one, which has a link and also quite a few words in it.\nEnd."


def test_main_text_with_and_without_an_article_element():
    around = "<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><script>var t='</p>';</script><!-- <p>x</p> -->%s<form><p>Name</p></form><div id=comments><p>Nice text, which I liked a lot, thank you very much for it!</p></div><footer>&copy; us</footer></body></html>"
    assert main_text(around % f"<article>{ARTICLE}</article>") == TEXT
    assert main_text(around % f"<div>{ARTICLE}</div>") == TEXT
    assert main_text(around % "") == "" == main_text(None) == main_text("")
    assert main_text("<p>cut off in the mid") == "cut off in the mid"


def test_text_lengths_decide_where_article_elements_are_only_teasers():
    story = "\n".join(f"Paragraph {i} " + "of a story that stands in a plain element. " * 6 for i in range(5)).replace(" \n", "\n").strip()
    teaser = "<article><h3><a href=x>Another story</a></h3><p>What it is about.</p></article>"
    body = "".join(f"<p>{line}</p>" for line in story.split("\n"))
    links = "<ul>" + "<li><a href=x>More</a></li>" * 4 + "</ul>"
    assert main_text(f"<div>{body}</div>{links}{teaser * 3}") == story
    assert main_text(f"<p>Log in</p><article><h1><a href=x>Title</a></h1>{body}{links}<p>End.</p></article><p>Imprint</p>") == f"Title\n{story}\nEnd."


def test_wrappers_named_like_noise_do_not_hide_the_article():
    comments = "<div id=comments>" + "<article class=comment-body><p>Nice text, thank you!</p></article>" * 3 + "</div>"
    for article in (f"<article>{ARTICLE}</article>", f"<div>{ARTICLE}</div>"):
        for wrapped in ("<div class='page has-sidebar'>%s</div>", "<div class=no-comments>%s</div>", "<form id=aspnet>%s</form>", "<form><div class='has-sidebar'>%s</div></form>"):
            page = wrapped % f"<nav><a href=/>Home</a></nav>{article}{comments}<footer>Us</footer>"
            assert main_text(page) == TEXT, page


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (None, None, "<p>é</p>")], "page_id long, url string, html string")
    assert sorted((r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()) == [("", 0), ("", 0), ("é", 1)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_tags_without_an_end_take_linear_time():
    start = time.monotonic()
    main_text("<p>text</p><" + "a" * 1_000_000)
    assert time.monotonic() - start < 5


def test_pipeline_keeps_the_first_of_equal_lines_and_no_empty_documents(spark, no_docs):
    rows = [(1, "a line of some length\nfirst"), (2, "a line of some length"), (3, "A line of some length \nthird"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in dict(corpus_pipeline.STAGES)["lines"](spark, docs, "").collect()}
    assert kept == {1: "a line of some length\nfirst", 3: "third"}


def test_pipeline_stages(spark, docs, repeated, no_docs):
    assert tokenizer_path()
    for start in (docs, repeated, no_docs):
        now = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, "")
            assert now.columns == start.columns, name
        corpus_pipeline.STAGES[-1][1](spark, now, "").count()
