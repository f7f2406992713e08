"""Fingerprints, repeated passages, page texts and token counts on small, partly odd rows."""

import gzip
import hashlib
import random
import time

import numpy as np
import pytest

from fareflow.llm import fingerprints, html, queries, repeats, tokens

LENGTH = 400


def words(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgé", k=draw.randint(1, 9))) for _ in range(count))


def covered(texts, length):
    """Which bytes of each text a string covers that also starts somewhere else."""
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    result = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        result.append(gone)
    return result


@pytest.fixture(scope="module")
def texts():
    passage, other = words(1, 150), words(2, 400)
    near = other[:700] + "X" + other[701:]
    return [None, "", "short", passage, words(3, 90) + passage + words(4, 70),
            words(5, 200), other, other, near, near[300:1400], "ab" * 450 + words(6, 80),
            "x" * 401, words(7, 30) + passage[:399], words(8, 20) + passage[5:406] + "é",
            "line of text\n" * 60, other[:399] + words(9, 100), other[1:]]


def test_repeated_passages(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (t, gone) in enumerate(zip(data, covered(data, LENGTH))):
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        assert tuple(got[i]) == (i, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()), i


def test_repeats_with_equal_rows_null_keys_and_short_strings(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 300))) for _ in range(60)]
    rows = [(None if i % 7 == 0 else i // 2, t, "extra") for i, t in enumerate(texts + texts[:2])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string")
    spans = repeats.repeated_runs(frame.selectExpr("xxhash64(doc_id, text) as row", "text"), 16, 6, 4)
    joined = frame.selectExpr("xxhash64(doc_id, text) as row", "text").join(spans, "row", "left").select(
        "text", repeats.cut("text", "runs", 16).alias("c")).select("text", "c.kept").collect()
    data = [t.encode() for _, t, _ in rows]
    want = sorted((t, bytes(np.frombuffer(t, np.uint8)[~g])) for t, g in zip(data, covered(data, 16)))
    assert sorted((r.text.encode(), bytes(r.kept)) for r in joined) == want
    assert repeats.without_repeats(frame.limit(0)).count() == 0


def test_fingerprints_of_edited_and_next_texts(spark, tmp_path, texts):
    ids = [i * 3 - 4 for i in range(len(texts))]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(got) == ids
    whole = [t or "" for t in texts]
    for i, t in enumerate(whole):
        following = whole[(i + 1) % len(whole)]
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        r, own = got[ids[i]], fingerprints.order_minhash(t)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.n_chars, r.fingerprint) == (len(t), fingerprints.as_hex(own))
        assert r.edited_fingerprint == fingerprints.as_hex(fingerprints.order_minhash(edited))
        assert r.near_next == fingerprints.likeness(own, fingerprints.order_minhash(following))


def test_fingerprints_follow_edit_distance():
    text = words(11, 600)
    half = len(text) // 2
    slightly, swapped = text[:900] + "!" + text[901:], text[half:] + text[:half]
    own = fingerprints.order_minhash(text)
    near, moved, apart = (fingerprints.likeness(own, fingerprints.order_minhash(t))
                          for t in (slightly, swapped, words(12, 600)))
    assert near > 0.9 and 0.3 < moved < 0.7 and apart < 0.1


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="no-sidebar"><header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="ad">Buy</div><{box}><h1>Title {n}</h1><p><b>First&nbsp;&amp; {n}<br>line<p>Second   {more}
 part</p>{extra}<div class="comments"><p>Nice!</p></div><form>Search</form></{end}>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_page_texts(spark, tmp_path):
    rows, want = [], {}
    for n in range(12):
        host = f"https://{'plain' if n % 2 else 'Marked'}.example.com/{n}"
        box, end = ('div class="story"', "div") if n % 2 else ("article", "article")
        extra = "<ul><li>One</li><li>Two</li></ul>" if n % 3 == 0 else ""
        more = "word " * (n + 9)
        rows.append((n, host, PAGE.format(n=n, box=box, end=end, more=more, extra=extra)))
        want[n] = "\n\n".join([f"Title {n}", f"First & {n} line", f"Second {more}part"]
                              + ["One", "Two"] * (n % 3 == 0))
    rows += [(20, None, None), (21, "https://marked.example.com", ""), (22, None, "<p>Only a &lt; b"),
             (23, "x", "<nav>Menu</nav>")]
    want |= {20: "", 21: "", 22: "Only a < b", 23: ""}
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in queries.page_texts(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_page_tables_with_empty_partitions(spark):
    pages = spark.createDataFrame([(1, "http://a.example/1", "<main>Text</main>")],
                                  "page_id long, url string, html string")
    assert html.with_main_text(pages.repartition(4)).first().main_text == "Text"
    assert html.with_main_text(pages.limit(0)).count() == 0


def test_wrapper_marks_optional_repeated_and_slots():
    one, other = (html.page_wrapper(html.page_blocks(p)) for p in (
        "<div class=top>Hi</div><main><p>a<p>b</main>", "<div class=top>Hi</div><div class=x>y</div><main>c</main>"))
    got = {p.container: (p.optional, p.repeated, p.fixed != 0) for p in html.align(one, other)}
    assert got == {"div.top": (False, False, True), "div.x": (True, False, True),
                   "main": (False, True, False)}


def page_texts(spark, *pages, host="a.example"):
    rows = [(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    return [r.main_text for r in html.with_main_text(frame).orderBy("page_id").collect()]


def test_long_legal_text_on_every_page_is_no_article(spark):
    legal = "".join(f"<p>{words(seed, 80)}</p>" for seed in (20, 21, 22))
    assert page_texts(spark, *[f"<div class=story><p>News {n}<p>More {n}</div><div class=terms>{legal}</div>"
                               for n in range(5)]) == [f"News {n}\n\nMore {n}" for n in range(5)]


def test_article_in_several_containers(spark):
    page = """<div class=top>Our site</div><div class=content><h1>Town {n}</h1><p>Lead {n}<div class=body>
        <section id=history><p>Old {n} {more}</section><section id=geography><p>Flat {n}</section></div></div>"""
    assert page_texts(spark, *[page.format(n=n, more="and older " * 9) for n in range(5)]) == [
        f"Town {n}\n\nLead {n}\n\nOld {n} {'and older ' * 8}and older\n\nFlat {n}" for n in range(5)]


def test_site_text_inside_articles(spark):
    page = """<article><h1>Town {n}</h1><div class=note><h2>Note</h2><p>Ask before you copy.</div>
        <p>Text {n}{more}<h2>History</h2><p>Old {n}<p>Written by us.</article>"""
    pages = [page.format(n=n, more="<p>And more" * (n % 3)) for n in range(6)] + ["<div>All towns</div>", ""]
    want = ["\n\n".join([f"Town {n}", f"Text {n}", *["And more"] * (n % 3), "History", f"Old {n}"])
            for n in range(6)] + ["All towns", ""]
    assert page_texts(spark, *pages) == want
    whole = "Town 1\n\nNote\n\nAsk before you copy.\n\nText 1\n\nHistory\n\nOld 1\n\nWritten by us."
    assert page_texts(spark, *[page.format(n=1, more="")] * 3) == [whole] * 3


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts(spark, block):
    eod, files = 9, [[1, 2, 9, 3], [], [4, 5, 6, 7, 8, 1, 2], [9, 9, 1], [9], [2, 3]]
    rows = [(f"part-{i}", np.array(f, "<u2").tobytes()) for i, f in enumerate(files)] + [("part-9", None)]
    got = tokens.count_tokens(spark.createDataFrame(rows, "path string, content binary").repartition(3),
                              eod, "<u2", block)
    assert sorted(map(tuple, got.collect())) == [(0, 0, 2), (1, 3, 8), (2, 12, 0), (3, 13, 1), (4, 15, 2)]
    assert tokens.count_tokens(spark.createDataFrame([], "path string, content binary"), eod).count() == 0


def test_token_files_are_read_in_ranges(spark, tmp_path):
    folder = tmp_path / "token files 100%"
    folder.mkdir()
    draw = np.random.default_rng(3)
    parts = [draw.integers(0, 40, n).astype("<u2") for n in (5000, 0, 1, 777)]
    for i, part in enumerate(parts):
        part.tofile(folder / f"part-{i}")
    files = spark.read.format("binaryFile").load(str(folder)).select("path", "length")
    ends = np.flatnonzero(np.concatenate(parts) == 9)
    total = sum(map(len, parts))
    firsts = [0, *(ends + 1)]
    want = [(i, a, b - a) for i, (a, b) in enumerate(zip(firsts, [*ends, total])) if b > a or b < total]
    assert sorted(map(tuple, tokens.count_tokens(files, 9, "<u2", 100).collect())) == want
    assert tokens.separators_in_files(files, 9, "<u2", 100).rdd.getNumPartitions() == 59
    assert tokens.count_tokens(files.limit(0), 9).count() == 0


def test_compressed_token_files_count_like_plain_ones(spark, tmp_path):
    values = np.random.default_rng(3).integers(0, 12, 5000).astype("<u2")
    counted = []
    for name, pack in (("plain", bytes), ("packed", gzip.compress)):
        (tmp_path / name).mkdir()
        for i, part in enumerate(np.split(values, [1234, 1234, 3001])):
            ending = ".gz" if name == "packed" and i != 2 else ""
            (tmp_path / name / f"{i}{ending}").write_bytes((pack if ending else bytes)(part.tobytes()))
        files = spark.read.format("binaryFile").load(f"{tmp_path}/{name}").select("path", "length")
        counted.append(sorted(map(tuple, tokens.count_tokens(files, 9, "<u2", 100).collect())))
    assert counted[0] == counted[1] and len(counted[0]) > 300


def test_versions_of_one_article(spark):
    page = "<div class=story><h1>Town</h1><p>{text}<p>It has {n} people.<p>{more}</div>"
    pages = [page.format(text=words(40, 30), more=words(41, 20), n=n) for n in (5, 6)]
    want = [f"Town\n\n{words(40, 30)}\n\nIt has {n} people.\n\n{words(41, 20)}" for n in (5, 6)]
    assert page_texts(spark, *pages) == want
    assert page_texts(spark, *pages, f"<div class=story><p>{words(42, 40)}</div>")[:2] == want


def test_headings_and_sections_named_like_boilerplate(spark):
    page = """<article><h2 id="Social_structure">Bees {n}</h2><section id="related-work"><p class="ad-hoc">They dance {n}.
        </section><div class="related-posts">Wasps</div><div id="ad-slot-{n}">Buy</div></article>"""
    assert page_texts(spark, *[page.format(n=n) for n in range(3)]) == [
        f"Bees {n}\n\nThey dance {n}." for n in range(3)]


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<a b='x", "<!", "<a =\"\" '", "<p><b"])
def test_long_broken_pages_take_linear_time(piece):
    begun = time.monotonic()
    html.page_blocks("Start<p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begun < 20


def test_wrapper_of_many_different_pages_stays_small():
    site = None
    for n in range(1000):
        name = "".join(chr(97 + int(d)) for d in str(n))
        page = html._site_of(f"""<div id=top>Our site</div><div class="body-{name}" id="town-{name}"><div class={name}>
            <h1>Town {n}</h1><p>Text {words(n, 5)}</div><div class="x{name}">And {n}</div></div>""")
        site = site.joined(page) if site else page
    assert len(site.parts) <= html.MAX_PARTS
    assert html.article_root(site.parts) == "" and len(site.template()) == 1
