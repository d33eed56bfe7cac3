"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

import hashlib
import random
import time
import zlib

import numpy as np
import pytest
import xxhash

from tableworks.llm import (components, decontamination, html, packing, repeats, secrets, sharding, simhash, tokens,
                            toxicity, vectors)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, secrets int"


def table(spark, texts):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1) for i, t in texts], DOCS)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(6)]
    near = [base[0].split(" ") for _ in range(12)]
    for k, words in enumerate(near):
        words[10 * k] = "changed"
    passage = prose(rng, 70)
    made = base + base[:2] + [" ".join(w) for w in near] + [prose(rng, 30) + "\n" + passage + " " + prose(rng, 9) for _ in range(4)]
    return list(enumerate([*made, None, "", "  \t", "a", "same " * 400, "x" * 70_000, "naïve Ünï   côde"], start=3))


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (7, 7), (None, 3), (60, 50)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(31)}, 40: 40, 50: 40, 60: 40}
    assert components.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [repeats.BUCKET_STRINGS, 2])
def test_repeats_match_brute_force(spark, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_STRINGS", crowd)
    first, words = {}, {i: (t or "").encode().split() for i, t in texts}
    for i, w in words.items():
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {k for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for k in range(at, at + 50)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    rows = repeats.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert sum(r.n_removed for r in rows) > 500
    assert repeats.remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_passages_that_differ_in_one_patterned_word_stay(spark):
    # Two words of 1,024 letters whose polynomial hashes are equal for every odd base.
    pattern = [bin(k).count("1") % 2 for k in range(1024)]
    rest = [f"w{k}" for k in range(59)]
    docs = [(n, " ".join([*rest[:30], "".join("ab"[bit ^ n] for bit in pattern), *rest[30:]])) for n in (0, 1)]
    assert [r.n_removed for r in repeats.remove_repeats(table(spark, docs)).collect()] == [0, 0]


def test_near_duplicates_match_brute_force(spark, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_fingerprint_chains_join_over_several_groups(spark):
    rng = random.Random(6)
    prints = {}
    for _ in range(8):
        value = rng.getrandbits(64)
        for _ in range(25):
            prints.setdefault(value, len(prints))
            for bit in rng.sample(range(64), 3):
                value ^= 1 << bit
    order = rng.sample(range(len(prints)), len(prints))
    ids = {value: order[k] for value, k in prints.items()}
    group = dict(ids)
    for _ in range(25):
        group = {v: min(group[w] for w in ids if (v ^ w).bit_count() <= 4) for v in ids}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v), i) for v, i in ids.items()], "fingerprint long, id long")
    got = {r.fingerprint: r.component_id for r in simhash.fingerprint_components(rows, 4).collect()}
    assert got == {signed(v): g for v, g in group.items()}
    assert len(set(group.values())) == 8


def test_bit_thresholds_cover_the_distance():
    for distance in range(6):
        plan = simhash.allocate(1000, np.full((64, 64), 250.0) + np.eye(64) * 250, distance)
        assert sum(t + 1 for _, t in plan) == distance + 1
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 8))
    rows = np.concatenate([base, base[:5] + 0.15 * rng.normal(size=(5, 8)), base[:3], 3 * base[:2], rng.normal(size=(60, 8))])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, []]
    data = spark.createDataFrame([(i, v) for i, v in enumerate([*map(list, rows.tolist()), *odd])], "vec_id long, embedding array<double>")
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group[None], len(rows)).min(1)
    expected = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(rows))}
    expected |= {len(rows) + k: (0, len(rows) + k) for k in range(len(odd))}
    for size in (1000, 16):
        got = vectors.near_duplicate_vectors(data, interval_rows=size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert vectors.near_duplicate_vectors(data.limit(0)).count() == 0


def test_vectors_of_all_widths_link_in_any_number_of_intervals(spark):
    rng = np.random.default_rng(2)
    rows = [*rng.normal(size=(300, 6)).tolist(), *([1.0, 2.0, 3.0], [2.0, 4.0, 6.1], [5.0, -1.0], [5.0, -1.0])]
    unit = [np.array(v) / np.linalg.norm(v) for v in rows]
    links = [sum(len(a) == len(b) and a @ b >= 0.9 for b in unit) - 1 for a in unit]
    data = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    cut = type(data).repartitionByRange
    for more in (0, 9):
        # Spark may be told to make more partitions than a job asks for.
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(data), "repartitionByRange", lambda self, n, *by: cut(self, n + more, *by))
            got = vectors.near_duplicate_vectors(data, interval_rows=150).collect()
        assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links))


def test_interval_pairs_are_dealt_out_evenly(spark):
    for last, partitions, tasks, most in ((0, 8, 1, 1), (6, 12, 28, 1), (62, 100, 100, 21)):
        count, task = vectors._pair_tasks(last, partitions)
        pairs = spark.createDataFrame([(i, j) for j in range(last + 1) for i in range(j + 1)], "i int, j int")
        sizes = [r["count"] for r in pairs.groupBy(task).count().collect()]
        assert (count, len(sizes), max(sizes)) == (tasks, tasks, most) and min(sizes) >= most - 1


def test_links_of_near_copies_are_given_in_pieces():
    """3,000 copies of one vector have 4.5 million links; each piece holds only those between two leaves."""
    unit = np.tile([0.6, 0.8], (3000, 1))
    side = {"unit": unit, "short": unit.astype(np.float32), "place": unit}
    sizes = [len(i) for i, _ in vectors._links(side, side, 0.9, True)]
    assert sum(sizes) == 3000 * 2999 // 2 and max(sizes) <= vectors.LEAF_ROWS ** 2


def test_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for k in range(40):
        # Pairs a little above and below the threshold, each in a plane of its own.
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.9 + (1e-10 if k % 2 else -1e-10)
        rows += [(2 * k, a.tolist()), (2 * k + 1, (cosine * a + (1 - cosine ** 2) ** 0.5 * b).tolist())]
        expected |= {2 * k: k % 2, 2 * k + 1: k % 2}
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == expected


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack(table(spark, texts), path, sequence=64).collect()
    for i, text in texts:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(p.ids for p in own) == ids.tobytes()
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(p.ids) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        size = sum(n for _, n in own)
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert size <= 64 and size & (size - 1) == 0


def test_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_token_totals_follow_changes(spark, tmp_path):
    totals = tokens.TokenTotals(spark, str(tmp_path / "totals"))
    kind = "source string, lang string, tokenizer string, tokens long, sign int"
    first = spark.createDataFrame([("a", "en", "v1", 10, 1), ("a", "en", "v1", 5, 1), (None, "en", "v1", 7, 1)], kind)
    change = spark.createDataFrame([("a", "en", "v1", 5, -1), ("a", "en", "v1", 6, 1), (None, "en", "v1", 7, -1)], kind)
    for batch, rows in (("1", first), ("2", change), ("2", change), ("1", first)):
        totals.commit(batch, rows)
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 2, 16)]


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, 40)) for k in range(5)]
    letters = list(items[1][1])
    for k in range(0, len(letters), 14):
        letters[k] = "z"
    docs = [(1, prose(rng, 99) + " " + items[0][1].upper() + "! " + prose(rng, 9)), (2, "".join(letters)), (3, prose(rng, 300)),
            (4, None), (5, ""), (6, items[2][1][:60])]
    benchmark = spark.createDataFrame([*items, (9, None), (None, "x"), (8, "short")], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, docs), benchmark).collect()
    assert {r.doc_id: [k.item_id for k in r.leaks] for r in found} == {1: [0], 2: [1], 3: [], 4: [], 5: [], 6: []}
    assert not any(r.leaks for r in decontamination.find_leaks(table(spark, docs), benchmark.limit(0)).collect())


def test_quotes_from_items_are_leaks():
    rng = random.Random(8)
    for size, quote in ((81, 69), (170, 145), (394, 150), (700, 150), (1500, 150)):
        item = prose(rng, size)[:size].strip().ljust(size, "q")
        index = decontamination.index_passages([(7, item)])
        docs = [f"{prose(rng, 40)} {item[at:at + quote]} {prose(rng, 40)}" for at in range(size - quote + 1)]
        assert all([k["item_id"] for k in leaks] == [7] for leaks in decontamination._leaks_of(docs, index))
        assert not any(decontamination._leaks_of([item[:size // 2][:70], prose(rng, 300)], index))


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(3)
    # Made-up credentials and look-alikes.
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    real = [(i, f'set token = "{value()}" here') for i in range(60)]
    other = [(100 + i, f'commit {value()} and card {rng.randrange(10 ** 16):016d}') for i in range(60)]
    docs = table(spark, real + other + [(900, None), (901, "")])
    model = secrets.train(secrets.labelled_findings(docs.where("doc_id % 2 = 0")))
    masked = {r.doc_id: r.text for r in secrets.redact(secrets.scan(docs, model)).collect()}
    assert {masked[i] for i, _ in real} == {'set token = "[SECRET]" here'}
    assert all(masked[i] == t for i, t in other) and masked[900] is None and masked[901] == ""


def test_bare_values_of_credential_names_are_masked(spark):
    rng = random.Random(9)
    # Made-up credentials and look-alikes.
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    known = [(i, f'token = "{value()}" here' if i % 2 else f"commit {value()} here") for i in range(80)]
    model = secrets.train(secrets.labelled_findings(table(spark, known)))
    docs = table(spark, [(1, "DB_PASSWORD=Summer2024! next"), (2, "api_key=QwErTyUiOpAsDfGhJkLz")])
    masked = {r.doc_id: r.text for r in secrets.redact(secrets.scan(docs, model)).collect()}
    assert masked == {1: "DB_PASSWORD=[SECRET] next", 2: "api_key=[SECRET]"}


def test_long_secrets_go_whole_and_harmless_words_stay(spark):
    rng = random.Random(10)
    # Made-up credentials and harmless sentences.
    value = lambda n: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=n))
    known = [(i, f'set token = "{value(40)}" here' if i % 2 else f"the commit {value(40)} was here") for i in range(80)]
    model = secrets.train(secrets.labelled_findings(table(spark, known)))
    harmless = ["the token = something else", "password = getpass() ok", "auth: required here", "token = None", "secret"]
    hidden = [f"api_key={value(300)} end", f'token = "{value(5000)}" end', f'\x01 token = "{value(40)}" \x01 end']
    docs = table(spark, list(enumerate(harmless + hidden)))
    masked = [r.text for r in secrets.redact(secrets.scan(docs, model)).orderBy("doc_id").collect()]
    assert masked == harmless + ["api_key=[SECRET] end", 'token = "[SECRET]" end', '\x01 token = "[SECRET]" \x01 end']
    assert secrets.scan(docs.limit(0), model).count() == 0


def test_broken_pages_take_time_in_proportion():
    for part in ('<b x="', "<b x='", "<b ", "<!x", "<a href=", "</", '<p class="ad">', '<div class="ad"><article>x'):
        started = time.process_time()
        assert html.main_text("<p>One</p>" + part * 60_000).startswith(("One", ""))
        assert time.process_time() - started < 5


def test_short_items_leak_only_as_whole_words(spark):
    items = [(1, "What is the capital of France?"), (2, "2 + 2 = 4 apples"), (3, "no"), (4, "?!")]
    docs = [(1, "He asked: what is the capital of France -- and left."), (2, "what is the capital of Frances"), (3, "no 2+2=4 apples"),
            (4, "No. 12 + 2 = 4 apples"), (5, "2 2 4 apples"), (6, None), (7, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {1: [1], 2: [], 3: [], 4: [], 5: [2], 6: [], 7: []}
    expected[3] = [2] if decontamination.plain("2+2=4") == decontamination.plain("2 + 2 = 4") else []
    found = decontamination.find_leaks(table(spark, docs), benchmark)
    assert {r.doc_id: [k.item_id for k in r.leaks] for r in found.collect()} == expected


def test_large_benchmarks_are_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(12)
    items = [(k, prose(rng, 60)) for k in range(12)]
    docs = table(spark, [(k, f"{prose(rng, 50)} {items[k % 12][1]} {items[(k + 5) % 12][1]}") for k in range(20)] + [(90, None), (91, "x"), (91, "x")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.find_leaks(docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert decontamination.find_leaks(docs, benchmark).orderBy("doc_id").collect() == whole
    assert [[x.item_id for x in r.leaks] for r in whole[:20]] == [sorted({k % 12, (k + 5) % 12}) for k in range(20)]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    # Made-up insults.
    insults = ["zorkface", "blugger", "snivelrat"]
    rows = []
    for i in range(400):
        words = prose(rng, 60).split(" ") + ["plain", "words"]
        if i % 4 == 0:
            words += rng.choices(insults, k=rng.randint(2, 9))
        rows.append((i, " ".join(words)))
    labelled = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in rows if i % 5], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) > 1
    scored = toxicity.score(table(spark, [r for r in rows if r[0] % 5 == 0] + [(999, None), (998, "")]), model).collect()
    assert {r.doc_id for r in scored if r.toxic} == {i for i, _ in rows if i % 20 == 0}
    assert not toxicity.train(labelled.limit(0)).weights


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(7)]
    table_7, table_8 = sharding.fill_table(names, 1009), sharding.fill_table([*names, "new"], 1009)
    sizes = np.bincount(table_7)
    assert sizes.max() - sizes.min() <= 1
    assert sum(a != b for a, b in zip(table_7, table_8)) < 1009 / 8 * 2
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, shard string")
    placed = sharding.place(rows, rows.id, names, 1009).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.id == 1}) == 1


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav>Menu</nav>", ""),
    ("<nav>Menu</nav><article><h1>T &amp; U</h1><p>One<br>two\n three<p>B.</article><footer>f</footer>", "T & U\n\nOne two three\n\nB."),
    ("<article><p>Text<aside>side</aside><p>More<div class='comments'><p>me too</div></article>", "Text\n\nMore"),
    ("<article><p class=ad>Buy<p>One</p><p>Two</p></article>", "One\n\nTwo"),
    ("<main><article><p>One</p><div class=ad>Buy</article><article><p>Two</p></article></main><div>x</div>", "One\n\nTwo"),
    ("<article><p>One</p><section class=comments><article>me too</article><p>more</p></section><p>Two</p></article>", "One\n\nTwo"),
    ("<div class=menu>a</div><div><p>" + "long text " * 20 + "</p><p>end</p></div><form>f</form>", ("long text " * 20).strip() + "\n\nend"),
    ("<div class='has-sidebar'><article><p>One</p></article></div>", "One"),
    ("<div class=search><article><p>One</p></article></div><div class=related><article>More</article></div>", "One"),
    ("<form id=form><main><p>One</p></main></form>", "One"),
    ("<article><h2 id='related-work'>Related</h2><h2 id=search>Search</h2><p>One</p></article>", "Related\n\nSearch\n\nOne"),
    ("<div><p>" + "long text " * 20 + "</p><div class=ad>Buy</div><p>end</p></div><form>f</form>", ("long text " * 20).strip() + "\n\nend"),
    ("<article><p>Since <math><mi>x</mi><mo>=</mo><msup><mn>2</mn><mi>k</mi></msup></math> holds</p></article>", "Since x=2k holds"),
    ("<article><p title=it's>One</p><p title='a > b'>Two</p></article>", "One\n\nTwo"),
    # Nothing but the length of the lines tells the main text here.
    ("<div>" + "plain words " * 20 + "</div><div>more of them</div>"
     + "<div><a href=a>Other page</a></div>" * 3 + "<div>Imprint</div>", ("plain words " * 20).strip() + "\n\nmore of them"),
    ("<p>Tag line</p><nav>Menu</nav><div><h1>Head</h1><div class=share>Post</div><p>" + "long text " * 20 + "<p>end</div>",
     "Head\n\n" + ("long text " * 20).strip() + "\n\nend"),
])
def test_main_text(page, text):
    assert html.main_text(page) == text
