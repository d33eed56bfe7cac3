"""Each stage of the corpus pipeline on its own, on documents made up for the tests."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

# The names clash with those of the columns that operators add.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets int, toxic string, severity int, leaks int, Row int"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(7)
    items = [prose(rng, 40) for _ in range(4)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # Made-up insults.
    rows = [(i, prose(rng, 50) + (" zorkface blugger snivelrat" if i % 4 == 0 else "")) for i in range(200)]
    spark.createDataFrame([(i, int(i % 4 == 0), 1) for i, _ in rows], "doc_id long, toxic int, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch, items, rows


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, "x", 2, 3, 4) for i, t in rows], COLUMNS)


def kept(stage, spark, rows, folder):
    docs = table(spark, rows)
    assert stage(spark, docs.limit(0), folder).count() == 0
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    out = left.collect()
    assert {tuple(r)[5:] for r in out} <= {(1, "x", 2, 3, 4)}
    return sorted(((r.doc_id, r.text) for r in out), key=str)


def test_toxic_documents_go(spark, folder):
    path, _, rows = folder
    odd = [(None, None), (None, "plain"), (900, ""), (7, rows[7][1])]
    assert kept(corpus_pipeline.drop_toxic, spark, rows + odd, path) == sorted([r for r in rows if r[0] % 4] + odd, key=str)


def test_one_of_each_group_stays(spark, folder):
    path, _, rows = folder
    words = rows[1][1].split()
    rng = random.Random(1)
    long_text = prose(rng, 900)
    near = long_text + " end"
    other = prose(rng, 80)
    given = [(5, long_text), (3, near), (3, near), (3, long_text), (3, other), (9, other), (8, " ".join(words)), (None, other), (None, None), (4, None), (6, "")]
    left = kept(corpus_pipeline.keep_one_of_near_duplicates, spark, given, path)
    # Of the long texts one stays; the other text with the id 3 is no copy of them and stays too.
    assert len([r for r in left if r[1] in (long_text, near)]) == 1
    assert sorted((r for r in left if r[1] not in (long_text, near)), key=str) == sorted(
        [(3, other), (8, " ".join(words)), (None, other), (None, None), (4, None)], key=str)


def test_documents_with_benchmark_text_go(spark, folder):
    path, items, rows = folder
    clean = rows[:20] + [(None, None), (50, ""), (1, rows[1][1])]
    assert kept(corpus_pipeline.drop_contaminated, spark, clean + [(60, f"x {items[2]} y"), (None, items[0])], path) == sorted(clean, key=str)


def test_secrets_are_masked(spark, folder):
    path, _, rows = folder
    # Made-up credentials.
    hidden = [(300 + k, f'token = "{random.Random(k).getrandbits(160):040x}" end') for k in range(30)]
    got = kept(corpus_pipeline.mask_secrets, spark, rows[:20] + hidden + [(None, None)], path)
    assert got == sorted(rows[:20] + [(i, 'token = "[SECRET]" end') for i, _ in hidden] + [(None, None)], key=str)


def test_packing_keeps_every_document(spark, folder):
    path, _, rows = folder
    given = rows[:20] + [(None, None), (3, "")]
    pieces = corpus_pipeline.pack_sequences(spark, table(spark, given), path).collect()
    assert sorted((p.doc_id for p in pieces if p.start == 0), key=str) == sorted((i for i, _ in given), key=str)
