"""The training-data operators against brute force, exact round trips and held-out texts.

All texts, pages and vectors are made up for these tests.
"""

import hashlib
import os
import random
import re
import string
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chipbook.llm import (bpe, components, extract, hnsw, language, lines, minhash, packing, projection, suffixes,
                          token_files)
from chipbook.llm.tokens import PieceTokenizer, definition_of

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, n_dropped string, hash string"


@pytest.fixture(scope="module")
def texts():
    """Random prose with shared lines and near copies, and odd rows; unique doc_ids."""
    rng = random.Random(5)
    words = ["".join(rng.choices(string.ascii_letters + "éß", k=rng.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n)) + "."
    common = [line(12) for _ in range(4)]
    out = [None, "", " ", "\n\n", "a", "one two", "one two", "x" * 5000, "don't  stop\t<|endoftext|> it's 42%",
           "日本語 テキスト é é ΑΣ Σ", "ab " * 3000]
    for _ in range(60):
        out.append("\n".join(rng.choice(common) if rng.random() < 0.3 else line(rng.randint(1, 30))
                             for _ in range(rng.randint(1, 6))))
    for k in range(20, 40):
        copy = out[k].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    return dict(enumerate([*out, out[30], out[31]], start=100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in texts.items()], DOCS).repartition(3).cache()


def groups(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("file", [WORD, BYTE])
def test_token_ids_equal_the_library(spark, docs, texts, file):
    library = Tokenizer.from_file(file)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    encoded = bpe.encode_documents(docs, definition_of(file))
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == want
    if file == WORD:
        got = bpe.decode_documents(encoded, definition_of(file)).collect()
        assert {r.doc_id: r.decoded for r in got} == {
            i: library.decode(x, skip_special_tokens=False) for i, x in want.items()}


@pytest.mark.parametrize("file", [WORD, BYTE])
def test_pieces_encode_like_whole_texts(file):
    # Made-up character soup: blanks, marks and letters wherever pieces and runs are cut.
    soup = [*"abXY  \n\n\t.,'!?_-19éßİı×²中\u0308ʰ<|>`~\r\xa0Åﬁ", "'s", "<|endoftext|>", "don't", " word"]
    draw = random.Random(5)
    made = ["".join(draw.choices(soup, k=draw.randint(0, 25))) for _ in range(5000)]
    tokenizer = PieceTokenizer(definition_of(file))
    whole = Tokenizer.from_file(file).encode_batch(made, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(made)] == [x.ids for x in whole]


@pytest.mark.parametrize("encoder", [PieceTokenizer, bpe.TextEncoder])
def test_words_are_encoded_once_whatever_stands_beside_them(encoder):
    words = ["".join(x) for x in zip("abcdefghij" * 2, "klmnopqrst" * 2, "uvwxyzéßab" * 2)][:10]
    made = [f"{a}{sign}{b}" for a in words for b in words for sign in ".,;\n"]  # made up for this test
    encoder = encoder(definition_of(WORD))
    for text in made:
        list(encoder.encode([text])) if isinstance(encoder, PieceTokenizer) else encoder.encode(text)
    assert len(encoder.known) <= len(words) + 4


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    library = Tokenizer.from_file(WORD)
    token_files.write_token_files(docs, definition_of(WORD), 1, str(tmp_path / "files"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in
           token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start, want = 0, {}
    for i, t in texts.items():
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want[i] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    assert got == want


def test_blocks_keep_ids_of_any_size():
    rng = np.random.default_rng(3)
    for ids in ([], [7], rng.integers(0, 2**32, 70_000), rng.zipf(1.3, 5001) % 50_000):
        ids = np.array(ids, np.uint32)
        assert (token_files.decode_block(len(ids), *token_files.encode_block(ids)) == ids).all()


def test_packing_places_every_token_once(docs, texts):
    got = packing.pack_documents(docs, definition_of(BYTE), capacity=64).collect()
    library, tokens, places = Tokenizer.from_file(BYTE), Counter(), defaultdict(list)
    for r in got:
        tokens[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
        assert r.piece == 0 or r.length == 64
    assert tokens == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert [a for a, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_bin_completion_finds_the_optimum():
    def fewest(sizes, room):  # tries every place for every piece
        best = len(sizes)

        def place(k, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if k == len(sizes):
                best = len(bins)
                return
            for i, left in enumerate(bins):
                if left >= sizes[k]:
                    place(k + 1, [*bins[:i], left - sizes[k], *bins[i + 1:]])
            place(k + 1, [*bins, room - sizes[k]])

        place(0, [])
        return best

    rng = random.Random(8)
    for _ in range(60):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        plan = packing.plan_sequences(np.bincount(sizes, minlength=21))
        assert sum(n for n, _ in plan) == fewest(sizes, 20)
        assert Counter(x for n, s in plan for x in s * n) == Counter(sizes)


def test_repeated_lines(docs, texts):
    def key(x):
        return x.strip(" \t\n\v\f\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    holders = defaultdict(set)
    for i, t in texts.items():
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs, 20, 5).collect()}
    dropped = 0
    for i, t in texts.items():
        whole = (t or "").split("\n")
        kept = [x for x in whole if len(key(x)) < 20 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].hash) == (
            "\n".join(kept), len(whole), len(whole) - len(kept), "kept")
        dropped += len(whole) - len(kept)
    assert dropped > 20


def test_near_duplicate_documents(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, bool(words)))}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    want = groups(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()} and len(links) > 5


def test_components_take_few_stages(spark):
    # The memory of Spark's driver grows with the stages it plans, also where the links are few.
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    links += [(7, 7), (9, 8), (500, 501), (501, 500), (500, 501)]
    root = components.roots(502, *np.array(links).T)
    spark.sparkContext.setJobGroup("components", "")
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    linked = {x for link in links if link[0] != link[1] for x in link}
    assert sorted(map(tuple, got)) == [(x, root[x]) for x in sorted(linked)]
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup("components")]
    assert 0 < len({x for job in jobs for x in job.stageIds}) < 110


def test_only_shared_buckets_go_further(spark):
    own = lambda k: [b + minhash.BANDS * (1000 * k + b) for b in range(minhash.BANDS)]
    rows = [(k, 10 + k, own(k)) for k in range(1, 6)]  # made up: 2 and 4 share the bucket of band 7
    rows[3][2][7] = rows[1][2][7]
    nodes = spark.createDataFrame(rows, "node long, n_shingles long, keys array<long>").repartition(3)
    got = minhash.shared_buckets(nodes, 4).collect()
    assert sorted((r.node, r.n_shingles, r.band, r.key, r.n) for r in got) == [
        (k, 10 + k, 7, rows[1][2][7], 2) for k in (2, 4)]
    assert all(sorted(map(tuple, r.centres)) == [(2, 12), (4, 14)] for r in got)


def test_copies_edited_about_equally(spark):
    # Made-up copies of one text, each with four words changed: most are just too unlike.
    rng = random.Random(3)
    sets, rows = [], []
    for i in range(1500):
        words = [f"w{k}" for k in range(202)]
        for k in rng.sample(range(202), 4):
            words[k] = f"x{i}y{k}"
        rows.append((i, " ".join(words)))
        sets.append({tuple(words[k:k + 3]) for k in range(200)})
    common = minhash.common_counts(*[[np.unique([hash(x) & (1 << 63) - 1 for x in s]).astype(np.uint64)
                                      for s in sets]] * 2)
    root = minhash.roots(len(sets), *np.nonzero(100 * common >= 85 * (400 - common)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(df, 3, 85).collect()}
    assert got == dict(enumerate(root.tolist())) and len(set(root)) < 1400


def check_passages(docs, texts):
    """Compares what is removed with a search for every string of 50 bytes; the bytes removed."""
    got = {r.doc_id: r for r in suffixes.drop_repeated_passages(docs, 50).collect()}
    seen = set()
    for i, t in texts.items():
        data = (t or "").encode()
        gone, new = np.zeros(len(data), bool), set()
        for k in range(len(data) - 49):
            gone[k:k + 50] |= data[k:k + 50] in seen
            new.add(data[k:k + 50])
        seen |= new
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i].n_removed, bytes(got[i].kept), got[i].text) == (gone.sum(), kept, t)
    return sum(r.n_removed for r in got.values())


def test_repeated_passages(docs, texts):
    assert check_passages(docs, texts) > 1000


def test_anchors_carry_short_references(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    refs = {(r.doc_id, r.text): r.ref for r in df.withColumn("ref", suffixes.reference("doc_id", "text")).collect()}
    assert all(0 <= ref < 1 << 40 for (doc, _), ref in refs.items() if doc)
    assert refs[1, "a"] != refs[1, "b"] and refs[None, "a"] != refs[None, "b"]


def test_unlike_edges_of_a_passage_stay(spark):
    # Made-up texts; these numbers' surroundings agree in the upper half of their hashes.
    passage = "et on a rainy morning to hear how the new bridge would carry trains and car"
    numbers = [188989, 396789, 32046, 334489, 84933, 307251]
    texts = {i: f"{n:012d} {passage}" for i, n in enumerate(numbers)}
    assert check_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), texts) > 300


def test_the_pipeline_keeps_replacement_characters_of_texts(spark):
    passage = "é" * 40  # made up: 80 bytes, cut in the middle of a character by what stands before it
    docs = spark.createDataFrame([(1, "a\ufffdb " + passage), (2, "\ufffd" + passage + " c\ufffd"), (3, "\ufffd alone")],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.unrepeated_passages(spark, docs, "").collect()}
    assert kept == {1: "a\ufffdb " + passage, 2: "\ufffd c\ufffd", 3: "\ufffd alone"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "the of and to in is that for".split(), "bb": "der die und zu ist das nicht mit".split()}
    rows = [(i, " ".join(rng.choices(kinds[k], k=12)), k) for i in range(120) for k in kinds]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(df.where("doc_id % 3 <> 1"))
    held = language.identify(df.where("doc_id % 3 = 1"), model)
    assert held.where("lang = lang_pred and score between 0 and 1").count() == held.count() == 80
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.identify(df, language.train(df.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_learning_languages_takes_little_memory():
    rng = np.random.default_rng(1)
    present = (rng.random((1600, language.PLACES), np.float32) < 0.1).astype(np.uint8)  # made up for this test
    tracemalloc.start()
    language.fit(present, ["aa", "bb"] * 800, landmarks=256, ridge=1e-4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 160e6


def test_unlabelled_documents_stay(spark):
    rows = [(1, "a clean text", None), (2, "12 %", None), (3, None, None), (4, "日本語", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, df, "").collect()) == [1, 4]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[:60] + 0.02 * rng.standard_normal((60, 16))
    x[160:200] = x[5]
    rows = [(i, [float(v) for v in row], i % 2 if i < 100 or i >= 200 else (i - 100) % 2) for i, row in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
           (904, [None] + [1.0] * 15, 0), (905, [1.0, 2.0], 0)]
    return rows, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")


def test_near_duplicate_embeddings(vectors):
    rows, df = vectors
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    want = groups(range(len(x)), list(zip(*np.nonzero(near))))
    got = {r.vec_id: (r.n_links, r.component_id) for r in projection.near_duplicates(df).collect()}
    assert got == {i: (near[i].sum() - 1, want[i]) for i in want} | {i: (0, i) for i in range(900, 906)}


def test_links_of_a_dense_group(spark):
    """Vectors scattered about one direction, so that most links lie near the threshold."""
    rng = np.random.default_rng(7)
    centre = rng.standard_normal(64) / 8
    x = centre + rng.uniform(0.01, 0.03, (12_000, 1)) * rng.standard_normal((12_000, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    count, a, b = np.zeros(len(x), int), [], []
    for i in range(0, len(x), 2000):
        near = unit[i:i + 2000] @ unit.T >= 0.98
        count[i:i + 2000] = near.sum(1) - 1
        for part, out in zip(np.nonzero(near), (a, b)):
            out.append(part + (i if out is a else 0))
    want = components.roots(len(x), np.concatenate(a), np.concatenate(b))
    assert 100 < len(set(want)) < 11_000
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist(), "label": 1}))
    got = projection.near_duplicates(df).orderBy("vec_id").toPandas()
    assert got.component_id.tolist() == want.tolist()
    assert got.n_links.tolist() == count.tolist()


def test_nearest_neighbours(vectors):
    rows, df = vectors
    x = np.array([r[1] for r in rows] + [rows[0][1]])
    ids = np.array([*range(300), 903])
    got = defaultdict(list)
    for r in hnsw.nearest(df, "vec_id % 20 = 0", 10, shard_rows=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 300, 20):
        order = np.lexsort((ids, -(x @ x[q])))
        hits += len({*ids[order[order != q][:10]]} & {*got[q]})
    assert hits >= 0.9 * 150 and all(len(got[q]) == 10 for q in range(0, 300, 20))


def test_nearest_neighbours_of_unequal_length(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((8000, 64)) * rng.lognormal(0, 0.5, (8000, 1))
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist()}))
    got = hnsw.nearest(df, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").toPandas()
    assert got["rank"].tolist() == [*range(1, 21)] * 400
    assert np.allclose(got.score, np.einsum("ij,ij->i", x[got.query_id], x[got.vec_id]), rtol=1e-12)
    hits = 0
    for q, found in got.groupby("query_id"):
        order = np.argsort(-(x @ x[q]))
        hits += len({*order[order != q][:20]} & {*found.vec_id})
        assert found.score.is_monotonic_decreasing
    assert hits >= 0.9 * len(got)


def test_main_text():
    page = """<html><head><title>No</title><script>var x = "</p>";</script></head><body class="has-sidebar">
      <div class="menu"><a href=a>Home</a> <a href=b>News</a></div><div id=wrap><h1>A &amp; B</h1><div>
      <p>First   paragraph, with <a href=c>a link</a> and <b>bold</b> text that goes on.<p>Second&nbsp;one, which
      is long enough as well.</div><div id="comments"><p>I am a reader with a long opinion on this.</p></div></div>
      <div class="cookie-notice">We use cookies.</div><footer>(c) us</footer>"""
    assert extract.main_text(page) == ("A & B\nFirst paragraph, with a link and bold text that goes on.\n"
                                       "Second one, which is long enough as well.")
    assert extract.main_text("") == extract.main_text("<nav>x</nav>") == ""


def test_density_finds_articles_without_telling_names():
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n)) + "."
    for _ in range(300):
        blocks = [prose(rng.randint(3, 9)), *(prose(rng.randint(1, 80)) for _ in range(rng.randint(3, 12))), prose(60)]
        links = "".join(f"<li><a href=/{k}>{prose(2)}</a>" for k in range(rng.randint(3, 20)))
        inner = f"<h1>{blocks[0]}</h1>" + "".join(rng.choice(["<p>%s</p>", "<p>%s", "<p><b>%s<br>"]) % x for x in blocks[1:])
        page = f"<title>x</title><body><div><ul>{links}</ul></div><div>{prose(8)}</div><div>{inner}</div><div>{prose(5)}</div>"
        assert extract.main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize("part", ["<b><p>some text</p>", "<div></x>", "<section><table><div></section>"])
def test_unclosed_tags_take_linear_time(part):
    start = time.process_time()
    extract.main_text("<body>" + part * 8000)
    assert time.process_time() - start < 3


def test_empty_tables(spark, docs, vectors, tmp_path):
    none, word = docs.limit(0), definition_of(WORD)
    token_files.write_token_files(none, word, 1, str(tmp_path / "none"))
    for df in (bpe.encode_documents(none, word), packing.pack_documents(none, word), lines.drop_repeated_lines(none),
               minhash.near_duplicates(none), suffixes.drop_repeated_passages(none),
               projection.near_duplicates(vectors[1].limit(0)), hnsw.nearest(vectors[1].limit(0), "true"),
               token_files.read_token_files(spark, str(tmp_path / "none"))):
        assert df.count() == 0


def test_null_and_repeated_ids(spark):
    text = "a line that is long enough to count among the repeated ones of these rows"
    df = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text), (3, text), (4, None)],
                               "doc_id bigint, text string")
    assert lines.drop_repeated_lines(df, 40, 4).where("n_dropped = 0").select("doc_id").collect() != []
    assert [r.component_id for r in minhash.near_duplicates(df).where("doc_id < 4").collect()] == [1] * 4
    assert minhash.near_duplicates(df).where("doc_id is null and kept").count() == 2
    assert suffixes.drop_repeated_passages(df).where("n_removed > 0").count() == 4
    assert packing.pack_documents(df, definition_of(BYTE)).count() == 7
