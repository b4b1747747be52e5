"""Each operator against a plain version of itself, on small made-up rows that include odd ones."""

import itertools
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from panelspark.llm import contamination, language, metric_search, near_duplicates, packing, quality, repeated_passages, repetition, token_files, toxicity, url_filter
from panelspark.llm.components import connected
from panelspark.llm.tokens import Encoder, vocabulary_path

RNG = random.Random(5)
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "ves", "do", "ri"]
DOCS = "doc_id long, text string, score double, key string, start string"


def prose(words: int, rng: random.Random = RNG) -> str:
    """Made-up sentences."""
    out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


def docs(spark, texts):
    """Documents with extra columns whose names operators also use."""
    rows = [(i, t, 0.5, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    long = prose(30_000)
    base = prose(80)
    return [base, None, "", " \t\n", base, base.upper(), long, "one", "<|endoftext|> A", "Été à l'été 漢字 😀", prose(40), base]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(vocabulary_path()).read_text("utf-8")


def whole_ids(text, end):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_encoder_equals_the_library(texts, vocabulary):
    other = Path(vocabulary_path()).with_name("byte_bpe_50k.json")
    for path in (Path(vocabulary_path()), other):
        encoder, library = Encoder(path.read_text("utf-8"), most_words=100), Tokenizer.from_file(str(path))
        for _ in range(2):  # the second time most words are known
            found = encoder.encode(texts)
            assert [x.tolist() for x in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17, 24, 31])
def test_bit_packing_round_trip_and_slices(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    bits = token_files.pack(ids, width)
    assert len(bits) == -(-1000 * width // 8)
    for start, stop in [(0, 1000), (3, 4), (991, 1000), (500, 500)]:
        assert token_files.unpack(bits, width, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_round_trip(spark, texts, vocabulary, tmp_path):
    table = docs(spark, texts)
    token_files.write_tokens(table.repartition(3), f"{tmp_path}/all", vocabulary, end_id=2, block_tokens=500)
    start = 0
    for row in token_files.read_tokens(spark, f"{tmp_path}/all").orderBy("doc_id").collect():
        ids = whole_ids(texts[row.doc_id], 2)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert token_files.read_slice(spark, f"{tmp_path}/all", 6, 100, 160).tolist() == whole_ids(texts[6], 2)[100:160].tolist()
    token_files.write_tokens(table.limit(0), f"{tmp_path}/none", vocabulary, end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packing_loses_no_id_and_pads_nothing(spark, texts, vocabulary):
    pieces = packing.pack_documents(docs(spark, texts), vocabulary, end_id=1, length=64)
    rows = pieces.toPandas()
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == whole_ids(texts[doc_id], 1).tobytes()
    assert rows["doc_id"].nunique() == len(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (size := own["length"].sum()) <= 64 and size & (size - 1) == 0
    assert sum(len(r.ids) for r in packing.sequences(pieces).collect()) == 4 * rows["length"].sum()
    assert packing.pack_documents(docs(spark, []), vocabulary, end_id=1).count() == 0


def test_languages_of_unknown_texts(spark):
    rng = random.Random(1)
    # Made-up languages, each with words of its own.
    lexicons = {name: ["".join(rng.choices(parts, k=2)) for _ in range(60)] for name, parts in {"aa": ["zur", "ist", "ung"], "bb": ["eau", "que", "oir"]}.items()}
    speak = lambda name, n: " ".join(rng.choices(lexicons[name], k=n))
    rows = [(speak(n, 60), n) for n in lexicons for _ in range(40)] + [(None, "aa"), ("x", None)]
    dictionaries = language.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    asked = [speak("aa", 30), speak("bb", 30).upper(), None, "", "12 + 3", speak("bb", 5000)]
    found = language.identify_languages(docs(spark, asked), dictionaries).orderBy("doc_id").collect()
    assert [r.lang for r in found] == ["aa", "bb", "und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found) and [r.sure for r in found] == [True, True, False, False, False, True]
    assert language.fit_dictionaries(spark.createDataFrame([], "text string, lang string")) == {}


def test_languages_with_many_copies_have_all_their_texts(spark):
    rows = [(f"text {i} of aa", "aa") for i in range(8)] * 300 + [(f"text {i} of bb", "bb") for i in range(4)]
    found = language.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"), excerpts=8)
    assert {name: len(text.decode().split("\n")) for name, text in found.items()} == {"aa": 8, "bb": 4}


def test_quality_of_unknown_texts(spark):
    rng = random.Random(2)
    shout = lambda: prose(rng.randint(5, 90), rng).upper().replace(" ", "!! ")
    kinds = [i % 3 > 0 for i in range(300)]
    table = docs(spark, [prose(rng.randint(5, 90), rng) if k else shout() for k in kinds] + [None, ""])
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds) if i < 200] + [(250, None), (999, 1)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.classify_quality(table, labels).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == kinds[i] for i in range(200, 300)]) > 0.95
    assert {r.score for r in quality.classify_quality(table, labels.limit(0)).collect()} == {0.5}


def test_disguised_words_are_restored():
    text = "the idiot said that you are a clown and a loser in this pathetic little town. " * 50
    restorer = toxicity.Restorer(toxicity._triples([text]).astype(float))
    for word, plain in {"1d10t": "idiot", "i.d.i.o.t": "idiot", "idiooot!!": "idiot", "cl0wn,": "clown", "l0$er": "loser", "town": "town"}.items():
        assert restorer.words(word) == [plain]
    assert restorer.restore("you i d i o t are") == ["you", "idiot", "are"]
    assert restorer.restore(None) == []


def test_letters_that_stand_alone_become_words():
    text = "the idiot said that you are a clown and scum in this pathetic little town. " * 50
    restorer = toxicity.Restorer(toxicity._triples([text]).astype(float), {"idiot": 0.01, "a": 0.05, "you": 0.05, "scum": 0.01})
    cases = {"a i d i o t": "a idiot", "y o u i d i o t": "you idiot", "are s c u m.": "are scum", "s c u m, y o u 1d10t": "scum you idiot", "i d 1 0 t": "idiot", "a b": "a b", "1 2 3 4": ""}
    assert {spaced: " ".join(restorer.restore(spaced)) for spaced in cases} == cases


def test_encoder_keeps_few_words(vocabulary):
    encoder = Encoder(vocabulary)
    encoder.encode([" ".join(map(str, range(300_000)))])
    assert np.array_equal(encoder.encode(["299999 one"])[0], encoder._whole(["299999 one"])[0])
    assert len(encoder._words) == 2


def test_toxicity_of_spaced_words(spark):
    rng = random.Random(9)
    # Invented insults stand for real ones.
    texts = [prose(30, rng).replace(" ", " grobnik ", 3).replace(" ", " zug ", 2) if i % 2 else prose(30, rng) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int")
    model = toxicity.fit_toxicity(docs(spark, texts), labels)
    for plain, spaced in {"a grobnik": "a g r o b n i k", "zug": "z u g."}.items():
        assert model.weight(f"{texts[0]} {spaced}") == model.weight(f"{texts[0]} {plain}") > model.weight(texts[0])


def test_toxicity_learns_from_every_labelled_text(spark):
    # "grobnik" is an invented insult; five of 25,000 toxic texts have it.
    rows = spark.range(50_000).selectExpr("id as doc_id", "concat('lo mi ter x', id, if(id % 10000 = 1, ' grobnik', '')) as text", "int(id % 2) as label")
    model = toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "label"))
    assert "grobnik " in model.odds


def test_only_words_that_start_like_a_marked_one_are_weighed():
    looked_up = []

    class Odds(dict):
        def get(self, key, default=None):
            looked_up.append(key)
            return super().get(key, default)

    restorer = toxicity.Restorer(toxicity._triples(["a grobnik in plain words"]).astype(float))
    weights = toxicity._Weights(restorer, Odds({"grob": 2.0, "ox ": 3.0}))
    assert [weights[t] for t in ("plain", "(words).", "ox!", "oxen", "grobnik,", "gr", "")] == [0, 0, 3.0, 0, 2.0, 0, 0]
    assert {key[:3] for key in looked_up} == {"ox ", "gro"}


def test_toxicity_of_unknown_texts(spark):
    rng = random.Random(3)
    # Invented insults stand for real ones.
    spoil = lambda text: text.replace(" ", " grobnik ", 3)
    kinds = [i % 4 == 0 for i in range(400)]
    table = docs(spark, [spoil(prose(40, rng)) if k else prose(40, rng) for k in kinds] + [None, "", prose(40, rng).replace(" ", " gr0bn1k ", 3)])
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds) if i < 300] + [(350, None)], "doc_id long, label int")
    rows = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert set(rows[0].asDict()) == {"doc_id", "text", "score", "key", "start"}
    assert all((scores[i] >= 0.5) == kinds[i] for i in range(300, 400))
    assert scores[400] < 0.5 and scores[401] < 0.5 and scores[402] >= 0.5
    assert {r.score for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels.limit(0))).collect()} == {0.5}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints(spark, texts):
    found = near_duplicates.near_duplicates(docs(spark, texts)).collect()
    short = [r for r in found if r.doc_id != 6]
    assert len(found) == len(texts) and all(r.fingerprint % (1 << 64) == plain_fingerprint(texts[r.doc_id]) for r in short)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[4] == groups[5] == groups[11] == 0 and groups[2] == groups[3] == 1


def test_close_pairs_and_components(spark):
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centre, *(c ^ (np.uint64(1) << rng.integers(0, 12, 60, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for c in centre)]))
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    found = set()
    for a, b in near_duplicates.close_pairs(np.zeros(len(codes), np.int64), codes, 2):
        found |= {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist(), strict=True) if x != y}
    assert found == {(a, b) for a, b in np.argwhere(near).tolist() if a < b}
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7)]
    roots = {r.vertex: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 95: 90, 100: 90}


def test_repeated_passages(spark):
    shared, host = prose(70), [prose(60) for _ in range(4)]
    texts = [host[0] + "\n" + shared + "\n" + host[1], host[2] + " " + shared.upper() + "\nnew end", None, "", host[3], "Yes. " + prose(30), "Yes. " + prose(30)]
    table = docs(spark, texts)
    found = repeated_passages.repeated_passages(table)
    rows = found.collect()
    assert [(r.doc_id, r.first_doc_id) for r in rows] == [(1, 0)] and rows[0].words >= 60
    kept = {r.doc_id: r for r in repeated_passages.cut_passages(table, found).collect()}
    assert set(kept[0].asDict()) == {"doc_id", "text", "score", "key", "start"}
    assert kept[1].text == texts[1][: rows[0].start] + texts[1][rows[0].end :] and kept[1].text.endswith("new end")
    assert all(kept[i].text == texts[i] for i in range(len(texts)) if i != 1)


def test_benchmark_items_are_found(spark):
    items = [(i, prose(n)) for i, n in enumerate([14, 25, 40, 59, 300])] + [(8, None), (9, "")]
    quote = lambda i: items[i][1].upper().replace(" ", "\n", 2)
    texts = [prose(200) + " " + quote(i) + " " + prose(90) for i in range(5)] + [items[1][1], None, "", prose(20_000), " ".join(items[3][1].split()[:20]) + prose(50)]
    rows = contamination.contaminated(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"), items_at_once=3).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 1)]
    for r in rows[:1]:
        assert texts[r.doc_id][r.start : r.end].lower().split() == items[r.item_id][1].lower().split()


def test_every_later_line_goes(spark):
    rng = random.Random(12)
    signs = ["漢字文", "仮名", "한국어", "ka", "lo mi", "x"]
    lines = ["".join(rng.choices(signs, k=rng.randint(1, 9))) for _ in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(80)]
    last = {3, 0, 40}
    for late in (set(), last):
        order = sorted(range(len(texts)), key=lambda i: (i in late, i))
        seen, expected = set(), {}
        for i in order:
            kept = []
            for line in texts[i].split("\n"):
                if line not in seen:
                    kept.append(line)
                seen.add(line)
            expected[i] = kept if texts[i] else [""]
        table = docs(spark, texts)
        found = repeated_passages.repeated_passages(table, last=spark.createDataFrame([(i,) for i in late], "doc_id long"))
        kept = {r.doc_id: r.text for r in repeated_passages.cut_passages(table, found).collect()}
        assert {i: [line for line in t.split("\n") if line] for i, t in kept.items()} == {i: [x for x in e if x] for i, e in expected.items()}
        assert repeated_passages.repeated_passages(table, least_chars=10_000).count() == 0


@pytest.mark.parametrize("text", ["a" * 400_000, "." * 400_000, "1" * 400_000, "a." * 200_000, "$" * 400_000, "a " * 200_000, "\n" * 400_000, "ab1" * 130_000, "é" * 400_000], ids=lambda t: t[:3])
def test_long_runs_take_time_in_proportion(text):
    restorer = toxicity.Restorer(toxicity._triples(["a plain text"]).astype(float), {"a": 0.1})
    index = contamination.ItemIndex([(1, prose(30))])
    started = time.process_time()
    restorer.restore(text)
    list(repeated_passages.units(text))
    list(index.matches([text]))
    quality.statistics(text)
    repetition.measure(text.encode())
    assert time.process_time() - started < 60  # with the square of the length it would be hours


def test_spaced_letters_have_the_cheapest_reading():
    rng = random.Random(2)
    known = {"ka": 0.01, "kalo": 0.002, "lomi": 0.003, "o": 0.01}
    restorer = toxicity.Restorer(toxicity._triples([prose(300)]).astype(float), known)

    def price(word):
        codes = [0, 0, *(int(toxicity.symbols(c)[0]) for c in word), 0]
        own = sum(float(restorer.costs[codes[i], codes[i + 1], codes[i + 2]]) for i in range(len(codes) - 2))
        return min(own, -np.log(known[word]) if word in known else np.inf)

    def readings(letters):
        options = [[(c, 0.0)] if c.isalpha() else [(x, toxicity.REPLACED) for x in toxicity.LOOKALIKES[c]] for c in letters]
        for at, own in enumerate(options):
            if not letters[at].isalpha() or at and letters[at] == letters[at - 1]:
                own.append(("", toxicity.REPEATED if at and letters[at] == letters[at - 1] else toxicity.DROPPED))
        return itertools.product(*options)

    for _ in range(40):
        letters = rng.choices("kalomi01", k=6)
        best = np.inf
        for reading in readings(letters):
            text, channel = "".join(c for c, _ in reading), sum(p for _, p in reading)
            for cuts in itertools.product([False, True], repeat=max(0, len(text) - 1)):
                words = "".join(c + " " * cut for c, cut in zip(text, [*cuts, False], strict=False)).split()
                best = min(best, channel + sum(map(price, words)))
        found = restorer.divide(letters)
        text = "".join(found)
        channel = min((sum(p for _, p in r) for r in readings(letters) if "".join(c for c, _ in r) == text), default=np.inf)
        assert channel + sum(map(price, found)) == pytest.approx(best)


def test_short_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(1, "Xylo"), (2, "blue xylo"), (3, "xylo blue"), (4, "blue")], "item_id long, text string")
    texts = ["a xylo, Blue", "xylo", "blue", "Blue.\nXylo", None, "", "ablue xylophone"]
    rows = contamination.contaminated(docs(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 1), (0, 3), (0, 4), (1, 1), (2, 4), (3, 1), (3, 2), (3, 4)]


def test_edited_benchmark_items_are_found():
    rng = random.Random(10)
    word = lambda: f"w{rng.randrange(3000)}"
    plain = lambda words: contamination.shingles(words, 5)
    expected, found = {}, {}
    for case in range(150):
        item = [word() for _ in range(rng.choice([6, 12, 14, 20, 40, 55, 100, 200]))]
        edited = list(item)
        for _ in range(rng.randint(0, len(item) // 12)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = [word() for _ in range(rng.randint(0, 1))]
        text = [word() for _ in range(rng.choice([0, 30]))] + edited + [word() for _ in range(rng.choice([0, 30]))]
        windows = [plain(text[max(0, i) : max(0, i + len(item))]) for i in range(1 - len(item), len(text))]
        common = [(sum((plain(item) & w).values()), w.total()) for w in windows]
        best = max(both / (plain(item).total() + total - both) for both, total in common)
        if best >= 0.8:
            expected[case] = best
        index = contamination.ItemIndex([(case, " ".join(item))])
        found |= {key: alike for text, key, _, _, alike in index.matches(["another text", " ".join(text), None]) if text == 1}
    assert found == expected and 0 < sum(alike < 1 for alike in expected.values())


def test_greatest_products(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(-60, 60, (500, 8)).astype(float)
    points[100:260] = points[7]  # one very common vector
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(500, None, 1), (501, [None] * 8, 1), (502, [float("nan")] * 8, 1), (503, [], 1), (3, points[3].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, score int")
    found = metric_search.top_products(table, table.where("vec_id % 50 = 0"), k=5, per_tree=150, per_block=4, page=16).collect()
    expected = []
    for q in range(0, 500, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert metric_search.top_products(table.limit(0), table.limit(0), k=5).count() == 0


def test_far_clusters_are_out_of_reach(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1)[:, None]
    points = np.floor(centres[np.arange(2000) % 40] + rng.normal(size=(2000, 16)) * 5)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = metric_search.top_products(table, table.where("vec_id % 50 = 0"), k=5, per_tree=20).collect()
    expected, fifth = [], []
    for q in range(0, 2000, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
        fifth.append(scores[best[-1]])
    assert sorted(map(tuple, found)) == expected
    radii = np.array([np.linalg.norm(points[c::40] - centres[c], axis=1).max() for c in range(40)])
    assert metric_search.in_reach(points[::50], np.array(fifth), centres, radii).mean() < 0.1
    assert not metric_search.in_reach(points[:1], np.array([-np.inf]), centres, radii - radii - 1).any()


def test_urls(spark):
    blocked, allowed = ["net/", "example.com/de/", "both.org/"], ["example.net/en/", "both.org/"]
    cases = {
        "http://a.b.NET/x?y": ("a.b.net", "/x", "net/", "block"),
        "https://w.example.net/en/1#t": ("w.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://xexample.com/de/": ("xexample.com", "/de/", None, "allow"),
        "https://both.org/": ("both.org", "/", "both.org/", "block"),
        "http://net": ("net", "", None, "allow"),
        "net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 3000 + "net/" + "p" * 3000: ("a." * 3000 + "net", "/" + "p" * 3000, "net/", "block"),
    }
    others = [f"http://h{i}.example.com/{i}/" for i in range(300)]
    table = spark.createDataFrame([(u, "old") for u in [*cases, *others]], "url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(table, blocked, allowed).collect()}
    assert {u: found[u] for u in cases} == cases and {found[u][3] for u in others} == {"allow"}
    plan = url_filter.filter_urls(table, blocked, allowed)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan
    assert url_filter.filter_urls(table.limit(0), blocked, []).count() == 0
