"""Collocations, repetition rules and whitening against plain versions of themselves, through the queries on made-up tables."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from panelspark.llm import collocations, queries, repetition, whitening


def folder(spark, path, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, most=2000):
    """Counts all phrases of one to five words in dictionaries."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {(p[i:j], a) for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in candidates.items():
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if (p, a) not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [40, 1 << 21])
def test_collocations_equal_counting(spark, monkeypatch, size):
    monkeypatch.setattr(collocations, "RANGE", size)  # many ranges cut through groups of equal suffixes
    rng = random.Random(3)
    words = ["ka", "Lo", "mi", "é", "漢", "x\x01", "x", "\x00", "É", "a-b", "don't"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randint(0, 60))), rng.choice(["aa", "aa", "bb", None])) for _ in range(300)]
    rows += [("ka ka ka ka ka ka ka ka", "aa")] * 50 + [(None, "aa"), ("", None), (" \n.", "cc"), ("lo mi " * 5000, "bb")]
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in rows], "text string, lang string, n long, phrase string")
    found = collocations.collocations(docs.repartition(4), least=7, most=60)
    expected = plain_collocations(rows, 7, 60)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_collocations_query_and_empty_table(spark, tmp_path):
    rows = [(i, "in the end of the day, in the end", "aa") for i in range(60)] + [(99, None, None)]
    path = folder(spark, tmp_path, "documents", rows, "doc_id long, text string, lang string")
    found = queries.phrase_collocations(spark, path)
    assert found.columns[:8] == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations([r[1:] for r in rows], 100)
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_repetition_counts_and_verdicts(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n, parts=("ka", "lo", "mi", "é", "漢 "): " ".join("".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(n))
    line = prose(12)
    texts = {
        "clean": prose(200),
        "long": prose(60_000),
        "lines": "\n".join([prose(12), line, line, line, prose(12), line]),
        "short": prose(49),
        "loop": (prose(60) + " ") * 3,
        "run": "a" * 200_000,
        "ties": "a " * 1000,
        "null": None,
        "empty": "",
        "blank": " \n\t\n",
        "signs": "#*$% &|<> \n" * 2,
        "mixed": " ".join(rng.choices(["a", "b", "c", "d"], k=90)),
    }
    path = folder(spark, tmp_path, "documents", [(i, t, 3) for i, t in enumerate(texts.values())], "doc_id long, text string, n_words int")
    found = {list(texts)[r.doc_id]: r for r in queries.repetition_verdicts(spark, path).collect()}
    assert {k: tuple(r)[1:6] for k, r in found.items()} == {k: plain_counts(t) for k, t in texts.items()}
    for row in found.values():
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
    assert {k for k, r in found.items() if r.kept} == {"clean", "long"}
    assert repetition.repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_characters_are_counted_once():
    words = [f"w{i}" for i in range(40)]
    text = " ".join([*words, *words[5:25]]).encode()
    *_, in_lines, in_runs, bad = repetition.measure(text)
    share = sum(map(len, words[5:25])) / sum(map(len, words + words[5:25]))
    assert in_lines == 0 and in_runs == pytest.approx([share] * 3) and bad


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(6)
    spread = rng.standard_normal((40, 40)) * np.geomspace(3, 1e-1, 40)
    rows = [(i, (rng.standard_normal(40) @ spread + 100).astype("f4").tolist(), 1) for i in range(700)]
    odd = [(900, None, 1), (901, [1.0, None] * 20, 1), (902, [float("nan")] * 40, 1), (903, [float("inf")] * 40, 1), (904, [1.0], 1), (905, [], 1)]
    path = folder(spark, tmp_path, "embeddings", rows + odd + rows[:1], "vec_id long, embedding array<float>, n int")
    found = queries.whitened_embeddings(spark, path).toPandas()
    steps = np.array([[int(np.floor(64 * float(np.float32(x)))) + 1_000_000 for x in r[1]] for r in rows + rows[:1]])
    n, sums = len(steps), steps.sum(0)
    assert len(found) == n * 32 and set(found["n"]) == {n} and (found["identity_error"] < 1e-9).all()
    exact = {r[0]: sum((n * int(x) - int(s)) ** 2 for x, s in zip(own, sums, strict=True)) for r, own in zip(rows, steps, strict=False)}
    assert {r.vec_id: r.deviation for r in found.itertuples()} == exact
    centred = (n * steps - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    expected = centred[: len(rows)] @ (vectors / np.sqrt(values))
    own = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(own * np.sign((own * expected).sum(0)), expected, atol=1e-6)
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_directions_without_variance_and_small_tables(spark):
    whole = np.random.default_rng(7).integers(-50, 50, (90, 3))
    flat = np.column_stack([whole, whole[:, 0] + whole[:, 1], np.full(90, 10**12)])
    table = lambda rows: spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, vector array<long>")
    found = whitening.whiten(table(flat.tolist())).toPandas()
    assert set(found["component"]) == {1, 2, 3} and (found["identity_error"] < 1e-9).all()
    for rows in ([], [[1, 2]], [[5, 5]] * 9):
        assert whitening.whiten(table(rows)).count() == 0
    assert whitening.whiten(table([[0, 1], [4, 1]])).toPandas()["whitened"].abs().tolist() == pytest.approx([1, 1])


def test_deviations_beyond_64_bits():
    rows = np.array([[10**9, 0], [-(10**9), 1], [3, 5]])
    model = whitening.Whitening(3, rows.sum(0).tolist())
    expected = [sum((3 * int(x) - int(s)) ** 2 for x, s in zip(r, rows.sum(0), strict=True)) for r in rows]
    assert [int(x) for x in model.deviations(rows).to_pylist()] == expected
    assert Fraction(model.rest[0], 3) + int(model.near[0]) == Fraction(3, 3)
