"""Corpus operators on small invented rows, odd ones included, against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import decontaminate, jaccard, line_templates, mixing, ngram_model, personal_data, quality, token_files, url_filter
from sluice.llm.words import shingles_of, words_of

WORDS = [a + b for a in "bdfgklmn" for b in ("a", "e", "i", "o", "un", "ar")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def documents() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, short, empty, null and very long ones."""
    base, shared = prose(1, 80), prose(2, 60)
    near = base.split()
    rows = [base, base, " ".join(near[:70] + ["changed"] + near[71:]), " ".join(near[4:]), None, "", " \n\t", "one", "One", "one two three"]
    rows += [shared + " " + prose(k, 30) for k in range(10, 16)] + [prose(3, 20_000), "É é Ünïcode 😀 " + prose(4, 12)]
    pick = random.Random(5)
    for k in range(25):  # a chain of edits: neighbours are alike, the ends are not
        near[pick.randrange(80)] = f"edit{k}"
        rows.append(" ".join(near))
    return [(i, x, "clash", i % 3) for i, x in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), "doc_id long, text string, n string, row int")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_shingles(text: str | None) -> set[tuple]:
    w = plain_words(text)
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_words_and_shingles_depend_on_the_text_alone():
    texts = [x[1] for x in documents()]
    words = words_of(pa.array(texts, pa.string()))
    found = [bytes(words.data[a:b]) for a, b in zip(words.start, words.end)]
    assert found == [w for x in texts for w in plain_words(x)]
    values, first = shingles_of(words)
    for k, text in enumerate(texts):
        alone, _ = shingles_of(words_of(pa.array([text], pa.string())))
        assert np.array_equal(values[first[k] : first[k + 1]], alone)
        assert len(np.unique(alone)) == len(plain_shingles(text))


def test_similarity_components_equal_brute_force(docs, none):
    sets = {i: plain_shingles(x) for i, x, *_ in documents()}
    leader = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((leader[i], leader[j]))
                leader = {k: a if v == b else v for k, v in leader.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_components(docs).collect()}
    assert got == {i: (len(sets[i]), leader[i]) for i in sets}
    assert jaccard.similarity_components(none).count() == 0


def test_language_scores_equal_exact_counts(docs, none):
    tokens = {i: [*plain_words(x), None] for i, x, *_ in documents()}
    counts = Counter(w for i, x in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in x)
    total = sum(counts.values())
    share = total + 0.1 * (len(counts) + 1)
    for r in ngram_model.language_scores(docs).collect():
        x = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(x), sum(counts[w] > 0 for w in x), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / share) for w in x))
        assert r.score < 0
    assert ngram_model.language_scores(none).count() == 0


def test_filter_finds_every_level_or_a_higher_one():
    keys = np.random.default_rng(1).integers(0, 2**63, 5_000, np.int64).view(np.uint64)
    counts = np.arange(5_000) % 90 + 1
    found = ngram_model.Filter.of(keys, ngram_model.level(counts), 1 << 20).find(keys)
    assert (found >= ngram_model.level(counts)).all() and (found == ngram_model.level(counts)).mean() > 0.98


def test_every_part_of_the_filter_holds_all_that_was_counted_in_its_range(docs, monkeypatch):
    monkeypatch.setattr(ngram_model, "_RANGE_WORDS", 1_000)
    parts = ngram_model.count_ngrams(docs).collect()
    assert len(parts) > 20
    for part in parts:
        words, counts = np.frombuffer(part.words, np.uint64), np.frombuffer(part.word_counts, np.int64)
        assert (ngram_model.Filter(np.frombuffer(part.bits, np.uint8)).find(words) >= ngram_model.level(counts)).all()


@pytest.mark.parametrize("range_words", [1_000, 3_000_000])
def test_smoothed_scores_are_near_those_from_exact_counts(docs, monkeypatch, range_words):
    monkeypatch.setattr(ngram_model, "_RANGE_WORDS", range_words)
    tokens = {i: [*plain_words(x), None] for i, x, *_ in documents()}
    training = [x for i, x in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    words = Counter(w for x in training for w in x)
    pairs = Counter(p for x in training for p in zip([None, *x], x))
    low = lambda n: 1.5 ** (int(ngram_model.level(np.array([n]))[0]) - 1) if n else 0
    share = sum(words.values()) + 0.1 * (len(words) + 1)

    def exact(v, w):
        return math.log10((min(low(pairs[v, w]), 1.5 * low(words[v])) + 300 * (low(words[w]) + 0.1) / share) / (1.5 * low(words[v]) + 300))

    for r in ngram_model.language_scores(docs).collect():
        x = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(exact(v, w) for v, w in zip([None, *x], x)), rel=0.04, abs=0.5)


def test_rare_words_are_joined_when_the_common_list_is_short(docs, monkeypatch):
    everything = {r.doc_id: (r.n_known, round(r.base_score, 6)) for r in ngram_model.language_scores(docs).collect()}
    fit = ngram_model.fit
    monkeypatch.setattr(ngram_model, "fit", lambda counts: fit(counts, common_words=3))
    assert {r.doc_id: (r.n_known, round(r.base_score, 6)) for r in ngram_model.language_scores(docs).collect()} == everything


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, docs, none, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    expected, at = {}, 0
    for i, x, *_ in documents():
        ids = [*plain.encode(x or "", add_special_tokens=False).ids, 1]
        expected[i], at = (at, ids), at + len(ids)
    files = token_files.stored(token_files.write_tokens(docs, str(tmp_path), tokenizer), "files")
    read = lambda **k: {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(files, **k).collect()}
    assert read() == expected
    assert read(wanted=[3, 16]) == {k: expected[k] for k in (3, 16)}
    assert token_files.token_digests(none).count() == 0


def test_words_are_encoded_as_in_their_text(tokenizer, monkeypatch):
    """Invented texts with special tokens, marks and edges, and a table so small that words push each other out."""
    from tokenizers import Tokenizer

    texts = [
        None, "", " \t", "Hello, <|endoftext|>World.", "<|ENDOFTEXT|> a", "a\x01b \x01 c", "x." * 50 + " " + "y" * 3000,
        "a b \u0301x \u00c9. \u00c9a, A.", ".,", ". ,", "a., b,. 1.", prose(5, 500), "\u00a0 \u0085x",
    ]
    plain = Tokenizer.from_file(tokenizer)
    expected = [[*plain.encode(x or "", add_special_tokens=False).ids, 1] for x in texts]
    for slots in (token_files._SLOTS, 4):
        monkeypatch.setattr(token_files, "_SLOTS", slots)
        encoder = token_files.WordEncoder(tokenizer)
        for _ in range(2):  # the second time, some words are remembered
            found = encoder.encode(pa.array(texts), 1)
            assert [np.frombuffer(x, encoder.type).tolist() for x in found] == expected


def test_a_damaged_frame_is_noticed(tmp_path):
    import pyarrow.fs as pafs

    path = str(tmp_path / "one")
    with open(path, "wb") as out:
        token_files.write_file(out, [(1, b"\1\0\2\0" * 50), (2, b"\3\0")], 2)
    data = bytearray(open(path, "rb").read())
    index = data.rindex((2).to_bytes(8, "little")) + 8 + 8  # the first entry of the seek table
    data[index + 8] ^= 1  # damaged on purpose: its checksum
    open(path, "wb").write(data)
    with pafs.LocalFileSystem().open_input_file(path) as source:
        assert [x[0] for x in token_files.read_file(source, {2})] == [2]
        with pytest.raises(ValueError, match="checksum"):
            list(token_files.read_file(source))


def test_benchmark_passages_are_found_and_clean_texts_are_not(spark, docs, none):
    item, other = prose(90, 30), prose(91, 25)
    edited = item.split()
    edited[0] = "other"
    rows = [(1, prose(6, 50) + " " + item.upper() + " " + prose(7, 9)), (2, " ".join(edited)), (3, " ".join(item.split()[:12])), (4, prose(8, 40)), (5, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in decontaminate.leaks(texts, items).collect()}
    assert found == {(1, 7): (50, 30), (2, 7): (0, 30)} or found[(1, 7)] == (50, 30) and set(found) == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontaminate.without_leaks(texts, items).collect()} == {3, 4, 5}
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0 and decontaminate.leaks(none, items).count() == 0


def test_changed_benchmark_passages_are_found_as_by_brute_force():
    """Invented items in noise, with a word changed or added, or their halves swapped."""
    pick = random.Random(11)
    rows = [(k, prose(1_000 + k, pick.randrange(8, 81))) for k in range(150)]
    items = decontaminate.Items.of(rows)
    reached = found = 0
    for k, text in rows:
        words = text.split()
        half = len(words) // 2
        changed = [["new", *words[1:]], [*words[:half], "new", *words[half:]], [*words[half:], *words[:half]]][k % 3]
        document = f"{prose(2_000 + k, 40)} {' '.join(changed)} {prose(3_000 + k, 40)}"
        item, whole = (shingles_of(words_of(pa.array([x])))[0] for x in (text, document))
        windows = (whole[a : a + len(item)] for a in range(len(whole) - len(item) + 1))
        best = max(decontaminate.similarity(w, item) for w in windows)
        leaks = [x for x in items.find(whole, 75) if x[0] == k]
        assert not leaks or leaks[0][3] >= 0.75 and best >= 0.75
        reached += best >= 0.75
        found += bool(leaks)
    assert reached > 70 and found >= 0.9 * reached


# Invented personal data: none of these belongs to anyone.
PERSONAL = [
    "1.2.3.4.5.6.7.8 a@b.c%d@e.f x@y..z 😀 +1 (23) 456-7890 12 4111 1111 1111 1111", "4111-1111-1111-1111 1 4111111111111111  4111111111111111",
    "1 " * 20_000, "+1" + "2" * 9 + " a@" + "b." * 5_000 + "c 256.1.1.1 001.002.3.4", "+", "", None, "9" * 30_000,
]


def test_confirmed_spans_equal_plain_patterns(spark, none):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, value):
        d = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
        return {
            "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(d) <= 19 and luhn, "phone": 10 <= len(d) <= 15,
        }[kind]

    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    for i, text in enumerate(PERSONAL):
        expected = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if fits(kind, m[0]))
        assert [(s.start, s.end, s.kind) for s in found[i].base] == [(a, b, kind) for a, _, b, kind in expected]
        assert {(s.start, s.end) for s in found[i].base} <= {(s.start, s.end) for s in found[i].spans}
    assert personal_data.find_personal_data(none).count() == 0


def test_an_address_confirmed_in_part_is_redacted_whole(spark):
    # Invented addresses, made up for this test.
    texts = [f"Write to {prose(k, 1)}@{prose(k + 500, 1)}.example, please" for k in range(200)] + ["An jörg.müller@firma.example, bitte"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).join(rows, "doc_id")
    out = {r.doc_id: (r.text, len(r.base)) for r in found.select("doc_id", "base", personal_data.redact(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert out[0] == ("Write to [email], please", 1)
    assert "jörg" not in out[200][0] and "mü" not in out[200][0] and out[200][1] == 1


def test_url_rules_and_odd_urls(spark):
    urls = {
        1: ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("https://b.net/", "b.net", "/", "net/", "block"),
        3: ("x://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"), 4: ("x://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        5: (None, "", "", None, None), 6: ("no scheme", "", "", None, None), 7: ("http://q.org/fr/?a=http://z.net/", "q.org", "/fr/", "org/fr/", "allow"),
    }
    rows = spark.createDataFrame([(k, v[0], "clash") for k, v in urls.items()], "page_id long, url string, host string")
    for r in url_filter.judge_urls(rows).collect():
        _, host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def test_quality_on_documents_kept_out_of_training(spark, sf_dir, none):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = quality.unwanted_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    told = {r.doc_id: r.unwanted for r in labels.where("doc_id % 4 = 0").collect()}
    judged = {r.doc_id: r.keep for r in quality.site_quality(docs, labels.where("doc_id % 4 != 0")).collect() if r.doc_id in told}
    clean = [judged[i] for i, bad in told.items() if not bad]
    unwanted = [judged[i] for i, bad in told.items() if bad]
    assert np.mean(clean) > 0.95 and np.mean(unwanted) < 0.5
    assert quality.site_quality(none, labels).count() == 0
    assert quality.site_quality(docs.limit(5), labels.limit(0)).where("keep").count() == 5


def test_mixing_reaches_the_targets(spark, sf_dir, none):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rates = mixing.mixing_rates(docs, mixing.by_language(docs), mixing.LANGUAGES).toPandas()
    both = rates.merge(docs.select("doc_id", "lang").toPandas(), on="doc_id")
    assert (both.domain == both.lang).mean() > 0.95 and (rates.rate >= 0).all()
    words = np.stack(rates.membership) * (rates.rate * rates.n_words).to_numpy()[:, None]
    assert words.sum(0) / words.sum() == pytest.approx(list(mixing.LANGUAGES.values()), abs=0.002)
    assert mixing.mixing_rates(none, mixing.by_language(docs), mixing.LANGUAGES).count() == 0


def test_recurring_lines_stay_in_the_first_document_only(spark, none):
    line, own = "Printed on day {} of the long year by hand", [prose(k, 12) for k in range(6)]
    rows = [(k, f"{own[k]}\n{line.format(k)}\nshort line") for k in range(5)] + [(5, own[5]), (6, None), (7, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.dropped) for r in line_templates.drop_recurring_lines(texts).collect()}
    assert found[0] == (rows[0][1], []) and found[5] == (own[5], []) and found[6] == (None, []) and found[7] == ("", [])
    assert all(found[k] == (own[k], [1, 2]) for k in range(1, 5))
    assert line_templates.drop_recurring_lines(none).count() == 0


def test_a_passage_in_two_documents_stays_in_one(spark):
    passage, start = prose(20, 60), " ".join(prose(21, 60).split()[:30])
    rows = [(1, passage), (2, f"{prose(22, 9)}\n{passage}"), (3, f"{start} {prose(23, 20)}"), (4, f"{start} {prose(24, 20)}")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.dropped for r in line_templates.drop_recurring_lines(texts).collect()}
    assert found == {1: [], 2: [1], 3: [], 4: []}  # the last two differ in two fifths of their words


def test_short_lines_recur_and_lines_of_numbers_only_if_equal(spark):
    rows = [(1, "Contents\nPage 1\n\n17 4\n2020"), (2, "Page 1\n\n18 5\nContents\n2020"), (3, "Page\nOther contents")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.dropped) for r in line_templates.drop_recurring_lines(texts).collect()}
    assert found == {1: (rows[0][1], []), 2: ("\n18 5", [0, 3, 4]), 3: (rows[2][1], [])}


def test_lines_that_say_different_things_are_never_lost(spark):
    # Invented lines, made up for this test.
    rows = [(1, "Total revenue was high\nCall us at 555 1234"), (2, "Total revenue was low\nCall us at 777 9999"), (3, "call us at 555 1234")]
    rows += [(k, f"{prose(k, 9)}\nSeen by {k} people on this very day") for k in range(10, 16)]
    pick = random.Random(9)
    rows += [(k, "\n".join(" ".join(pick.choices(WORDS[:4], k=pick.randrange(1, 5))) for _ in range(6))) for k in range(20, 60)]
    texts = spark.createDataFrame([(*x, "clash") for x in rows] + [(None, None, "clash"), (70, "", "clash")], "doc_id long, text string, line string")
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(texts).collect()}
    assert [found[k].text for k in (1, 2, 3)] == [rows[0][1], rows[1][1], ""]
    assert all(found[k].varied == [f"Seen by {k} people on this very day"] for k in range(11, 16)) and found[10].dropped == []
    left = {line.lower() for r in found.values() for line in [*(r.text or "").split("\n"), *r.varied]}
    assert all(line.lower() in left for _, text in rows for line in text.split("\n"))
    first: dict[str, int] = {}
    for k, text in rows:
        for line in text.lower().split("\n"):
            first.setdefault(line, k)
    for k, text in rows:  # whatever an earlier document has word for word is dropped
        assert {i for i, line in enumerate(text.lower().split("\n")) if first[line] != k} <= set(found[k].dropped)
