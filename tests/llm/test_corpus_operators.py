"""Each operator against a plain version of what it computes, on small rows with odd ones among them."""

import os
import random
import re
import zlib
from array import array
from datetime import date, timedelta
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assaykit.llm import exact_dedup, licences, mixing, near_dedup, packing, pseudonyms, quality_classifier, quality_rules, token_records, web_archive
from assaykit.llm.boosted_trees import fit_boosted_trees
from assaykit.llm.components import connected_components
from assaykit.llm.text_stats import STATS, text_stats
from assaykit.llm.tokens import Encoder, default_tokenizer
from assaykit.session import scratch_path

LICENCE_FOLDER = "/usr/share/common-licenses"


def plain_ids(text, end_id):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])


def test_token_records_round_trip(spark, odd, empty):
    folder = scratch_path(spark, "records-test")
    token_records.write_token_records(odd, folder, default_tokenizer(), end_id=2)
    found = token_records.read_token_records(spark, folder).orderBy("start").collect()
    rows = sorted(odd.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    start = 0
    for got, row in zip(found, rows, strict=True):
        ids = plain_ids(row["text"], 2)
        assert (got["doc_id"], got["start"], got["n_tokens"], bytes(got["ids"])) == (row["doc_id"], start, len(ids), ids.tobytes())
        start += len(ids)
    token_records.write_token_records(empty, f"{folder}-empty", default_tokenizer(), end_id=2)
    assert token_records.read_token_records(spark, f"{folder}-empty").count() == 0


def test_damaged_records_are_refused():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    for k in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:k] + bytes([record[k] ^ 1]) + record[k + 1 :])


def test_exact_copies(odd, empty):
    found = exact_dedup.exact_copies(odd).collect()
    groups = defaultdict(list)
    for row in odd.collect():
        groups[re.sub(r"[ \t-\r]+", " ", row["text"] or "")].append(row["doc_id"])
    expected = Counter((d, min(x for x in ids if x is not None), len(ids)) for ids in groups.values() for d in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    kept = exact_dedup.drop_exact_copies(odd)
    assert kept.columns == odd.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 1, 4, 5, 6, 7])
    assert exact_dedup.exact_copies(empty).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "d"), (3, "d"), (3, "e"), (4, "f"), (4, "f")]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, "a"), (None, "b"), (None, "c"), (2, "d"), (3, "e"), (4, "f")]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_pseudonyms_keep_form_and_links(odd):
    key = b"key for the test"
    assert sorted(pseudonyms.permute(k, 997, key, "test") for k in range(997)) == list(range(997))
    # Made up for the test.
    text = "Card 4111 1111 1111 1111, born 1984-05-12, call +1 (555) 555-0100 or a.b@mail.example.com from 10.1.2.3."
    new, kinds = pseudonyms.pseudonymised(text, key)
    assert kinds == ["card", "date", "phone", "email", "address"]
    assert new == pseudonyms.pseudonymised(text, key)[0] != pseudonyms.pseudonymised(text, b"other key")[0]
    assert re.fullmatch(r"Card 4\d{3} \d{4} \d{4} \d{4}, born \d{4}-\d\d-\d\d, call \+1 \(55\d\) \d{3}-\d{4} or [a-z]\.[a-z]@mail.example.com from [\d.]+\.", new)
    card = re.sub(r"\D", "", new[5:24])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymised("4111111111111112 on 2024-13-45, 3 of 10", key) == ("4111111111111112 on 2024-13-45, 3 of 10", [])
    rows = pseudonyms.pseudonymise(odd, key).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in odd.collect())


def test_dates_keep_their_link_in_either_notation():
    found = set()
    for k in range(400):
        day = date(2001, 1, 1) + timedelta(k)
        forms = [pseudonyms.pseudonymised(day.strftime(f), b"key" * 40)[0] for f in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y")]
        new = date.fromisoformat(forms[0])
        found.add(new)
        assert forms[1] == new.strftime("%d/%m/%Y")
        if day.day > 12:
            assert forms[2] == new.strftime("%m/%d/%Y")
    assert len(found) == 400


def test_pseudonyms_of_numbers_with_short_neighbours():
    key = b"key for the test"
    # Made up for the test.
    card, iban, phone = "4111 1111 1111 1111", "BE68 5390 0754 7034", "555-123-4567"
    for found, kind, before, after in [
        (card, "card", "", " 12/26"),
        (card, "card", "", " 123"),
        (card, "card", "12 ", ""),
        (card, "card", "1234 ", " 12/26"),
        (iban, "iban", "", " BIC"),
        (iban, "iban", "XY99 ", " EUR 20"),
        (phone, "phone", "", " 1234"),
    ]:
        new, kinds = pseudonyms.pseudonymised(f"Pay {before}{found}{after}.", key)
        alone, _ = pseudonyms.pseudonymised(found, key)
        assert (new, kinds) == (f"Pay {before}{alone}{after}.", [kind]) and alone != found


def test_boosted_trees_learn_and_stand_empty_input():
    random_ = np.random.default_rng(0)
    x = random_.normal(size=(3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert fit_boosted_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]
    assert model.score(x[:0]).shape == (0,)


def test_quality_classifier_on_held_out_labels(spark, odd):
    good = [(k, f"The letter {k} of the house was on a table, and it is {k * 7} years old. " * (1 + k % 3)) for k in range(200)]
    bad = [(k + 200, f"BUY### NOW{k}$$$ | | CHEAP&&& " * 20) for k in range(200)]
    documents = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(400)] + [(3, None)], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(documents, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(documents, model).collect()}
    tested = [k for k in range(400) if zlib.crc32(str(k).encode()) % 4 == 2]
    assert all((scores[k] > 0.5) == (k < 200) for k in tested)
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score_quality(odd, model).collect())


def test_archive_restores_every_page(spark):
    pages = [(3, "http://a.example/", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (4, "u", ""), (5, "u", "x" * 9)]
    folder = scratch_path(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, min_revisit_bytes=1)
    found = {r["page_id"]: r for r in web_archive.read_archive(spark, folder).collect()}
    assert {k: bytes(r["payload"]) for k, r in found.items()} == {k: (html or "").encode() for k, _, html in pages}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items() if k != 3} == dict.fromkeys((1, 2, 4, 5), ("response", None))
    assert (found[3]["record_type"], found[3]["refers_to"]) == ("revisit", 1)
    # The base32 SHA-1 of no bytes.
    assert found[2]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert bytes(found[5]["record"]).endswith(b"Content-Length: 9\r\n\r\nxxxxxxxxx\r\n\r\n")


@pytest.mark.parametrize("right, wrong", [("WARC-Type: revisit", "WARC-Type: response"), ("sha1:", "sha1:A"), ("Content-Length: ", "Content-Length: 1")])
def test_damaged_headers_are_refused(spark, right, wrong):
    folder = scratch_path(spark, "archive-test")
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (2, "v", "<p>a</p>")], "page_id long, url string, html string")
    web_archive.write_archive(pages, folder)
    # Deliberately damaged for the test.
    damaged = F.replace(F.col("header").cast("string"), F.lit(right), F.lit(wrong)).cast("binary")
    spark.read.parquet(f"{folder}/records").withColumn("header", damaged).write.parquet(f"{folder}-damaged/records")
    spark.read.parquet(f"{folder}/payloads").write.parquet(f"{folder}-damaged/payloads")
    assert web_archive.read_archive(spark, folder).select("record_type").count() == 2
    with pytest.raises(Exception, match="damaged header"):
        web_archive.read_archive(spark, f"{folder}-damaged").select("page_id", "record_type").collect()


def test_text_counts_match_a_plain_count():
    random_ = random.Random(1)
    for _ in range(200):
        text = "".join(random_.choice(["a ", "b ", "é#", "c\n", " ", "|\t"]) for _ in range(random_.randrange(80)))
        got = dict(zip(STATS, text_stats(text)))
        words = re.findall(r"[^ \t-\r]+", text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_quality_rules_keep_clean_text(spark, odd, empty):
    random_ = random.Random(2)
    common, rare = "the of and to in a is that for it".split(), [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}x" for k in range(600)]

    def prose():
        return " ".join(random_.choice(common if random_.random() < 0.3 else rare) + ("." if random_.random() < 0.1 else "") for _ in range(120))

    rows = [(k, prose()) for k in range(90)] + [(k, " ".join(w.upper() + "###" for w in prose().split())) for k in range(90, 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in quality_rules.quality_verdicts(documents).where("kept").collect()} == set(range(90))
    assert {r["doc_id"] for r in quality_rules.keep_good(documents).collect()} == set(range(90))
    assert quality_rules.keep_good(odd).count() == 0 and quality_rules.keep_good(odd).columns == odd.columns
    assert quality_rules.quality_verdicts(empty).count() == 0


@pytest.mark.parametrize("files", [1, 12])
def test_packing_finds_related_documents_in_any_file(spark, tmp_path, files):
    # Made-up texts: 40 subjects with ten words of random letters each, and the texts of a subject spread over all files.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(400)]
    texts = [(k, " ".join(words[k % 40 * 10 + w] if w < 10 else "the of and" for w in rng.integers(0, 14, 30))) for k in range(800)]
    path = str(tmp_path / "texts")
    spark.createDataFrame(texts, "doc_id long, text string").repartition(files, "doc_id").write.parquet(path)
    pieces = packing.pack_documents(spark.read.parquet(path), default_tokenizer(), end_id=1, window=512).collect()
    windows = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append(p["doc_id"] % 40)
    shared = [w for w in windows.values() if len(w) > 1]
    same = sum(a == b for w in shared for a, b in zip(w, w[1:])) / sum(len(w) - 1 for w in shared)
    assert same > 0.7


def test_term_statistics_cover_all_documents(spark):
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in ([5, 5, 1], [5, 2, 1], [1])]
    found = packing.term_statistics(spark.createDataFrame(rows, "ids binary").repartition(3))
    assert (found.documents, found.ids, found.spread.tolist()) == (3, 7, [0, 3, 1, 0, 0, 2])


def test_packing_places_each_id_once(odd, empty):
    pieces = packing.pack_documents(odd, default_tokenizer(), end_id=1, window=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        documents[p["doc_id"]].append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        lengths = [p["length"] for p in parts]
        assert [p["offset"] for p in parts] == [sum(lengths[:k]) for k in range(len(parts))]
        assert sum(lengths) == 64 or sum(lengths).bit_count() == 1 and sum(lengths) < 64
    for row in odd.collect():
        if row["doc_id"] != 5:
            parts = sorted(documents[row["doc_id"]], key=lambda p: p["start"])
            assert b"".join(bytes(p["ids"]) for p in parts) == plain_ids(row["text"], 1).tobytes()
    assert sum(p["length"] for p in documents[5]) == 2 * documents[5][0]["doc_tokens"]
    assert packing.pack_documents(empty, default_tokenizer(), end_id=1).count() == 0


def test_neighbours_are_found_by_all_terms_of_the_whole_text():
    few, many = np.arange(12), np.arange(100, 140)
    index = packing.NeighbourIndex([np.concatenate([few, few, few, many]), few, many])
    index.use(0)
    assert list(index.neighbours(0)) == [2, 1]
    # Only the beginning of the first document, which fills a window, has terms of the third.
    documents = [np.array(ids, "<u4").tobytes() for ids in ([*range(8), 50, 51, 52], range(60, 65), range(5))]
    assert list(packing.pack(documents, 8))[:2] == [[(0, 0, 8)], [(0, 8, 3), (2, 0, 5)]]


def test_licences(spark, odd):
    mit = licences.LICENCE_TEXTS[0][1]
    rows = [(1, f"Copyright (c) 2020 Somebody\n\n{mit.upper()}"), (2, "Some text.\n  released under the mit licence!\nMore."), (3, mit + " But not here."), (4, None)]
    found = {r["doc_id"]: (r["licence_id"], r["notice_ids"]) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licences.find_licences(odd).where("licence_id IS NOT NULL").count() == 0


@pytest.mark.skipif(not os.path.isdir(LICENCE_FOLDER), reason="no licence texts on this machine")
def test_entire_texts_of_longer_licences(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = []
    for name in files:
        with open(f"{LICENCE_FOLDER}/{name}", encoding="utf-8") as file:
            texts.append(file.read())
    terms_alone = texts[0][: texts[0].index("APPENDIX")]
    rows = list(enumerate([*texts, terms_alone, texts[0] + " But not here."]))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licence_id"] for r in found] == [*files.values(), "Apache-2.0", None]


def brute_force_components(rows, words_each, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + words_each]) for k in range(max(len(words) - words_each, 0) + 1)} if words else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and component[a] < component[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    return component


def test_near_copies_match_brute_force(spark, odd):
    random_ = random.Random(3)
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one TWO"), (4, "one two three")]
    for group in range(6):
        base = [f"w{random_.randrange(500)}" for _ in range(80)]
        for _ in range(12):
            words = list(base)
            for _ in range(random_.randrange(7)):
                words[random_.randrange(80)] = f"e{random_.randrange(10_000)}"
            rows.append((len(rows), " ".join(words)))
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words_each=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force_components(rows, 3, 85)
    kept = near_dedup.drop_near_copies(odd)
    assert kept.columns == odd.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 1, 2, 4, 5, 5, 6, 7, None])


def test_connected_components_of_a_path_and_a_star(spark):
    edges = [(k + 1, k) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 130), 100)}


def test_mix_reaches_targets(spark, odd, empty):
    rows = [(k, "w " * (1 + k % 5), "abcd"[k % 4] if k % 40 else None) for k in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    targets, open_, left = {}, set(sizes), sum(sizes.values())
    while True:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        left, open_ = left - sum(3 * sizes[s] for s in over), open_ - over
    targets |= {s: level * weights[s] for s in open_}
    taken = Counter()
    for r in mixing.with_copies(documents).select("source", "__mix.*").collect():
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(taken[s] == pytest.approx(t, rel=0.1) for s, t in targets.items())
    assert mixing.mix_sources(odd).columns == odd.columns and mixing.mix_sources(empty).count() == 0


def test_mix_of_few_documents_comes_near_its_targets(spark):
    """Sources of a dozen documents of very different lengths miss by less than half of their longest document."""
    rows = [(k, "w " * (10 + k * k % 97), f"s{k % 9}") for k in range(108)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.with_copies(documents).select("source", "__mix.*").toPandas()
    for _, source in mixed.groupby("source"):
        taken = (source["copies"] * source["size"]).sum()
        assert abs(taken - source["target"].iloc[0]) <= source["size"].max() / 2 + 1
        assert (source["copies"] <= 3).all()


def test_encoder_remembers_words_without_their_punctuation():
    encoder = Encoder(default_tokenizer())
    plain = Tokenizer.from_file(default_tokenizer())
    for text in [" tide, tide. tide! tide<|endoftext|> tide's", "don't  stop\n\nété×3 aα,ǀ x́ \x85b", "", " \n\t "]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert " tide" in encoder._memo and " tide," not in encoder._memo
