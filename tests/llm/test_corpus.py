"""Archives, mixing, de-duplication, personal data and decontamination on rows built here."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from lamitrace.llm import decontaminate, line_dedup, mixing, personal_data, simhash, similar_sets, warc
from lamitrace.llm.components import connected_components

ODD = "doc_id long, text string, source string, _id string"


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a b\n/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"),
             (5, "u", "x" * 300_000), *[(100 + i, "u", f"<p>page {i} of many</p>" * 40) for i in range(300)]]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, sample_bytes=50_000)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        r, raw = found["" if page is None else str(page)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert r.payload in (raw, None) and (r.payload is None) == (r.record_type == "revisit")
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {"3": "1", "": "1", "4": "2"}
    first = next((tmp_path / "warc").glob("*.warc.zst")).read_bytes()
    assert int.from_bytes(first[:4], "little") == warc.DICTIONARY


def test_shares_stop_at_their_limit():
    assert mixing.share_out([10, 100, 100], [5, 2, 1], 315, 2) == [20.0, 590 / 3, 295 / 3]
    assert mixing.share_out([], [], 0, 2) == []


def test_mix_meets_targets_through_the_tree(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 60), f"s{i % 3}" if i % 7 else None, "") for i in range(3000)] + [(9000, None, "s1", ""), (None, "a b", "s1", "")]
    docs = spark.createDataFrame(rows, ODD)
    mix = mixing.mix_sources(docs, block_rows=40).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 2 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 30).all() and abs(by.target.sum() - 1.5 * mix["size"].sum()) < 1e-6
    again = mixing.mix_sources(docs.repartition(5), block_rows=40).toPandas()
    assert mix.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    copies = mixing.mix_documents(docs, block_rows=40)
    assert copies.columns == [*docs.columns, "copies"] and copies.count() == (mix.copies > 0).sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(200, 400)] + [(7, 7), (500, 400), (500, 400)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in [100, *range(200, 400)]} | {500: 400, 400: 400}


def test_fingerprint_follows_its_definition():
    text = "The The THE éA b\tc\x1cd \x0b the the the x"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == want and simhash.fingerprint(" ") == 0


def test_near_links_equal_brute_force(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:20]:
        for _ in range(12):
            prints.add(start := start ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4))))
    values = np.array(sorted(prints), np.uint64)
    near = {(a, b) for a in values for b in values[values < a] if int(a ^ b).bit_count() <= 2}
    rows = spark.createDataFrame([(int(v.astype(np.int64)),) for v in values], "fingerprint long")
    root = lambda links: {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = root([(int(a.astype(np.int64)), int(b.astype(np.int64))) for a, b in near])
    for crowd in (2, 1000):
        assert root([tuple(r) for r in simhash.near_links(rows, 2, crowd=crowd).collect()]) == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d", "s", ""), (2, "A b c  d", "s", ""), (7, None, "s", ""), (8, "", None, ""), (None, "q r s t u", "s", "")], ODD)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 7, None}
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_lines_go_once_and_short_ones_stay(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    passage = [word() for _ in range(60)]
    changed = [*passage[:30], word(), *passage[31:]]
    own = [" ".join(word() for _ in range(12)) for _ in range(40)]
    rows = [(i, "\n".join([own[i], "Yes.", " ".join(passage if i % 2 else changed), ""]), "s", "") for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, None, "s", ""), (91, "", None, ""), (None, own[0], "s", "")], ODD)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    # A null id comes first, so its copy of the line is the one that stays.
    assert found[None] == own[0] and found[0] == "\n".join(["Yes.", " ".join(changed), ""])
    assert all(found[i] == f"{own[i]}\nYes.\n" for i in range(1, 40)) and found[90] is None and found[91] == ""
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_few_words_are_compared(spark):
    rows = [(1, "All rights reserved.\nYes.\n版权所有未经许可不得转载"), (2, "版权所有未经许可不得转载\nYes.\n  All rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "Yes."}


def jaccard(a: str, b: str) -> float:
    a, b = ({t[i:i + 5] for i in range(max(len(t) - 4, 1))} for t in (a, b))
    return len(a & b) / len(a | b)


def test_similar_lines_share_a_band():
    rng, hits = random.Random(7), []
    for _ in range(400):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.randrange(8, 60))]
        other = [w if rng.random() > 0.05 else "zzzz" for w in words]
        if 0.8 <= jaccard(" ".join(words), " ".join(other)) < 1:
            a, b = line_dedup.signatures([" ".join(words), " ".join(other)])
            hits.append((a == b).any())
    assert np.mean(hits) > 0.95


def test_unlike_lines_of_common_syllables_seldom_share_a_band():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(["the", "ing", "ion", "and", "er", "on", "at", "es", "re", "in"]) for _ in range(rng.randrange(1, 4)))
    lines = [" ".join(word() for _ in range(80)) for _ in range(3000)]
    bands, sizes = np.unique(line_dedup.signatures(lines), return_counts=True)
    assert max(jaccard(a, b) for a, b in zip(lines, lines[1:])) < 0.6
    assert sizes[sizes > 1].sum() < 12_500


def test_lines_are_compared_as_their_sets_are():
    rng = random.Random(12)
    lines = ["", "ab", "abcde", "abcdf", "long line " * 50_000]
    for _ in range(300):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(rng.randrange(1, 40))]
        lines += [" ".join(words), " ".join([*words[:-1], words[-1][:-1] + "z"]), " ".join(w if rng.random() > 0.05 else "other" for w in words)]
    a, b = (np.array([rng.randrange(len(lines)) for _ in range(500)] + list(range(start, len(lines) - 2 + start))) for start in (0, 2))
    near = [jaccard(lines[x].ljust(5, "\n"), lines[y].ljust(5, "\n")) >= 0.8 for x, y in zip(a, b)]
    assert line_dedup.near_lines(lines, a, b, 80).tolist() == near and 50 < sum(near) < len(near) - 50


def test_a_line_has_the_same_set_among_any_number_of_lines():
    rng = random.Random(13)
    line, *others = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(20)) for _ in range(1000)]
    alone, (size,) = line_dedup.shingle_sets([line])
    for n in (1, 7, 999):
        elements, sizes = line_dedup.shingle_sets([line, *others[:n]])
        assert sizes[0] == size and elements[:size].tolist() == alone.tolist()


def test_bands_meet_through_their_parts():
    rng = np.random.default_rng(14)
    bands, lines = rng.choice(rng.integers(-2**63, 2**63 - 1, 3000), 5000), rng.integers(0, 400, 5000)
    held = {}
    for band, line in zip(bands.tolist(), lines.tolist()):
        held.setdefault(band, set()).add(line)
    packed = [line_dedup.packed_bands(bands[part], lines[part]) for part in (slice(0, 2000), slice(2000, None))]
    rows = pa.Table.from_batches(packed).sort_by("part").to_batches(max_chunksize=100)
    found = [tuple(r.values()) for batch in line_dedup._meeting(iter(rows)) for r in batch.to_pylist()]
    assert sorted(found) == sorted((band, line, min(of)) for band, of in held.items() if len(of) > 1 for line in of)


def test_sets_of_a_common_part_are_found_by_few_elements(spark):
    rng = np.random.default_rng(15)
    draw = lambda n: rng.integers(-2**63, 2**63 - 1, n).tolist()
    common = draw(200)
    rows = [(i, i, [*common, *draw(100)]) for i in range(0, 60, 2)]
    rows += [(i + 1, i + 1, [*held[:-10], *draw(10)]) for i, _, held in rows]
    found = similar_sets._by_rarity(spark.createDataFrame(rows, "node long, root long, elements array<long>").repartition(5), 80).collect()
    assert len(found) == 60 * 61 and {r.left for r in found} == set(range(240, 301))
    meeting = {}
    for r in found:
        meeting.setdefault(r.element, set()).add(r.node)
    # Only sets that are near share one of these elements.
    assert {tuple(sorted(nodes)) for nodes in meeting.values() if len(nodes) > 1} == {(i, i + 1) for i in range(0, 60, 2)}


def crowded_band(spark, texts: list[str]) -> dict[int, int]:
    """Components of lines that all share one band, with a band of a single pair beside it."""
    members = spark.createDataFrame([(7, i) for i in range(len(texts))] + [(8, 31), (8, 32)], "band long, node long")
    lines = spark.createDataFrame(list(enumerate(texts)), "line long, content string")
    return {r.node: r.component for r in line_dedup._similar_lines(members, lines, 80).collect()}


def test_crowded_bands_lose_no_link(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(6):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30)]
        texts += [" ".join([*words[:k], "other", *words[k + 1:]]) for k in range(30)]
    assert crowded_band(spark, texts) == {i: i // 30 * 30 for i in range(180)}
    assert sum(jaccard(a, b) >= 0.8 for a in texts for b in texts) == 6 * 30 * 30


def test_crowded_bands_join_chains(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(4):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30)]
        for k in range(0, 30, 2):
            # Each line is like its neighbours only.
            words[k:k + 2] = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(2)]
            texts.append(" ".join(words))
    assert crowded_band(spark, texts) == {i: i // 15 * 15 for i in range(60)}


def test_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    lines = []
    for _ in range(80):
        words = [word() for _ in range(rng.randrange(1, 25))]
        for _ in range(rng.randrange(1, 7)):
            lines.append(" ".join(words))
            words[rng.randrange(len(words))] = word()
    rng.shuffle(lines)
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if root[i] != root[j] and jaccard(a, b) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    repeated = {i for i, r in enumerate(root) if r != i}
    rows = [(i // 4, "\n".join(lines[i:i + 4])) for i in range(0, len(lines), 4)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=1).collect()
    removed = {r._id * 4 + n for r in found for n in r.removed}
    assert removed <= repeated and len(removed) >= 0.97 * len(repeated) > 50


def test_rows_with_one_id_are_judged_by_their_own_texts(spark):
    shared, own = "this line stands in both of the rows", "this one stands in a single row only"
    rows = [(7, f"{shared}\n{own}"), (7, f"other words that nothing repeats\n{shared}"), (8, shared), (9, own + " x"), (9, own + " x")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), percent=100).collect()
    texts = sorted((r.doc_id, r.text) for r in found)
    both = [t for i, t in texts if i == 7]
    assert sum(shared in t for t in both) == 1 and any(own in t for t in both) and any("nothing repeats" in t for t in both)
    assert texts[2:] == [(8, ""), (9, own + " x"), (9, own + " x")]


def test_a_text_of_very_many_equal_lines(spark):
    docs = spark.createDataFrame([(1, "the same line again\n" * 200_000), (2, "long line " * 100_000)], "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == ["the same line again\n", "long line " * 100_000]


def test_personal_data(spark):
    # Addresses, numbers and accounts are made up for this test.
    texts = ["\U0001f600 mail a@b.c@d.e x@y.com_z@w.org", "card 4111 1111-1111 1111, 4111111111111112", "1.2.3.4.5.6.7.8 0300.1.1.1",
             "+1 (222) 333-4444 and +12", "IBAN DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00.", None, "", "7" * 50_000, "x@y.zz " * 600]
    rows = personal_data.summarise_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert [spans[i] for i in range(8)] == ["email:7:12,email:17:24,email:24:32", "card:5:24", "ip:0:7,ip:8:15", "phone:0:17", "iban:5:32", "", "", ""]
    assert spans[8] == ",".join(f"email:{7 * i}:{7 * i + 6}" for i in range(600))
    assert {r.doc_id: r.base_sha256 for r in rows}[4] == hashlib.sha256(b"").hexdigest()


def test_accounts_end_before_capitals_and_digits(spark):
    # Bank details made up for this test, with account numbers from public examples.
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89370400440532013000 GB82 WEST 1234 5698 7654 32 2024", "NO93 8601 1117 947 NOK"]
    rows = personal_data.summarise_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [s for s in r.spans.split(",") if s.startswith("iban")] for r in rows}
    assert found == {0: ["iban:0:27"], 1: ["iban:0:22", "iban:23:50"], 2: ["iban:0:18"]}


def test_passages_are_aligned_once_and_not_within_filters(spark):
    text = "the farmer carried 12 red apples over the old bridge and sold 7 of them to a baker"
    docs, items = (spark.createDataFrame([(1, text)], f"{key} long, text string") for key in ("doc_id", "item_id"))
    found = decontaminate.find_benchmark_text(docs, items)
    filters = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter " in line]
    assert filters and not any("lambda" in line for line in filters)
    assert [tuple(r)[:2] for r in found.collect()] == [(1, 1)]


def test_changed_questions_are_found(spark):
    question = "In a small shop in Lima the owner Maria sells 12 kg of rice for 30 dollars and then buys 12 boxes of tea from Pedro."
    changed = question.replace("12", "47").replace("30 dollars", "1,900 euros").replace("Maria", "Jenny")
    docs = spark.createDataFrame([(1, f"Before. {question} After.", "s", ""), (2, f"Before. {changed} After.", "s", ""),
                                  # 12 stands for two different numbers here, but 15 words in a row are unchanged.
                                  (3, question.replace("12 kg", "47 kg"), "s", ""), (4, None, "s", ""), (5, "", "s", ""), (None, "other", "s", "")], ODD)
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_changed > 0) for r in decontaminate.find_benchmark_text(docs, items).collect()} == {(1, 1, False), (2, 1, True), (3, 1, True)}
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, None}
    assert decontaminate.find_benchmark_text(docs.limit(0), items.limit(0)).count() == 0


def test_only_consistent_stretches_of_questions_count(spark):
    question = "a red box holds 12 pens and a tin holds 12 nibs while a green crate holds 12 jars and a sack holds 12 figs"
    docs = spark.createDataFrame([
        # 12 stands for another number each time, which leaves no 13 words in a row that are consistent.
        (1, "a red box holds 31 pens and a tin holds 32 nibs while a green crate holds 33 jars and a sack holds 34 figs"),
        # The word changed beside the second 12 makes a gap between the windows, whose number does not count.
        (2, "a red box holds 31 pens and a tin has 32 pins while a green crate holds 31 jars and a sack holds 31 figs")], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.find_benchmark_text(docs, items).collect()] == [2]


def test_tables_and_lists_match_only_as_they_are(spark):
    numbers = "2 3 5 7 11 13 17 19 23 29 31 37 41 43 47 53"
    cities = "Paris Rome Berlin Madrid Lisbon Vienna Prague Warsaw Athens Dublin Oslo Helsinki Riga Tallinn Vilnius"
    question = "A farmer sells 12 kg of apples to Maria and keeps 5 kg of pears for the winter market"
    bench = spark.createDataFrame(enumerate([numbers, cities, question]), "item_id long, text string")
    rows = [(1, "Rainfall: 12 40 33 8 91 17 60 22 5 71 38 14 29 55 61 70"), (2, "Present: Anna Boris Clara David Emma Frank Greta Hugo Ida Jonas Karl Lena Max Nora Otto"),
            (3, f"First primes {numbers}"), (4, f"Capitals are {cities.lower()} today"),
            (5, question.replace("12", "48").replace("Maria", "Peter").replace("5 kg", "9 kg"))]
    found = decontaminate.find_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 0), (4, 1), (5, 2)}


def test_questions_are_found_in_any_case_and_layout(spark):
    question = "Der Bauer Karl bringt dem Wirt Otto im Dorf den Korb mit Obst und dem Brot. Greta fragt den Koch nach Salz und nach Milch."
    copies = [question.lower(), question.upper(), question.replace(" ", "\n"), question.replace(" ", "  "), question.replace(" ", ' "'),
              question.replace("Greta", "Frieda").replace("Karl", "Emil")]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    words = len(question.split())
    assert {(r.doc_id, r.n_words, r.n_changed) for r in decontaminate.find_benchmark_text(docs, items).collect()} == {
        *[(i, words, 0) for i in range(5)], (5, words, 2)}


def test_short_questions_are_found_as_whole_sentences(spark):
    texts = ["What is the capital of France?", "Quiz: what is the capital\nof France? Paris.", "Geography\nWhat is the capital of France\nParis",
             "I asked what is the capital of France today.", "Stop! Who is there? Me.", "Who is there?", "问题。法国的首都是哪里？巴黎。", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, texts[0]), (2, "Stop. Who is there?"), (3, "法国的首都是哪里？"), (4, "?"), (5, None)], "item_id long, text string")
    assert sorted(tuple(r) for r in decontaminate.find_benchmark_text(docs, items).collect()) == [
        (0, 1, 6, 0), (1, 1, 6, 0), (2, 1, 6, 0), (4, 2, 4, 0), (6, 3, 1, 0)]
